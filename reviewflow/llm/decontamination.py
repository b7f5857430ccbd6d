"""Find benchmark items in documents by MinHash containment search, using only the DataFrame API.

Containment is the fraction of an item's word shingles that occur in a document. Comparing two
signatures estimates Jaccard similarity, which is near zero for a short item in a long document.
Instead, each of the item's MinHash values (its smallest shingle hashes) is looked up among all of
the document's hashes. The hit probability equals the containment, regardless of document length.

Items are partitioned by size in powers of two. A partition's upper bound sets its sketch length,
slightly more than the number of shingles a match may be missing, and its lower bound sets the
minimum document size. There are no false negatives, and candidates are verified on the actual words.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_repeat,
    array_sort,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    spark_partition_id,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from reviewflow.functions.text import lower_case
from reviewflow.llm.corpus import deduplicate_by_id, prepare_texts, sanitize_text
from reviewflow.operators.scaling import BROADCAST_THRESHOLD_BYTES, semi_join_ids
from reviewflow.session import target_parallelism
from reviewflow.sources.scratch import stage

# Hashes per sketch beyond the number of missing shingles allowed for a partition's largest item.
EXTRA_HASHES = 4

_WORD_PATTERN = r"[\p{L}\p{N}\p{M}]+"
_ENTRY_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Find (document, benchmark item) pairs with a containment of at least ``threshold``.

    ``benchmark`` has ``item_id`` and ``text``. Returns both ids, ``shared_shingles``,
    ``item_shingles`` and ``containment``. Words are lowercased runs of letters and digits, so
    punctuation and whitespace are ignored. An item shorter than a shingle must occur in full.

    Texts that are null or have no words never match, and long texts are not truncated. Documents
    or items with identical text are reported separately. Both inputs are deduplicated with
    ``corpus.deduplicate_by_id``, other columns are ignored, and the result is empty if either input
    is. The benchmark is broadcast only if its estimated size is at most ``broadcast_bytes``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    items = stage(_item_shingles(benchmark, shingle_words))
    item_bytes = octet_length(array_join("shingles", "")) + _ENTRY_BYTES * col("size")
    widths, total_bytes = items.agg(
        collect_set("width"), zeroifnull(F.sum(item_bytes))
    ).first()
    widths = sorted(widths) or [shingle_words]
    maybe_broadcast = broadcast if total_bytes <= broadcast_bytes else lambda df: df

    texts = prepare_texts(docs)
    candidates = stage(
        _find_candidate_pairs(
            _repartition_if_needed(texts),
            maybe_broadcast(build_item_sketches(items, threshold)),
            widths,
        )
    )
    candidate_shingles = candidates.join(maybe_broadcast(items), "item_id").withColumn(
        "shingle", explode("shingles")
    )
    benchmark_shingles = maybe_broadcast(
        items.select(explode("shingles").alias("shingle")).distinct()
    )
    doc_shingles = _explode_shingles(
        semi_join_ids(texts, candidates.select("doc_id")), widths, _join_words
    )
    return (
        candidate_shingles.join(
            doc_shingles.join(benchmark_shingles, "shingle", "left_semi"),
            ["doc_id", "shingle"],
            "left_semi",
        )
        .groupBy("doc_id", "item_id")
        .agg(count("*").alias("shared_shingles"), F.max("size").alias("item_shingles"))
        .withColumn("containment", col("shared_shingles") / col("item_shingles"))
        .where(col("containment") >= threshold)
    )


def build_item_sketches(items: DataFrame, threshold: float) -> DataFrame:
    """Return one row per MinHash value, with the minimum hits and document size for a match."""
    min_size = F.pow(lit(2), length(F.bin("size")) - 1).cast("bigint")
    max_size = 2 * min_size - 1
    sketch_length = (
        max_size - _min_shared_shingles(max_size, threshold) + EXTRA_HASHES
    ).cast("int")
    hashes = array_sort(
        transform("shingles", lambda shingle: _hash_shingle(split(shingle, " ")))
    )
    max_missing = col("size") - _min_shared_shingles(col("size"), threshold)
    return items.select(
        "item_id",
        explode(F.slice(hashes, 1, sketch_length)).alias("shingle"),
        (least(sketch_length, "size") - max_missing).alias("min_hits"),
        _min_shared_shingles(min_size, threshold).alias("min_doc_size"),
    )


def _min_shared_shingles(size: Column, threshold: float) -> Column:
    """Return the shingle count needed to reach the threshold, biased low for rounding error."""
    return ceil(size * threshold - 1e-6)


def _repartition_if_needed(texts: DataFrame) -> DataFrame:
    """Repartition if there are too few non-empty partitions to keep the cores busy."""
    parallelism = target_parallelism(texts.sparkSession)
    n_partitions = texts.select(spark_partition_id()).distinct().count()
    return texts if 2 * n_partitions > parallelism else texts.repartition(parallelism)


def _find_candidate_pairs(
    texts: DataFrame, sketches: DataFrame, widths: Sequence[int]
) -> DataFrame:
    hits = _explode_shingles(texts, widths, _hash_shingle).join(sketches, "shingle")
    return (
        hits.where(col("doc_size") >= col("min_doc_size"))
        .groupBy("doc_id", "item_id", "min_hits")
        .agg(count_distinct("shingle").alias("hits"))
        .where(col("hits") >= col("min_hits"))
        .select("doc_id", "item_id")
    )


def _item_shingles(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    texts = deduplicate_by_id(
        benchmark.select("item_id", sanitize_text().alias("text")), "item_id"
    )
    return (
        _with_words(texts)
        .where(F.size("words") > 0)
        .withColumn("width", least(F.size("words"), lit(shingle_words)))
        .withColumn("shingles", array_distinct(_shingles(col("width"), _join_words)))
        .select(
            "item_id",
            "width",
            "shingles",
            F.size("shingles").cast("bigint").alias("size"),
        )
    )


def _explode_shingles(
    texts: DataFrame, widths: Sequence[int], encode: Callable[[Column], Column]
) -> DataFrame:
    shingles = concat(*(_shingles(lit(width), encode) for width in widths))
    tokenized = _with_words(texts).withColumn("doc_size", F.size("words"))
    return tokenized.select("doc_id", "doc_size", explode(shingles).alias("shingle"))


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "words", regexp_extract_all(lower_case(texts.text), lit(_WORD_PATTERN), 0)
    )


def _shingles(width: Column, encode: Callable[[Column], Column]) -> Column:
    n_shingles = greatest(F.size("words") - width + 1, lit(0))
    placeholders = array_repeat(lit(0), n_shingles)
    return transform(
        placeholders, lambda _, start: encode(F.slice("words", start + 1, width))
    )


def _hash_shingle(words: Column) -> Column:
    return xxhash64(words)


def _join_words(words: Column) -> Column:
    return concat_ws(" ", words)
