"""Queries that run each operator on a full table in a data directory with production settings."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    crc32,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from reviewflow.llm.corpus import read_corpus_table, prepare_texts, sanitize_text
from reviewflow.llm.cross_polytope import cluster_embeddings
from reviewflow.llm.decontamination import find_contamination
from reviewflow.llm.html_extraction import extract_main_text
from reviewflow.llm.minhash_join import cluster_by_jaccard
from reviewflow.llm.packing import pack_documents
from reviewflow.llm.ppm import train_ppm
from reviewflow.llm.sharding import shard_evenly
from reviewflow.llm.substring_dedup import remove_duplicate_substrings
from reviewflow.llm.token_files import (
    read_token_files,
    with_token_starts,
    write_token_files,
)
from reviewflow.llm.tokenizing import ids_crc32, resolve_tokenizer_path
from reviewflow.llm.toxicity import ToxicityModel, toxicity_score, train_toxicity
from reviewflow.llm.unigram import unigram_scores
from reviewflow.operators.scaling import ensure_parallelism
from reviewflow.sources.scratch import stage, create_scratch_folder

ID_BYTES = 8
TOXICITY_THRESHOLD = 0.5
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def best_fit_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    A document's size is its UTF-8 length plus eight bytes for its id. ``law`` records that shards
    are balanced by bytes; adding a shard requires a full reassignment, so ``grown_shard`` is null.
    """
    texts = prepare_texts(read_corpus_table(spark, data_dir, "documents"))
    digests = stage(
        texts.select(
            "doc_id",
            octet_length("text").cast("bigint").alias("bytes"),
            sha2("text", 256).alias("sha256"),
            crc32("text").alias("text_crc32"),
        )
    )
    assignments = shard_evenly(
        digests, col("sha256"), col("bytes") + ID_BYTES, num_shards
    )
    return assignments.join(digests, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def ppm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under byte-level PPM and a unigram baseline.

    Both models train on 90% of the documents and normalize text to lowercase words.
    """
    texts = prepare_texts(
        ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )
    train_texts = texts.where(~_is_held_out(10))
    lengths = train_ppm(train_texts, normalize=True).code_lengths(texts)
    return lengths.join(unigram_scores(train_texts, texts), "doc_id").select(
        "doc_id",
        _is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("log10_probability").alias("base_score"),
        (-math.log10(2) * col("bits")).alias("score"),
    )


def orc_token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids as ORC, then read back each document's offset, token count and checksum.

    Without ``output_dir``, the files are temporary and last only as long as the application.
    """
    path = output_dir or f"{create_scratch_folder(spark)}/tokens"
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_files(
        docs, path, resolve_tokenizer_path(FILE_TOKENIZER, tokenizer_dir), FILE_END_ID
    )
    stored_tokens = read_token_files(spark, path)
    digests = stage(
        stored_tokens.select("doc_id", "n_tokens", ids_crc32("ids").alias("ids_crc32"))
    )
    return with_token_starts(digests).select("doc_id", "start", "n_tokens", "ids_crc32")


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Cluster near-duplicate vectors per label and flag each cluster's smallest id as ``kept``."""
    clusters = cluster_embeddings(
        ensure_parallelism(read_corpus_table(spark, data_dir, "embeddings")), min_cosine
    )
    return clusters.select(
        "vec_id",
        "n_links",
        col("class_id").alias("component_id"),
        (col("vec_id") == col("class_id")).alias("kept"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of 20 or more words and hash each document's remaining words."""
    deduplicated = remove_duplicate_substrings(
        ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )
    # Match only whitespace that is not already a single space, avoiding nearly all replacements.
    normalized_text = trim(
        regexp_replace(sanitize_text(), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and containment score."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its count of similar documents."""
    return cluster_by_jaccard(
        ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents in order into 4096-token sequences and return each segment's placement."""
    docs = read_corpus_table(spark, data_dir, "documents")
    segments = pack_for_training(docs, tokenizer_dir, raw_ids=True)
    return segments.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = ensure_parallelism(read_corpus_table(spark, data_dir, "pages"))
    articles = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return articles.withColumn("n_chars", length("text").cast("bigint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    docs = ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))
    score = toxicity_score(toxicity_model(spark, data_dir))
    scored = docs.select(
        "doc_id", _is_held_out(5).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel | None:
    """Train a toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out(5))
    return train_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def pack_for_training(
    docs: DataFrame, tokenizer_dir: str | None = None, raw_ids: bool = False
) -> DataFrame:
    """Pack ``docs`` using the training tokenizer and return the segments with their token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, PACKING_END_ID, raw_ids=raw_ids)


def _is_held_out(num_buckets: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_buckets == 0
