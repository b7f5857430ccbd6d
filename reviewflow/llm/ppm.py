"""Document code lengths under byte-level prediction by partial matching (PPM-C).

A byte is predicted from the longest context, up to ``order`` bytes, that it followed in training.
Each longer context incurs an escape, whose count is the number of distinct bytes observed in that
context, and those bytes are excluded from the shorter contexts.

The context trie is stored as a table, so it can be any size. A path is encoded as an integer: a
leading 1 bit, the context bytes and the next byte. Any byte observed in a context is also observed
in its suffix, so the effect of exclusion depends only on the context and is included in its
escape cost.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    log2,
    max_by,
    posexplode,
    shiftright,
    when,
    zeroifnull,
)

from reviewflow.llm.arrays import Ragged, concat_ranges
from reviewflow.llm.corpus import prepare_texts, sanitize_text
from reviewflow.llm.key_counts import (
    FREQUENT_BYTES,
    count_keys,
    is_frequent,
    sum_per_text,
)
from reviewflow.llm.texts import byte_ngrams, split_words, utf8_bytes
from reviewflow.operators.running_totals import total
from reviewflow.sources.scratch import stage

MAX_ORDER = 6
ALPHABET_SIZE = 256
# This byte never occurs in UTF-8. It pads the initial context and is the end-of-text symbol.
BOUNDARY_BYTE = 0xFF

_ENTRY_BYTES = 16


@dataclass(frozen=True)
class PpmModel:
    """PPM tables: ``edges`` (path, count, bits) and ``escapes`` (context, bits)."""

    order: int
    normalize: bool
    edges: DataFrame
    escapes: DataFrame

    def code_lengths(
        self, docs: DataFrame, frequent_bytes: int = FREQUENT_BYTES
    ) -> DataFrame:
        """Return ``doc_id``, ``n_symbols`` (bytes plus the end symbol) and code length in ``bits``.

        A null or empty text encodes only the end symbol, and long texts are not truncated. A model
        trained on no data uses eight bits per symbol. ``frequent_bytes`` limits how much of the
        trie is broadcast and does not affect the result. Ids are handled as in
        ``corpus.deduplicate_by_id``, other columns are ignored, and empty input yields empty
        output.
        """
        max_order_edges = self.edges.where(
            col("path") >= ALPHABET_SIZE ** (self.order + 1)
        )
        should_broadcast = is_frequent(
            lit(_ENTRY_BYTES), total(max_order_edges, "count"), frequent_bytes
        )
        lengths = sum_per_text(
            prepare_texts(docs),
            partial(_extract_paths, order=self.order, normalize=self.normalize),
            max_order_edges.where(should_broadcast).select(
                col("path").alias("key"), "bits"
            ),
            lambda occurrences: occurrences.join(
                stage(self._price(occurrences.select("key").distinct())), "key"
            ),
        )
        return lengths.withColumnRenamed("n_keys", "n_symbols")

    def _price(self, keys: DataFrame) -> DataFrame:
        """Compute bits per path, backing off until a context matches or to a uniform model."""
        backoff_steps = (
            keys.withColumn("path", explode(_path_suffixes(col("key"), self.order)))
            .join(self.edges.select("path", col("bits").alias("hit")), "path", "left")
            .withColumn("context", _context("path"))
            .join(self.escapes, "context", "left")
        )
        is_hit = col("hit").isNotNull()
        symbol_bits = coalesce(
            max_by("hit", when(is_hit, col("path"))), log2(lit(ALPHABET_SIZE))
        )
        escape_bits = F.sum(when(~is_hit, col("bits")))
        return backoff_steps.groupBy("key").agg(
            (symbol_bits + zeroifnull(escape_bits)).alias("bits")
        )


def train_ppm(docs: DataFrame, order: int = 4, normalize: bool = False) -> PpmModel:
    """Train by counting each byte of ``text`` in all its contexts. Rows are not deduplicated.

    With ``normalize``, the model lowercases ASCII letters and joins words with single spaces. Null
    texts are treated as empty, and no other column is read.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {MAX_ORDER}")
    extract_paths = partial(_extract_paths, order=order, normalize=normalize)
    max_order_counts = count_keys(
        docs.select(sanitize_text().alias("text")), extract_paths, "bigint"
    )
    suffixes = posexplode(_path_suffixes(col("key"), order)).alias("order", "path")
    counts = (
        max_order_counts.select(suffixes, "count").groupBy("order", "path").sum("count")
    )

    # Method C: each distinct byte adds one to its context's weight, reserved for the escape.
    weight = F.sum(col("count") + 1).over(Window.partitionBy(_context("path")))
    edges = stage(counts.toDF("order", "path", "count").withColumn("weight", weight))
    bits = log2(col("weight") / col("count")).alias("bits")
    return PpmModel(
        order,
        normalize,
        edges.select("path", "count", bits),
        _compute_escape_costs(edges, order),
    )


def _compute_escape_costs(edges: DataFrame, order: int) -> DataFrame:
    """Compute each context's escape cost, minus the bits saved by exclusion one order lower."""
    lower_order = edges.select("path", "count", "weight").toDF(
        "shorter", "count_below", "weight_below"
    )
    backoff_path = get(_path_suffixes(col("path"), order), col("order") - 1)
    contexts = (
        edges.withColumn("shorter", backoff_path)
        .join(lower_order, "shorter", "left")
        .fillna({"count_below": 1, "weight_below": ALPHABET_SIZE})
        .groupBy(_context("path").alias("context"), "weight", "weight_below")
        .agg(count("*").alias("distinct"), F.sum("count_below").alias("excluded"))
    )
    remaining_mass = (col("weight_below") - col("excluded")) / col("weight_below")
    bits = log2(col("weight") / col("distinct") * remaining_mass)
    return stage(contexts.select("context", bits.alias("bits")))


def _path_suffixes(path: Column, order: int) -> Column:
    """Return the path with its context truncated to the last 0, 1, ... ``order`` bytes."""
    sentinel_bits = (ALPHABET_SIZE**length for length in range(1, order + 2))
    return array(*(path % sentinel + sentinel for sentinel in sentinel_bits))


def _context(path: str) -> Column:
    return shiftright(path, 8)


def _extract_paths(texts: pa.Array, order: int, normalize: bool) -> pa.ListArray:
    """Return the highest-order path for every byte and the end symbol of each text."""
    if normalize:
        texts = pc.binary_join(
            split_words(pc.ascii_lower(texts)), pa.scalar(" ", texts.type)
        )
    data = utf8_bytes(texts)
    pad_positions = np.concatenate(
        [np.repeat(data.offsets[:-1], order), data.offsets[1:]]
    )
    ngrams = byte_ngrams(
        np.insert(data.values, pad_positions, BOUNDARY_BYTE), order + 1
    )
    ngrams += ALPHABET_SIZE ** (order + 1)
    padded_ends = data.offsets[1:] + (order + 1) * np.arange(1, len(data) + 1)
    cross_text_indices = concat_ranges(padded_ends - order, np.full(len(data), order))
    return Ragged.from_lengths(
        np.delete(ngrams, cross_text_indices), data.lengths + 1
    ).to_arrow()
