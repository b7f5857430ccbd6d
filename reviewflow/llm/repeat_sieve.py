"""Lossless prefilter that discards word windows that cannot be duplicated in a corpus.

A window's anchor is its minimizer: the smallest hash among its n-grams, where n is half the window
size. Identical windows have the same anchor and adjacent windows usually share one, so counting a
small number of anchors proves most of a corpus unique. Hash collisions only cause false positives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, struct

from reviewflow.llm.arrays import Ragged, concat_ranges
from reviewflow.llm.texts import ngram_hashes, hash_words, text_batches, utf8_bytes
from reviewflow.operators.scaling import anti_join_ids
from reviewflow.sources.scratch import stage

_ANCHOR_SCHEMA = (
    "doc_id bigint, digest binary, bytes bigint, "
    "runs array<struct<anchor: bigint, start: int, windows: int>>"
)


def compute_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    """Compute and stage each text's digest, byte size and runs of windows sharing an anchor."""

    def compute_partition_anchors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            word_hashes = hash_words(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": word_hashes.digests(),
                    "bytes": utf8_bytes(batch["text"]).lengths,
                    "runs": anchor_runs(word_hashes, window_size),
                }
            )

    return stage(texts.mapInArrow(compute_partition_anchors, _ANCHOR_SCHEMA))


def find_exact_duplicates(anchors: DataFrame) -> DataFrame:
    """Find and stage the ids of documents with the same word sequence as a lower-id document."""
    min_id = F.min("doc_id").alias("first")
    max_id = F.max("doc_id").alias("last")
    groups = (
        anchors.groupBy("digest").agg(min_id, max_id).where(col("first") < col("last"))
    )
    duplicates = anchors.join(stage(groups), "digest")
    return stage(duplicates.where(col("doc_id") > col("first")).select("doc_id"))


def find_candidate_runs(anchors: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Find and stage each document's ``runs`` with a repeated anchor, ignoring exact duplicates."""
    runs = anti_join_ids(anchors, duplicate_ids).select("doc_id", inline("runs"))
    repeated = stage(
        runs.groupBy("anchor").count().where(col("count") > 1).select("anchor")
    )
    candidates = runs.join(repeated, "anchor").groupBy("doc_id")
    return stage(candidates.agg(collect_list(struct("start", "windows")).alias("runs")))


def anchor_runs(word_hashes: Ragged, window_size: int) -> pa.ListArray:
    """Group each text's windows into runs that share the same occurrence of an anchor."""
    ngram_size = (window_size + 1) // 2
    ngrams = ngram_hashes(word_hashes.values, ngram_size)
    anchors = ngrams.copy()
    for shift in range(1, window_size - ngram_size + 1):
        np.minimum(anchors[:-shift], ngrams[shift:], out=anchors[:-shift])

    window_counts = np.maximum(0, word_hashes.lengths - window_size + 1)
    positions = Ragged.from_lengths(concat_ranges(0, window_counts), window_counts)
    indices = concat_ranges(word_hashes.offsets[:-1], window_counts)
    # A run also ends when its anchor leaves the window, even if the next anchor has the same hash.
    # Otherwise, identical windows in periodic text would share a run and be counted only once.
    is_new_anchor = (anchors[indices] != anchors[indices - 1]) | (
        ngrams[indices - 1] == anchors[indices - 1]
    )
    is_run_start = is_new_anchor | (positions.values == 0)
    run_starts = positions.where(is_run_start)
    fields = {
        "anchor": anchors[indices[is_run_start]].view(np.int64),
        "start": run_starts.values.astype(np.int32),
        "windows": np.diff(np.flatnonzero(is_run_start), append=len(indices)).astype(
            np.int32
        ),
    }
    runs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays(pa.array(run_starts.offsets, pa.int32()), runs)
