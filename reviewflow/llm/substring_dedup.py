"""Deduplicate repeated substrings across a corpus, keeping the first occurrence.

``repeat_sieve`` filters out exact duplicates and provably unique text. The remaining suffixes go to
``suffix_trees``, where full-depth internal nodes identify duplicate windows. Overlapping windows
are merged into maximal spans and removed. Each task first builds a local suffix tree and emits one
leaf per node, so even a passage that appears in a third of all documents does not become a hot key.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, flatten, lit, make_valid_utf8, size
from pyspark.sql.types import StructType

from reviewflow.llm.arrays import (
    Ragged,
    coalesce_batches,
    lengths_to_offsets,
    concat_ranges,
)
from reviewflow.llm.corpus import deduplicate_by_id, sanitize_text
from reviewflow.llm.repeat_sieve import (
    compute_anchors,
    find_exact_duplicates,
    find_candidate_runs,
)
from reviewflow.llm.suffix_trees import (
    Suffixes,
    TreeShape,
    duplicate_leaf_mask,
    find_duplicate_suffixes,
)
from reviewflow.llm.texts import (
    from_utf8_bytes,
    is_space,
    split_words,
    text_batches,
    utf8_bytes,
)
from reviewflow.operators.running_totals import total
from reviewflow.operators.scaling import semi_join_ids
from reviewflow.sources.scratch import stage

_PASSAGE_WINDOWS = 4096
_PASSAGE_SCHEMA = (
    "doc_id bigint, start int, text string, suffixes array<int>, suffix_bytes bigint, "
    "repeats array<int>"
)
_RESULT_SCHEMA = (
    "doc_id bigint, text string, n_words bigint, n_removed bigint, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)


def remove_duplicate_substrings(
    docs: DataFrame,
    window_size: int = 20,
    carry: Sequence[str] = (),
    group_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Remove every sequence of ``window_size`` consecutive words that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by start position, always in the original input.
    Returns ``doc_id``, the remaining ``text``, the original word count ``n_words``, ``n_removed``,
    ``removed_spans`` (maximal ``[start, end)`` word ranges) and the passthrough ``carry`` columns.

    Words are compared verbatim, ignoring the whitespace between them. Removing a word also removes
    its trailing whitespace; everything else is preserved. Null, empty and short texts are
    unchanged, and long texts are never truncated. Among identical texts, the lowest id keeps its
    words. Ids are handled as in ``corpus.deduplicate_by_id``, other columns are ignored, and empty
    input gives an empty result.
    """
    if window_size < 1:
        raise ValueError("window must be positive")
    shape = TreeShape(window_size, group_bytes)
    selected = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text"), *carry
    )
    deduped = deduplicate_by_id(selected.toDF("doc_id", "text", *carry), "doc_id")
    texts = deduped.select("doc_id", sanitize_text().alias("text"))

    anchors = compute_anchors(texts, window_size)
    duplicate_ids = find_exact_duplicates(anchors)
    passages = _extract_candidate_passages(
        texts, find_candidate_runs(anchors, duplicate_ids), shape
    )
    repeats = find_duplicate_suffixes(
        passages.drop("repeats"), shape, total(anchors, "bytes")
    )
    removals = stage(
        repeats.groupBy("doc_id")
        .agg(collect_list("position").alias("repeats"))
        .union(passages.where(size("repeats") > 0).select("doc_id", "repeats"))
        .groupBy("doc_id")
        .agg(
            flatten(collect_list("repeats")).alias("_repeats"),
            lit(False).alias("_is_copy"),
        )
        .union(duplicate_ids.select("doc_id", lit(None), lit(True)))
    )

    def apply_removals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            yield pa.record_batch(
                _remove_spans(batch, window_size)
                | {name: batch[name] for name in carry}
            )

    schema = StructType(
        [*StructType.fromDDL(_RESULT_SCHEMA), *(deduped.schema[c] for c in carry)]
    )
    return deduped.join(removals, "doc_id", "left").mapInArrow(apply_removals, schema)


def _extract_candidate_passages(
    texts: DataFrame, candidates: DataFrame, shape: TreeShape
) -> DataFrame:
    """Extract and stage the text of candidate windows, listing local duplicates in ``repeats``."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = (_passages(batch, shape.depth) for batch in text_batches(batches))
        for table in coalesce_batches(passages, 4 * shape.passage_bytes):
            for batch in text_batches(
                table.combine_chunks().to_batches(), shape.passage_bytes
            ):
                yield _find_local_repeats(batch, shape.depth)

    candidate_texts = semi_join_ids(texts, candidates.select("doc_id")).join(
        candidates, "doc_id"
    )
    return stage(candidate_texts.mapInArrow(extract_passages, _PASSAGE_SCHEMA))


def _passages(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Merge adjacent runs into passages of at most ``_PASSAGE_WINDOWS`` windows."""
    words = split_words(batch["text"])
    offsets = words.offsets.to_numpy()
    runs = batch["runs"].flatten()
    run_starts = np.repeat(offsets[:-1], batch["runs"].value_lengths()) + runs.field(
        "start"
    )
    windows = np.sort(concat_ranges(run_starts, runs.field("windows").to_numpy()))

    boundaries = np.flatnonzero(
        (np.diff(windows, prepend=-2) > 1) | np.isin(windows, offsets)
    )
    boundaries = np.union1d(boundaries, np.arange(0, len(windows), _PASSAGE_WINDOWS))
    starts = windows[boundaries]
    counts = np.diff(boundaries, append=len(windows))
    doc_indices = np.searchsorted(offsets, starts, "right") - 1

    lengths = counts + window_size - 1
    flat_words = words.values.take(concat_ranges(starts, lengths)).cast(pa.string())
    word_lists = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), flat_words
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "text": pc.binary_join_element_wise(
                pc.binary_join(word_lists, " "), "", " "
            ),
            "suffixes": Ragged.from_lengths(
                concat_ranges(0, counts).astype(np.int32), counts
            ).to_arrow(),
        }
    )


def _find_local_repeats(passages: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    suffixes = Suffixes(passages, window_size)
    leaves = suffixes.leaves()
    offsets = suffixes.positions.offsets
    is_duplicate = duplicate_leaf_mask(leaves)
    return pa.record_batch(
        {
            **{name: passages[name] for name in ("doc_id", "start", "text")},
            "suffixes": suffixes.positions.where(~is_duplicate).to_arrow(),
            "suffix_bytes": Ragged(suffixes.sizes * ~is_duplicate, offsets).reduce(
                np.add
            ),
            "repeats": Ragged(leaves["position"].to_numpy(), offsets)
            .where(is_duplicate)
            .to_arrow(),
        }
    )


def _remove_spans(batch: pa.RecordBatch, window_size: int) -> dict[str, pa.Array]:
    data = utf8_bytes(batch["text"].fill_null(""))
    words = _word_starts(data)
    repeats = Ragged.from_arrow(batch["_repeats"])
    repeat_starts = words.offsets[repeats.owners] + repeats.values
    is_exact_duplicate = (
        batch["_is_copy"].fill_null(False).to_numpy(zero_copy_only=False)
    )
    is_removed = _coverage_mask(
        len(words.values), repeat_starts, repeat_starts + window_size
    )
    is_removed |= (is_exact_duplicate & (words.lengths >= window_size))[words.owners]

    positions = Ragged(concat_ranges(0, words.lengths), words.offsets)
    is_first = positions.values == 0
    is_last = np.roll(is_first, -1)
    is_span_start = is_removed & (is_first | ~np.roll(is_removed, 1))
    is_span_end = is_removed & (is_last | ~np.roll(is_removed, -1))
    span_starts = positions.where(is_span_start)
    spans = pa.record_batch(
        {"start": span_starts.values, "end": positions.values[is_span_end] + 1}
    )

    next_starts = np.where(
        is_last, data.offsets[1:][words.owners], np.roll(words.values, -1)
    )
    drop_indices = concat_ranges(
        words.values[is_span_start],
        next_starts[is_span_end] - words.values[is_span_start],
    )
    remaining_bytes = Ragged(
        np.delete(data.values, drop_indices),
        data.offsets - np.searchsorted(drop_indices, data.offsets),
    )
    return {
        "doc_id": batch["doc_id"],
        "text": pc.if_else(
            batch["text"].is_valid(), from_utf8_bytes(remaining_bytes), None
        ),
        "n_words": words.lengths,
        "n_removed": positions.where(is_removed).lengths,
        "removed_spans": pa.ListArray.from_arrays(
            pa.array(span_starts.offsets, pa.int32()), spans.to_struct_array()
        ),
    }


def _word_starts(data: Ragged) -> Ragged:
    """Return the byte offset in ``data.values`` of each word, grouped by text."""
    is_whitespace = is_space(data.values)
    follows_boundary = np.concatenate([[True], is_whitespace])
    follows_boundary[data.offsets] = True
    starts = np.flatnonzero(follows_boundary[:-1] & ~is_whitespace)
    return Ragged(starts, np.searchsorted(starts, data.offsets))


def _coverage_mask(length: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0
