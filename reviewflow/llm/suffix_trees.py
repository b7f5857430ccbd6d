"""Build a corpus's word-level suffix tree as independent subtrees (Mansour et al., VLDB 2011).

The tree only needs to be one window deep, so suffixes are truncated to that many words. An internal
node at full depth represents a duplicate window, and its leaves are the window's occurrences.

Skewed prefixes (those with too many suffixes) are extended one word at a time until all are small
enough. These variable-length prefixes are hash-partitioned into groups that fit in memory. One task
builds each group's subtrees, comparing the actual words rather than their hashes.

Suffixes are read from a table of passages with columns ``doc_id``, ``start`` (the passage's word
offset in its document), ``text`` (each word followed by one space) and ``suffixes`` (word offsets
within the passage).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reviewflow.llm.arrays import (
    Ragged,
    coalesce_batches,
    extend_hashes,
    splitmix64_mix,
)
from reviewflow.llm.texts import hash_words, text_batches, utf8_bytes
from reviewflow.operators.running_totals import total
from reviewflow.sources.scratch import stage

# Maximum number of prefixes to split per prefix length. Bounds the size of the broadcast list.
MAX_SPLIT_PREFIXES = 2**22

_PREFIXES_PER_GROUP = 4
_INITIAL_LOOKAHEAD = 32


@dataclass(frozen=True)
class TreeShape:
    """The tree depth in words and the number of suffix bytes a task processes at once."""

    depth: int
    group_bytes: int

    @property
    def passage_bytes(self) -> int:
        """Approximate bytes of passage text needed to produce ``group_bytes`` of suffixes."""
        return max(1, self.group_bytes // self.depth)


class Suffixes:
    """The suffixes of a batch of passages, truncated to ``depth`` words."""

    def __init__(self, passages: pa.RecordBatch, depth: int) -> None:
        self._passages, self._depth = passages, depth
        self._data = utf8_bytes(passages["text"])
        self.positions = Ragged.from_arrow(passages["suffixes"])
        word_starts = np.concatenate(
            [[0], np.flatnonzero(self._data.values == ord(" ")) + 1]
        )
        passage_offsets = np.searchsorted(word_starts, self._data.offsets[:-1])
        self._words = passage_offsets[self.positions.owners] + self.positions.values
        self._starts, self._ends = (
            word_starts[self._words],
            word_starts[self._words + depth],
        )

    @property
    def sizes(self) -> np.ndarray:
        return self._ends - self._starts

    def prefixes(self, skewed_prefixes: pd.Index) -> np.ndarray:
        """Return the hash of each suffix's shortest prefix that is not in ``skewed_prefixes``."""
        word_hashes = hash_words(self._passages["text"]).values
        hashes = np.zeros(len(self._words), np.uint64)
        active = np.arange(len(hashes))
        for length in range(self._depth):
            next_word_hashes = word_hashes[self._words[active] + length]
            hashes[active] = splitmix64_mix(
                extend_hashes(hashes[active], next_word_hashes)
            )
            active = active[
                skewed_prefixes.get_indexer(hashes[active].view(np.int64)) >= 0
            ]
        return hashes.view(np.int64)

    def leaves(self, indices: np.ndarray | slice = slice(None)) -> pa.Table:
        """Return the ``doc_id``, document ``position`` and ``words`` of the selected suffixes."""
        passage_indices = self.positions.owners[indices]
        raw = self._data.values.tobytes()
        bounds = zip(self._starts[indices].tolist(), self._ends[indices].tolist())
        starts = self._passages["start"].to_numpy()[passage_indices]
        return pa.table(
            {
                "doc_id": self._passages["doc_id"].take(passage_indices),
                "position": starts + self.positions.values[indices],
                "words": pa.array(
                    [raw[start:end] for start, end in bounds], pa.binary()
                ),
            }
        )


def find_full_depth_nodes(suffixes: pa.Array) -> np.ndarray:
    """Return the id of each suffix's full-depth internal node, or -1 if the suffix is unique.

    The tree is built top-down. Each iteration splits the nodes on the next bytes of the suffixes
    that still share a node. The lookahead doubles each time as unique suffixes are eliminated.
    """
    lengths = pc.binary_length(suffixes).to_numpy()
    result = np.full(len(suffixes), -1)
    active = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    depth = 0
    lookahead = _INITIAL_LOOKAHEAD
    id_offset = 0
    while len(active):
        edges = (
            pc.binary_slice(suffixes, depth, depth + lookahead)
            .take(active)
            .dictionary_encode()
        )
        nodes, branches = pd.factorize(
            nodes * len(edges.dictionary) + edges.indices.to_numpy()
        )
        depth = depth + lookahead
        lookahead = 2 * lookahead
        is_internal = np.bincount(nodes)[nodes] > 1
        at_end = lengths[active] <= depth
        result[active[is_internal & at_end]] = id_offset + nodes[is_internal & at_end]
        id_offset += len(branches)
        active = active[is_internal & ~at_end]
        nodes = nodes[is_internal & ~at_end]
    return result


def duplicate_leaf_mask(leaves: pa.Table) -> np.ndarray:
    """Return a mask of the leaves that share a full-depth node with an earlier leaf."""
    nodes = find_full_depth_nodes(leaves["words"].combine_chunks())
    repeated = np.flatnonzero(nodes >= 0)
    sort_keys = (
        leaves["position"].to_numpy()[repeated],
        leaves["doc_id"].to_numpy()[repeated],
        nodes[repeated],
    )
    sorted_indices = repeated[np.lexsort(sort_keys)]
    is_duplicate = np.zeros(len(nodes), bool)
    is_duplicate[sorted_indices[1:]] = (
        nodes[sorted_indices[1:]] == nodes[sorted_indices[:-1]]
    )
    return is_duplicate


def find_duplicate_suffixes(
    passages: DataFrame, shape: TreeShape, shuffle_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``position`` for each suffix matching an earlier one to full depth.

    ``passages`` must be staged and include ``suffix_bytes``. Suffixes overlap, so their total size
    can be many times that of the text. Groups are therefore processed in passes that each shuffle
    about ``shuffle_bytes``.
    """
    total_bytes = total(passages, "suffix_bytes")
    num_groups = max(1, -(-total_bytes // shape.group_bytes))
    num_passes = min(num_groups, max(1, -(-total_bytes // max(1, shuffle_bytes))))
    skewed_prefixes = (
        find_skewed_prefixes(passages, shape, total_bytes)
        if num_groups > 1
        else pd.Index([], np.int64)
    )
    results = [
        _process_group_batch(
            passages, shape, skewed_prefixes, range(i, num_groups, num_passes)
        )
        for i in range(num_passes)
    ]
    return reduce(DataFrame.union, results)


def find_skewed_prefixes(passages: DataFrame, shape: TreeShape, size: int) -> pd.Index:
    """Return the hashes of prefixes whose suffixes exceed a fraction of ``shape.group_bytes``."""
    threshold = max(
        shape.group_bytes // _PREFIXES_PER_GROUP, size // MAX_SPLIT_PREFIXES
    )
    skewed_prefixes = pd.Index([], np.int64)
    for _ in range(shape.depth - 1):
        sizes = _sum_bytes_by_prefix(passages, shape, skewed_prefixes)
        oversized = (
            sizes.where(col("bytes") > threshold).select("prefix").toArrow()["prefix"]
        )
        if len(oversized) == 0:
            break
        skewed_prefixes = pd.Index(np.union1d(skewed_prefixes, oversized.to_numpy()))
    return skewed_prefixes


def _sum_bytes_by_prefix(
    passages: DataFrame, shape: TreeShape, skewed_prefixes: pd.Index
) -> DataFrame:
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            suffixes = Suffixes(batch, shape.depth)
            codes, prefixes = pd.factorize(suffixes.prefixes(skewed_prefixes))
            prefix_bytes = np.bincount(codes, suffixes.sizes).astype(np.int64)
            yield pa.record_batch({"prefix": prefixes, "bytes": prefix_bytes})

    partial_sums = passages.mapInArrow(
        compute_partial_sums, "prefix bigint, bytes bigint"
    )
    return partial_sums.groupBy("prefix").agg(F.sum("bytes").alias("bytes"))


def _process_group_batch(
    passages: DataFrame, shape: TreeShape, skewed_prefixes: pd.Index, groups: range
) -> DataFrame:
    def assign_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, shape.passage_bytes):
            suffixes = Suffixes(batch, shape.depth)
            group_ids, pass_ids = np.divmod(
                suffixes.prefixes(skewed_prefixes) % groups.stop, groups.step
            )
            indices = np.flatnonzero(pass_ids == groups.start)
            group_column = pa.array(group_ids[indices], pa.int32())
            yield from suffixes.leaves(indices).append_column(
                "group", group_column
            ).to_batches()

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Leaves of the same node cannot be split by prefix, so a group may still be oversized.
        # Process it in chunks, carrying over only the earliest leaf per node.
        earliest_leaves = []
        for chunk in coalesce_batches(batches, 2 * shape.group_bytes):
            leaves = pa.concat_tables([*earliest_leaves, chunk])
            is_duplicate = duplicate_leaf_mask(leaves)
            yield from leaves.select(["doc_id", "position"]).filter(
                is_duplicate
            ).to_batches()
            earliest_leaves = [leaves.filter(~is_duplicate)]

    assigned = passages.mapInArrow(
        assign_groups, "doc_id bigint, position int, words binary, group int"
    )
    partitioned = assigned.repartitionById(len(groups), "group")
    return stage(
        partitioned.groupBy("group").applyInArrow(
            find_duplicates, "doc_id bigint, position int"
        )
    )
