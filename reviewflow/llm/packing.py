"""Pack the documents' token ids into training sequences, preserving their order.

A cut is free at a document boundary, has a small penalty at a sentence boundary, and a larger one
inside a long sentence. Dynamic programming finds the cuts that minimize padding plus penalties.

The corpus is split in id order, by byte size alone, into blocks of whole documents that are packed
in parallel. This adds about half a sequence of padding per block, and the result does not depend
on how the input is partitioned.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    octet_length,
    struct,
)

from reviewflow.llm.arrays import Ragged, concat_ranges
from reviewflow.llm.corpus import prepare_texts
from reviewflow.llm.texts import text_slices
from reviewflow.llm.tokenizing import EncodedBatch, SharedEncoder
from reviewflow.operators.running_totals import total, with_exclusive_running_totals
from reviewflow.session import target_parallelism
from reviewflow.sources.scratch import stage

PLACEMENT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")

# The block size grows to stay within this limit, which bounds the broadcast array of first ids.
MAX_BLOCKS = 2**22

_BLOCKS_PER_TASK = 4
_SEQUENCE_BITS = 32
# Encoding uses about 25 times the text size in memory, so a typical block takes two batches.
_ENCODE_BYTES = 9 * 2**18


@dataclass(frozen=True)
class PackingCosts:
    """Sequence length and cut penalties, with penalties measured in padding tokens."""

    max_tokens: int = 4096
    sentence_cut: int = 32
    forced_cut: int = 128
    forced_cut_spacing: int = 64

    def __post_init__(self) -> None:
        if min(self.max_tokens, self.forced_cut_spacing) < 1:
            raise ValueError("max_tokens and forced_cut_spacing must be positive")


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    costs: PackingCosts = PackingCosts(),
    block_bytes: int = 4 * 2**20,
    raw_ids: bool = False,
) -> DataFrame:
    """Return one row per document segment in a sequence, with ``PLACEMENT_COLUMNS`` and ``ids``.

    ``ids`` is an array or, with ``raw_ids``, a binary value of little-endian 32-bit integers.

    A document is encoded as its token ids followed by ``end_id``; each token belongs to exactly one
    segment. ``start`` is the segment's position in its document and ``offset`` is its position in
    its sequence. Sequence ids increase with document ids, with gaps between blocks. A null or empty
    text encodes to just ``end_id``, and a long text spans multiple sequences. Ties are broken in
    favour of the latest cut. Document ids are handled as in ``corpus.deduplicate_by_id``, other
    columns are ignored, and empty input yields empty output.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("doc_id")
        texts = block["text"].combine_chunks()
        slices = text_slices(texts, _ENCODE_BYTES)
        encoded = EncodedBatch.join(
            [encoder.encode(texts[rows], end_id) for rows in slices]
        )
        cuts = find_optimal_cuts(*find_candidate_cuts(encoded, costs), costs.max_tokens)
        first_sequence_id = block["block"][0].as_py() << _SEQUENCE_BITS
        placements = _compute_placements(
            block["doc_id"].to_numpy(), encoded.ids, cuts, first_sequence_id
        )
        ids = Ragged.from_lengths(encoded.ids.values, placements["length"])
        ids_column = (
            [row.astype("<u4").tobytes() for row in ids] if raw_ids else ids.to_arrow()
        )
        return pa.table(placements | {"ids": ids_column})

    blocks = _partition_by_block(prepare_texts(docs), block_bytes)
    schema = "".join(f"{name} bigint, " for name in PLACEMENT_COLUMNS)
    schema += "ids binary" if raw_ids else "ids array<int>"
    return blocks.groupBy("block").applyInArrow(pack_block, schema)


def assemble_sequences(segments: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    """Return each sequence's ``input_ids``, padded to ``max_tokens``, and its segment offsets."""
    sorted_segments = array_sort(collect_list(struct("offset", "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("parts"), F.sum("length").alias("n_tokens")
    )
    padding = array_repeat(lit(pad_id), (max_tokens - col("n_tokens")).cast("int"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("piece_offsets"),
        concat(flatten("parts.ids"), padding).alias("input_ids"),
    )


def find_candidate_cuts(
    encoded: EncodedBatch, costs: PackingCosts
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions where a sequence may end, and the penalty for each."""
    boundaries = np.sort(np.concatenate([encoded.ids.offsets, encoded.sentence_starts]))
    spacing = min(costs.forced_cut_spacing, costs.max_tokens)
    forced_counts = (np.diff(boundaries) - 1) // spacing
    forced_cuts = np.repeat(boundaries[:-1], forced_counts) + spacing * concat_ranges(
        1, forced_counts
    )

    positions = np.sort(np.concatenate([boundaries, forced_cuts]))
    penalties = np.full(len(positions), costs.sentence_cut)
    penalties[np.searchsorted(positions, forced_cuts)] = costs.forced_cut
    penalties[np.searchsorted(positions, encoded.ids.offsets)] = 0
    return positions, penalties


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, max_tokens: int
) -> np.ndarray:
    """Return the cuts, including both endpoints, that minimize padding plus penalties.

    The token count before a cut does not depend on earlier cuts, so charging each sequence its full
    length is equivalent to charging for its padding. The best previous cut is then a sliding window
    minimum, which a monotonic queue provides in amortized constant time.
    """
    offsets = positions.tolist()
    cut_penalties = penalties.tolist()
    cost = [0] * len(offsets)
    previous = [0] * len(offsets)
    window = deque([0])
    for cut in range(1, len(offsets)):
        while offsets[cut] - offsets[window[0]] > max_tokens:
            window.popleft()
        previous[cut] = best = window[0]
        cost[cut] = current_cost = cost[best] + max_tokens + cut_penalties[cut]
        while cost[window[-1]] >= current_cost:
            window.pop()
        window.append(cut)

    cut_indices = [len(offsets) - 1]
    while cut_indices[-1]:
        cut_indices.append(previous[cut_indices[-1]])
    return positions[cut_indices[::-1]]


def _compute_placements(
    doc_ids: np.ndarray, token_ids: Ragged, cuts: np.ndarray, first_sequence_id: int
) -> dict[str, np.ndarray]:
    bounds = np.union1d(token_ids.offsets, cuts)
    starts = bounds[:-1]
    doc_indices = np.searchsorted(token_ids.offsets, starts, "right") - 1
    sequence_indices = np.searchsorted(cuts, starts, "right") - 1
    return {
        "doc_id": doc_ids[doc_indices],
        "start": starts - token_ids.offsets[doc_indices],
        "length": np.diff(bounds),
        "doc_tokens": token_ids.lengths[doc_indices],
        "sequence_id": first_sequence_id + sequence_indices,
        "offset": starts - cuts[sequence_indices],
    }


def _partition_by_block(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``block`` and repartition by it. Only sizes are sorted, so texts are shuffled once."""
    spark = texts.sparkSession
    sizes = stage(texts.select("doc_id", (octet_length("text") + 8).alias("size")))
    block_bytes = max(block_bytes, -(-total(sizes, "size") // MAX_BLOCKS))
    offsets = with_exclusive_running_totals(sizes, ["doc_id"], before=col("size"))
    block_start = col("before") - col("before") % block_bytes
    boundaries = (
        offsets.groupBy(block_start)
        .agg(F.min("doc_id").alias("id"))
        .select("id")
        .toArrow()
    )
    first_ids = spark.sparkContext.broadcast(np.sort(boundaries["id"].to_numpy()))

    @arrow_udf("int")
    def lookup_block(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(first_ids.value, doc_ids, "right") - 1, pa.int32()
        )

    num_partitions = max(
        2 * target_parallelism(spark), len(boundaries) // _BLOCKS_PER_TASK
    )
    return texts.withColumn("block", lookup_block("doc_id")).repartitionById(
        num_partitions, "block"
    )
