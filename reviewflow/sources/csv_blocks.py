"""Parallel reader for multi-line CSV files.

Spark reads such a file in a single task, because a task that starts mid-file cannot tell whether
it is inside a quoted cell. Here, a first pass computes each block's ending quote state for both
possible start states, and chaining the results resolves every block's actual start state. A second
pass assembles records within each block, so only fragments at block boundaries are shuffled.
The second pass is skipped if every line is a complete record.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
)

from reviewflow.functions.csv_text import has_closed_quotes, split_records
from reviewflow.reporting import create_summary_df
from reviewflow.sources.scratch import materialize

COMPRESSION_EXTENSIONS = (
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "snappy",
    "zst",
    "zstd",
)


class _Block(NamedTuple):
    file_path: str
    start: int


class _BlockStartState(NamedTuple):
    """Parser state at the start of a block."""

    is_inside: bool = False
    has_header: bool = False


def read_block_records(text_scan: DataFrame, first_line: str) -> DataFrame:
    """Return ``file_path``, ``is_header`` and ``record`` from a line-by-line scan of CSV files.

    ``first_line`` is the first line of any one file, used as the candidate header for all files.
    """
    line = col("value")
    has_quote = line.contains('"')
    lines = text_scan.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("start"),
        (has_quote & ~has_closed_quotes(line)).alias("enters"),
        (~has_quote | ~has_closed_quotes(concat(lit('"'), line))).alias("stays"),
        (line != "").alias("has_text"),
        ((line != "") & (line == first_line)).alias("like_header"),
        line,
    )
    summaries = _collect_block_summaries(lines.drop("value"))
    if _can_read_in_place(summaries):
        return _lines_to_records(lines, list(summaries), first_line)
    states = _resolve_start_states(summaries)

    def assemble_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, slices in _group_by_block(batches):
            for records, edge in _assemble_records(
                slices, states.get(block, _BlockStartState())
            ):
                constants = [pa.repeat(value, len(records)) for value in (*block, edge)]
                yield pa.record_batch(
                    [*constants, records], [*_Block._fields, "edge", "record"]
                )

    schema = "file_path string, start bigint, edge string, record string"
    assembled = materialize(lines.mapInArrow(assemble_partition, schema))
    is_inner = col("edge") == "none"
    inner = assembled.where(is_inner).select(
        "file_path", lit(False).alias("is_header"), "record"
    )
    return inner.union(
        materialize(_merge_boundary_fragments(assembled.where(~is_inner)))
    )


def _collect_block_summaries(lines: DataFrame) -> dict[str, list[Row]]:
    """Run the first pass and return each file's block summaries, ordered by offset.

    This collects one row per block, which takes less memory than Spark's own list of input splits.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, slices in _group_by_block(batches):
            summary, end_states, counts = block._asdict(), [False, True], Counter()
            for batch in slices:
                summary.setdefault(
                    "starts_like_header", batch["like_header"][0].as_py()
                )
                end_states = [
                    bool(_ends_inside_quotes(batch, state)[-1]) for state in end_states
                ]
                counts.update(
                    text_lines=batch["has_text"].true_count,
                    open_lines=batch["enters"].true_count,
                    header_lines=batch["like_header"].true_count,
                )
            yield pa.RecordBatch.from_pylist(
                [{**summary, "ends_inside": end_states, **counts}]
            )

    schema = (
        "file_path string, start bigint, starts_like_header boolean, ends_inside array<boolean>, "
        "text_lines bigint, open_lines bigint, header_lines bigint"
    )
    summaries = sorted(lines.mapInArrow(summarize_partition, schema).collect())
    return {
        path: list(blocks)
        for path, blocks in groupby(summaries, lambda row: row.file_path)
    }


def _can_read_in_place(summaries: dict[str, list[Row]]) -> bool:
    """Return whether every line is a complete record and headers are identifiable by text alone.

    Compressed files are excluded, since materializing them lets many tasks process their records.
    """
    return all(
        file_path.rpartition(".")[2] not in COMPRESSION_EXTENSIONS
        and not any(block.open_lines for block in blocks)
        and blocks[0].starts_like_header
        and sum(block.header_lines for block in blocks) == 1
        for file_path, blocks in summaries.items()
    )


def _lines_to_records(
    lines: DataFrame, file_paths: list[str], header: str
) -> DataFrame:
    """Treat each line as a record. Headers come from a literal, so querying them scans no files."""
    files = create_summary_df(
        lines.sparkSession, [(path,) for path in file_paths], "file_path string"
    )
    headers = files.select("file_path", lit(True), explode(split_records(lit(header))))
    body = lines.where(col("has_text") & ~col("like_header")).select(
        "file_path", lit(False).alias("is_header"), col("value").alias("record")
    )
    return body.union(headers)


def _resolve_start_states(
    summaries: dict[str, list[Row]],
) -> dict[_Block, _BlockStartState]:
    """Return the start states of blocks that begin inside a quoted cell or with the header."""
    states = {}
    for file_path, blocks in summaries.items():
        in_quotes, expects_header = False, True
        for block in blocks:
            if in_quotes or (expects_header and block.text_lines):
                states[_Block(file_path, block.start)] = _BlockStartState(
                    in_quotes, expects_header
                )
                expects_header = False
            in_quotes = block.ends_inside[in_quotes]
    return states


def _group_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[_Block, Iterator]]:
    """Slice a partition's batches at block boundaries and group the slices by block."""

    def slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = {end for name in _Block._fields for end in _run_ends(batch[name])}
            yield from (batch[start:end] for start, end in pairwise([0, *sorted(ends)]))

    return groupby(
        slices(), lambda lines: _Block(*(lines[n][0].as_py() for n in _Block._fields))
    )


def _run_ends(values: pa.Array) -> list[int]:
    return pc.run_end_encode(values).run_ends.to_pylist()


def _ends_inside_quotes(lines: pa.RecordBatch, starts_in_quotes: bool) -> np.ndarray:
    """Return a boolean mask of the lines that end inside a quoted cell.

    Each line either sets the quote state unconditionally, preserves it or toggles it.
    """
    enters, stays = (
        np.append(starts_in_quotes, lines[name]) for name in ("enters", "stays")
    )
    last_reset = np.maximum.accumulate(
        np.where(enters == stays, np.arange(len(enters)), 0)
    )
    toggles = np.cumsum(enters & ~stays)
    return (enters[last_reset] ^ ((toggles - toggles[last_reset]) % 2 == 1))[1:]


def _assemble_records(
    slices: Iterator[pa.RecordBatch], start_state: _BlockStartState
) -> Iterator[tuple[pa.Array, str]]:
    """Yield a block's records, tagged ``header``, ``none`` or, for fragments, ``start``/``end``."""
    in_quotes, pending = start_state.is_inside, []
    first_edge = "end" if in_quotes else "header" if start_state.has_header else None
    for lines in slices:
        ends_in_quotes = _ends_inside_quotes(lines, in_quotes)
        in_quotes = ends_in_quotes[-1]
        texts = pa.concat_arrays([*pending, lines["value"]])
        offsets = np.append(
            0, np.flatnonzero(~ends_in_quotes) + 1 + len(texts) - len(lines)
        )
        pending = [texts[offsets[-1] :]]
        records = _join_lines(texts, offsets)
        records = records.filter(pc.not_equal(records, ""))
        if first_edge and len(records):
            yield records[:1], first_edge
            records, first_edge = records[1:], None
        yield records, "none"
    if in_quotes:
        yield _join_lines(pending[0], [0, len(pending[0])]), first_edge or "start"


def _join_lines(lines: pa.Array, offsets: np.ndarray | list[int]) -> pa.Array:
    groups = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), lines)
    return pc.binary_join(groups, pa.scalar("\n", lines.type))


def _merge_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Merge fragments into complete records. A task sorts at most three rows per file block."""
    file_window = Window.partitionBy("file_path").orderBy("start", "edge")
    ordered = sort_array(collect_list(struct("start", "record")))["record"]
    return (
        fragments.withColumn("number", count_if(col("edge") != "end").over(file_window))
        .groupBy("file_path", "number")
        # An unterminated quoted cell consumes the rest of its file, so split the result again.
        .agg(
            posexplode(split_records(array_join(ordered, "\n"))).alias(
                "position", "record"
            )
        )
        .withColumn("is_header", (col("number") == 1) & (col("position") == 0))
        .select("file_path", "is_header", "record")
    )
