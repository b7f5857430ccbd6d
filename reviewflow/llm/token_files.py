"""Read and write token ids as ORC files sorted by ``doc_id``.

Each row is one document. Within a stripe, ORC stores the token ids and the document lengths as
separate run-length encoded integer streams. Stripes are read independently, so one file can be
split across many tasks. Because the files are sorted, min/max statistics on ``doc_id`` let a lookup
skip nearly all files, stripes and row groups. Per-row-group Bloom filters also reject ids that are
within the min/max range but absent.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reviewflow.llm.corpus import prepare_texts
from reviewflow.llm.texts import text_batches
from reviewflow.llm.tokenizing import SharedEncoder
from reviewflow.operators.running_totals import with_exclusive_running_totals

TOKEN_SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"

_ENCODE_BYTES = 10 * 2**20


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings for the stripe size, indexing and compression of token files."""

    stripe_bytes: int = 16 * 2**20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, object]:
        return {
            "compression": self.compression,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
            # Bit-packed ids contain few long repeats, so higher levels only slow down the write.
            "orc.compression.zstd.level": 1,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.stripe.size": self.stripe_bytes,
            # Rows are large, so check the stripe size more often than the default.
            "orc.rows.between.memory.checks": 100,
            # This file version uses RLE v2, the more compact integer run-length encoding.
            "orc.write.format": "0.12",
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    files: int | None = None,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each text in full, append ``eos_id`` and write a new ORC table to ``path``.

    Documents are sorted by id within each file and across files in filename order. ``files`` sets
    the file count, which otherwise depends on the session's shuffle partitions. Null or empty texts
    are encoded as just ``eos_id``. Document ids are handled as in ``corpus.deduplicate_by_id``,
    other columns are ignored, and empty input gives an empty table. Fails if ``path`` exists.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _ENCODE_BYTES):
            ids = encoder.encode(batch["text"], eos_id).ids
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": ids.lengths,
                    "ids": ids.to_arrow(),
                }
            )

    texts = prepare_texts(docs)
    # Sort before tokenizing, because range partitioning evaluates its input twice.
    partitioned = texts.repartitionByRange(*([files] if files else []), "doc_id")
    encoded = partitioned.sortWithinPartitions("doc_id").mapInArrow(
        encode_batches, TOKEN_SCHEMA
    )
    encoded.write.options(**layout.options()).orc(path)


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    This filter, like any later one on ``doc_id``, is pushed down to ORC indexes and Bloom filters.
    """
    df = spark.read.schema(TOKEN_SCHEMA).orc(path)
    return df if doc_ids is None else df.where(col("doc_id").isin(list(doc_ids)))


def with_token_starts(docs: DataFrame) -> DataFrame:
    """Add ``start``, each document's offset in the global token stream, based on ``n_tokens``."""
    return with_exclusive_running_totals(docs, ["doc_id"], start=col("n_tokens"))
