"""Count keys across texts, and sum their values per text from a lookup table of any size.

Keys are words or byte n-grams and are heavily skewed, so frequent keys are broadcast and summed
map-side. Only occurrences of the remaining keys are shuffled, which avoids hot keys.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, zeroifnull

from reviewflow.llm.arrays import Ragged, coalesce_batches
from reviewflow.llm.texts import text_batches
from reviewflow.sources.scratch import stage

FREQUENT_BYTES = 64 * 2**20

_BATCH_BYTES = 3 * 2**19
_COUNTS_BYTES = 16 * 2**20

# Maps a batch of texts to one list of keys per text.
KeyExtractor = Callable[[pa.Array], pa.ListArray]


def count_keys(
    texts: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Return ``key`` and ``count`` over the ``text`` column, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_counts = (
            pa.RecordBatch.from_struct_array(
                pc.value_counts(extract_keys(batch["text"]).values)
            )
            for batch in text_batches(batches, _BATCH_BYTES)
        )
        for table in coalesce_batches(batch_counts, _COUNTS_BYTES):
            merged = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            yield from merged.rename_columns(
                {"values": "key", "counts_sum": "count"}
            ).to_batches()

    partial_counts = texts.select("text").mapInArrow(
        count_partition, f"key {key_type}, count bigint"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def is_frequent(entry_bytes: Column, total_count: int, budget_bytes: int) -> Column:
    """Return whether a key's relative frequency is at least its fraction of the byte budget.

    Relative frequencies sum to one, so all qualifying keys together fit within the budget.
    """
    return col("count") >= entry_bytes * (total_count / budget_bytes)


def sum_per_text(
    texts: DataFrame,
    extract_keys: KeyExtractor,
    frequent_keys: DataFrame,
    with_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``doc_id``, ``n_keys`` and the sum of each value column over the text's keys.

    ``frequent_keys`` has ``key`` and the value columns, as doubles, for keys that pass
    ``is_frequent``. ``with_values`` adds the same columns to a DataFrame of all remaining key
    occurrences, including unknown keys.
    """
    value_cols = [name for name in frequent_keys.columns if name != "key"]
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        frequent_keys.toArrow().combine_chunks()
    )

    def sum_frequent_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Rare keys get index -1, which selects the appended zero and leaves the sum unchanged.
        values = {
            name: np.append(broadcast_lookup.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in text_batches(batches, _BATCH_BYTES):
            keys = extract_keys(batch["text"])
            offsets = keys.offsets.to_numpy().astype(np.int64)
            indices = (
                pc.index_in(keys.values, broadcast_lookup.value["key"])
                .fill_null(-1)
                .to_numpy()
            )
            sums = {
                name: Ragged(values[name][indices], offsets).reduce(np.add)
                for name in value_cols
            }
            rare_positions = np.flatnonzero(indices < 0)
            rare_offsets = pa.array(
                np.searchsorted(rare_positions, offsets), pa.int32()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_keys": np.diff(offsets),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, keys.values.take(rare_positions)
                    ),
                    **sums,
                }
            )

    key_type = frequent_keys.schema["key"].dataType.simpleString()
    fields = ["doc_id bigint", "n_keys bigint", f"rare array<{key_type}>"]
    partial_sums = stage(
        texts.mapInArrow(
            sum_frequent_values, ", ".join(fields + [f"{c} double" for c in value_cols])
        )
    )
    rare_occurrences = with_values(
        partial_sums.select("doc_id", explode("rare").alias("key"))
    )
    # Decimal addition is order-independent, so identical texts get identical sums.
    rare_sums = rare_occurrences.groupBy("doc_id").agg(
        *(
            F.sum(col(name).cast("decimal(18,14)")).alias(f"rare_{name}")
            for name in value_cols
        )
    )
    sums = [
        (col(c) + zeroifnull(col(f"rare_{c}").cast("double"))).alias(c)
        for c in value_cols
    ]
    return partial_sums.join(rare_sums, "doc_id", "left").select(
        "doc_id", "n_keys", *sums
    )
