"""Tests for running totals, semi/anti joins and partitioning by key, using large-table query plans."""

import pytest
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id, when

from reviewflow.operators.running_totals import with_exclusive_running_totals
from reviewflow.operators.scaling import (
    partition_and_split_hot_keys,
    semi_join_ids,
    anti_join_ids,
)
from tests.support.settings import session_settings
from tests.support.tables import sorted_rows


def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    df = spark.range(200).withColumn("scope", col("id") % 3)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        global_df = with_exclusive_running_totals(
            df, [desc("id")], ids=col("id"), rank=lit(1)
        )
        grouped_df = with_exclusive_running_totals(
            df, ["id"], within=["scope"], rank=lit(1)
        )
    assert sorted_rows(global_df) == [
        (n, n % 3, sum(range(n + 1, 200)), 199 - n) for n in range(200)
    ]
    assert sorted_rows(grouped_df) == [(n, n % 3, n // 3) for n in range(200)]


@pytest.mark.parametrize("limit", [2, 3])
def test_ids_are_broadcast_only_within_limit(spark, monkeypatch, capsys, limit):
    monkeypatch.setattr("reviewflow.operators.scaling.MAX_BROADCAST_IDS", limit)
    df, ids_df = spark.range(6), spark.range(0, 6, 2)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        semi_join_ids(df, ids_df).explain()
        assert sorted_rows(semi_join_ids(df, ids_df)) == [(0,), (2,), (4,)]
        assert sorted_rows(anti_join_ids(df, ids_df)) == [(1,), (3,), (5,)]
    assert ("Broadcast" in capsys.readouterr().out) == (limit == 3)


@pytest.mark.parametrize("n_rows", [2_000, 8_000])
def test_regular_partitions_stay_bounded_as_skewed_input_grows(spark, n_rows):
    key = when(col("id") % 5 == 0, -1).otherwise(floor(col("id") / 5))
    df = spark.range(0, n_rows, 1, 4).withColumn("key", key)
    regular_df, hot_key_df = partition_and_split_hot_keys(
        df, "key", df.groupBy("key").count(), 200
    )

    def get_partition_sizes(subset_df):
        return [
            size
            for _, size in subset_df.groupBy(spark_partition_id()).count().collect()
        ]

    sizes = get_partition_sizes(regular_df)
    assert sum(sizes) == n_rows * 4 // 5 and max(sizes) < 2 * 200
    assert get_partition_sizes(hot_key_df) == [n_rows // 5 // 4] * 4
