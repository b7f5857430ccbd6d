"""Tests for scratch storage, versioned tables and jobs that write output."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import assert_true, col

from reviewflow.operators.edits import upsert_reviews
from reviewflow.plans.cascade import route_by_confidence
from reviewflow.plans.cleaning import preprocess_any_table, prune_null_columns_and_rows
from reviewflow.plans.features import tfidf_new_reviews
from reviewflow.plans.ingest import upsert_review_edits
from reviewflow.plans.ingest_sql import CURRENT_REVIEWS
from reviewflow.sources.journal import Journal
from reviewflow.sources.partitioned import PartitionedTable
from reviewflow.sources.scratch import materialize, get_shared_folder, store
from reviewflow.sources.tables import read_table
from reviewflow.sources.versioned import VersionedTable
from tests.support.odd_rows import NOON, EDGE_CASE_TABLES, make_filler_text
from tests.support.tables import assert_same_rows, run_sql, sorted_rows, write_tables


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "local-cluster[2,1,1024]", "k8s://https://localhost"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_existing_data_is_never_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_versions_can_be_read_as_snapshots_or_appends(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "id bigint")
    assert sorted_rows(table.latest()) == sorted_rows(table.read_all()) == []
    table.write(spark.range(1))
    table.write(spark.range(1, 3))
    table.write(spark.range(1, 3), version=1)
    assert sorted_rows(table.read(0)) == [(0,)]
    assert sorted_rows(table.latest()) == [(1,), (2,)]
    assert sorted_rows(table.read_all()) == [(0,), (1,), (2,)]


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert journal.latest() is None
    for number in range(1, 20):
        journal.add({"number": number})
        assert (journal.count(), journal.latest()) == (number, {"number": number})


def test_partitions_are_appended_and_overwritten_independently(spark, tmp_path):
    def open_table():
        return PartitionedTable(spark, str(tmp_path), "id bigint, part bigint")

    def make_df(start, end):
        return spark.range(start, end).withColumn("part", col("id") % 2 - 1)

    assert sorted_rows(open_table().read()) == []
    open_table().append(make_df(0, 4), step=1)
    open_table().replace(make_df(7, 8))
    open_table().append(make_df(8, 9))
    with pytest.raises(Exception, match="disk full"):
        open_table().replace(
            make_df(0, 9).where(assert_true(col("id") < 5, "disk full").isNull())
        )
    open_table().compact(max_folders=1)
    assert sorted_rows(open_table().read()) == [(0, -1), (2, -1), (7, 0), (8, -1)]
    assert sorted_rows(open_table().read([0, 5])) == [(7, 0)]
    assert open_table().notes == {"step": 1} and list(
        map(len, open_table().folders.values())
    ) == [1, 1]


def test_reads_ignore_failed_and_uncommitted_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.write(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        table.write(
            spark.range(2).where(assert_true(col("id") < 1, "disk full").isNull())
        )
    table.write(spark.range(5, 6))
    (Path(table.versions()[1].removeprefix("file:")) / "_SUCCESS").unlink()
    assert sorted_rows(table.read_all()) == [(0,)]

    table.write(spark.range(8, 9))
    assert sorted_rows(table.read_all()) == [(0,), (8,)]


def test_upsert_is_idempotent(spark, odd_dir, tmp_path):
    first_df = upsert_review_edits(spark, odd_dir, str(tmp_path))
    files = set(tmp_path.rglob("*"))
    assert_same_rows(upsert_review_edits(spark, odd_dir, str(tmp_path)), first_df)
    assert set(tmp_path.rglob("*")) == files
    second_df = upsert_reviews(first_df, read_table(spark, odd_dir, "review_feed"))
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))


def test_incremental_upserts_accumulate_and_rewrite_only_affected_buckets(
    spark, odd_dir, tmp_path
):
    def upsert(name, **tables):
        data_dir = write_tables(tmp_path / name, **tables)
        return upsert_review_edits(
            spark, data_dir, str(tmp_path / "current"), rows_per_bucket=40
        )

    feed = EDGE_CASE_TABLES["review_feed"]
    upsert("first", reviews=EDGE_CASE_TABLES["reviews"], review_feed=feed[1::3])
    upsert("second", review_feed=feed[2::3])
    assert_same_rows(
        upsert("third", review_feed=feed[::3]), run_sql(odd_dir, CURRENT_REVIEWS)
    )

    dirs_before = set(tmp_path.glob("current/rows/*/folder=*"))
    current_df = upsert(
        "fourth", review_feed=[{"message_id": 1, "sent_at": NOON, "review_id": -5}]
    )
    assert (
        len(dirs_before) > 4
        and len(set(tmp_path.glob("current/rows/*/folder=*")) - dirs_before) == 1
    )
    assert_same_rows(
        current_df.where("review_id <> -5"), run_sql(odd_dir, CURRENT_REVIEWS)
    )


def test_mostly_null_column_does_not_affect_null_filtering_or_deduplication(
    spark, tmp_path
):
    feed = [
        {
            "message_id": n,
            "profile_name": "",
            "score": "5",
            "text": make_filler_text(20 + n // 2),
        }
        | ({"summary": "rare"} if n == 1 else {})
        for n in range(10)
    ]
    data_dir = write_tables(tmp_path / "data", review_feed=feed)
    result_df = preprocess_any_table(spark, data_dir, str(tmp_path / "out"))
    retained_columns = ["profile_name", "score", "text"]
    assert [row[:2] for row in sorted_rows(result_df)] == [
        (n, retained_columns) for n in range(0, 10, 2)
    ]
    assert spark.read.parquet(str(tmp_path / "out")).columns[1:5] == [
        *retained_columns,
        "text_tokens",
    ]

    write_tables(
        tmp_path / "data", review_feed=[{"message_id": n} for n in range(10, 40)]
    )
    no_text_df = preprocess_any_table(spark, data_dir)
    assert (no_text_df.dtypes, no_text_df.collect()) == (result_df.dtypes, [])


def test_saved_idf_weights_are_applied_without_stored_reviews(spark, odd_dir, tmp_path):
    expected_df = tfidf_new_reviews(spark, odd_dir, str(tmp_path / "weights"))
    feed_only_dir = write_tables(
        tmp_path / "data", **EDGE_CASE_TABLES | {"reviews": []}
    )
    assert_same_rows(
        tfidf_new_reviews(spark, feed_only_dir, str(tmp_path / "weights")), expected_df
    )


def test_pruned_table_contains_only_retained_columns(spark, odd_dir, tmp_path):
    prune_null_columns_and_rows(spark, odd_dir, str(tmp_path / "pruned"))
    output_df = spark.read.parquet(str(tmp_path / "pruned"))
    assert (
        "product_id" in output_df.columns
    ), "a null share of exactly 0.7 keeps the column"
    assert "user_id" not in output_df.columns
    assert 0 < output_df.count() == output_df.dropna().count()


def test_output_is_partitioned_by_route(spark, odd_dir, tmp_path):
    routed_df = route_by_confidence(spark, odd_dir, str(tmp_path / "routes"))
    for route in ("high", "low"):
        partition_df = spark.read.parquet(str(tmp_path / "routes" / f"route={route}"))
        assert_same_rows(
            partition_df, routed_df.where(col("route") == route).drop("route")
        )
