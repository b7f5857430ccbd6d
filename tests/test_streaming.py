"""Streaming output is correct regardless of arrival order, batch size or crash recovery."""

import os
import random
import time
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from reviewflow.models.rating import RatingModel
from reviewflow.operators.preprocessing import with_rating
from reviewflow.plans.inputs import read_messages
from reviewflow.sources.partitioned import PartitionedTable
from reviewflow.sources.review_csv import read_folder_cells
from reviewflow.streaming import cascade, ingest, monitoring, results_sql, scoring
from tests.support.odd_rows import CSV_FILES, NOON, EDGE_CASE_TABLES
from tests.support.tables import assert_same_rows, run_sql, sorted_rows, write_tables

EXPECTED_SQL = {
    ingest.stream_preprocess_reviews: results_sql.TRAINING_EXAMPLES,
    scoring.stream_idf_update: results_sql.UPDATED_BUCKET_WEIGHTS,
    monitoring.stream_daily_class_counts: results_sql.DAILY_CLASS_COUNTS,
    monitoring.stream_accuracy_monitor: results_sql.DAILY_ACCURACY,
    cascade.stream_cascade: results_sql.TIMELY_SECOND_OPINIONS,
}
STREAMING_TABLES = ("review_feed", "scored_reviews", "model_replies")
ONE_FILE = 1

parametrize_streaming_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL, ids=lambda job: job.__name__
)


def simulate_crash_before_last_commit(output_dir):
    """Delete the last checkpoint commit, as if the job crashed after writing its last batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def backdate(files):
    """Set file timestamps to a year ago to simulate moved or restored files."""
    for file in files:
        os.utime(file, (time.time() - 365 * 86_400,) * 2)


def run_out_of_order_with_crash(spark, job, tmp_path):
    """Run a job on shuffled edge-case tables, crashing before a third batch of backdated files."""
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shuffled = {
        name: random.Random(name).sample(
            EDGE_CASE_TABLES[name], len(EDGE_CASE_TABLES[name])
        )
        for name in STREAMING_TABLES
    }
    batch_1, batch_2, batch_3 = (
        {name: shuffled[name][i::3] for name in STREAMING_TABLES} for i in range(3)
    )
    write_tables(data_dir, **EDGE_CASE_TABLES | batch_1)
    write_tables(data_dir, **batch_2)
    job(spark, str(data_dir), str(output_dir), batch_bytes=ONE_FILE)
    simulate_crash_before_last_commit(output_dir)
    # Also duplicate the stored reviews to detect whether a later run rereads them.
    existing_files = set(data_dir.glob("*/*"))
    write_tables(data_dir, **batch_3, reviews=EDGE_CASE_TABLES["reviews"])
    backdate(set(data_dir.glob("*/*")) - existing_files)
    return job(spark, str(data_dir), str(output_dir), batch_bytes=ONE_FILE)


@parametrize_streaming_jobs
@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_stream_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), run_sql(data_dir, EXPECTED_SQL[job]))


@parametrize_streaming_jobs
def test_stream_handles_out_of_order_data_and_crash_recovery(
    spark, odd_dir, tmp_path, job
):
    assert_same_rows(
        run_out_of_order_with_crash(spark, job, tmp_path),
        run_sql(odd_dir, EXPECTED_SQL[job]),
    )


def make_low_confidence_review(review_id, scored_at):
    """Build a scored review with confidence low enough to be escalated to the LLM."""
    return {"review_id": review_id, "probability": [0.2] * 5, "scored_at": scored_at}


def test_late_reply_rewrites_only_affected_bucket(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    midnight = datetime(2024, 1, 2)

    def run_cascade(**new_rows):
        result_df = cascade.stream_cascade(
            spark, write_tables(data_dir, **new_rows), str(output_dir)
        )
        return sorted_rows(result_df.select("review_id", "llm_prediction"))

    def make_reply(reply_id, label):
        base_fields = {
            "review_id": 0,
            "model_name": "sentiment",
            "replied_at": midnight,
        }
        return base_fields | {"reply_id": reply_id, "reply": label}

    reviews = [
        make_low_confidence_review(i, midnight + timedelta(i % 2 * 5, minutes=-30))
        for i in range(80)
    ]
    assert run_cascade(scored_reviews=reviews, model_replies=[make_reply(8, "2")])[
        :2
    ] == [(0, 2), (1, None)]
    initial_dirs = set((output_dir / "ratings").glob("rows/*/folder=*"))
    assert len(initial_dirs) == 2 * cascade.BUCKETS_PER_DAY
    updated_rows = run_cascade(model_replies=[make_reply(7, "4")])
    assert updated_rows == run_cascade() == [(i, None if i else 4) for i in range(80)]
    assert (
        len(set((output_dir / "ratings").glob("rows/*/folder=*")) - initial_dirs) == 1
    )


def test_backlog_is_compacted_and_not_joined_after_every_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(cascade, "MAX_FOLDERS", 2)
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    for review_id in range(7):
        write_tables(
            data_dir, scored_reviews=[make_low_confidence_review(review_id, NOON)]
        )
    result_df = cascade.stream_cascade(
        spark, str(data_dir), str(output_dir), batch_bytes=ONE_FILE, buckets_per_day=1
    )
    assert result_df.count() == 7
    assert len(list((output_dir / "ratings" / "rows").iterdir())) == 4
    [folders] = PartitionedTable(
        spark, str(output_dir / "events"), "part bigint"
    ).folders.values()
    assert len(folders) <= 2


def test_streaming_predictions_match_saved_model(spark, odd_dir, tmp_path):
    routed_df = run_out_of_order_with_crash(
        spark, scoring.stream_score_reviews, tmp_path
    )
    output_dir = tmp_path / "output"
    assert len(list((output_dir / "model").iterdir())) == 1
    expected_df = RatingModel.load(spark, str(output_dir / "model")).predict(
        read_messages(spark, odd_dir)
    )
    route = when(col("confidence") >= 0.8, "high").otherwise("low")
    assert_same_rows(routed_df, expected_df.drop("text").withColumn("route", route))
    route_partitions = {path.name for path in (output_dir / "rows").glob("route=*")}
    assert route_partitions == {"route=high", "route=low"}


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "output"
    input_dir.mkdir()

    def write_and_ingest(file_indices):
        for index in file_indices:
            file = input_dir / f"export [{index}] 100%.csv"
            file.write_bytes(CSV_FILES[index].encode())
            backdate([file] if index % 2 else [])
        return ingest.stream_review_folder(
            spark, str(input_dir), str(output_dir), batch_bytes=500
        )

    assert write_and_ingest([]).collect() == []
    write_and_ingest(range(0, len(CSV_FILES), 2))
    simulate_crash_before_last_commit(output_dir)
    result_df = write_and_ingest(range(1, len(CSV_FILES), 2))
    assert_same_rows(
        result_df,
        with_rating(read_folder_cells(spark, str(input_dir))).select(result_df.columns),
    )


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="scored_reviews"):
        monitoring.stream_accuracy_monitor(spark, str(tmp_path))


def test_stream_preserves_session_config_and_stops_queries(spark, small_dir):
    original_conf = spark.conf.getAll
    monitoring.stream_accuracy_monitor(spark, small_dir)
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []
