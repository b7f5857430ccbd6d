"""Tests that splits and samples are complete, unbiased and independent of row order and partitioning."""

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql.functions import col, desc

from reviewflow.operators.sampling import (
    class_sizes,
    is_imbalanced,
    mark_exact_undersampled,
    mark_undersampled,
    with_split,
)
from reviewflow.plans import balance
from reviewflow.plans.shared_sql import RATED, RATING
from tests.support.tables import assert_same_rows, run_sql


def make_labelled_df(spark, sizes):
    """Build a DataFrame of ``id`` and ``label`` with ``sizes[k]`` rows for label k."""
    boundaries = [sum(sizes[: k + 1]) for k in range(len(sizes))]
    label = sum((col("id") >= boundary).cast("int") for boundary in boundaries)
    return spark.range(boundaries[-1]).withColumn("label", label)


def count_sampled_by_label(marked_df):
    """Return the number of sampled rows per label."""
    return list(class_sizes(marked_df.where("kept"), "label").values())


def test_split_ratio_holds_overall_per_score_and_per_id_range(spark, data_dir):
    result_df = balance.split_train_test(spark, data_dir)
    expected = run_sql(data_dir, "SELECT review_id, score FROM reviews")
    assert_same_rows(result_df.drop("split"), expected)
    rows = sorted(result_df.collect())
    scores = {row.score for row in rows}
    by_score = [[row for row in rows if row.score == score] for score in scores]
    for group in [rows, rows[: len(rows) // 2], rows[len(rows) // 2 :], *by_score]:
        split_counts = Counter(row.split for row in group)
        assert split_counts["train"] + split_counts["test"] == len(group)
        assert abs(split_counts["train"] - 0.8 * len(group)) <= 2 * sqrt(len(group))


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: with_split(df, ["id"], seed=seed),
        lambda df, seed: mark_undersampled(df, "label", ["id"], seed=seed),
        lambda df, seed: mark_exact_undersampled(df, "label", "id", seed),
    ],
    ids=["split", "undersample", "equal_classes"],
)
def test_sampling_depends_on_seed_not_row_order_or_partitioning(spark, draw):
    df = make_labelled_df(spark, [2000, 50])
    baseline = set(draw(df, 42).collect())
    assert set(draw(df.orderBy(desc("id")).repartition(3), 42).collect()) == baseline
    assert set(draw(df, 43).collect()) != baseline


def test_imbalance_threshold_is_inclusive():
    assert is_imbalanced({1: 200, 2: 10})
    assert not any(map(is_imbalanced, [{1: 199, 2: 10}, {1: 5}, {}]))


def test_undersampling_training_set_is_independent_of_split(spark):
    train_df = with_split(
        make_labelled_df(spark, [200_000, 20_000, 5_000]), ["id"]
    ).where("split = 'train'")
    *majority_counts, minority_count = count_sampled_by_label(
        mark_undersampled(train_df, "label", ["id"])
    )
    assert minority_count == class_sizes(train_df, "label")[2]
    assert majority_counts == pytest.approx(
        [minority_count] * 2, abs=5 * sqrt(minority_count)
    )


def test_each_table_is_undersampled_only_if_imbalanced(spark, data_dir):
    result_df = balance.undersample_if_imbalanced(spark, data_dir)
    expected_sql = f"""
        WITH {RATED} SELECT 'reviews' AS table_name, review_id AS row_id, rating FROM rated
        UNION SELECT 'review_feed', message_id, {RATING} AS r
        FROM review_feed WHERE r IS NOT NULL"""
    assert_same_rows(result_df.drop("kept"), run_sql(data_dir, expected_sql))
    for _, table in result_df.toPandas().groupby("table_name"):
        sizes = table.groupby("rating").size()
        sampled_counts = table.groupby("rating").kept.sum()
        if sizes.max() < 20 * sizes.min():
            assert table.kept.all()
        else:
            assert sampled_counts[sizes.idxmin()] == sizes.min()
            assert (sampled_counts - sizes.min()).abs().max() <= 5 * sqrt(sizes.min())


@pytest.mark.parametrize(
    "sizes", [[30_000, 1, 7], [500, 500], [10_000, 9_999, 3_333], [4]]
)
def test_exact_undersampling_produces_equal_class_sizes(spark, sizes):
    marked_df = mark_exact_undersampled(make_labelled_df(spark, sizes), "label", "id")
    assert count_sampled_by_label(marked_df) == [min(sizes)] * len(sizes)


def test_exact_undersampling_is_uniform_within_each_class(spark, data_dir):
    result = balance.undersample_equal_classes(spark, data_dir).toArrow()
    expected = run_sql(data_dir, f"WITH {RATED} SELECT review_id, rating FROM rated")
    assert_same_rows(result.drop_columns("kept"), expected)
    classes = result.to_pandas().sort_values("review_id").groupby("rating")
    minority_count = classes.size().min()
    for _, rows in classes:
        assert rows.kept.sum() == minority_count
        assert abs(rows.kept[: len(rows) // 2].sum() - minority_count / 2) <= 3 * sqrt(
            minority_count
        )


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="too many"):
        class_sizes(spark.range(1001), "id")
    with pytest.raises(ValueError, match="train_share"):
        with_split(spark.range(1), ["id"], 80)
