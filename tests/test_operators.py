"""Tests for cleaning, feature, metric and join operators on tables other than the stored reviews."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF
from pyspark.sql.functions import asc, col, when

from reviewflow.operators.cleaning import (
    cast_column,
    drop_columns,
    deduplicate_rows,
    prune_nulls,
)
from reviewflow.operators.features import add_term_counts, fit_idf
from reviewflow.operators.metrics import classification_metrics
from reviewflow.operators.scaling import join_lookup, top_n_per_group
from reviewflow.plans.cleaning import preprocess_reviews
from reviewflow.plans.inputs import read_documents, read_predictions
from reviewflow.reporting import create_summary_df
from tests.support.odd_rows import NAN
from tests.support.tables import assert_same_rows, sorted_rows


def test_drop_columns_ignores_unknown_columns(spark):
    df = create_summary_df(spark, [(1, "a")], "Score int, Text string")
    assert drop_columns(df, ["score", "Nowhere"]).columns == ["Text"]


def test_cast_truncates_fractions_and_returns_null_for_invalid_values(spark):
    df = create_summary_df(spark, [(4.9,), (1e7,), (1e99,), (NAN,)], "score double")
    cast_df = cast_column(cast_column(df, "score", "int"), "score", "string")
    assert sorted_rows(cast_df) == [("10000000",), ("4",), (None,), (None,)]
    with pytest.raises(ValueError, match="float"):
        cast_column(df, "score", "float")


def test_null_fractions_are_computed_before_pruning(spark):
    rows = [(i, None if i < 7 else i, None if i > 1 else i, NAN) for i in range(10)]
    df = create_summary_df(
        spark, rows, "id int, `seven.tenths` int, eight_tenths int, nan double"
    )
    pruned_df = prune_nulls(df)
    assert pruned_df.columns == ["id", "seven.tenths", "nan"]
    assert sorted(row.id for row in pruned_df.collect()) == [7, 8, 9]


def test_deduplication_uses_all_columns_and_treats_nulls_as_equal(spark):
    rows = [(5, "a"), (5, "a"), (5, "A"), (None, None), (None, None)]
    df = create_summary_df(spark, rows, "n int, t string")
    assert sorted_rows(deduplicate_rows(df)) == [
        (5, "A", 1),
        (5, "a", 2),
        (None, None, 2),
    ]


def test_preprocessing_enforces_min_tokens_on_every_text_column(spark, odd_dir):
    rows = preprocess_reviews(spark, odd_dir, ("summary", "text")).collect()
    assert rows
    for row in rows:
        assert min(len(row.summary_tokens), len(row.text_tokens)) >= 20
        assert len(row.summary_tokens_stemmed) == len(row.summary_tokens_clean)


def test_idf_matches_mllib(spark, small_dir):
    counts_df = add_term_counts(read_documents(spark, small_dir), ["text"], ["the"], 64)
    weights = fit_idf(counts_df, "text_tf", 64).orderBy("bucket").collect()
    expected = IDF(inputCol="text_tf", outputCol="features").fit(counts_df)
    assert [row.doc_freq for row in weights] == expected.docFreq
    assert [row.idf for row in weights] == pytest.approx(expected.idf.toArray())


def test_classification_metrics_match_mllib(spark, sample_dir):
    predictions_df = read_predictions(spark, sample_dir).dropna(
        subset=["score", "ml_prediction"]
    )
    metrics = classification_metrics(predictions_df, "score", "ml_prediction").first()
    eval_df = predictions_df.selectExpr(
        "double(score) label", "double(ml_prediction) prediction"
    )
    names = ["accuracy", "f1", "weightedPrecision", "weightedRecall"]
    expected = [
        MulticlassClassificationEvaluator(metricName=n).evaluate(eval_df) for n in names
    ]
    assert metrics[2:] == pytest.approx(expected)


def test_null_prediction_counts_as_incorrect_without_lowering_precision(spark):
    df = create_summary_df(
        spark, [(1, 1), (2, 2), (5, 5), (5, None)], "label int, guess int"
    )
    assert classification_metrics(df, "label", "guess").first() == pytest.approx(
        (4, 1, 0.75, 5 / 6, 1.0, 0.75)
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1, 2_000, 10**6], ids=["none", "common", "all"]
)
def test_join_lookup_matches_inner_join_at_any_broadcast_threshold(
    spark, broadcast_bytes
):
    word = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500).cast("string")
    occurrences_df = spark.range(3000).withColumn("word", word)
    vocabulary_df = spark.range(400).selectExpr(
        "string(id) AS word", "id * 2 AS number"
    )
    joined_df = join_lookup(occurrences_df, vocabulary_df, "word", broadcast_bytes)
    assert_same_rows(joined_df, occurrences_df.join(vocabulary_df, "word"))


def test_top_n_rejects_n_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        top_n_per_group(spark.range(1), "id", [asc("id")], 1001, "place")
