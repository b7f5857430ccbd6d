"""Tests for rating model features and fitting: MLlib parity and robustness to very long text."""

import random

import pytest
from pyspark.ml.feature import IDF, VectorAssembler
from pyspark.sql.functions import col, when

from reviewflow.functions.text import extract_terms
from reviewflow.models.rating import ModelSettings, RatingModel
from reviewflow.models.softmax import SoftmaxClassifier
from reviewflow.operators.features import add_term_counts, hash_terms
from reviewflow.reporting import create_summary_df
from reviewflow.sources.scratch import materialize
from tests.support.jobs import run_and_count_jobs
from tests.support.odd_rows import make_filler_text


def make_synthetic_term_counts(spark, settings):
    """Return term counts for synthetic reviews whose words correlate with their rating."""
    rng, rows = random.Random(2), []
    for _ in range(2000):
        rating = rng.choice([1, 3, 5, 5])
        words = [
            f"w{rng.randrange(300) + 40 * rating}" for _ in range(rng.randrange(12))
        ]
        rows.append((rating, " ".join(words[:2]), " ".join(["tea", *words[2:]])))
    reviews_df = create_summary_df(
        spark, rows, "rating int, summary string, text string"
    )
    return materialize(settings.count_terms(reviews_df.coalesce(1)))


def test_term_counts_match_mllib(spark):
    texts = [
        None,
        "",
        "The …",
        "a bb Cats cat HOPING hope x_1 café relational",
        "z" * 999,
    ]
    df = create_summary_df(spark, [(text,) for text in texts], "text string")
    counts_df = add_term_counts(df, ["text"], ["the"], 2000)
    expected_df = hash_terms(df, extract_terms(col("text"), ["the"]), "text_tf", 2000)
    assert counts_df.schema == expected_df.schema
    assert counts_df.collect() == expected_df.collect()


@pytest.mark.parametrize(
    ("penalty", "weight"), [(0.0, None), (0.01, "share"), (5.0, None)]
)
def test_fitted_parameters_match_mllib(spark, penalty, weight):
    settings = ModelSettings((), ("summary", "text"), n_buckets=64, l2_penalty=penalty)
    counts_df = make_synthetic_term_counts(spark, settings).withColumn(
        "share", 2 / col("rating")
    )
    stages = [
        IDF(inputCol="summary_tf", outputCol="first"),
        IDF(inputCol="text_tf", outputCol="second"),
        VectorAssembler(inputCols=["first", "second"], outputCol="features"),
    ]
    expected = SoftmaxClassifier.fit(counts_df, "rating", 20, penalty, stages, weight)
    fitted = RatingModel.fit_counts(counts_df, settings, weight).classifier
    assert fitted.parameters(128) == pytest.approx(expected.parameters(128), abs=1e-8)


def test_fit_converges_despite_long_outlier_review(spark):
    """One word predicts 90% of ratings; an outlier repeating it 1,000 times lowers confidence to 0.8."""
    row_id = col("id")
    settings = ModelSettings((), n_buckets=64)
    text = when(row_id < 0, "tea " + make_filler_text(1000, "awful")).when(
        row_id < 10_000, "tea awful"
    )
    rating = when(
        (row_id >= 0) & ((row_id < 10_000) == (row_id % 10 > 0)), 1
    ).otherwise(5)
    df = spark.range(-1, 20_000, 1, 1).withColumns(
        {"rating": rating, "text": text.otherwise("tea")}
    )
    counts_df = materialize(settings.count_terms(df))
    model, n_jobs = run_and_count_jobs(
        spark, lambda: RatingModel.fit_counts(counts_df, settings)
    )
    scored_df = model.classifier.predict(counts_df.where(row_id.isin(1, 10_001)))
    assert [row.confidence for row in scored_df.collect()] == pytest.approx(
        [0.8, 0.8], abs=0.001
    )
    assert 0 < n_jobs < 25
