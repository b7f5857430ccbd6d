"""Rating model tests: holdout accuracy, data leakage, persistence and degenerate inputs."""

import logging
from math import sqrt

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import col, lit, when

from reviewflow.models.holdout import SamplingConfig, train_and_score
from reviewflow.models.rating import ModelSettings, RatingModel
from reviewflow.operators.sampling import with_split
from reviewflow.plans import training
from reviewflow.plans.inputs import read_examples
from reviewflow.plans.shared_sql import (
    EXAMPLES,
    PREDICTIONS,
    RATED,
    RATING,
    term_occurrences_cte,
    tokens,
)
from reviewflow.reporting import create_summary_df
from tests.support.holdout import assert_scored_holdout, balanced_accuracy
from tests.support.odd_rows import make_filler_text
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    sorted_rows,
    sql_rows,
    write_tables,
)

EXAMPLE_IDS_SQL = f"WITH {EXAMPLES} SELECT review_id, rating FROM examples"


def collect_and_validate_holdout(result_df, data_dir, expected_ids_sql=EXAMPLE_IDS_SQL):
    """Check completeness and holdout accuracy, then return the result as a pandas DataFrame."""
    table = result_df.toArrow()
    assert_same_rows(
        table.select(["review_id", "rating"]), run_sql(data_dir, expected_ids_sql)
    )
    result_pdf = table.to_pandas()
    assert_scored_holdout(result_pdf)
    assert balanced_accuracy(result_pdf[result_pdf.split == "test"]) > 0.5
    return result_pdf


def make_examples_df(spark, ratings):
    """Build three examples per rating, using a distinct token for each rating."""
    rows = [
        (rating, make_filler_text(20 + i, f"word{rating}"))
        for rating in ratings
        for i in range(3)
    ]
    return create_summary_df(spark, rows, "rating int, text string")


def test_high_confidence_predictions_are_more_accurate(spark, sample_dir):
    result_pdf = collect_and_validate_holdout(
        training.train_rating_classifier(spark, sample_dir), sample_dir
    )
    test_pdf = result_pdf[result_pdf.split == "test"]
    accuracy = (
        (test_pdf.rating == test_pdf.ml_prediction)
        .groupby(test_pdf.confidence >= 0.8)
        .mean()
    )
    assert accuracy[True] > accuracy[False]


def test_undersampling_balances_only_train_split(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "reviewflow"):
        result_pdf = collect_and_validate_holdout(
            training.train_undersampled(spark, sample_dir), sample_dir
        )
    assert "after under-sampling" in caplog.text
    assert not result_pdf[result_pdf.split == "test"].fitted.any()
    train_by_rating = result_pdf[result_pdf.split == "train"].groupby("rating")
    min_class_size = train_by_rating.size().min()
    assert (train_by_rating.fitted.sum() - min_class_size).abs().max() <= 5 * sqrt(
        min_class_size
    )


def test_class_weights_are_inversely_proportional_to_class_size(spark, sample_dir):
    result_pdf = collect_and_validate_holdout(
        training.train_class_weighted(spark, sample_dir), sample_dir
    )
    assert result_pdf[result_pdf.split == "test"].class_weight.isna().all()
    train_pdf = result_pdf[result_pdf.split == "train"]
    class_size = train_pdf.groupby("rating").rating.transform("size")
    assert train_pdf.class_weight.to_numpy() == pytest.approx(
        len(train_pdf) / (5 * class_size)
    )


def test_summary_and_text_model_accepts_short_summaries(spark, sample_dir):
    expected_ids_sql = f"""
        WITH {RATED} SELECT min(review_id) AS review_id, rating FROM rated
        WHERE summary IS NOT NULL AND len({tokens()}) >= 20 GROUP BY rating, summary, text"""
    collect_and_validate_holdout(
        training.train_summary_and_text(spark, sample_dir), sample_dir, expected_ids_sql
    )


@pytest.mark.parametrize(
    ("job", "prior"),
    [
        (training.train_rating_classifier, 0.9),
        (training.train_undersampled, 0.5),
        (training.train_class_weighted, 0.5),
    ],
)
def test_class_balancing_shifts_prior_for_uninformative_text(
    spark, tmp_path, job, prior
):
    reviews = [
        {
            "review_id": n,
            "score": "5" if n % 10 else "1",
            "text": make_filler_text(20) + "." * n,
        }
        for n in range(1500)
    ]
    result_pdf = job(spark, write_tables(tmp_path, reviews=reviews)).toPandas()
    assert result_pdf.confidence.dropna().to_numpy() == pytest.approx(prior, abs=0.07)


def test_learns_rating_when_only_summary_is_predictive(spark, tmp_path):
    summary_by_score = {"1": "awful", "3": "middling", "5": "wonderful"}
    reviews = [
        {
            "review_id": 10 * n + int(score),
            "score": score,
            "summary": word,
            "text": make_filler_text(20 + n),
        }
        for score, word in summary_by_score.items()
        for n in range(40)
    ]
    result_df = training.train_summary_and_text(
        spark, write_tables(tmp_path, reviews=reviews)
    )
    test_pdf = result_df.where("split = 'test'").toPandas()
    assert len(test_pdf) > 10 and (test_pdf.ml_prediction == test_pdf.rating).all()


def test_undersampled_fit_scans_only_sampled_rows(spark, monkeypatch):
    fit_inputs, original_fit = [], Pipeline.fit
    monkeypatch.setattr(
        Pipeline,
        "fit",
        lambda self, df: fit_inputs.append(df) or original_fit(self, df),
    )
    rating = when(col("id") % 201 == 0, 1).otherwise(5).alias("rating")
    examples_df = spark.range(0, 20_100, 1, 16).select(
        "id", rating, lit("tea").alias("text")
    )
    result_df = train_and_score(
        examples_df, ["id"], ModelSettings((), max_iterations=1), SamplingConfig()
    ).rows
    fitted_count = result_df.where("fitted").count()
    assert spark.read.parquet(*fit_inputs[0].inputFiles()).count() == fitted_count < 250


def test_holdout_rows_do_not_leak_into_training(spark, small_dir):
    examples_df = read_examples(spark, small_dir)
    is_test = col("split") == "test"
    perturbed_df = with_split(examples_df, ["review_id"]).select(
        "review_id",
        when(is_test, 1).otherwise(col("rating")).alias("rating"),
        when(is_test, make_filler_text(30, "great"))
        .otherwise(col("text"))
        .alias("text"),
    )
    baseline_model, perturbed_model = (
        train_and_score(
            df, ["review_id"], ModelSettings((), max_iterations=3)
        ).model.classifier
        for df in (examples_df, perturbed_df)
    )
    assert perturbed_model.parameters(2000) == pytest.approx(
        baseline_model.parameters(2000), abs=1e-6
    )


def test_exported_coefficients_achieve_low_log_loss(spark, sample_dir):
    coefficients_pdf = training.fit_rating_coefficients(spark, sample_dir).toPandas()
    weights = coefficients_pdf.pivot(
        index="bucket", columns="rating", values="coefficient"
    )
    assert list(weights.index) == list(range(-1, 2000)) and np.isfinite(weights).all(
        axis=None
    )

    features_pdf = run_sql(
        sample_dir,
        f"""WITH {RATED}, documents AS (FROM rated WHERE text IS NOT NULL), {term_occurrences_cte("documents")}
        SELECT review_id, rating, -1 AS bucket, 1 AS feature FROM documents
        UNION ALL SELECT review_id, rating, bucket, count(*) * ln(
            ((SELECT count(*) FROM documents) + 1) / (count(*) OVER (PARTITION BY bucket) + 1))
        FROM term_uses GROUP BY review_id, rating, bucket""",
    ).to_pandas()
    contributions = (
        weights.loc[features_pdf.bucket]
        .reset_index(drop=True)
        .mul(features_pdf.feature, axis=0)
    )
    logits = contributions.groupby(features_pdf.review_id).sum().to_numpy()
    ratings = features_pdf.groupby("review_id").rating.first()
    loss = (
        np.logaddexp.reduce(logits, axis=1)
        - logits[np.arange(len(logits)), ratings - 1]
    )
    class_priors = ratings.value_counts(normalize=True)
    assert loss.mean() < 0.6 * -(class_priors * np.log(class_priors)).sum()


def test_tuning_flags_best_hyperparameters(spark, sample_dir):
    rows = training.tune_classifier(spark, sample_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (n, p) for n in (2000, 8000) for p in (0, 0.01, 0.1)
    ]
    assert {row.n_rows for row in rows} == {len(sql_rows(sample_dir, EXAMPLE_IDS_SQL))}
    assert len({row.mean_f1 for row in rows}) == 6
    [best] = [row for row in rows if row.is_best]
    assert best.mean_f1 == max(row.mean_f1 for row in rows) > 0.65


def test_later_run_scores_new_reviews_without_retraining(
    spark, sample_dir, odd_dir, tmp_path
):
    scored = training.score_new_reviews(spark, sample_dir, str(tmp_path)).toArrow()
    messages = run_sql(
        sample_dir,
        f"""SELECT DISTINCT message_id, len({tokens()}) >= 20 AS scorable, {RATING} AS rating, text
        FROM review_feed""",
    )
    assert_same_rows(scored.select([0, 1]), messages.select([0, 1]))
    result_pdf = scored.to_pandas().merge(messages.to_pandas())
    assert result_pdf.ml_prediction.notna().equals(result_pdf.scorable)
    assert result_pdf.confidence.notna().equals(result_pdf.scorable)
    assert result_pdf.groupby("text").confidence.nunique().max() == 1
    assert balanced_accuracy(result_pdf[result_pdf.scorable]) > 0.4

    model_paths = set((tmp_path / "model").rglob("*"))
    assert training.score_new_reviews(spark, odd_dir, str(tmp_path)).count() == 100
    assert set((tmp_path / "model").rglob("*")) == model_paths


def test_explanation_returns_top_term_per_rating(spark, tmp_path):
    word_by_rating = {1: "awful", 3: "middling", 5: "wonderful"}
    reviews = [
        {
            "review_id": 10 * i + rating,
            "score": str(rating),
            "text": f"{word} {make_filler_text(20 + i)}",
        }
        for rating, word in word_by_rating.items()
        for i in range(10)
    ]
    result_df = training.explain_rating_model(
        spark, write_tables(tmp_path, reviews=reviews), count=1
    )
    assert sorted_rows(result_df.select("rating", "top_term", col("effect") > 0)) == [
        (1, "aw", True),
        (3, "middl", True),
        (5, "wonder", True),
    ]


def test_stacking_outperforms_base_model(spark, sample_dir):
    base_predictions_pdf = run_sql(
        sample_dir,
        f"WITH {PREDICTIONS} SELECT review_id, ml_prediction FROM predictions WHERE score > 0",
    ).to_pandas()
    result_pdf = (
        training.train_stacked_ensemble(spark, sample_dir)
        .toPandas()
        .merge(base_predictions_pdf)
    )
    assert len(result_pdf) == len(base_predictions_pdf)
    assert result_pdf.ensemble_prediction.isin(range(1, 6)).equals(
        result_pdf.split == "test"
    )
    test_pdf = result_pdf[result_pdf.split == "test"]
    base_accuracy = (test_pdf.ml_prediction == test_pdf.score).mean()
    assert (
        test_pdf.ensemble_prediction == test_pdf.score
    ).mean() >= base_accuracy + 0.02


def test_stacking_scores_holdout_rows_with_malformed_inputs(spark, odd_dir):
    result_pdf = training.train_stacked_ensemble(spark, odd_dir).toPandas()
    assert len(result_pdf) == 60
    assert result_pdf.ensemble_prediction.isin(range(1, 6)).equals(
        result_pdf.split == "test"
    )


@pytest.mark.parametrize("ratings", [(), (4,), (2, 5)], ids=["none", "one", "two"])
def test_reloaded_model_predicts_only_ratings_seen_in_training(
    spark, tmp_path, ratings
):
    settings = ModelSettings(
        ("the", "it's"), min_tokens=3, n_buckets=64, max_iterations=5
    )
    model = RatingModel.fit(make_examples_df(spark, ratings), settings)
    model.save(spark, str(tmp_path))
    reloaded = RatingModel.load(spark, str(tmp_path))
    assert reloaded.settings == settings
    assert reloaded.coefficients(spark).count() == len(ratings) * 65
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))

    texts = [("word2 " * 20,), ("word5 " * 20,), ("x y",), (None,)]
    input_df = create_summary_df(spark, texts, "text string")
    predictions = sorted_rows(reloaded.predict(input_df))
    assert predictions == sorted_rows(model.predict(input_df))
    expected = {(): [None, None], (4,): [4, 4], (2, 5): [2, 5]}[ratings]
    assert [row[1:3] for row in predictions] == [
        *zip([True] * 2, expected),
        *[(False, None)] * 2,
    ]


@pytest.mark.parametrize(
    "job",
    [
        training.train_undersampled,
        training.train_class_weighted,
        training.train_summary_and_text,
        training.fit_rating_coefficients,
        training.score_new_reviews,
        training.explain_rating_model,
        training.train_stacked_ensemble,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_tuning_on_empty_input_selects_simplest_hyperparameters(spark, empty_dir):
    best_df = training.tune_classifier(spark, empty_dir).where("is_best")
    assert sorted_rows(best_df) == [(2000, 0.0, 0, None, True)]
