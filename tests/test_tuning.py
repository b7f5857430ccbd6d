"""Cross-validation shares data passes across trials and matches independently fitted models."""

import random
import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from reviewflow.models.fold_models import Trial, fit_trials, predict_held_out
from reviewflow.models.rating import ModelSettings, RatingModel
from reviewflow.models.tuning import cross_validate
from reviewflow.sources.scratch import materialize
from tests.support.odd_rows import make_filler_text
from tests.support.tables import sorted_rows

SCHEMA = "id int, fold int, rating int, summary string, text string"


@pytest.fixture(scope="module")
def examples(spark):
    """Build synthetic reviews. All contain "tea", one is long, and only fold 0 has rating 3."""
    rng = random.Random(1)
    rows = [(-1, 0, 3, "", "tea"), (-2, 1, 5, "", "tea " + make_filler_text(300, "w7"))]
    for n in range(300):
        rating = rng.choice([1, 2, 5, 5])
        words = [f"w{rng.randrange(40) + 3 * rating}" for _ in range(rng.randrange(15))]
        rows.append(
            (n, n % 3, rating, " ".join(words[:2]), " ".join(["tea", *words[2:]]))
        )
    return materialize(spark.createDataFrame(rows, SCHEMA).coalesce(2))


def test_spark_job_count_does_not_scale_with_grid_size(spark, examples):
    def count_spark_jobs(penalties):
        sc = spark.sparkContext
        job_group_id = uuid.uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            cross_validate(
                examples, ["id"], ModelSettings((), max_iterations=3), [32], penalties
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group_id))

    assert (
        0 < count_spark_jobs([0.0, 0.01, 0.02, 0.03]) < 1.5 * count_spark_jobs([0.01])
    )


def test_batched_fits_match_independent_fits(spark, examples, monkeypatch):
    monkeypatch.setattr("reviewflow.models.fold_models.MIN_ROWS_PER_TASK", 200)
    monkeypatch.setattr("reviewflow.models.sparse._TILE_ENTRIES", 40)
    settings = ModelSettings((), ("summary", "text"), n_buckets=64)
    counts_df = materialize(settings.count_terms(examples))
    vector_columns = {64: settings.count_columns}
    trials = [Trial(64, 0.0, 0), Trial(64, 0.01, 1), Trial(64, 5.0, 2)]
    models = fit_trials(counts_df, vector_columns, trials, settings.max_iterations)
    predictions = sorted_rows(predict_held_out(counts_df, vector_columns, models))

    for trial_index, trial in enumerate(trials):
        is_held_out = col("fold") == trial.held
        reference_model = RatingModel.fit_counts(
            counts_df.where(~is_held_out),
            replace(settings, l2_penalty=trial.l2_penalty),
        )
        coefficients_pdf = (
            reference_model.coefficients(spark)
            .toPandas()
            .eval("weight = coefficient * idf")
        )
        expected = coefficients_pdf.pivot(
            index="bucket", columns="rating", values="weight"
        )
        weights = models.weights[trial_index][
            :, np.isin(models.classes, expected.columns)
        ]
        assert np.roll(weights, 1, axis=0) == pytest.approx(
            expected.to_numpy(), abs=1e-6
        )
        scored_df = reference_model.classifier.predict(
            counts_df.where(is_held_out)
        ).select("rating", "ml_prediction")
        assert [row[1:] for row in predictions if row[0] == trial_index] == sorted_rows(
            scored_df
        )


@pytest.mark.parametrize(("n_rows", "mean_f1"), [(1, 0.0), (30, 1.0)])
def test_degenerate_folds_are_still_evaluated(spark, n_rows, mean_f1):
    df = spark.range(n_rows).withColumns({"rating": lit(4), "text": lit("the")})
    cv_results = cross_validate(df, ["id"], ModelSettings(("the",)), [8], [0.0])
    assert cv_results == [(8, 0.0, n_rows, mean_f1)]
