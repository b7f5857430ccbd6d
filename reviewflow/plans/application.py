"""End-to-end pipeline from CSV records to rating predictions and quality reports."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, sha2, struct, to_json, when

from reviewflow.functions.confidence import CONFIDENCE_THRESHOLD, is_confident
from reviewflow.functions.text import build_model_input, normalize
from reviewflow.models.holdout import SamplingConfig, train_and_score
from reviewflow.models.rating import ModelSettings, RatingModel
from reviewflow.operators.cascade import Scorer, relabel, summarize_routes
from reviewflow.operators.cleaning import log_null_ratios
from reviewflow.operators.labels import STAR_LABELS, LabelScheme
from reviewflow.operators.metrics import (
    class_accuracy,
    classification_metrics,
    stack_predictions,
)
from reviewflow.operators.preprocessing import clean_examples
from reviewflow.operators.resumable import make_resumable_scorer
from reviewflow.plans.inputs import default_scorer, read_deliveries, read_messages
from reviewflow.plans.training import saved_rating_model
from reviewflow.reporting import log_report
from reviewflow.sources.csv_files import read_named_cells
from reviewflow.sources.filesystem import glob_paths
from reviewflow.sources.review_csv import parse_delivery_cells
from reviewflow.sources.scratch import materialize, resolve_output_folder, store
from reviewflow.sources.tables import read_stop_words
from reviewflow.sources.versioned import publish


class RatingRun(NamedTuple):
    """Model, predictions and reports returned by :func:`rate_reviews`."""

    model: RatingModel
    predictions: DataFrame
    routes: DataFrame
    quality: DataFrame
    quality_by_rating: DataFrame


def rate_reviews(
    reviews: DataFrame,
    settings: ModelSettings,
    scorer: Scorer,
    output_dir: str | None = None,
    sampling: SamplingConfig = SamplingConfig(),
    threshold: float = CONFIDENCE_THRESHOLD,
    labels: LabelScheme = STAR_LABELS,
) -> RatingRun:
    """Clean raw reviews, train a model, score the test split and relabel low-confidence rows.

    ``reviews`` must contain the text columns in ``settings`` and ``score``, which ``labels`` maps
    to ``rating``. Scorer results are committed to ``output_dir`` incrementally, so an interrupted
    run can resume without rescoring. Predictions are written to the same directory with the
    scorer's raw responses and errors. The reports cover the test split: row counts per route, and
    metrics before and after relabelling.
    """
    run_dir = resolve_output_folder(reviews.sparkSession, output_dir, "ratings")
    path = f"{run_dir}/predictions"
    if glob_paths(reviews.sparkSession, path):
        raise FileExistsError(f"{path} is left from an earlier run")

    labelled_df = _select_labelled_texts(reviews, settings, labels)
    examples_df = clean_examples(
        labelled_df, settings.long_columns, min_tokens=settings.min_tokens
    )
    model, scored_df = train_and_score(
        examples_df, labelled_df.columns, settings, sampling
    )

    is_test = col("split") == "test"
    scorer_columns = {
        "text_col": build_model_input(
            {name: normalize(col(name)) for name in settings.text_columns}
        ),
        "example": sha2(to_json(struct(*labelled_df.columns)), 256),
    }
    second_stage = labels.adapt(
        make_resumable_scorer(scorer, f"{run_dir}/answers", "example")
    )
    first_stage_df = materialize(scored_df.where(is_test)).withColumns(scorer_columns)
    relabelled_df = relabel(first_stage_df, second_stage, threshold)
    combined_df = scored_df.where(~is_test).unionByName(
        relabelled_df, allowMissingColumns=True
    )
    predictions_df = store(combined_df.drop(*scorer_columns), path)

    test_df = predictions_df.where(is_test)
    stages = {"before": col("ml_prediction"), "after": col("llm_prediction")}
    stacked_df = stack_predictions(test_df, stages, "relabelling")
    return RatingRun(
        model,
        predictions_df,
        summarize_routes(test_df, "rating", threshold),
        classification_metrics(stacked_df, "rating", "prediction", by=["relabelling"]),
        class_accuracy(stacked_df, "rating", "prediction", by=["relabelling"]),
    )


def rate_csv_files(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    settings: ModelSettings,
    scorer: Scorer,
    label_column: str = "score",
    sampling: SamplingConfig = SamplingConfig(),
    threshold: float = CONFIDENCE_THRESHOLD,
    labels: LabelScheme = STAR_LABELS,
) -> RatingRun:
    """Run :func:`rate_reviews` on a CSV file or directory, save the model and log the reports.

    Columns are matched by ``plain_name`` against each file's header; other columns are dropped.
    """
    raw_df = read_named_cells(spark, csv_path, [label_column, *settings.text_columns])
    reviews_df = raw_df.toDF("score", *settings.text_columns)
    log_null_ratios(_select_labelled_texts(reviews_df, settings, labels))
    run = rate_reviews(
        reviews_df, settings, scorer, output_dir, sampling, threshold, labels
    )
    run.model.save(spark, f"{output_dir}/model")
    log_reports(run)
    return run


def log_reports(run: RatingRun) -> None:
    """Log a run's route counts, overall metrics and per-rating accuracy."""
    log_report("Test rows per route", run.routes)
    log_report("Overall quality", run.quality.orderBy(desc("relabelling")))
    log_report(
        "Accuracy per rating",
        run.quality_by_rating.orderBy(desc("relabelling"), "rating"),
    )


def rate_reviews_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Run both stages on the reviews from all CSV deliveries and log the quality reports.

    Returns one row per distinct (rating, text) pair that meets the minimum length. Only test rows
    have predictions: ``ml_prediction`` from the first stage and ``llm_prediction`` after the second.
    """
    run = _rate_deliveries(spark, data_dir, output_dir, scorer)
    log_reports(run)
    return run.predictions.select(
        "rating", "text", "split", "ml_prediction", "confidence", "llm_prediction"
    )


def end_to_end_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Run the full pipeline and return holdout metrics before and after relabelling."""
    return _rate_deliveries(spark, data_dir, output_dir, scorer).quality


def relabel_new_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Score feed messages with both stages, using the model saved in ``output_dir``.

    Texts too short for the first stage have null confidence and are routed to the second stage.
    """
    run_dir = resolve_output_folder(spark, output_dir, "rated-feed")
    model = saved_rating_model(spark, data_dir, f"{run_dir}/model")
    scored_df = model.predict(read_messages(spark, data_dir))
    low_confidence_text = when(
        ~is_confident(col("confidence"), threshold), normalize(col("text"))
    )
    scored_df = materialize(
        scored_df.withColumn("text_col", low_confidence_text).drop("text")
    )
    scorer = scorer or default_scorer(spark, data_dir)
    relabelled_df = relabel(
        scored_df,
        make_resumable_scorer(scorer, f"{run_dir}/answers", "message_id"),
        threshold,
    )
    columns = ["message_id", "ml_prediction", "confidence", "llm_prediction"]
    return publish(relabelled_df.select(columns), f"{run_dir}/ratings")


def _select_labelled_texts(
    reviews: DataFrame, settings: ModelSettings, labels: LabelScheme
) -> DataFrame:
    return reviews.select(
        labels.class_of(col("score")).alias("rating"), *settings.text_columns
    )


def _rate_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None, scorer: Scorer | None
) -> RatingRun:
    return rate_reviews(
        parse_delivery_cells(read_deliveries(spark, data_dir)),
        ModelSettings(read_stop_words(spark, data_dir)),
        scorer or default_scorer(spark, data_dir),
        output_dir,
    )
