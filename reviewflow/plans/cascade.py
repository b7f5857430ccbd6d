"""Jobs that route first-stage predictions by confidence and relabel low-confidence rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from reviewflow.functions.confidence import CONFIDENCE_THRESHOLD, route
from reviewflow.functions.replies import rating_prompt
from reviewflow.models.ensemble import predict_by_voting
from reviewflow.operators.cascade import (
    Scorer,
    relabel,
    split_by_confidence,
    summarize_routes,
    with_model_text,
)
from reviewflow.operators.reply_log import with_latest_answers
from reviewflow.operators.resumable import make_resumable_scorer, score_resumably
from reviewflow.operators.scaling import ensure_parallelism
from reviewflow.operators.scorers import (
    ModelLoader,
    logged_reply_scorer,
    prompt_model_scorer,
    sentiment_model_scorer,
)
from reviewflow.plans.inputs import default_scorer, read_predictions
from reviewflow.reporting import log_report
from reviewflow.sources.scratch import materialize, resolve_output_folder
from reviewflow.sources.tables import read_table

_CASCADE_COLUMNS = ("review_id", "text_col", "score", "ml_prediction", "confidence")


def route_by_confidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Write predictions to the ``route=high`` and ``route=low`` partitions in a single pass."""
    routed_df = (
        read_predictions(spark, data_dir)
        .select("review_id", "ml_prediction", "confidence")
        .withColumn("route", route(col("confidence"), threshold))
    )
    output_path = resolve_output_folder(spark, output_dir, "routed-reviews")
    routed_df.write.partitionBy("route").parquet(output_path)
    return spark.read.schema(routed_df.schema).parquet(output_path)


def route_counts(
    spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Return the review count and first-stage accuracy for each route."""
    return summarize_routes(read_predictions(spark, data_dir), "score", threshold)


def build_rating_prompts(
    spark: SparkSession, data_dir: str, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Build a rating prompt for each low-confidence review."""
    _, low_confidence_df = split_by_confidence(
        read_predictions(spark, data_dir), threshold
    )
    return low_confidence_df.select(
        "review_id", rating_prompt(col("text")).alias("prompt")
    )


def second_stage_score(
    spark: SparkSession,
    data_dir: str,
    scorer: Scorer | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Score low-confidence reviews, using the sentiment lexicon scorer by default."""
    scorer = scorer or default_scorer(spark, data_dir)
    return scorer(
        ensure_parallelism(_read_low_confidence_texts(spark, data_dir, threshold))
    ).drop("text_col")


def resume_second_stage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scorer: Scorer | None = None,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Reuse the sentiment model's logged predictions and score only the reviews without one.

    New results are checkpointed to ``output_dir``; later runs resume from the checkpoint and
    retry failed calls. ``origin`` indicates whether a rating was ``reused`` or ``scored``.
    """
    scorer = scorer or default_scorer(spark, data_dir)
    replies_df = read_table(spark, data_dir, "model_replies")
    reviews_df = with_latest_answers(
        _read_low_confidence_texts(spark, data_dir, threshold),
        replies_df,
        ["sentiment"],
    )
    needs_scoring = col("sentiment_answer").isNull()
    reviews_df = materialize(
        reviews_df.withColumn("text_col", when(needs_scoring, col("text_col")))
    )
    scored_df = score_resumably(
        reviews_df.where(needs_scoring).select("review_id", "text_col"),
        scorer,
        resolve_output_folder(spark, output_dir, "second-stage-results"),
    )
    return reviews_df.join(scored_df, "review_id", "left").select(
        "review_id",
        coalesce("sentiment_answer", "llm_prediction").alias("llm_prediction"),
        when(needs_scoring, "scored").otherwise("reused").alias("origin"),
    )


def cascade_star_labels(
    spark: SparkSession,
    data_dir: str,
    text_columns: Sequence[str] = ("text",),
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Relabel low-confidence predictions using the sentiment model's logged labels.

    Uses the latest call per review. ``llm_prediction`` is null if that call failed or none exists.
    """
    scorer = logged_reply_scorer(
        read_table(spark, data_dir, "model_replies"), "sentiment"
    )
    return _run_cascade(
        read_predictions(spark, data_dir), scorer, text_columns, threshold
    )


def cascade_prompt_replies(
    spark: SparkSession,
    data_dir: str,
    text_columns: Sequence[str] = ("summary", "text"),
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Relabel low-confidence predictions using the prompt model's logged replies.

    Uses the latest call per review. ``llm_prediction`` is null if its reply contains no rating or
    no call was logged.
    """
    scorer = logged_reply_scorer(read_table(spark, data_dir, "model_replies"), "prompt")
    return _run_cascade(
        read_predictions(spark, data_dir), scorer, text_columns, threshold
    )


def relabel_with_sentiment_model(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader,
    output_dir: str | None = None,
    text_columns: Sequence[str] = ("text",),
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Relabel low-confidence predictions with a pretrained five-star classifier.

    Results are checkpointed to ``output_dir``; later runs resume from the checkpoint.
    """
    checkpoint_dir = resolve_output_folder(spark, output_dir, "sentiment-answers")
    scorer = make_resumable_scorer(sentiment_model_scorer(load_model), checkpoint_dir)
    return _run_cascade(
        read_predictions(spark, data_dir), scorer, text_columns, threshold
    )


def relabel_with_prompt_model(
    spark: SparkSession,
    data_dir: str,
    load_model: ModelLoader,
    output_dir: str | None = None,
    text_columns: Sequence[str] = ("text",),
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Relabel low-confidence predictions by prompting a pretrained language model.

    Results are checkpointed to ``output_dir``; later runs resume from the checkpoint.
    """
    checkpoint_dir = resolve_output_folder(spark, output_dir, "prompt-answers")
    scorer = make_resumable_scorer(prompt_model_scorer(load_model), checkpoint_dir)
    return _run_cascade(
        read_predictions(spark, data_dir), scorer, text_columns, threshold
    )


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings by equal-weight voting across the first stage and both language models."""
    reviews_df = read_table(spark, data_dir, "scored_reviews").select(
        "review_id", "probability"
    )
    predictions_df = with_latest_answers(
        reviews_df, read_table(spark, data_dir, "model_replies")
    )
    return predict_by_voting(predictions_df).select(
        "review_id", "ensemble_prediction", "top_support"
    )


def _read_low_confidence_texts(
    spark: SparkSession, data_dir: str, threshold: float
) -> DataFrame:
    _, low_confidence_df = split_by_confidence(
        read_predictions(spark, data_dir), threshold
    )
    return with_model_text(low_confidence_df, ["text"]).select("review_id", "text_col")


def _run_cascade(
    predictions_df: DataFrame,
    scorer: Scorer,
    text_columns: Sequence[str],
    threshold: float,
) -> DataFrame:
    log_report(
        "Reviews per route", summarize_routes(predictions_df, "score", threshold)
    )
    input_df = with_model_text(predictions_df, text_columns).select(*_CASCADE_COLUMNS)
    return relabel(input_df, scorer, threshold)
