"""Jobs that train models on the stored reviews and score held-out or new reviews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, sqrt

from reviewflow.functions.draws import SEED
from reviewflow.functions.numbers import is_rating
from reviewflow.models.ensemble import predict_by_stacking
from reviewflow.models.holdout import SamplingConfig, train_and_score
from reviewflow.models.naive_bayes import NaiveBayes
from reviewflow.models.rating import ModelSettings, RatingModel
from reviewflow.models.temperature import fit_temperature
from reviewflow.models.tuning import cross_validate
from reviewflow.operators.preprocessing import filter_rated_reviews
from reviewflow.operators.reply_log import with_latest_answers
from reviewflow.operators.sampling import (
    IMBALANCE_THRESHOLD,
    TRAIN_FRACTION,
    with_split,
)
from reviewflow.operators.scaling import ensure_parallelism, top_n_per_group
from reviewflow.plans.inputs import read_documents, read_examples, read_messages
from reviewflow.plans.vocabulary import hash_collision_report
from reviewflow.reporting import create_summary_df
from reviewflow.sources.scratch import resolve_output_folder
from reviewflow.sources.tables import read_stop_words, read_table
from reviewflow.sources.versioned import publish


def train_rating_classifier(
    spark: SparkSession,
    data_dir: str,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    imbalance_threshold: float = IMBALANCE_THRESHOLD,
) -> DataFrame:
    """Split the cleaned reviews, balance classes if needed, train, and score the holdout set.

    Every example is returned with its ``split``. Test rows have the most probable rating as
    ``ml_prediction`` and its probability as ``confidence``.
    """
    return _score_holdout(
        spark, data_dir, SamplingConfig(train_share, seed, imbalance_threshold)
    )


def train_undersampled(
    spark: SparkSession, data_dir: str, imbalance_threshold: float = 5
) -> DataFrame:
    """Train with undersampling, trading five-star accuracy for accuracy on minority classes."""
    sampling = SamplingConfig(imbalance_threshold=imbalance_threshold)
    return _score_holdout(spark, data_dir, sampling, extra_columns=["fitted"])


def train_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with balanced class weights, so that no rows are discarded."""
    return _score_holdout(
        spark,
        data_dir,
        SamplingConfig(weigh_classes=True),
        extra_columns=["class_weight"],
    )


def train_summary_and_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on separate TF-IDF features for the summary and the text."""
    return _score_holdout(
        spark, data_dir, SamplingConfig(), text_columns=("summary", "text")
    )


def tune_classifier(
    spark: SparkSession,
    data_dir: str,
    bucket_counts: Sequence[int] = (2000, 8000),
    penalties: Sequence[float] = (0.0, 0.01, 0.1),
    folds: int = 3,
) -> DataFrame:
    """Choose the number of hash buckets and the L2 penalty by cross-validated weighted F1."""
    settings = ModelSettings(read_stop_words(spark, data_dir))
    ranked_candidates = cross_validate(
        read_examples(spark, data_dir),
        ["review_id"],
        settings,
        bucket_counts,
        penalties,
        folds,
    )
    return create_summary_df(
        spark,
        [(*candidate, rank == 0) for rank, candidate in enumerate(ranked_candidates)],
        "n_buckets int, l2_penalty double, n_rows bigint, mean_f1 double, is_best boolean",
    )


def fit_rating_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the rating model on every rated review and export its coefficients and intercepts.

    A rating's logit is its intercept, in bucket -1, plus the coefficients times the TF-IDF weights.
    """
    settings = ModelSettings(read_stop_words(spark, data_dir))
    model = RatingModel.fit(
        filter_rated_reviews(read_documents(spark, data_dir)), settings
    )
    return model.coefficients(spark).drop("idf")


def saved_rating_model(
    spark: SparkSession, data_dir: str, model_dir: str
) -> RatingModel:
    """Load the model from ``model_dir``, training and saving it first if it does not exist."""
    if not RatingModel.is_saved(spark, model_dir):
        settings = ModelSettings(read_stop_words(spark, data_dir))
        RatingModel.fit(read_examples(spark, data_dir), settings).save(spark, model_dir)
    return RatingModel.load(spark, model_dir)


def score_new_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score feed messages with the model saved in ``output_dir``, training it if missing.

    Redelivered messages are deduplicated after scoring to avoid shuffling the text column.
    """
    folder = resolve_output_folder(spark, output_dir, "scored-feed")
    model = saved_rating_model(spark, data_dir, f"{folder}/model")
    feed = read_table(spark, data_dir, "review_feed").select("message_id", "text")
    scored = (
        model.predict(ensure_parallelism(feed))
        .drop("text")
        .dropDuplicates(["message_id"])
    )
    return publish(scored, f"{folder}/predictions")


def explain_rating_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 15
) -> DataFrame:
    """Return the most influential terms per rating for the model saved in ``output_dir``.

    ``effect`` is the contribution of one occurrence of a bucket to the rating's logit. Buckets are
    ranked by ``effect * sqrt(occurrences)`` so that noisy weights of rare buckets do not dominate.
    """
    folder = resolve_output_folder(spark, output_dir, "explained-model")
    model = saved_rating_model(spark, data_dir, f"{folder}/model")
    bucket_stats = hash_collision_report(spark, data_dir, model.settings.n_buckets)
    effect = col("coefficient") * col("idf")
    order_by = [desc(effect * sqrt("occurrences")), asc("bucket")]
    weights = model.coefficients(spark).join(bucket_stats, "bucket")
    return top_n_per_group(weights, "rating", order_by, count, "term_rank").select(
        "rating", "term_rank", "bucket", "top_term", "top_share", effect.alias("effect")
    )


def naive_bayes_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score feed messages with naive Bayes as a low-cost baseline for the main model."""
    examples = read_examples(spark, data_dir, long_columns=())
    model = NaiveBayes.fit(examples, read_stop_words(spark, data_dir))
    return model.predict(read_messages(spark, data_dir), "message_id")


def train_stacked_ensemble(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Train a stacked ensemble on first-stage probabilities and both language models' ratings."""
    reviews = read_table(spark, data_dir, "scored_reviews").where(
        is_rating(col("score"))
    )
    features = with_latest_answers(
        reviews.select("review_id", "score", "probability"),
        read_table(spark, data_dir, "model_replies"),
    )
    predictions = predict_by_stacking(
        with_split(features, ["review_id"], seed=seed), "score"
    )
    return predictions.select("review_id", "score", "split", "ensemble_prediction")


def fit_confidence_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit temperature scaling to calibrate the first-stage model's confidence.

    Probabilities are raised to the power 1 / temperature and renormalized, so a temperature above 1
    means that the model is overconfident. The losses are mean log losses.
    """
    calibration = fit_temperature(
        read_table(spark, data_dir, "scored_reviews"), "score"
    )
    schema = "n_rows bigint, temperature double, loss_before double, loss_after double"
    return create_summary_df(spark, [calibration], schema)


def _score_holdout(
    spark: SparkSession,
    data_dir: str,
    sampling: SamplingConfig,
    text_columns: tuple[str, ...] = ("text",),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    settings = ModelSettings(read_stop_words(spark, data_dir), text_columns)
    examples = read_examples(spark, data_dir, text_columns, settings.long_columns)
    return train_and_score(examples, ["review_id"], settings, sampling).rows.select(
        "review_id", "rating", "split", *extra_columns, "ml_prediction", "confidence"
    )
