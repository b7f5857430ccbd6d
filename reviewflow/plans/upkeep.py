"""Rating model maintenance: drift detection, retraining and promotion."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat_ws,
    count_distinct,
    count_if,
    explode,
    lit,
    log2,
    sha2,
    to_date,
    unhex,
    when,
    zeroifnull,
)

from reviewflow.functions.porter import stem_tokens
from reviewflow.functions.text import words
from reviewflow.models.holdout import SamplingConfig, fit_balanced
from reviewflow.models.rating import ModelSettings, RatingModel
from reviewflow.operators.edits import upsert_reviews
from reviewflow.operators.metrics import classification_metrics, stack_predictions
from reviewflow.operators.preprocessing import clean_examples, with_rating
from reviewflow.operators.sampling import with_split
from reviewflow.plans.inputs import read_examples
from reviewflow.plans.vocabulary import stem_vocabulary
from reviewflow.reporting import log_rows
from reviewflow.sources.scratch import materialize, resolve_output_folder
from reviewflow.sources.tables import read_stop_words, read_table


def feed_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the daily vocabulary drift between the review feed and the stored reviews.

    ``unseen_uses`` and ``unseen_terms`` count stems absent from the stored reviews. ``divergence``
    is the Jensen-Shannon divergence in bits (0 to 1) between the daily and baseline stem
    distributions, or null if either is empty. Redelivered messages are deduplicated.
    """
    feed = read_table(spark, data_dir, "review_feed").withColumn(
        "sent_day", to_date("sent_at")
    )
    word = explode(words(col("text"), read_stop_words(spark, data_dir))).alias("word")
    daily_counts = materialize(
        feed.select("message_id", "sent_day", "text")
        .distinct()
        .select("sent_day", word)
        .groupBy("sent_day", "word")
        .count()
        .groupBy("sent_day", stem_tokens(array("word"))[0].alias("stem"))
        .agg(F.sum("count").alias("uses"))
    )
    baseline = materialize(
        stem_vocabulary(spark, data_dir)
        .groupBy("stem")
        .agg(F.sum("occurrences").alias("stored"))
    )
    baseline_total = baseline.agg(F.sum("stored")).first()[0]

    p_day = col("uses") / col("term_uses")
    p_base = zeroifnull("stored") / lit(baseline_total).cast("bigint")
    # A baseline stem missing from a day contributes half its probability, so the sum only needs
    # to cover that day's stems.
    divergence = (
        1
        + F.sum(
            _kl_divergence_term(p_day, p_base)
            + _kl_divergence_term(p_base, p_day)
            - p_base
        )
    ) / 2
    is_unseen = col("stored").isNull()
    daily_totals = daily_counts.groupBy("sent_day").agg(
        F.sum("uses").alias("term_uses")
    )
    drift = (
        daily_counts.join(baseline, "stem", "left")
        .join(broadcast(daily_totals), "sent_day")
        .groupBy("sent_day", "term_uses")
        .agg(
            F.sum(when(is_unseen, col("uses"))).alias("unseen_uses"),
            count_if(is_unseen).alias("unseen_terms"),
            F.round(F.abs(divergence), 14).alias("divergence"),
        )
    )
    message_counts = feed.groupBy("sent_day").agg(
        count_distinct("message_id").alias("messages")
    )
    count_columns = ["term_uses", "unseen_uses", "unseen_terms"]
    return message_counts.join(drift, "sent_day", "left").fillna(0, count_columns)


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the reviews after upserting the feed, and publish the more accurate model.

    The old model is trained on the stored reviews and the new one on the updated reviews. A 20%
    test split of the updated reviews is held out from both, and the new model is ``promoted`` only
    if its test accuracy is higher. Scoring jobs with the same ``output_dir`` load the selected
    model once this job finishes, and the previously published model until then.
    """
    settings = ModelSettings(read_stop_words(spark, data_dir))
    reviews, feed = (
        read_table(spark, data_dir, name) for name in ("reviews", "review_feed")
    )
    examples = with_rating(upsert_reviews(reviews, feed)).select(
        "review_id", "rating", "text"
    )
    updated = _term_counts(clean_examples(examples, ["text"], "review_id"), settings)
    updated = materialize(with_split(updated, ["pair"]))
    train, test = (updated.where(col("split") == split) for split in ("train", "test"))
    stored = _term_counts(read_examples(spark, data_dir), settings)
    training_sets = {
        "old": materialize(stored.join(test, "pair", "left_anti")),
        "new": train,
    }

    model_dir = f"{resolve_output_folder(spark, output_dir, 'retrained-model')}/model"
    trial_paths = {
        version: f"trials/{uuid.uuid4().hex}-{version}" for version in training_sets
    }
    for version, training_set in training_sets.items():
        model = fit_balanced(training_set, ["pair"], settings, SamplingConfig()).model
        model.save(spark, f"{model_dir}/{trial_paths[version]}")
        scored = model.classifier.predict(test).drop("confidence")
        test = scored.withColumnRenamed("ml_prediction", f"{version}_prediction")
    test = materialize(test.drop("pair", "text_tf"))

    promoted = _is_new_model_better(test)
    RatingModel.publish(spark, model_dir, trial_paths["new" if promoted else "old"])
    result = train.drop("pair", "text_tf").unionByName(test, allowMissingColumns=True)
    return result.withColumn("promoted", lit(promoted))


def _kl_divergence_term(p: Column, q: Column) -> Column:
    """Return one term of the Kullback-Leibler divergence of ``p`` from ``(p + q) / 2``."""
    return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)


def _term_counts(examples: DataFrame, settings: ModelSettings) -> DataFrame:
    """Compute term frequencies and replace the text with ``pair``, a hash of rating and text."""
    content_hash = unhex(sha2(concat_ws(" ", "rating", "text"), 256))
    return settings.count_terms(examples.withColumn("pair", content_hash)).drop("text")


def _is_new_model_better(test: DataFrame) -> bool:
    predictions = {version: col(f"{version}_prediction") for version in ("old", "new")}
    stacked = stack_predictions(test, predictions, "model")
    metrics = classification_metrics(stacked, "rating", "prediction", by=["model"])
    metric_rows = sorted(metrics.collect(), reverse=True)
    log_rows("Quality on the test rows", metrics.columns, metric_rows)
    accuracy = {row.model: row.accuracy for row in metric_rows}
    return accuracy.get("new", 0) > accuracy.get("old", 0)
