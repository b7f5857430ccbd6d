"""Term counts and TF-IDF features of the reviews, one row per review and feature."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, inline

from reviewflow.functions.text import extract_terms, value_counts
from reviewflow.operators.features import (
    IDF_SCHEMA,
    N_BUCKETS,
    add_term_counts,
    explode_bucket_counts,
    fit_idf,
    compute_bucket_tfidf,
    compute_term_tfidf,
)
from reviewflow.plans.inputs import (
    read_documents,
    read_examples,
    read_messages,
    read_reviews,
)
from reviewflow.sources.scratch import materialize, resolve_output_folder
from reviewflow.sources.tables import read_stop_words
from reviewflow.sources.versioned import VersionedTable


def hashed_term_frequencies(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Count each review's terms per hash bucket."""
    stop_words = read_stop_words(spark, data_dir)
    counts = add_term_counts(
        read_documents(spark, data_dir), ["text"], stop_words, n_buckets
    )
    return counts.select("review_id", explode_bucket_counts("text_tf"))


def idf_weights(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Fit the inverse document frequency of every hash bucket on the stored reviews."""
    stop_words = read_stop_words(spark, data_dir)
    counts = add_term_counts(
        read_documents(spark, data_dir), ["text"], stop_words, n_buckets
    )
    return fit_idf(counts, "text_tf", n_buckets)


def tfidf_features(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Build the rating model's feature matrix from deduplicated, length-filtered, rated reviews."""
    stop_words = read_stop_words(spark, data_dir)
    counts = add_term_counts(
        read_examples(spark, data_dir), ["text"], stop_words, n_buckets
    )
    counts = materialize(counts.drop("text"))
    weights = fit_idf(counts, "text_tf", n_buckets)
    features = compute_bucket_tfidf(counts, "text_tf", weights, ["review_id", "rating"])
    return features.select("review_id", "bucket", "rating", "weight")


def tfidf_new_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Compute TF-IDF for feed messages with the IDF in ``output_dir``, fitting it if missing."""
    folder = resolve_output_folder(spark, output_dir, "idf-weights")
    idf_table = VersionedTable(spark, f"{folder}/idf-{n_buckets}", IDF_SCHEMA)
    if not idf_table.versions():
        idf_table.write(idf_weights(spark, data_dir, n_buckets))
    stop_words = read_stop_words(spark, data_dir)
    counts = add_term_counts(
        read_messages(spark, data_dir), ["text"], stop_words, n_buckets
    )
    return compute_bucket_tfidf(counts, "text_tf", idf_table.latest(), ["message_id"])


def assemble_text_features(
    spark: SparkSession,
    data_dir: str,
    text_columns: Sequence[str] = ("summary", "text"),
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Fit TF-IDF on each text column independently and concatenate the features.

    The first column's buckets start at ``feature_index`` 0, and each subsequent column is offset
    by another ``n_buckets``.
    """
    reviews = read_reviews(spark, data_dir).select("review_id", *text_columns)
    counts = add_term_counts(
        reviews, text_columns, read_stop_words(spark, data_dir), n_buckets
    )
    counts = materialize(counts.drop(*text_columns))

    def featurize(position: int, name: str) -> DataFrame:
        weights = fit_idf(counts, f"{name}_tf", n_buckets)
        feature_index = col("bucket") + position * n_buckets
        return compute_bucket_tfidf(
            counts, f"{name}_tf", weights, ["review_id"]
        ).select("review_id", feature_index.alias("feature_index"), "weight")

    return reduce(
        DataFrame.unionByName,
        [featurize(*column) for column in enumerate(text_columns)],
    )


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF on unhashed terms for interpretable features without hash collisions."""
    documents = read_documents(spark, data_dir)
    tf_entries = value_counts(
        extract_terms(col("text"), read_stop_words(spark, data_dir))
    )
    term_counts = documents.select("review_id", inline(tf_entries).alias("term", "tf"))
    tfidf = compute_term_tfidf(term_counts, "term", documents.agg(count("*")).scalar())
    return tfidf.select("review_id", "term", "tf", "doc_freq", "weight")
