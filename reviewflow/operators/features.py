"""Term frequency and TF-IDF features, computed per hash bucket or per term."""

from collections.abc import Collection, Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    broadcast,
    col,
    count,
    explode,
    inline,
    lit,
    log,
    unwrap_udt,
    when,
)

from reviewflow.functions.term_vectors import term_vectors
from reviewflow.functions.text import words
from reviewflow.operators.scaling import join_lookup, with_totals
from reviewflow.sources.scratch import materialize

N_BUCKETS = 2000

# Sentinel bucket that holds the total document count in a document frequency table.
ALL_DOCUMENTS = -1
FREQUENCY_SCHEMA = "bucket int, doc_freq bigint"
IDF_SCHEMA = f"{FREQUENCY_SCHEMA}, idf double"


def idf(n_documents: Column, doc_freq: Column) -> Column:
    """Return the smoothed inverse document frequency, as defined by MLlib."""
    return log((n_documents + 1) / (doc_freq + 1))


def hash_terms(
    df: DataFrame, terms: Column, output_column: str, n_buckets: int
) -> DataFrame:
    """Add a sparse vector that counts ``terms`` per MurmurHash3 bucket."""
    input_column = f"{output_column}_terms"
    hashing_tf = HashingTF(
        inputCol=input_column, outputCol=output_column, numFeatures=n_buckets
    )
    return hashing_tf.transform(df.withColumn(input_column, terms)).drop(input_column)


def add_term_counts(
    df: DataFrame,
    text_columns: Sequence[str],
    stop_words: Collection[str],
    n_buckets: int = N_BUCKETS,
) -> DataFrame:
    """Add a hashed term frequency vector ``c_tf`` for each text column ``c``."""
    metadata = {"ml_attr": {"num_attrs": n_buckets}}
    for name in text_columns:
        tf_vector = term_vectors(words(col(name), stop_words), [n_buckets])[
            str(n_buckets)
        ]
        df = df.withColumn(f"{name}_tf", tf_vector).withMetadata(f"{name}_tf", metadata)
    return df


def nonzero_buckets(tf_column: str) -> Column:
    """Return the indices of the nonzero buckets in a term frequency vector."""
    return unwrap_udt(tf_column)["indices"]


def explode_bucket_counts(tf_column: str) -> Column:
    """Explode a term frequency vector into one ``(bucket, tf)`` row per nonzero bucket."""
    entries = arrays_zip(
        nonzero_buckets(tf_column), unwrap_udt(tf_column)["values"].cast("array<int>")
    )
    return inline(entries).alias("bucket", "tf")


def document_frequencies(documents: DataFrame, tf_column: str) -> DataFrame:
    """Count documents per bucket, computing the ``ALL_DOCUMENTS`` total in the same pass.

    The counts are additive, so weights can be updated incrementally as the corpus grows.
    """
    bucket = explode(array_append(nonzero_buckets(tf_column), ALL_DOCUMENTS)).alias(
        "bucket"
    )
    return documents.select(bucket).groupBy("bucket").agg(count("*").alias("doc_freq"))


def merge_document_frequencies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum the document frequencies of two corpora."""
    return (
        left.unionByName(right)
        .groupBy("bucket")
        .agg(F.sum("doc_freq").alias("doc_freq"))
    )


def build_idf_table(frequencies: DataFrame, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Return ``(bucket, doc_freq, idf)`` for every bucket, including empty ones."""
    zero_counts = frequencies.sparkSession.range(ALL_DOCUMENTS, n_buckets, 1, 1).select(
        col("id").cast("int").alias("bucket"), lit(0).alias("doc_freq")
    )
    doc_freq = col("doc_freq")
    is_sentinel = col("bucket") == ALL_DOCUMENTS
    n_documents = F.max(when(is_sentinel, doc_freq))
    return (
        with_totals(
            merge_document_frequencies(frequencies, zero_counts),
            n_documents=n_documents,
        )
        .where(~is_sentinel)
        .select("bucket", doc_freq, idf(col("n_documents"), doc_freq).alias("idf"))
    )


def fit_idf(
    documents: DataFrame, tf_column: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Fit IDF weights on ``documents`` using :func:`build_idf_table`."""
    return build_idf_table(document_frequencies(documents, tf_column), n_buckets)


def compute_bucket_tfidf(
    documents: DataFrame,
    tf_column: str,
    weights: DataFrame,
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return ``keep_columns``, ``bucket`` and TF-IDF ``weight`` per document and nonzero bucket.

    ``weights`` comes from :func:`build_idf_table`. It has one row per bucket regardless of corpus
    size, so it is broadcast to avoid shuffling the documents.
    """
    return (
        documents.select(*keep_columns, explode_bucket_counts(tf_column))
        .join(broadcast(weights), "bucket")
        .select(*keep_columns, "bucket", (col("tf") * col("idf")).alias("weight"))
    )


def compute_term_tfidf(
    term_counts: DataFrame, term_column: str, n_documents: Column
) -> DataFrame:
    """Add ``doc_freq`` and TF-IDF ``weight`` to a table with one ``tf`` per document and term."""
    materialized = materialize(term_counts)
    vocabulary = materialize(
        materialized.groupBy(term_column).agg(count("*").alias("doc_freq"))
    )
    weight = col("tf") * idf(n_documents, col("doc_freq"))
    return join_lookup(materialized, vocabulary, term_column).withColumn(
        "weight", weight
    )
