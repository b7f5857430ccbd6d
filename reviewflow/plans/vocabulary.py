"""Vocabulary reports for the review corpus.

Word counts are pre-aggregated before the shuffle, so each task emits a word only once, and stemming
or hashing then runs once per distinct word.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    min_by,
    posexplode_outer,
    struct,
)

from reviewflow.functions.numbers import RATINGS
from reviewflow.functions.porter import stem_tokens
from reviewflow.functions.text import words
from reviewflow.operators.features import (
    N_BUCKETS,
    hash_terms,
    nonzero_buckets,
    compute_term_tfidf,
)
from reviewflow.operators.preprocessing import filter_rated_reviews
from reviewflow.operators.scaling import (
    coalesce_for_sketches,
    partition_and_split_hot_keys,
    top_n_per_group,
)
from reviewflow.plans.inputs import read_reviews
from reviewflow.sources.scratch import materialize
from reviewflow.sources.tables import read_stop_words

ALL_RATINGS = 0
# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# Also bounds the ranking stage, where a default Spark split holds counts from up to 32 such tasks.
_REVIEWS_PER_TASK = 5_000


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word in the corpus with its stem and occurrence count."""
    stem = stem_tokens(array("word"))[0]
    return _word_counts(spark, data_dir).select(
        "word", stem.alias("stem"), "occurrences"
    )


def hash_collision_report(
    spark: SparkSession, data_dir: str, n_buckets: int = N_BUCKETS
) -> DataFrame:
    """Report the number of distinct terms and the most frequent term in each hash bucket.

    A low ``top_share`` means that the bucket's weight mixes unrelated terms. If this affects many
    buckets, increase ``n_buckets``.
    """
    stems = (
        stem_vocabulary(spark, data_dir)
        .groupBy("stem")
        .agg(F.sum("occurrences").alias("uses"))
    )
    return (
        hash_terms(stems, array("stem"), "hashed", n_buckets)
        .groupBy(nonzero_buckets("hashed")[0].alias("bucket"))
        .agg(
            F.count("*").alias("distinct_terms"),
            F.sum("uses").alias("occurrences"),
            min_by("stem", struct(-col("uses"), "stem")).alias("top_term"),
            (F.max("uses") / F.sum("uses")).alias("top_share"),
        )
    )


def top_words_per_rating(
    spark: SparkSession, data_dir: str, count: int = 25
) -> DataFrame:
    """Return the words most predictive of each rating.

    Among reviews containing the word, ``odds`` is the ratio of those with the rating to those with
    any other rating, with add-one smoothing.
    """
    reviews = filter_rated_reviews(read_reviews(spark, data_dir))
    word = explode(array_distinct(_review_words(spark, data_dir))).alias("word")
    per_rating = [
        struct(
            lit(r).alias("rating"), count_if(col("rating") == r).alias("inside_reviews")
        )
        for r in RATINGS
    ]
    rating_count = col("inside_reviews")
    other_count = col("outside_reviews")
    odds = (
        reviews.select("rating", word)
        .groupBy("word")
        .agg(F.count("*").alias("all_reviews"), array(*per_rating).alias("per_rating"))
        .select("word", "all_reviews", inline("per_rating"))
        .where(rating_count > 0)
        .withColumn("outside_reviews", col("all_reviews") - rating_count)
        .withColumn("odds", (rating_count + 1) / (other_count + 1))
    )
    top_words = top_n_per_group(
        odds, "rating", [desc("odds"), asc("word")], count, "word_rank"
    )
    return top_words.select(
        "rating", "word_rank", "word", rating_count, other_count, "odds"
    )


def top_words_per_product(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each product's top words by TF-IDF, treating all its reviews as one document.

    An input split has few reviews per product, so map-side aggregation would need a counter for
    most of its words. Reviews are therefore repartitioned by product first, and only hot products
    are aggregated map-side.
    """
    reviews = read_reviews(spark, data_dir).where(col("product_id").isNotNull())
    word = explode(_review_words(spark, data_dir)).alias("word")

    def count_words(df: DataFrame) -> DataFrame:
        occurrences = df.select("product_id", word)
        return occurrences.groupBy("product_id", "word").agg(F.count("*").alias("tf"))

    products = materialize(reviews.groupBy("product_id").count())
    regular, hot = partition_and_split_hot_keys(
        reviews, "product_id", products, _REVIEWS_PER_TASK
    )
    word_counts = count_words(regular).unionByName(count_words(hot))
    n_products = products.agg(F.count("*")).scalar()
    tfidf = compute_term_tfidf(word_counts, "word", n_products)
    order_by = [desc("weight"), asc("word")]
    top_words = top_n_per_group(tfidf, "product_id", order_by, count, "word_rank")
    return top_words.select("product_id", "word_rank", "word", "tf", "weight")


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct words per rating and overall (reported as rating 0).

    Use this to choose the number of hash buckets. The standard error is below 1%.
    """
    reviews = coalesce_for_sketches(filter_rated_reviews(read_reviews(spark, data_dir)))
    occurrences = reviews.select(
        "rating",
        posexplode_outer(_review_words(spark, data_dir)).alias("position", "word"),
    )
    per_rating = occurrences.groupBy("rating").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n_rows"),
        F.count("word").alias("occurrences"),
        hll_sketch_agg("word", _HLL_PRECISION).alias("sketch"),
    )
    overall = struct(
        lit(ALL_RATINGS).alias("rating"),
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_rows", "occurrences")
        ],
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = per_rating.agg(
        array_append(collect_list(struct("*")), overall).alias("rows")
    )
    return combined.select(inline("rows")).select(
        "rating",
        "n_rows",
        "occurrences",
        hll_sketch_estimate("sketch").alias("distinct_words"),
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find high-frequency words that are not in the stop word list.

    An estimate would suffice, but exact counts cost about the same and have no approximation error.
    """
    counts = _word_counts(spark, data_dir)
    return counts.withColumn(
        "total_words", counts.agg(F.sum("occurrences")).scalar()
    ).where(col("occurrences") / col("total_words") >= min_share)


def _review_words(spark: SparkSession, data_dir: str) -> Column:
    return words(col("text"), read_stop_words(spark, data_dir))


def _word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    word = explode(_review_words(spark, data_dir)).alias("word")
    occurrences = read_reviews(spark, data_dir).select(word)
    return occurrences.groupBy("word").agg(F.count("*").alias("occurrences"))
