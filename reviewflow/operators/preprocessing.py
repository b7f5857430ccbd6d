"""Preprocessing of raw reviews into clean, labelled, tokenised examples."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reviewflow.functions.numbers import star_rating
from reviewflow.functions.porter import stem_tokens
from reviewflow.functions.text import (
    MIN_TOKENS,
    has_min_tokens,
    normalize,
    tokens,
    without_stop_words,
)
from reviewflow.operators.cleaning import (
    drop_incomplete_rows,
    deduplicate_rows,
    prune_nulls,
)


def with_rating(reviews: DataFrame, score_column: str = "score") -> DataFrame:
    """Parse the raw score into a ``rating`` from 1 to 5, or null if it is invalid."""
    return reviews.withColumn("rating", star_rating(col(score_column)))


def filter_rated_reviews(reviews: DataFrame) -> DataFrame:
    """Add ``rating`` and keep only the reviews with a valid score."""
    return with_rating(reviews).where(col("rating").isNotNull())


def clean_examples(
    df: DataFrame,
    text_columns: Sequence[str],
    id_column: str | None = None,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Drop rows that contain any null or have short ``text_columns``, then deduplicate.

    Deduplication compares raw text, so it is case- and whitespace-sensitive. Both filters run
    before the shuffle.
    """
    non_null = drop_incomplete_rows(df, df.columns)
    filtered = drop_short_texts(non_null, text_columns, min_tokens)
    return deduplicate_rows(filtered, id_column).drop("copies")


def drop_short_texts(
    df: DataFrame, text_columns: Sequence[str], min_tokens: int = MIN_TOKENS
) -> DataFrame:
    """Keep rows with at least ``min_tokens`` tokens in every text column, counting stop words."""
    for name in text_columns:
        df = df.where(has_min_tokens(col(name), min_tokens))
    return df


def normalize_columns(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Replace the text columns with their trimmed, lower-cased values."""
    return df.withColumns({name: normalize(col(name)) for name in text_columns})


def add_token_columns(
    df: DataFrame, text_columns: Sequence[str], stop_words: Collection[str]
) -> DataFrame:
    """Add ``c_tokens``, ``c_tokens_clean`` and ``c_tokens_stemmed`` for each text column ``c``."""
    for name in text_columns:
        tokens_column = f"{name}_tokens"
        clean_column = f"{name}_tokens_clean"
        df = (
            df.withColumn(tokens_column, tokens(col(name)))
            .withColumn(
                clean_column, without_stop_words(col(tokens_column), stop_words)
            )
            .withColumn(f"{name}_tokens_stemmed", stem_tokens(col(clean_column)))
        )
    return df


def preprocess(
    df: DataFrame,
    text_columns: Sequence[str],
    stop_words: Collection[str],
    id_column: str | None = None,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Drop incomplete, duplicate and short rows, then normalise, tokenise and stem the text.

    Rows with a null in any column are dropped. For a table that may have mostly null columns, use
    :func:`preprocess_table`.
    """
    examples = clean_examples(df, text_columns, id_column, min_tokens)
    return add_token_columns(
        normalize_columns(examples, text_columns), text_columns, stop_words
    )


def preprocess_table(
    df: DataFrame,
    drop_columns: Sequence[str],
    text_columns: Sequence[str],
    stop_words: Collection[str],
    id_column: str | None = None,
    min_tokens: int = MIN_TOKENS,
) -> DataFrame:
    """Drop ``drop_columns`` and mostly null columns, then apply :func:`preprocess`.

    Dropped columns do not affect null filtering or deduplication. If a text column is dropped,
    there is nothing to train on and the result is empty. Reports each column's null fraction and
    whether it was dropped.
    """
    pruned = prune_nulls(
        df.drop(*drop_columns), exempt=[id_column] if id_column else []
    )
    if not set(text_columns) <= set(pruned.columns):
        return pruned.limit(0)
    return preprocess(pruned, text_columns, stop_words, id_column, min_tokens)
