"""Multinomial naive Bayes over the full vocabulary.

MLlib's implementation holds one parameter per word and class in a single process. Here the model
is stored as a DataFrame, so the vocabulary can be arbitrarily large.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_max,
    col,
    count_if,
    element_at,
    exp,
    explode,
    lit,
    log,
    when,
)

from reviewflow.functions.confidence import argmax_position
from reviewflow.functions.numbers import RATINGS
from reviewflow.functions.text import words
from reviewflow.operators.scaling import join_lookup
from reviewflow.sources.scratch import materialize

# Sentinel token appended once to every document; it cannot collide with a real word. In training it
# counts examples per rating. In scoring it stops the join from dropping texts with no known words.
_DOCUMENT_SENTINEL = ""


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes classifier backed by per-rating word counts, with Laplace smoothing."""

    stop_words: Collection[str]
    word_counts: DataFrame
    examples_per_rating: dict[int, int]
    uses_per_rating: dict[int, int]
    vocabulary_size: int

    @classmethod
    def fit(cls, train_df: DataFrame, stop_words: Collection[str]) -> Self:
        """Fit the model by counting words in ``(rating, text)`` rows in a single pass."""
        count_exprs = [count_if(col("rating") == r).alias(f"uses_{r}") for r in RATINGS]
        tokens_df = train_df.select("rating", _explode_words(stop_words))
        word_counts = materialize(tokens_df.groupBy("word").agg(*count_exprs))

        is_word = col("word") != _DOCUMENT_SENTINEL

        def sum_by_rating(condition: Column) -> Column:
            counts = [when(condition, col(f"uses_{r}")).otherwise(0) for r in RATINGS]
            return array(*map(F.sum, counts))

        n_examples, n_tokens, vocab_size = word_counts.agg(
            sum_by_rating(~is_word), sum_by_rating(is_word), count_if(is_word)
        ).first()
        class_counts = {
            rating: count for rating, count in zip(RATINGS, n_examples) if count
        }
        return cls(
            stop_words,
            word_counts,
            class_counts,
            dict(zip(RATINGS, n_tokens)),
            vocab_size,
        )

    def predict(self, df: DataFrame, id_column: str) -> DataFrame:
        """Return the most probable rating for each id's ``text`` and its posterior probability.

        Both are null if the model had no training data. Out-of-vocabulary words are ignored, so a
        text with no known words falls back to the prior.
        """
        ratings = list(self.examples_per_rating)
        if not ratings:
            return df.select(
                id_column,
                lit(None).cast("int").alias("ml_prediction"),
                lit(None).cast("double").alias("confidence"),
            )
        tokens_df = materialize(df.select(id_column, _explode_words(self.stop_words)))
        log_joint = array(*[self._log_joint(rating) for rating in ratings])
        scores_df = (
            join_lookup(tokens_df, self.word_counts, "word")
            .groupBy(id_column)
            .agg(log_joint.alias("log_joint"))
            .withColumn("best", array_max("log_joint"))
        )
        normalizer = sum(
            exp(col("log_joint")[i] - col("best")) for i in range(len(ratings))
        )
        return scores_df.select(
            id_column,
            element_at(lit(ratings), argmax_position(col("log_joint"))).alias(
                "ml_prediction"
            ),
            (1 / normalizer).alias("confidence"),
        )

    def _log_joint(self, rating: int) -> Column:
        """Aggregate a document's tokens into log(prior * likelihood), up to a shared constant."""
        smoothed_total = self.uses_per_rating[rating] + self.vocabulary_size
        log_prob = log((col(f"uses_{rating}") + 1) / smoothed_total)
        log_likelihood = F.sum(
            when(col("word") != _DOCUMENT_SENTINEL, log_prob).otherwise(0.0)
        )
        return log_likelihood + math.log(self.examples_per_rating[rating])


def _explode_words(stop_words: Collection[str]) -> Column:
    return explode(
        array_append(words(col("text"), stop_words), _DOCUMENT_SENTINEL)
    ).alias("word")
