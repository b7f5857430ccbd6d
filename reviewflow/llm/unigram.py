"""A unigram language model with additive smoothing, used as a baseline for stronger models."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, octet_length, zeroifnull

from reviewflow.llm.corpus import prepare_texts, sanitize_text
from reviewflow.llm.key_counts import (
    FREQUENT_BYTES,
    count_keys,
    is_frequent,
    sum_per_text,
)
from reviewflow.llm.texts import split_words
from reviewflow.sources.scratch import stage

_ENTRY_BYTES = 20


def unigram_scores(
    train_docs: DataFrame,
    docs: DataFrame,
    smoothing: float = 0.1,
    frequent_bytes: int = FREQUENT_BYTES,
) -> DataFrame:
    """Score ``docs`` with a unigram model fitted on ``train_docs``.

    Return ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``log10_probability``.

    Each text is tokenized into ASCII-lowercased words followed by an end-of-sequence (EOS) token;
    a null text has only the EOS token. ``smoothing`` is added to the count of every training token
    and of one shared out-of-vocabulary token. Ids are handled as in ``corpus.deduplicate_by_id``.
    """
    counts = stage(
        count_keys(train_docs.select(sanitize_text().alias("text")), _words, "string")
    )
    n_words, n_distinct_words = counts.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()
    n_eos = train_docs.count()
    n_train_tokens = n_words + n_eos
    vocab_size = n_distinct_words + (n_eos > 0)

    def score_token(count: Column) -> dict[str, Column]:
        probability = (count + smoothing) / (
            n_train_tokens + smoothing * (vocab_size + 1)
        )
        return {"log10": log10(probability), "known": (count > 0).cast("double")}

    is_frequent_word = is_frequent(
        octet_length("key") + _ENTRY_BYTES, n_words, frequent_bytes
    )
    doc_totals = sum_per_text(
        prepare_texts(docs),
        _words,
        counts.where(is_frequent_word)
        .withColumns(score_token(col("count")))
        .drop("count"),
        lambda df: df.join(counts, "key", "left").withColumns(
            score_token(zeroifnull("count"))
        ),
    )
    eos_scores = score_token(lit(n_eos))
    return doc_totals.select(
        "doc_id",
        (col("n_keys") + 1).alias("n_tokens"),
        (col("known") + eos_scores["known"]).cast("bigint").alias("n_known"),
        lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (col("log10") + eos_scores["log10"]).alias("log10_probability"),
    )


def _words(texts: pa.Array) -> pa.ListArray:
    return split_words(pc.ascii_lower(texts))
