"""Second-stage scorers for the cascade, backed by a live model, a call log or a lexicon."""

from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_first,
    avg,
    col,
    explode,
    floor,
    lit,
    sha2,
    size,
    struct,
    to_json,
    try_divide,
    when,
)

from reviewflow.functions.replies import (
    RATING_PROMPT,
    generated_rating,
    label_rating,
    rating_prompt,
    star_label,
)
from reviewflow.functions.text import look_up_tokens, tokens
from reviewflow.operators.cascade import Scorer
from reviewflow.operators.reply_log import with_latest_answers
from reviewflow.operators.scaling import join_lookup
from reviewflow.sources.scratch import materialize

# A text model returns one reply per text in a batch. Only its loader is serialized to the
# executors, where each Python worker calls it once and caches the model across tasks.
TextModel = Callable[[Sequence[str]], Sequence[str | None]]
ModelLoader = Callable[[], TextModel]

BATCH_SIZE = 32
MAX_INLINE_WORDS = 2_000

_MODEL_RESULT_TYPE = pa.struct(
    [("model_label", pa.string()), ("error_message", pa.string())]
)


def sentiment_model_scorer(
    load_model: ModelLoader, batch_size: int = BATCH_SIZE
) -> Scorer:
    """Build a scorer from a model that labels reviews ``'1 star'`` to ``'5 stars'``.

    The scorer also adds the raw ``model_label``, and an ``error_message`` where inference failed.
    """
    return _model_scorer(load_model, batch_size, lambda text: text, label_rating)


def prompt_model_scorer(
    load_model: ModelLoader, batch_size: int = BATCH_SIZE, template: str = RATING_PROMPT
) -> Scorer:
    """Like :func:`sentiment_model_scorer`, for a model that generates free text from a prompt."""
    build_prompt = partial(rating_prompt, template=template)
    return _model_scorer(load_model, batch_size, build_prompt, generated_rating)


def logged_reply_scorer(replies: DataFrame, model: str) -> Scorer:
    """Build a scorer that reuses the logged replies of ``model``, joined on ``review_id``."""

    def score(df: DataFrame) -> DataFrame:
        scored = with_latest_answers(df, replies, [model])
        return scored.withColumnRenamed(f"{model}_answer", "llm_prediction")

    return score


def word_list_scorer(
    lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> Scorer:
    """Build a scorer that averages the ``stars`` of tokens found in ``lexicon``, rounding half up.

    This is a cheap substitute for a language model. A small lexicon is inlined in the query plan
    to avoid a shuffle; a larger one is joined. Entries with nulls and duplicates are dropped.
    Raises ``ValueError`` if a word has conflicting or non-integer star ratings.
    """
    lexicon = _deduplicate_word_stars(lexicon)
    entries = lexicon.orderBy(asc_nulls_first("stars")).take(max_inline_words + 1)
    if entries and entries[0].stars is None:
        raise ValueError(
            f"the word list needs one whole number of stars for {entries[0].word!r}"
        )

    def score(df: DataFrame) -> DataFrame:
        if len(entries) <= max_inline_words:
            scored = _with_mean_stars_inline(df, dict(entries))
        else:
            scored = _with_mean_stars_via_join(df, lexicon)
        stars = floor(col("mean_stars") + 0.5).cast("int")
        return scored.select(
            *df.columns,
            star_label(stars).alias("model_label"),
            stars.alias("llm_prediction"),
        )

    return score


def _model_scorer(
    load_model: ModelLoader,
    batch_size: int,
    build_input: Callable[[Column], Column],
    parse_rating: Callable[[Column], Column],
) -> Scorer:
    get_loader = cache(lambda spark: _cache_per_worker(spark, load_model))

    def score(df: DataFrame) -> DataFrame:
        model_input = build_input(col("text_col"))
        scored = run_inference(df, model_input, get_loader(df.sparkSession), batch_size)
        return scored.withColumn("llm_prediction", parse_rating(col("model_label")))

    return score


def _cache_per_worker(spark: SparkSession, load_model: ModelLoader) -> ModelLoader:
    """Cache the model in a broadcast variable, which each Python worker retains across tasks."""
    model_cache = spark.sparkContext.broadcast({})

    def load() -> TextModel:
        if "model" not in model_cache.value:
            model_cache.value["model"] = load_model()
        return model_cache.value["model"]

    return load


def run_inference(
    df: DataFrame,
    model_input: Column,
    load_model: ModelLoader,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Run inference on ``model_input``, adding ``model_label`` or, on failure, ``error_message``.

    Null inputs are skipped. A model load error fails the job, since abstaining on every row
    would hide the problem.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            encoded = texts.dictionary_encode()
            unique_texts = encoded.dictionary.to_pylist()
            # Batch texts of similar length together to reduce padding.
            sorted_texts = sorted(unique_texts, key=len)
            results = {}
            for start in range(0, len(sorted_texts), batch_size):
                chunk = sorted_texts[start : start + batch_size]
                results.update(zip(chunk, _predict_batch(load_model(), chunk)))
            yield pa.array(
                [results[text] for text in unique_texts], _MODEL_RESULT_TYPE
            ).take(encoded.indices)

    predict_udf = arrow_udf(predict_batches, "model_label string, error_message string")
    return df.withColumn("call", predict_udf(model_input)).select(*df.columns, "call.*")


def _predict_batch(
    model: TextModel, texts: Sequence[str]
) -> list[tuple[str | None, str | None]]:
    """Return ``(reply, error)`` per text. Retry a failed batch text by text to isolate errors."""
    try:
        replies = zip(texts, model(texts), strict=True)
        return [(None if reply is None else str(reply), None) for _, reply in replies]
    except Exception as error:
        if len(texts) == 1:
            return [(None, f"{type(error).__name__}: {error}")]
    return [result for text in texts for result in _predict_batch(model, [text])]


def _deduplicate_word_stars(lexicon: DataFrame) -> DataFrame:
    """Return one row per word, with null ``stars`` if its ratings conflict or are not integers."""
    entries = lexicon.select(
        "word", col("stars").cast("double").alias("stars")
    ).dropna()
    min_stars = F.min("stars")
    max_stars = F.max("stars")
    int_stars = min_stars.try_cast("int")
    valid_stars = when((int_stars == min_stars) & (int_stars == max_stars), int_stars)
    return entries.groupBy("word").agg(valid_stars.alias("stars"))


def _with_mean_stars_inline(df: DataFrame, stars_by_word: dict[str, int]) -> DataFrame:
    matched = df.withColumn(
        "found_stars", look_up_tokens(tokens(col("text_col")), stars_by_word)
    )
    total = aggregate("found_stars", lit(0.0), lambda acc, stars: acc + stars)
    return matched.withColumn("mean_stars", try_divide(total, size("found_stars")))


def _with_mean_stars_via_join(df: DataFrame, lexicon: DataFrame) -> DataFrame:
    keyed = df.withColumn("row_digest", sha2(to_json(struct("*")), 256))
    exploded = keyed.select(
        "row_digest", explode(tokens(col("text_col"))).alias("word")
    )
    matched = join_lookup(materialize(exploded), lexicon, "word")
    means = matched.groupBy("row_digest").agg(avg("stars").alias("mean_stars"))
    return keyed.join(means, "row_digest", "left")
