"""Tests for scorers, the model cascade and resumable scoring, using fake models."""

import os

import pytest
from pyspark.sql.functions import lit

from reviewflow.operators.cascade import relabel, with_model_text
from reviewflow.operators.resumable import score_resumably
from reviewflow.operators.scorers import sentiment_model_scorer, word_list_scorer
from reviewflow.plans import cascade
from reviewflow.reporting import create_summary_df
from reviewflow.sources.tables import read_table
from tests.support.tables import assert_same_rows, sorted_rows


def make_predictions_df(spark, texts, confidence=0.5):
    """Build a single-partition DataFrame with a 3-star first-stage prediction for each text."""
    rows = [(i, text, 3, confidence) for i, text in enumerate(texts)]
    schema = "review_id bigint, text_col string, ml_prediction int, confidence double"
    return create_summary_df(spark, rows, schema).coalesce(1)


def test_inference_error_affects_only_failing_row(spark):
    def model(texts):
        return [f"{8 // int(text)} stars" for text in texts]

    df = make_predictions_df(spark, ["2", "0", "8", None, "2"])
    scored = (
        relabel(df, sentiment_model_scorer(lambda: model))
        .orderBy("review_id")
        .collect()
    )
    assert [row.llm_prediction for row in scored] == [4, None, 1, None, 4]
    assert [bool(row.error_message) for row in scored] == [
        False,
        True,
        False,
        False,
        False,
    ]
    assert scored[1].error_message.startswith("ZeroDivisionError")


def test_model_loads_once_per_task_and_scores_each_distinct_text_once(spark):
    load_count, text_count, oversized_batches = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )
    driver_pid = os.getpid()

    def load_model():
        assert os.getpid() != driver_pid
        load_count.add(1)

        def model(texts):
            text_count.add(len(texts))
            oversized_batches.add(len(texts) > 4)
            return ["none"] * len(texts)

        return model

    df = make_predictions_df(spark, [f"text {i % 10}" for i in range(100)])
    scored = relabel(df, sentiment_model_scorer(load_model, batch_size=4)).collect()
    assert [row.llm_prediction for row in scored] == [None] * 100
    assert (load_count.value, text_count.value, oversized_batches.value) == (1, 10, 0)


def test_missing_model_fails_job_only_when_inference_is_needed(spark):
    def load_model():
        raise FileNotFoundError("no weights")

    scorer = sentiment_model_scorer(load_model)
    assert (
        relabel(make_predictions_df(spark, ["tea"], 0.8), scorer).first().llm_prediction
        == 3
    )
    with pytest.raises(Exception, match="no weights"):
        relabel(make_predictions_df(spark, ["tea"], 0.79), scorer).collect()


@pytest.mark.parametrize(
    ("job", "reply", "rating"),
    [
        (cascade.relabel_with_sentiment_model, lambda text: "LABEL_2", 2),
        (
            cascade.relabel_with_prompt_model,
            lambda text: f"10 or {text.count('Rating:') + 3}",
            4,
        ),
    ],
    ids=["sentiment", "prompt"],
)
def test_live_models_relabel_only_low_confidence_reviews(
    spark, odd_dir, job, reply, rating
):
    rows = job(spark, odd_dir, lambda: lambda texts: list(map(reply, texts))).collect()
    assert sorted(row.review_id for row in rows) == list(range(105))
    for row in rows:
        if (row.confidence or 0) >= 0.8:
            assert (row.llm_prediction, row.model_label) == (row.ml_prediction, None)
        else:
            assert row.llm_prediction == (None if row.text_col is None else rating)


def test_word_list_join_matches_inline_lookup(spark, small_dir):
    df = with_model_text(
        read_table(spark, small_dir, "scored_reviews"), ["summary", "text"]
    )
    df = df.select("review_id", "text_col")
    words_df = read_table(spark, small_dir, "sentiment_words")
    joined_df = word_list_scorer(words_df, max_inline_words=5)(df)
    assert_same_rows(joined_df, word_list_scorer(words_df)(df))


@pytest.mark.parametrize("max_inline_words", [0, 100], ids=["joined", "inline"])
def test_inline_and_joined_word_lists_apply_same_validation(spark, max_inline_words):
    def predict_rating(entries):
        words_df = create_summary_df(spark, entries, "word string, stars double")
        scorer = word_list_scorer(words_df, max_inline_words)
        return (
            scorer(make_predictions_df(spark, ["bad tea good"])).first().llm_prediction
        )

    assert (
        predict_rating([("bad", 1.0)] * 3 + [("good", 5.0), ("tea", None), (None, 1.0)])
        == 3
    )
    for invalid_entries in ([("bad", 1.0), ("bad", 2.0)], [("bad", 2.5)]):
        with pytest.raises(ValueError, match="'bad'"):
            predict_rating(invalid_entries)


def test_reading_relabelled_table_does_not_rerun_inference(spark, odd_dir, tmp_path):
    text_count = spark.sparkContext.accumulator(0)

    def model(texts):
        text_count.add(len(texts))
        return ["2 stars"] * len(texts)

    first_df = cascade.relabel_with_sentiment_model(
        spark, odd_dir, lambda: model, str(tmp_path)
    )
    first_run_count = text_count.value
    second_df = cascade.relabel_with_sentiment_model(
        spark, odd_dir, lambda: model, str(tmp_path)
    )
    assert_same_rows(first_df, second_df)
    assert text_count.value == first_run_count > 0


def test_rerun_retries_failed_calls_but_not_abstentions(spark, tmp_path):
    def flaky_model(texts):
        return [{"vague": "no idea", "fine": "4 stars"}[text] for text in texts]

    def run(model):
        df = make_predictions_df(spark, ["vague", "fine", "slow"])
        scorer = sentiment_model_scorer(lambda: model)
        return sorted_rows(score_resumably(df, scorer, str(tmp_path)))

    completed = [(0, "no idea", None, None), (1, "4 stars", None, 4)]
    assert (
        run(flaky_model)
        == run(flaky_model)
        == [*completed, (2, None, "KeyError: 'slow'", None)]
    )
    assert run(lambda texts: ["1 star"] * len(texts)) == [
        *completed,
        (2, "1 star", None, 1),
    ]


def test_interrupted_run_resumes_without_rescoring_reviews(spark, tmp_path):
    df = make_predictions_df(spark, ["tea"] * 10)
    batches = []

    def scorer(batch_df):
        batches.append([row.review_id for row in batch_df.collect()])
        if len(batches) == 3:
            raise KeyboardInterrupt
        return batch_df.withColumn("llm_prediction", lit(None).cast("int"))

    def run():
        result_df = score_resumably(df, scorer, str(tmp_path), rows_per_commit=3)
        return result_df.select("review_id", "llm_prediction")

    with pytest.raises(KeyboardInterrupt):
        run()
    assert sorted_rows(run()) == sorted_rows(run()) == [(i, None) for i in range(10)]
    del batches[2]
    assert sorted(sum(batches, [])) == list(range(10))


def test_reviews_with_logged_response_are_not_rescored(spark, odd_dir):
    scored_ids = []

    def scorer(df):
        scored_ids.extend(row.review_id for row in df.collect())
        return df.withColumn("llm_prediction", lit(3))

    result = cascade.resume_second_stage(spark, odd_dir, scorer=scorer).collect()
    assert {row.origin for row in result} == {"reused", "scored"}
    assert sorted(scored_ids) == sorted(
        row.review_id for row in result if row.origin == "scored"
    )
