"""End-to-end tests, from CSV ingestion to reports."""

import logging
import re
from math import floor
from statistics import fmean

import pandas as pd
import pytest

from reviewflow.models.rating import ModelSettings
from reviewflow.operators.labels import BINARY_LABELS
from reviewflow.operators.scorers import sentiment_model_scorer
from reviewflow.plans import application
from reviewflow.plans.application import (
    end_to_end_quality,
    rate_csv_files,
    rate_reviews_end_to_end,
    relabel_new_reviews,
)
from reviewflow.plans.inputs import default_scorer
from reviewflow.plans.shared_sql import CSV_RECORDS, RATING, tokens
from reviewflow.plans.training import score_new_reviews
from reviewflow.sources.tables import read_stop_words
from tests.support.holdout import assert_scored_holdout, balanced_accuracy
from tests.support.odd_rows import HEADER, make_filler_text
from tests.support.tables import (
    assert_same_rows,
    run_sql,
    sorted_rows,
    sql_rows,
    write_tables,
)

RATING_TEXT_PAIRS_SQL = f"""
    WITH {CSV_RECORDS}
    SELECT DISTINCT {RATING} AS rating, text
    FROM (SELECT cells[7] AS score, cells[10] AS text FROM csv_records WHERE record_number > 0)
    WHERE rating IS NOT NULL AND len({tokens()}) >= 20"""


def assert_relabelled_by_word_list(
    pdf, data_dir, to_class=lambda mean: floor(mean + 0.5)
):
    """Assert that high-confidence rows keep their prediction and others use the lexicon mean."""
    stars_by_word = dict(sql_rows(data_dir, "SELECT word, stars FROM sentiment_words"))

    def predict_from_lexicon(text):
        stars = [
            stars_by_word[t]
            for t in re.findall("[a-z0-9_]+", text.lower())
            if t in stars_by_word
        ]
        return to_class(fmean(stars)) if stars else None

    lexicon_predictions = pdf.text.fillna("").map(predict_from_lexicon)
    expected = pdf.ml_prediction.where(pdf.confidence >= 0.8, lexicon_predictions)
    pd.testing.assert_series_equal(pdf.llm_prediction, expected, check_names=False)


def test_relabels_only_low_confidence_predictions(spark, sample_dir, caplog):
    with caplog.at_level(logging.INFO, "reviewflow"):
        table = rate_reviews_end_to_end(spark, sample_dir).toArrow()
    assert_same_rows(
        table.select(["rating", "text"]), run_sql(sample_dir, RATING_TEXT_PAIRS_SQL)
    )
    pdf = table.to_pandas()
    assert_scored_holdout(pdf)
    assert pdf[pdf.split == "train"].llm_prediction.isna().all()
    test_pdf = pdf[pdf.split == "test"]
    assert balanced_accuracy(test_pdf) > 0.5

    assert_relabelled_by_word_list(test_pdf, sample_dir)

    is_confident = test_pdf.confidence >= 0.8
    assert re.search(
        rf"high +{is_confident.sum()} .*\nlow +{(~is_confident).sum()} ", caplog.text
    )
    for stage, column in {"before": "ml_prediction", "after": "llm_prediction"}.items():
        is_correct = test_pdf[column] == test_pdf.rating
        assert re.search(
            rf"{stage} +{len(test_pdf)} +\d+ +{is_correct.mean():.4f}", caplog.text
        )
        assert re.search(
            rf"{stage} +2 +\d+ +{is_correct[test_pdf.rating == 2].sum()} ", caplog.text
        )


def test_quality_metrics_match_saved_predictions(spark, odd_dir, tmp_path):
    metrics = (
        end_to_end_quality(spark, odd_dir, str(tmp_path))
        .toPandas()
        .set_index("relabelling")
    )
    saved_df = spark.read.parquet(str(tmp_path / "predictions"))
    assert_same_rows(
        saved_df.select("rating", "text"), run_sql(odd_dir, RATING_TEXT_PAIRS_SQL)
    )
    test_pdf = saved_df.where("split = 'test'").toPandas()
    assert metrics.accuracy.to_dict() == pytest.approx(
        {
            "before": (test_pdf.ml_prediction == test_pdf.rating).mean(),
            "after": (test_pdf.llm_prediction == test_pdf.rating).mean(),
        }
    )


def test_scores_and_relabels_new_reviews_with_saved_model(spark, odd_dir, tmp_path):
    first_stage_df = score_new_reviews(spark, odd_dir, str(tmp_path))
    relabelled_df = relabel_new_reviews(spark, odd_dir, str(tmp_path))
    assert_same_rows(
        relabelled_df.drop("llm_prediction"), first_stage_df.drop("scorable")
    )
    texts_pdf = run_sql(
        odd_dir, "SELECT DISTINCT message_id, text FROM review_feed"
    ).to_pandas()
    assert_relabelled_by_word_list(relabelled_df.toPandas().merge(texts_pdf), odd_dir)


def test_saved_predictions_include_second_stage_errors(spark, small_dir, tmp_path):
    def failing_model(texts):
        raise TimeoutError("no answer")

    rate_reviews_end_to_end(
        spark, small_dir, str(tmp_path), sentiment_model_scorer(lambda: failing_model)
    )
    low_confidence_df = spark.read.parquet(str(tmp_path / "predictions")).where(
        "confidence < 0.8"
    )
    outcomes_df = low_confidence_df.select("llm_prediction", "error_message").distinct()
    assert sorted_rows(outcomes_df) == [(None, "TimeoutError: no answer")]


def write_imbalanced_delivery(folder):
    """Write reviews with identical words and a 30:1 ratio of five-star to one-star ratings."""
    records = [
        f"{n},P,U,N,0,0,{5 if n % 31 else 1},1,S,{make_filler_text(20)}{'.' * n}"
        for n in range(1550)
    ]
    files = [{"file_id": 1, "csv_text": "\n".join([HEADER, *records])}]
    return write_tables(folder, review_files=files)


def test_balances_classes_and_resumes_without_repeating_model_calls(
    spark, tmp_path, monkeypatch
):
    scored_count = spark.sparkContext.accumulator(0)

    def counting_model(texts):
        scored_count.add(len(texts))
        return ["3 stars"] * len(texts)

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    paths = write_imbalanced_delivery(tmp_path / "data"), str(tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(application, "store", raise_interrupt)
        rate_reviews_end_to_end(
            spark, *paths, sentiment_model_scorer(lambda: counting_model)
        )
    count_before_resume = scored_count.value
    result_df = rate_reviews_end_to_end(
        spark, *paths, sentiment_model_scorer(lambda: counting_model)
    )
    test_pdf = result_df.where("split = 'test'").toPandas()
    assert test_pdf.confidence.max() < 0.65 and (test_pdf.llm_prediction == 3).all()
    assert scored_count.value == count_before_resume == len(test_pdf)


def predict_from_csv_files(spark, data_dir, tmp_path, **options):
    """Export ``review_files`` as CSV files and return the ``rate_csv_files`` predictions."""
    (tmp_path / "csv").mkdir()
    for file_id, content in sql_rows(
        data_dir, "SELECT file_id, csv_text FROM review_files"
    ):
        (tmp_path / "csv" / f"{file_id}.csv").write_bytes(content.encode())
    paths = str(tmp_path / "csv"), str(tmp_path / "out")
    settings = ModelSettings(read_stop_words(spark, data_dir))
    scorer = default_scorer(spark, data_dir)
    return rate_csv_files(spark, *paths, settings, scorer, **options).predictions


def test_csv_files_and_deliveries_table_produce_same_examples(
    spark, small_dir, tmp_path
):
    columns = ["rating", "text", "split"]
    table_df = rate_reviews_end_to_end(spark, small_dir).select(columns)
    assert_same_rows(
        predict_from_csv_files(spark, small_dir, tmp_path).select(columns), table_df
    )


def test_both_stages_support_zero_based_binary_labels(spark, sample_dir, tmp_path):
    table = predict_from_csv_files(
        spark, sample_dir, tmp_path, labels=BINARY_LABELS
    ).toArrow()
    binary_sql = f"SELECT DISTINCT (rating >= 4)::INT AS rating, text FROM ({RATING_TEXT_PAIRS_SQL})"
    assert_same_rows(table.select(["rating", "text"]), run_sql(sample_dir, binary_sql))
    test_pdf = table.to_pandas().query("split == 'test'")
    assert balanced_accuracy(test_pdf) > 0.7
    assert_relabelled_by_word_list(test_pdf, sample_dir, lambda mean: int(mean >= 3.5))


def test_existing_output_raises_before_training(spark, odd_dir, tmp_path, caplog):
    (tmp_path / "predictions").mkdir()
    with pytest.raises(FileExistsError):
        rate_reviews_end_to_end(spark, odd_dir, str(tmp_path))
    assert "Train rows" not in caplog.text


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert rate_reviews_end_to_end(spark, empty_dir).collect() == []
