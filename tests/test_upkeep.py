"""Tests for rating model retraining and promotion. The small tables are synthetic."""

from math import sqrt

import pytest

from reviewflow.models.rating import RatingModel
from reviewflow.plans import upkeep
from reviewflow.plans.ingest_sql import CURRENT_REVIEWS
from reviewflow.plans.shared_sql import RATING, tokens
from reviewflow.plans.training import score_new_reviews
from tests.support.holdout import balanced_accuracy
from tests.support.odd_rows import NOON, make_filler_text
from tests.support.tables import assert_same_rows, run_sql, write_tables

CURRENT_PAIRS_SQL = f"""
    SELECT min(review_id) AS review_id, {RATING} AS rating FROM ({CURRENT_REVIEWS})
    WHERE rating IS NOT NULL AND len({tokens()}) >= 20 GROUP BY rating, text"""


def test_old_and_new_models_are_evaluated_on_same_holdout(spark, sample_dir):
    table = upkeep.retrain_and_promote(spark, sample_dir).toArrow()
    assert_same_rows(
        table.select(["review_id", "rating"]), run_sql(sample_dir, CURRENT_PAIRS_SQL)
    )
    result_pdf = table.to_pandas()
    test_pdf = result_pdf[result_pdf.split == "test"]
    assert abs(len(test_pdf) - len(result_pdf) / 5) <= 2 * sqrt(len(result_pdf))
    correct_counts = {}
    for column in ("old_prediction", "new_prediction"):
        assert result_pdf[column].notna().equals(result_pdf.split == "test")
        assert (
            0.5
            < balanced_accuracy(test_pdf.assign(ml_prediction=test_pdf[column]))
            < 0.9
        )
        correct_counts[column] = (test_pdf[column] == test_pdf.rating).sum()
    assert set(result_pdf.promoted) == {
        correct_counts["new_prediction"] > correct_counts["old_prediction"]
    }


def test_scoring_switches_model_only_after_completed_promotion(
    spark, tmp_path, monkeypatch
):
    def make_review(review_id, score, word):
        return {
            "review_id": review_id,
            "score": score,
            "text": f"{word} {make_filler_text(20 + review_id % 50)}",
        }

    reviews = [
        make_review(n, "1", "wicked") if n < 50 else make_review(n, "3", "plain")
        for n in range(100)
    ]
    updates = [
        make_review(n, "5", "wicked") | {"message_id": n, "sent_at": NOON}
        for n in range(50)
    ]
    unchanged_dir = write_tables(tmp_path / "unchanged", reviews=reviews)
    drifted_dir = write_tables(
        tmp_path / "drifted", reviews=reviews, review_feed=updates
    )
    output_dir = str(tmp_path / "output")

    def score_updated_reviews():
        return {
            row.ml_prediction
            for row in score_new_reviews(spark, drifted_dir, output_dir).collect()
        }

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    assert (
        not upkeep.retrain_and_promote(spark, unchanged_dir, output_dir)
        .first()
        .promoted
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RatingModel, "publish", raise_interrupt)
        upkeep.retrain_and_promote(spark, drifted_dir, output_dir)
    assert score_updated_reviews() == {1}
    assert upkeep.retrain_and_promote(spark, drifted_dir, output_dir).first().promoted
    assert score_updated_reviews() == {5}


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert upkeep.retrain_and_promote(spark, empty_dir).collect() == []
