"""Check sketches, the bootstrap and temperature scaling against exact or brute-force results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from reviewflow.models.temperature import fit_temperature
from reviewflow.plans.comparison import bootstrap_cascade_gain
from reviewflow.plans.evaluation import approx_confidence_cutoffs
from reviewflow.plans.shared_sql import (
    ANSWERED,
    PREDICTIONS,
    RATED,
    tokens,
    word_occurrences_cte,
)
from reviewflow.plans.text import approx_length_quantiles
from reviewflow.plans.training import fit_confidence_temperature
from reviewflow.plans.vocabulary import approx_vocabulary_size
from reviewflow.reporting import create_summary_df
from tests.support.tables import sorted_rows, sql_rows


def assert_percentiles(rows, values, percents):
    """Assert that (percent, count, value) rows are non-decreasing and within 0.1% rank error."""
    assert [row[0] for row in rows] == (list(percents) if values else [])
    assert [row[2] for row in rows] == sorted(row[2] for row in rows)
    for percent, count, value in rows:
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percent / 100 <= max_rank + tolerance


def log_loss(rows, temperature):
    """Compute the mean log loss of (score, probability) rows after temperature scaling."""
    scaled = np.maximum([row[1] for row in rows], 1e-6) ** (1 / temperature)
    true_class_scaled = scaled[np.arange(len(rows)), [row[0] - 1 for row in rows]]
    return -np.log(true_class_scaled / scaled.sum(axis=1)).mean()


def test_length_quantiles(spark, data_dir):
    lengths = defaultdict(list)
    estimates = defaultdict(list)
    sql = (
        f"WITH {RATED} SELECT rating, len({tokens()}) FROM rated WHERE text IS NOT NULL"
    )
    for rating, length in sql_rows(data_dir, sql):
        lengths[rating].append(length)
    for rating, *estimate in sorted_rows(approx_length_quantiles(spark, data_dir)):
        estimates[rating].append(estimate)
    assert estimates.keys() == lengths.keys()
    for rating, values in lengths.items():
        assert_percentiles(estimates[rating], values, [1, 5, 25, 50, 75, 95, 99])


def test_confidence_cutoffs(spark, data_dir):
    sql = f"WITH {PREDICTIONS} SELECT confidence FROM predictions WHERE usable"
    values = sorted(value for (value,) in sql_rows(data_dir, sql))
    cutoffs = sorted_rows(approx_confidence_cutoffs(spark, data_dir))
    assert_percentiles(cutoffs, values, range(5, 100, 5))


def test_vocabulary_size(spark, data_dir):
    exact = sql_rows(
        data_dir,
        f"""WITH {RATED}, {word_occurrences_cte("rated")}
        SELECT coalesce(rating, 0), count(DISTINCT review_id), count(word), count(DISTINCT word)
        FROM rated LEFT JOIN word_uses USING (review_id, rating) GROUP BY ROLLUP (rating)""",
    )
    estimated = sorted_rows(approx_vocabulary_size(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.05, abs=2
    )


def test_bootstrap_interval_matches_normal_approximation(spark, sample_dir):
    sql = f"""
        WITH {ANSWERED}
        SELECT if(confident, 0,
                  if(sentiment_answer = score, 1, 0) - if(ml_prediction = score, 1, 0))
        FROM answered WHERE score IS NOT NULL"""
    deltas = np.array(sql_rows(sample_dir, sql))
    gain = deltas.mean()
    std_error = deltas.std() / np.sqrt(len(deltas))
    result = bootstrap_cascade_gain(spark, sample_dir).first()
    assert result[:2] == pytest.approx((len(deltas), gain))
    assert result[2:] == pytest.approx(
        (gain - 1.96 * std_error, gain + 1.96 * std_error),
        abs=std_error / 2 + 1 / len(deltas),
    )
    assert bootstrap_cascade_gain(spark, sample_dir).first() == result


@pytest.mark.parametrize("job", [bootstrap_cascade_gain, fit_confidence_temperature])
def test_empty_input_returns_one_row_with_null_metrics(spark, empty_dir, job):
    assert sorted_rows(job(spark, empty_dir)) == [(0, None, None, None)]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_fitted_temperature_is_no_worse_than_grid_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    sql = f"""WITH {PREDICTIONS}
        SELECT score, probability FROM predictions WHERE usable AND score BETWEEN 1 AND 5"""
    rows = sql_rows(data_dir, sql)
    fit = fit_confidence_temperature(spark, data_dir).first()
    assert fit.n_rows == len(rows)
    assert fit.loss_before == pytest.approx(log_loss(rows, 1), rel=1e-9)
    assert fit.loss_after == pytest.approx(log_loss(rows, fit.temperature), rel=1e-9)
    assert (
        fit.loss_after
        <= min(log_loss(rows, t) for t in np.geomspace(0.1, 10, 500)) + 1e-12
    )


@pytest.mark.parametrize(
    ("scores", "probability", "temperature"),
    [
        ([1, 4], [0.2] * 5, 1.0),
        ([5], [0.0, 0.0, 0.0, 0.0, 1.0], 0.1),
        ([1], [0.0, 0.0, 0.0, 0.0, 1.0], 10.0),
        ([1, 2, 3, 4, 5, 5], [0.1, 0.1, 0.1, 0.1, 0.8], 3.0),
    ],
    ids=["all_equally_good", "always_right", "always_wrong", "closed_form"],
)
def test_fitted_temperature_matches_known_values(
    spark, scores, probability, temperature
):
    rows = [(score, probability) for score in scores]
    df = create_summary_df(spark, rows, "score int, probability array<double>")
    assert fit_temperature(df, "score").temperature == pytest.approx(
        temperature, rel=1e-7
    )
