"""Shared checks for train/test splits with predictions on the test rows."""

from math import sqrt

import pandas as pd


def assert_scored_holdout(df: pd.DataFrame) -> None:
    """Assert that about 20% of rows are test rows and that exactly those have a prediction."""
    is_test = df.split == "test"
    assert (is_test | (df.split == "train")).all()
    assert abs(is_test.sum() - len(df) / 5) <= 2 * sqrt(len(df))
    assert df.ml_prediction.isin(range(1, 6)).equals(is_test)
    assert df.confidence.between(0.2, 1).equals(is_test)


def balanced_accuracy(df: pd.DataFrame) -> float:
    """Return the mean per-rating recall of ``ml_prediction``."""
    return (df.ml_prediction == df.rating).groupby(df.rating).mean().mean()
