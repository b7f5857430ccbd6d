"""Approximate percentiles computed from mergeable sketches to avoid sorting each group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, count, inline, lit, percentile_approx

from reviewflow.operators.scaling import coalesce_for_sketches

PERCENTILE_ACCURACY = 10_000


def approx_percentiles(
    df: DataFrame,
    column: str,
    percents: Sequence[int],
    by: Sequence[str] = (),
    accuracy: int = PERCENTILE_ACCURACY,
) -> DataFrame:
    """Return ``pct``, ``n_rows`` and ``column`` for each group and percentile, ignoring nulls.

    Each returned value occurs in the data and has a rank error of at most ``n_rows / accuracy``.
    """
    fractions = [percent / 100 for percent in percents]
    percentiles = percentile_approx(column, fractions, accuracy).alias("percentiles")
    aggregated = (
        coalesce_for_sketches(df)
        .groupBy(*by)
        .agg(count(column).alias("n_rows"), percentiles)
    )
    entries = inline(arrays_zip(lit(list(percents)), "percentiles")).alias(
        "pct", column
    )
    return aggregated.select("*", entries).select(*by, "pct", "n_rows", column)
