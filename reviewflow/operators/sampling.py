"""Deterministic train/test splitting and class balancing. Rows are flagged, never dropped."""

import math
from collections.abc import Hashable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    row_number,
    struct,
    when,
)

from reviewflow.functions.draws import SEED, uniform_draw
from reviewflow.operators.scaling import with_totals

TRAIN_FRACTION = 0.8
IMBALANCE_THRESHOLD = 20
MAX_CLASSES = 1_000

ClassSizes = Mapping[Hashable, int]


def with_split(
    df: DataFrame,
    key_columns: Sequence[str],
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split``: ``'train'`` with probability ``train_share``, otherwise ``'test'``.

    A row's assignment is stable when the table grows or is repartitioned.
    """
    if not 0 <= train_share <= 1:
        raise ValueError(f"train_share must lie between 0 and 1, not {train_share}")
    is_train = uniform_draw(key_columns, "split", seed) < train_share
    return df.withColumn("split", when(is_train, "train").otherwise("test"))


def class_sizes(df: DataFrame, label: str) -> ClassSizes:
    """Return the row count for each non-null label, sorted by label."""
    counts = (
        df.where(col(label).isNotNull()).groupBy(label).count().take(MAX_CLASSES + 1)
    )
    if len(counts) > MAX_CLASSES:
        raise ValueError(
            f"{label} has over {MAX_CLASSES} values, too many for a class label"
        )
    return dict(sorted(counts))


def is_imbalanced(sizes: ClassSizes, threshold: float = IMBALANCE_THRESHOLD) -> bool:
    """Return whether the largest class is at least ``threshold`` times the size of the smallest."""
    return bool(sizes) and max(sizes.values()) >= threshold * min(sizes.values())


def profile_class_balance(
    df: DataFrame, label: str, threshold: float = IMBALANCE_THRESHOLD
) -> DataFrame:
    """Return each class's size, share and undersampling fraction, plus the imbalance ratio."""
    size = col("n_rows")
    class_counts = with_totals(
        df.groupBy(label).agg(count("*").alias("n_rows")),
        all_rows=F.sum(size),
        smallest=F.min(size),
        imbalance_ratio=F.max(size) / F.min(size),
    )
    return class_counts.select(
        label,
        size,
        (size / col("all_rows")).alias("row_share"),
        (col("smallest") / size).alias("keep_fraction"),
        "imbalance_ratio",
        (col("imbalance_ratio") >= threshold).alias("needs_balancing"),
    )


def undersampling_filter(
    label: str,
    sizes: ClassSizes,
    key_columns: Sequence[str],
    threshold: float = IMBALANCE_THRESHOLD,
    seed: int = SEED,
) -> Column:
    """Return a predicate that undersamples each class to about the minority class size.

    All rows are kept if the imbalance ratio is below ``threshold``.
    """
    if not is_imbalanced(sizes, threshold):
        return lit(True)
    min_size = min(sizes.values())
    fraction = _lookup_class_value(
        label, {value: min_size / size for value, size in sizes.items()}
    )
    return uniform_draw(key_columns, "undersample", seed) < fraction


def balanced_class_weight(label: str, sizes: ClassSizes) -> Column:
    """Return a loss weight that gives all classes equal total weight and averages 1 per row."""
    total = sum(sizes.values())
    return _lookup_class_value(
        label, {value: total / (len(sizes) * size) for value, size in sizes.items()}
    )


def mark_undersampled(
    df: DataFrame,
    label: str,
    key_columns: Sequence[str],
    threshold: float = IMBALANCE_THRESHOLD,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``kept`` flag using :func:`undersampling_filter`."""
    sizes = class_sizes(df, label)
    return df.withColumn(
        "kept", undersampling_filter(label, sizes, key_columns, threshold, seed)
    )


def mark_exact_undersampled(
    df: DataFrame, label: str, id_column: str, seed: int = SEED
) -> DataFrame:
    """Add a ``kept`` flag that undersamples each class to exactly the minority class size.

    Each class keeps the rows with the lowest random draws. Ranking a whole class would run in a
    single task, so a histogram of the draws locates the bin containing the cutoff, and only that
    bin is ranked. For a class of n rows, the histogram and the bin each have about sqrt(n) rows.
    """
    sizes = class_sizes(df, label)
    if not sizes:
        return df.withColumn("kept", lit(False))
    target_size = min(sizes.values())
    n_bins = math.isqrt(max(sizes.values()))

    draw = uniform_draw([id_column], "undersample", seed)
    sort_key = struct(draw.alias("draw"), id_column)
    binned = df.select(
        label, sort_key.alias("ticket"), floor(draw * n_bins).alias("bin")
    )
    class_window = Window.partitionBy(label)

    preceding_count = F.sum("count").over(class_window.orderBy("bin")) - col("count")
    cutoff_bins = (
        binned.groupBy(label, "bin")
        .count()
        .withColumn("still_wanted", target_size - preceding_count)
        .where(col("still_wanted").between(1, col("count")))
    )
    # Both broadcast tables have one row per class, and class_sizes enforces MAX_CLASSES.
    cutoffs = (
        binned.join(broadcast(cutoff_bins), [label, "bin"])
        .withColumn("place", row_number().over(class_window.orderBy("ticket")))
        .where(col("place") == col("still_wanted"))
        .select(label, col("ticket").alias("last_ticket"))
    )
    is_sampled = (sort_key <= col("last_ticket")).eqNullSafe(True)
    return df.join(broadcast(cutoffs), label, "left").select(
        *df.columns, is_sampled.alias("kept")
    )


def _lookup_class_value(
    label: str, values_by_class: Mapping[Hashable, float]
) -> Column:
    branches = [
        when(col(label) == key, value) for key, value in values_by_class.items()
    ]
    return coalesce(*branches, lit(None).cast("double"))
