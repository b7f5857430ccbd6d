"""Bin-pack indivisible groups of rows into fixed-capacity shards using best-fit decreasing.

Groups of equal size are interchangeable, so the planner only needs a histogram of group sizes. The
plan maps consecutive ranges of groups, sorted by descending size, to shards. Spark then ranks the
groups in that order and looks up each group's shard.

Sizes are rounded up to ``SIZE_BITS`` significant bits, which wastes at most 0.013% of a shard and
limits the histogram to 420,000 rows for any input. The plan has at most one step per histogram row
plus 64 per shard, since each step either exhausts a size or halves a shard's free space.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    greatest,
    length,
    lit,
    pmod,
    sha2,
    unhex,
)

from reviewflow.llm.avl_tree import AvlTree
from reviewflow.llm.corpus import deduplicate_by_id
from reviewflow.operators.running_totals import with_exclusive_running_totals
from reviewflow.sources.scratch import stage

SIZE_BITS = 14

# (size, group count) pairs, sorted by descending size.
Histogram = Sequence[tuple[int, int]]


@dataclass
class PackingPlan:
    """Shard assignments: step ``i`` assigns the next ``counts[i]`` groups to ``shards[i]``."""

    counts: list[int] = field(default_factory=list)
    shards: list[int] = field(default_factory=list)
    shard_count: int = 0


def shard_by_capacity(
    docs: DataFrame, group_key: Column, size: Column, capacity: int
) -> DataFrame:
    """Assign documents to shards of the given ``capacity`` using best-fit decreasing.

    Returns ``doc_id``, ``size``, ``shard`` and ``slot``, the document's zero-based index within its
    shard. Documents with the same ``group_key``, including null, get consecutive slots in one
    shard. A group that exceeds the capacity gets its own shard. Null or negative sizes count as 0.
    Groups of equal size are ordered by their lowest id. Ids are handled as in
    ``corpus.deduplicate_by_id``, other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    return _assign_shards(
        docs,
        group_key,
        size,
        lambda histogram: best_fit_decreasing(histogram, capacity),
    )


def shard_evenly(
    docs: DataFrame, group_key: Column, size: Column, num_shards: int
) -> DataFrame:
    """Like :func:`shard_by_capacity`, using the smallest capacity that fits in ``num_shards``.

    That capacity leaves very little free space, so the shards are nearly equal in size.
    """
    if num_shards < 1:
        raise ValueError("shards must be positive")
    return _assign_shards(
        docs,
        group_key,
        size,
        lambda histogram: find_min_capacity_plan(histogram, num_shards),
    )


def best_fit_decreasing(histogram: Histogram, capacity: int) -> PackingPlan:
    """Assign each group to the fullest shard that can hold it, opening a new shard if none can."""
    plan, open_shards = PackingPlan(), AvlTree()
    for size, remaining in histogram:
        while remaining:
            free_space, shard = open_shards.pop_at_least((size, 0)) or (
                capacity,
                plan.shard_count,
            )
            plan.shard_count = max(plan.shard_count, shard + 1)
            # Assign in bulk: this shard remains the best fit while groups of this size still fit.
            num_assigned = (
                min(remaining, max(1, free_space // size)) if size else remaining
            )
            plan.counts.append(num_assigned)
            plan.shards.append(shard)
            open_shards.add((max(0, free_space - num_assigned * size), shard))
            remaining -= num_assigned
    return plan


def find_min_capacity_plan(histogram: Histogram, num_shards: int) -> PackingPlan:
    """Find the lowest-capacity plan that fits in ``num_shards``, to within size rounding error."""
    lower_bound = _target_shard_size(histogram, num_shards) - 1
    step = tolerance = max(1, lower_bound >> SIZE_BITS)
    while (
        plan := best_fit_decreasing(histogram, lower_bound + step)
    ).shard_count > num_shards:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        candidate_plan = best_fit_decreasing(histogram, lower_bound + step)
        if candidate_plan.shard_count <= num_shards:
            plan = candidate_plan
        else:
            lower_bound += step
    return plan


def _target_shard_size(histogram: Histogram, num_shards: int) -> int:
    """Return the average shard size after excluding oversized groups and their dedicated shards."""
    remaining_size = sum(size * count for size, count in histogram)
    for size, count in histogram:
        if size * num_shards <= remaining_size:
            break
        remaining_size = remaining_size - size * count
        num_shards = num_shards - count
    return max(1, -(-remaining_size // num_shards))


def _assign_shards(
    docs: DataFrame,
    group_key: Column,
    size: Column,
    planner: Callable[[Histogram], PackingPlan],
) -> DataFrame:
    digest = coalesce(unhex(sha2(group_key.cast("string"), 256)), lit(b""))
    doc_sizes = docs.select(
        "doc_id",
        greatest(size.cast("bigint"), lit(0)).alias("size"),
        digest.alias("group"),
    )
    deduped = deduplicate_by_id(stage(doc_sizes), "doc_id")
    sums = deduped.groupBy("group").agg(
        F.sum("size").alias("sum"), F.min("doc_id").alias("first")
    )
    groups = stage(
        sums.select("group", "first", _round_up_size(col("sum")).alias("weight"))
    )

    histogram = groups.groupBy("weight").count().toArrow().to_pydict()
    plan = planner(sorted(zip(histogram["weight"], histogram["count"]), reverse=True))
    ranked = with_exclusive_running_totals(
        groups, [desc("weight"), "first"], rank=lit(1)
    )
    assigned = stage(
        deduped.join(stage(_with_shard(ranked, plan)), "group").drop("group")
    )
    with_slots = with_exclusive_running_totals(
        assigned, ["rank", "doc_id"], within=["shard"], slot=lit(1)
    )
    return with_slots.select("doc_id", "size", "shard", "slot")


def _round_up_size(size: Column) -> Column:
    excess_bits = greatest(length(F.bin(size)) - SIZE_BITS, lit(0))
    return size + pmod(-size, F.pow(lit(2), excess_bits).cast("bigint"))


def _with_shard(ranked: DataFrame, plan: PackingPlan) -> DataFrame:
    broadcast_plan = ranked.sparkSession.sparkContext.broadcast(
        (np.cumsum(plan.counts, dtype=np.int64), np.array(plan.shards, np.int32))
    )

    @arrow_udf("int")
    def lookup_shard(ranks: pa.Array) -> pa.Array:
        end_ranks, shards = broadcast_plan.value
        return pa.array(shards[np.searchsorted(end_ranks, ranks.to_numpy(), "right")])

    return ranked.select("group", "rank", lookup_shard("rank").alias("shard"))
