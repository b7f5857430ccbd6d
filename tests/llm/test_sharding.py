"""Check best-fit decreasing against a reference packer that scans all shards for each group."""

import bisect
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from reviewflow.llm.avl_tree import AvlTree
from reviewflow.llm.queries import best_fit_shards
from reviewflow.llm.sharding import (
    best_fit_decreasing,
    shard_by_capacity,
    shard_evenly,
    find_min_capacity_plan,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    read_rows,
    make_noisy_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import sorted_rows

SIZES = st.lists(st.integers(0, 70), max_size=80)


def histogram(sizes):
    return sorted(Counter(sizes).items(), reverse=True)


def pack_sequentially(sizes, capacity):
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        candidates = [
            (free, shard) for shard, free in enumerate(free_space) if free >= size
        ]
        if not candidates:
            free_space.append(capacity)
        assignments.append(min(candidates)[1] if candidates else len(free_space) - 1)
        free_space[assignments[-1]] = max(0, free_space[assignments[-1]] - size)
    return assignments


@given(st.lists(st.tuples(st.booleans(), st.integers(0, 40)), max_size=200))
def test_avl_tree_matches_sorted_list(operations):
    tree, keys = AvlTree(), []
    for op_id, (is_insert, value) in enumerate(operations):
        if is_insert:
            tree.add((value, op_id))
            bisect.insort(keys, (value, op_id))
        else:
            index = bisect.bisect_left(keys, (value, 0))
            expected = keys.pop(index) if index < len(keys) else None
            assert tree.pop_at_least((value, 0)) == expected


def test_avl_tree_stays_balanced_on_sorted_input():
    tree = AvlTree()
    for value in range(4095):
        tree.add((value, 0))
    assert tree.height == 12


@given(SIZES, st.integers(1, 100))
def test_histogram_plan_matches_sequential_packing(sizes, capacity):
    plan = best_fit_decreasing(histogram(sizes), capacity)
    assert np.repeat(plan.shards, plan.counts).tolist() == pack_sequentially(
        sizes, capacity
    )


@given(SIZES, st.integers(1, 9))
def test_min_capacity_plan_respects_shard_limit(sizes, max_shards):
    plan = find_min_capacity_plan(histogram(sizes), max_shards)
    assert plan.shard_count <= max_shards and sum(plan.counts) == len(sizes)


def test_group_assignments_match_sequential_packing(spark):
    rows = [(n, f"g{n % 60}" if n % 60 else None, n * 7 % 23) for n in range(150)]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, site string, bytes int")
    )
    sharded_df = shard_by_capacity(docs_df, col("site"), col("bytes"), 100)

    sizes = [sum(row[2] for row in rows[group::60]) for group in range(60)]
    sorted_groups = sorted(range(60), key=lambda group: (-sizes[group], group))
    shard_by_group = dict(zip(sorted_groups, pack_sequentially(sizes, 100)))
    expected = [(n, shard_by_group[n % 60]) for n in range(150)]
    assert sorted_rows(sharded_df.select("doc_id", "shard")) == expected


def test_rounding_large_sizes_respects_shard_capacity(spark):
    rows = [(n, 2**40 + n) for n in range(4)] + [(4, None), (5, -3)]
    docs_df = make_df(spark, rows, "doc_id bigint, bytes bigint")
    sharded_df = shard_by_capacity(docs_df, col("doc_id"), col("bytes"), 2**41 + 2)
    assert (
        max(size for _, size in sharded_df.groupBy("shard").sum("size").collect())
        <= 2**41 + 2
    )
    assert [row[1] for row in sorted_rows(sharded_df)][4:] == [0, 0]


def test_isolates_oversized_group_and_balances_remaining_shards(spark):
    docs_df = make_documents(spark, ["copy"] * 300 + [f"{n:04d}" for n in range(600)])
    sharded_df = shard_evenly(docs_df, col("text"), length("text"), 7)
    counts = sorted_rows(sharded_df.groupBy("shard").count())
    assert counts == [(0, 300)] + [(shard, 100) for shard in range(1, 7)]


def assert_valid_sharding(rows, texts):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        text_bytes = (texts[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert (row.law, row.grown_shard) == ("bytes", None) and 0 <= row.shard < 24
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[text_bytes].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_sample_shard_sizes_are_balanced(spark, sample_dir):
    rows = best_fit_shards(spark, sample_dir).collect()
    assert_valid_sharding(
        rows, {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    )
    shard_sizes = np.bincount(
        [row.shard for row in rows], [row.size for row in rows], 24
    )
    assert shard_sizes.max() < 1.01 * shard_sizes.min()


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, tmp_path, texts):
    data_dir = write_corpus(tmp_path, documents=make_noisy_documents(spark, texts))
    assert_valid_sharding(
        best_fit_shards(spark, data_dir).collect(), dict(enumerate(texts))
    )
