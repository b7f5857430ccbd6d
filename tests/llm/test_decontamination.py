"""Tests for containment search against a reference SQL query that compares all shingles."""

import re

import pytest

from reviewflow.llm import decontamination
from reviewflow.llm.corpus import SCHEMAS
from reviewflow.llm.decontamination import find_contamination
from reviewflow.llm.queries import benchmark_leaks
from reviewflow.llm.queries_sql import CONTAMINATION_SQL
from reviewflow.sources.scratch import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_documents,
    make_df,
    physical_plan,
    prose,
    make_noisy_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_same_rows

BENCHMARK_ITEMS = [
    prose(0, 14),
    prose(1, 54),
    prose(2, 504),
    prose(1, 54),
    "Who won, then?",
    None,
    "",
    "?!",
]


def make_benchmark_df(spark, items):
    return make_df(spark, list(enumerate(items)), SCHEMAS["benchmark"])


def first_words(text, count):
    return " ".join(text.split()[:count])


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_detects_injected_items_among_edge_cases(spark, tmp_path, broadcast_bytes):
    texts = [
        f"{prose(3, 200_000)} {BENCHMARK_ITEMS[0]}",
        f"«{BENCHMARK_ITEMS[1].upper().replace(' ', ' -- ')}»",
        first_words(BENCHMARK_ITEMS[1], 44),
        f"{BENCHMARK_ITEMS[2][1500:]} {prose(4, 50)} {BENCHMARK_ITEMS[2][:1500]}",
        first_words(BENCHMARK_ITEMS[2], 404),
        "and who won then",
        first_words(BENCHMARK_ITEMS[1], 43),
        first_words(BENCHMARK_ITEMS[2], 403),
        (first_words(BENCHMARK_ITEMS[0], 8) + " ") * 20,
        "who then won",
        *EDGE_CASE_TEXTS,
    ]
    items = make_benchmark_df(spark, BENCHMARK_ITEMS)
    data_dir = write_corpus(
        tmp_path, documents=make_documents(spark, texts), benchmark=items
    )
    expected = query_corpus(data_dir, CONTAMINATION_SQL)
    assert set(expected["doc_id"].to_pylist()) == set(range(6))

    null_id_df = make_df(spark, [(None, "one")], SCHEMAS["benchmark"])
    noisy_items = with_conflicting_columns(items.union(items).union(null_id_df))
    docs = make_noisy_documents(spark, texts)
    assert_same_rows(
        find_contamination(docs, noisy_items, broadcast_bytes=broadcast_bytes), expected
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], BENCHMARK_ITEMS), (BENCHMARK_ITEMS, [])]
)
def test_empty_corpus_or_benchmark_returns_no_rows(spark, texts, items):
    assert (
        find_contamination(
            make_documents(spark, texts), make_benchmark_df(spark, items)
        ).collect()
        == []
    )


def test_finds_sample_leaks_without_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        decontamination, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )
    leaks = benchmark_leaks(spark, sample_dir)
    plans = "".join(map(physical_plan, [*staged_dfs, leaks]))
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
    assert leaks.count() > 0
    assert_same_rows(leaks, query_corpus(sample_dir, CONTAMINATION_SQL))
