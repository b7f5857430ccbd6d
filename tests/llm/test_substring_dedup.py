"""Check substring deduplication against a brute-force scan that stores every window."""

import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reviewflow.llm.queries import repeated_passages
from reviewflow.llm.queries_sql import SUBSTRING_DEDUP_SQL
from reviewflow.llm.repeat_sieve import anchor_runs
from reviewflow.llm.substring_dedup import remove_duplicate_substrings
from reviewflow.llm.suffix_trees import (
    Suffixes,
    TreeShape,
    find_full_depth_nodes,
    find_skewed_prefixes,
)
from reviewflow.llm.texts import hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    query_corpus,
    make_documents,
    make_df,
    prose,
    make_noisy_documents,
    words_of,
)
from tests.support.tables import assert_same_rows


def brute_force_dedup(texts, window):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(words)), removed.__contains__)
            if is_removed
        ]
        leading_space, *tokens = re.split(r"(?<![^ \t-\r])(?=[^ \t-\r])", text or "")
        deduped_text = leading_space + "".join(
            token for index, token in enumerate(tokens) if index not in removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        results.append((doc_id, text and deduped_text, len(words), len(removed), spans))
    return results


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "b ", "c" * 40 + " "]), min_size=4, max_size=4)
    )
)
def test_suffixes_share_full_depth_node_iff_equal(suffixes):
    nodes = find_full_depth_nodes(
        pa.array(["".join(words).encode() for words in suffixes], pa.binary())
    )
    for words, node in zip(suffixes, nodes):
        is_equal = [other == words for other in suffixes]
        assert (
            node == -1 if sum(is_equal) == 1 else (nodes == node).tolist() == is_equal
        )


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=30), min_size=1, max_size=4), st.integers(1, 8))
def test_duplicate_windows_share_anchor_but_not_run(texts, window):
    anchors = {}
    all_runs = anchor_runs(
        hash_words(pa.array([" ".join(text) for text in texts])), window
    )
    for text, runs in zip(texts, all_runs.to_pylist()):
        starts_by_run = [
            range(run["start"], run["start"] + run["windows"]) for run in runs
        ]
        assert [start for run in starts_by_run for start in run] == list(
            range(len(text) - window + 1)
        )
        for run, run_starts in zip(runs, starts_by_run):
            passages = {text[start : start + window] for start in run_starts}
            assert len(passages) == len(run_starts)
            for passage in passages:
                assert anchors.setdefault(passage, run["anchor"]) == run["anchor"]


def test_only_skewed_prefixes_are_extended(spark):
    texts = [f"of the w{n} x " for n in range(100)] + [
        f"rare w{n} y z " for n in range(3)
    ]
    rows = [(n, 0, text, [0]) for n, text in enumerate(texts)]
    passages_df = make_df(
        spark, rows, "doc_id long, start int, text string, suffixes array<int>"
    )
    skewed_prefixes = find_skewed_prefixes(
        passages_df, TreeShape(depth=4, group_bytes=400), size=1400
    )
    [batch] = passages_df.toArrow().sort_by("doc_id").combine_chunks().to_batches()
    _, group_sizes = np.unique(
        Suffixes(batch, 4).prefixes(skewed_prefixes), return_counts=True
    )
    assert len(skewed_prefixes) == 2 and sorted(group_sizes) == [1] * 100 + [3]


def test_removes_injected_duplicates_among_edge_case_rows(spark):
    passage = prose(0, 60)
    long_text = prose(1, 150_000)
    words = passage.split()
    texts = [
        *EDGE_CASE_TEXTS,
        f"{prose(2, 30)} {passage}\n{prose(3, 30)}",
        *(f"{prose(n, 25)}\n{passage} {prose(-n, n % 3)}" for n in range(10, 70)),
        "\t".join(words[:19]),
        "\n " + "\t".join(words[5:25]) + " \n",
        *[prose(4, 19), prose(5, 20)] * 2,
        "la " * 20,
        "lo " * 21,
        "to and fro " * 30,
        long_text,
        f"new {long_text[1000:]} {passage}",
    ]
    assert sorted(
        remove_duplicate_substrings(make_noisy_documents(spark, texts)).collect()
    ) == brute_force_dedup(texts, 20)


@pytest.mark.parametrize("window", [1, 4])
def test_matches_brute_force_with_small_group_size(spark, window):
    rng = random.Random(window)
    vocabulary = [f"w{n}" for n in range(12)]
    weights = [30] + [2] * 11
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randrange(60)))
        for _ in range(80)
    ]
    deduped_df = remove_duplicate_substrings(
        make_documents(spark, texts), window, group_bytes=1500
    )
    assert sorted(deduped_df.collect()) == brute_force_dedup(texts, window)


@pytest.mark.parametrize("texts", [[], [prose(0, 100)]], ids=["empty", "unique"])
def test_input_without_duplicates_is_unchanged(spark, texts):
    assert remove_duplicate_substrings(
        make_documents(spark, texts)
    ).collect() == brute_force_dedup(texts, 20)


def test_sample_output_matches_reference_sql(spark, sample_dir):
    expected = query_corpus(sample_dir, SUBSTRING_DEDUP_SQL)
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
