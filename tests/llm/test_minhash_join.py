"""Check the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reviewflow.llm.linking import ChunkSize
from reviewflow.llm.minhash_join import (
    Banding,
    JaccardMetric,
    band_hashes,
    choose_banding,
    cluster_by_jaccard,
    jaccard_matrix,
    shingle_hashes,
)
from reviewflow.llm.queries import similar_documents
from reviewflow.llm.texts import hash_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    expected_clusters_and_degrees,
    make_documents,
    prose,
    read_rows,
    make_noisy_documents,
    words_of,
)
from tests.support.tables import sorted_rows


def brute_force_clusters(texts: dict) -> list[tuple]:
    shingles = {
        doc_id: {
            tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
        }
        for doc_id, text in texts.items()
        if (words := words_of(text))
    }
    similar_pairs = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if 9 * len(shingles[left] & shingles[right])
        >= 4 * (len(shingles[left]) + len(shingles[right]))
    ]
    return expected_clusters_and_degrees(texts, similar_pairs)


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = choose_banding(0.8, 0.9999, 288)
    assert banding == Banding(bands=40, rows=7)
    assert max(Banding(39, 7).recall(0.8), Banding(36, 8).recall(0.8)) < 0.9999
    with pytest.raises(ValueError, match="cannot reach"):
        choose_banding(0.1, 0.9999, 16)


def test_band_collisions_match_theoretical_mean_and_variance():
    texts = [prose(seed, 104) for seed in range(1000)]
    truncated = [" ".join(text.split()[:84]) for text in texts]
    full_hashes, truncated_hashes = (
        np.array(
            band_hashes(
                shingle_hashes(hash_words(pa.array(t)), 5), Banding(40, 7)
            ).tolist()
        )
        for t in (texts, truncated)
    )
    collisions = (full_hashes == truncated_hashes).sum(axis=1)
    assert collisions.mean() == pytest.approx(40 * 0.8**7, rel=0.04)
    assert collisions.var() == pytest.approx(40 * 0.8**7 * (1 - 0.8**7), rel=0.15)


@pytest.mark.parametrize(
    ("chunk_items", "count_links"), [(1024, True), (16, True), (8, True), (8, False)]
)
def test_clusters_match_brute_force_across_chunk_sizes(spark, chunk_items, count_links):
    base_text = prose(0, 104)
    long_text = prose(1, 100_000)
    edit_chain = [prose(2, 150)]
    for seed in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 2))
    texts = [
        *EDGE_CASE_TEXTS,
        *edit_chain,
        *(apply_random_edits(base_text, seed, seed % 4) for seed in range(120)),
        *(" ".join(base_text.split()[:length]) for length in (83, 84, 84)),
        *(prose(seed, 40) for seed in range(10, 40)),
        long_text,
        apply_random_edits(long_text, 0, 50),
        long_text[: len(long_text) // 2] + prose(3, 50_000),
        "a b " * 50,
        "a b " * 9,
    ]
    random.Random(0).shuffle(texts)
    docs_df = make_noisy_documents(spark, texts)
    clusters_df = cluster_by_jaccard(
        docs_df, chunk_size=ChunkSize(chunk_items), count_links=count_links
    )
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert sorted_rows(clusters_df) == [
        row if count_links else row[:2] for row in expected
    ]


@pytest.fixture
def compared(spark, monkeypatch):
    """Return an accumulator that counts the text pairs compared by the join."""
    pair_count = spark.sparkContext.accumulator(0)

    def counting_jaccard_matrix(left, right, width):
        pair_count.add(len(left) * len(right))
        return jaccard_matrix(left, right, width)

    monkeypatch.setattr(
        "reviewflow.llm.minhash_join.jaccard_matrix", counting_jaccard_matrix
    )
    return pair_count


def test_counts_links_in_large_dense_cluster_with_linear_comparisons(spark, compared):
    near_duplicates = [apply_random_edits(prose(0, 120), n, 1) for n in range(600)]
    outliers = [
        apply_random_edits(prose(0, 120), n, 2 + n % 3) for n in range(600, 612)
    ]
    texts = [*outliers, *near_duplicates, *near_duplicates[:5], *outliers[:2]]
    clusters_df = cluster_by_jaccard(
        make_documents(spark, texts), chunk_size=ChunkSize(items=20)
    )
    assert sorted_rows(clusters_df) == brute_force_clusters(dict(enumerate(texts)))
    assert 0 < compared.value <= 3 * len(outliers) * len(texts)


def test_texts_near_cluster_center_are_pairwise_similar():
    metric = JaccardMetric(threshold=0.8, width=5)
    texts = pa.array([apply_random_edits(prose(0, 200), n, n % 5) for n in range(200)])
    central_texts = texts.filter(metric.is_central(texts, metric.centre(texts[:15])))
    assert 100 < len(central_texts) < len(texts)
    assert metric.links(central_texts, central_texts).all()
    unrelated_texts = pa.array([prose(n, 30) for n in range(3)])
    assert not metric.is_central(unrelated_texts, metric.centre(unrelated_texts)).any()


def test_assigns_large_cluster_with_linear_comparisons(spark, compared):
    docs_df = make_documents(
        spark, [apply_random_edits(prose(0, 100), n, 1) for n in range(1000)]
    )
    clusters_df = cluster_by_jaccard(
        docs_df, chunk_size=ChunkSize(items=50), count_links=False
    )
    assert sorted_rows(clusters_df) == [(n, 0) for n in range(1000)]
    assert 0 < compared.value <= 3 * 50 * 1000


def test_empty_input_returns_no_rows(spark):
    assert cluster_by_jaccard(make_documents(spark, [])).collect() == []


def test_sample_clusters_match_brute_force(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    assert sorted_rows(similar_documents(spark, sample_dir)) == brute_force_clusters(
        texts
    )
