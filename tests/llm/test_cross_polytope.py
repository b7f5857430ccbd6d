"""Tests for cross-polytope LSH against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa
import pytest

from reviewflow.llm.cross_polytope import (
    CosineMetric,
    LshConfig,
    cluster_embeddings,
    hadamard_transform,
    plan_lsh_tables,
)
from reviewflow.llm.linking import ChunkSize
from reviewflow.llm.queries import embedding_duplicates
from tests.llm.support import (
    expected_clusters_and_degrees,
    make_df,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def collision_rate(config: LshConfig, left, right) -> float:
    left_buckets, right_buckets = (
        config.buckets(side, np.zeros(len(side), np.uint64)) for side in (left, right)
    )
    num_tables = config.tables
    return np.mean(
        [
            np.isin(a[:num_tables], b).any() or np.isin(b[:num_tables], a).any()
            for a, b in zip(left_buckets, right_buckets)
        ]
    )


@pytest.mark.parametrize(("dimension", "vectors"), [(64, 10**4), (300, 10**9)])
def test_lsh_plan_meets_recall_with_few_false_positives(dimension, vectors):
    rng = np.random.default_rng(1)
    samples = normalize(rng.standard_normal((1500, dimension)))
    config = plan_lsh_tables(vectors, 0.93, 0.99, probes=4)
    assert (
        collision_rate(config, samples, make_vectors_at_cosine(samples, 0.93, rng))
        > 0.98
    )
    assert collision_rate(config, samples, samples[::-1]) < 0.002
    assert config.tables < plan_lsh_tables(vectors, 0.93, 0.99, probes=1).tables / 2


def test_borderline_pairs_and_large_cluster_across_chunks(spark):
    rng = np.random.default_rng(2)
    anchors = normalize(rng.standard_normal((60, 48)))
    cluster = make_vectors_at_cosine(np.repeat(anchors[:1], 100, axis=0), 0.965, rng)
    near = make_vectors_at_cosine(anchors, 0.930001, rng)
    far = make_vectors_at_cosine(anchors, 0.929999, rng)
    vectors = np.concatenate([anchors, 5 * near, far, cluster, cluster[:10]])
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    expected = expected_clusters_and_degrees(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )

    df = make_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    assert (
        sorted_rows(cluster_embeddings(df, 0.93, chunk_size=ChunkSize(items=32)))
        == expected
    )


def test_dense_cluster_with_outliers_and_duplicates(spark):
    rng = np.random.default_rng(3)
    centre = np.repeat(normalize(rng.standard_normal((1, 48))), 300, axis=0)
    core = make_vectors_at_cosine(centre, 0.99, rng)
    outliers = make_vectors_at_cosine(centre[:20], 0.945, rng)
    vectors = np.concatenate([outliers, core, core[:10]])
    labels = np.arange(len(vectors)) % 2
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    expected = expected_clusters_and_degrees(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )

    df = make_df(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())), SCHEMA
    )
    actual = cluster_embeddings(
        df, 0.93, recall=0.999999, chunk_size=ChunkSize(items=16)
    )
    assert sorted_rows(actual) == expected


@pytest.mark.parametrize(("excess", "is_central"), [(-1e-6, True), (1e-6, False)])
def test_is_central_within_half_the_threshold_angle(excess, is_central):
    metric = CosineMetric(0.93)
    angle = math.acos(0.93) / 2 + excess
    mirrored = pa.array([[math.cos(angle), sign * math.sin(angle)] for sign in (-1, 1)])
    assert (
        metric.is_central(mirrored, metric.centre(mirrored)).tolist()
        == [is_central] * 2
    )
    assert metric.links(mirrored, mirrored).all() == is_central


def test_opposite_vectors_are_not_central():
    metric = CosineMetric(0.93)
    vectors = pa.array([[1.0, 2.0], [-1.0, -2.0]])
    assert not metric.is_central(vectors, metric.centre(vectors)).any()


def test_embedding_duplicates_handles_edge_cases(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in 2 * invalid_vectors] + [
        ([1.0, 1.0], None)
    ] * 2
    singletons += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1), ([-1.0, -1.0], 1)]
    duplicates = [
        ([1.0, 1.0], 1),
        ([1.0, 1.0], 1),
        ([1e300, 1e300], 1),
        ([1e-300, 1.1e-300], 1),
    ]
    rows = [(vec_id, *row) for vec_id, row in enumerate(duplicates + singletons)]
    df = with_conflicting_columns(
        make_df(spark, [*rows, rows[1], (None, [1.0, 1.0], 1)], SCHEMA)
    )
    actual = embedding_duplicates(spark, write_corpus(tmp_path, embeddings=df))
    expected = [
        (n, 3, 0, n == 0) if n < 4 else (n, 0, n, True) for n in range(len(rows))
    ]
    assert sorted_rows(actual) == expected


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_df(spark, [], SCHEMA), 0.93).collect() == []
