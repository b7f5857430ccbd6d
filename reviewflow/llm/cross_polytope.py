"""Near-duplicate embedding detection with cross-polytope LSH (Andoni et al., NeurIPS 2015).

Each hash applies a pseudo-random rotation (three rounds of sign flips and the fast Hadamard
transform) and returns the nearest signed axis. A table's bucket key combines several such hashes.
Multiprobe LSH also checks each vector's next-closest buckets, so far fewer tables are needed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when, xxhash64

from reviewflow.llm.arrays import (
    Ragged,
    bounded_slices,
    extend_hashes,
    concat_ranges,
    splitmix64_mix,
)
from reviewflow.llm.cliques import ROUNDING_MARGIN
from reviewflow.llm.corpus import deduplicate_by_id
from reviewflow.llm.linking import ITEM_SCHEMA, ChunkSize, cluster_items
from reviewflow.sources.scratch import stage

# Rotated axes per hash. Fixed so that collision rates do not depend on the embedding dimension.
AXES = 64
# Minimum number of buckets per vector, so that most vectors have no random collisions.
BUCKETS_PER_VECTOR = 256

_SIMULATION_PAIRS = 2000
_COMPONENTS_PER_BATCH = 2**16


@dataclass(frozen=True)
class LshConfig:
    """Number of LSH ``tables``, ``hashes`` per bucket key and ``probes`` per table."""

    tables: int
    hashes: int
    probes: int

    def buckets(self, unit_vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Return each vector's primary bucket in every table, then its other probed buckets."""
        padded_dim = max(AXES, 1 << (unit_vectors.shape[1] - 1).bit_length())
        padded = np.zeros((padded_dim, len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        table_buckets = []
        for table in range(self.tables):
            rng = np.random.default_rng(table)
            signs = rng.choice(np.float32([-1, 1]), (self.hashes, 3, padded_dim))
            rotations = [rotate(padded, sign_flips)[:AXES].T for sign_flips in signs]
            seeds = splitmix64_mix(extend_hashes(scopes, np.uint64(table)))
            table_buckets.append(multiprobe_buckets(rotations, seeds, self.probes))
        return np.stack(table_buckets, axis=2).reshape(len(unit_vectors), -1)


@dataclass(frozen=True)
class CosineMetric:
    """Metric that links vectors whose cosine similarity is at least ``threshold``."""

    threshold: float

    def links(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        unit_vectors = _normalize_vectors(
            Ragged.from_arrow(pa.concat_arrays([left, right]))
        )
        return unit_vectors[: len(left)] @ unit_vectors[len(left) :].T >= self.threshold

    def centre(self, contents: pa.Array) -> bytes:
        """Return the component-wise median of the normalized vectors as bytes."""
        return np.median(
            _normalize_vectors(Ragged.from_arrow(contents)), axis=0
        ).tobytes()

    def is_central(self, contents: pa.Array, centre: bytes) -> np.ndarray:
        unit_vectors = _normalize_vectors(Ragged.from_arrow(contents))
        centre_vector = np.frombuffer(centre)
        half_angle_cosine = math.sqrt((1 + self.threshold) / 2) + ROUNDING_MARGIN
        dot_products = (
            unit_vectors[:, : len(centre_vector)]
            @ centre_vector[: unit_vectors.shape[1]]
        )
        return dot_products > half_angle_cosine * np.linalg.norm(centre_vector)


def plan_lsh_tables(
    n_vectors: int, threshold: float, recall: float, probes: int
) -> LshConfig:
    """Choose the hash count for ``n_vectors`` and the table count for ``recall`` at the threshold.

    The multiprobe collision probability has no closed form, so it is estimated from random pairs.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 1 <= probes <= AXES):
        raise ValueError(
            f"threshold must lie in (0, 1], recall in (0, 1), probes in [1, {AXES}]"
        )
    n_hashes = math.ceil(math.log(BUCKETS_PER_VECTOR * max(1, n_vectors), 2 * AXES))
    left, noise = np.random.default_rng(0).standard_normal(
        (2, n_hashes, _SIMULATION_PAIRS, AXES)
    )
    right = threshold * left + math.sqrt(1 - threshold**2) * noise
    seeds = np.zeros(_SIMULATION_PAIRS, np.uint64)
    left_buckets = multiprobe_buckets(left, seeds, probes)
    right_buckets = multiprobe_buckets(right, seeds, probes)
    n_collisions = (
        (
            (left_buckets == right_buckets[:, :1])
            | (right_buckets == left_buckets[:, :1])
        )
        .any(axis=1)
        .sum()
    )
    miss_rate = 1 - (n_collisions + 1) / (_SIMULATION_PAIRS + 2)
    return LshConfig(math.ceil(math.log(1 - recall, miss_rate)), n_hashes, probes)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float,
    recall: float = 0.999,
    probes: int = 4,
    chunk_size: ChunkSize = ChunkSize(),
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``vec_id``, ``class_id`` and ``n_links``.

    The input needs ``vec_id``, ``embedding`` and ``label``. Vectors with the same label and
    dimension are linked if their double-precision cosine similarity is at least ``threshold``. A
    pair exactly at the threshold is found with a probability of about ``recall``, regardless of
    table size. ``class_id`` is the minimum id in the connected component.

    A vector is never linked if its label is null, or if it is null, empty, zero or contains a null
    or non-finite component. Otherwise, identical vectors always link. Ids are deduplicated with
    ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns no rows.
    """
    scope = when(col("label").isNotNull(), xxhash64("label", size("embedding")))
    ids = col("vec_id").cast("bigint")
    projected = embeddings.select(ids, "embedding", scope).toDF(
        "id", "content", "scope"
    )
    vectors = deduplicate_by_id(projected, "id")
    max_label_count = embeddings.groupBy("label").count().agg(F.max("count")).first()[0]
    lsh_config = plan_lsh_tables(max_label_count or 0, threshold, recall, probes)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["content"].offsets.to_numpy(), _COMPONENTS_PER_BATCH
            ):
                yield from _compute_signatures(batch[row_slice], lsh_config)

    signatures = stage(vectors.mapInArrow(hash_partition, ITEM_SCHEMA))
    contents = vectors.drop("scope")
    clusters = cluster_items(
        signatures, contents, lsh_config.tables, CosineMetric(threshold), chunk_size
    )
    return clusters.withColumnRenamed("id", "vec_id")


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    dim, n_columns = columns.shape
    for level in range(dim.bit_length() - 1):
        halves = columns.reshape(-1, 2, n_columns << level)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dim, n_columns) / math.sqrt(dim)


def rotate(columns: np.ndarray, sign_flips: np.ndarray) -> np.ndarray:
    """Apply a sign flip and a Hadamard transform for each row of ``sign_flips``."""
    for signs in sign_flips:
        columns = hadamard_transform(columns * signs[:, None])
    return columns


def multiprobe_buckets(
    rotations: Sequence[np.ndarray], seeds: np.ndarray, probes: int
) -> np.ndarray:
    """Return each vector's primary bucket, then those most likely to hold a near neighbour.

    Probing another axis costs the squared gap to the largest coordinate, summed over the hashes.
    """
    rows = np.arange(len(seeds))[:, None]
    buckets = seeds[:, None]
    costs = np.zeros((len(seeds), 1))
    for rotated in rotations:
        axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[:, :probes]
        top_coords = rotated[rows, axes]
        vertices = (2 * axes + (top_coords < 0)).astype(np.uint64)
        gaps = (np.abs(top_coords[:, :1]) - np.abs(top_coords)) ** 2
        combined_costs = (costs[:, :, None] + gaps[:, None, :]).reshape(len(seeds), -1)
        best = np.argsort(combined_costs, axis=1, kind="stable")[:, :probes]
        costs = combined_costs[rows, best]
        buckets = splitmix64_mix(
            extend_hashes(buckets[rows, best // probes], vertices[rows, best % probes])
        )
    return buckets


def _compute_signatures(
    batch: pa.RecordBatch, lsh_config: LshConfig
) -> Iterator[pa.RecordBatch]:
    """Hash vectors in groups of equal dimension, treating invalid vectors as empty."""
    vectors = Ragged.from_arrow(batch["content"].cast(pa.list_(pa.float64())))
    with np.errstate(invalid="ignore"):
        max_abs = Ragged(np.abs(vectors.values), vectors.offsets).reduce(np.maximum)
    is_labelled = batch["scope"].is_valid().to_numpy(zero_copy_only=False)
    vectors = vectors.where(
        (is_labelled & np.isfinite(max_abs) & (max_abs > 0))[vectors.owners]
    )
    for dim in np.unique(vectors.lengths):
        rows = np.flatnonzero(vectors.lengths == dim)
        group = vectors.take(rows)
        buckets = np.empty((len(rows), 0), np.int64)
        scopes = batch["scope"].take(rows).fill_null(0).to_numpy().view(np.uint64)
        if dim:
            buckets = lsh_config.buckets(_normalize_vectors(group), scopes).view(
                np.int64
            )
        # Identical vectors are duplicates only if they share a label.
        scoped_hashes = extend_hashes(
            scopes[group.owners], group.values.view(np.uint64)
        )
        yield pa.record_batch(
            {
                "id": batch["id"].take(rows),
                "digest": Ragged(scoped_hashes, group.offsets).digests(),
                "bytes": group.lengths * group.values.itemsize,
                "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
            }
        )


def _normalize_vectors(vectors: Ragged) -> np.ndarray:
    """Zero-pad and L2-normalize vectors. Scaling first avoids overflow and underflow."""
    matrix = np.zeros((len(vectors), vectors.lengths.max()))
    matrix[vectors.owners, concat_ranges(0, vectors.lengths)] = vectors.values
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
