"""Count links within dense near-duplicate clusters without pairwise comparisons.

Jaccard distance and angular distance both satisfy the triangle inequality, so all items within half
the distance threshold of a centre are linked to each other. They form a clique, whose link count
follows from its size. This takes one comparison per item instead of one per pair.

The centre is estimated from a small sample of members. It only affects performance, since items
too far from it fall back to pairwise comparison.
"""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from reviewflow.operators.scaling import semi_join_ids, top_n_per_group
from reviewflow.sources.scratch import stage

# Shrink the clique radius by this margin so rounding errors cannot create false links.
ROUNDING_MARGIN = 1e-9

_CENTRE_SAMPLE_SIZE = 15


class Metric(Protocol):
    """A distance metric for comparing item contents."""

    def links(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the Boolean adjacency matrix between two arrays of contents."""

    def centre(self, contents: pa.Array) -> bytes:
        """Estimate the centre of the contents, serialized for ``is_central``."""

    def is_central(self, contents: pa.Array, centre: bytes) -> np.ndarray:
        """Return a mask of the contents within half the distance threshold of ``centre``."""


def find_cliques(members: DataFrame, contents: DataFrame, metric: Metric) -> DataFrame:
    """Return a staged DataFrame of ``id``, ``root`` (lowest id in the clique) and in-clique ``links``.

    ``members`` must be staged and have ``id``, ``copies`` (duplicate count), ``family`` (candidate
    cluster) and ``chunk`` (bounded-size partition of the cluster). ``contents`` has ``id`` and
    ``content``. Members that belong to no clique are omitted.
    """

    def filter_central_members(chunk: pa.Table, centres: pa.Table) -> pa.Table:
        within_radius = metric.is_central(
            chunk["content"].combine_chunks(), centres["centre"][0].as_py()
        )
        return chunk.select(["id", "family", "copies"]).filter(within_radius)

    member_contents = members.join(semi_join_ids(contents, members.select("id")), "id")
    chunk_keys = stage(members.select("family", "chunk").distinct())
    centres = chunk_keys.join(_estimate_centres(members, contents, metric), "family")
    cliques = stage(
        member_contents.groupBy("family", "chunk")
        .cogroup(centres.groupBy("family", "chunk"))
        .applyInArrow(filter_central_members, "id bigint, family bigint, copies bigint")
    )
    sizes = cliques.groupBy("family").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    links = (col("size") - col("copies")).alias("links")
    return stage(cliques.join(stage(sizes), "family").select("id", "root", links))


def _estimate_centres(
    members: DataFrame, contents: DataFrame, metric: Metric
) -> DataFrame:
    """Estimate and stage the ``centre`` of each ``family`` from members sampled by id hash."""

    def compute_centre(sample: pa.Table) -> pa.Table:
        centre = metric.centre(sample["content"].combine_chunks())
        return pa.table(
            {"family": sample["family"][:1], "centre": pa.array([centre], pa.binary())}
        )

    sample_order = [xxhash64("id"), col("id")]
    samples = stage(
        top_n_per_group(members, "family", sample_order, _CENTRE_SAMPLE_SIZE, "seat")
    )
    sample_contents = samples.join(semi_join_ids(contents, samples.select("id")), "id")
    return stage(
        sample_contents.groupBy("family").applyInArrow(
            compute_centre, "family bigint, centre binary"
        )
    )
