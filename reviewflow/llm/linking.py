"""Verify and cluster candidate pairs from hash buckets without materializing a pair table.

1. Deduplicate exact copies into one representative with a duplicate count.
2. Shuffle on the bucket hashes to find items that share a bucket; the rest need no comparison.
3. Sort those items to co-locate bucket members, and split them into chunks of bounded size.
4. Form a tile from each pair of chunks that a bucket spans. An item is routed only to tiles where
   it has a candidate, so each pair is compared exactly once, however many buckets it shares.
5. Verify each tile's candidates and return one row per item: its link count and the smallest id
   it is connected to. Merge the tile results with connected components.

A large group of near duplicates would produce a quadratic number of tiles, so it is resolved first
and then compared only with non-members. When links are counted, ``cliques`` resolves the members
close to the group's centre. When only clusters are needed, adjacent chunks are compared to connect
the members.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    mode,
    posexplode,
    sequence,
    some,
    struct,
    when,
    zeroifnull,
)

from reviewflow.llm.arrays import Ragged, concat_ranges
from reviewflow.llm.cliques import Metric, find_cliques
from reviewflow.llm.components import connected_components
from reviewflow.llm.overlaps import overlap_counts
from reviewflow.operators.running_totals import with_exclusive_running_totals
from reviewflow.operators.scaling import semi_join_ids
from reviewflow.sources.scratch import stage

ITEM_SCHEMA = "id bigint, digest binary, bytes bigint, buckets array<bigint>"

# A bucket that fills more than this many chunks is treated as a hot (skewed) bucket.
_HOT_BUCKET_CHUNKS = 4
_TILE_RESULT_SCHEMA = "id bigint, root bigint, links bigint"


@dataclass(frozen=True)
class ChunkSize:
    """Maximum item count and approximate content size limit for one side of a tile."""

    items: int = 1024
    content_bytes: int = 2 * 2**20

    def weight(self, item_bytes: Column) -> Column:
        """Return the bytes an item counts toward the chunk size limit."""
        return greatest(item_bytes, lit(-(-self.content_bytes // self.items)))


def cluster_items(
    items: DataFrame,
    contents: DataFrame,
    num_home_buckets: int,
    metric: Metric,
    chunk_size: ChunkSize,
    count_links: bool = True,
) -> DataFrame:
    """Return ``id``, ``class_id`` (the smallest id in its cluster) and optionally ``n_links``.

    ``items`` is a materialized table with schema ``ITEM_SCHEMA``. Equal digests identify exact
    duplicates, and an item with a null digest has no links. An item is indexed in its first
    ``num_home_buckets`` buckets (``is_home``) and only probes the rest; two probe-only entries
    never form a candidate pair. ``contents`` has columns ``id`` and ``content``.
    """
    unique_items = stage(
        items.where(col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            chunk_size.weight(F.max("bytes")).alias("weight"),
            min_by("buckets", "id").alias("buckets"),
        )
    )

    def verify_candidates(
        routes: DataFrame, cliques: DataFrame | None = None
    ) -> DataFrame:
        chunk_pair = col("chunk"), col("partner")
        return stage(
            _with_clique(routes, cliques)
            .join(unique_items.select("id", "copies", "buckets"), "id")
            .join(semi_join_ids(contents, routes.select("id")), "id")
            .withColumn("partner", explode("partners"))
            .withColumns({"low": least(*chunk_pair), "high": greatest(*chunk_pair)})
            .drop("partner", "partners")
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile: _link_tile(tile, num_home_buckets, metric),
                _TILE_RESULT_SCHEMA,
            )
        )

    entries = _candidate_bucket_entries(unique_items, num_home_buckets)
    hot_entries = entries.where(
        col("load") > _HOT_BUCKET_CHUNKS * chunk_size.content_bytes
    )
    if hot_entries.isEmpty():
        tile_results = verify_candidates(_build_routes(entries, chunk_size))
    elif count_links:
        cliques = find_cliques(
            _assign_families(hot_entries, unique_items, chunk_size), contents, metric
        )
        remaining = _mark_largest_component_probe_only(
            entries, cliques.select("id", col("root").alias("component"))
        )
        tile_results = cliques.union(
            verify_candidates(_build_routes(remaining, chunk_size), cliques)
        )
    else:
        adjacent_results = verify_candidates(
            _build_adjacent_routes(hot_entries, chunk_size)
        )
        remaining = _mark_largest_component_probe_only(
            entries, connected_components(adjacent_results.select("id", "root"))
        )
        tile_results = adjacent_results.union(
            verify_candidates(_build_routes(remaining, chunk_size))
        )
    clusters = _merge_tile_results(items, unique_items, tile_results)
    return clusters if count_links else clusters.drop("n_links")


def _candidate_bucket_entries(
    unique_items: DataFrame, num_home_buckets: int
) -> DataFrame:
    """Return entries of buckets with a candidate pair, plus each bucket's load and minimum id."""
    ranked = unique_items.select(
        "id", "weight", posexplode("buckets").alias("rank", "bucket")
    )
    entries = ranked.withColumn("is_home", col("rank") < num_home_buckets).drop("rank")
    candidate_buckets = (
        entries.groupBy("bucket")
        .agg(
            F.min("id").alias("leader"),
            F.sum("weight").alias("load"),
            ((count("*") > 1) & some("is_home")).alias("has_pair"),
        )
        .where("has_pair")
    )
    return stage(entries.join(stage(candidate_buckets.drop("has_pair")), "bucket"))


def _assign_chunks(entries: DataFrame, chunk_size: ChunkSize) -> DataFrame:
    """Assign each ``id`` to a ``chunk``."""
    sort_keys = entries.groupBy("id", "weight").agg(
        F.min(struct("leader", "is_home")).alias("place")
    )
    offsets = with_exclusive_running_totals(
        sort_keys, ["place", "id"], before=col("weight")
    )
    return offsets.select(
        "id", floor(col("before") / chunk_size.content_bytes).alias("chunk")
    )


def _build_routes(entries: DataFrame, chunk_size: ChunkSize) -> DataFrame:
    """Return each ``id`` with its ``chunk`` and the chunks of its candidates (``partners``)."""
    chunked = entries.join(_assign_chunks(entries, chunk_size), "id")
    # Indexed entries match every entry in the bucket; probe-only entries match only indexed ones.
    matching_home_flags = explode(array_distinct(array(lit(True), ~col("is_home"))))
    spans = stage(
        chunked.select("bucket", "chunk", matching_home_flags.alias("is_home"))
        .groupBy("bucket", "is_home")
        .agg(collect_set("chunk").alias("span"))
    )
    partners = array_distinct(flatten(collect_set("span"))).alias("partners")
    return stage(
        chunked.join(spans, ["bucket", "is_home"]).groupBy("id", "chunk").agg(partners)
    )


def _build_adjacent_routes(entries: DataFrame, chunk_size: ChunkSize) -> DataFrame:
    """Build routes that pair each chunk only with itself and its two neighbours."""
    neighbours = sequence(col("chunk") - 1, col("chunk") + 1)
    return stage(_assign_chunks(entries, chunk_size).withColumn("partners", neighbours))


def _assign_families(
    hot_entries: DataFrame, unique_items: DataFrame, chunk_size: ChunkSize
) -> DataFrame:
    """Return hot-bucket items with ``chunk``, ``copies`` and ``family`` (near-duplicate group).

    A family spans several buckets and no member is in all of them. Each item is labelled with its
    largest bucket, then labels are propagated by taking the mode per bucket and then per item.
    """
    largest_bucket = F.max(struct("load", "bucket"))["bucket"].alias("family")
    mode_label = mode("family", deterministic=True).alias("family")
    initial_labels = hot_entries.join(
        hot_entries.groupBy("id").agg(largest_bucket), "id"
    )
    bucket_labels = stage(initial_labels.groupBy("bucket").agg(mode_label))
    families = hot_entries.join(bucket_labels, "bucket").groupBy("id").agg(mode_label)
    return stage(
        families.join(_assign_chunks(hot_entries, chunk_size), "id").join(
            unique_items["id", "copies"], "id"
        )
    )


def _with_clique(routes: DataFrame, cliques: DataFrame | None) -> DataFrame:
    """Add a ``clique`` id, which two items share only if their link is already counted."""
    if cliques is None:
        return routes.withColumn("clique", col("id"))
    with_roots = routes.join(cliques.select("id", "root"), "id", "left")
    return with_roots.withColumn("clique", coalesce("root", "id")).drop("root")


def _mark_largest_component_probe_only(
    entries: DataFrame, known_components: DataFrame
) -> DataFrame:
    """Mark each bucket's largest known ``component`` as probe-only to skip its internal pairs."""
    labelled = entries.join(known_components, "id", "left").withColumn(
        "component", coalesce("component", "id")
    )
    sizes = labelled.groupBy("bucket", "component").count()
    largest = sizes.groupBy("bucket").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    is_outside_largest = col("component") != col("largest.component")
    is_home = when(col("largest.count") > 1, is_outside_largest).otherwise(
        col("is_home")
    )
    flagged = labelled.join(stage(largest), "bucket").withColumn("is_home", is_home)
    return stage(flagged.select(entries.columns))


def _link_tile(tile: pa.Table, num_home_buckets: int, metric: Metric) -> pa.Table:
    tile = tile.sort_by("id")
    ids, copies, chunks = (tile[name].to_numpy() for name in ("id", "copies", "chunk"))
    cliques = tile["clique"].to_numpy()
    left = np.flatnonzero(chunks == chunks.min())
    right = np.flatnonzero(chunks == chunks.max())
    rows, columns = np.nonzero(
        _compute_link_matrix(
            tile.take(left), tile.take(right), num_home_buckets, metric
        )
    )
    src, dst = left[rows], right[columns]
    # Comparing a chunk with itself yields every pair twice, plus self-pairs.
    is_unique_pair = (src < dst) | (chunks[src] != chunks[dst])
    is_new = is_unique_pair & (cliques[src] != cliques[dst])
    src, dst = src[is_new], dst[is_new]

    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = ids[_find_component_roots(len(ids), src, dst)]
    return pa.table({"id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _compute_link_matrix(
    left: pa.Table, right: pa.Table, num_home_buckets: int, metric: Metric
) -> np.ndarray:
    left_keys = Ragged.from_arrow(left["buckets"])
    right_keys = Ragged.from_arrow(right["buckets"])
    left_home_keys, right_home_keys = (
        keys.where(concat_ranges(0, keys.lengths) < num_home_buckets)
        for keys in (left_keys, right_keys)
    )
    is_candidate = overlap_counts(left_keys, right_home_keys) > 0
    if len(right_home_keys.values) < len(right_keys.values):
        is_candidate |= overlap_counts(left_home_keys, right_keys) > 0
    contents = (side["content"].combine_chunks() for side in (left, right))
    return is_candidate & metric.links(*contents)


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _merge_tile_results(
    items: DataFrame, unique_items: DataFrame, tile_results: DataFrame
) -> DataFrame:
    """Aggregate the tile results and propagate them to exact duplicates."""
    by_digest = stage(
        unique_items.join(
            tile_results.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(connected_components(tile_results.select("id", "root")), "id", "left")
        .select(
            "digest",
            coalesce("component", "id").alias("class_id"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    return items.join(by_digest, "digest", "left").select(
        "id",
        coalesce("class_id", "id").alias("class_id"),
        zeroifnull("n_links").alias("n_links"),
    )
