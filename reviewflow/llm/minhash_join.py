"""Self-join of documents on the Jaccard similarity of their word n-grams, using MinHash LSH."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewflow.llm.arrays import Ragged, extend_hashes, concat_ranges, splitmix64_mix
from reviewflow.llm.cliques import ROUNDING_MARGIN
from reviewflow.llm.corpus import prepare_texts
from reviewflow.llm.linking import ITEM_SCHEMA, ChunkSize, cluster_items
from reviewflow.llm.overlaps import overlap_counts
from reviewflow.llm.texts import hash_words, text_batches, utf8_bytes
from reviewflow.sources.scratch import stage

# Every hash function scans all shingles in a batch, so they should fit in the CPU cache.
_SIGNATURE_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class Banding:
    """LSH banding: a pair is a candidate if all ``rows`` MinHash values match in any band."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands


@dataclass(frozen=True)
class JaccardMetric:
    """Links texts whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``."""

    threshold: float
    width: int

    def links(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        return jaccard_matrix(left, right, self.width) >= self.threshold

    def centre(self, contents: pa.Array) -> bytes:
        """Return the shingles that occur in more than half of the texts."""
        shingles, doc_freqs = np.unique(
            _shingle_sets(contents, self.width).values, return_counts=True
        )
        return shingles[2 * doc_freqs > len(contents)].tobytes()

    def is_central(self, contents: pa.Array, centre: bytes) -> np.ndarray:
        centre_shingles = np.frombuffer(centre, np.uint64)
        sets = _shingle_sets(contents, self.width), Ragged.from_lengths(
            centre_shingles, [len(centre_shingles)]
        )
        return (
            _jaccard_similarities(*sets)[:, 0]
            >= (1 + self.threshold) / 2 + ROUNDING_MARGIN
        )


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the longest bands (fewest false positives) that reach ``recall`` in ``max_hashes``."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if (banding := Banding(bands, rows)).recall(threshold) >= recall:
                return banding
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


def cluster_by_jaccard(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 288,
    chunk_size: ChunkSize = ChunkSize(),
    count_links: bool = True,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per document.

    Two documents are linked if their full sets of 64-bit shingle hashes have a Jaccard similarity
    of at least ``threshold``. A pair at the threshold is found with probability ``recall``, and
    more similar pairs are far less likely to be missed. ``class_id`` is the smallest id in the
    connected component. Disabling ``count_links`` omits ``n_links`` and yields the same clusters,
    at much lower cost if some are very large and sparsely connected.

    Words are not normalized. A text shorter than a shingle forms a single shingle; null, empty and
    blank texts have no links; long texts are not truncated. Ids are handled as in
    ``corpus.deduplicate_by_id``, other columns are ignored, and empty input yields empty output.
    """
    banding = choose_banding(threshold, recall, max_hashes)

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, _SIGNATURE_BATCH_BYTES):
            words = hash_words(batch["text"])
            yield pa.record_batch(
                {
                    "id": batch["doc_id"],
                    "digest": words.digests(),
                    "bytes": utf8_bytes(batch["text"]).lengths,
                    "buckets": band_hashes(
                        shingle_hashes(words, shingle_words), banding
                    ),
                }
            )

    texts = prepare_texts(docs)
    signatures = texts.mapInArrow(compute_signatures, ITEM_SCHEMA)
    contents = texts.toDF("id", "content")
    metric = JaccardMetric(threshold, shingle_words)
    clusters = cluster_items(
        stage(signatures), contents, banding.bands, metric, chunk_size, count_links
    )
    return clusters.withColumnRenamed("id", "doc_id")


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Hash every ``width``-word shingle, treating a shorter text as a single shingle."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = words.values[starts]
    for shift in range(1, width):
        next_words = words.values.take(starts + shift, mode="clip")
        hashes = extend_hashes(hashes, next_words * (starts + shift < ends))
    return Ragged.from_lengths(splitmix64_mix(hashes), counts)


def band_hashes(shingles: Ragged, banding: Banding) -> pa.ListArray:
    """Return one 64-bit hash per band for each text, or an empty list if it has no shingles."""
    has_shingles = shingles.lengths > 0
    starts = shingles.offsets[:-1][has_shingles]
    values = shingles.values.astype(np.uint32)
    shape = banding.bands, banding.rows
    # Multiplying by an odd number permutes the 32-bit values.
    factors = (
        splitmix64_mix(1 + np.arange(math.prod(shape), dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    minhashes = np.array(
        [np.minimum.reduceat(values * factor, starts) for factor in factors]
    )

    hashes = np.arange(banding.bands, dtype=np.uint64)[:, None]
    for row in minhashes.reshape(*shape, len(starts)).swapaxes(0, 1):
        hashes = splitmix64_mix(extend_hashes(hashes, row))
    return Ragged.from_lengths(
        hashes.T.ravel().view(np.int64), has_shingles * banding.bands
    ).to_arrow()


def jaccard_matrix(left: pa.Array, right: pa.Array, width: int) -> np.ndarray:
    """Return the pairwise Jaccard similarities between the texts in ``left`` and ``right``."""
    return _jaccard_similarities(
        _shingle_sets(left, width), _shingle_sets(right, width)
    )


def _jaccard_similarities(left: Ragged, right: Ragged) -> np.ndarray:
    intersections = overlap_counts(left, right)
    return intersections / np.maximum(
        1, left.lengths[:, None] + right.lengths - intersections
    )


def _shingle_sets(texts: pa.Array, width: int) -> Ragged:
    shingles = shingle_hashes(hash_words(texts), width)
    for row in shingles:
        row.sort()
    is_first = concat_ranges(0, shingles.lengths) == 0
    return shingles.where(is_first | (shingles.values != np.roll(shingles.values, 1)))
