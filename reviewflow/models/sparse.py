"""Sparse matrix multiplication of batched term counts by the weights of many models at once."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# A block of similar-length rows: row indices, plus column indices and counts padded to equal width.
type Tile = tuple[np.ndarray, np.ndarray, np.ndarray]

# Sized so that the weights gathered for one tile fit in a CPU core's cache.
_TILE_ENTRIES = 4096


def to_coo_arrays(
    vectors: Sequence[pa.StructArray], n_buckets: int
) -> list[np.ndarray]:
    """Stack sparse vectors horizontally into COO arrays of rows, features and counts."""
    blocks = [
        (
            vector.field("indices").value_parent_indices().to_numpy(),
            vector.field("indices").flatten().to_numpy() + block_index * n_buckets,
            vector.field("values").flatten().to_numpy(),
        )
        for block_index, vector in enumerate(vectors)
    ]
    coo_arrays = [np.concatenate(arrays) for arrays in zip(*blocks)]
    return [
        array.astype(np.min_scalar_type(int(array.max(initial=0))))
        for array in coo_arrays
    ]


def build_tiles(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> list[Tile]:
    """Convert COO arrays to the tiled format expected by :func:`sparse_matmul`."""
    row_order = np.argsort(rows, kind="stable")
    columns = columns[row_order]
    counts = counts[row_order]
    lengths = np.bincount(rows)
    row_starts = np.cumsum(lengths) - lengths
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)].astype(
        np.int32
    )
    tiles = []
    while len(remaining):
        offsets = np.arange(lengths[remaining[0]])
        tile_rows, remaining = np.split(
            remaining, [max(1, _TILE_ENTRIES // len(offsets))]
        )
        valid_mask = offsets < lengths[tile_rows, None]
        positions = row_starts[tile_rows, None] + offsets * valid_mask
        tiles.append((tile_rows, columns[positions], counts[positions] * valid_mask))
    return tiles


def sparse_matmul(tiles: Sequence[Tile], dense: np.ndarray, n_rows: int) -> np.ndarray:
    """Multiply a tiled sparse matrix with ``n_rows`` rows by a dense matrix."""
    product = np.zeros((n_rows, dense.shape[1]))
    for rows, columns, counts in tiles:
        product[rows] = (counts[:, None].astype(float) @ dense.take(columns, axis=0))[
            :, 0
        ]
    return product


def weighted_row_stats(
    tiles: Sequence[Tile], weights: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each row's nonzero count, sum and sum of squares as a ``(3, n_rows)`` array.

    Both sums are weighted by the per-column ``weights``.
    """
    stats = np.zeros((3, n_rows))
    for rows, columns, counts in tiles:
        weighted_counts = counts * weights[columns]
        stats[:, rows] = np.sum(
            [counts > 0, weighted_counts, weighted_counts * counts], axis=2
        )
    return stats
