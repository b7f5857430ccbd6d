"""Pairwise intersection sizes between two collections of sets, computed within a single task."""

import numpy as np
import pandas as pd

from reviewflow.llm.arrays import Ragged, bounded_slices, lengths_to_offsets

# Counting one pair costs about as much as this many cells of a matrix product.
_CELLS_PER_PAIR = 200
_PAIRS_AT_ONCE = 2**20
_COLUMNS_AT_ONCE = 2048


def overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Return the matrix of intersection sizes. Values must be unique within each input row.

    Rare values are counted pair by pair and common values with a matrix product, which is fast
    both for many small groups of overlapping sets and for a single large one.
    """
    codes, uniques = pd.factorize(np.concatenate([left.values, right.values]))
    left_index = _build_inverted_index(left, codes[: len(left.values)], len(uniques))
    right_index = _build_inverted_index(right, codes[len(left.values) :], len(uniques))
    pair_counts = left_index.lengths * right_index.lengths
    counts = np.zeros((len(left), len(right)), np.int64)
    is_common = pair_counts * _CELLS_PER_PAIR > counts.size

    rare_codes = np.flatnonzero((pair_counts > 0) & ~is_common)
    for batch in bounded_slices(
        lengths_to_offsets(pair_counts[rare_codes]), _PAIRS_AT_ONCE
    ):
        rows = left_index.take(rare_codes[batch])
        columns = right_index.take(rare_codes[batch][rows.owners])
        cells = rows.values[columns.owners] * len(right) + columns.values
        counts += np.bincount(cells, minlength=counts.size).reshape(counts.shape)

    common_codes = np.flatnonzero(is_common)
    for start in range(0, len(common_codes), _COLUMNS_AT_ONCE):
        batch_codes = common_codes[start : start + _COLUMNS_AT_ONCE]
        left_incidence = _build_incidence_matrix(
            left_index.take(batch_codes), len(left)
        )
        counts += (
            left_incidence.T
            @ _build_incidence_matrix(right_index.take(batch_codes), len(right))
        ).astype(np.int64)
    return counts


def _build_inverted_index(sets: Ragged, codes: np.ndarray, code_count: int) -> Ragged:
    """Map each value to the indices of the sets that contain it."""
    sizes = np.bincount(codes, minlength=code_count)
    return Ragged.from_lengths(sets.owners[np.argsort(codes)], sizes)


def _build_incidence_matrix(postings: Ragged, set_count: int) -> np.ndarray:
    matrix = np.zeros((len(postings), set_count), np.float32)
    matrix[postings.owners, postings.values] = 1
    return matrix
