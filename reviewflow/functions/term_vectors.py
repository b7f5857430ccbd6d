"""Build hashed term-frequency vectors from arrays of words."""

import struct
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat_ws
from pyspark.sql.types import StructField, StructType

from reviewflow.functions.porter import stem_word

_HASH_SEED = 42
_UINT32_MASK = 2**32 - 1
_WORD_CACHE_SIZE = 200_000


def term_vectors(word_list: Column, bucket_counts: Sequence[int]) -> Column:
    """Return a struct with one sparse vector per bucket count, using the count as the field name.

    Equivalent to applying ``HashingTF`` to the stems, but each distinct word is stemmed and hashed
    only once, and the stems are never serialized back to the JVM.
    """
    sizes = {str(n_buckets): n_buckets for n_buckets in bucket_counts}
    if min(bucket_counts, default=1) < 1:
        raise ValueError(
            f"a vector needs at least one bucket, not {min(bucket_counts)}"
        )

    def vectorize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hash_term = lru_cache(_WORD_CACHE_SIZE)(
            lambda word: _murmur3(stem_word(word).encode())
        )
        for batch in batches:
            word_lists = pc.split_pattern(
                pc.if_else(pc.equal(batch, ""), None, batch), " "
            )
            words = word_lists.flatten().dictionary_encode()
            hashes = np.fromiter(map(hash_term, words.dictionary.to_pylist()), np.int64)
            row_ids, word_ids = (
                word_lists.value_parent_indices().to_numpy(),
                words.indices.to_numpy(),
            )
            vectors = [
                _build_sparse_vectors(row_ids, (hashes % n)[word_ids], len(batch), n)
                for n in sizes.values()
            ]
            yield pa.StructArray.from_arrays(vectors, list(sizes))

    schema = StructType([StructField(name, VectorUDT()) for name in sizes])
    return arrow_udf(vectorize, schema)(concat_ws(" ", word_list))


def _build_sparse_vectors(
    row_ids: np.ndarray, buckets: np.ndarray, n_rows: int, n_buckets: int
) -> pa.Array:
    """Aggregate (row, bucket) pairs into one sparse count vector per row."""
    flat_indices, counts = np.unique(row_ids * n_buckets + buckets, return_counts=True)
    offsets = np.searchsorted(flat_indices, np.arange(n_rows + 1) * n_buckets).astype(
        np.int32
    )
    fields = {
        "type": np.zeros(n_rows, np.int8),
        "size": np.full(n_rows, n_buckets, np.int32),
        "indices": pa.ListArray.from_arrays(
            offsets, (flat_indices % n_buckets).astype(np.int32)
        ),
        "values": pa.ListArray.from_arrays(offsets, counts.astype(float)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _murmur3(data: bytes) -> int:
    """Compute the signed 32-bit MurmurHash3."""

    def scramble(block: int) -> int:
        block = block * 0xCC9E2D51 & _UINT32_MASK
        return (block << 15 | block >> 17) * 0x1B873593 & _UINT32_MASK

    state = _HASH_SEED
    tail_start = len(data) - len(data) % 4
    for (block,) in struct.iter_unpack("<I", data[:tail_start]):
        state ^= scramble(block)
        state = ((state << 13 | state >> 19) * 5 + 0xE6546B64) & _UINT32_MASK
    state ^= scramble(int.from_bytes(data[tail_start:], "little")) ^ len(data)
    state = (state ^ state >> 16) * 0x85EBCA6B & _UINT32_MASK
    state = (state ^ state >> 13) * 0xC2B2AE35 & _UINT32_MASK
    state ^= state >> 16
    return state - (state >> 31 << 32)
