"""Utilities for extracting bytes, words and word hashes from Arrow batches of texts.

Words are delimited by ASCII whitespace: space, and tab through carriage return (0x09-0x0D).
Texts must be non-null, which ``corpus.sanitize_text`` guarantees.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reviewflow.llm.arrays import (
    Ragged,
    bounded_slices,
    extend_hashes,
    lengths_to_offsets,
    release_memory,
    splitmix64_mix,
)

BATCH_BYTES = 2 * 2**20


def text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def text_slices(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each, without splitting any text."""
    yield from bounded_slices(utf8_bytes(texts).offsets, target_bytes)
    release_memory()


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    if len(texts) == 0:
        return Ragged(np.empty(0, np.uint8), np.zeros(1, np.int64))
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def from_utf8_bytes(data: Ragged) -> pa.Array:
    """Build a string array from the UTF-8 bytes in each row of ``data``."""
    buffers = pa.py_buffer(data.offsets.astype(np.int64)), pa.py_buffer(data.values)
    return pa.LargeStringArray.from_buffers(len(data), *buffers).cast(pa.string())


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def byte_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Pack the ``ngram_size`` bytes (at most 7) at each position into a big-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), ">u8", padded, strides=(1,))
    return (uint64_view >> np.uint64(64 - 8 * ngram_size)).view(np.int64)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), parts.values.filter(is_word)
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode the words of each text and return ``(indices, dictionary)``."""
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    offsets = words.offsets.to_numpy().astype(np.int64)
    return Ragged(encoded.indices.to_numpy(), offsets), encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    raw = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, raw), np.uint64, len(raw))


def hash_words(texts: pa.Array) -> Ragged:
    """Return an unsigned 64-bit hash of each word, grouped by text."""
    indices, dictionary = dictionary_encode_words(texts)
    return Ragged(hash_strings(dictionary)[indices.values], indices.offsets)


def ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the word n-gram starting at each position, zero-padding past the end."""
    padded = np.concatenate([word_hashes, np.zeros(ngram_size, np.uint64)])
    hashes = word_hashes
    for shift in range(1, ngram_size):
        hashes = extend_hashes(hashes, padded[shift : shift + len(word_hashes)])
    return splitmix64_mix(hashes)
