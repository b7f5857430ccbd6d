"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct word.

Common BPE tokenizers never merge across the start of a whitespace run, or between a letter and a
following period or comma. Texts are split at those boundaries and each fragment's ids are cached,
which gives the same ids as encoding whole texts at a fraction of the cost. Tokenizers that are not
known to support this splitting fall back to encoding whole texts.
"""

import json
import os
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from reviewflow.llm.arrays import Ragged, lengths_to_offsets
from reviewflow.llm.texts import from_utf8_bytes, is_space, utf8_bytes

MEMORY_BYTES = 48 * 2**20

_FRAGMENTS_PER_CALL = 250
_ID_LIST = pa.list_(pa.int32())
_PLAIN_WORD_PATTERN = r"^\s\pL+$"
# ASCII whitespace characters as represented in byte-level vocabularies.
_BYTE_LEVEL_SPACES = tuple("ĉĊċČčĠ")

# Tokenizer pipeline steps that give the same result on a whole text as on its fragments.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)
# Non-ASCII whitespace and two-byte lowercase letters, as UTF-8 bytes packed into integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(c.encode()) for c in map(chr, range(0x80, 0x3001)) if c.isspace()
]
_MULTIBYTE_LETTERS = [
    int.from_bytes(c.encode())
    for c in map(chr, range(0x80, 0x500))
    if category(c) == "Ll"
]


@dataclass(frozen=True)
class EncodedBatch:
    """Token ids for a batch of texts, with sentence start offsets into ``ids.values``."""

    ids: Ragged
    sentence_starts: np.ndarray

    @classmethod
    def join(cls, batches: Sequence[Self]) -> Self:
        """Concatenate one or more batches in order."""
        values = np.concatenate([batch.ids.values for batch in batches])
        lengths = np.concatenate([batch.ids.lengths for batch in batches])
        offsets = lengths_to_offsets([len(batch.ids.values) for batch in batches])
        starts = [
            offset + batch.sentence_starts for offset, batch in zip(offsets, batches)
        ]
        return cls(Ragged.from_lengths(values, lengths), np.concatenate(starts))


class TextEncoder:
    """Encodes batches of texts without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.cuts_texts = _supports_splitting(config)
        self._suffix = config["model"].get("end_of_word_suffix")
        self._is_word_edge = _word_boundary_mask(
            self._tokenizer.get_vocab(), self._suffix
        )
        self._memory = pa.schema(
            {"fragment": pa.string(), "ids": _ID_LIST}
        ).empty_table()

    def encode(self, texts: pa.Array, eos_id: int) -> EncodedBatch:
        """Encode each text as token ids and append ``eos_id``."""
        data = utf8_bytes(texts)
        is_split = np.zeros(len(data.values) + 1, bool)
        is_split[data.offsets] = True
        if self.cuts_texts:
            is_split[_find_safe_cuts(data.values)] = True
        splits = np.flatnonzero(is_split)

        fragments = from_utf8_bytes(Ragged(data.values, splits)).dictionary_encode()
        ids = Ragged.from_arrow(
            self._recall(fragments.dictionary).take(fragments.indices)
        )
        bounds = ids.offsets[np.searchsorted(splits, data.offsets)]
        ids_with_eos = Ragged(
            np.insert(ids.values, bounds[1:], eos_id), bounds + np.arange(len(bounds))
        )
        starts = ids.offsets[1:-1][_starts_sentence(data.values, splits[1:-1])]
        starts = starts[(np.diff(starts, prepend=-1) > 0) & ~np.isin(starts, bounds)]
        return EncodedBatch(ids_with_eos, starts + np.searchsorted(bounds[1:], starts))

    def _recall(self, fragments: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct fragments in the cache, encoding any misses."""
        matches = pc.index_in(self._memory["fragment"], fragments)
        hits = matches.drop_null().to_numpy()
        cached_ids = self._memory["ids"].filter(matches.is_valid())
        misses = np.delete(np.arange(len(fragments)), hits)
        is_word = np.asarray(
            pc.match_substring_regex(fragments.take(misses), _PLAIN_WORD_PATTERN)
        )
        word_misses = misses[is_word]
        other_misses = misses[~is_word]
        new_ids = self._learn(fragments.take(word_misses), fragments.take(other_misses))

        indices = np.empty(len(fragments), np.int32)
        indices[np.concatenate([hits, word_misses, other_misses])] = np.arange(
            len(fragments)
        )
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(indices)

    def _learn(self, words: pa.Array, other_fragments: pa.Array) -> pa.ListArray:
        """Encode and cache new fragments, returning their token ids.

        Entries are appended as a new chunk to avoid copying the cache. When the cache is full, the
        newer half is evicted, since older entries tend to be the more frequent words.
        """
        encoded_chunks = [
            *map(self._ask_together, _batch_fragments(words)),
            *map(self._ask_each, _batch_fragments(other_fragments)),
        ]
        ids = pa.chunked_array(encoded_chunks, _ID_LIST).combine_chunks()
        if len(ids):
            entries = pa.table(
                {"fragment": pa.concat_arrays([words, other_fragments]), "ids": ids}
            )
            self._memory = pa.concat_tables([self._memory, entries])
        while self._memory.nbytes > MEMORY_BYTES:
            self._memory = self._memory[: len(self._memory) // 2]
        return ids

    def _ask_together(self, words: list[str]) -> pa.ListArray:
        """Encode words as one string if possible, which is twice as fast as encoding each one."""
        if self.cuts_texts:
            ids = self._ask_each(["".join(words)]).values.to_numpy()
            bounds = np.flatnonzero(self._is_word_edge[ids])
            if len(bounds) == len(words):
                offsets = (
                    np.append(0, bounds + 1)
                    if self._suffix
                    else np.append(bounds, len(ids))
                )
                return Ragged(ids, offsets).to_arrow()
        return self._ask_each(words)

    def _ask_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _ID_LIST)


class SharedEncoder:
    """Broadcasts a tokenizer file to the executors and lazily creates one encoder per worker."""

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        with open(tokenizer_path, encoding="utf-8") as file:
            self._shared = spark.sparkContext.broadcast({"definition": file.read()})

    def encode(self, texts: pa.Array, eos_id: int) -> EncodedBatch:
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = TextEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts, eos_id)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of an id array serialized as little-endian 32-bit integers."""

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        rows = Ragged.from_arrow(id_lists)
        return pa.array([zlib.crc32(row.astype("<u4")) for row in rows], pa.int64())

    return checksum(ids)


def _word_boundary_mask(vocabulary: dict[str, int], suffix: str | None) -> np.ndarray:
    """Return a mask of the token ids that end a word, or that start one if ``suffix`` is unset."""
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, token_id in vocabulary.items():
        mask[token_id] = (
            token.endswith(suffix) if suffix else token.startswith(_BYTE_LEVEL_SPACES)
        )
    return mask


def _batch_fragments(fragments: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
        yield fragments.slice(start, _FRAGMENTS_PER_CALL).to_numpy(
            zero_copy_only=False
        ).tolist()


def _find_safe_cuts(data: np.ndarray) -> np.ndarray:
    prev_bytes, next_bytes = data[:-1], data[1:]
    splits = 1 + np.flatnonzero(is_space(next_bytes) & (prev_bytes > 0x20))
    # Avoid splitting inside a whitespace run that starts with a non-ASCII character.
    splits = splits[~_follows_one_of(data, splits, _MULTIBYTE_SPACES)]
    punct_offsets = 1 + np.flatnonzero(
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    follows_letter = (data[punct_offsets - 1] >= ord("a")) & (
        data[punct_offsets - 1] <= ord("z")
    )
    return np.append(
        splits,
        punct_offsets[
            follows_letter | _follows_one_of(data, punct_offsets, _MULTIBYTE_LETTERS)
        ],
    )


def _follows_one_of(
    data: np.ndarray, offsets: np.ndarray, multibyte_chars: list[int]
) -> np.ndarray:
    mask = data[offsets - 1] >= 0x80
    ends = offsets[mask] - 1
    prev_bytes = sum(
        data.take(ends - n, mode="clip").astype(np.int32) << (8 * n) for n in range(3)
    )
    mask[mask.nonzero()] = np.isin(prev_bytes, multibyte_chars) | np.isin(
        prev_bytes & 0xFFFF, multibyte_chars
    )
    return mask


def _starts_sentence(data: np.ndarray, splits: np.ndarray) -> np.ndarray:
    prev_bytes = data[splits - 1]
    next_bytes = data[splits]
    ends_sentence = (
        (prev_bytes == ord(".")) | (prev_bytes == ord("!")) | (prev_bytes == ord("?"))
    )
    return (next_bytes == ord("\n")) | (ends_sentence & is_space(next_bytes))


def _supports_splitting(definition: dict) -> bool:
    steps = [*_steps(definition["normalizer"]), *_steps(definition["pre_tokenizer"])]
    added_tokens_are_safe = all(
        not (token["lstrip"] or token["rstrip"] or token["single_word"])
        and not any(char.isspace() or char in ".," for char in token["content"])
        for token in definition["added_tokens"]
    )
    return (
        added_tokens_are_safe
        and not definition["model"].get("dropout")
        and any(_matches_any(step, _WORD_SPLITTERS) for step in steps)
        and all(_matches_any(step, _WORD_SPLITTERS + _LOCAL_STEPS) for step in steps)
    )


def _steps(component: dict | None) -> list[dict]:
    if component is None:
        return []
    return component.get("normalizers") or component.get("pretokenizers") or [component]


def _matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(key) == value for key, value in spec.items()) for spec in specs
    )
