"""Input features for the toxicity network: a word embedding and a character embedding per word.

The character embedding is the mean over the word's n-grams, so it also covers inflected, misspelled
and out-of-vocabulary words.
"""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from reviewflow.llm.arrays import Ragged, concat_ranges
from reviewflow.llm.texts import (
    byte_ngrams,
    from_utf8_bytes,
    hash_strings,
    dictionary_encode_words,
    utf8_bytes,
)

# Character n-gram lengths in UTF-8 bytes. Words are padded with a space on each side.
NGRAM_BYTES = (5, 7)
# Longer words are split into chunks to bound the work per window.
MAX_WORD_CHARS = 100
# Likelihood-ratio thresholds at which a key's association with toxic texts starts to get weight,
# and at which it is treated as certain.
MIN_SIGNIFICANCE = 8.0
FULL_WEIGHT_SIGNIFICANCE = 30.0

_PUNCTUATION_TO_SPACE = np.array(
    [32 if chr(b) in string.punctuation else b for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class WordBatch:
    """Texts dictionary-encoded as word ids, with the hash and n-grams of each distinct word."""

    numbers: Ragged
    hashes: np.ndarray
    grams: Ragged

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on whitespace and ASCII punctuation, and lowercase the words."""
        text_bytes = utf8_bytes(texts)
        cleaned = from_utf8_bytes(
            Ragged(_PUNCTUATION_TO_SPACE.take(text_bytes.values), text_bytes.offsets)
        )
        word_ids, vocab = dictionary_encode_words(cleaned)
        if pc.any(pc.greater(pc.binary_length(vocab), MAX_WORD_CHARS)).as_py():
            long_word_pattern = rf"[^ \t-\r]{{{MAX_WORD_CHARS}}}"
            word_ids, vocab = dictionary_encode_words(
                pc.replace_substring_regex(cleaned, long_word_pattern, r"\0 ")
            )
        vocab = pc.utf8_lower(vocab)
        padded = utf8_bytes(pc.binary_join_element_wise("", vocab, "", " "))
        bytes_left = padded.lengths[padded.owners] - concat_ranges(0, padded.lengths)
        ngrams = np.stack(
            [byte_ngrams(padded.values, width) for width in NGRAM_BYTES], axis=1
        )
        in_bounds = bytes_left[:, None] >= np.array(NGRAM_BYTES)
        all_ngrams = Ragged(ngrams.ravel(), padded.offsets * len(NGRAM_BYTES))
        return cls(
            word_ids,
            hash_strings(vocab).view(np.int64),
            all_ngrams.where(in_bounds.ravel()),
        )


@dataclass(frozen=True)
class Embedding:
    """An embedding table with one row per key and a final, always-zero row for unknown keys."""

    keys: pd.Index
    vectors: np.ndarray

    @classmethod
    def start(
        cls, keys: Ragged, text_words: Ragged, labels: np.ndarray, dim: int
    ) -> Self:
        """Initialize vectors for keys seen more than once: toxicity log odds, followed by zeros.

        ``keys`` holds the keys of each distinct word, and ``text_words`` the distinct words of each
        text. Most words in a toxic text are non-toxic, so without this initialization the network
        overfits a small sample before it identifies the few informative words.
        """
        codes, unique_keys = pd.factorize(keys.values)
        keys, is_toxic = Ragged(codes, keys.offsets), labels[text_words.owners] == 1
        n_toxic, n_nontoxic = (
            _count_occurrences(keys, text_words.values[mask])
            for mask in (is_toxic, ~is_toxic)
        )
        is_repeated = n_toxic + n_nontoxic > 1
        vectors = np.zeros((is_repeated.sum() + 1, dim), np.float32)
        vectors[:-1, 0] = _toxicity_log_odds(
            keys, text_words.where(is_toxic), n_toxic, n_nontoxic
        )[is_repeated]
        return cls(pd.Index(unique_keys[is_repeated]), vectors)

    def descend(self, rows: np.ndarray, updates: np.ndarray) -> None:
        np.subtract.at(self.vectors, rows[rows >= 0], updates[rows >= 0])


@dataclass(frozen=True)
class WordInputs:
    """The word and character n-gram embedding tables."""

    words: Embedding
    grams: Embedding

    @classmethod
    def start(cls, words: WordBatch, labels: np.ndarray, dim: int) -> Self:
        unique_ids = [np.unique(row) for row in words.numbers]
        text_words = Ragged.from_lengths(
            np.concatenate(unique_ids), list(map(len, unique_ids))
        )
        hashes = Ragged(words.hashes, np.arange(len(words.hashes) + 1))
        return cls(
            *(
                Embedding.start(keys, text_words, labels, dim)
                for keys in (hashes, words.grams)
            )
        )

    def rows(self, words: WordBatch) -> tuple[np.ndarray, Ragged]:
        """Look up the embedding row indices of each distinct word and its n-grams."""
        ngram_rows = Ragged(
            self.grams.keys.get_indexer(words.grams.values), words.grams.offsets
        )
        return self.words.keys.get_indexer(words.hashes), ngram_rows

    def vectors(self, word_rows: np.ndarray, ngram_rows: Ragged) -> np.ndarray:
        """Return each word's embedding concatenated with the mean of its n-gram embeddings."""
        columns = self.grams.vectors.take(ngram_rows.values, axis=0).T
        sums = [Ragged(column, ngram_rows.offsets).reduce(np.add) for column in columns]
        means = np.stack(sums, axis=1) * _ngram_weights(ngram_rows)
        return np.concatenate(
            [self.words.vectors.take(word_rows, axis=0), means], axis=1
        )

    def descend(
        self, word_rows: np.ndarray, ngram_rows: Ragged, updates: np.ndarray
    ) -> None:
        """Apply a gradient descent step. ``updates`` is shaped like the output of ``vectors``."""
        word_updates, ngram_updates = np.split(updates, 2, axis=1)
        self.words.descend(word_rows, word_updates)
        self.grams.descend(
            ngram_rows.values,
            (ngram_updates * _ngram_weights(ngram_rows))[ngram_rows.owners],
        )


def _ngram_weights(ngram_rows: Ragged) -> np.ndarray:
    return 1 / np.maximum(1, ngram_rows.lengths[:, None]).astype(np.float32)


def _count_occurrences(keys: Ragged, word_ids: np.ndarray) -> np.ndarray:
    """Count the occurrences of each key in the given words."""
    return np.bincount(
        keys.values, np.bincount(word_ids, minlength=len(keys))[keys.owners]
    )


def _toxicity_log_odds(
    keys: Ragged, toxic_texts: Ragged, n_toxic: np.ndarray, n_nontoxic: np.ndarray
) -> np.ndarray:
    """Compute each key's toxicity log odds ratio from its counts in toxic and non-toxic texts.

    Ratios with low significance are shrunk towards zero. A toxic text does not count towards an
    uncertain key if it also contains a far more significant key.
    """
    base_rate = (n_toxic.sum() + 1) / (n_toxic.sum() + n_nontoxic.sum() + 2)

    def score_keys(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rate = (counts + base_rate) / (counts + n_nontoxic + 1)
        toxic_llr = np.log(rate / base_rate)
        nontoxic_llr = np.log((1 - rate) / (1 - base_rate))
        return toxic_llr - nontoxic_llr, np.where(
            toxic_llr > 0, 2 * (counts * toxic_llr + n_nontoxic * nontoxic_llr), 0
        )

    _, significance = score_keys(n_toxic)
    candidates = keys.where(significance[keys.values] > MIN_SIGNIFICANCE).take(
        toxic_texts.values
    )
    text_ids = toxic_texts.owners[candidates.owners]
    key_significance = significance[candidates.values]
    max_significance = np.zeros(len(toxic_texts))
    np.maximum.at(max_significance, text_ids, key_significance)
    is_counted = key_significance >= np.minimum(
        max_significance[text_ids] / 2, FULL_WEIGHT_SIGNIFICANCE
    )
    log_odds, significance = score_keys(
        np.bincount(candidates.values[is_counted], minlength=len(n_toxic))
    )
    return log_odds * np.clip(significance / MIN_SIGNIFICANCE - 1, 0, 1)
