"""Porter stemmer, following M. F. Porter, "An algorithm for suffix stripping" (1980)."""

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType

# The paper's suffix rules for steps 1a, 2, 3 and 4, as suffix -> replacement.
_PLURALS = {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}
_DOUBLE_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_DERIVATIONS = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_ENDINGS = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)

_MAX_SUFFIX_LENGTH = 7
_STEM_CACHE_SIZE = 200_000


def stem_tokens(token_list: Column) -> Column:
    """Stem each token, preserving order and duplicates. A null array becomes an empty array.

    Each Arrow batch is dictionary-encoded, so Python processes each distinct word only once.
    Unlike a join with a stemmed vocabulary, this needs no shuffle and has no hot keys.
    """
    return arrow_udf(_stem_batches, ArrayType(StringType()))(token_list)


def stem_word(word: str) -> str:
    """Stem a lower-case word. Words under three letters or not purely a-z are left unchanged."""
    if len(word) < 3 or not (word.isascii() and word.isalpha()):
        return word
    word = _replace_suffix(word, _PLURALS, min_measure=0)
    word = _strip_participle(word)
    if word.endswith("y") and "v" in _consonant_vowel_pattern(word[:-1]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _DOUBLE_SUFFIXES, min_measure=1)
    word = _replace_suffix(word, _DERIVATIONS, min_measure=1)
    if not word.endswith("ion") or word.endswith(("sion", "tion")):
        word = _replace_suffix(word, _ENDINGS, min_measure=2)
    if word.endswith("e") and _measure(word[:-1]) > 0 and not _is_short(word[:-1]):
        word = word[:-1]
    if word.endswith("ll") and _measure(word) > 1:
        word = word[:-1]
    return word


def _stem_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    cached_stem = lru_cache(maxsize=_STEM_CACHE_SIZE)(stem_word)
    for batch in batches:
        encoded = batch.values.dictionary_encode()
        stems = pa.array(
            map(cached_stem, encoded.dictionary.to_pylist()), batch.type.value_type
        )
        yield pa.ListArray.from_arrays(batch.offsets, stems.take(encoded.indices))


def _replace_suffix(word: str, rules: dict[str, str], min_measure: int) -> str:
    """Apply only the longest matching suffix rule, provided its stem meets ``min_measure``."""
    for start in range(max(len(word) - _MAX_SUFFIX_LENGTH, 0), len(word)):
        replacement = rules.get(word[start:])
        if replacement is not None:
            stem = word[:start]
            return stem + replacement if _measure(stem) >= min_measure else word
    return word


def _strip_participle(word: str) -> str:
    """Step 1b: drop -ed or -ing and repair the stem's spelling."""
    if word.endswith("eed"):
        return word[:-1] if _measure(word[:-3]) > 0 else word
    stem = word[:-2] if word.endswith("ed") else word.removesuffix("ing")
    if stem == word or "v" not in _consonant_vowel_pattern(stem):
        return word
    if stem.endswith(("at", "bl", "iz")) or _is_short(stem):
        return stem + "e"
    has_double_consonant = stem.endswith(stem[-1] * 2) and _consonant_vowel_pattern(
        stem
    ).endswith("c")
    return stem[:-1] if has_double_consonant and stem[-1] not in "lsz" else stem


def _consonant_vowel_pattern(stem: str) -> str:
    """Map vowels to ``v`` and consonants to ``c``; y is a vowel after a consonant."""
    pattern = []
    for letter in stem:
        is_vowel = letter in "aeiou" or (letter == "y" and pattern[-1:] == ["c"])
        pattern.append("v" if is_vowel else "c")
    return "".join(pattern)


def _measure(stem: str) -> int:
    return _consonant_vowel_pattern(stem).count("vc")


def _is_short(stem: str) -> bool:
    """Check for a measure-1 stem ending consonant-vowel-consonant, like ``hop`` in ``hoping``."""
    return (
        _measure(stem) == 1
        and _consonant_vowel_pattern(stem).endswith("cvc")
        and stem[-1] not in "wxy"
    )
