"""Normalize, tokenize and format review text.

Terminology used throughout the library:

* *tokens* are the runs of ``a-z``, ``0-9`` and ``_`` in the lower-cased text;
* *words* are the tokens that are not stop words;
* *terms* are the stems of the words.
"""

import json
import re
from collections.abc import Callable, Collection, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    collate,
    concat_ws,
    expr,
    from_json,
    get,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from reviewflow.functions.porter import stem_tokens

MIN_TOKENS = 20
MODEL_INPUT_LIMIT = 512

_TOKEN_PATTERN = r"\w+"
_WHITESPACE_PATTERN = r"[ \t\n\r]"
_NON_WHITESPACE_PATTERN = r"[^ \t\n\r]"


def lower_case(text: Column) -> Column:
    """Lower-case using the default Unicode rules. Plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")


def normalize(text: Column) -> Column:
    """Trim leading and trailing spaces (U+0020 only) and lower-case."""
    return lower_case(trim(text))


def tokens(text: Column) -> Column:
    """Tokenize the text, preserving order and duplicates. Null text returns an empty array."""
    return regexp_extract_all(_lower_or_empty(text), lit(_TOKEN_PATTERN), 0)


def token_count(text: Column) -> Column:
    """Count the tokens, including stop words."""
    return size(tokens(text))


def has_min_tokens(text: Column, min_tokens: int = MIN_TOKENS) -> Column:
    """Check ``token_count(text) >= min_tokens`` without building the token array."""
    return _lower_or_empty(text).rlike(rf"\A(?:\W*+\w++){{{min_tokens}}}+")


def without_stop_words(token_list: Column, stop_words: Collection[str]) -> Column:
    """Remove stop words from lower-case tokens. The stop list is case-insensitive."""
    return _filter_tokens(token_list, "NOT IN", {word.lower() for word in stop_words})


def look_up_tokens(token_list: Column, token_values: Mapping[str, int]) -> Column:
    """Map each token to its value, preserving order. Unmatched tokens are dropped."""
    lookup = from_json(lit(json.dumps(token_values)), "map<string,int>")
    return transform(
        _filter_tokens(token_list, "IN", token_values), lambda token: lookup[token]
    )


def words(text: Column, stop_words: Collection[str]) -> Column:
    """Tokenize the text and remove stop words, preserving order and duplicates."""
    return without_stop_words(tokens(text), stop_words)


def extract_terms(text: Column, stop_words: Collection[str]) -> Column:
    """Tokenize the text, remove stop words and stem, preserving order and duplicates."""
    return stem_tokens(words(text, stop_words))


def value_counts(values: Column) -> Column:
    """Return an array's distinct values as ``(value, count)`` structs.

    Sorts and run-length encodes the array to avoid the shuffle of an explode and group-by.
    """

    def run_length_encode(sorted_values: Column) -> Column:
        end_indices = array_compact(
            transform(
                sorted_values,
                lambda value, i: when(~value.eqNullSafe(get(sorted_values, i + 1)), i),
            )
        )
        return _evaluate_once(
            end_indices,
            lambda run_ends: transform(
                run_ends,
                lambda end, run_index: struct(
                    get(sorted_values, end).alias("value"),
                    (end - coalesce(get(run_ends, run_index - 1), lit(-1))).alias(
                        "count"
                    ),
                ),
            ),
        )

    return _evaluate_once(sort_array(values), run_length_encode)


def concat_labelled_texts(texts: Mapping[str, Column]) -> Column:
    """Concatenate texts, each labelled with its name. Nulls become empty but keep their label."""
    blocks = [(lit(f"{name}:\n"), text, lit("\n\n")) for name, text in texts.items()]
    return concat_ws("", *chain.from_iterable(blocks))


def build_model_input(texts: Mapping[str, Column]) -> Column:
    """Build the language model input: a single text as is, or several concatenated with labels."""
    return (
        next(iter(texts.values())) if len(texts) == 1 else concat_labelled_texts(texts)
    )


def whitespace_token_count(text: Column) -> Column:
    """Count tokens delimited by spaces, tabs and line breaks. Null text returns 0."""
    return regexp_count(coalesce(text, lit("")), lit(f"{_NON_WHITESPACE_PATTERN}+"))


def cut_after_pieces(text: Column, limit: int = MODEL_INPUT_LIMIT) -> Column:
    """Truncate to ``limit`` whitespace-delimited tokens. Text within the limit is unchanged."""
    prefix_pattern = rf"(?:{_WHITESPACE_PATTERN}*+{_NON_WHITESPACE_PATTERN}++){{{limit}}}+(?={_WHITESPACE_PATTERN}*+{_NON_WHITESPACE_PATTERN})"
    return regexp_extract(text, rf"(?s)\A(?:{prefix_pattern}|.*)", 0)


def _lower_or_empty(text: Column) -> Column:
    return lower_case(coalesce(text, lit("")))


def _filter_tokens(
    token_list: Column, operator: str, word_list: Collection[str]
) -> Column:
    """Filter tokens by a word list using a SQL string: one JVM call, versus hundreds for ``isin``.

    Entries that aren't valid tokens can never match. Dropping them also makes quoting safe.
    """
    entries = "', '".join(
        sorted(
            word for word in word_list if re.fullmatch(_TOKEN_PATTERN, word, re.ASCII)
        )
    )
    return call_function(
        "filter", token_list, expr(f"token -> token {operator} ('{entries}')")
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``func`` as a lambda variable so nested lambdas don't recompute it."""
    return transform(array(value), func)[0]
