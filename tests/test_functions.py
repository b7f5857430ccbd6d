"""Unit tests for column expressions, using hand-picked inputs."""

from collections import Counter
from datetime import date

import pytest
from pyspark.ml.feature import RegexTokenizer, StopWordsRemover
from pyspark.sql.functions import col, lit, size

from reviewflow.functions import confidence, numbers, replies, text
from reviewflow.reporting import create_summary_df
from reviewflow.sources.tables import read_table
from tests.support.odd_rows import NAN, make_filler_text


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on each value, preserving input order."""

    def evaluate(function, values, data_type="string"):
        df = create_summary_df(
            spark, list(enumerate(values)), f"id int, value {data_type}"
        )
        return [
            row[1] for row in sorted(df.select("id", function(col("value"))).collect())
        ]

    return evaluate


@pytest.fixture
def check(apply):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_maps(function, expected, data_type="string"):
        assert dict(zip(expected, apply(function, expected, data_type))) == expected

    return assert_maps


def test_integer_part(check):
    valid_cases = {" 4 ": 4, "04": 4, "4.5": 4, "-1": -1, "-0.5": 0, "0" * 30 + "7": 7}
    invalid_inputs = ["", "five", "4/5", "4.", ".5", "4\n", "1e0", "2147483648", None]
    check(numbers.integer_part, valid_cases | dict.fromkeys(invalid_inputs))


def test_star_rating_accepts_strings_and_numbers(check):
    check(
        numbers.star_rating, {"5.9": 5, "1": 1, " +003.0 ": 3, "0.9": None, "6": None}
    )
    check(numbers.star_rating, dict.fromkeys(["-1", "15", "50", "4.", "4\n"]))
    check(numbers.star_rating, {4.5: 4, 7.0: None}, "double")


def test_utc_day_ignores_session_time_zone(check):
    days = {
        0: date(1970, 1, 1),
        86_399: date(1970, 1, 1),
        4_102_444_799: date(2099, 12, 31),
    }
    check(
        numbers.utc_day,
        days | dict.fromkeys([-1, 4_102_444_800, 2**62, None]),
        "bigint",
    )


def test_normalize_uses_locale_independent_unicode_casing(check):
    check(text.normalize, {" TITLE É ": "title é", "ΟΔΟΣ": "οδος", "İ": "i̇"})
    check(text.normalize, {"\tA \n": "\ta \n", "  ": "", None: None})


def test_tokens(check):
    expected = ["don", "t", "stop", "caf", "_x_", "12", "a", "b", "c"]
    check(text.tokens, {"don't STOP café _x_ 12 a.b--c": expected, "…": [], None: []})


def test_tokens_and_words_match_mllib(spark, small_dir):
    reviews_df = read_table(spark, small_dir, "reviews").fillna({"text": ""})
    lowercase_df = reviews_df.select(
        "text", text.lower_case(col("text")).alias("lowered")
    )
    tokenizer = RegexTokenizer(inputCol="lowered", outputCol="tokens", pattern=r"\W")
    remover = StopWordsRemover(inputCol="tokens", outputCol="words", locale="en_US")
    mismatched_df = remover.transform(tokenizer.transform(lowercase_df)).where(
        (col("tokens") != text.tokens(col("text")))
        | (col("words") != text.words(col("text"), remover.getStopWords()))
    )
    assert mismatched_df.isEmpty()


def test_minimum_length_is_inclusive(check):
    expected = {
        make_filler_text(19) + " !": False,
        make_filler_text(20): True,
        "x" * 99: False,
        None: False,
    }
    check(text.has_min_tokens, expected)


def test_text_functions_handle_very_long_input(apply):
    long_text = make_filler_text(200_000, "cats")
    assert apply(
        lambda value: size(text.extract_terms(value, ["the"])), [long_text]
    ) == [200_000]
    assert apply(text.cut_after_pieces, [long_text]) == [make_filler_text(512, "cats")]


def test_truncation_preserves_text_at_limit(check):
    expected = {" a\tb\n": " a\tb\n", " a\tb\nc": " a\tb", "": "", None: None}
    check(lambda value: text.cut_after_pieces(value, 2), expected)


def test_value_counts(apply):
    arrays = [[], ["a"], list("abracadabra"), list("zzzz")]
    counts = apply(text.value_counts, arrays, "array<string>")
    assert [dict(entries) for entries in counts] == [
        Counter(values) for values in arrays
    ]


def test_label_rating(check):
    expected = {
        "3 stars": 3,
        "10 stars": 1,
        "LABEL_0": 0,
        "none": None,
        "٣": None,
        None: None,
    }
    check(replies.label_rating, expected)


def test_generated_rating(check):
    valid_cases = {
        "5": 5,
        "Rating: 3": 3,
        "12 reasons to say 3": 3,
        "4/5": 4,
        "4.5": 4,
        "5★": 5,
    }
    invalid_inputs = ["0", "45", "5stars", "5星", "_5", "𝐀5", "5𝐀", "", None]
    check(replies.generated_rating, valid_cases | dict.fromkeys(invalid_inputs))


def test_prompt_includes_text_verbatim(apply):
    prompt, null_prompt = apply(replies.rating_prompt, ['100% "{review}" $1', None])
    assert prompt.startswith("\nYou are a sentiment analysis assistant.\n\n")
    assert prompt.endswith('Review:\n"""100% "{review}" $1"""\nRating:\n')
    assert null_prompt is None
    with pytest.raises(ValueError, match="placeholder"):
        replies.rating_prompt(lit("tea"), "Rate this.")


def test_route(apply):
    routes = apply(confidence.route, [0.79, 0.8, 1.0, None, NAN], "double")
    assert routes == ["low", "high", "high", "low", "low"]


def test_confidence_bin_is_exact_at_every_boundary(check):
    at_boundary = {k / 100: k for k in range(101)}
    below_boundary = {k / 100 - 2e-16: k - 1 for k in range(1, 101)}
    check(
        lambda value: confidence.confidence_bin(value, 100),
        at_boundary | below_boundary,
        "double",
    )
