"""Parse numbers from untrusted text. Invalid values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, substring_index, when

RATINGS = (1, 2, 3, 4, 5)

# Accepted number formats. Spark's own cast is more lenient: it also skips tabs and line breaks.
_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_PLAIN_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"
_RATING_PATTERN = rf"\A *\+?0*[{RATINGS[0]}-{RATINGS[-1]}](?:\.[0-9]+)? *\z"

_SECONDS_PER_DAY = 86_400
_START_OF_2100 = 4_102_444_800


def whole_number(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer as ``int`` or ``bigint``; null if invalid or too large."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_decimal_number(text: Column) -> Column:
    """Check whether the text is a number with an optional sign, fraction and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def integer_part(text: Column) -> Column:
    """Parse and truncate a plain decimal: ``' 4 '``, ``'04'`` and ``'4.5'`` all give 4."""
    return when(text.rlike(_PLAIN_DECIMAL_PATTERN), _parse_integer_part(text))


def is_rating(number: Column) -> Column:
    """Check whether an integer is a valid star rating."""
    return number.between(RATINGS[0], RATINGS[-1])


def star_rating(score: Column) -> Column:
    """Parse a raw score as a star rating; null if it is malformed or out of range."""
    text = score.cast("string")
    return when(text.rlike(_RATING_PATTERN), _parse_integer_part(text))


def utc_day(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date, regardless of the session time zone.

    Values outside 1970-2099, such as timestamps mistakenly given in milliseconds, become null.
    """
    epoch_day = floor(epoch_seconds / _SECONDS_PER_DAY).try_cast("int")
    return when(
        epoch_seconds.between(0, _START_OF_2100 - 1), date_from_unix_date(epoch_day)
    )


def _parse_integer_part(text: Column) -> Column:
    return substring_index(text, ".", 1).try_cast("int")
