"""Build language model prompts and parse ratings from the replies."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, nullif, regexp_extract, when

# Default prompt template; {review} is replaced with the review text.
RATING_PROMPT = '''
You are a sentiment analysis assistant.

Classify the following review into a star rating (1–5):
1 = very negative
2 = negative
3 = neutral
4 = positive
5 = very positive

Return ONLY one digit (1, 2, 3, 4, or 5).
Do not explain.

Review:
"""{review}"""
Rating:
'''


def rating_prompt(text: Column, template: str = RATING_PROMPT) -> Column:
    """Insert the text into the template without escaping or truncation. Null text returns null."""
    prefix, placeholder, suffix = template.partition("{review}")
    if not placeholder:
        raise ValueError("the prompt template has no {review} placeholder")
    return concat(lit(prefix), text, lit(suffix))


def star_label(stars: Column) -> Column:
    """Format a rating as a sentiment model label: ``'1 star'``, ``'2 stars'`` and so on."""
    return concat(stars.cast("string"), when(stars == 1, " star").otherwise(" stars"))


def label_rating(reply: Column) -> Column:
    """Extract the first digit of a label such as ``'3 stars'``, without validating its range."""
    return _extract_digit(reply, "([0-9])")


def generated_rating(reply: Column) -> Column:
    """Extract the first digit 1-5 that is not adjacent to a Unicode letter, digit or ``_``."""
    # A lookbehind would see only half of the surrogate pair for a letter outside the BMP.
    return _extract_digit(reply, r"(?:\A|[^\p{L}\p{N}_])([1-5])(?![\p{L}\p{N}_])")


def _extract_digit(reply: Column, pattern: str) -> Column:
    return nullif(regexp_extract(reply, pattern, 1), lit("")).cast("int")
