"""DuckDB reference queries for the ``cleaning`` jobs."""

from reviewflow.plans.shared_sql import (
    EXAMPLES,
    RATING,
    SCORE_NUMBER,
    lower_case,
    term_occurrences_cte,
    tokens,
)
from reviewflow.sources.tables import REVIEW_COLUMNS

_FEED_COLUMNS = ("message_id", "sent_at", *REVIEW_COLUMNS)


def _null_counts(table: str, columns: tuple[str, ...]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS place,
                   count(*) AS total_rows, count(*) - count({name}) AS null_count FROM {table}"""
        for position, name in enumerate(columns)
    )


CAST_SCORES = f"""
    SELECT review_id, {SCORE_NUMBER} AS score_int, score_int::VARCHAR AS score_str,
           score IS NOT NULL AND score_int IS NULL AS unreadable
    FROM reviews"""

NULL_PROFILE = f"""
    SELECT * EXCLUDE (place), if(total_rows = 0, 0, null_count / total_rows) AS null_ratio,
        CASE WHEN 10 * null_count > 7 * total_rows THEN 'drop_column'
             WHEN null_count = 0 THEN 'keep' ELSE 'drop_rows' END AS decision
    FROM ({_null_counts("reviews", tuple(REVIEW_COLUMNS))}
          UNION ALL {_null_counts("review_feed", _FEED_COLUMNS)})"""

PRUNED_FEED = f"""
    WITH marked AS (
        SELECT *, (SELECT list(column_name ORDER BY place)
                   FROM ({_null_counts("review_feed", _FEED_COLUMNS)})
                   WHERE 10 * null_count <= 7 * total_rows) AS kept_columns
        FROM review_feed)
    SELECT message_id, review_id, kept_columns FROM marked
    WHERE {" AND ".join(f"({c} IS NOT NULL OR '{c}' NOT IN kept_columns)" for c in _FEED_COLUMNS)}
    """

DISTINCT_REVIEWS = f"""
    SELECT min(review_id) AS review_id, {RATING} AS rating, text, count(*) AS copies
    FROM reviews GROUP BY rating, text"""

PREPROCESSED_REVIEWS = f"""
    WITH {EXAMPLES}, {term_occurrences_cte("examples")},
    lists AS (
        SELECT review_id, list(word ORDER BY place) AS words, list(stem ORDER BY place) AS terms
        FROM term_uses GROUP BY review_id)
    SELECT review_id, rating, {lower_case("trim(e.text, ' ')")} AS text,
           {tokens("e.text")} AS text_tokens,
           coalesce(words, []) AS text_tokens_clean, coalesce(terms, []) AS text_tokens_stemmed
    FROM examples e LEFT JOIN lists USING (review_id)"""

CLEANING_FUNNEL = f"""
    WITH marked AS (
        SELECT {RATING} AS rating, if(rating IS NULL, NULL, text) AS usable_text,
               {tokens("usable_text")} AS tokens,
               (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS stop_list
        FROM reviews)
    SELECT rating, count(*) AS raw_rows, count(usable_text) AS complete_rows,
           count(DISTINCT usable_text) AS distinct_rows,
           count(DISTINCT usable_text) FILTER (len(tokens) >= 20) AS long_rows,
           count(DISTINCT usable_text)
               FILTER (len(tokens) >= 20 AND list_has_all(stop_list, tokens))
               AS featureless_rows
    FROM marked GROUP BY rating"""

_DATA_COLUMNS = ("profile_name", "score", "summary", "text")

PREPROCESSED_FEED = f"""
    WITH marked AS (
        SELECT *, (SELECT list(column_name ORDER BY place)
                   FROM ({_null_counts("review_feed", _DATA_COLUMNS)})
                   WHERE 10 * null_count <= 7 * total_rows) AS kept_columns
        FROM review_feed),
    examples AS (
        SELECT min(message_id) AS message_id, kept_columns, text FROM marked
        WHERE 'text' IN kept_columns AND len({tokens()}) >= 20 AND
            {" AND ".join(f"({c} IS NOT NULL OR '{c}' NOT IN kept_columns)" for c in _DATA_COLUMNS)}
        GROUP BY kept_columns, text,
            {", ".join(f"if('{c}' IN kept_columns, {c}, NULL)" for c in _DATA_COLUMNS)}),
    {term_occurrences_cte("examples")},
    lists AS (SELECT message_id, list(stem ORDER BY place) AS terms FROM term_uses GROUP BY ALL)
    SELECT message_id, kept_columns, {lower_case("trim(text, ' ')")} AS text,
           coalesce(terms, []) AS text_tokens_stemmed
    FROM examples LEFT JOIN lists USING (message_id)"""
