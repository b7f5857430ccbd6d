"""DuckDB reference queries for the ``text`` jobs."""

from reviewflow.plans.shared_sql import lower_case, tokens, word_occurrences_cte

NORMALIZED_TEXTS = f"""
    SELECT review_id, {lower_case("trim(summary, ' ')")} AS summary,
           {lower_case("trim(text, ' ')")} AS text
    FROM reviews"""

REVIEW_TOKENS = f"""
    SELECT review_id, {tokens()} AS tokens, len(tokens)::INT AS token_count FROM reviews"""

TOKENS_WITHOUT_STOP_WORDS = f"""
    WITH {word_occurrences_cte("reviews")},
    lists AS (
        SELECT review_id, list(word ORDER BY place) AS words FROM word_uses GROUP BY review_id)
    SELECT review_id, coalesce(words, []) AS tokens_clean,
           (len({tokens()}) - len(tokens_clean))::INT AS removed
    FROM reviews LEFT JOIN lists USING (review_id)"""

LONG_REVIEWS = f"""
    SELECT review_id, len({tokens()})::INT AS text_token_count,
           len({tokens("summary")})::INT AS summary_token_count,
           summary_token_count >= 20 AS passes_both
    FROM reviews WHERE text_token_count >= 20"""

COMBINED_TEXTS = r"""
    SELECT review_id, concat(e'summary:\n', summary, e'\n\ntext:\n', text, e'\n\n') AS text_col
    FROM reviews"""

TRUNCATED_TEXTS = r"""
    WITH split AS (
        SELECT *, regexp_extract_all(coalesce(text, ''), '[ \t\n\r]*[^ \t\n\r]+') AS pieces
        FROM reviews)
    SELECT review_id, if(len(pieces) > 512, array_to_string(pieces[:512], ''), text) AS model_input,
           len(pieces)::INT AS word_count, len(pieces) > 512 AS truncated
    FROM split"""
