"""DuckDB SQL reference queries for the ``vocabulary`` jobs that have exact results."""

from reviewflow.plans.shared_sql import (
    RATED,
    term_occurrences_cte,
    word_occurrences_cte,
)

WORD_STEMS = f"""
    WITH {term_occurrences_cte("reviews")}
    SELECT word, stem, count(*) AS occurrences FROM term_uses GROUP BY word, stem"""

BUCKET_COLLISIONS = f"""
    WITH {term_occurrences_cte("reviews")},
    counts AS (SELECT bucket, stem, count(*) AS uses FROM term_uses GROUP BY bucket, stem)
    SELECT bucket, count(*) AS distinct_terms, sum(uses)::BIGINT AS occurrences,
           first(stem ORDER BY uses DESC, stem) AS top_term, max(uses) / sum(uses) AS top_share
    FROM counts GROUP BY bucket"""

TOP_WORDS_PER_RATING = f"""
    WITH {RATED}, {word_occurrences_cte("rated")},
    counts AS (
        SELECT rating, word, count(DISTINCT review_id) AS inside_reviews,
            (sum(inside_reviews) OVER (PARTITION BY word) - inside_reviews)::BIGINT
                AS outside_reviews,
            (inside_reviews + 1) / (outside_reviews + 1) AS odds
        FROM word_uses GROUP BY rating, word)
    SELECT rating,
           row_number() OVER (PARTITION BY rating ORDER BY odds DESC, word)::INT AS word_rank,
           word, inside_reviews, outside_reviews, odds
    FROM counts QUALIFY word_rank <= 25"""

TOP_WORDS_PER_PRODUCT = f"""
    WITH {word_occurrences_cte("reviews")},
    weights AS (
        SELECT product_id, word, count(*) AS tf,
            tf * ln(((SELECT count(DISTINCT product_id) FROM reviews) + 1)
                    / (count(*) OVER (PARTITION BY word) + 1)) AS weight
        FROM word_uses WHERE product_id IS NOT NULL GROUP BY product_id, word)
    SELECT product_id,
           row_number() OVER (PARTITION BY product_id ORDER BY weight DESC, word)::INT AS word_rank,
           word, tf, weight
    FROM weights QUALIFY word_rank <= 5"""

FREQUENT_WORDS = f"""
    WITH {word_occurrences_cte("reviews")}
    SELECT word, count(*) AS occurrences, sum(occurrences) OVER ()::BIGINT AS total_words
    FROM word_uses GROUP BY word QUALIFY 500 * occurrences >= total_words"""
