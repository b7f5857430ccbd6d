"""DuckDB reference queries for the ``features`` jobs."""

from reviewflow.plans.shared_sql import EXAMPLES, idf_sql, term_occurrences_cte

BUCKET_COUNTS = f"""
    WITH {term_occurrences_cte("reviews")}
    SELECT review_id, bucket, count(*)::INT AS tf FROM term_uses GROUP BY review_id, bucket"""

BUCKET_WEIGHTS = idf_sql(
    "SELECT review_id AS id, text FROM reviews WHERE text IS NOT NULL"
)

EXAMPLE_FEATURES = f"""
    WITH {EXAMPLES}, {term_occurrences_cte("examples")}
    SELECT review_id, bucket, rating, count(*) * ln(
        ((SELECT count(*) FROM examples) + 1) / (count(*) OVER (PARTITION BY bucket) + 1)) AS weight
    FROM term_uses GROUP BY review_id, bucket, rating"""

MESSAGE_FEATURES = f"""
    WITH weights AS ({BUCKET_WEIGHTS}),
    messages AS (SELECT DISTINCT message_id, text FROM review_feed), {term_occurrences_cte("messages")}
    SELECT message_id, bucket, count(*) * idf AS weight
    FROM term_uses JOIN weights USING (bucket) GROUP BY message_id, bucket, idf"""

SUMMARY_AND_TEXT_FEATURES = f"""
    WITH texts AS (
        SELECT review_id, 0 AS first_index, summary AS text FROM reviews
        UNION ALL SELECT review_id, 2000, text FROM reviews),
    {term_occurrences_cte("texts")},
    counts AS (
        SELECT review_id, first_index + bucket AS feature_index, count(*) AS tf
        FROM term_uses GROUP BY ALL)
    SELECT review_id, feature_index, tf * ln(((SELECT count(*) FROM reviews) + 1)
                                    / (count(*) OVER (PARTITION BY feature_index) + 1)) AS weight
    FROM counts"""

TERM_WEIGHTS = f"""
    WITH {term_occurrences_cte("reviews")}
    SELECT review_id, stem AS term, count(*)::INT AS tf,
           count(*) OVER (PARTITION BY stem) AS doc_freq,
           tf * ln(((SELECT count(text) FROM reviews) + 1) / (doc_freq + 1)) AS weight
    FROM term_uses GROUP BY review_id, stem"""
