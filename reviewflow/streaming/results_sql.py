"""DuckDB reference queries for the streaming jobs' output after all input is processed."""

from reviewflow.plans.shared_sql import (
    CALLS,
    PREDICTIONS,
    RATING,
    idf_sql,
    lower_case,
    term_occurrences_cte,
    tokens,
)

TRAINING_EXAMPLES = f"""
    WITH pairs AS (
        SELECT DISTINCT {RATING} AS rating, text AS raw_text FROM review_feed
        WHERE rating IS NOT NULL AND len({tokens()}) >= 20),
    {term_occurrences_cte("pairs", "raw_text")},
    lists AS (
        SELECT rating, raw_text, list(stem ORDER BY place) AS stems FROM term_uses GROUP BY ALL)
    SELECT rating, raw_text, {lower_case("trim(raw_text, ' ')")} AS text,
           coalesce(stems, []) AS terms
    FROM pairs LEFT JOIN lists USING (rating, raw_text)"""

UPDATED_BUCKET_WEIGHTS = idf_sql(
    """
    SELECT 'review ' || review_id AS id, text FROM reviews WHERE text IS NOT NULL
    UNION SELECT 'message ' || message_id, text FROM review_feed WHERE text IS NOT NULL"""
)

DAILY_CLASS_COUNTS = f"""
    WITH messages AS (
        SELECT DISTINCT message_id, {RATING} AS rating,
            CASE WHEN review_time >= 0 AND review_time < epoch(DATE '2100-01-01')
                 THEN make_timestamp(review_time * 1000000)::DATE END AS review_day
        FROM review_feed)
    SELECT review_day, rating, count(*) AS messages,
           count(*) / sum(count(*)) OVER (PARTITION BY review_day) AS day_share
    FROM messages GROUP BY review_day, rating"""

DAILY_ACCURACY = f"""
    WITH {PREDICTIONS}
    SELECT scored_at::DATE AS scored_day, count(*) AS n_rows,
           count(*) FILTER (NOT confident) AS low_rows, count(score) AS labelled,
           count(*) FILTER (score = ml_prediction) / nullif(labelled, 0) AS accuracy
    FROM predictions GROUP BY scored_day"""

TIMELY_SECOND_OPINIONS = f"""
    WITH {PREDICTIONS}, {CALLS},
    matched AS (
        SELECT *, (SELECT arg_min(rating, reply_id) FROM calls c
                   WHERE c.review_id = p.review_id AND model_name = 'sentiment'
                     AND rating IS NOT NULL
                     AND replied_at BETWEEN scored_at AND scored_at + INTERVAL 1 HOUR) AS answer
        FROM predictions p)
    SELECT review_id, ml_prediction, confidence,
           if(confident, ml_prediction, answer) AS llm_prediction,
           CASE WHEN confident THEN 'kept' WHEN answer IS NULL THEN 'abstained'
                ELSE 'relabelled' END AS outcome
    FROM matched"""
