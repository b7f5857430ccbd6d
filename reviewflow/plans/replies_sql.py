"""DuckDB reference queries for the ``replies`` jobs."""

from reviewflow.plans.shared_sql import CALLS

LABEL_RATINGS = f"""
    WITH {CALLS} SELECT reply_id, review_id, rating FROM calls WHERE model_name = 'sentiment'"""

GENERATED_RATINGS = f"""
    WITH {CALLS} SELECT reply_id, review_id, rating FROM calls WHERE model_name = 'prompt'"""

CALL_OUTCOMES = f"""
    WITH {CALLS}
    SELECT model_name,
           CASE WHEN error_message IS NOT NULL THEN 'error: ' || error_message
                WHEN rating IS NOT NULL THEN 'rated' ELSE 'unparsed' END AS outcome,
           count(*) AS calls, count(DISTINCT review_id) AS n_reviews,
           count(*) / sum(count(*)) OVER (PARTITION BY model_name) AS call_share
    FROM calls GROUP BY model_name, outcome"""
