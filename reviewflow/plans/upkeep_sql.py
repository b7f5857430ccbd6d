"""DuckDB SQL reference query for the ``upkeep`` job that has exact results."""

from reviewflow.plans.shared_sql import term_occurrences_cte

DAILY_DRIFT = f"""
    WITH messages AS (SELECT DISTINCT message_id, sent_at::DATE AS sent_day, text FROM review_feed),
    texts AS (SELECT sent_day, text FROM messages UNION ALL SELECT NULL, text FROM reviews),
    {term_occurrences_cte("texts")},
    shares AS (
        SELECT sent_day, stem, count(*) AS uses, uses / sum(uses) OVER (PARTITION BY sent_day) AS p
        FROM term_uses GROUP BY sent_day, stem),
    days AS (SELECT sent_day, count(*) AS messages FROM messages GROUP BY sent_day),
    baseline AS (
        SELECT days.sent_day, stem, p AS q FROM days, shares WHERE shares.sent_day IS NULL),
    sides AS (
        FROM (FROM shares WHERE sent_day IS NOT NULL) FULL JOIN baseline USING (sent_day, stem))
    SELECT sent_day, messages, coalesce(sum(uses), 0)::BIGINT AS term_uses,
        coalesce(sum(uses) FILTER (q IS NULL), 0)::BIGINT AS unseen_uses,
        count(uses) FILTER (q IS NULL) AS unseen_terms,
        (sum(p * log2(2 * p / (p + coalesce(q, 0))))
         + sum(q * log2(2 * q / (q + coalesce(p, 0))))) / 2 AS divergence
    FROM days LEFT JOIN sides USING (sent_day) GROUP BY sent_day, messages"""
