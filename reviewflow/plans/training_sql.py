"""DuckDB reference query for naive Bayes, the only ``training`` job with a closed-form solution."""

from reviewflow.plans.shared_sql import RATED, word_occurrences_cte

NAIVE_BAYES_RATINGS = f"""
    WITH {RATED},
    pairs AS (SELECT DISTINCT rating, text FROM rated WHERE text IS NOT NULL),
    messages AS (SELECT DISTINCT message_id, text FROM review_feed),
    texts AS (SELECT * FROM pairs UNION ALL BY NAME SELECT * FROM messages), {word_occurrences_cte("texts")},
    counts AS (
        SELECT rating, word, count(*) AS uses FROM word_uses WHERE rating IS NOT NULL GROUP BY ALL),
    classes AS (
        SELECT rating, count(*) / (SELECT count(*) FROM pairs) AS prior,
            (SELECT coalesce(sum(uses), 0) FROM counts WHERE counts.rating = pairs.rating)
                + (SELECT count(DISTINCT word) FROM counts) AS smoothed_total
        FROM pairs GROUP BY rating),
    known_uses AS (
        SELECT message_id, word FROM word_uses SEMI JOIN counts USING (word)
        WHERE message_id IS NOT NULL),
    joint AS (
        SELECT message_id, rating, ln(prior) + coalesce(
            sum(ln((coalesce(uses, 0) + 1) / smoothed_total)) FILTER (word IS NOT NULL), 0) AS score
        FROM (SELECT message_id, unnest([1, 2, 3, 4, 5]) AS rating FROM messages)
        JOIN classes USING (rating)
        LEFT JOIN known_uses USING (message_id)
        LEFT JOIN counts USING (rating, word)
        GROUP BY message_id, rating, prior),
    odds AS (SELECT *, exp(score - max(score) OVER (PARTITION BY message_id)) AS odds FROM joint)
    SELECT message_id, first(rating ORDER BY score DESC, rating) AS ml_prediction,
           1 / sum(odds) AS confidence
    FROM messages LEFT JOIN odds USING (message_id) GROUP BY message_id"""
