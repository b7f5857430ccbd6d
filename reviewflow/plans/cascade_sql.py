"""DuckDB reference queries for the ``cascade`` jobs that do not require a live model."""

from reviewflow.functions.replies import RATING_PROMPT
from reviewflow.plans.shared_sql import ANSWERED, PREDICTIONS, tokens

_WORD_LIST_RATINGS = f"""
    word_list_ratings AS (
        SELECT review_id, ((2 * sum(stars) + count(*)) // (2 * count(*)))::INT AS stars
        FROM (SELECT review_id, unnest({tokens()}) AS word FROM scored_reviews)
        JOIN sentiment_words USING (word) GROUP BY review_id)"""

ROUTES = f"""
    WITH {PREDICTIONS}
    SELECT review_id, ml_prediction, confidence, if(confident, 'high', 'low') AS route
    FROM predictions"""

ROUTE_COUNTS = f"""
    WITH {PREDICTIONS}
    SELECT route, count(review_id) AS n_rows, count(score) AS labelled,
           count(*) FILTER (score = ml_prediction) AS correct,
           correct / nullif(labelled, 0) AS accuracy
    FROM (VALUES ('high', true), ('low', false)) AS routes(route, confident)
    LEFT JOIN predictions USING (confident) GROUP BY route"""

PROMPTS = f"""
    WITH {PREDICTIONS}
    SELECT review_id, replace('{RATING_PROMPT}', '{{review}}', text) AS prompt
    FROM predictions WHERE NOT confident"""

SECOND_OPINIONS = f"""
    WITH {PREDICTIONS}, {_WORD_LIST_RATINGS}
    SELECT review_id, stars || if(stars = 1, ' star', ' stars') AS model_label,
           stars AS llm_prediction
    FROM predictions LEFT JOIN word_list_ratings USING (review_id) WHERE NOT confident"""

COMPLETED_SECOND_OPINIONS = f"""
    WITH {ANSWERED}, {_WORD_LIST_RATINGS}
    SELECT review_id, coalesce(sentiment_answer, stars) AS llm_prediction,
           if(sentiment_answer IS NULL, 'scored', 'reused') AS origin
    FROM answered LEFT JOIN word_list_ratings USING (review_id) WHERE NOT confident"""

STAR_LABEL_CASCADE = f"""
    WITH {ANSWERED}
    SELECT review_id, text AS text_col, score, ml_prediction, confidence,
           if(confident, ml_prediction, sentiment_answer) AS llm_prediction
    FROM answered"""

PROMPT_REPLY_CASCADE = rf"""
    WITH {ANSWERED}
    SELECT review_id, concat(e'summary:\n', summary, e'\n\ntext:\n', text, e'\n\n') AS text_col,
           score, ml_prediction, confidence,
           if(confident, ml_prediction, prompt_answer) AS llm_prediction
    FROM answered"""

VOTES = f"""
    WITH {ANSWERED},
    votes AS (
        SELECT review_id, [
            if(usable, probability[r], 0)
            + (if(sentiment_answer = r, 1, 0) + if(prompt_answer = r, 1, 0))
            FOR r IN [1, 2, 3, 4, 5]] AS support, list_max(support) AS top_support
        FROM answered)
    SELECT review_id,
           if(top_support > 0, list_position(support, top_support), NULL) AS ensemble_prediction,
           top_support
    FROM votes"""
