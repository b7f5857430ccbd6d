"""DuckDB reference queries for the ``evaluation`` jobs that produce exact results."""

from reviewflow.plans.shared_sql import PREDICTIONS


def classification_metrics_sql(source: str, prediction: str) -> str:
    """Build a query for overall metrics of the ``prediction`` expression against ``score``."""
    return f"""
    WITH judged AS (SELECT score, {prediction} AS guess FROM {source} WHERE score IS NOT NULL),
    guesses AS (SELECT guess AS score, count(*) AS n_guessed FROM judged GROUP BY guess),
    truths AS (
        SELECT score, count(*) AS n, count(*) - count(guess) AS n_null,
               count(*) FILTER (guess = score) AS n_right
        FROM judged GROUP BY score),
    classes AS (
        SELECT *, n_right / n AS r, coalesce(n_right / n_guessed, 0) AS p
        FROM truths LEFT JOIN guesses USING (score))
    SELECT coalesce(sum(n), 0)::BIGINT AS n_rows, coalesce(sum(n_null), 0)::BIGINT AS abstained,
           sum(n_right) / sum(n) AS accuracy,
           sum(n * if(p + r = 0, 0, 2 * p * r / (p + r))) / sum(n) AS weighted_f1,
           sum(n * p) / sum(n) AS weighted_precision, sum(n * r) / sum(n) AS weighted_recall
    FROM classes"""


FIRST_STAGE_QUALITY = f"""
    WITH {PREDICTIONS} SELECT * FROM ({classification_metrics_sql("predictions", "ml_prediction")})"""

ACCURACY_PER_RATING = f"""
    WITH {PREDICTIONS}
    SELECT score, count(*) AS total, count(*) FILTER (score = ml_prediction) AS correct,
           correct / total AS accuracy
    FROM predictions WHERE score IS NOT NULL GROUP BY score"""

CONFUSION_MATRIX = f"""
    WITH {PREDICTIONS}
    SELECT score, ml_prediction, count(*) AS n_rows,
           n_rows / sum(n_rows) OVER (PARTITION BY score) AS score_share
    FROM predictions WHERE score IS NOT NULL GROUP BY score, ml_prediction"""

CALIBRATION_BANDS = f"""
    WITH {PREDICTIONS}
    SELECT list_max([k FOR k IN range(10) IF confidence >= k / 10])::INT AS band,
           count(*) AS n_rows,
           avg(confidence) AS mean_confidence, avg((score = ml_prediction)::INT) AS accuracy
    FROM predictions WHERE score IS NOT NULL AND usable GROUP BY band"""

CONFIDENT_ERRORS = f"""
    WITH {PREDICTIONS}
    SELECT score,
           row_number() OVER (PARTITION BY score ORDER BY confidence DESC, review_id)::INT
               AS error_rank,
           review_id, ml_prediction, confidence, text
    FROM predictions WHERE confident AND score <> ml_prediction QUALIFY error_rank <= 20"""

PRODUCT_PREDICTIONS = f"""
    WITH {PREDICTIONS}
    SELECT product_id, count(*) AS n_rows, count(*) FILTER (NOT confident) AS low_rows,
           count(score) FILTER (usable) AS compared, avg(score) FILTER (usable) AS mean_score,
           avg(ml_prediction) FILTER (score IS NOT NULL) AS mean_prediction,
           avg((score = ml_prediction)::INT) AS accuracy
    FROM predictions WHERE product_id IS NOT NULL GROUP BY product_id"""

RANKING_QUALITY = f"""
    WITH {PREDICTIONS},
    ratings AS (SELECT unnest(range(1, 6))::INT AS rating),
    entries AS (
        SELECT review_id, rating, probability[rating] AS chance, score = rating AS positive
        FROM predictions, ratings WHERE usable AND score BETWEEN 1 AND 5),
    each_positive AS (
        SELECT a.rating,
            avg((a.chance > b.chance)::INT + (a.chance = b.chance)::INT / 2)
                FILTER (NOT b.positive) AS beaten,
            avg(b.positive::INT) FILTER (b.chance >= a.chance) AS purity
        FROM entries a JOIN entries b USING (rating) WHERE a.positive
        GROUP BY a.rating, a.review_id)
    SELECT rating,
        (SELECT count(*) FROM entries e WHERE e.rating = r.rating AND positive) AS positives,
        (SELECT count(*) FROM entries e WHERE e.rating = r.rating AND NOT positive) AS negatives,
        avg(beaten) AS roc_auc, avg(purity) AS average_precision
    FROM ratings r LEFT JOIN each_positive USING (rating) GROUP BY r.rating"""
