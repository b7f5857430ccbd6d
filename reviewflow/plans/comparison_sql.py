"""DuckDB reference queries for the ``comparison`` jobs with exact results."""

from reviewflow.plans.evaluation_sql import classification_metrics_sql
from reviewflow.plans.shared_sql import ANSWERED, tokens

_SYSTEMS = {
    "ml": "ml_prediction",
    "sentiment": "if(confident, ml_prediction, sentiment_answer)",
    "prompt": "if(confident, ml_prediction, prompt_answer)",
}

SYSTEM_QUALITY = f"WITH {ANSWERED} " + " UNION ALL ".join(
    f"SELECT '{name}' AS system_name, * EXCLUDE (n_rows) FROM ({classification_metrics_sql('answered', prediction)})"
    for name, prediction in _SYSTEMS.items()
)

SYSTEM_ACCURACY_PER_RATING = f"WITH {ANSWERED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS system_name, score, count(*) AS total,
               count(*) FILTER (score = {prediction}) AS correct, correct / total AS accuracy
        FROM answered WHERE score IS NOT NULL GROUP BY score"""
    for name, prediction in _SYSTEMS.items()
)

_ACCURACIES = ", ".join(
    f"count(*) FILTER (score = {prediction}) / n_rows AS {name}_accuracy"
    for name, prediction in _SYSTEMS.items()
)

SYSTEM_ACCURACY_PER_LENGTH = f"""
    WITH {ANSWERED},
    measured AS (SELECT *, len({tokens()}) AS size FROM answered WHERE score IS NOT NULL)
    SELECT list_max([s FOR s IN [0, 20, 50, 100, 200, 512] IF s <= size]) AS min_tokens,
           count(*) AS n_rows, count(*) FILTER (NOT confident) AS low_rows, {_ACCURACIES}
    FROM measured GROUP BY min_tokens"""

SYSTEM_ORDINAL_METRICS = f"WITH {ANSWERED} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS system_name, count(*) AS n_rows, avg(guess - score) AS mean_error,
            avg(abs(guess - score)) AS mean_distance,
            count(*) FILTER (abs(guess - score) <= 1) / n_rows AS within_one,
            1 - avg((guess - score) ^ 2)
                / nullif(avg(guess ^ 2) + avg(score ^ 2) - 2 * avg(guess) * avg(score), 0) AS kappa
        FROM (SELECT score, {prediction} AS guess FROM answered)
        WHERE score BETWEEN 1 AND 5 AND guess BETWEEN 1 AND 5 HAVING n_rows > 0"""
    for name, prediction in _SYSTEMS.items()
)

FIXES_AND_REGRESSIONS = f"""
    WITH {ANSWERED},
    opinions AS (
        SELECT score, ml_prediction, unnest(['sentiment', 'prompt']) AS model_name,
               unnest([sentiment_answer, prompt_answer]) AS answer
        FROM answered WHERE score IS NOT NULL AND NOT confident)
    SELECT model_name, score, count(*) AS low_rows,
           count(*) FILTER (answer = score AND ml_prediction IS DISTINCT FROM score) AS repaired,
           count(*) FILTER (ml_prediction = score AND answer IS DISTINCT FROM score) AS spoiled,
           count(*) FILTER (answer IS NULL) AS abstained
    FROM opinions GROUP BY model_name, score"""

THRESHOLD_SWEEP = f"""
    WITH {ANSWERED},
    trials AS (
        SELECT *, coalesce(confidence >= pct / 100, false) AS keeps
        FROM (SELECT *, unnest(range(0, 101, 5)) AS pct FROM answered WHERE score IS NOT NULL))
    SELECT pct::INT AS threshold_pct, count(*) FILTER (NOT keeps) AS low_rows,
           count(*) FILTER (score = if(keeps, ml_prediction, sentiment_answer)) AS correct,
           correct / nullif(count(score), 0) AS accuracy
    FROM range(0, 101, 5) AS thresholds(pct) LEFT JOIN trials USING (pct) GROUP BY pct"""
