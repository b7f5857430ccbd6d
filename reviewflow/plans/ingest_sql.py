"""DuckDB reference queries for the ``ingest`` jobs."""

from reviewflow.plans.shared_sql import CSV_RECORDS


def _parse_integer(cell: str, data_type: str) -> str:
    return f"try_cast(regexp_extract({cell}, '^ *([+-]?[0-9]+) *$', 1) AS {data_type})"


def _is_invalid_integer(cell: str, data_type: str) -> str:
    return f"({cell} IS NOT NULL AND {_parse_integer(cell, data_type)} IS NULL)"


TYPED_CSV_RECORDS = f"""
    WITH {CSV_RECORDS}
    SELECT file_id, {_parse_integer("cells[1]", "BIGINT")} AS review_id, cells[2] AS product_id,
           cells[3] AS user_id, cells[4] AS profile_name,
           {_parse_integer("cells[5]", "INT")} AS helpfulness_numerator,
           {_parse_integer("cells[6]", "INT")} AS helpfulness_denominator, cells[7] AS score,
           {_parse_integer("cells[8]", "BIGINT")} AS review_time, cells[9] AS summary, cells[10] AS text
    FROM csv_records WHERE record_number > 0"""

CSV_COLUMN_TYPES = rf"""
    WITH {CSV_RECORDS},
    positions AS (SELECT unnest(range(1, 11))::INT AS cell_position),
    all_cells AS (
        SELECT record_number, cell_position, cells[cell_position] AS cell
        FROM (SELECT *, unnest(range(1, 11)) AS cell_position FROM csv_records)),
    headers AS (
        SELECT cell_position, cell AS column_name FROM all_cells
        WHERE record_number = 0 AND cell IS NOT NULL GROUP BY cell_position, cell
        QUALIFY row_number() OVER (PARTITION BY cell_position ORDER BY count(*) DESC, cell) = 1),
    tallies AS (
        SELECT cell_position, count(cell) AS filled, count(*) - filled AS null_cells,
            count({_parse_integer("cell", "INT")}) AS ints, count({_parse_integer("cell", "BIGINT")}) AS bigints,
            count(*) FILTER (
                NOT regexp_full_match(cell, ' *[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)? *')
            ) AS text_cells
        FROM all_cells WHERE record_number > 0 GROUP BY cell_position)
    SELECT cell_position, column_name,
        CASE WHEN coalesce(filled, 0) = 0 OR text_cells > 0 THEN 'string'
             WHEN ints = filled THEN 'int' WHEN bigints = filled THEN 'bigint'
             ELSE 'double' END AS inferred_type,
        coalesce(null_cells, 0) AS null_cells, coalesce(text_cells, 0) AS text_cells
    FROM positions
    LEFT JOIN headers USING (cell_position) LEFT JOIN tallies USING (cell_position)"""

FILE_RECONCILIATION = f"""
    WITH {CSV_RECORDS},
    files AS (
        SELECT file_id, file_id > min(file_id) OVER (PARTITION BY csv_text) AS is_repeat
        FROM review_files),
    verdicts AS (
        SELECT file_id, CASE
            WHEN len(cells) <> 10 THEN 'bad_shape'
            WHEN {_is_invalid_integer("cells[1]", "BIGINT")} OR {_is_invalid_integer("cells[8]", "BIGINT")}
              OR {_is_invalid_integer("cells[5]", "INT")} OR {_is_invalid_integer("cells[6]", "INT")}
            THEN 'bad_number' ELSE 'landed' END AS verdict
        FROM csv_records WHERE record_number > 0)
    SELECT file_id, is_repeat, count(verdict) AS records,
           count(*) FILTER (NOT is_repeat AND verdict = 'bad_shape') AS bad_shape,
           count(*) FILTER (NOT is_repeat AND verdict = 'bad_number') AS bad_number,
           count(*) FILTER (NOT is_repeat AND verdict = 'landed') AS landed
    FROM files LEFT JOIN verdicts USING (file_id) GROUP BY file_id, is_repeat"""

CURRENT_REVIEWS = """
    WITH latest AS (
        SELECT * EXCLUDE (message_id, sent_at) FROM review_feed
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY sent_at DESC, message_id DESC) = 1)
    SELECT *, 'kept' AS outcome FROM reviews ANTI JOIN latest USING (review_id)
    UNION ALL
    SELECT l.* REPLACE (coalesce(l.score, r.score) AS score),
           if(r.review_id IS NULL, 'inserted', 'updated')
    FROM latest l LEFT JOIN reviews r ON r.review_id = l.review_id"""
