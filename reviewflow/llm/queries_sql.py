"""Brute-force DuckDB reference SQL for the ``queries`` whose results can be specified exactly."""

_WORDS_EXPR = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"

SUBSTRING_DEDUP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_EXPR} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM tokens
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (
    SELECT doc_id, place FROM windows
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
removed AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM tokens ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

_NORMALIZED_WORDS_EXPR = (
    r"regexp_extract_all(lower(coalesce(text, '')), '[\pL\pN\pM]+')"
)

CONTAMINATION_SQL = f"""
WITH items AS (
    SELECT item_id, {_NORMALIZED_WORDS_EXPR} AS words, least(len(words), 5) AS width
    FROM benchmark WHERE width > 0
),
docs AS (
    SELECT doc_id, {_NORMALIZED_WORDS_EXPR} AS words, width FROM documents, (SELECT DISTINCT width FROM items)
),
item_sets AS (
    SELECT item_id, list_distinct(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' ')
    )) AS shingles FROM items
),
wanted AS (
    SELECT item_id, len(shingles) AS item_shingles, unnest(shingles) AS shingle FROM item_sets
),
tokens AS (
    SELECT doc_id, width, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs
),
present AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING
    ) AS shingle FROM tokens
)
SELECT doc_id, item_id, count(*) AS shared_shingles, item_shingles,
    count(*) / item_shingles AS containment
FROM present JOIN wanted USING (shingle)
GROUP BY doc_id, item_id, item_shingles HAVING containment >= 0.8
"""
