"""DuckDB SQL fragments shared by the ``_sql`` modules.

They reimplement the library's logic independently of its code. Public constants are SQL expressions
or common table expressions (CTEs).
"""


def tokens(text: str = "text") -> str:
    """Build an expression that splits ``text`` into lowercase tokens."""
    return f"regexp_extract_all(coalesce({lower_case(text)}, ''), '[a-z0-9_]+')"


def lower_case(text: str) -> str:
    """Lowercase ``text`` in SQL, adding the two-character dotted I mapping that DuckDB lacks."""
    return f"lower(replace({text}, 'İ', 'i' || chr(775)))"


def stems(source: str) -> str:
    """Build the ``stems(word, stem, bucket)`` CTE for each distinct ``word`` in ``source``."""
    stripped = "regexp_replace(w, '(ed|ing)$', '')"
    return f"""
    step_1a AS (
        SELECT word, CASE WHEN regexp_matches(word, '(sses|ies)$') THEN word[:-3]
                          WHEN regexp_matches(word, '[^s]s$') THEN word[:-2] ELSE word END AS w
        FROM (SELECT DISTINCT word FROM {source})),
    step_1b AS (
        SELECT word, CASE
            WHEN w LIKE '%eed' THEN if({_porter_measure("w[:-4]")} > 0, w[:-2], w)
            WHEN s = w OR NOT contains({_consonant_vowel_pattern("s")}, 'v') THEN w
            WHEN regexp_matches(s, '(at|bl|iz)$') THEN s || 'e'
            WHEN s[-1] = s[-2] AND {_consonant_vowel_pattern("s")} LIKE '%c' THEN if(s[-1] IN 'lsz', s, s[:-2])
            WHEN {_is_short_stem("s")} THEN s || 'e'
            ELSE s END AS w
        FROM (SELECT *, {stripped} AS s FROM step_1a)),
    step_1c AS (
        SELECT word, if(w LIKE '%y' AND contains({_consonant_vowel_pattern("w[:-2]")}, 'v'), w[:-2] || 'i', w) AS w
        FROM step_1b),
    step_2 AS ({_suffix_step("step_1c", _STEP_2, f"{_porter_measure('s')} > 0")}),
    step_3 AS ({_suffix_step("step_2", _STEP_3, f"{_porter_measure('s')} > 0")}),
    step_4 AS ({_suffix_step("step_3", _STEP_4, f"{_porter_measure('s')} > 1 AND {_ION_AFTER_S_OR_T}")}),
    step_5a AS (
        SELECT word, if(w LIKE '%e' AND {_porter_measure("s")} > 0 AND NOT {_is_short_stem("s")}, s, w) AS w
        FROM (SELECT *, w[:-2] AS s FROM step_4)),
    step_5b AS MATERIALIZED (
        SELECT word, CASE WHEN NOT regexp_full_match(word, '[a-z]{{3,}}') THEN word
                          WHEN w LIKE '%ll' AND {_porter_measure("w")} > 1 THEN w[:-2] ELSE w END AS stem
        FROM step_5a),
    stems AS MATERIALIZED ({_with_bucket("step_5b")})"""


def word_occurrences_cte(source: str, text: str = "text") -> str:
    """Build the ``word_uses`` CTE, exploding ``source`` into one row per ``word`` occurrence.

    Stop words are excluded. ``place`` is the token's position in the text.
    """
    return f"""
    word_uses AS (
        SELECT * EXCLUDE (all_tokens)
        FROM (SELECT *, unnest(all_tokens) AS word, generate_subscripts(all_tokens, 1) AS place
              FROM (SELECT *, {tokens(text)} AS all_tokens FROM {source}))
        WHERE word NOT IN (SELECT lower(word) FROM stop_words))"""


def term_occurrences_cte(source: str, text: str = "text") -> str:
    """Build the ``term_uses`` CTE, adding ``stem`` and ``bucket`` to each word occurrence."""
    return f"""{word_occurrences_cte(source, text)}, {stems("word_uses")},
    term_uses AS (SELECT * FROM word_uses JOIN stems USING (word))"""


def idf_sql(documents_sql: str) -> str:
    """Build a query for each bucket's IDF from a query returning ``(id, text)`` documents."""
    return f"""
    WITH documents AS ({documents_sql}), {term_occurrences_cte("documents")}
    SELECT bucket::INT AS bucket, count(DISTINCT id) AS doc_freq,
           ln(((SELECT count(*) FROM documents) + 1) / (doc_freq + 1)) AS idf
    FROM range(2000) AS buckets(bucket) LEFT JOIN term_uses USING (bucket)
    GROUP BY bucket"""


def _consonant_vowel_pattern(stem: str) -> str:
    y_marked = rf"regexp_replace({stem}, '(^|[aeiouy])y', '\1Y', 'g')"
    return f"regexp_replace(regexp_replace({y_marked}, '[^aeiouy]', 'c', 'g'), '[^c]', 'v', 'g')"


def _porter_measure(stem: str) -> str:
    return f"len(regexp_extract_all({_consonant_vowel_pattern(stem)}, 'vc'))"


def _is_short_stem(stem: str) -> str:
    return f"(regexp_full_match({_consonant_vowel_pattern(stem)}, 'c+vc') AND {stem}[-1] NOT IN 'wxy')"


def _suffix_step(source: str, rules: str, condition: str) -> str:
    pairs = [rule.partition(">")[::2] for rule in rules.split()]
    suffixes = "|".join(suffix for suffix, _ in pairs)
    replacements = ", ".join(
        f"'{suffix}': '{replacement}'" for suffix, replacement in pairs
    )
    return f"""
        SELECT word, if(ending <> '' AND {condition}, s || (MAP {{{replacements}}})[ending], w) AS w
        FROM (SELECT *, regexp_extract(w, '({suffixes})$') AS ending,
                     left(w, len(w) - len(ending)) AS s FROM {source})"""


def _with_bucket(source: str) -> str:
    """Add ``bucket``, the signed 32-bit MurmurHash3 of ``stem`` (seed 42) modulo 2000."""

    def mul32(value: str, factor: int) -> str:
        return f"(({value}) * {factor}::HUGEINT % {2**32})"

    def rotl32(value: str, bits: int) -> str:
        return f"({mul32(value, 2**bits)} + ({value}) // {2 ** (32 - bits)})"

    def mix_block(offset: str) -> str:
        block = " + ".join(
            f"ascii(stem[{offset} + {i + 1}]) * {256**i}::HUGEINT" for i in range(4)
        )
        return mul32(rotl32(mul32(block, 0xCC9E2D51), 15), 0x1B873593)

    mixed_hash = f"({rotl32('xor(h, k)', 13)} * 5 + {0xE6546B64}) % {2**32}"
    return f"""
        SELECT word, stem,
               ((if(h4 >= {2**31}, h4 - {2**32}, h4) % 2000 + 2000) % 2000)::INT AS bucket
        FROM (SELECT *,
            list_reduce([{mix_block("4 * i")} FOR i IN range(len(stem) // 4)],
                        lambda h, k: {mixed_hash}, 42::HUGEINT) AS h0,
            xor(xor(h0, {mix_block("len(stem) // 4 * 4")}), len(stem)) AS h1,
            {mul32("xor(h1, h1 >> 16)", 0x85EBCA6B)} AS h2,
            {mul32("xor(h2, h2 >> 13)", 0xC2B2AE35)} AS h3,
            xor(h3, h3 >> 16) AS h4
        FROM {source})"""


# Steps 2 to 4 of Porter's algorithm, as suffix>replacement.
_STEP_2 = """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e
    ousli>ous ization>ize ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al
    iviti>ive biliti>ble"""
_STEP_3 = "icate>ic ative alize>al iciti>ic ical>ic ful ness"
_STEP_4 = (
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)
_ION_AFTER_S_OR_T = "(ending <> 'ion' OR s[-1] IN ('s', 't'))"

SCORE_NUMBER = (
    r"try_cast(regexp_extract(score, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS INT)"
)
RATING = f"if({SCORE_NUMBER} BETWEEN 1 AND 5, {SCORE_NUMBER}, NULL)"

RATED = f"rated AS (SELECT *, {RATING} AS rating FROM reviews WHERE rating IS NOT NULL)"

EXAMPLES = f"""{RATED},
    examples AS (
        SELECT min(review_id) AS review_id, rating, text FROM rated
        WHERE len({tokens()}) >= 20 GROUP BY rating, text)"""

PREDICTIONS = """
    predictions AS (
        SELECT *,
            coalesce(len(probability) = 5
                     AND len([p FOR p IN probability IF p BETWEEN 0 AND 1]) = 5, false) AS usable,
            if(usable, list_max(probability), NULL) AS confidence,
            if(usable, list_position(probability, confidence), NULL) AS ml_prediction,
            coalesce(confidence >= 0.8::DOUBLE, false) AS confident
        FROM scored_reviews)"""

CALLS = r"""
    calls AS (
        SELECT DISTINCT reply_id, review_id, model_name, error_message, replied_at,
            try_cast(CASE
                WHEN error_message IS NOT NULL THEN NULL
                WHEN model_name = 'sentiment' THEN regexp_extract(reply, '[0-9]')
                ELSE regexp_extract(reply, '(^|[^\pL\pN_])([1-5])($|[^\pL\pN_])', 2)
            END AS INT) AS rating
        FROM model_replies WHERE model_name IN ('sentiment', 'prompt'))"""

ANSWERED = f"""{PREDICTIONS}, {CALLS},
    last_calls AS (
        SELECT * FROM calls
        QUALIFY row_number() OVER (PARTITION BY review_id, model_name ORDER BY reply_id DESC) = 1),
    answered AS (
        SELECT p.*, s.rating AS sentiment_answer, g.rating AS prompt_answer
        FROM predictions p
        LEFT JOIN last_calls s ON s.review_id = p.review_id AND s.model_name = 'sentiment'
        LEFT JOIN last_calls g ON g.review_id = p.review_id AND g.model_name = 'prompt')"""

# A record spans multiple lines until its quotes are balanced. Record 0 of each file is the header.
CSV_RECORDS = r"""
    csv_lines AS (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (SELECT file_id, string_split(csv_text, chr(10)) AS lines FROM review_files)),
    line_starts AS (
        SELECT *, coalesce(sum(len(line) - len(replace(line, '"', ''))) OVER (
            PARTITION BY file_id ORDER BY line_number
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS starts_record
        FROM csv_lines),
    raw_records AS (
        SELECT file_id, start_count,
               rtrim(string_agg(line, chr(10) ORDER BY line_number), chr(13)) AS record
        FROM (SELECT *, count_if(starts_record) OVER (PARTITION BY file_id ORDER BY line_number)
                        AS start_count FROM line_starts)
        GROUP BY file_id, start_count),
    csv_records AS (
        SELECT file_id,
            row_number() OVER (PARTITION BY file_id ORDER BY start_count) - 1 AS record_number,
            [nullif(if(c LIKE '"%', replace(c[2:-2], '""', '"'), c), '')
             FOR c IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)] AS cells
        FROM raw_records WHERE record <> '')"""
