"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reviewflow.llm.corpus import SCHEMAS
from reviewflow.reporting import create_summary_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "one",
    "  Padded   and\tbroken\r\nlines.\n\n\nHere, it's done.  ",
    "Ünïcödé ΟΔΟΣ İstanbul 日本語。\n😀 e\u0301",
    "no\u00a0 break\u2003  em\u0085\n next\u3000\t end\x00nul\x1cfile",
    "before <|endoftext|> after<|startoftext|>.",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_base _range _value block bucket chunk count first group id ids key length links node offset "
    "parent position rank row score shard shingle size slot spans start weight word words"
).split()


def prose(seed: int, length: int, vocabulary: int = 5000) -> str:
    """Generate ``length`` random words with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [16, 1, 2, 0.5], k=length)
    return "".join(
        _make_word(rng.randrange(vocabulary)) + sep for sep in separators
    ).strip()


def _make_word(word_id: int) -> str:
    syllables = "ba de fi go hu ka le mi no pu".split()
    return "".join(syllables[int(digit)] for digit in str(word_id))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame with ``rows`` spread across three partitions."""
    return create_summary_df(spark, rows, schema).repartition(3)


def make_documents(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str]
) -> DataFrame:
    """Create a documents DataFrame, assigning IDs from 0 unless ``texts`` is a mapping."""
    pairs = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_documents_from_pairs(spark, list(pairs))


def make_documents_from_pairs(
    spark: SparkSession, pairs: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in pairs
    ]
    return make_df(spark, rows, SCHEMAS["documents"])


def make_noisy_documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create the ``make_documents`` corpus with extra rows and columns that must be ignored."""
    pairs = list(enumerate(texts))
    null_text_pairs = [(doc_id, None) for doc_id, _ in pairs[::2]]
    return with_conflicting_columns(
        make_documents_from_pairs(
            spark, [*pairs, *pairs[1::2], *null_text_pairs, (None, "no id")]
        )
    )


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_corpus(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                connection.register(name, pq.read_table(path))
        return connection.sql(sql).to_arrow_table()


def expected_clusters_and_degrees(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return each node's ID, the minimum ID in its connected component, and its degree."""
    roots = {node: node for node in ids}
    degrees = dict.fromkeys(roots, 0)
    for src, dst in edges:
        degrees[src] += 1
        degrees[dst] += 1
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return sorted((node, roots[node], degrees[node]) for node in roots)


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
