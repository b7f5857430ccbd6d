"""Corpus table schemas and shared handling of nulls, invalid text and duplicate ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``SCHEMAS``, keeping its files' numeric types and extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id, for operators that use the id as a key.

    Rows with a null id are dropped, since no result could reference them. Among duplicates, the
    greatest row in column order is kept. The table is not shuffled if its ids are already unique.
    """
    non_null_df = df.where(col(id_column).isNotNull())
    if non_null_df.groupBy(id_column).count().where(col("count") > 1).isEmpty():
        return non_null_df
    return (
        non_null_df.groupBy(id_column)
        .agg(F.max(struct("*")).alias("row"))
        .select("row.*")
    )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, applying ``sanitize_text`` and ``deduplicate_by_id``."""
    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), sanitize_text().alias("text")
    )
    return deduplicate_by_id(texts, "doc_id")
