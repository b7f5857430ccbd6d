"""Tests for top words per product, covering single-partition products and distributed hot keys."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from reviewflow.plans.vocabulary import top_words_per_product
from reviewflow.plans.vocabulary_sql import TOP_WORDS_PER_PRODUCT
from tests.support.settings import session_settings
from tests.support.tables import assert_same_rows, run_sql, write_tables

# Synthetic reviews as (review_id, product_id, text) tuples.
REGULAR_REVIEWS = [
    (n, f"P{n % 100}", f"The tea, w{n % 7} w{n % 11} w{n % 13} w{n}")
    for n in range(300)
]
HOT = [(n, "HOT", f"Tea and jam, JAM w{n % 9}") for n in range(300, 400)]
EDGE_CASE_REVIEWS = [
    (400, None, "tea without a product"),
    (401, "", "tea of a nameless product"),
    (402, "hot", "jam in another case"),
    (403, "HOT", None),
    (404, "NO TEXT", None),
    (405, "EMPTY", ""),
    (406, "NO WORDS", "the ... AND"),
    REGULAR_REVIEWS[0],
    HOT[0],
]


def write_reviews(data_dir, rows):
    """Write the reviews and a short stop word list, and return the data directory."""
    reviews = [dict(zip(("review_id", "product_id", "text"), row)) for row in rows]
    return write_tables(
        data_dir, reviews=reviews, stop_words=[{"word": "the"}, {"word": "and"}]
    )


def test_regular_product_is_aggregated_in_single_task(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        top_words_df = top_words_per_product(
            spark, write_reviews(tmp_path, REGULAR_REVIEWS + HOT)
        )
    input_tables = map(pq.read_table, top_words_df.inputFiles())
    task_outputs = [table for table in input_tables if "tf" in table.column_names]
    task_counts = Counter(
        product_id
        for table in task_outputs
        for product_id in table["product_id"].unique().to_pylist()
    )
    assert {task_counts[product_id] for _, product_id, _ in REGULAR_REVIEWS} == {1}


@pytest.mark.parametrize(
    "rows",
    [
        REGULAR_REVIEWS + HOT + EDGE_CASE_REVIEWS,
        REGULAR_REVIEWS + EDGE_CASE_REVIEWS,
        HOT + EDGE_CASE_REVIEWS,
        EDGE_CASE_REVIEWS,
        EDGE_CASE_REVIEWS[:1],
    ],
    ids=["mixed", "none_hot", "mostly_hot", "only_odd", "no_product"],
)
def test_top_words_match_sql_reference_with_hot_keys_and_edge_cases(
    spark, tmp_path, rows
):
    data_dir = write_reviews(tmp_path, rows)
    expected = run_sql(data_dir, TOP_WORDS_PER_PRODUCT)
    assert_same_rows(top_words_per_product(spark, data_dir), expected)
