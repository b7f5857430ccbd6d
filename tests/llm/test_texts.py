"""Check the batch text helpers against plain Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reviewflow.llm.arrays import bounded_slices, lengths_to_offsets
from reviewflow.llm.corpus import prepare_texts
from reviewflow.llm.texts import byte_ngrams, from_utf8_bytes, split_words, utf8_bytes
from tests.llm.support import make_documents_from_pairs, words_of
from tests.support.tables import sorted_rows

TEXTS = st.lists(
    st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé😀", max_size=12), min_size=1, max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_and_utf8_round_trip_on_sliced_batch(texts):
    batch = pa.array(["skipped text", *texts])[1:]
    assert split_words(batch).to_pylist() == [words_of(text) for text in texts]
    assert from_utf8_bytes(utf8_bytes(batch)).to_pylist() == texts


def test_byte_ngrams_are_big_endian_and_zero_padded():
    assert byte_ngrams(np.array([1, 2, 255], np.uint8), 2).tolist() == [
        0x0102,
        0x02FF,
        0xFF00,
    ]


def test_bounded_slices_cover_all_rows_and_isolate_oversized_rows():
    slices = bounded_slices(lengths_to_offsets(np.array([2, 3, 9, 0, 5, 1])), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_prepare_texts_deduplicates_by_id_and_fills_null_text(spark):
    docs_df = make_documents_from_pairs(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "lost")]
    )
    assert sorted_rows(prepare_texts(docs_df)) == [(1, "b"), (2, "")]


def test_prepare_texts_replaces_invalid_utf8(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").alias("text")
    )
    assert sorted_rows(
        prepare_texts(docs_df.withColumn("text", docs_df.text.cast("string")))
    ) == [(0, "a\ufffdb")]
