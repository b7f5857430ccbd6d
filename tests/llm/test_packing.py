"""Check sequence packing: cuts against a quadratic search, and pieces with a round trip."""

import struct
import zlib
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reviewflow.llm.packing import (
    PackingCosts,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
    find_candidate_cuts,
)
from reviewflow.llm.queries import PACKING_TOKENIZER, packed_sequences
from reviewflow.llm.tokenizing import EncodedBatch, TextEncoder, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_rows,
    make_noisy_documents,
)
from tests.support.tables import sorted_rows

SHORT_SEQUENCE_COSTS = PackingCosts(
    max_tokens=128, sentence_cut=8, forced_cut=32, forced_cut_spacing=16
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(PACKING_TOKENIZER)


def tokenize_texts(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@given(st.lists(st.tuples(st.integers(1, 20), st.sampled_from([0, 3, 50])), min_size=1))
def test_optimal_cuts_minimize_padding_plus_penalties(candidates):
    positions = list(accumulate((gap for gap, _ in candidates), initial=0))
    penalties = dict(zip(positions, [0, *(penalty for _, penalty in candidates)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        valid_starts = [start for start in min_cost if end - start <= 20]
        min_cost[end] = penalties[end] + min(
            min_cost[start] + 20 - (end - start) for start in valid_starts
        )

    cuts = find_optimal_cuts(
        np.array(positions), np.array(list(penalties.values())), 20
    )
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and np.diff(cuts).max() <= 20
    assert (20 - np.diff(cuts)).sum() + sum(penalties[cut] for cut in cuts) == min_cost[
        positions[-1]
    ]


def test_candidate_cuts_at_document_and_sentence_ends_and_in_long_sentences(
    tokenizer_path,
):
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    encoded = encoder.encode(pa.array(["a b. c, d\ne", "", "a b c d e f g h i. j"]), 2)
    costs = PackingCosts(
        max_tokens=8, sentence_cut=1, forced_cut=9, forced_cut_spacing=4
    )
    cuts = dict(zip(*find_candidate_cuts(encoded, costs)))
    assert cuts == {0: 0, 3: 1, 6: 1, 8: 0, 9: 0, 13: 9, 17: 9, 19: 1, 21: 0}


def test_concatenated_batches_match_single_batch_encoding(tokenizer_path):
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    texts = pa.array(
        [
            *(text or "" for text in EDGE_CASE_TEXTS),
            *(prose(n, 9 * n) for n in range(20)),
        ]
    )
    batches = [
        encoder.encode(texts[start : start + 4], 2) for start in range(0, len(texts), 4)
    ]
    actual = EncodedBatch.join(batches)
    expected = encoder.encode(texts, 2)
    assert actual.ids.to_arrow() == expected.ids.to_arrow()
    assert actual.sentence_starts.tolist() == expected.sentence_starts.tolist()


def test_sequences_preserve_document_tokens_in_order(spark, tokenizer_path):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 30_000),
        *(prose(n, n % 90) for n in range(200)),
    ]
    pieces_df = pack_documents(
        make_noisy_documents(spark, texts),
        tokenizer_path,
        2,
        SHORT_SEQUENCE_COSTS,
        20_000,
    )
    sequences = sorted(assemble_sequences(pieces_df, 128, pad_id=-1).collect())
    assert len({row.sequence_id >> 32 for row in sequences}) > 3
    assert all(
        row.input_ids[row.n_tokens :] == [-1] * (128 - row.n_tokens)
        for row in sequences
    )
    token_stream = [
        token for row in sequences for token in row.input_ids[: row.n_tokens]
    ]
    assert token_stream == [
        token for ids in tokenize_texts(tokenizer_path, texts) for token in ids
    ]


def test_cut_penalty_trades_document_splits_against_padding(spark, tokenizer_path):
    docs_df = make_documents(spark, ["a b c. d e f. g h i."] * 30)
    high_penalty_rows = pack_documents(
        docs_df, tokenizer_path, 2, PackingCosts(22, 1000, 1000)
    ).collect()
    low_penalty_rows = pack_documents(
        docs_df, tokenizer_path, 2, PackingCosts(22, 0, 1000)
    ).collect()
    assert [row.length for row in high_penalty_rows] == [13] * 30
    assert len({row.sequence_id for row in low_penalty_rows}) == 18
    assert {row.start for row in low_penalty_rows} == {0, 4, 8}


def test_packing_is_independent_of_input_partitioning(spark, tokenizer_path):
    docs_df = make_documents(spark, {7 * n - 300: prose(n, 50) for n in range(100)})
    packed_dfs = [
        pack_documents(
            docs_df.repartition(n), tokenizer_path, 2, SHORT_SEQUENCE_COSTS, 5000
        )
        for n in (1, 7)
    ]
    assert sorted_rows(packed_dfs[0]) == sorted_rows(packed_dfs[1])


def test_empty_input_returns_no_rows(spark, tokenizer_path):
    assert pack_documents(make_documents(spark, []), tokenizer_path, 2).collect() == []


def test_sample_pieces_cover_documents_and_sequences_contiguously(
    spark, sample_dir, tokenizer_path
):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    tokens_by_doc = dict(zip(texts, tokenize_texts(tokenizer_path, texts.values())))
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_sequences(spark, sample_dir).collect()):
        piece_tokens = tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        assert row.ids_crc32 == zlib.crc32(
            struct.pack(f"<{row.length}I", *piece_tokens)
        )
        assert (row.start, row.offset) == (
            doc_offsets[row.doc_id],
            sequence_lengths[row.sequence_id],
        )
        assert row.doc_tokens == len(tokens_by_doc[row.doc_id])
        doc_offsets[row.doc_id] += row.length
        sequence_lengths[row.sequence_id] += row.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 4096
    assert sum(sequence_lengths.values()) > 0.97 * 4096 * len(sequence_lengths)
