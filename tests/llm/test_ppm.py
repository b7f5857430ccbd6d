"""Check the PPM trie tables against a reference PPM-C coder with an explicit exclusion set."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from reviewflow.llm.ppm import train_ppm
from reviewflow.llm.queries import ppm_scores
from reviewflow.llm.unigram import unigram_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    read_rows,
    make_noisy_documents,
    write_corpus,
)
from tests.support.tables import sorted_rows


class ReferencePpm:
    def __init__(self, texts: list[bytes], order: int):
        self.order = order
        self.seen = defaultdict(Counter)
        for context, symbol in (event for text in texts for event in self.events(text)):
            for start in range(order + 1):
                self.seen[context[start:]][symbol] += 1

    def events(self, text: bytes):
        padded = b"\xff" * self.order + text + b"\xff"
        positions = range(self.order, len(padded))
        return [(padded[pos - self.order : pos], padded[pos]) for pos in positions]

    def chance(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.seen.get(context[start:]):
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                if symbol in counts:
                    return escape_prob * counts[symbol] / total
                escape_prob *= len(counts) / total
                excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def bits(self, text: bytes) -> float:
        return -sum(math.log2(self.chance(*event)) for event in self.events(text))


def encode_texts(texts):
    return [(text or "").encode() for text in texts]


def test_reference_coder_matches_hand_computed_probability():
    # Context "ra" was followed only by "c" and end of text; backing off to "a" adds
    # "b" twice and "d" once.
    assert ReferencePpm([b"abracadabra"], 2).chance(b"ra", ord("d")) == pytest.approx(
        2 / 4 * 1 / 7
    )


@pytest.mark.parametrize(("order", "frequent_bytes"), [(0, 2**20), (3, 1), (6, 2**14)])
def test_code_lengths_match_reference_across_broadcast_sizes(
    spark, order, frequent_bytes
):
    train_texts = [*EDGE_CASE_TEXTS[:7], *(prose(seed, 100) for seed in range(20))]
    texts = [*EDGE_CASE_TEXTS, train_texts[-1], prose(99, 20_000), "qqq zzz ÿ"]
    model = train_ppm(make_documents(spark, train_texts), order)
    reference = ReferencePpm(encode_texts(train_texts), order)
    assert sorted_rows(
        model.code_lengths(make_noisy_documents(spark, texts), frequent_bytes)
    ) == [
        (doc_id, len(text) + 1, pytest.approx(reference.bits(text), rel=1e-9))
        for doc_id, text in enumerate(encode_texts(texts))
    ]


def test_untrained_model_uses_eight_bits_per_symbol(spark):
    lengths_df = train_ppm(make_documents(spark, [])).code_lengths(
        make_documents(spark, [None, "abc"])
    )
    assert sorted_rows(lengths_df) == [(0, 1, 8.0), (1, 4, 32.0)]


def compute_reference_rows(train_texts: list[bytes], texts: list[bytes]) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*text.lower().split(), None]
    )
    total_tokens = counts.total()
    rows = []
    for text in texts:
        token_counts = [counts[token] for token in [*text.lower().split(), None]]
        score = sum(
            math.log10((n + 0.1) / (total_tokens + 0.1 * (len(counts) + 1)))
            for n in token_counts
        )
        rows.append(
            (
                len(token_counts),
                sum(n > 0 for n in token_counts),
                total_tokens,
                pytest.approx(score, rel=1e-9),
            )
        )
    return rows


@pytest.mark.parametrize(
    "training", [[*EDGE_CASE_TEXTS, prose(0, 3000, 300)], []], ids=["some", "none"]
)
def test_unigram_scores_match_reference_with_small_broadcast_limit(spark, training):
    texts = [*EDGE_CASE_TEXTS, "ONE ÜNÏCÖDÉ", prose(1, 500, 400)]
    scores_df = unigram_scores(
        make_documents(spark, training), make_noisy_documents(spark, texts), 0.1, 8000
    )
    assert [row[1:] for row in sorted_rows(scores_df)] == compute_reference_rows(
        encode_texts(training), encode_texts(texts)
    )


def test_sample_scores_exclude_held_out_documents_from_training(spark, small_dir):
    ids, texts = zip(
        *sorted((d["doc_id"], d["text"]) for d in read_rows(small_dir, "documents"))
    )
    texts = [b" ".join(text.lower().split()) for text in encode_texts(texts)]
    held_out = [zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in ids]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out) if not is_held_out
    ]
    reference = ReferencePpm(train_texts, 4)
    assert sorted_rows(ppm_scores(spark, small_dir)) == [
        (
            doc_id,
            is_held_out,
            *baseline,
            pytest.approx(-reference.bits(text) * math.log10(2), rel=1e-9),
        )
        for doc_id, is_held_out, baseline, text in zip(
            ids, held_out, compute_reference_rows(train_texts, texts), texts
        )
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        ppm_scores(
            spark, write_corpus(tmp_path, documents=make_documents(spark, []))
        ).collect()
        == []
    )
