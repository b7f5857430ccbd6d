"""Check GRU gradients against finite differences, and toxicity scores against held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from reviewflow.llm import toxicity
from reviewflow.llm.arrays import Ragged
from reviewflow.llm.corpus import read_corpus_table
from reviewflow.llm.gru import AttentiveGru
from reviewflow.llm.queries import toxicity_scores
from reviewflow.llm.toxicity import (
    ToxicitySettings,
    Windows,
    toxicity_score,
    train_toxicity,
)
from reviewflow.llm.word_inputs import WordBatch
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_df,
    prose,
    read_rows,
    make_noisy_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import sorted_rows

# Made-up insults.
INSULTS = ["grobnak", "grobnaks", "grobnakish", "snarvel", "zwurg"]
FAST_SETTINGS = ToxicitySettings(window_words=32, overlap_words=8, steps_per_turn=50)


def rant(seed: int, length: int) -> str:
    words = prose(seed, length).split()
    rng = random.Random(seed)
    for index in rng.sample(range(length), 3):
        words[index] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels_df(spark, pairs):
    return make_df(spark, list(pairs), "doc_id bigint, toxic int")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = AttentiveGru.random(3, 4, rng).weights
    network = AttentiveGru(
        {name: rng.normal(0, 0.5, w.shape) for name, w in weights.items()}
    )
    inputs = rng.normal(size=(6, 3, 3))
    labels = np.array([1.0, 0.0, 1.0])
    mask = np.arange(6)[:, None] < np.array([6, 4, 1])

    def compute_loss():
        logits = network.logits(inputs, mask)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    d_weights, d_inputs = network.gradients(inputs, mask, labels)
    assert d_weights.keys() == weights.keys()
    for values, gradient in [
        (inputs, d_inputs),
        *((network.weights[n], d_weights[n]) for n in d_weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert gradient[index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-7, abs=1e-6
            )
            values[index] -= 1e-7


def test_windows_overlap_and_cover_all_words_within_each_text():
    word_ids = Ragged.from_lengths(np.arange(16), np.array([0, 1, 4, 11]))
    windows = Windows(word_ids, ToxicitySettings(window_words=4, overlap_words=1))
    words, mask = windows.words()
    assert windows.offsets.tolist() == [0, 0, 1, 2, 6]
    assert [window[is_valid].tolist() for window, is_valid in zip(words.T, mask.T)] == [
        [0],
        [1, 2, 3, 4],
        [5, 6, 7, 8],
        [8, 9, 10, 11],
        [11, 12, 13, 14],
        [14, 15],
    ]


def test_overlong_word_is_split_into_multiple_tokens():
    assert WordBatch.of(
        pa.array(["a b,c", "é" * 250 + " x"])
    ).numbers.lengths.tolist() == [3, 4]


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (prose if n % 4 else rant)(n, 20 + n % 70) for n in range(400)
    ] + EDGE_CASE_TEXTS
    labels = [(n, int(n % 4 == 0)) for n in range(404)] + [
        (0, 1),
        (404, None),
        (405, 7),
        (None, 1),
    ]
    return train_toxicity(
        make_noisy_documents(spark, texts),
        with_conflicting_columns(make_labels_df(spark, labels)),
        FAST_SETTINGS,
    )


def test_classifies_unseen_texts(model):
    assert model.scores(pa.array([rant(n, 60) for n in range(1000, 1100)])).min() > 0.5
    assert model.scores(pa.array([prose(n, 60) for n in range(1000, 1100)])).max() < 0.5


def test_detects_toxicity_at_end_of_long_text(model):
    long_text = prose(1000, 300_000)
    clean_score, toxic_score = model.scores(
        pa.array([long_text, f"{long_text} {rant(1, 10)}"])
    )
    assert clean_score < 0.5 < toxic_score


def test_character_features_detect_unseen_insult_variant(model):
    texts = [f"ba {word} de {word} fi {word}" for word in ("GROBNAKERY!", "GARDENERY!")]
    toxic_score, clean_score = model.scores(pa.array(texts))
    assert clean_score < 0.5 < toxic_score


def test_edge_case_rows_are_scored_independently(spark, model):
    docs_df = make_noisy_documents(spark, [*EDGE_CASE_TEXTS, rant(1, 10)])
    scores = docs_df.select("text", toxicity_score(model)).collect()
    assert len(scores) == docs_df.count()
    for text, score in scores:
        assert score == pytest.approx(model.scores(pa.array([text or ""]))[0], abs=1e-5)
        assert 0 < score < 1 if (text or "").strip() else score == 0
    assert make_documents(spark, []).select(toxicity_score(model)).collect() == []


@pytest.mark.parametrize("marks", [[], [(0, 0), (1, 0)], [(0, 1), (2, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, marks):
    docs_df = make_documents(spark, ["some words", "more words", None])
    model = train_toxicity(docs_df, make_labels_df(spark, marks))
    assert sorted_rows(docs_df.select(toxicity_score(model))) == [(0.0,)] * 3


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_toxicity", lambda texts, labels, settings: labels.tolist()
    )
    docs_df = make_documents(
        spark, [f"{n:02d}" + "x" * 28 * (n % 2) for n in range(60)]
    )
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(60)])
    sampled_labels = train_toxicity(
        docs_df, labels_df, ToxicitySettings(sample_texts=10, sample_bytes=100)
    )
    assert sampled_labels == [0] * 10 + [1] * 3


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    labels = {
        label["doc_id"]: label["toxic"] for label in read_rows(sample_dir, "labels")
    }
    rows = sorted(toxicity_scores(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    test_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in labels
    }
    for label, min_recall in {0: 0.95, 1: 0.8}.items():
        assert (
            np.mean(
                [
                    pred == label
                    for n, pred in test_predictions.items()
                    if labels[n] == label
                ]
            )
            > min_recall
        )

    flipped_labels_df = make_labels_df(
        spark, [(n, toxic ^ (n in test_predictions)) for n, toxic in labels.items()]
    )
    docs_df = read_corpus_table(spark, sample_dir, "documents").withColumn(
        "lang", lit("xx")
    )
    rescored_df = toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs_df, labels=flipped_labels_df)
    )
    expected = pytest.approx([row.score for row in rows], abs=1e-5)
    assert [row.score for row in sorted(rescored_df.collect())] == expected
