"""Toxicity scoring with a bidirectional GRU over overlapping sliding windows.

A text's score is the maximum of its window scores. Labels apply to whole texts, so training
alternates between selecting each text's top-scoring window and fitting the network to those
windows (multiple-instance learning).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, octet_length, xxhash64

from reviewflow.llm.arrays import Ragged, concat_ranges
from reviewflow.llm.corpus import deduplicate_by_id, prepare_texts, sanitize_text
from reviewflow.llm.gru import Adam, AttentiveGru, sigmoid
from reviewflow.llm.texts import text_slices
from reviewflow.llm.word_inputs import WordInputs, WordBatch
from reviewflow.reporting import log, create_summary_df
from reviewflow.sources.scratch import stage

_WINDOWS_PER_BATCH = 512


@dataclass(frozen=True)
class ToxicitySettings:
    """Network and training hyperparameters.

    The training sample is limited to ``sample_texts`` distinct, untruncated texts and
    ``sample_bytes`` bytes per label.
    """

    sample_texts: int = 2000
    sample_bytes: int = 4 * 2**20
    window_words: int = 128
    overlap_words: int = 24
    embedding_size: int = 6
    hidden_size: int = 12
    turns: int = 3
    steps_per_turn: int = 80
    batch_windows: int = 48
    learning_rate: float = 0.01
    embedding_rate: float = 0.03
    doubted_share: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model that is serialized with each task. The sample size bounds its size."""

    settings: ToxicitySettings
    inputs: WordInputs
    network: AttentiveGru

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window score of each text, or 0 for a text without words."""
        words = WordBatch.of(texts)
        windows = Windows(words.numbers, self.settings)
        logits = self.window_logits(
            self.inputs.vectors(*self.inputs.rows(words)), windows
        )
        return sigmoid(Ragged(logits, windows.offsets).reduce(np.maximum, -np.inf))

    def window_logits(self, vectors: np.ndarray, windows: "Windows") -> np.ndarray:
        logits = np.empty(windows.offsets[-1])
        for start in range(0, len(logits), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            word_ids, mask = windows.words(batch)
            logits[batch] = self.network.logits(
                _build_padded_inputs(vectors, word_ids, mask), mask
            )
        return logits


class Windows:
    """Overlapping sliding windows covering every word in a batch of texts, ordered by text."""

    def __init__(self, word_ids: Ragged, settings: ToxicitySettings) -> None:
        self._numbers = word_ids.values
        self._width = settings.window_words
        stride = settings.window_words - settings.overlap_words
        remaining_words = np.maximum(0, word_ids.lengths - self._width)
        window_counts = (word_ids.lengths > 0) + -(-remaining_words // stride)
        starts = Ragged.from_lengths(
            stride * concat_ranges(0, window_counts), window_counts
        )
        self.offsets = starts.offsets
        self._starts = word_ids.offsets[starts.owners] + starts.values
        self._text_ends = word_ids.offsets[starts.owners + 1]

    def words(
        self, indices: np.ndarray | slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word ids and non-padding mask, shaped (steps, windows)."""
        positions = self._starts[indices] + np.arange(self._width)[:, None]
        ends = self._text_ends[indices]
        return self._numbers[np.minimum(positions, ends - 1)], positions < ends


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel | None:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Sampling by text hash deduplicates identical texts and is independent of ids and partitioning.
    Null or other labels, texts without words and all other columns are ignored. Ids are handled as
    in ``corpus.deduplicate_by_id``. Return None if either class has no examples, for instance when
    the input is empty.
    """
    texts, text_labels = _sample_training_texts(docs, labels, settings)
    has_words = WordBatch.of(texts).numbers.lengths > 0
    if len(set(text_labels[has_words])) < 2:
        log.warning(
            "A toxicity model needs toxic and harmless examples; all texts will score 0"
        )
        return None
    return fit_toxicity(texts.filter(has_words), text_labels[has_words], settings)


def toxicity_score(model: ToxicityModel | None, text: Column | str = "text") -> Column:
    """Return a column with the probability (0 to 1) that a text is toxic, based only on the text.

    All windows are scored, so long texts are never truncated. The score is 0 if the text is null,
    empty or has no words, or if ``model`` is None. As a column expression, this does not affect
    duplicate rows, null ids or other columns.
    """
    if model is None:
        return lit(0.0)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                pa.array(model.scores(texts[rows])) for rows in text_slices(texts)
            )

    return score(sanitize_text(text))


def fit_toxicity(
    texts: pa.Array, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Fit a model in memory. Every text must contain words, and both classes must be present."""
    rng = np.random.default_rng(settings.seed)
    words = WordBatch.of(texts)
    inputs = WordInputs.start(words, labels, settings.embedding_size)
    network = AttentiveGru.random(
        2 * settings.embedding_size, settings.hidden_size, rng
    )
    model = ToxicityModel(settings, inputs, network)
    optimizer = Adam(network.weights)
    windows, (word_rows, ngram_rows) = Windows(words.numbers, settings), inputs.rows(
        words
    )
    n_per_class = settings.batch_windows // 2
    batch_labels = np.repeat([1.0, 0.0], n_per_class)

    def train_step(batch: np.ndarray, lr_scale: float) -> None:
        word_ids, mask = windows.words(batch)
        unique_ids, word_ids = np.unique(word_ids, return_inverse=True)
        rows = word_rows[unique_ids], ngram_rows.take(unique_ids)
        vectors = inputs.vectors(*rows)
        gradients, d_inputs = network.gradients(
            _build_padded_inputs(vectors, word_ids, mask), mask, batch_labels
        )
        optimizer.step(gradients, lr_scale * settings.learning_rate)
        d_vectors = np.zeros_like(vectors)
        np.add.at(d_vectors, word_ids[mask], d_inputs[mask])
        inputs.descend(*rows, lr_scale * settings.embedding_rate * d_vectors)

    negatives = np.empty(0, np.int64)
    for round_idx in range(settings.turns):
        vectors = inputs.vectors(word_rows, ngram_rows)
        scores = (
            model.window_logits(vectors, windows)
            if round_idx
            else _initial_window_scores(vectors, windows)
        )
        top_windows = windows.offsets[:-1] + [
            row.argmax() for row in Ragged(scores, windows.offsets)
        ]
        threshold = _noisy_label_threshold(
            scores[top_windows], labels, settings.doubted_share
        )
        positives = top_windows[(labels == 1) & (scores[top_windows] >= threshold)]
        negatives = np.concatenate([negatives, top_windows[labels == 0]])
        for _ in range(settings.steps_per_turn):
            batch = np.concatenate(
                [rng.choice(positives, n_per_class), rng.choice(negatives, n_per_class)]
            )
            train_step(batch, lr_scale=1 - round_idx / settings.turns)
    return model


def _noisy_label_threshold(
    scores: np.ndarray, labels: np.ndarray, noise_fraction: float
) -> float:
    """Return the score below which a toxic label is treated as noise and skipped for one round.

    Some labels are wrong, and the network could only fit them by memorizing their texts.
    """
    toxic_quantile = np.quantile(scores[labels == 1], noise_fraction)
    return min(toxic_quantile, np.quantile(scores[labels == 0], 1 - noise_fraction))


def _initial_window_scores(vectors: np.ndarray, windows: Windows) -> np.ndarray:
    """Score windows by their summed squared embedding norms, for ranking before any training."""
    word_ids, mask = windows.words()
    return ((vectors**2).sum(axis=1)[word_ids] * mask).sum(axis=0)


def _build_padded_inputs(
    vectors: np.ndarray, word_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = vectors.take(word_ids, axis=0)
    inputs[~mask] = 0
    return inputs


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> tuple[pa.Array, np.ndarray]:
    """Sample on hashes and byte sizes first, so that only the selected texts are transferred."""
    texts = prepare_texts(docs)
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        col("toxic").isin(0, 1)
    )
    text_metadata = texts.select("doc_id", xxhash64("text"), octet_length("text"))
    examples = stage(
        text_metadata.toDF("doc_id", "hash", "bytes")
        .join(deduplicate_by_id(valid_labels, "doc_id"), "doc_id")
        .groupBy("hash", "bytes")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
    )
    selected = []
    for label in (0, 1):
        remaining_bytes = settings.sample_bytes
        candidates = examples.where(col("toxic") == label).orderBy("hash", "bytes")
        for example in candidates.take(settings.sample_texts):
            if example.bytes <= remaining_bytes:
                remaining_bytes -= example.bytes
                selected.append((example.doc_id, label, len(selected)))
    selected_df = create_summary_df(
        docs.sparkSession, selected, "doc_id bigint, toxic int, rank int"
    )
    sample = texts.join(broadcast(selected_df), "doc_id").toArrow().sort_by("rank")
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy()
