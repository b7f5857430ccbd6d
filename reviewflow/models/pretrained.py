"""Pretrained language model loaders for ``reviewflow.operators.scorers``."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from reviewflow.functions.text import MODEL_INPUT_LIMIT
from reviewflow.models.checkpoints import Checkpoint, Network
from reviewflow.operators.scorers import BATCH_SIZE, TextModel


@dataclass(frozen=True)
class TextClassifier:
    """Loader for a text classifier that returns the most probable label.

    Texts over the input limit are split into windows rather than truncated. The logits are averaged
    across windows, weighted by window length.
    """

    checkpoint: Checkpoint
    max_input_tokens: int = MODEL_INPUT_LIMIT

    def __call__(self) -> TextModel:
        network = self.checkpoint.classifier()
        network.tokenizer.no_padding()
        network.tokenizer.enable_truncation(self.max_input_tokens)
        labels = {
            int(index): label for index, label in network.config["id2label"].items()
        }

        def classify(texts: Sequence[str]) -> list[str]:
            windows = [
                (text_index, window.ids)
                for text_index, encoding in enumerate(
                    network.tokenizer.encode_batch(texts)
                )
                for window in (encoding, *encoding.overflowing)
            ]
            logit_sums = np.zeros((len(texts), len(labels)))
            for batch in batched(windows, BATCH_SIZE):
                indices, token_ids = zip(*batch)
                lengths = [[len(ids)] for ids in token_ids]
                np.add.at(
                    logit_sums,
                    list(indices),
                    _compute_logits(network, token_ids) * lengths,
                )
            return [labels[label_id] for label_id in logit_sums.argmax(axis=1)]

        return classify


@dataclass(frozen=True)
class TokenGenerator:
    """Loader for an encoder-decoder model that returns the most probable first token.

    Prompts over the input limit are truncated with their last ``closing_tokens`` tokens preserved,
    so they still end with the question.
    """

    checkpoint: Checkpoint
    max_input_tokens: int = MODEL_INPUT_LIMIT
    closing_tokens: int = 8

    def __call__(self) -> TextModel:
        network = self.checkpoint.generator()
        network.tokenizer.no_padding()
        network.tokenizer.no_truncation()

        def generate(prompts: Sequence[str]) -> list[str]:
            encodings = network.tokenizer.encode_batch(prompts)
            logits = _compute_logits(
                network, [self._fit(encoding.ids) for encoding in encodings]
            )
            return network.tokenizer.decode_batch(
                logits.argmax(axis=1, keepdims=True).tolist()
            )

        return generate

    def _fit(self, token_ids: list[int]) -> list[int]:
        overflow = max(len(token_ids) - self.max_input_tokens, 0)
        prefix_length = self.max_input_tokens - self.closing_tokens
        return token_ids[:prefix_length] + token_ids[prefix_length + overflow :]


def _compute_logits(network: Network, token_ids: Sequence[Sequence[int]]) -> np.ndarray:
    """Pad variable-length token sequences and return their logits."""
    lengths = np.array([len(ids) for ids in token_ids])
    attention_mask = np.arange(lengths.max()) < lengths[:, None]
    padded = np.full(
        attention_mask.shape, network.config.get("pad_token_id") or 0, dtype=np.int64
    )
    padded[attention_mask] = np.concatenate(token_ids)
    return network.logits(padded, attention_mask.astype(np.int64))
