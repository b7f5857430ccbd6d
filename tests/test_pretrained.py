"""Tests for pretrained model input handling, using a fake model that counts digit tokens."""

import sys
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from reviewflow.models.checkpoints import Network, OnnxExport, TransformersCheckpoint
from reviewflow.models.pretrained import TextClassifier, TokenGenerator
from reviewflow.operators.scorers import run_inference

VOCABULARY = ["<end>", "1", "2", "3", "4", "5", "<unknown>"]
PAD_TOKEN_ID = VOCABULARY.index("3")


class FakeCheckpoint:
    """A fake checkpoint that records its inputs and returns token counts as logits."""

    def __init__(self):
        self.inputs = []

    def generator(self):
        tokenizer = Tokenizer(
            models.WordLevel(dict(zip(VOCABULARY, range(7))), "<unknown>")
        )
        tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
        tokenizer.post_processor = processors.TemplateProcessing(
            "$A <end>", None, [("<end>", 0)]
        )
        tokenizer.enable_padding(length=100)
        tokenizer.enable_truncation(2)
        labels = {
            str(index): f"{token} stars" for index, token in enumerate(VOCABULARY)
        }
        return Network(
            tokenizer,
            {"id2label": labels, "pad_token_id": PAD_TOKEN_ID},
            self.count_digits,
        )

    classifier = generator

    def count_digits(self, ids, mask):
        unpadded = [row[row_mask == 1] for row, row_mask in zip(ids, mask)]
        self.inputs += [row.tolist() for row in unpadded]
        return np.array([np.bincount(row, minlength=7) for row in unpadded]) * [
            0,
            1,
            1,
            1,
            1,
            1,
            0,
        ]


class FakeTensor(np.ndarray):
    """A NumPy array that stubs the PyTorch tensor methods a checkpoint calls."""

    def new_full(self, shape, value):
        return np.full(shape, value)

    def to(self, device=None):
        return self

    float = cpu = numpy = to


def test_classifier_chunks_long_text_without_truncation():
    checkpoint = FakeCheckpoint()
    classify = TextClassifier(checkpoint, max_input_tokens=4)()
    assert classify(["1 " * 60 + "5 " * 90, "2"]) == ["5 stars", "2 stars"]
    assert checkpoint.inputs == [[1, 1, 1, 0]] * 20 + [[5, 5, 5, 0]] * 30 + [[2, 0]]


def test_prompt_truncation_preserves_closing_tokens():
    checkpoint = FakeCheckpoint()
    generate = TokenGenerator(checkpoint, max_input_tokens=5, closing_tokens=2)()
    assert generate(["1 1 2 " + "4 " * 50 + "5", "1 4 4 5", "2"]) == ["1", "4", "2"]
    assert checkpoint.inputs == [[1, 1, 2, 5, 0], [1, 4, 4, 5, 0], [2, 0]]


def test_transformers_checkpoint_supports_classification_and_generation(monkeypatch):
    network = FakeCheckpoint().classifier()

    def forward(ids, attention_mask, decoder_input_ids=None):
        logits = network.logits(ids, attention_mask).view(FakeTensor)
        if decoder_input_ids is None:
            return SimpleNamespace(logits=logits)
        assert decoder_input_ids.tolist() == [[9]] * len(ids)
        return SimpleNamespace(logits=logits[:, None])

    config = SimpleNamespace(decoder_start_token_id=9, to_dict=network.config.copy)
    transformers = Mock()
    model = Mock(side_effect=forward, config=config)
    transformers.AutoModelForSequenceClassification.from_pretrained.return_value = model
    transformers.AutoModelForSeq2SeqLM.from_pretrained.return_value = model
    transformers.AutoTokenizer.from_pretrained.return_value.backend_tokenizer = (
        network.tokenizer
    )
    torch = Mock(
        from_numpy=lambda array: array.view(FakeTensor),
        inference_mode=lambda: lambda f: f,
    )
    monkeypatch.setitem(sys.modules, "transformers", transformers)
    monkeypatch.setitem(sys.modules, "torch", torch)

    checkpoint = TransformersCheckpoint("made-up")
    assert TextClassifier(checkpoint)()(["4 4 1", "2"]) == ["4 stars", "2 stars"]
    assert TokenGenerator(checkpoint)()(["4 4 1", "2"]) == ["4", "2"]


@pytest.mark.parametrize("scheme", ["", "file://"], ids=["mounted", "copied"])
def test_executors_can_read_onnx_export_files(spark, tmp_path, scheme):
    (tmp_path / "config.json").write_text("{}")
    export = OnnxExport.in_folder(spark, f"{scheme}{tmp_path}")

    def load_model():
        return lambda names: [export.read_file(name).decode() for name in names]

    assert (
        run_inference(spark.range(1), lit("config.json"), load_model)
        .first()
        .model_label
        == "{}"
    )
