"""A common interface for loading pretrained ONNX and PyTorch checkpoints.

A checkpoint holds only the location of the weights, so it is cheap to serialize with a task. Its
methods load the weights on the executors.
"""

import json
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Any, NamedTuple, Protocol, Self
from urllib.parse import urlparse

import numpy as np
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession


class Network(NamedTuple):
    """A loaded model."""

    tokenizer: Any
    """A ``tokenizers.Tokenizer``."""
    config: dict[str, Any]
    logits: Callable[[np.ndarray, np.ndarray], np.ndarray]
    """Maps padded token ids and their attention mask to one row of logits per input."""


class Checkpoint(Protocol):
    """Pretrained weights that can be loaded as a classifier, a generator or both."""

    def classifier(self) -> Network:
        """Load a text classifier that outputs one logit per label."""

    def generator(self) -> Network:
        """Load an encoder-decoder that outputs vocabulary logits for the first generated token."""


@dataclass(frozen=True)
class OnnxExport:
    """A checkpoint exported by ``optimum-cli export onnx`` and run with ONNX Runtime."""

    read_file: Callable[[str], bytes]

    @classmethod
    def in_folder(cls, spark: SparkSession, model_dir: str) -> Self:
        """Create a checkpoint from an export directory.

        A local path must be mounted on every executor; a URI is distributed to them by Spark.
        """
        uri = urlparse(model_dir)
        if not uri.scheme:
            local_dir = Path(model_dir).absolute()
            return cls(lambda name: (local_dir / name).read_bytes())
        spark.sparkContext.addFile(model_dir, recursive=True)
        return cls(
            lambda name: Path(SparkFiles.get(Path(uri.path).name), name).read_bytes()
        )

    def classifier(self) -> Network:
        """Load ``model.onnx``."""
        run = self._open("model.onnx")

        def compute_logits(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return run(
                input_ids=ids, attention_mask=mask, token_type_ids=np.zeros_like(ids)
            )

        return Network(self._tokenizer(), self._config(), compute_logits)

    def generator(self) -> Network:
        """Load ``encoder_model.onnx`` and ``decoder_model.onnx``."""
        encode = self._open("encoder_model.onnx")
        decode = self._open("decoder_model.onnx")
        config = self._config()

        def compute_logits(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            return decode(
                input_ids=np.full_like(ids[:, :1], config["decoder_start_token_id"]),
                encoder_hidden_states=encode(input_ids=ids, attention_mask=mask),
                encoder_attention_mask=mask,
            )[:, 0]

        return Network(self._tokenizer(), config, compute_logits)

    def _config(self) -> dict[str, Any]:
        return json.loads(self.read_file("config.json"))

    def _tokenizer(self) -> Any:
        from tokenizers import Tokenizer

        return Tokenizer.from_buffer(self.read_file("tokenizer.json"))

    def _open(self, file_name: str) -> Callable[..., np.ndarray]:
        """Load a graph as a callable that ignores extra inputs and returns the first output."""
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = _task_cores()
        session = onnxruntime.InferenceSession(self.read_file(file_name), options)
        input_names = [graph_input.name for graph_input in session.get_inputs()]
        output_names = [session.get_outputs()[0].name]
        return lambda **inputs: session.run(
            output_names, {n: inputs[n] for n in input_names}
        )[0]


@dataclass(frozen=True)
class TransformersCheckpoint:
    """A ``transformers`` model, given by name or directory and run on the task's GPU if any."""

    name: str

    def classifier(self) -> Network:
        """Load the model for sequence classification."""
        from transformers import AutoModelForSequenceClassification

        model = AutoModelForSequenceClassification.from_pretrained(self.name)
        return self._network(
            model, lambda ids, mask: model(ids, attention_mask=mask).logits
        )

    def generator(self) -> Network:
        """Load the model for sequence-to-sequence generation."""
        from transformers import AutoModelForSeq2SeqLM

        model = AutoModelForSeq2SeqLM.from_pretrained(self.name)

        def decode_first_step(ids: Any, mask: Any) -> Any:
            start_ids = ids.new_full((len(ids), 1), model.config.decoder_start_token_id)
            return model(ids, attention_mask=mask, decoder_input_ids=start_ids).logits[
                :, 0
            ]

        return self._network(model, decode_first_step)

    def _network(self, model: Any, forward: Callable[[Any, Any], Any]) -> Network:
        import torch
        from transformers import AutoTokenizer

        torch.set_num_threads(_task_cores())
        model.to(_task_device())

        @torch.inference_mode()
        def compute_logits(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            inputs = [torch.from_numpy(array).to(model.device) for array in (ids, mask)]
            return forward(*inputs).float().cpu().numpy()

        tokenizer = AutoTokenizer.from_pretrained(self.name).backend_tokenizer
        return Network(tokenizer, model.config.to_dict(), compute_logits)


def _task_cores() -> int:
    task = TaskContext.get()
    return task.cpus() if task else 1


def _task_device() -> str:
    task = TaskContext.get()
    gpus = task and task.resources().get("gpu")
    return f"cuda:{gpus.addresses[0]}" if gpus else "cpu"
