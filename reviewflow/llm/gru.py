"""NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Both directions are computed together along a leading axis of size two. Hidden states keep the batch
as their last axis, so that each gate is a contiguous slice.
"""

from dataclasses import dataclass, field
from typing import Self

import numpy as np

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class AttentiveGru:
    """Binary classifier that outputs one logit per sequence.

    Inputs have shape (steps, batch, features). The attention mask has shape (steps, batch) and
    marks the steps to attend to, at least one per sequence.
    """

    weights: Weights

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Self:
        def init_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        return cls(
            {
                "input": init_normal(2, 3 * hidden_size, input_size),
                "state": init_normal(2, 3 * hidden_size, hidden_size),
                "bias": np.zeros((2, 3 * hidden_size, 1), np.float32),
                "query": init_normal(2 * hidden_size),
                "output": init_normal(2 * hidden_size),
                "offset": np.zeros(1, np.float32),
            }
        )

    def logits(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return self._pool(self._states(_to_bidirectional(inputs)), mask)[0]

    def gradients(
        self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean logistic loss with respect to weights and inputs."""
        steps, cache = _to_bidirectional(inputs), []
        states = self._states(steps, cache)
        logits, attention, pooled = self._pool(states, mask)

        d_logits = (sigmoid(logits) - labels).astype(logits.dtype) / len(labels)
        d_pooled = self.weights["output"][:, None] * d_logits
        d_attention = np.einsum("thb,hb->tb", states, d_pooled)
        d_scores = attention * (d_attention - (attention * d_attention).sum(axis=0))
        d_states = attention[:, None] * d_pooled
        d_states += d_scores[:, None] * self.weights["query"][:, None]
        grads, d_steps = self._back_through_time(steps, cache, d_states)
        grads["query"] = np.einsum("thb,tb->h", states, d_scores)
        grads["output"] = pooled @ d_logits
        grads["offset"] = d_logits.sum(keepdims=True)
        return grads, (d_steps[:, 0] + d_steps[::-1, 1]).mT

    def _states(self, steps: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Return the hidden states of both directions, shaped (steps, 2 * hidden_size, batch)."""
        hidden_size = self.weights["state"].shape[-1]
        state = np.zeros((2, hidden_size, steps.shape[-1]), steps.dtype)
        states = np.empty((len(steps), 2 * hidden_size, steps.shape[-1]), steps.dtype)
        for t, step in enumerate(steps):
            input_proj = self.weights["input"] @ step
            input_proj += self.weights["bias"]
            state_proj = self.weights["state"] @ state
            gates = sigmoid(
                input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size]
            )
            reset = gates[:, :hidden_size]
            update = gates[:, hidden_size:]
            recurrent = state_proj[:, 2 * hidden_size :]
            candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent)
            if cache is not None:
                cache.append((state, reset, update, recurrent, candidate))
            state = candidate + update * (state - candidate)
            states[t, :hidden_size], states[-1 - t, hidden_size:] = state
        return states

    def _pool(self, states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        scores = np.where(mask, self.weights["query"] @ states, -np.inf)
        attention = np.exp(scores - scores.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("thb,tb->hb", states, attention)
        return (
            self.weights["output"] @ pooled + self.weights["offset"],
            attention,
            pooled,
        )

    def _back_through_time(
        self, steps: np.ndarray, cache: list, d_states: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        d_forward, d_backward = np.split(d_states, 2, axis=1)
        d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)
        grads = {
            name: np.zeros_like(self.weights[name])
            for name in ("input", "state", "bias")
        }
        d_steps, d_state = np.empty_like(steps), 0
        for t in reversed(range(len(steps))):
            prev_state, reset, update, recurrent, candidate = cache[t]
            d_state = d_state + d_outputs[t]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * recurrent * reset * (1 - reset)
            d_update = d_state * (prev_state - candidate) * update * (1 - update)
            d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
            d_state_proj = np.concatenate(
                [d_reset, d_update, d_candidate * reset], axis=1
            )
            grads["input"] += d_input_proj @ steps[t].mT
            grads["state"] += d_state_proj @ prev_state.mT
            grads["bias"] += d_input_proj.sum(axis=2, keepdims=True)
            d_steps[t] = self.weights["input"].mT @ d_input_proj
            d_state = d_state * update + self.weights["state"].mT @ d_state_proj
        return grads, d_steps


@dataclass
class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    weights: Weights
    _steps: int = 0
    _means: Weights = field(default_factory=dict)
    _squares: Weights = field(default_factory=dict)

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] = 0.9 * self._means.get(name, 0) + 0.1 * gradient
            self._squares[name] = (
                0.999 * self._squares.get(name, 0) + 0.001 * gradient**2
            )
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.999**self._steps)
            self.weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _to_bidirectional(inputs: np.ndarray) -> np.ndarray:
    """Add a time-reversed copy: (steps, batch, features) -> (steps, 2, features, batch)."""
    return np.stack([inputs, inputs[::-1]], axis=1).mT
