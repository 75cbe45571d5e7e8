"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

State arrays have shape (step, direction, unit, window), so that both directions advance
in one operation and each gate is contiguous.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class ForwardCache(NamedTuple):
    """Activations cached during the forward pass for use in the backward pass."""

    inputs: np.ndarray
    states: np.ndarray
    gates: list[tuple[np.ndarray, ...]]
    outputs: np.ndarray
    attention: np.ndarray
    evidence: np.ndarray


@dataclass
class AttentiveGru:
    """A bidirectional GRU with attention pooling that outputs one logit per window of vectors."""

    weights: Weights

    @classmethod
    def random(
        cls, input_dim: int, units: int, rng: np.random.Generator
    ) -> "AttentiveGru":
        weights = {
            "input": rng.normal(0, input_dim**-0.5, (2, 3 * units, input_dim)),
            "recurrent": rng.normal(0, 0.5 * units**-0.5, (2, 3 * units, units)),
            "gate_bias": np.zeros((2, 3 * units, 1)),
            "attention": np.zeros(2 * units),
            "readout": np.zeros(2 * units),
            "bias": np.zeros(1),
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def forward(
        self, windows: np.ndarray, learning: bool = False
    ) -> tuple[np.ndarray, ForwardCache]:
        """Return logits and cached activations for ``windows`` of shape (step, window, feature)."""
        weights = self.weights
        units = self.weights["recurrent"].shape[2]
        n_steps, batch_size, _ = windows.shape
        inputs = np.stack([windows, windows[::-1]], axis=1)
        states = np.zeros((n_steps + 1, 2, units, batch_size), windows.dtype)
        gates = []
        for step in range(n_steps):
            input_proj = weights["input"] @ inputs[step].mT
            input_proj += weights["gate_bias"]
            hidden_proj = weights["recurrent"] @ states[step]
            gate_values = sigmoid(
                input_proj[:, : 2 * units] + hidden_proj[:, : 2 * units]
            )
            update = gate_values[:, :units]
            reset = gate_values[:, units:]
            hidden_term = hidden_proj[:, -units:]
            candidate = np.tanh(input_proj[:, -units:] + reset * hidden_term)
            np.add(candidate, update * (states[step] - candidate), out=states[step + 1])
            if learning:
                gates.append((update, reset, hidden_term, candidate))

        outputs = np.concatenate([states[1:, 0], states[:0:-1, 1]], axis=1)
        attention_scores = weights["attention"] @ outputs
        step_logits = weights["readout"] @ outputs
        attention = np.exp(attention_scores - attention_scores.max(axis=0))
        attention /= attention.sum(axis=0)
        logits = (attention * step_logits).sum(axis=0) + weights["bias"]
        return logits, ForwardCache(
            inputs, states, gates, outputs, attention, step_logits
        )

    def backward(
        self, cache: ForwardCache, d_logits: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``d_logits`` and return the gradients of the weights and input windows."""
        weights = self.weights
        units = self.weights["recurrent"].shape[2]
        d_step_logits = cache.attention * d_logits
        d_attention_scores = d_step_logits * (
            cache.evidence - (cache.attention * cache.evidence).sum(axis=0)
        )
        d_outputs = d_step_logits[:, None] * weights["readout"][:, None]
        d_outputs += d_attention_scores[:, None] * weights["attention"][:, None]
        d_states = np.stack([d_outputs[:, :units], d_outputs[::-1, units:]], axis=1)

        shape = (len(d_states), 2, 3 * units, len(d_logits))
        d_input_proj, d_hidden_proj = np.empty((2, *shape), d_states.dtype)
        d_state_next = 0
        for step in reversed(range(len(d_states))):
            update, reset, hidden_term, candidate = cache.gates[step]
            d_state = d_states[step] + d_state_next
            d_candidate = d_state * (1 - update)
            d_candidate_preact = d_candidate * (1 - candidate**2)
            d_update_preact = d_candidate * update * (cache.states[step] - candidate)
            d_hidden_term = d_candidate_preact * reset
            d_reset_preact = d_hidden_term * hidden_term * (1 - reset)
            np.concatenate(
                [d_update_preact, d_reset_preact, d_candidate_preact],
                axis=1,
                out=d_input_proj[step],
            )
            np.concatenate(
                [d_update_preact, d_reset_preact, d_hidden_term],
                axis=1,
                out=d_hidden_proj[step],
            )
            d_state_next = (
                d_state * update + weights["recurrent"].mT @ d_hidden_proj[step]
            )

        gradients = {
            "input": (d_input_proj @ cache.inputs).sum(axis=0),
            "recurrent": (d_hidden_proj @ cache.states[:-1].mT).sum(axis=0),
            "gate_bias": d_input_proj.sum(axis=0).sum(axis=2, keepdims=True),
            "attention": np.einsum("suw,sw->u", cache.outputs, d_attention_scores),
            "readout": np.einsum("suw,sw->u", cache.outputs, d_step_logits),
            "bias": d_logits.sum(keepdims=True),
        }
        d_inputs = d_input_proj.mT @ weights["input"]
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with decoupled weight decay and in-place updates."""

    def __init__(self, weights: Weights, weight_decay: float):
        self._weights = weights
        self._decay = weight_decay
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_correction = (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            weight, (mean, mean_sq) = self._weights[name], self._moments[name]
            mean += 0.1 * (gradient - mean)
            mean_sq += 0.01 * (gradient**2 - mean_sq)
            weight -= learning_rate * (
                bias_correction * mean / (np.sqrt(mean_sq) + 1e-6)
                + self._decay * weight
            )


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result
