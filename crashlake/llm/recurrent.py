"""A bidirectional GRU with attention pooling (Cho et al., 2014; Yang et al., 2016).

Arrays have shape (step, direction, unit, window), so each time step is vectorized over both directions and all windows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Weights(NamedTuple):
    """Model parameters. Gate weights are stacked in reset, update, candidate order."""

    from_input: np.ndarray
    from_state: np.ndarray
    gate_bias: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, input_size: int, units: int, rng: np.random.Generator) -> Weights:
        """Initialize the weights from a normal distribution scaled by fan-in, with zero biases."""

        def sample_normal(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        gate_bias = np.zeros((2, 3 * units, 1), np.float32)
        bias = np.zeros(1, np.float32)
        gate_weights = sample_normal(2, 3 * units, input_size), sample_normal(
            2, 3 * units, units
        )
        return cls(
            *gate_weights,
            gate_bias,
            sample_normal(2 * units),
            sample_normal(2 * units),
            bias,
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function via tanh to avoid overflow."""
    return 0.5 * np.tanh(0.5 * values) + 0.5


class ForwardPass:
    """A forward pass over a batch of windows. ``inputs`` is (step, feature, window); ``mask`` is false for padding."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        for_training: bool = False,
    ):
        self._weights = weights
        self._inputs = np.stack([inputs, inputs[::-1]], axis=1)
        self._gates = []
        units = weights.from_state.shape[2]
        self._states = np.zeros(
            (len(inputs) + 1, 2, units, inputs.shape[2]), inputs.dtype
        )
        for step, step_input in enumerate(self._inputs):
            state = self._states[step]
            input_proj = weights.from_input @ step_input + weights.gate_bias
            state_proj = weights.from_state @ state
            gates = sigmoid(input_proj[:, : 2 * units] + state_proj[:, : 2 * units])
            reset, update = gates[:, :units], gates[:, units:]
            candidate = np.tanh(
                input_proj[:, 2 * units :] + reset * state_proj[:, 2 * units :]
            )
            self._states[step + 1] = candidate + update * (state - candidate)
            if for_training:
                self._gates.append(
                    (reset, update, candidate, state_proj[:, 2 * units :])
                )

        self._both = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights.attention @ self._both, -np.inf)
        exp_scores = np.exp(scores - scores.max(axis=0))
        self._attention, self._votes = (
            exp_scores / exp_scores.sum(axis=0),
            weights.output @ self._both,
        )
        self.logits = (self._attention * self._votes).sum(axis=0) + weights.bias

    def gradients(self, d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate the loss gradient ``d_logits`` through time, returning the weight and input gradients."""
        weights = self._weights
        d_step_logits = self._attention * d_logits
        d_scores = d_step_logits * (self._votes - (self.logits - weights.bias))
        d_concat = (
            weights.output[:, None] * d_step_logits[:, None]
            + weights.attention[:, None] * d_scores[:, None]
        )
        d_forward, d_backward = np.split(d_concat, 2, axis=1)
        d_outputs = np.stack([d_forward, d_backward[::-1]], axis=1)

        d_input_proj, d_state_proj, d_state = [], [], 0
        for step in reversed(range(len(self._gates))):
            reset, update, candidate, candidate_state_proj = self._gates[step]
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * (1 - update) * (1 - candidate**2)
            d_reset = d_candidate * candidate_state_proj * reset * (1 - reset)
            d_update = (
                d_state * (self._states[step] - candidate) * update * (1 - update)
            )
            d_input_proj.append(
                np.concatenate([d_reset, d_update, d_candidate], axis=1)
            )
            d_state_proj.append(
                np.concatenate([d_reset, d_update, d_candidate * reset], axis=1)
            )
            d_state = d_state * update + weights.from_state.mT @ d_state_proj[-1]

        d_input_proj = np.stack(d_input_proj[::-1])
        d_state_proj = np.stack(d_state_proj[::-1])
        d_inputs = weights.from_input.mT @ d_input_proj
        d_weights = Weights(
            (d_input_proj @ self._inputs.mT).sum(axis=0),
            (d_state_proj @ self._states[:-1].mT).sum(axis=0),
            d_input_proj.sum(axis=(0, 3))[:, :, None],
            np.einsum("suw,sw->u", self._both, d_scores),
            np.einsum("suw,sw->u", self._both, d_step_logits),
            d_logits.sum(keepdims=True),
        )
        return d_weights, d_inputs[:, 0] + d_inputs[::-1, 1]
