"""A bidirectional gated recurrent unit (GRU) network for per-byte labelling, with backpropagation."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from faresift.llm.fitting import softmax

# Padding symbol for short sequences. It saturates the update gate, leaving the hidden state unchanged.
PAD = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))


class _StepState(NamedTuple):
    before: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class ByteGru(NamedTuple):
    """GRU weights. Gates are ordered update, reset, candidate; directions are forward, backward.

    The shapes are `inputs` (direction, gate, symbol, unit), `recurrent` (direction, gate, unit,
    unit), `outputs` (direction, label, unit) and `bias` (label, 1). A batch is a matrix of symbols
    with one sequence per column, and each time step advances all sequences.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, units: int, n_labels: int, rng: np.random.Generator) -> ByteGru:
        def normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        inputs = normal(0.2, 2, 3, PAD + 1, units)
        inputs[:, 0, PAD] = 1000
        recurrent = normal(0.5 / units**0.5, 2, 3, units, units)
        return cls(
            inputs, recurrent, normal(0.3, 2, n_labels, units), normal(0, n_labels, 1)
        )

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return per-position label probabilities with shape (position, label, sequence)."""
        logits = np.tile(self.bias, (len(symbols), 1, symbols.shape[1]))
        for direction, order in enumerate(_DIRECTIONS):
            for step_logits, step in zip(
                logits[order], self._steps(direction, symbols[order])
            ):
                step_logits += self.outputs[direction] @ step.state.T
        return softmax(logits, axis=1)

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> ByteGru:
        """Backpropagate the mean per-position log loss through time, given one label per sequence."""
        caches = [
            list(self._steps(direction, symbols[order]))
            for direction, order in enumerate(_DIRECTIONS)
        ]
        states = np.array(
            [
                [step.state for step in cache][order]
                for cache, order in zip(caches, _DIRECTIONS)
            ]
        )
        d_logits = softmax(
            self.bias + (self.outputs[:, None] @ states.mT).sum(axis=0), axis=1
        )
        d_logits[:, labels, np.arange(len(labels))] -= 1
        mask = symbols != PAD
        d_logits *= mask[:, None] / max(mask.sum(), 1)

        d_inputs, d_recurrent = zip(
            *(
                self._unroll(
                    direction,
                    caches[direction],
                    symbols[order],
                    d_logits[order].mT @ self.outputs[direction],
                )
                for direction, order in enumerate(_DIRECTIONS)
            )
        )
        d_outputs = (d_logits @ states).sum(axis=1)
        d_bias = d_logits.sum(axis=(0, 2))[:, None]
        return ByteGru(np.array(d_inputs), np.array(d_recurrent), d_outputs, d_bias)

    def _steps(self, direction: int, symbols: np.ndarray) -> Iterator[_StepState]:
        """Run the forward pass for one direction. Gates use (1 + tanh x) / 2, i.e. sigmoid(2x)."""
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        state = np.zeros((symbols.shape[1], recurrent.shape[-1]), recurrent.dtype)
        for step_symbols in symbols:
            input_proj = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state, state = state, state - candidate
            state *= gates[0]
            state += candidate
            yield _StepState(
                prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
            )

    def _unroll(
        self,
        direction: int,
        cache: list[_StepState],
        symbols: np.ndarray,
        d_states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradients of one direction's input and recurrent weights."""
        recurrent_transposed = np.ascontiguousarray(self.recurrent[direction].mT)
        d_recurrent = np.zeros_like(recurrent_transposed)
        d_input_proj = np.empty((3, *d_states.shape), recurrent_transposed.dtype)
        d_state = np.zeros_like(d_states[0])
        for position in reversed(range(len(cache))):
            prev_state, update, reset, hidden_proj, candidate, _ = cache[position]
            d_state += d_states[position]
            d_candidate = d_state * (1 - update) * (1 - candidate * candidate)
            d_update = d_state * (prev_state - candidate) * 2 * update * (1 - update)
            d_reset = d_candidate * hidden_proj * 2 * reset * (1 - reset)
            d_input_proj[:, position] = d_update, d_reset, d_candidate
            d_hidden_proj = np.array([d_update, d_reset, d_candidate * reset])
            d_recurrent += prev_state.T @ d_hidden_proj
            d_state = d_state * update + (d_hidden_proj @ recurrent_transposed).sum(
                axis=0
            )
        units = d_state.shape[1]
        flat_indices = (symbols[..., None] * units + np.arange(units)).ravel()
        d_inputs = [
            np.bincount(flat_indices, d_gate.ravel(), (PAD + 1) * units)
            for d_gate in d_input_proj
        ]
        return np.reshape(d_inputs, (3, PAD + 1, units)), d_recurrent


def to_padded_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return slices of `data` as the columns of a padded symbol matrix."""
    positions = np.arange(lengths.max())[:, None]
    symbols = data.take(starts + positions, mode="clip").astype(np.intp)
    symbols[positions >= lengths] = PAD
    return symbols
