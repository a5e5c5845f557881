"""One training step of a dense network with embeddings, as a task runs it on a batch of rows.

Each parameter is an array with three slices: its value and the optimiser's two running averages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np

from faresift.learners.models import ACTIVATIONS, margin_loss, sigmoid
from faresift.operators.encoding import embedding_width

EPSILON = 1e-7
NORM_EPSILON = 1e-3
NORM_DECAY = 0.01
# The optimiser moves this many numbers at a time, so that its work stays in the cache.
UPDATE_CHUNK_SIZE = 1 << 15
# The averages of an idle unit decay into subnormal numbers, which processors handle slowly. Every
# so many steps, those that are already far too small to move a weight become zero.
FLUSH_INTERVAL = 32
FLUSH_THRESHOLD = 1e-30

Parameters = dict[str, np.ndarray]


def _adam_update(
    state: np.ndarray, gradient: np.ndarray, rate: float, step: int
) -> None:
    value, mean, square = state
    work = gradient - mean
    work *= 0.1
    mean += work
    np.square(gradient, out=work)
    work -= square
    work *= 0.001
    square += work
    np.sqrt(square, out=work)
    work += EPSILON
    move = rate * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step) * mean
    move /= work
    value -= move


def _adadelta_update(
    state: np.ndarray, gradient: np.ndarray, rate: float, step: int
) -> None:
    value, square, moved = state
    square += 0.05 * (gradient * gradient - square)
    move = gradient * np.sqrt((moved + EPSILON) / (square + EPSILON))
    moved += 0.05 * (move * move - moved)
    value -= rate * move


def _sgd_update(
    state: np.ndarray, gradient: np.ndarray, rate: float, step: int
) -> None:
    state[0] -= rate * gradient


OPTIMIZERS = {"adam": _adam_update, "adadelta": _adadelta_update, "sgd": _sgd_update}

# Each loss of a row's log-odds and label, with its derivative in terms of the probability.
LOSSES = {
    "log_loss": (margin_loss, lambda p, label: p - label),
    "squared_error": (
        lambda margin, label: np.square(sigmoid(margin) - label),
        lambda p, label: 2 * (p - label) * p * (1 - p),
    ),
    "absolute_error": (
        lambda margin, label: np.abs(sigmoid(margin) - label),
        lambda p, label: (1 - 2 * label) * p * (1 - p),
    ),
}


@dataclass(frozen=True)
class Architecture:
    """Embeddings for columns with `n_codes` values and `n_numbers` numbers feed hidden layers.

    All embeddings share one table, as wide as the widest, so that a batch is one lookup.
    """

    n_codes: tuple[int, ...]
    n_numbers: int
    units: tuple[int, ...]
    dropout: tuple[float, ...]
    activation: str
    batch_norm: bool
    loss: str

    @cached_property
    def first_rows(self) -> np.ndarray:
        return np.cumsum([0, *self.n_codes])[:-1]

    @cached_property
    def widths(self) -> list[int]:
        return [embedding_width(n) for n in self.n_codes]

    @cached_property
    def _used_columns(self) -> np.ndarray:
        width = max(self.widths, default=0)
        return np.flatnonzero(np.arange(width) < np.array(self.widths)[:, None])

    @cached_property
    def _sources(self) -> tuple[np.ndarray, np.ndarray]:
        """For each embedded input, its column of codes and its place in that column's vector."""
        return np.divmod(self._used_columns, max(self.widths, default=1))

    @property
    def embedding_bytes(self) -> int:
        return 3 * np.float32().nbytes * sum(self.n_codes) * max(self.widths, default=0)

    def initial(self, seed: int, log_odds: float = 0.0) -> Parameters:
        """Random weights. The output starts at `log_odds`, so no steps go to learning the prior."""
        random = np.random.default_rng(seed)
        shape = (sum(self.n_codes), max(self.widths, default=0))
        values = {"embeddings": random.uniform(-0.05, 0.05, shape)}
        sizes = (sum(self.widths) + self.n_numbers, *self.units, 1)
        for no, (n_in, n_out) in enumerate(pairwise(sizes)):
            limit = (6 / (n_in + n_out)) ** 0.5
            values[f"weights{no}"] = random.uniform(-limit, limit, (n_in, n_out))
            values[f"biases{no}"] = np.zeros(n_out)
            if self.batch_norm and no < len(self.units):
                # The slices of `moments` are running averages of 1, the mean and the variance.
                values |= {
                    f"scales{no}": np.ones(n_out),
                    f"moments{no}": np.zeros(n_out),
                }
        values[f"biases{len(self.units)}"] += log_odds
        return {
            name: np.float32([value, 0 * value, 0 * value])
            for name, value in values.items()
        }

    def inputs(
        self, parameters: Parameters, codes: np.ndarray, numbers: np.ndarray
    ) -> np.ndarray:
        vectors = parameters["embeddings"][0].take(codes + self.first_rows, axis=0)
        used = vectors.reshape(len(numbers), -1).take(
            self._used_columns, axis=1, mode="clip"
        )
        return np.concatenate([used, numbers], axis=1)

    def layers(self, parameters: Parameters) -> list[tuple[np.ndarray, np.ndarray]]:
        """The (weights, biases) to score with, batch normalisation folded in."""
        layers = []
        for no in range(len(self.units) + 1):
            weights = parameters[f"weights{no}"][0]
            biases = parameters[f"biases{no}"][0]
            if f"moments{no}" in parameters:
                seen, *moments = parameters[f"moments{no}"]
                mean, variance = moments / np.maximum(seen, EPSILON)
                factor = parameters[f"scales{no}"][0] / np.sqrt(variance + NORM_EPSILON)
                weights = weights * factor
                biases = biases - mean * factor
            layers.append((weights, biases))
        return layers

    def gradients(
        self,
        parameters: Parameters,
        batch: Sequence[np.ndarray],
        random: np.random.Generator,
        out: Parameters | None = None,
    ) -> tuple[float, Parameters, np.ndarray]:
        """The summed loss of (codes, numbers, label) and the gradients of its mean.

        The embedding gradient covers only the table rows that are returned with it. The others are
        written to the arrays in `out`, if given.
        """
        codes, numbers, label = batch
        activate, slope = ACTIVATIONS[self.activation]
        signal = self.inputs(parameters, codes, numbers)
        trail = []
        for no, rate in enumerate(self.dropout):
            sums = signal @ parameters[f"weights{no}"][0]
            normal = None
            deviation = None
            if self.batch_norm:
                mean = sums.mean(0)
                variance = sums.var(0)
                moments = parameters[f"moments{no}"]
                moments += NORM_DECAY * ([np.ones_like(mean), mean, variance] - moments)
                deviation = np.sqrt(variance + NORM_EPSILON)
                normal = (sums - mean) / deviation
                sums = normal * parameters[f"scales{no}"][0]
            sums += parameters[f"biases{no}"][0]
            output = activate(sums)
            kept = (random.random(output.shape, np.float32) >= rate).astype(np.float32)
            kept *= 1 / np.float32(1 - rate)
            trail.append((signal, kept * slope(output), normal, deviation))
            signal = output * kept
        last = len(trail)
        margin = (
            signal @ parameters[f"weights{last}"][0] + parameters[f"biases{last}"][0]
        )
        trail.append((signal, 1, None, None))

        measure, derive = LOSSES[self.loss]
        found = dict(out or {})
        error = derive(sigmoid(margin), label[:, None]) / len(label)
        for no, (signal, gate, normal, deviation) in reversed(list(enumerate(trail))):
            error = error * gate
            found[f"biases{no}"] = error.sum(0, out=found.get(f"biases{no}"))
            if normal is not None:
                found[f"scales{no}"] = (error * normal).sum(
                    0, out=found.get(f"scales{no}")
                )
                error = error - (
                    found[f"biases{no}"] + normal * found[f"scales{no}"]
                ) / len(label)
                error *= parameters[f"scales{no}"][0] / deviation
            found[f"weights{no}"] = np.matmul(
                signal.T, error, out=found.get(f"weights{no}")
            )
            weights = parameters[f"weights{no}"][0]
            # The first layer is the widest, and multiplies faster if it is not transposed.
            error = error @ weights.T if no else (weights @ error.T).T
        rows, found["embeddings"] = self._embedding_gradient(codes, error)
        return float(measure(margin[:, 0], label).sum()), found, rows

    def _embedding_gradient(
        self, codes: np.ndarray, error: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        width = max(self.widths, default=0)
        rows, place = np.unique(codes + self.first_rows, return_inverse=True)
        column, offset = self._sources
        slots = (place.reshape(codes.shape).T * width).take(column, axis=0)
        slots += offset[:, None]
        summed = np.bincount(
            slots.ravel(), error.T[: len(column)].ravel(), len(rows) * width
        )
        return rows, summed.reshape(len(rows), width).astype(error.dtype)


def apply_gradients(
    parameters: Parameters,
    gradients: Parameters,
    embedding_rows: np.ndarray,
    optimizer: str,
    rate: float,
    step: int,
) -> None:
    """Move the parameters in place. Embeddings of values that the batch lacks are left alone."""
    touched = parameters["embeddings"].take(embedding_rows, axis=1)
    for name, gradient in gradients.items():
        state = touched if name == "embeddings" else parameters[name]
        OPTIMIZERS[optimizer](state, gradient, rate, step)
        if step % FLUSH_INTERVAL == 0:
            np.copyto(state[1:], 0, where=np.abs(state[1:]) < FLUSH_THRESHOLD)
    parameters["embeddings"][:, embedding_rows] = touched


class LocalTrainer:
    """Takes steps on its own copy of some `parameters`.

    The layers lie end to end in one array and their gradients in another, so a step neither
    allocates them anew nor calls the optimiser for every small layer.
    """

    def __init__(
        self, shape: Architecture, start: Parameters, optimizer: str, rate: float
    ) -> None:
        self._shape = shape
        self._optimizer = optimizer
        self._rate = rate
        names = [
            name for name in start if name.startswith(("weights", "biases", "scales"))
        ]
        states = np.concatenate([start[name].reshape(3, -1) for name in names], axis=1)
        gradients = np.empty_like(states[0])
        self._out = {}
        self.parameters = {
            name: state.copy() for name, state in start.items() if name not in names
        }
        bounds = pairwise(np.cumsum([0, *(start[name][0].size for name in names)]))
        for name, (first, end) in zip(names, bounds):
            self.parameters[name] = states[:, first:end].reshape(start[name].shape)
            self._out[name] = gradients[first:end].reshape(start[name].shape[1:])
        self._states = {"embeddings": self.parameters["embeddings"]}
        self._gradients = {}
        for first in range(0, len(gradients), UPDATE_CHUNK_SIZE):
            self._states[f"from{first}"] = states[:, first : first + UPDATE_CHUNK_SIZE]
            self._gradients[f"from{first}"] = gradients[
                first : first + UPDATE_CHUNK_SIZE
            ]

    def step(
        self, batch: Sequence[np.ndarray], random: np.random.Generator, count: int
    ) -> float:
        """Take step number `count` on (codes, numbers, label), and return their summed loss."""
        loss, found, rows = self._shape.gradients(
            self.parameters, batch, random, self._out
        )
        self._gradients["embeddings"] = found["embeddings"]
        apply_gradients(
            self._states, self._gradients, rows, self._optimizer, self._rate, count
        )
        return loss
