"""Deterministic bounded sampling and an Adam optimiser for training small models."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def draw(*keys: Column | str) -> Column:
    """Hash `keys` to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def sample_by_key(df: DataFrame, size: int, key: str, value: Column | str) -> DataFrame:
    """Sample `value` for at most `size` distinct keys, independently of partitioning.

    Rows are filtered first, so only about `size` values are shuffled.
    """
    sampled_df = df.filter(
        F.isnotnull(key) & (draw(key) < 1.5 * size / max(df.count(), 1))
    )
    distinct_df = sampled_df.select(draw(key).alias("turn"), value).distinct()
    return distinct_df.orderBy("turn").limit(size).drop("turn")


def random_excerpt(text_col: str, length: int) -> Column:
    """Return `length` characters from a hash-based offset, or the whole text if it is shorter."""
    n_offsets = F.greatest(F.length(text_col) - length + 1, F.lit(1))
    start = (F.pmod(F.xxhash64(text_col), n_offsets) + 1).cast("int")
    return F.make_valid_utf8(F.substring(text_col, start, F.lit(length)))


def descend(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[int], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update `weights` in place using Adam, with the learning rate decaying linearly to zero."""
    first_moments = [np.zeros_like(weight) for weight in weights]
    second_moments = [np.zeros_like(weight) for weight in weights]
    for step in range(steps):
        bias_correction = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        step_size = learning_rate * (1 - step / steps) * bias_correction
        for weight, gradient, m, v in zip(
            weights, gradient_fn(step), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)


def softmax(logits: np.ndarray, axis: int) -> np.ndarray:
    probabilities = np.exp(logits - logits.max(axis, keepdims=True))
    probabilities /= probabilities.sum(axis, keepdims=True)
    return probabilities
