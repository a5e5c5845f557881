"""Neural networks trained by model averaging (McMahan et al., 2017).

Each block of rows runs local mini-batch steps from the same parameters, and Spark then averages the
results. Embedding updates are sparse: each embedding is averaged only over the blocks that updated
it, so a rare category trains as well in a large table as in a small one. No rows leave the
executors, and a failed task recomputes only its own steps.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import ClassVar, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.functions.chance import random_fraction
from faresift.learners.backprop import (
    LOSSES,
    OPTIMIZERS,
    Architecture,
    LocalTrainer,
    Parameters,
)
from faresift.learners.base import FitResult, Learner, TrainingSet
from faresift.learners.blocks import Block, Blocks
from faresift.learners.history import LossHistory, mean_loss
from faresift.learners.models import (
    ACTIVATIONS,
    NetworkModel,
    check_model_size,
    forward_hidden,
    forward_margin,
)
from faresift.operators.dealing import HAND_ROWS, partition_count
from faresift.runtime import create_small_dataframe
from faresift.settings import (
    BOOLEAN,
    NONE,
    POSITIVE,
    FRACTION_BELOW_ONE,
    Constraint,
    Settings,
    one_of,
    validated_field,
    int_at_least,
)
from faresift.sources.folders import Folder

PARAMETER_CHUNK_SIZE = 1 << 20
# Number of consecutive category codes whose embeddings share an aggregation key, and so a task.
CODES_PER_KEY = 2048
REGRESSION_ROWS = 4096
LAYER_SIZES_CHECK = Constraint(
    "a tuple of layer sizes",
    lambda x: type(x) is tuple and all(map(int_at_least(1).passes, x)),
)


@dataclass(frozen=True)
class Network(Settings):
    """Hidden layer configuration and training hyperparameters.

    `first_dropout` applies to the first layer on top of `dropout`. Each worker runs about
    `sync_steps` mini-batches of `batch_size` rows between averaging rounds. A random
    `validation_share` of the tickets, with all their copies, is held out to compute the validation
    loss for early stopping (`patience`). An epoch reads each of the remaining rows once.

    Dropout and batch normalisation distort the probabilities of rare inputs, so the output layer is
    refit after training with `calibration_steps` of logistic regression, with both disabled.
    """

    units: tuple[int, ...] = validated_field((256, 128, 64, 32, 16), LAYER_SIZES_CHECK)
    activation: str = validated_field("relu", one_of(*ACTIVATIONS))
    dropout: float = validated_field(0.3, FRACTION_BELOW_ONE)
    first_dropout: float = validated_field(0.1, FRACTION_BELOW_ONE)
    batch_norm: bool = validated_field(False, BOOLEAN)
    loss: str = validated_field("log_loss", one_of(*LOSSES))
    optimizer: str = validated_field("adam", one_of(*OPTIMIZERS))
    learning_rate: float = validated_field(0.001, POSITIVE)
    batch_size: int = validated_field(64, int_at_least(1))
    epochs: int = validated_field(10, int_at_least(1))
    patience: int | None = validated_field(None, int_at_least(1) | NONE)
    validation_share: float = validated_field(0.1, FRACTION_BELOW_ONE)
    calibration_steps: int = validated_field(0, int_at_least(0))
    sync_steps: int = validated_field(400, int_at_least(1))
    random_state: int = validated_field(42, int_at_least(0))

    def architecture(self, n_codes: Sequence[int], n_numeric: int) -> Architecture:
        first_rate = 1 - (1 - self.dropout) * (1 - self.first_dropout)
        dropout_rates = tuple(
            self.dropout if i else first_rate for i in range(len(self.units))
        )
        layer_config = self.units, dropout_rates, self.activation, self.batch_norm
        return Architecture(tuple(n_codes), n_numeric, *layer_config, self.loss)

    def train(
        self,
        df: DataFrame,
        n_rows: int,
        n_codes: dict[str, int],
        numeric: Sequence[str],
        checkpoint_dir: Folder,
    ) -> tuple[Architecture, Parameters, LossHistory]:
        """Train on `df` (category codes, numeric features, `fraud`, `copies`), checkpointing each epoch."""
        shape = self.architecture(list(n_codes.values()), len(numeric))
        check_model_size(shape.embedding_bytes)
        is_held_out = (
            random_fraction("hold out", self.random_state, "row_id")
            < self.validation_share
        )
        split_conditions = {"copies": ~is_held_out, "held_out": is_held_out}
        count_cols = (
            F.when(cond, F.col("copies")).otherwise(0).alias(name)
            for name, cond in split_conditions.items()
        )
        input_df = df.select("row_id", "fraud", *n_codes, *numeric, *count_cols)
        with Blocks.pack(
            input_df,
            n_rows,
            list(split_conditions),
            partial(_to_input_arrays, n_codes, numeric),
        ) as blocks:
            initial_params = shape.initial(
                self.random_state, _compute_base_log_odds(blocks)
            )
            parameters, history = _restore_checkpoint(checkpoint_dir, initial_params)
            model_bytes = sum(state.nbytes for state in parameters.values())
            check_model_size(model_bytes)
            n_workers = max(partition_count(n_rows), math.ceil(n_rows / HAND_ROWS))
            n_sync_rounds = max(
                1, math.ceil(n_rows / (n_workers * self.batch_size * self.sync_steps))
            )
            broadcast_params = blocks.context.broadcast(parameters)
            while len(history) < self.epochs and not history.is_stalled(self.patience):
                train_loss_sums = np.zeros(2)
                for sync_round in range(n_sync_rounds):
                    train_fn = partial(
                        _train_local_steps,
                        self,
                        shape,
                        broadcast_params,
                        (len(history), sync_round, n_sync_rounds),
                    )
                    sums = blocks.aggregate(
                        train_fn, _sum_updates, model_bytes * blocks.n_partitions
                    )
                    if sums:
                        train_loss_sums += sums["loss"]
                        parameters = _average_parameters(sums, parameters)
                        broadcast_params.destroy()
                        broadcast_params = blocks.context.broadcast(parameters)
                validation_fn = partial(
                    _compute_validation_loss, shape, broadcast_params
                )
                validation_loss_sums = blocks.aggregate(
                    validation_fn, sum, 256 * blocks.n_partitions
                ).get("loss")
                history.add(mean_loss(train_loss_sums), mean_loss(validation_loss_sums))
                _save_checkpoint(checkpoint_dir / len(history), parameters, history)
            broadcast_params.destroy()
            for _ in range(self.calibration_steps):
                parameters = _calibrate_parameters(shape, parameters, blocks)
        return shape, parameters, history


class _SparseEmbeddingUpdate(NamedTuple):
    """Sorted embedding table indices (`rows`), their weighted `states` and the summed `weights`."""

    rows: np.ndarray
    states: np.ndarray
    weights: np.ndarray


class _DenseEmbeddingSum(_SparseEmbeddingUpdate):
    """An accumulator over all rows of one key, for in-place addition. Rows not updated have weight 0."""


def _sum_updates(
    parts: Sequence[np.ndarray | _SparseEmbeddingUpdate],
) -> np.ndarray | _SparseEmbeddingUpdate:
    """Sum the updates for one key. Adding to an existing accumulator touches only the updated rows."""
    total, *remaining = parts
    if not isinstance(total, _SparseEmbeddingUpdate):
        return sum(parts)
    if not isinstance(total, _DenseEmbeddingSum):
        rows = total.rows[0] // CODES_PER_KEY * CODES_PER_KEY + np.arange(CODES_PER_KEY)
        states = np.zeros((3, len(rows), total.states.shape[2]), np.float32)
        total = _DenseEmbeddingSum(rows, states, np.zeros((len(rows), 1), np.float32))
        remaining = parts
    for update in remaining:
        indices = (
            slice(None)
            if isinstance(update, _DenseEmbeddingSum)
            else update.rows - total.rows[0]
        )
        total.states[:, indices] += update.states
        total.weights[indices] += update.weights
    return total


def _average_parameters(sums: dict, previous_params: Parameters) -> Parameters:
    """Return the weighted mean of the blocks' parameters. Embeddings no block updated are unchanged."""
    embeddings = previous_params["embeddings"].copy()
    n_seen = np.float32(sums["loss"][1])
    for update in sums.values():
        if isinstance(update, _SparseEmbeddingUpdate):
            updated_idx = np.flatnonzero(update.weights)
            embeddings[:, update.rows[updated_idx]] = (
                update.states[:, updated_idx] / update.weights[updated_idx]
            )
    return {
        name: embeddings if name == "embeddings" else sums[name] / n_seen
        for name in previous_params
    }


def _compute_base_log_odds(blocks: Blocks) -> float:
    def count_classes(block: Block) -> list[tuple[str, np.ndarray]]:
        return [("classes", np.bincount(block.label, block.copies["copies"], 2))]

    n_legit, n_fraud = blocks.aggregate(
        count_classes, sum, 256 * blocks.n_partitions
    ).get("classes", (0, 0))
    return math.log((n_fraud or 0.5) / (n_legit or 0.5))


def _calibrate_parameters(
    shape: Architecture, parameters: Parameters, blocks: Blocks
) -> Parameters:
    """Run one logistic regression step on the output layer.

    Uses the quadratic bound of Jaakkola and Jordan (2000), so the step cannot overshoot.
    """
    layers = shape.layers(parameters)
    weights, biases = layers[-1]

    def build_normal_equations(block: Block) -> Iterator[tuple[str, np.ndarray]]:
        n_rows = len(block.label)
        for row_idx in np.array_split(np.arange(n_rows), n_rows // REGRESSION_ROWS + 1):
            activations = shape.inputs(
                parameters, *(array[row_idx] for array in block.inputs)
            )
            activations = forward_hidden(activations, layers, shape.activation)
            abs_margin = np.maximum(np.abs(activations @ weights + biases), 1e-6)
            design_matrix = np.column_stack([activations, np.ones(len(row_idx))])
            augmented = np.c_[
                design_matrix * np.tanh(abs_margin / 2) / (2 * abs_margin),
                block.label[row_idx] - 0.5,
            ]
            yield "equations", design_matrix.T * block.copies["copies"][
                row_idx
            ] @ augmented

    n_bytes = 8 * (len(weights) + 2) ** 2 * blocks.n_partitions
    if (
        equations := blocks.aggregate(build_normal_equations, sum, n_bytes).get(
            "equations"
        )
    ) is None:
        return parameters
    solution = np.linalg.solve(
        equations[:, :-1] + np.eye(len(equations)), equations[:, -1:]
    )
    output_layer_no = len(shape.units)
    fitted = {
        f"weights{output_layer_no}": solution[:-1],
        f"biases{output_layer_no}": solution[-1],
    }
    return parameters | {
        name: np.float32([value, 0 * value, 0 * value])
        for name, value in fitted.items()
    }


def _to_input_arrays(
    n_codes: dict[str, int], numeric: Sequence[str], hand: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    codes = np.array([hand[name].to_numpy() for name in n_codes], np.int32)
    numeric_values = np.array(
        [np.nan_to_num(hand[name].to_numpy()) for name in numeric], np.float32
    )
    return (
        codes.reshape(-1, len(hand)).T.copy(),
        numeric_values.reshape(-1, len(hand)).T.copy(),
    )


def _train_local_steps(
    network: Network,
    shape: Architecture,
    shared: Broadcast,
    position: tuple[int, int, int],
    block: Block,
) -> Iterator[tuple[Hashable, np.ndarray | _SparseEmbeddingUpdate]]:
    """Train on a block for one averaging round, and yield the parameters weighted by row count."""
    epoch, sync_round, n_sync_rounds = position
    row_idx = np.arange(len(block.label)).repeat(block.copies["copies"])
    block.random("copies", network.random_state, epoch).shuffle(row_idx)
    n_steps = math.ceil(len(row_idx) / network.batch_size)
    steps = range(
        n_steps * sync_round // n_sync_rounds,
        n_steps * (sync_round + 1) // n_sync_rounds,
    )
    if not steps:
        return
    rng = block.random("copies", network.random_state, epoch, sync_round, 1)
    row_idx = row_idx[
        steps.start * network.batch_size : steps.stop * network.batch_size
    ]
    codes, numeric_values, label = (
        array[row_idx] for array in (*block.inputs, block.label)
    )
    # Train on a compact table of only the embeddings this round uses, however large the full table is.
    is_used = np.zeros(sum(shape.n_codes), bool)
    is_used[codes + shape.first_rows] = True
    used_idx = np.flatnonzero(is_used)
    local_idx = is_used.cumsum() - 1
    codes = local_idx.take(codes + shape.first_rows) - shape.first_rows
    initial_params = shared.value | {
        "embeddings": shared.value["embeddings"].take(used_idx, axis=1)
    }
    trainer = LocalTrainer(
        shape, initial_params, network.optimizer, network.learning_rate
    )
    loss = 0.0
    for i, step in enumerate(steps):
        batch_slice = slice(i * network.batch_size, (i + 1) * network.batch_size)
        batch = codes[batch_slice], numeric_values[batch_slice], label[batch_slice]
        loss += trainer.step(batch, rng, epoch * n_steps + step + 1)
    embeddings = trainer.parameters.pop("embeddings")
    weight = np.float32(len(row_idx))
    yield "loss", np.array([loss, len(row_idx)])
    yield from ((name, state * weight) for name, state in trainer.parameters.items())
    key_offsets = range(0, len(is_used) + CODES_PER_KEY, CODES_PER_KEY)
    for key, (begin, end) in zip(
        key_offsets, pairwise(used_idx.searchsorted(key_offsets))
    ):
        if begin < end:
            weights = np.full((end - begin, 1), weight)
            yield key, _SparseEmbeddingUpdate(
                used_idx[begin:end], embeddings[:, begin:end] * weight, weights
            )


def _compute_validation_loss(
    shape: Architecture, shared: Broadcast, block: Block
) -> Iterator[tuple[str, np.ndarray]]:
    sample_weights = block.copies["held_out"].astype(int)
    if len(row_idx := np.flatnonzero(sample_weights)):
        inputs = shape.inputs(shared.value, *(array[row_idx] for array in block.inputs))
        margin = forward_margin(inputs, shape.layers(shared.value), shape.activation)
        loss_fn, _ = LOSSES[shape.loss]
        losses = loss_fn(margin, block.label[row_idx])
        yield "loss", np.array([losses @ sample_weights[row_idx], sample_weights.sum()])


def _save_checkpoint(
    path: Folder, parameters: Parameters, history: LossHistory
) -> None:
    flat_params = np.concatenate([state.ravel() for state in parameters.values()])
    chunks = (
        chunk.tobytes()
        for chunk in np.array_split(
            flat_params, len(flat_params) // PARAMETER_CHUNK_SIZE + 1
        )
    )
    tables = {
        "parameters": create_small_dataframe(
            path.spark, enumerate(chunks), "piece_no int, piece binary"
        ),
        "losses": history.to_frame(path.spark),
    }
    path.publish(lambda output_dir: output_dir.fill(tables))


def _restore_checkpoint(
    checkpoint_dir: Folder, initial_params: Parameters
) -> tuple[Parameters, LossHistory]:
    latest = checkpoint_dir.latest()
    if latest is None:
        return initial_params, LossHistory()
    chunks = (
        (latest / "parameters")
        .read()
        .toArrow()
        .sort_by("piece_no")["piece"]
        .to_pylist()
    )
    end_offsets = np.cumsum([state.size for state in initial_params.values()])
    flat_states = np.split(
        np.frombuffer(b"".join(chunks), np.float32), end_offsets[:-1]
    )
    parameters = {
        name: state.reshape(initial_params[name].shape)
        for name, state in zip(initial_params, flat_states)
    }
    return parameters, LossHistory.from_frame((latest / "losses").read())


@dataclass(frozen=True)
class EmbeddingNetwork(Network, Learner):
    """A network over learned entity embeddings (Guo and Berkhahn, 2016) and scaled numeric features."""

    name: ClassVar[str] = "embedding_network"

    def fit(self, data: TrainingSet, checkpoint_dir: Folder) -> FitResult:
        sizes = data.dictionary.sizes.items()
        n_codes = {name: max(size.n_codes, 1) for name, size in sizes}
        train_df = data.subset("train")
        n_rows = data.sizes["train"].total
        numeric = data.spec.numeric
        shape, parameters, history = self.train(
            train_df, n_rows, n_codes, numeric, checkpoint_dir
        )
        embedding_table = parameters["embeddings"][0].astype(float)
        embeddings = {
            name: (
                list(map(str, range(n))),
                embedding_table[offset : offset + n, :width],
            )
            for (name, n), offset, width in zip(
                n_codes.items(), shape.first_rows, shape.widths
            )
        }
        layers = [
            (w.astype(float), b.astype(float)) for w, b in shape.layers(parameters)
        ]
        model = NetworkModel(embeddings, numeric, layers, self.activation)
        return FitResult(
            model, {"loss_history": history.to_frame(checkpoint_dir.spark, "epoch_no")}
        )
