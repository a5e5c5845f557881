"""Fitted models: batch scoring and serialization to tables."""

from __future__ import annotations

import pickle
from collections import defaultdict, deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from faresift.functions.labels import DECISION_THRESHOLD, predict_label
from faresift.learners.bins import Bins, FeatureBins, CategoryListBins, NumericBins
from faresift.learners.trees import NodeRow, Tree
from faresift.operators.dealing import rebatch
from faresift.operators.votes import VOTE_COLUMNS, lookup_pattern_score
from faresift.runtime import ship_package, create_small_dataframe
from faresift.schema import (
    NET_EMBEDDINGS_SCHEMA,
    NET_UNITS_SCHEMA,
    TREE_NODES_SCHEMA,
    require_columns,
)

SCORING_BATCH_SIZE = 1 << 15
MAX_MODEL_BYTES = 1 << 30
HEADER_SCHEMA = "kind string, base_margin double, activation string"

Layers = Sequence[tuple[np.ndarray, np.ndarray]]

# (function, derivative) pairs. Each derivative takes the activation's output, not its input.
ACTIVATIONS: dict[str, tuple[Callable, Callable]] = {
    "relu": (lambda x: np.maximum(x, 0), lambda y: y > 0),
    "tanh": (np.tanh, lambda y: 1 - y * y),
    "sigmoid": (lambda x: sigmoid(x), lambda y: y * (1 - y)),
}


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


def margin_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Compute the per-row log loss from log-odds."""
    return np.logaddexp(0, np.where(label, -margin, margin))


def check_model_size(n_bytes: int) -> None:
    if n_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {n_bytes} bytes is too large to send to every executor"
        )


def map_with_models(
    df: DataFrame,
    models: Sequence[RowModel],
    keep_cols: Sequence[str],
    batch_fn: Callable[[Sequence[RowModel], pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Apply models to Arrow batches of `df`. Only `keep_cols` and the model features leave the JVM.

    The models are checked against the size limit before being broadcast.
    """
    features = [name for model in models for name in model.features]
    require_columns(df, features)
    check_model_size(len(pickle.dumps(list(models))))
    ship_package(df.sparkSession)
    broadcast_models = df.sparkSession.sparkContext.broadcast(list(models))

    def apply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch(batches, SCORING_BATCH_SIZE):
            yield from batch_fn(broadcast_models.value, table).to_batches()

    return df.select(*dict.fromkeys([*keep_cols, *features])).mapInArrow(
        apply_partition, schema
    )


def score_rows(
    df: DataFrame, models: Mapping[str, RowModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` plus one score column per model, in a single pass without a shuffle."""
    score_cols = list(models)
    passthrough_cols = list(keep_cols)
    schema = StructType(df.select(*passthrough_cols).schema.toNullable().fields)
    for name in score_cols:
        schema.add(name, "double")

    def score_batch(scorers: Sequence[RowModel], table: pa.Table) -> pa.Table:
        scores = [pa.array(model.score(table), pa.float64()) for model in scorers]
        return pa.table(
            [*table.select(passthrough_cols).columns, *scores],
            names=[*passthrough_cols, *score_cols],
        )

    return map_with_models(
        df, list(models.values()), passthrough_cols, score_batch, schema
    )


class RowModel:
    """Base class for models that score each row from its `features`."""

    features: Sequence[str]

    def score(self, table: pa.Table) -> np.ndarray:
        raise NotImplementedError

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` plus the `score` and `prediction` columns."""
        return score_rows(df, {"score": self}, keep_cols).withColumn(
            "prediction", predict_label()
        )


class TreeModel(RowModel):
    """A tree ensemble whose leaf values are averaged (kind `mean`) or summed as log-odds (`logit`)."""

    def __init__(self, kind: str, base_margin: float, nodes: Iterable[NodeRow]) -> None:
        self.kind, self.base_margin = kind, base_margin
        by_tree = defaultdict(list)
        by_feature = defaultdict(list)
        for node in nodes:
            by_tree[node.tree_no].append(node)
            if node.feature is not None:
                by_feature[node.feature].append(node)
        self.features = sorted(by_feature)
        self.bins = Bins(
            tuple(
                _build_bins_from_splits(name, by_feature[name])
                for name in self.features
            )
        )
        self.trees = [
            Tree.from_rows(by_tree[tree_no], self.bins) for tree_no in sorted(by_tree)
        ]

    @classmethod
    def of(
        cls, kind: str, base_margin: float, trees: Iterable[Tree], bins: Bins
    ) -> TreeModel:
        return cls(kind, base_margin, trees_to_node_rows(trees, bins))

    def staged_margins(self, table: pa.Table) -> Iterator[np.ndarray]:
        """Yield the running sum of leaf values after each tree, plus the base margin for `logit` models."""
        binned = self.bins.assign(table)
        total = np.zeros(len(table))
        for tree in self.trees:
            total += tree.predict(binned)
            yield total + self.base_margin if self.kind == "logit" else total

    def margin(self, table: pa.Table) -> np.ndarray:
        return deque(self.staged_margins(table), maxlen=1)[0]

    def score(self, table: pa.Table) -> np.ndarray:
        margin = self.margin(table)
        return sigmoid(margin) if self.kind == "logit" else margin / len(self.trees)

    def decide(self, table: pa.Table) -> np.ndarray:
        if self.kind == "logit":
            return self.margin(table) > 0
        return self.score(table) > DECISION_THRESHOLD

    def nodes(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark, trees_to_node_rows(self.trees, self.bins), TREE_NODES_SCHEMA
        )

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        header_df = create_small_dataframe(
            spark, [(self.kind, self.base_margin, None)], HEADER_SCHEMA
        )
        return {"header": header_df, "tree_nodes": self.nodes(spark)}


def trees_to_node_rows(
    trees: Iterable[Tree], bins: Bins, first_tree_no: int = 0
) -> Iterator[NodeRow]:
    for tree_no, tree in enumerate(trees, first_tree_no):
        yield from tree.to_rows(tree_no, bins)


def _build_bins_from_splits(name: str, nodes: Sequence[NodeRow]) -> FeatureBins:
    """Build just enough bins for a feature's splits, so each value is looked up once per batch."""
    categories = {value for node in nodes for value in node.left_values or ()} - {None}
    thresholds = {node.threshold for node in nodes} - {None}
    if categories or not thresholds:
        return CategoryListBins(name, tuple(sorted(categories)))
    edges = np.array(sorted(thresholds))
    return NumericBins(name, edges, edges)


@dataclass(frozen=True)
class NetworkModel(RowModel):
    """A feed-forward network over categorical embeddings and scaled numeric features.

    `embeddings` maps each categorical column to its categories and their vectors. Null or unseen
    categories and null numeric values map to zeros. `layers` holds (weights, biases) pairs.
    """

    kind: ClassVar[str] = "network"

    embeddings: dict[str, tuple[list[str], np.ndarray]]
    numeric: tuple[str, ...]
    layers: list[tuple[np.ndarray, np.ndarray]]
    activation: str = "relu"

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.embeddings, *self.numeric)

    def score(self, table: pa.Table) -> np.ndarray:
        inputs = [self._embed(name, table[name]) for name in self.embeddings]
        inputs += [
            np.nan_to_num(table[name].to_numpy())[:, None] for name in self.numeric
        ]
        return sigmoid(forward_margin(np.hstack(inputs), self.layers, self.activation))

    @cached_property
    def _categories(self) -> dict[str, pa.Array]:
        return {
            name: pa.array(categories, pa.string())
            for name, (categories, _) in self.embeddings.items()
        }

    def _embed(self, name: str, column: pa.ChunkedArray) -> np.ndarray:
        """Look up each row's vector without copying the embedding table, which may far exceed the batch."""
        _, vectors = self.embeddings[name]
        index = pc.index_in(column, self._categories[name].cast(column.type))
        if index.null_count == len(index):
            return np.zeros((len(index), vectors.shape[1]))
        embedded = vectors[index.fill_null(0).to_numpy()].astype(float, copy=False)
        embedded[index.is_null().to_numpy()] = 0
        return embedded

    def embedding_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, category, vector)
            for name, (categories, vectors) in self.embeddings.items()
            for category, vector in zip(categories, vectors)
        ]
        return create_small_dataframe(spark, rows, NET_EMBEDDINGS_SCHEMA)

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        header = (self.kind, 0.0, self.activation)
        units = [
            (layer_no, unit_no, bias, weights[:, unit_no])
            for layer_no, (weights, biases) in enumerate(self.layers, 1)
            for unit_no, bias in enumerate(biases)
        ]
        return {
            "header": create_small_dataframe(spark, [header], HEADER_SCHEMA),
            "net_embeddings": self.embedding_table(spark),
            "net_units": create_small_dataframe(spark, units, NET_UNITS_SCHEMA),
        }


def forward_hidden(inputs: np.ndarray, layers: Layers, activation: str) -> np.ndarray:
    """Run the forward pass through the hidden layers and return the output layer's input."""
    activation_fn, _ = ACTIVATIONS[activation]
    for weights, biases in layers[:-1]:
        inputs = activation_fn(inputs @ weights + biases)
    return inputs


def forward_margin(inputs: np.ndarray, layers: Layers, activation: str) -> np.ndarray:
    """Run the full forward pass and return the log-odds for each row of `inputs`."""
    weights, biases = layers[-1]
    return (forward_hidden(inputs, layers, activation) @ weights + biases)[:, 0]


@dataclass(frozen=True)
class StackedModel:
    """A stacked ensemble: base models plus the meta-learner's score for each vote pattern."""

    kind: ClassVar[str] = "stack"

    voters: dict[str, TreeModel]
    pattern_scores: list[float]

    def transform(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return `keep_cols` plus the vote, `score` and `prediction` columns."""
        scored_df = predict_base_models(df, self.voters, keep_cols)
        scored_df = scored_df.withColumn(
            "score", lookup_pattern_score(self.pattern_scores)
        )
        return scored_df.withColumn("prediction", predict_label())

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        pattern_rows = enumerate(self.pattern_scores)
        return {
            "header": create_small_dataframe(
                spark, [(self.kind, 0.0, None)], HEADER_SCHEMA
            ),
            "pattern_scores": create_small_dataframe(
                spark, pattern_rows, "pattern_no int, score double"
            ),
            **{
                f"{model_name}/{table_name}": df
                for model_name, model in self.voters.items()
                for table_name, df in model.tables(spark).items()
            },
        }


def predict_base_models(
    df: DataFrame, base_models: Mapping[str, TreeModel], keep_cols: Sequence[str]
) -> DataFrame:
    """Return `keep_cols` plus each base model's vote, computed in a single pass to avoid a join."""
    scorers = {f"vote_{name}": model for name, model in base_models.items()}
    return score_rows(df, scorers, keep_cols).withColumns(
        {vote: predict_label(vote) for vote in VOTE_COLUMNS}
    )


Model = TreeModel | NetworkModel | StackedModel
