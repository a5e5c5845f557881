"""Load saved models, checking their size before they are collected and broadcast."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresift.learners.models import (
    HEADER_SCHEMA,
    Model,
    NetworkModel,
    StackedModel,
    TreeModel,
    check_model_size,
)
from faresift.learners.trees import NodeRow
from faresift.operators.votes import BASE_MODELS
from faresift.schema import (
    NET_EMBEDDINGS_SCHEMA,
    NET_UNITS_SCHEMA,
    TICKET_SPEC,
    TREE_NODES_SCHEMA,
    FeatureSpec,
)
from faresift.sources.folders import Folder
from faresift.sources.tables import read_table

TREE_MODEL_KINDS = ("mean", "logit")

ROW_OVERHEAD_BYTES = 128

# Byte size of a row's variable-length fields, keyed by the column that identifies each model table.
VARIABLE_SIZE_EXPRS = {
    "left_values": "octet_length(array_join(left_values, '')) + 8 * size(left_values)",
    "embedding": "octet_length(category) + 8 * size(embedding)",
    "weights": "8 * size(weights)",
}


def collect_model_table(df: DataFrame) -> pa.Table:
    """Collect nodes, embeddings or units to the driver, raising if too large to broadcast."""
    (size_expr,) = (
        expr for column, expr in VARIABLE_SIZE_EXPRS.items() if column in df.columns
    )
    n_bytes = df.agg(
        F.sum(F.zeroifnull(F.expr(size_expr)) + ROW_OVERHEAD_BYTES)
    ).collect()[0][0]
    check_model_size(n_bytes or 0)
    return df.toArrow()


def read_nodes(table: pa.Table) -> list[NodeRow]:
    return list(map(NodeRow, *(table[name].to_pylist() for name in NodeRow._fields)))


def read_network(
    embeddings_df: DataFrame,
    units_df: DataFrame,
    spec: FeatureSpec,
    activation: str = "relu",
) -> NetworkModel:
    vectors = dict(
        list(collect_model_table(embeddings_df).to_pandas().groupby("feature"))
    )
    layers = (
        collect_model_table(units_df)
        .to_pandas()
        .sort_values("unit_no")
        .groupby("layer_no")
    )
    return NetworkModel(
        {
            name: (
                vectors[name]["category"].tolist(),
                np.vstack(vectors[name]["embedding"]),
            )
            for name in spec.categorical
        },
        spec.numeric,
        [
            (np.column_stack(layer["weights"].tolist()), layer["bias"].to_numpy())
            for _, layer in layers
        ],
        activation,
    )


def load_model(folder: Folder, spec: FeatureSpec = TICKET_SPEC) -> Model:
    """Load a model from the folder that its `tables` were written to."""
    (header,) = (folder / "header").read(HEADER_SCHEMA).collect()
    if header.kind in TREE_MODEL_KINDS:
        nodes = read_nodes(
            collect_model_table((folder / "tree_nodes").read(TREE_NODES_SCHEMA))
        )
        return TreeModel(header.kind, header.base_margin, nodes)
    if header.kind == NetworkModel.kind:
        return read_network(
            (folder / "net_embeddings").read(NET_EMBEDDINGS_SCHEMA),
            (folder / "net_units").read(NET_UNITS_SCHEMA),
            spec,
            header.activation,
        )
    scores = [
        score for _, score in sorted((folder / "pattern_scores").read().collect())
    ]
    return StackedModel(
        {name: load_model(folder / name) for name in BASE_MODELS}, scores
    )


class ModelVersion(NamedTuple):
    model_name: str
    version_no: int
    model: TreeModel | NetworkModel


@dataclass(frozen=True)
class SavedModelStore:
    """Loads models from a folder's `saved_models`, `tree_nodes`, `net_embeddings` and `net_units`."""

    spark: SparkSession
    folder: str
    spec: FeatureSpec = TICKET_SPEC

    def table(self, name: str = "saved_models") -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def newest(
        self, kinds: Sequence[str], model_name: str | None = None, n_versions: int = 1
    ) -> list[ModelVersion]:
        """Load the latest `n_versions` of each model of these kinds, sorted by name and version."""
        models_df = self.table().where(F.col("kind").isin(*kinds))
        if model_name is not None:
            models_df = models_df.where(F.col("model_name") == model_name)
        window = Window.partitionBy("model_name").orderBy(
            F.desc("version_no"), F.desc("model_id")
        )
        ranked_df = models_df.withColumn("age", F.row_number().over(window))
        entries = ranked_df.where(F.col("age") <= n_versions).collect()
        nodes = self._nodes(
            [entry.model_id for entry in entries if entry.kind in TREE_MODEL_KINDS]
        )
        return [
            ModelVersion(
                entry.model_name,
                entry.version_no,
                (
                    TreeModel(entry.kind, entry.base_margin, nodes[entry.model_id])
                    if entry.kind in TREE_MODEL_KINDS
                    else self._network(entry.model_id)
                ),
            )
            for entry in sorted(
                entries, key=lambda entry: (entry.model_name, -entry.age)
            )
        ]

    def _nodes(self, model_ids: Sequence[int]) -> dict[int, list[NodeRow]]:
        nodes_by_model = defaultdict(list)
        if model_ids:
            nodes_df = self.table("tree_nodes").where(
                F.col("model_id").isin(*model_ids)
            )
            table = collect_model_table(nodes_df)
            for model_id, node in zip(table["model_id"].to_pylist(), read_nodes(table)):
                nodes_by_model[model_id].append(node)
        return nodes_by_model

    def _network(self, model_id: int) -> NetworkModel:
        model_filter = F.col("model_id") == model_id
        embeddings_df = self.table("net_embeddings")
        units_df = self.table("net_units")
        return read_network(
            embeddings_df.where(model_filter), units_df.where(model_filter), self.spec
        )
