"""Publish a trained tree model as the next version in the saved-model store.

A trained model expects encoded and scaled features, while a saved model expects raw tickets.
Publishing converts the split conditions back to raw values, so the streaming scorer and all
saved-model jobs can use the model.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.learners.base import Learner
from faresift.learners.boosting import NewtonBoosting
from faresift.learners.models import TreeModel, map_with_models, trees_to_node_rows
from faresift.learners.trees import NodeRow, ancestors, descend
from faresift.plans.ingestion import merge_feed
from faresift.plans.preparation import Encoders, prepare
from faresift.plans.training import train
from faresift.runtime import create_small_dataframe
from faresift.schema import (
    SAVED_MODELS_SCHEMA,
    TICKET_SPEC,
    TREE_NODES_SCHEMA,
    FeatureSpec,
)
from faresift.sources.folders import Folder
from faresift.sources.models import SavedModelStore
from faresift.sources.tables import (
    fingerprint_files,
    read_tickets,
    stable_id,
    table_path,
)


@dataclass(frozen=True)
class PublishedModel:
    """A saved-model store and the ID of the newly published version."""

    models: SavedModelStore
    model_id: int

    def nodes(self) -> DataFrame:
        """Return the tree nodes of the new version, with its `version_no` and `base_margin`."""
        model_filter = F.col("model_id") == self.model_id
        model_df = self.models.table().filter(model_filter)
        nodes_df = (
            self.models.table("tree_nodes")
            .filter(model_filter)
            .join(model_df, "model_id")
        )
        return nodes_df.select(
            "tree_no", "node_no", "version_no", "base_margin", *NodeRow._fields[2:]
        )


def retrain_and_publish(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    learner: Learner = NewtonBoosting(),
    models_path: str | None = None,
    spec: FeatureSpec = TICKET_SPEC,
) -> PublishedModel:
    """Upsert the feed into the tickets, train on the result and publish the model.

    The saved models in `models_path`, by default the input folder, are copied with the new version
    to a folder under `output_path/published`. The same inputs map to the same folder, so the job
    is idempotent.
    """
    output_dir = Folder(spark, output_path)
    source_store = SavedModelStore(spark, models_path or input_path, spec)
    feed_fingerprint = fingerprint_files(
        Folder(spark, table_path(input_path, "ticket_feed"))
    )
    tickets_fingerprint = read_tickets(spark, input_path, spec).fingerprint()
    updated_dir = (
        output_dir / "updated" / stable_id(tickets_fingerprint, feed_fingerprint)
    )
    (updated_dir / "tickets.parquet").keep(
        lambda: merge_feed(spark, input_path, updated_dir.path, spec).drop("revision")
    )
    run = train(spark, updated_dir.path, output_path, learner, spec=spec)
    if not isinstance(model := run.model(), TreeModel):
        raise ValueError("only tree models can be published")

    registry_fingerprint = fingerprint_files(
        Folder(spark, table_path(source_store.folder, "saved_models"))
    )
    publish_dir = output_dir / "published" / stable_id(run.run_id, registry_fingerprint)
    learner_versions = F.when(F.col("model_name") == learner.name, F.col("version_no"))
    last_id, last_version = (
        source_store.table().agg(F.max("model_id"), F.max(learner_versions)).first()
    )
    model_id = (last_id or 0) + 1
    model_row = (
        model_id,
        learner.name,
        (last_version or 0) + 1,
        model.kind,
        model.base_margin,
    )

    def write_tables(target_dir: Folder) -> None:
        training_set = prepare(
            spark, updated_dir.path, output_path, learner.preparation, spec
        ).data
        nodes_df = decode_tree_nodes(
            model, run.encoders(), training_set.subset("train")
        )
        new_rows_by_table = {
            "saved_models": create_small_dataframe(
                spark, [(*model_row, datetime.now(UTC))], SAVED_MODELS_SCHEMA
            ),
            "tree_nodes": nodes_df.withColumn(
                "model_id", F.lit(model_id).cast("bigint")
            ),
        }
        tables = {
            name: source_store.table(name).unionByName(df)
            for name, df in new_rows_by_table.items()
        }
        for name in ("net_embeddings", "net_units"):
            if Folder(spark, table_path(source_store.folder, name)).exists():
                tables[name] = source_store.table(name)
        target_dir.fill({f"{name}.parquet": df for name, df in tables.items()})

    publish_dir.publish(write_tables)
    return PublishedModel(SavedModelStore(spark, publish_dir.path, spec), model_id)


def decode_tree_nodes(
    model: TreeModel, encoders: Encoders, train_df: DataFrame
) -> DataFrame:
    """Convert the model's nodes to raw feature values and add resampled class counts per node.

    Values known to the encoders follow the same branch as in the trained model. Unseen values
    follow the right branch.
    """
    spark = train_df.sparkSession
    node_keys = ["tree_no", "node_no"]
    node_rows = map(
        partial(_decode_node, encoders), trees_to_node_rows(model.trees, model.bins)
    )
    nodes_df = create_small_dataframe(spark, node_rows, TREE_NODES_SCHEMA)
    categories_df = (
        nodes_df.select(
            *node_keys,
            "feature",
            F.explode(nodes_df.left_values.cast("array<int>")).alias("code"),
        )
        .join(encoders.dictionary.entries, ["feature", "code"])
        .groupBy(*node_keys)
        .agg(F.sort_array(F.collect_list("category")).alias("left_values"))
    )
    counts_schema = "tree_no bigint, node_no bigint, n_legit bigint, n_fraud bigint"
    counts_df = (
        map_with_models(
            train_df, [model], ["fraud", "copies"], _count_rows_per_node, counts_schema
        )
        .groupBy(*node_keys)
        .agg(*(F.sum(name).alias(name) for name in ("n_legit", "n_fraud")))
    )
    return (
        nodes_df.drop("left_values", "n_legit", "n_fraud")
        .join(categories_df, node_keys, "left")
        .join(counts_df, node_keys, "left")
        .fillna(0, ["n_legit", "n_fraud"])
        .select(*NodeRow._fields)
    )


def _decode_node(encoders: Encoders, node: NodeRow) -> NodeRow:
    """Unscale a numeric threshold, or list the category codes of the left branch.

    Null is encoded like any other category.
    """
    if dictionary_size := encoders.dictionary.sizes.get(node.feature):
        left_codes = node.left_values
        if left_codes is None:
            left_codes = list(
                map(str, range(min(int(node.threshold), dictionary_size.n_values) + 1))
            )
        null_goes_left = str(dictionary_size.n_values) in left_codes
        return node._replace(
            threshold=None, left_values=left_codes, missing_left=null_goes_left
        )
    if (
        node.feature in encoders.scaler.statistics
        and node.threshold < sys.float_info.max
    ):
        raw_threshold = encoders.scaler.unscaled_limit(
            node.feature, node.threshold, encoders.scaling
        )
        return node._replace(threshold=raw_threshold)
    return node


def _count_rows_per_node(models: Sequence[TreeModel], rows: pa.Table) -> pa.Table:
    (model,), records = models, []
    binned_columns = model.bins.assign(rows)
    labels = rows["fraud"].to_numpy()
    weights_by_class = (
        np.array([1 - labels, labels], np.int64) * rows["copies"].to_numpy()
    )
    for tree_no, tree in enumerate(model.trees):
        node_counts = {node: np.zeros(2, np.int64) for node in tree.nodes()}
        for leaf, row_indices in descend(
            tree.splits, binned_columns, np.arange(len(rows))
        ):
            leaf_counts = weights_by_class.take(row_indices, axis=1).sum(axis=1)
            for node in (leaf, *ancestors(leaf)):
                node_counts[node] += leaf_counts
        records += [
            (tree_no, node_no, *counts)
            for node_no, counts in enumerate(node_counts.values())
        ]
    return pa.table(
        list(np.transpose(records)), names=["tree_no", "node_no", "n_legit", "n_fraud"]
    )
