"""Class rebalancing by oversampling or undersampling, and row sampling for ensembles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresift.functions.chance import random_key
from faresift.operators.dealing import ShardOffset, map_shards
from faresift.operators.ordering import with_running_aggregates
from faresift.operators.splitting import ClassSizes, RandomOrder, to_fraction
from faresift.runtime import create_small_dataframe

FRAUD_RATIO = 0.4
COPIES_PER_CHUNK = 1 << 16


def oversampled_sizes(
    sizes: ClassSizes, fraud_ratio: float = FRAUD_RATIO
) -> ClassSizes:
    """Return the class sizes after oversampling frauds to `fraud_ratio` of the non-frauds.

    The sizes are unchanged if there are no frauds or the ratio is already met.
    """
    target_fraud = math.floor(to_fraction(fraud_ratio) * sizes.legit)
    return ClassSizes(sizes.legit, max(sizes.fraud, target_fraud) if sizes.fraud else 0)


def undersampled_sizes(
    sizes: ClassSizes, fraud_ratio: float = FRAUD_RATIO
) -> ClassSizes:
    """Return the class sizes after undersampling non-frauds until frauds are `fraud_ratio` of them.

    The sizes are unchanged if the ratio is already met.
    """
    return ClassSizes(
        min(sizes.legit, math.floor(sizes.fraud / to_fraction(fraud_ratio))),
        sizes.fraud,
    )


def balance_report(spark: SparkSession, stages: Mapping[str, ClassSizes]) -> DataFrame:
    """Return the row count and proportion of both classes at each named stage."""
    rows = [
        (stage, label, count, count / sizes.total if count else 0.0)
        for stage, sizes in stages.items()
        for label, count in enumerate(sizes)
    ]
    return create_small_dataframe(
        spark, rows, "stage string, fraud int, n_rows bigint, class_share double"
    )


def oversample_sets(
    df: DataFrame,
    training_sets: Mapping[str, tuple[Column, ClassSizes, ClassSizes]],
    seed: int = 0,
) -> DataFrame:
    """Add one column of copy counts per training set, with 0 for rows outside that set.

    `training_sets` maps each column name to (membership condition, class sizes, target sizes). A
    member's count is 1 plus the number of times it is sampled with replacement to bring its class
    up to the target. Rows are not physically duplicated, and only oversampled classes are shuffled.
    """
    for _, sizes, targets in training_sets.values():
        if any(
            target < size or (target and not size)
            for size, target in zip(sizes, targets)
        ):
            raise ValueError(f"duplicating rows cannot turn {sizes} into {targets}")
    membership_df = df.withColumns(
        {
            name: is_member.cast("int")
            for name, (is_member, _, _) in training_sets.items()
        }
    )

    def oversample_class(label: int) -> DataFrame:
        class_df = membership_df.filter(F.col("fraud") == label)
        sample_sizes = {
            name: target[label] - size[label]
            for name, (_, size, target) in training_sets.items()
        }
        if not any(sample_sizes.values()):
            return class_df

        def oversample_shard(shard: pa.Table, offsets: list[ShardOffset]) -> pa.Table:
            for set_index, ((name, size), offset) in enumerate(
                zip(sample_sizes.items(), offsets)
            ):
                membership = shard[name].to_numpy()
                copies = pa.array(
                    membership
                    + offset.draw(membership, size, (seed, label, set_index)),
                    pa.int32(),
                )
                shard = shard.set_column(
                    shard.schema.get_field_index(name), name, copies
                )
            return shard

        n_rows = max(sizes[label] for _, sizes, _ in training_sets.values())
        return map_shards(
            class_df,
            n_rows,
            list(training_sets),
            oversample_shard,
            class_df.schema.toNullable(),
        )

    return oversample_class(0).unionByName(oversample_class(1))


def oversample(
    df: DataFrame, sizes: ClassSizes, targets: ClassSizes, seed: int = 0
) -> DataFrame:
    """Add a `copies` column to labelled rows that sums to exactly `targets` per class."""
    return oversample_sets(df, {"copies": (F.lit(True), sizes, targets)}, seed)


def repeat_rows(df: DataFrame) -> DataFrame:
    """Explode each row into `copies` rows, numbered from 1 in `copy_no`."""
    chunk_start = F.explode(F.sequence(F.lit(1), "copies", F.lit(COPIES_PER_CHUNK)))
    chunk_end = F.least("copies", F.col("_first") + (COPIES_PER_CHUNK - 1))
    return (
        df.filter("copies > 0")
        .withColumn("_first", chunk_start)
        .withColumn("copy_no", F.explode(F.sequence("_first", chunk_end)))
        .drop("_first", "copies")
    )


def undersample(
    df: DataFrame, fraud_ratio: float = FRAUD_RATIO, seed: int = 0
) -> tuple[DataFrame, ClassSizes]:
    """Flag all frauds and a random sample of non-frauds as `kept`.

    Takes labelled rows and returns the flagged rows and the class sizes before undersampling.
    """
    random_order = RandomOrder(df, "undersample", seed)
    target_sizes = undersampled_sizes(random_order.sizes, fraud_ratio)
    segment_index = random_order.stretch_no(
        [target_sizes, random_order.sizes.without(target_sizes)]
    )
    return df.withColumn("kept", segment_index == 0), random_order.sizes


def undersample_by_hardness(scores_df: DataFrame, n_legit: int) -> DataFrame:
    """Flag all frauds and the `n_legit` lowest-scoring non-frauds as `kept`."""
    ranked_df = with_running_aggregates(scores_df, ["fraud"], ["score", "row_id"])
    is_kept = (F.col("fraud") == 1) | (F.col("position") <= n_legit)
    return ranked_df.select(*scores_df.columns, is_kept.alias("kept"))


def sample_rows_per_tree(
    df: DataFrame,
    n_trees: int = 10,
    bootstrap_fraction: float = 0.5,
    subsample_fraction: float = 0.7,
    seed: int = 42,
) -> DataFrame:
    """Return each row's bootstrap count and subsample membership for every tree."""
    n_rows = df.count()
    n_bootstrap = math.floor(to_fraction(bootstrap_fraction) * n_rows)
    n_subsample = math.floor(to_fraction(subsample_fraction) * n_rows)

    def sample_shard(shard: pa.Table, offsets: list[ShardOffset]) -> pa.Table:
        units = shard["unit"].to_numpy()
        list_offsets = pa.array(np.arange(len(shard) + 1) * n_trees, pa.int32())

        def sample_per_tree(size: int, replace: bool, dtype: type) -> pa.ListArray:
            seeds = [(seed, tree, replace) for tree in range(n_trees)]
            counts = np.column_stack(
                [offsets[0].draw(units, size, s, replace) for s in seeds]
            )
            return pa.ListArray.from_arrays(list_offsets, counts.ravel().astype(dtype))

        return (
            shard.drop_columns("unit")
            .append_column(
                "bootstrap_counts", sample_per_tree(n_bootstrap, True, np.int32)
            )
            .append_column("in_subsample", sample_per_tree(n_subsample, False, bool))
        )

    schema = "row_id bigint, fraud int, bootstrap_counts array<int>, in_subsample array<boolean>"
    units_df = df.selectExpr("row_id", "fraud", "1 AS unit")
    return map_shards(units_df, n_rows, ["unit"], sample_shard, schema)


def one_side_sample(
    scores_df: DataFrame,
    by: Sequence[str],
    settings: Sequence[tuple[int, int]],
    seed: int = 42,
) -> DataFrame:
    """Apply gradient-based one-side sampling (Ke et al., 2017) per group and (top %, other %) pair.

    The rows with the largest absolute gradients keep weight 1. An exact-size random sample of the
    remaining rows is upweighted to represent all of them, and unsampled rows get weight 0.
    """
    gradients_df = scores_df.selectExpr(*by, "row_id", "score - fraud AS gradient")
    ranked_df = with_running_aggregates(
        gradients_df.withColumn("ease", -F.abs("gradient")), by, ["ease", "row_id"]
    )
    setting_structs = [
        F.expr(f"struct({top} AS top_pct, {other} AS other_pct)")
        for top, other in settings
    ]
    flagged_df = ranked_df.select("*", F.inline(F.array(*setting_structs))).select(
        "top_pct",
        "other_pct",
        *gradients_df.columns,
        F.expr("position <= group_size * top_pct div 100 AS is_top"),
        F.expr("group_size * other_pct div 100 AS n_drawn"),
        random_key("one side", seed, "top_pct", *by, "row_id").alias("lot"),
    )
    randomly_ranked_df = with_running_aggregates(
        flagged_df, ["top_pct", "other_pct", *by, "is_top"], ["lot"]
    )
    weight = (
        F.when(F.col("is_top"), 1.0)
        .when(F.expr("position <= n_drawn"), F.expr("(100 - top_pct) / other_pct"))
        .otherwise(0.0)
    )
    return randomly_ranked_df.select(
        "top_pct", *gradients_df.columns, "is_top", weight.alias("weight")
    )
