import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from faresift.operators import joins
from faresift.operators.ordering import with_running_aggregates
from faresift.runtime import create_small_dataframe
from tests.compare import assert_same_rows
from tests.tables import sample_choices


def make_skewed_rows(n_rows=600):
    rng = np.random.default_rng(3)
    groups = sample_choices(rng, ["hot"] * 6 + [None] * 3 + list("abcdefg"), n_rows)
    low_values = sample_choices(rng, [None, *range(50)], n_rows)
    return list(
        zip(groups, rng.permutation(n_rows), rng.integers(9, size=n_rows), low_values)
    )


SCHEMA = "g string, t bigint, amount bigint, low bigint"


def test_running_aggregates_match_window_functions_across_partitions(
    spark, as_if_large
):
    df = create_small_dataframe(spark, make_skewed_rows(), SCHEMA).repartition(4)
    result = with_running_aggregates(
        df, ["g"], ["t"], sums=["amount"], minima=["low"], following=["low"]
    )
    running_window = "OVER (PARTITION BY g ORDER BY t)"
    group_window = "OVER (PARTITION BY g)"
    expected = df.selectExpr(
        "*",
        f"count(*) {running_window}",
        f"count(*) {group_window}",
        f"sum(amount) {running_window}",
        f"sum(amount) {group_window}",
        f"min(low) {running_window}",
        f"lead(low) {running_window}",
    )
    assert_same_rows(result.collect(), expected.collect())


def test_running_aggregates_distribute_single_group_across_partitions(
    spark, as_if_large
):
    ranked_df = with_running_aggregates(spark.range(8000), [], ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    result = ranked_df.toPandas()
    assert (result.position == result.id + 1).all()
    assert result.task.value_counts().max() < len(result) / 2


def test_running_aggregates_handle_empty_input(spark):
    assert (
        with_running_aggregates(
            create_small_dataframe(spark, [], SCHEMA), ["g"], ["t"], sums=["amount"]
        ).count()
        == 0
    )


@pytest.mark.parametrize("limit", [0, 10])
def test_broadcast_and_salted_lookup_joins_match_left_join(
    spark, as_if_large, monkeypatch, limit
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", limit)
    df = create_small_dataframe(spark, make_skewed_rows(), SCHEMA).repartition(4)
    lookup_df = create_small_dataframe(
        spark, [("hot", 1), ("a", 2), ("unused", 3)], "g string, found int"
    )
    joined_df = joins.lookup_join(df, lookup_df, ["g"], "t")
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "g", "left").collect())
    partitions = pd.DataFrame(joined_df.select("g", F.spark_partition_id()).collect())
    assert partitions[partitions[0] == "hot"][1].nunique() >= 4
