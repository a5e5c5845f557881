"""Ranks and running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresift.runtime import materialise

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
CROSS_SLICE_WINDOW = "PARTITION BY _group ORDER BY _slice"


def with_running_aggregates(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    *,
    sums: Sequence[str] = (),
    minima: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Add window columns per group `by` without shuffling a whole group into a single task.

    Rows are sorted ascending by `order_by`, which must be unique within a group. Adds the columns:

    - `position`, the 1-based row number, and `group_size`;
    - `running_x`, the inclusive cumulative sum, and `total_x` for each x in `sums`;
    - `lowest_x`, the inclusive cumulative minimum, for each x in `minima`;
    - `next_x`, the value in the following row, for each x in `following`.

    Range partitioning splits the sorted rows into even partitions (slices), regardless of group
    size. Windows run within each slice, and the carry-over from other slices is joined back. Only
    a slice's first and last group can span slices, so the carry-over has at most two rows per slice.
    """
    # Range boundaries are sampled, so both uses below must read the same materialised partitions.
    partitioned_df = materialise(
        df.repartitionByRange(*by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    window_cols = list(_build_window_columns(by, order_by, sums, minima, following))
    local_exprs = [f"{column.inside} AS {column.name}" for column in window_cols]
    n_partitions = partitioned_df.rdd.getNumPartitions()
    if n_partitions <= 1:
        return partitioned_df.selectExpr("*", *local_exprs).drop("_slice")

    # Wrapping the join key in a struct makes the join null-safe.
    group_key = f"struct({', '.join([*by, '0'])}) AS _group"
    carry_fields = ", ".join(
        f"{column.across} AS {column.name}" for column in window_cols
    )
    carry_df = (
        partitioned_df.groupBy(*by, "_slice")
        .agg(*(F.expr(f"{column.summary} AS {column.name}") for column in window_cols))
        .selectExpr("*", group_key)
        .selectExpr("*", f"struct({carry_fields}) AS _carry")
        .filter("_carry.group_size > group_size")
        .select("_group", "_slice", "_carry")
    )
    combined_exprs = [f"{column.combined} AS {column.name}" for column in window_cols]
    return (
        partitioned_df.repartitionById(n_partitions, "_slice")
        .selectExpr("*", group_key, *local_exprs)
        .join(F.broadcast(carry_df), ["_group", "_slice"], "left")
        .selectExpr(*(f"`{name}`" for name in df.columns), *combined_exprs)
    )


class _WindowColumn(NamedTuple):
    """The SQL expressions for one output column.

    `inside` is the window within a slice, `summary` is the per-slice aggregate, `across` is the
    window over a group's per-slice aggregates, and `combined` merges the two window results.
    """

    name: str
    inside: str
    summary: str
    across: str
    combined: str


def _build_window_columns(
    by: Sequence[str],
    order_by: Sequence[str],
    sums: Sequence[str],
    minima: Sequence[str],
    following: Sequence[str],
) -> Iterator[_WindowColumn]:
    order_clause = ", ".join(order_by)
    window = f"PARTITION BY {', '.join([*by, '_slice'])} ORDER BY {order_clause}"
    sum_specs = [
        ("1", "position", "group_size"),
        *((x, f"running_{x}", f"total_{x}") for x in sums),
    ]
    for value_expr, running_col, total_col in sum_specs:
        yield _WindowColumn(
            running_col,
            inside=f"sum({value_expr}) OVER ({window} {CUMULATIVE_FRAME})",
            summary=f"sum({value_expr})",
            across=f"sum({running_col}) OVER ({CROSS_SLICE_WINDOW} {PRECEDING_FRAME})",
            combined=f"{running_col} + coalesce(_carry.{running_col}, 0)",
        )
        yield _WindowColumn(
            total_col,
            inside=f"sum({value_expr}) OVER ({window} {UNBOUNDED_FRAME})",
            summary=f"sum({value_expr})",
            across=f"sum({total_col}) OVER ({CROSS_SLICE_WINDOW} {UNBOUNDED_FRAME})",
            combined=f"coalesce(_carry.{total_col}, {total_col})",
        )
    for name in minima:
        yield _WindowColumn(
            f"lowest_{name}",
            inside=f"min({name}) OVER ({window} {CUMULATIVE_FRAME})",
            summary=f"min({name})",
            across=f"min(lowest_{name}) OVER ({CROSS_SLICE_WINDOW} {PRECEDING_FRAME})",
            combined=f"least(lowest_{name}, _carry.lowest_{name})",
        )
    for name in following:
        yield _WindowColumn(
            f"next_{name}",
            inside=f"lead({name}) OVER ({window})",
            summary=f"min_by({name}, struct({order_clause}))",
            across=f"lead(next_{name}) OVER ({CROSS_SLICE_WINDOW})",
            combined=f"if(position = group_size, _carry.next_{name}, next_{name})",
        )
