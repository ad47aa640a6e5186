"""Running aggregates per key, where a skewed key may have too many rows for one task.

A plain window sorts all rows of a key in a single task. This module splits each key's rows into
ordered slices. One window aggregates within each slice, a second window over per-slice summaries
covers the other slices, and the two results are combined.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from homefeed.functions.numbers import floor_div
from homefeed.operators.joins import broadcast_if_small
from homefeed.storage import materialize


class RunningAggregate(NamedTuple):
    """An aggregate over the rows strictly preceding or strictly following the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def max_before(value: Column) -> RunningAggregate:
    """Define a running maximum over the preceding rows.

    For a struct that starts with the ordering columns, this yields the previous row.
    """
    return RunningAggregate(value, F.max, F.greatest)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least, looks_ahead=True)


def sum_before(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        F.sum,
        lambda local, carryover: F.zeroifnull(local) + F.zeroifnull(carryover),
    )


def count_before() -> RunningAggregate:
    return sum_before(F.lit(1))


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    position: Column,
    slice_width: int,
    values: dict[str, RunningAggregate],
    tie_break: str | None = None,
) -> DataFrame:
    """Add the running aggregates in `values` per `keys`, ordered by the integer `position`.

    Keys and positions must not be null. Rows at the same position are excluded from each other's
    window frame, unless `tie_break` names a column that orders them. For any key, a task sorts at
    most `slice_width` positions, or one summary row per slice.
    """
    sliced = rows.withColumn("_position", position).withColumn(
        "_slice", floor_div(F.col("_position"), slice_width)
    )
    order_cols = ["_position", tie_break] if tie_break else ["_position"]
    carryover = _compute_slice_carryover(sliced, keys, values)
    return _apply_slice_windows(sliced, keys, order_cols, values, carryover).select(
        *rows.columns, *values
    )


def with_running_aggregates_by_rank(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, RunningAggregate],
) -> DataFrame:
    """Add the running aggregates in `values` per `keys`, ordered by `order_cols`.

    Range partitioning keeps slices about equal in size regardless of skew, at the cost of
    materializing a scratch table to keep slice assignments stable. Keys must not be null.
    `order_cols` must be one integer column, or several columns of any type with no ties.
    """
    partitioned = rows.repartitionByRange(*keys, *order_cols).withColumn(
        "_slice", F.spark_partition_id()
    )
    sliced = materialize(partitioned, "slices")
    carryover = broadcast_if_small(
        materialize(_compute_slice_carryover(sliced, keys, values), "carried")
    )
    return _apply_slice_windows(sliced, keys, order_cols, values, carryover).select(
        *rows.columns, *values
    )


def _compute_slice_carryover(
    sliced: DataFrame, keys: Sequence[str], values: dict[str, RunningAggregate]
) -> DataFrame:
    """For each slice, aggregate the preceding (or following) slices of the same key."""
    carryover_specs = {f"_far_{name}": spec for name, spec in values.items()}
    summaries = sliced.groupBy(*keys, "_slice").agg(
        *(
            spec.aggregate(spec.value).alias(name)
            for name, spec in carryover_specs.items()
        )
    )
    return summaries.withColumns(
        {
            name: spec.aggregate(F.col(name)).over(
                _one_sided_window(spec, keys, ["_slice"])
            )
            for name, spec in carryover_specs.items()
        }
    ).dropna(how="all", subset=list(carryover_specs))


def _apply_slice_windows(
    sliced: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    values: dict[str, RunningAggregate],
    carryover: DataFrame,
) -> DataFrame:
    combined = {
        name: spec.combine(
            spec.aggregate(spec.value).over(
                _one_sided_window(spec, [*keys, "_slice"], order_cols)
            ),
            F.col(f"_far_{name}"),
        )
        for name, spec in values.items()
    }
    return sliced.join(carryover, [*keys, "_slice"], "left").withColumns(combined)


def _one_sided_window(
    spec: RunningAggregate, keys: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    # An unbounded preceding frame takes linear time, but an unbounded following frame is
    # quadratic. To look ahead, reverse the sort order instead of the frame.
    direction = F.desc if spec.looks_ahead else F.asc
    window = Window.partitionBy(*keys).orderBy(
        *(direction(column) for column in order_cols)
    )
    frame = window.rangeBetween if len(order_cols) == 1 else window.rowsBetween
    return frame(Window.unboundedPreceding, -1)
