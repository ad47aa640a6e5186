"""Shard rows into contiguous ranges of a Hilbert curve over multiple columns.

Sorting by one column only enables data skipping on that column. Hilbert clustering preserves
locality across all clustering columns, so each file has a narrow min/max range for each of them.
Everything here runs in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.llm.hilbert import hilbert_index
from homefeed.operators.joins import join_lookup
from homefeed.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates_by_rank,
)
from homefeed.storage import ScratchTable, materialize


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    weight: str | None = None,
    ties: Sequence[str] = (),
    bits: int = 10,
) -> DataFrame:
    """Add each row's `shard`, `slot` (consecutive from 0 within the shard) and `curve_index`.

    Each column in `dimensions` can be of any orderable type and is bucketed by rank into 2^`bits`
    cells, nulls first. Shard row counts differ by at most one. If `weight` names an integer column,
    shards are instead balanced by total weight, to within two rows' weight. Null and negative
    weights count as 0. Rows in a cell are ordered by the tie-breaker columns `ties` and may span
    shards, so frequent values do not cause skew. Duplicate rows each get their own slot.

    Existing columns with the three output names are replaced. With fewer rows than shards, some
    shards are empty. Empty input produces empty output. All columns are shuffled during the sort,
    so select only those you need.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    axes = [f"axis{i}" for i in range(len(dimensions))]
    tie_cols = [f"tie{i}" for i in range(len(ties))]
    row_weight = (
        F.greatest(_column(weight).cast("bigint"), F.lit(0)) if weight else F.lit(1)
    )
    staging_table = ScratchTable(
        df.select(
            F.struct("*").alias("row"),
            *(
                F.struct(_column(name).alias("value")).alias(axis)
                for name, axis in zip(dimensions, axes)
            ),
            *(_column(name).alias(tie_col) for name, tie_col in zip(ties, tie_cols)),
            row_weight.alias("load"),
            F.monotonically_increasing_id().alias("record"),
        ),
        "unsharded",
    )
    n_rows, total_weight = staging_table.rows.agg(F.count("*"), F.sum("load")).first()

    cells_df = _assign_rank_cells(staging_table.rows, axes, n_rows, bits)
    bucketed_df = staging_table.rows
    for i, axis in enumerate(axes):
        axis_cells_df = cells_df.filter(F.col("number") == i).select(
            axis, F.col("cell").alias(f"cell{i}")
        )
        bucketed_df = join_lookup(bucketed_df, axis_cells_df, [axis], "record")
    curve_index = hilbert_index([F.col(f"cell{i}") for i in range(len(axes))], bits)
    ordered_df = with_running_aggregates_by_rank(
        bucketed_df.select(
            "row", "load", "record", *tie_cols, curve_index.alias("curve_index")
        ),
        [],
        ["curve_index", *tie_cols, "record"],
        {"place": count_before(), "before": sum_before(F.col("load"))},
    )
    # Assign each row to the shard containing the midpoint of its cumulative weight range.
    shard = F.expr(
        f"(2 * cast(before AS decimal(24)) + load) * {n_shards} div {2 * (total_weight or 1)}"
    )
    sharded_df = materialize(
        ordered_df.select(
            "row",
            "curve_index",
            "place",
            F.least(shard, F.lit(n_shards - 1)).alias("shard"),
        ),
        "sharded",
    )
    staging_table.release()

    offsets_df = sharded_df.groupBy("shard").agg(F.min("place").alias("first"))
    new_cols = {
        "shard": F.col("shard").cast("int"),
        "slot": F.col("place") - F.col("first"),
        "curve_index": F.col("curve_index"),
    }
    return join_lookup(sharded_df, offsets_df, ["shard"], "place").select(
        *(
            F.col("row")[name].alias(name)
            for name in df.columns
            if name.lower() not in new_cols
        ),
        *(expr.alias(name) for name, expr in new_cols.items()),
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write Parquet files under `path/shard=n`, each with a sorted, contiguous range of slots."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(path)


def shard_ranges(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's `n_rows` and per-dimension min/max (`least`, `greatest`) for pruning."""
    return df.groupBy("shard").agg(
        F.count("*").alias("n_rows"),
        F.struct(*(F.min(_column(name)).alias(name) for name in dimensions)).alias(
            "least"
        ),
        F.struct(*(F.max(_column(name)).alias(name) for name in dimensions)).alias(
            "greatest"
        ),
    )


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _assign_rank_cells(
    df: DataFrame, axes: Sequence[str], n_rows: int, bits: int
) -> DataFrame:
    """Map each distinct value on each axis (`number`) to the grid `cell` containing its midrank.

    Ranking preserves the order needed for pruning and fills the grid evenly despite skewed values.
    """
    exploded_df = df.select(
        *axes, F.explode(F.lit(list(range(len(axes))))).alias("number")
    )
    axis_values = (
        F.when(F.col("number") == i, F.col(axis)).alias(axis)
        for i, axis in enumerate(axes)
    )
    value_counts_df = materialize(
        exploded_df.groupBy("number", *axis_values).agg(F.count("*").alias("n")),
        "values",
    )
    ranked_df = with_running_aggregates_by_rank(
        value_counts_df, ["number"], [*axes, "n"], {"before": sum_before(F.col("n"))}
    )
    cell = F.expr(
        f"(2 * cast(before AS decimal(18)) + n) * {1 << bits} div {2 * max(1, n_rows)}"
    )
    return materialize(ranked_df.select("number", *axes, cell.alias("cell")), "cells")
