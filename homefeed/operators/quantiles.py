"""Exact quantiles per group, where one group may be too large for one task.

Spark's `percentile` keeps all values of a group in one task's memory. This module uses a
fine-grained histogram to locate the bucket holding each target rank, and sorts only those buckets.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.numbers import floor_div

# Log-scale buckets have a relative width of about 0.1%, for magnitudes down to 1e-6.
_BUCKETS_PER_LOG_UNIT = 1024
_FINEST_SCALE = 1e6
_MAX_VALUE = 1e300


class Quantile(NamedTuple):
    """A quantile of `column`, where `place` maps the value count to a zero-based rank."""

    column: str
    place: Callable[[Column], Column]


def interpolated_quantile(column: str, probability: float) -> Quantile:
    """Define the quantile at rank `probability * (n - 1)`, with linear interpolation."""
    return Quantile(column, lambda count: (count - 1) * probability)


def nearest_rank(column: str, percent: int) -> Quantile:
    """Define the percentile as the smallest value with at least `percent`% at or below it."""
    return Quantile(column, lambda count: floor_div(count * percent + 99, 100) - 1)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: dict[str, Quantile]
) -> DataFrame:
    """Compute `quantiles` as double columns, with one row per group that has a non-null value.

    Null keys form groups and null values are ignored. Values must not be NaN.
    """
    counts = _value_counts(
        df, keys, sorted({quantile.column for quantile in quantiles.values()})
    )
    bucket_keys = ["_group", "_column", "_bucket"]
    bucket_window = Window.partitionBy(*bucket_keys, "_name").orderBy("_value")
    ranked = counts.join(
        _find_target_buckets(counts, quantiles), bucket_keys
    ).withColumn("_through", F.col("_before") + F.sum("_count").over(bucket_window))

    def get_value_at_rank(name: str, rank: Column) -> Column:
        reaches_rank = (F.col("_name") == name) & (F.col("_through") > rank)
        return F.min(F.when(reaches_rank, F.col("_value")))

    def interpolate(name: str) -> Column:
        rank = F.col("_place")
        low = get_value_at_rank(name, F.floor(rank))
        high = get_value_at_rank(name, F.ceil(rank))
        fraction = F.max(F.when(F.col("_name") == name, rank - F.floor(rank)))
        return (
            F.when(low == high, low)
            .otherwise(low + (high - low) * fraction)
            .alias(name)
        )

    result = ranked.groupBy("_group").agg(*(interpolate(name) for name in quantiles))
    return result.select(*(F.col("_group")[key].alias(key) for key in keys), *quantiles)


def _value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count and bucket each distinct value. Pre-aggregating also removes skew from hot values."""
    value_structs = [
        F.struct(
            F.lit(column).alias("_column"), F.col(column).cast("double").alias("_value")
        )
        for column in columns
    ]
    value = F.col("_value")
    magnitude = F.log1p(F.least(F.abs(value), F.lit(_MAX_VALUE)) * _FINEST_SCALE)
    bucket = (F.signum(value) * magnitude * _BUCKETS_PER_LOG_UNIT).cast("bigint")
    return (
        df.select(F.struct(*keys).alias("_group"), F.inline(F.array(*value_structs)))
        .filter(value.isNotNull())
        .groupBy("_group", "_column", "_value")
        .agg(F.count("*").alias("_count"))
        .withColumn("_bucket", bucket)
    )


def _find_target_buckets(
    counts: DataFrame, quantiles: dict[str, Quantile]
) -> DataFrame:
    """Find the one or two buckets containing the floor and ceiling of each quantile's rank."""
    group_window = Window.partitionBy("_group", "_column")
    histogram = (
        counts.groupBy("_group", "_column", "_bucket")
        .agg(F.sum("_count").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_bucket"))
                - F.col("_size"),
                "_total": F.sum("_size").over(group_window),
            }
        )
    )
    target_ranks = [
        F.struct(
            F.lit(name).alias("_name"),
            F.lit(quantile.column).alias("_of"),
            quantile.place(F.col("_total")).cast("double").alias("_place"),
        )
        for name, quantile in quantiles.items()
    ]
    is_target_bucket = (F.ceil("_place") >= F.col("_before")) & (
        F.floor("_place") < F.col("_before") + F.col("_size")
    )
    return (
        histogram.select("*", F.inline(F.array(*target_ranks)))
        .filter((F.col("_of") == F.col("_column")) & is_target_bucket)
        .select("_group", "_column", "_bucket", "_before", "_name", "_place")
    )
