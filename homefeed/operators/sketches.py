"""Approximate aggregations using mergeable sketches, for metrics too costly to compute exactly."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.numbers import is_positive
from homefeed.functions.times import week_start, utc_day
from homefeed.operators.listings import filter_dated_events

PRICE_PERCENTILES = (10, 50, 90, 99)

# 2^14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14
# The relative rank error of a reported price is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# A frequent-items sketch with m counters over n rows overcounts by at most this factor * n / m.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 64


def daily_listing_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of zpids per day and city."""
    # Hash the zpid first, because the sketch would otherwise ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("zpid"), _HLL_PRECISION).alias("sketch")
    return (
        filter_dated_events(events)
        .groupBy(utc_day("event_time").alias("day"), "city")
        .agg(sketch)
    )


def distinct_listings(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listing counts per city and day, per city and week, and overall."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    daily = sketches.withColumnRenamed("day", "period_start")
    weekly = sketches.groupBy(week_start("day").alias("period_start"), "city").agg(
        merged_sketch
    )
    overall = sketches.groupBy(F.lit("all").alias("level")).agg(merged_sketch)
    levels = (
        daily.withColumn("level", F.lit("day"))
        .unionByName(weekly.withColumn("level", F.lit("week")))
        .unionByName(overall, allowMissingColumns=True)
    )
    estimate = F.hll_sketch_estimate("sketch").alias("distinct_listings")
    return levels.select("level", "period_start", "city", estimate)


def frequent_values(
    df: DataFrame, fields: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Find all values occurring in at least `min_support` of a string field's non-null rows.

    Runs in a single pass. Counts are never underestimated but may be overestimated by up to
    `min_support / 4` times the row count, so values slightly below `min_support` may also appear.
    """
    num_counters = 2 ** math.ceil(math.log2(4 * _FREQUENT_ITEMS_ERROR / min_support))
    max_items = math.ceil(2 / min_support)
    values = df.unpivot([], list(fields), "field", "value").filter(
        F.col("value").isNotNull()
    )
    # Merge in two stages so that no single task receives a sketch from every other task.
    partial_sketches = values.groupBy(
        "field", (F.spark_partition_id() % _MERGE_GROUPS).alias("part")
    ).agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("value"), F.lit(num_counters)
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    merged_sketches = partial_sketches.groupBy("field").agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_items)
    )
    return (
        merged_sketches.select("field", "total_rows", F.inline(top_items))
        .filter(F.col("count") / F.col("total_rows") >= min_support)
        .select(
            "field",
            F.col("item").alias("field_value"),
            F.col("count").alias("estimated_rows"),
            "total_rows",
        )
    )


def daily_price_percentiles(events: DataFrame) -> DataFrame:
    """Compute approximate price percentiles per day and city (batch or streaming)."""
    probabilities = [percent / 100 for percent in PRICE_PERCENTILES]
    summary = (
        events.filter(F.col("event_time").isNotNull() & is_positive(F.col("price")))
        .groupBy(utc_day("event_time").alias("day"), "city")
        .agg(
            F.count("*").alias("messages"),
            F.percentile_approx("price", probabilities, _RANK_ACCURACY).alias("prices"),
        )
    )
    price_cols = (
        F.col("prices")[i].alias(f"p{p}_price") for i, p in enumerate(PRICE_PERCENTILES)
    )
    return summary.select("day", "city", "messages", *price_cols)
