"""Measure event arrival delays and the effect of watermarks on late data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_end,
    period_start,
    shift_timestamp,
    utc_day,
    utc_week,
)
from homefeed.operators.joins import broadcast_if_small, join_lookup
from homefeed.operators.quantiles import exact_quantiles, nearest_rank
from homefeed.operators.rollups import measures
from homefeed.operators.running import max_before, with_running_aggregates_by_rank
from homefeed.storage import materialize

CANDIDATE_DELAYS = (MINUTE, 10 * MINUTE, HOUR, 6 * HOUR, DAY)

_PERCENTILES = (50, 95, 99)


def _filter_with_event_time(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_time").isNotNull())


def _is_window_closed(
    window_end: Column, max_event_time: Column, delay: timedelta
) -> Column:
    """Check whether the watermark, `max_event_time` minus `delay`, has reached the window end."""
    return F.coalesce(
        window_end <= shift_timestamp(max_event_time, -delay), F.lit(False)
    )


def delay_profile(events: DataFrame, late_threshold: timedelta = MINUTE) -> DataFrame:
    """Compute counts and exact delay percentiles of distinct events per arrival day."""
    delay = F.col("delay_ms")
    delays = (
        _filter_with_event_time(events)
        .select(
            "event_id",
            utc_day("arrived_at").alias("day"),
            (F.unix_millis("arrived_at") - F.unix_millis("event_time")).alias(
                "delay_ms"
            ),
        )
        .distinct()
    )
    counts = delays.groupBy("day").agg(
        F.count("*").alias("events"),
        F.count_if(delay < 0).alias("early_events"),
        F.count_if(delay > late_threshold // timedelta(milliseconds=1)).alias(
            "late_events"
        ),
    )
    quantiles = {
        f"p{percent}_ms": nearest_rank("delay_ms", percent) for percent in _PERCENTILES
    }
    quantiles["max_ms"] = nearest_rank("delay_ms", 100)
    percentiles = exact_quantiles(delays, ["day"], quantiles)
    return counts.join(percentiles, "day").withColumns(
        {name: F.col(name).cast("bigint") for name in quantiles}
    )


def simulate_watermark_drops(
    events: DataFrame, delays: Sequence[timedelta] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count the rows the minute rollup would drop and the groups affected, per watermark delay.

    Each row's watermark is based on `frontier`, the maximum event time of all earlier arrivals.
    """
    arrivals = materialize(
        _filter_with_event_time(events)
        .groupBy(
            F.unix_micros("arrived_at").alias("arrival"),
            period_end("event_time", MINUTE).alias("window_end"),
            "city",
        )
        .agg(F.count("*").alias("rows"), F.max("event_time").alias("newest"))
        .withColumn("spread_by", F.xxhash64("window_end", "city")),
        "arrivals",
    )
    # Keep one row per arrival time and bucket by row count to avoid skew from bursts or bulk loads.
    arrival_times = arrivals.groupBy("arrival").agg(F.max("newest").alias("newest"))
    max_event_times = with_running_aggregates_by_rank(
        arrival_times, [], ["arrival"], {"frontier": max_before(F.col("newest"))}
    )
    with_max_event_time = join_lookup(
        arrivals,
        materialize(max_event_times.drop("newest"), "frontiers"),
        ["arrival"],
        "spread_by",
    )
    dropped_counts = {
        f"lost_{index}": F.when(
            _is_window_closed(F.col("window_end"), F.col("frontier"), delay),
            F.col("rows"),
        )
        for index, delay in enumerate(delays)
    }
    groups = with_max_event_time.groupBy("window_end", "city").agg(
        F.sum("rows").alias("rows"),
        *(F.sum(count).alias(name) for name, count in dropped_counts.items()),
    )
    stats_per_delay = [
        F.struct(
            F.lit(int(delay.total_seconds())).alias("delay_seconds"),
            F.zeroifnull(F.sum("rows")).alias("total_rows"),
            F.zeroifnull(F.sum(name)).alias("lost_rows"),
            F.count(name).alias("affected_groups"),
        )
        for delay, name in zip(delays, dropped_counts, strict=True)
    ]
    return groups.agg(F.array(*stats_per_delay).alias("losses")).select(
        F.inline("losses")
    )


def flag_dropped_rows(events: DataFrame, delay: timedelta = MINUTE) -> DataFrame:
    """Add `is_lost`, flagging rows whose minute window closed before their weekly batch began."""
    events_with_week = _filter_with_event_time(events).withColumn(
        "_week", utc_week("arrived_at")
    )
    weeks = events_with_week.groupBy("_week").agg(F.max("event_time").alias("newest"))
    # An unpartitioned window is safe here because there is only one row per week.
    earlier_weeks = Window.orderBy("_week").rowsBetween(Window.unboundedPreceding, -1)
    max_event_time = F.max("newest").over(earlier_weeks).alias("_frontier")
    max_event_times = materialize(weeks.select("_week", max_event_time), "frontiers")
    is_dropped = _is_window_closed(
        period_end("event_time", MINUTE), F.col("_frontier"), delay
    )
    return events_with_week.join(broadcast_if_small(max_event_times), "_week").select(
        *events.columns, is_dropped.alias("is_lost")
    )


def recompute_affected_windows(flagged_events: DataFrame) -> DataFrame:
    """Recompute the measures from all rows for each minute and city that had a row dropped."""
    return (
        flagged_events.groupBy(
            period_start("event_time", MINUTE).alias("window_start"), "city"
        )
        .agg(
            F.count_if("is_lost").alias("lost_rows"),
            F.count_if(~F.col("is_lost")).alias("counted_rows"),
            *measures(),
        )
        .filter(F.col("lost_rows") > 0)
    )
