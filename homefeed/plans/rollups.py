"""Batch rollups over stored events, and analysis of how late data affects the streaming rollups."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.times import DAY, HOUR, MINUTE, interval
from homefeed.operators import lateness, rollups
from homefeed.sinks.tables import write_table
from homefeed.sources.tables import read_table
from homefeed.storage import resolve_output_folder


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_events")


def city_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by minute and city, for backfills and as a baseline for the stream."""
    return rollups.flatten_window(rollups.window_rollup(_read_events(spark, data_dir)))


def city_home_type_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate measures by city and home type over all stored events."""
    return rollups.segment_rollup(_read_events(spark, data_dir))


def tumbling_window_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to its one-minute window, to trace a rollup row back to its events."""
    window = F.window("event_time", interval(MINUTE))
    return rollups.flatten_window(
        _read_events(spark, data_dir).select(window, "event_id", "event_time")
    )


def multi_grain_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write city rollup tables at minute, hour and day grain, each built from the previous one."""
    output_dir = resolve_output_folder(spark, out_dir)
    events = _read_events(spark, data_dir)
    minute_df = write_table(
        rollups.period_subtotals(events, MINUTE), f"{output_dir}/minute"
    )
    hour_df = write_table(rollups.rollup_periods(minute_df, HOUR), f"{output_dir}/hour")
    day_df = write_table(rollups.rollup_periods(hour_df, DAY), f"{output_dir}/day")
    columns = ["period_start", "city", "listing_count", *rollups.MEASURES]
    tables = {"minute": minute_df, "hour": hour_df, "day": day_df}
    labelled_dfs = (
        table.select(F.lit(grain).alias("grain"), *columns)
        for grain, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def late_rows_correction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the late rows dropped by the watermark and recompute the affected windows.

    Assumes events arrive in weekly batches, as replayed by `stream_rollup_late_data`.
    """
    flagged_df = lateness.flag_dropped_rows(_read_events(spark, data_dir))
    write_table(
        flagged_df.filter("is_lost").drop("is_lost"),
        f"{resolve_output_folder(spark, out_dir)}/lost",
    )
    return lateness.recompute_affected_windows(flagged_df)


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays per day to show how much lateness a watermark must tolerate."""
    return lateness.delay_profile(_read_events(spark, data_dir))


def watermark_delay_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that each of five watermark delays would drop, before changing the job.

    A row is dropped if earlier arrivals had already closed its one-minute window.
    """
    return lateness.simulate_watermark_drops(_read_events(spark, data_dir))
