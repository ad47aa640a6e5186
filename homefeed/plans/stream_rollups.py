"""Streaming rollups that use the stored tables as their source."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.times import HOUR, MINUTE, utc_week
from homefeed.operators.documents import flatten_documents
from homefeed.operators.drift import MAX_CLOCK_SKEW
from homefeed.operators.messages import decode_listings
from homefeed.operators.rollups import (
    MEASURE_INPUTS,
    MEASURES,
    ROLLUP_INPUTS,
    flatten_window,
    listing_count,
    segment_rollup,
    window_rollup,
)
from homefeed.sinks.console import ConsoleView
from homefeed.sinks.index import FolderIndex
from homefeed.sinks.tables import read_table_or_empty
from homefeed.sources.deliveries import Deliveries
from homefeed.sources.tables import read_table, stream_table
from homefeed.storage import copy_folder, resolve_output_folder
from homefeed.streaming import rollups
from homefeed.streaming.ledger import MESSAGE_STATUSES, LossLedger
from homefeed.streaming.rollup_job import RollupJob, run_rollup
from homefeed.streaming.runner import StreamRunner, await_all
from homefeed.streaming.stamps import CheckpointMismatch, SettingsStamp
from homefeed.streaming.upserts import DailyPercentiles, DailyRollup

_MID_WINDOW = datetime(2023, 12, 31, 23, 59, 30, tzinfo=UTC)
_NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
_LOG = logging.getLogger(__name__)


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _weekly_events(spark: SparkSession, data_dir: str) -> Deliveries:
    events = read_table(spark, data_dir, "listing_events")
    return Deliveries.weekly(events.select("arrived_at", *ROLLUP_INPUTS))


def _append(stream_df: DataFrame, output_dir: str, stamp: SettingsStamp) -> DataFrame:
    """Process all available input, append the results to a table and return the table."""
    runner = StreamRunner(f"{output_dir}/checkpoints", stamp=stamp)
    await_all(runner.append("windows", stream_df, f"{output_dir}/windows"))
    return read_table_or_empty(
        stream_df.sparkSession, f"{output_dir}/windows", stream_df.schema
    )


def _run_to_console(
    aggregated_df: DataFrame, output_dir: str, stamp: SettingsStamp | None = None
) -> DataFrame:
    """Run an aggregation over all available input into a console view and return the full view."""
    console = ConsoleView(
        aggregated_df.sparkSession, f"{output_dir}/console", aggregated_df.schema
    )
    runner = StreamRunner(f"{output_dir}/checkpoints", stamp=stamp)
    await_all(rollups.start_console(aggregated_df, console, runner))
    return console.read()


def city_rollup_stream_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the main job: aggregate the topic by minute and city into the index and console sinks.

    Returns the final contents of both, labelled by `sink`. The console has every window, and the
    index only those closed by the watermark. Each query has its own checkpoint, and a failure in
    either stops the job.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    index = FolderIndex(spark, f"{output_dir}/index")
    console = ConsoleView(spark, f"{output_dir}/console", rollups.CONSOLE_SCHEMA)
    runner = StreamRunner(f"{output_dir}/checkpoints")
    await_all(
        *RollupJob(index, console).start(_stream_messages(spark, data_dir), runner)
    )
    console_df = console.read()
    index_df = flatten_documents(index.read()).select(
        F.lit("index").alias("sink"), *console_df.columns
    )
    return index_df.unionByName(console_df.withColumn("sink", F.lit("console")))


def stream_rollup_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append closed one-minute windows to a plain table, for consumers without a search index."""
    rollup = flatten_window(rollups.message_rollup(_stream_messages(spark, data_dir)))
    return _append(
        rollup, resolve_output_folder(spark, out_dir), rollups.RollupSettings().stamp()
    )


def stream_rollup_guarded(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append closed one-minute windows, correcting for wrong timestamp units and clock skew.

    If an event time is over a minute ahead of the arrival time, the arrival time is used instead.
    """
    settings = rollups.RollupSettings(time_unit="auto", max_lead=MAX_CLOCK_SKEW)
    rollup = rollups.message_rollup(_stream_messages(spark, data_dir), **vars(settings))
    return _append(
        flatten_window(rollup), resolve_output_folder(spark, out_dir), settings.stamp()
    )


def stream_rollup_complete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all one-minute windows, including open ones, to the console without indexing them."""
    rollup = flatten_window(rollups.message_rollup(_stream_messages(spark, data_dir)))
    return _run_to_console(
        rollup, resolve_output_folder(spark, out_dir), rollups.RollupSettings().stamp()
    )


def city_home_type_rollup_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update running measures by city and home type over the whole topic on each micro-batch."""
    listings = decode_listings(
        _stream_messages(spark, data_dir), ["city", "home_type", *MEASURE_INPUTS]
    )
    return _run_to_console(
        segment_rollup(listings), resolve_output_folder(spark, out_dir)
    )


def stream_deduplicated_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the topic's messages and append the closed one-minute windows."""
    rollup = flatten_window(
        rollups.deduplicated_rollup(_stream_messages(spark, data_dir))
    )
    return _append(
        rollup.drop("window_end"),
        resolve_output_folder(spark, out_dir),
        rollups.build_window_stamp(),
    )


def stream_sliding_city_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate by city over a one-hour window sliding every 15 minutes, for a smoother view."""
    events = decode_listings(_stream_messages(spark, data_dir), ROLLUP_INPUTS)
    slide = 15 * MINUTE
    rollup = rollups.aggregate_with_watermark(
        events,
        lambda df: window_rollup(df, HOUR, slide, extra=[listing_count()]),
        slide,
    )
    stamp = rollups.build_window_stamp(HOUR, step=slide)
    return _append(flatten_window(rollup), resolve_output_folder(spark, out_dir), stamp)


def stream_rollup_late_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay events in weekly batches, dropping late rows unless their window is still open.

    Returns the closed one-minute windows. Each is written once, then its state is evicted.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    deliveries = _weekly_events(spark, data_dir)
    rollup = flatten_window(
        rollups.aggregate_with_watermark(deliveries.stream(), window_rollup)
    )
    rollup = rollup.drop("window_end")
    for _ in deliveries:
        _append(rollup, output_dir, rollups.build_window_stamp())
    return read_table_or_empty(spark, f"{output_dir}/windows", rollup.schema)


def stream_rollup_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: datetime = _MID_WINDOW,
) -> DataFrame:
    """Simulate restarts: stop at `stop_at`, resume with the remaining data, then with no new data.

    `run_no` identifies the run that wrote each window. The output otherwise matches that of an
    uninterrupted run.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    events = decode_listings(
        read_table(spark, data_dir, "topic_messages"), ROLLUP_INPUTS
    )
    delivery_no = F.when(F.col("event_time") < F.lit(stop_at), 1).otherwise(2)
    deliveries = Deliveries(events.select(*ROLLUP_INPUTS), delivery_no)
    rollup = flatten_window(
        rollups.aggregate_with_watermark(deliveries.stream(), window_rollup)
    )
    for run_no in (1, 2, 3):
        deliveries.deliver(run_no)
        run_df = rollup.select(
            "window_start", "city", F.lit(run_no).alias("run_no"), *MEASURES
        )
        written_df = _append(run_df, output_dir, rollups.build_window_stamp())
    return written_df


def rollup_settings_migration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    stop_at: datetime = _NEW_YEAR,
) -> DataFrame:
    """Simulate migrating to a new window duration and watermark delay.

    Run 1 indexes the data that arrived before `stop_at`. Runs 2 and 3 try to reuse its checkpoint
    with a longer window and a longer watermark delay respectively, and are rejected. Run 4 resumes
    with the original settings and the open window state intact. Run 5 applies both new settings
    and reprocesses everything into a separate index.

    Returns the documents of both indexes by `run_no`, and one row for each rejected run.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    topic = read_table(spark, data_dir, "topic_messages")
    delivery_no = F.when(F.col("arrived_at") < F.lit(stop_at), 1).otherwise(2)
    deliveries = Deliveries(topic, delivery_no, f"{output_dir}/deliveries")
    indexes = {
        name: FolderIndex(spark, f"{output_dir}/{name}/index")
        for name in ("old", "new")
    }
    run_configs = (
        ("old", MINUTE, MINUTE),
        ("old", 5 * MINUTE, MINUTE),
        ("old", MINUTE, 10 * MINUTE),
        ("old", MINUTE, MINUTE),
        ("new", 5 * MINUTE, 10 * MINUTE),
    )
    rejected_runs = []
    for run_no, (name, window, watermark_delay) in enumerate(run_configs, 1):
        deliveries.deliver(run_no)
        messages = deliveries.stream()
        checkpoint_dir = f"{output_dir}/{name}/checkpoints"
        try:
            run_rollup(
                messages,
                indexes[name],
                checkpoint_dir,
                window,
                watermark_delay,
                f"run-{run_no}",
            )
        except CheckpointMismatch as exc:
            _LOG.warning("run %d is refused: %s", run_no, exc)
            rejected_runs.append(run_no)

    written_df = flatten_documents(
        indexes["old"].read().union(indexes["new"].read())
    ).select(
        F.substring_index("source", "-", -1).cast("int").alias("run_no"),
        F.lit("written").alias("status"),
        "window_start",
        "window_end",
        "city",
        *MEASURES,
    )
    rejected_df = spark.range(1).select(
        F.explode(F.lit(rejected_runs).cast("array<int>")).alias("run_no"),
        F.lit("refused").alias("status"),
    )
    return written_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_loss_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the one-minute rollup in weekly batches, auditing every message and missing offset.

    Returns the ledger: per `delivery` (the week's Monday) and partition, the active `watermark`,
    how many `messages` were `unreadable`, `untimed`, `late` or `counted`, and the cumulative
    `missing_offsets`. The missing offset ranges are stored alongside the ledger, and the closed
    windows are written to an index.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    ledger = LossLedger(spark, f"{output_dir}/ledger")
    job = RollupJob(FolderIndex(spark, f"{output_dir}/index"), ledger=ledger)
    topic = read_table(spark, data_dir, "topic_messages")
    deliveries = Deliveries.weekly(topic, f"{output_dir}/deliveries")
    for _ in deliveries:
        await_all(
            *job.start(deliveries.stream(), StreamRunner(f"{output_dir}/checkpoints"))
        )
    delivery_week = utc_week("first_arrival").alias("delivery")
    return ledger.entries().select(
        delivery_week,
        "msg_partition",
        "watermark",
        "messages",
        *MESSAGE_STATUSES,
        "missing_offsets",
    )


def stream_daily_rollup_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert weekly batches into a daily city table, replaying the last to simulate a crash.

    Late rows are never dropped, so the table matches a batch aggregation over all events.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    table = DailyRollup(spark, f"{output_dir}/daily")
    deliveries = _weekly_events(spark, data_dir)
    runner = StreamRunner(f"{output_dir}/checkpoints")
    recovery_runner = StreamRunner(f"{output_dir}/earlier-checkpoints")
    for delivery_no in deliveries:
        if delivery_no == deliveries.numbers[-1] and len(deliveries.numbers) > 1:
            # Snapshot the checkpoint to simulate a crash after this upsert but before its commit.
            copy_folder(spark, runner.checkpoint_dir, recovery_runner.checkpoint_dir)
        await_all(table.start(deliveries.stream(), runner))
    await_all(table.start(deliveries.stream(), recovery_runner))
    return table.read()


def stream_approx_price_percentiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute approximate price percentiles per day and city from the topic, in bounded memory.

    Each percentile is an actual price from its group, with a relative rank error of at most 0.001.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    table = DailyPercentiles(spark, f"{output_dir}/percentiles")
    events = decode_listings(
        _stream_messages(spark, data_dir), ["event_time", "city", "price"]
    )
    await_all(table.start(events, StreamRunner(f"{output_dir}/checkpoints")))
    return table.read()
