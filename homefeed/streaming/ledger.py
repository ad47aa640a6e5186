"""Audit the outcome of every message read by the rollup, and track missing offsets.

The rollup silently skips unreadable and late messages, and the topic silently skips lost offsets.
The ledger records the count of each per batch and partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.times import period_end, shift_timestamp
from homefeed.operators.grouping import last_per_key
from homefeed.operators.offsets import split_gaps, find_new_gaps
from homefeed.sinks.tables import cached, in_few_files
from homefeed.sinks.versions import LogStructuredTable, SnapshotTable
from homefeed.streaming.rollups import RollupSettings, message_events

# In order of precedence: each message is assigned the first matching status.
MESSAGE_STATUSES = ("unreadable", "untimed", "late", "counted")

_ENTRY_SCHEMA = (
    "batch string, msg_partition bigint, first_arrival timestamp, watermark timestamp, "
    f"messages bigint, {', '.join(f'{name} bigint' for name in MESSAGE_STATUSES)}, missing_offsets bigint"
)
_GAP_SCHEMA = (
    "msg_partition bigint, first_missing bigint, last_missing bigint, missing_count bigint, "
    "before_at timestamp, after_at timestamp, change bigint, batch string"
)
_MESSAGE = "struct<msg_offset: bigint, arrived_at: timestamp>"
_POSITION_SCHEMA = (
    f"msg_partition bigint, least {_MESSAGE}, greatest {_MESSAGE}, newest_event timestamp, "
    "missing_offsets bigint"
)


def extract_message_metadata(
    messages: DataFrame, settings: RollupSettings
) -> DataFrame:
    """Extract the message metadata the ledger needs, using the same event time as the rollup."""
    events = message_events(
        messages,
        ["event_time"],
        settings.time_unit,
        settings.max_lead,
        settings.key_map,
    )
    return events.select(
        "msg_partition", "msg_offset", "arrived_at", "is_readable", "event_time"
    )


class LossLedger:
    """Tracks data loss in three tables: ledger entries, offset gaps and partition positions.

    Each batch writes to each table at most once and commits the positions last, so a replay after
    a crash at any point completes the batch without duplicates. Cost scales with the batch size:
    stored gaps are searched only if a partition with missing offsets receives an offset below its
    previous maximum.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._entries = LogStructuredTable(
            spark, f"{path}/entries", _ENTRY_SCHEMA, in_few_files
        )
        self._gaps = LogStructuredTable(
            spark, f"{path}/gaps", _GAP_SCHEMA, _get_current_gaps
        )
        self._positions = SnapshotTable(spark, f"{path}/positions", _POSITION_SCHEMA)

    def is_empty(self) -> bool:
        return not self._gaps.version()

    def entries(self) -> DataFrame:
        """Return one immutable row for each batch and partition that received messages.

        `watermark` lags the maximum event time of all earlier batches, and is null until there is
        one. `missing_offsets` counts the offsets missing between the partition's minimum and
        maximum so far.
        """
        return self._entries.read()

    def gaps(self) -> DataFrame:
        """Return the offset ranges that are still missing, in the format of `find_offset_gaps`."""
        current_gaps = _get_current_gaps(self._gaps.read())
        return current_gaps.filter(F.col("missing_count") > 0).drop("change", "batch")

    def record(
        self, metadata: DataFrame, batch_id: str, settings: RollupSettings
    ) -> None:
        if self._positions.holds(batch_id) or metadata.isEmpty():
            return
        positions = self._positions.read()
        with cached(_aggregate_partition_stats(metadata, positions, settings)) as stats:
            if not self._gaps.holds(batch_id):
                changes = self._gap_changes(metadata, stats, positions)
                self._gaps.add(changes.withColumn("batch", F.lit(batch_id)), batch_id)
            changes = self._gaps.read().filter(F.col("batch") == batch_id)
            new_positions = _advance_positions(positions, stats, changes)
            if not self._entries.holds(batch_id):
                missing = new_positions.select("msg_partition", "missing_offsets")
                entries = stats.join(missing, "msg_partition").withColumn(
                    "batch", F.lit(batch_id)
                )
                self._entries.add(entries.select(self.entries().columns), batch_id)
            self._positions.write(new_positions, batch_id)

    def _gap_changes(
        self, metadata: DataFrame, stats: DataFrame, positions: DataFrame
    ) -> DataFrame:
        """Return new and narrowed gaps, with `change` as the delta to the missing offset count."""
        new_gaps = find_new_gaps(metadata, positions).withColumn(
            "change", F.col("missing_count")
        )
        min_offsets = stats.select(
            "msg_partition", F.col("least.msg_offset").alias("start")
        )
        may_fill_gap = (F.col("start") < F.col("greatest.msg_offset")) & (
            F.col("missing_offsets") > 0
        )
        if positions.join(min_offsets, "msg_partition").filter(may_fill_gap).isEmpty():
            return new_gaps
        subranges = split_gaps(self.gaps(), metadata)
        narrowed_gaps = subranges.withColumn(
            "change", -F.col("ends_at_find").cast("bigint")
        )
        return new_gaps.union(narrowed_gaps.select(new_gaps.columns))


def _get_current_gaps(gaps: DataFrame) -> DataFrame:
    """Deduplicate by partition and start offset. Gaps only shrink, so the smallest is current."""
    keys = ["msg_partition", "first_missing"]
    value_columns = [name for name in gaps.columns if name not in keys]
    return last_per_key(gaps, keys, [-F.col("missing_count")], value_columns)


def _classify_message(settings: RollupSettings) -> Column:
    return (
        F.when(~F.col("is_readable"), "unreadable")
        .when(F.col("event_time").isNull(), "untimed")
        .when(period_end("event_time", settings.size) <= F.col("watermark"), "late")
        .otherwise("counted")
    )


def _aggregate_partition_stats(
    metadata: DataFrame, positions: DataFrame, settings: RollupSettings
) -> DataFrame:
    """Compute a batch's status counts, min and max offsets, and max event time per partition."""
    max_event_us = positions.agg(F.unix_micros(F.max("newest_event"))).first()[0]
    watermark = shift_timestamp(
        F.timestamp_micros(F.lit(max_event_us).cast("bigint")), -settings.lateness
    )
    classified_df = metadata.withColumn("watermark", watermark).withColumn(
        "verdict", _classify_message(settings)
    )
    message = F.struct("msg_offset", "arrived_at")
    return classified_df.groupBy("msg_partition", "watermark").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.count("*").alias("messages"),
        *(
            F.count_if(F.col("verdict") == status).alias(status)
            for status in MESSAGE_STATUSES
        ),
        F.min(message).alias("least"),
        F.max(message).alias("greatest"),
        F.max("event_time").alias("newest_event"),
    )


def _advance_positions(
    positions: DataFrame, stats: DataFrame, gap_changes: DataFrame
) -> DataFrame:
    deltas = gap_changes.select(
        "msg_partition", F.col("change").alias("missing_offsets")
    )
    return (
        positions.unionByName(stats, allowMissingColumns=True)
        .unionByName(deltas, allowMissingColumns=True)
        .groupBy("msg_partition")
        .agg(
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            F.max("newest_event").alias("newest_event"),
            F.zeroifnull(F.sum("missing_offsets")).alias("missing_offsets"),
        )
    )
