"""Jobs that ingest into, maintain and query the raw archive."""

import logging
from collections.abc import Sequence
from contextlib import suppress
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.json_text import to_single_line
from homefeed.functions.times import date_parts, utc_day
from homefeed.operators import archive
from homefeed.operators.listings import filter_dated_events
from homefeed.operators.offsets import progress_since
from homefeed.sinks.archive import (
    COMPACTION_SCHEMA,
    DATE_PARTITION_COLUMNS,
    CommitLog,
    RawArchive,
)
from homefeed.sinks.archive_rollup import ArchiveRollup
from homefeed.sinks.compaction import compact_archive
from homefeed.sinks.journal import RewriteJournal, PartitionReplacement
from homefeed.sinks.lease import LeaseError
from homefeed.sinks.listing_table import ListingTable
from homefeed.sinks.retention import ArchiveSummary, expire_days
from homefeed.sinks.tables import partition_folder, read_table_or_empty, write_table
from homefeed.sources.deliveries import Deliveries
from homefeed.sources.tables import read_table, stream_table
from homefeed.storage import materialize, resolve_output_folder
from homefeed.streaming.flow import resume_archiver, get_resume_offsets, start_archiver
from homefeed.streaming.runner import StreamRunner, await_all

_RETENTION_CUTOFFS = (date(2023, 12, 4), date(2023, 12, 11))
_LOG = logging.getLogger(__name__)


class _SimulatedCrash(Exception):
    """Raised to abort a rewrite during the crash recovery simulation."""


class _CrashingJournal(RewriteJournal):
    """Journal that replaces every other date partition of the lines table, then crashes."""

    def install(self, change: PartitionReplacement, emptied: Sequence[str]) -> None:
        if not change.table.endswith("kind=lines"):
            return super().install(change, emptied)
        partial_df = change.rows.filter(
            partition_folder(*DATE_PARTITION_COLUMNS).isin(change.partitions[::2])
        )
        super().install(change._replace(rows=partial_df, seal=None), emptied[::2])
        raise _SimulatedCrash


class _CrashingArchive(RawArchive):
    journal_type = _CrashingJournal


def _read_legacy_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the legacy archive lines, removing line breaks and parsing `date` from the file path."""
    return read_table(spark, data_dir, "archive_lines").select(
        to_single_line(F.col("line")).alias("line"),
        archive.parse_path_date(F.col("file_path")).alias("date"),
    )


def raw_archive_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive well-formed messages as JSON lines, partitioned by arrival date.

    Returns one row per line, with its UTC `year`, `month` and `day` partition columns. Messages
    that are not a single JSON value are stored as rejects in the archive and never fail the job.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    raw_archive = RawArchive(spark, f"{output_dir}/archive")
    messages = stream_table(spark, data_dir, "topic_messages")
    await_all(
        start_archiver(messages, raw_archive, StreamRunner(f"{output_dir}/checkpoints"))
    )
    return raw_archive.lines()


def archive_resume_from_commits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    group: str = "archiver",
) -> DataFrame:
    """Resume archiving from a consumer group's committed offsets and report progress.

    The group's latest commit is used, even if it rewinds the offset. A partition without a commit
    starts at its earliest message. Returns each partition's resume offset, archived and rejected
    message counts, and the offset committed after the files were written.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    raw_archive = RawArchive(spark, f"{output_dir}/archive")
    commit_log = CommitLog(spark, f"{output_dir}/commits", group)
    offsets = get_resume_offsets(
        commit_log, read_table(spark, data_dir, "offset_commits")
    )
    messages = stream_table(spark, data_dir, "topic_messages")
    await_all(
        resume_archiver(
            messages,
            offsets,
            raw_archive,
            commit_log,
            StreamRunner(f"{output_dir}/checkpoints"),
        )
    )
    topic_df = read_table(spark, data_dir, "topic_messages")
    return progress_since(offsets, topic_df, commit_log.read(), raw_archive.rejects())


def archive_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's date partition keys, for locating it in the archive."""
    partition_columns = date_parts(utc_day("arrived_at"))
    messages = read_table(spark, data_dir, "topic_messages")
    return messages.withColumns(partition_columns).select(
        "msg_partition", "msg_offset", *partition_columns
    )


def archive_backfill_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the minute rollup from deduplicated archive lines. Reruns overwrite their dates.

    Intended for days past the topic's retention. No watermark applies, so late events are included
    and every window is emitted.
    """
    rollup = ArchiveRollup(spark, f"{resolve_output_folder(spark, out_dir)}/rollup")
    rollup.backfill(read_table(spark, data_dir, "archive_lines"))
    return rollup.read().drop("event_date")


def archive_lifecycle_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the topic in weekly batches, compacting after each, then roll up and reconcile.

    Returns one row per UTC day. By arrival time, `messages` splits into `rejected`,
    `repeated_lines` (removed duplicates) and `kept_lines`. By event time, it reports the rollup's
    `windows` and `total_bedrooms`, and the `missing_events` in the topic but not in the archive.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    raw_archive = RawArchive(spark, f"{output_dir}/archive")
    rollup = ArchiveRollup(spark, f"{output_dir}/rollup")
    topic_df = read_table(spark, data_dir, "topic_messages")
    deliveries = Deliveries.weekly(topic_df, f"{output_dir}/deliveries")
    for _ in deliveries:
        await_all(
            start_archiver(
                deliveries.stream(),
                raw_archive,
                StreamRunner(f"{output_dir}/checkpoints"),
            )
        )
        raw_archive.compact().write.mode("append").parquet(f"{output_dir}/compactions")
    rollup.backfill(raw_archive.lines())

    partition_date = F.make_date(*DATE_PARTITION_COLUMNS).alias("day")
    compactions = read_table_or_empty(
        spark, f"{output_dir}/compactions", COMPACTION_SCHEMA
    )
    dated_messages = topic_df.withColumn("day", utc_day("arrived_at"))
    counts = archive.event_counts(
        raw_archive.lines().select(partition_date, "line"),
        dated_messages,
        totals_by=["day"],
    )
    reconciled_df = materialize(
        counts.filter(F.col("is_total") | (F.col("lines") == 0)), "reconciled"
    )
    totals = reconciled_df.filter("is_total")
    missing_events = filter_dated_events(reconciled_df)
    one = F.lit(1)
    metric_dfs = (
        totals.select("day", "messages"),
        raw_archive.rejects().select(partition_date, one.alias("rejected")),
        compactions.select(partition_date, "repeated_lines"),
        totals.select("day", F.col("lines").alias("kept_lines")),
        rollup.read().select(
            F.col("event_date").alias("day"), one.alias("windows"), "total_bedrooms"
        ),
        missing_events.select(
            utc_day("event_time").alias("day"), one.alias("missing_events")
        ),
    )
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    daily_totals = metrics.groupBy("day").agg(
        *(F.sum(name).alias(name) for name in metrics.columns[1:])
    )
    return daily_totals.fillna(
        0, [name for name in daily_totals.columns if name != "total_bedrooms"]
    )


def broker_retraction_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    broker: str | None = None,
) -> DataFrame:
    """Write the archive and its rollup, then retract a broker's records from both.

    Defaults to the highest-volume broker. Returns one row per affected minute and city, with the
    number of lines removed, whether the rollup row was updated or deleted, and the measures of the
    remaining distinct lines.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    raw_archive = RawArchive(spark, f"{output_dir}/archive")
    rollup = ArchiveRollup(spark, f"{output_dir}/rollup")
    legacy_lines = read_table(spark, data_dir, "archive_lines")
    if not raw_archive.exists():
        raw_archive.take_in(
            legacy_lines.withColumn(
                "date", archive.parse_path_date(F.col("file_path"))
            ),
            "former",
        )
        rollup.backfill(raw_archive.lines())
    return rollup.retract(
        raw_archive, archive.get_top_broker(legacy_lines) if broker is None else broker
    )


def archive_crash_recovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate lease conflicts and crashes during archive rewrites, and recover from the crashes.

    First, a retraction and a compaction are attempted while an archiver holds the lease. Then the
    highest-volume broker is retracted and the archive is compacted. Each rewrite crashes with half
    of its date partitions replaced, and a new instance completes it from persisted state alone.

    Returns each day's `line_count` and `line_bytes` after each `stage`.
    """
    path = f"{resolve_output_folder(spark, out_dir)}/archive"
    legacy_lines = _read_legacy_lines(spark, data_dir)
    raw_archive = RawArchive(spark, path)
    if not raw_archive.exists():
        raw_archive.take_in(legacy_lines, "former")
    input_days = materialize(legacy_lines.select("date").distinct(), "days")

    def snapshot_daily_stats(stage: str) -> DataFrame:
        archived_lines = raw_archive.lines().select(
            F.make_date(*DATE_PARTITION_COLUMNS).alias("date"), "line"
        )
        all_days_df = archived_lines.unionByName(input_days, allowMissingColumns=True)
        daily_stats = all_days_df.groupBy(
            F.lit(stage).alias("stage"), F.col("date").alias("day")
        ).agg(
            F.count("line").alias("line_count"),
            F.zeroifnull(F.sum(F.octet_length("line"))).alias("line_bytes"),
        )
        return materialize(daily_stats, stage)

    rewrites = {
        "retracted": partial(
            RawArchive.retract, broker=archive.get_top_broker(legacy_lines)
        ),
        "compacted": RawArchive.compact,
    }
    with raw_archive.hold("archiver"):
        for rewrite in rewrites.values():
            try:
                rewrite(RawArchive(spark, path))
            except LeaseError as exc:
                _LOG.warning("a rewrite is refused: %s", exc)
    snapshots = [snapshot_daily_stats("refused")]
    for stage, rewrite in rewrites.items():
        with suppress(_SimulatedCrash):
            rewrite(_CrashingArchive(spark, path))
        RawArchive(spark, path).recover()
        snapshots.append(snapshot_daily_stats(stage))
    return reduce(DataFrame.union, snapshots)


def archive_retention_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[date] = _RETENTION_CUTOFFS,
) -> DataFrame:
    """Summarize and delete the partitions before each cutoff, leaving rollup values unchanged.

    Returns the minute rollup computed from only the summary and the retained partitions. Duplicate
    lines count once: in `expired_lines` if any copy has expired, otherwise in `kept_lines`.
    Partitions left in `out_dir` by an earlier run are summarized and logged, but not deleted.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    raw_archive = RawArchive(spark, f"{output_dir}/archive")
    summary = ArchiveSummary(spark, f"{output_dir}/summary")
    if not raw_archive.exists():
        raw_archive.take_in(_read_legacy_lines(spark, data_dir), "former")
    for cutoff in cutoffs:
        for folder in expire_days(raw_archive, summary, cutoff):
            _LOG.warning("%s is summed up, and is left for you to delete", folder)
    return summary.rollup(raw_archive.lines())


def archive_compaction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the archive into a few files per day, removing duplicate and malformed lines.

    Returns daily counts of input files and lines, and of malformed, duplicate and retained lines.
    Malformed lines are quarantined with their file path and line number.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    lines = read_table(spark, data_dir, "archive_lines")
    return compact_archive(lines, f"{output_dir}/archive", f"{output_dir}/broken")


def archive_to_listing_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_folder: str = "/raw/2023/11/",
) -> DataFrame:
    """Incrementally load the archive into a typed table: `first_folder`, then unprocessed files.

    Returns the main fields and `load_no` of each loaded line. Lines without an event time are
    quarantined.
    """
    lines = read_table(spark, data_dir, "archive_lines")
    table = ListingTable(spark, resolve_output_folder(spark, out_dir))
    table.load(lines.filter(F.col("file_path").startswith(first_folder)))
    table.load(lines)
    return table.listings().select(
        "file_path",
        "line_no",
        "load_no",
        "event_date",
        "event_time",
        "zpid",
        "city",
        "home_type",
        "price",
        "zestimate",
        "living_area",
        "bedrooms",
    )


def archive_topic_reconcile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count missing and duplicated archive events per day, and write the missing ones for repair.

    Events are matched on zpid and event time because the archiver re-serialized the JSON.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    lines = read_table(spark, data_dir, "archive_lines")
    counts = materialize(archive.event_counts(lines, messages), "event-counts")
    repair_path = f"{resolve_output_folder(spark, out_dir)}/repair"
    write_table(archive.find_unarchived_messages(messages, counts), repair_path)
    return archive.reconcile_by_day(counts)


def history_and_live_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the archive and topic by day and city, counting events present in both only once."""
    return archive.combined_daily_rollup(
        read_table(spark, data_dir, "archive_lines"),
        read_table(spark, data_dir, "topic_messages"),
    )
