"""Raw archive retention: persist a summary of old date partitions, then expire them."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed import storage
from homefeed.functions.times import DAY, MINUTE, period_number, period_start
from homefeed.operators.archive import decode_with_digest
from homefeed.operators.joins import filter_by_keys
from homefeed.operators.rollups import (
    MEASURES,
    ROLLUP_INPUTS,
    merge_subtotals,
    subtotals,
    with_means,
)
from homefeed.sinks.archive import RawArchive
from homefeed.sinks.tables import NULL_PARTITION, empty_table, in_few_files

_GROUP_KEYS = ("window_start", "city")
_SCHEMAS = {
    "digests": "event_day bigint, digest binary",
    "windows": (
        "window_start timestamp, city string, listing_count bigint, price_sum double, "
        "price_count bigint, zestimate_sum double, zestimate_count bigint, "
        "total_living_area bigint, total_bedrooms bigint"
    ),
}


class ArchiveSummary:
    """Partial aggregates and digests of expired lines for the minute rollup, without the raw text.

    Sums and counts per minute and city let late lines be merged into a window. Line digests
    deduplicate copies in retained partitions or future uploads. Each run adds a directory with
    both tables, which becomes visible to readers only once the second write completes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def absorb(self, lines_df: DataFrame) -> None:
        """Add lines that have an event time to the summary, skipping those already added."""
        decoded = storage.ScratchTable(
            _select_timestamped_rows(decode_with_digest(lines_df, "line")), "expiring"
        )
        digests_df = filter_by_keys(self._read("digests"), decoded.rows, "event_day")
        new_lines = storage.ScratchTable(
            _get_distinct_new_rows(decoded.rows, digests_df), "expired"
        )
        if not new_lines.rows.isEmpty():
            run_dir = f"{self._path}/run={uuid.uuid4().hex}"
            new_digests_df = in_few_files(
                new_lines.rows.select("event_day", "digest"), "event_day"
            )
            new_digests_df.sortWithinPartitions("event_day").write.parquet(
                f"{run_dir}/digests"
            )
            _by_minute(new_lines.rows).write.parquet(f"{run_dir}/windows")
        decoded.release()
        new_lines.release()

    def windows(self) -> DataFrame:
        """Return subtotals of the expired lines, with one row per minute, city and run."""
        return self._read("windows")

    def rollup(self, retained_df: DataFrame) -> DataFrame:
        """Aggregate the expired lines and `retained_df` by minute and city.

        Duplicates count once: in `expired_lines` if a copy has expired, otherwise in `kept_lines`.
        """
        return self.combined(self.windows(), decode_with_digest(retained_df, "line"))

    def combined(self, windows: DataFrame, decoded: DataFrame) -> DataFrame:
        """Compute the rollup from the given summary `windows` and already `decoded` lines."""
        retained_df = _by_minute(
            _get_distinct_new_rows(
                _select_timestamped_rows(decoded), self._read("digests")
            )
        )
        expired_df = windows.withColumn("expired_lines", F.col("listing_count"))
        totals_df = (
            retained_df.unionByName(expired_df, allowMissingColumns=True)
            .groupBy(*_GROUP_KEYS)
            .agg(
                F.zeroifnull(F.sum("expired_lines")).alias("expired_lines"),
                *merge_subtotals(),
            )
        )
        retained_count = (F.col("listing_count") - F.col("expired_lines")).alias(
            "kept_lines"
        )
        return with_means(totals_df).select(
            *_GROUP_KEYS, "expired_lines", retained_count, *MEASURES
        )

    def _read(self, table: str) -> DataFrame:
        completed_runs = storage.listing(
            self._spark, self._path, "run=*/windows/_SUCCESS"
        )
        if paths := [
            f"{self._path}/{run.name.partition('/')[0]}/{table}"
            for run in completed_runs
        ]:
            return self._spark.read.schema(_SCHEMAS[table]).parquet(*paths)
        return empty_table(self._spark, _SCHEMAS[table])


def expire_days(
    archive: RawArchive, summary: ArchiveSummary, cutoff: date
) -> list[str]:
    """Add archive partitions older than `cutoff` to the summary, and only then expire them.

    Undated lines are retained. Expired partitions written by this run are deleted. The library
    never deletes output of earlier runs, so those partition paths are returned: they are safe to
    delete as long as nothing is appended to them. Reruns never double-count, even after a crash.
    """
    with archive.hold("retention") as lease:
        expired_days = sorted(day for day in archive.days() if _is_before(day, cutoff))
        if expired_days:
            summary.absorb(archive.lines_of(expired_days))
        lease.confirm()
        return archive.discard(expired_days)


def _is_before(day: str, cutoff: date) -> bool:
    parts = [segment.partition("=")[2] for segment in day.split("/")]
    return (
        NULL_PARTITION not in parts and tuple(map(int, parts)) < cutoff.timetuple()[:3]
    )


def _select_timestamped_rows(decoded: DataFrame) -> DataFrame:
    event_day = period_number("event_time", DAY).alias("event_day")
    return decoded.dropna(subset="event_time").select(
        event_day, "digest", *ROLLUP_INPUTS
    )


def _get_distinct_new_rows(timestamped_df: DataFrame, digests: DataFrame) -> DataFrame:
    """Return distinct rows that are not in `digests`, deduplicating before the anti join."""
    return timestamped_df.dropDuplicates(["digest"]).join(
        digests, "digest", "left_anti"
    )


def _by_minute(timestamped_df: DataFrame) -> DataFrame:
    minute = period_start("event_time", MINUTE).alias("window_start")
    return timestamped_df.groupBy(minute, "city").agg(*subtotals())
