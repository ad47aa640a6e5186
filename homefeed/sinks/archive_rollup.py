"""The persisted minute rollup of the raw archive, and broker retraction across both tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.times import MINUTE, period_start, utc_day
from homefeed.operators.archive import (
    decode_with_digest,
    rollup_decoded_by_minute,
    is_from_broker,
)
from homefeed.operators.joins import join_lookup, join_null_safe
from homefeed.operators.rollups import MEASURES
from homefeed.schema import MEASURE_SCHEMA
from homefeed.sinks.archive import DATE_PARTITION_COLUMNS, RawArchive
from homefeed.sinks.journal import PartitionReplacement
from homefeed.sinks.retention import ArchiveSummary
from homefeed.sinks.tables import (
    in_few_files,
    partition_folder,
    list_partitions,
    read_table_or_empty,
    replace_partitions,
)
from homefeed.storage import ScratchTable, materialize

_GROUP_KEYS = ("window_start", "city")
_SCHEMA = f"window_start timestamp, city string, listing_count bigint, {MEASURE_SCHEMA}, event_date date"


class ArchiveRollup:
    """A Parquet table partitioned by event date, with one row per minute and city.

    Once archive partitions have expired, `summary` is required to keep counting their lines.
    """

    def __init__(
        self, spark: SparkSession, path: str, summary: ArchiveSummary | None = None
    ):
        self._spark = spark
        self._path = path
        self._summary = summary

    def read(self) -> DataFrame:
        return read_table_or_empty(self._spark, self._path, _SCHEMA)

    def backfill(self, lines_df: DataFrame) -> None:
        """Aggregate `lines_df` by minute and overwrite the affected date partitions."""
        rollup_df = self._minutes(decode_with_digest(lines_df, "line"))
        replace_partitions(
            in_few_files(rollup_df, "event_date"), self._path, ["event_date"]
        )

    def retract(self, archive: RawArchive, broker: str | None) -> DataFrame:
        """Delete lines that exactly match `broker` from `archive` and recompute their windows.

        Returns each affected window and city with its updated measures. The archive is decoded
        once, and only the affected partitions of each table are rewritten. One journal entry
        covers both tables, so recovering the archive also recovers the rollup. Expired lines
        cannot be retracted and are still counted.
        """
        with archive.rewriting("retraction") as journal:
            decoded = ScratchTable(
                decode_with_digest(
                    archive.lines(),
                    "line",
                    *map(F.col, DATE_PARTITION_COLUMNS),
                    period_start("event_time", MINUTE).alias("window_start"),
                    is_from_broker(F.col("line"), broker).alias("is_retracted"),
                ),
                "decoded",
            )
            removed_df = decoded.rows.filter("is_retracted")
            grouped = removed_df.dropna(subset="window_start").groupBy(*_GROUP_KEYS)
            affected_df = materialize(
                grouped.agg(F.count("*").alias("removed_lines")), "affected"
            )
            remaining_df = decoded.rows.filter(~F.col("is_retracted"))
            corrected_df = materialize(
                self._recomputed(affected_df, remaining_df), "corrected"
            )
            journal.rewrite(
                self._with_corrections(affected_df, corrected_df),
                archive.without_broker(
                    broker, list_partitions(removed_df, *DATE_PARTITION_COLUMNS)
                ),
            )
            decoded.release()

        listing_count = F.col("listing_count")
        return join_null_safe(affected_df, corrected_df, _GROUP_KEYS, "left").select(
            *_GROUP_KEYS,
            F.when(listing_count.isNull(), "deleted")
            .otherwise("updated")
            .alias("action"),
            "removed_lines",
            F.zeroifnull(listing_count).alias("listing_count"),
            *MEASURES,
        )

    def _minutes(
        self,
        decoded_df: DataFrame,
        window_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Build rollup rows from `decoded_df` and the summary windows that pass `window_filter`."""
        if not self._summary:
            return rollup_decoded_by_minute(decoded_df)
        return self._summary.combined(
            window_filter(self._summary.windows()), decoded_df
        ).select(
            *_GROUP_KEYS,
            (F.col("expired_lines") + F.col("kept_lines")).alias("listing_count"),
            *MEASURES,
            utc_day("window_start").alias("event_date"),
        )

    def _recomputed(self, affected_df: DataFrame, remaining_df: DataFrame) -> DataFrame:
        join_key = F.struct(*_GROUP_KEYS).alias("group")
        return self._minutes(
            join_lookup(
                remaining_df.select("*", join_key),
                affected_df.select(join_key),
                ["group"],
                "digest",
            ),
            lambda expired_df: join_null_safe(
                expired_df, affected_df, _GROUP_KEYS, "left_semi"
            ),
        )

    def _with_corrections(
        self, affected_df: DataFrame, corrected_df: DataFrame
    ) -> PartitionReplacement:
        dated_df = affected_df.withColumn("event_date", utc_day("window_start"))
        partitions = list_partitions(dated_df, "event_date")
        existing_df = self.read().filter(
            partition_folder("event_date").isin(partitions)
        )
        unchanged_df = join_null_safe(
            existing_df, affected_df, _GROUP_KEYS, "left_anti"
        )
        return PartitionReplacement(
            self._path, partitions, unchanged_df.unionByName(corrected_df)
        )
