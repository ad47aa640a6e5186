"""A typed listings table, loaded incrementally from the raw archive with each file loaded once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.times import utc_day
from homefeed.operators.archive import decode_lines
from homefeed.operators.joins import broadcast_if_small, is_small
from homefeed.schema import LISTING_COLUMNS, LISTING_SCHEMA, TABLE_SCHEMAS
from homefeed.sinks.tables import in_few_files, partition_writer, read_table_or_empty
from homefeed.sinks.versions import LogStructuredTable
from homefeed.storage import materialize

_TABLE_SCHEMA = (
    f"file_path string, line_no bigint, load_no int, event_date date, {LISTING_SCHEMA}"
)
_QUARANTINE_SCHEMA = f"{TABLE_SCHEMAS['archive_lines']}, load_no int"


class ListingTable:
    """Stores `listings` by event date, a `quarantine` of undated lines and a log of `loaded` files.

    A load records its files last. If it fails before that, the next load reuses its number and
    overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._listings = f"{path}/listings"
        self._quarantine = f"{path}/quarantine"
        self._loaded = LogStructuredTable(
            spark, f"{path}/loaded", "file_path string, load_no int"
        )

    def load(self, lines_df: DataFrame) -> int:
        """Ingest lines from files that have not been loaded yet, and return the load number."""
        load_no = self._loaded.version() + 1
        new_df = self._unseen(lines_df).withColumn("load_no", F.lit(load_no))

        listings_df = (
            decode_lines(new_df, LISTING_COLUMNS)
            .filter(F.col("event_time").isNotNull())
            .select("file_path", "line_no", "load_no", *LISTING_COLUMNS)
            .withColumn("event_date", utc_day("event_time"))
        )
        rebalanced_df = in_few_files(listings_df, "event_date")
        partition_writer(rebalanced_df, ["event_date", "load_no"]).parquet(
            self._listings
        )
        undated_df = decode_lines(new_df, ["event_time"]).filter(
            F.col("event_time").isNull()
        )
        partition_writer(undated_df.select(*new_df.columns), ["load_no"]).parquet(
            self._quarantine
        )
        self._loaded.add(
            new_df.select("file_path", "load_no").distinct(), f"load-{load_no}"
        )
        return load_no

    def listings(self) -> DataFrame:
        return read_table_or_empty(self._spark, self._listings, _TABLE_SCHEMA)

    def quarantine(self) -> DataFrame:
        return read_table_or_empty(self._spark, self._quarantine, _QUARANTINE_SCHEMA)

    def loaded_files(self) -> DataFrame:
        return self._loaded.read()

    def _unseen(self, lines_df: DataFrame) -> DataFrame:
        """Return lines from new files. Avoids shuffling them if loaded or new files are few."""
        loaded_df = self.loaded_files().select("file_path")
        if is_small(loaded_df):
            return lines_df.join(F.broadcast(loaded_df), "file_path", "left_anti")
        files_df = lines_df.select("file_path").distinct()
        new_files_df = materialize(
            files_df.join(loaded_df, "file_path", "left_anti"), "new-files"
        )
        return lines_df.join(broadcast_if_small(new_files_df), "file_path", "left_semi")
