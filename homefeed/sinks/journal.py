"""Crash-safe partition overwrites across one or more tables, using a write-ahead journal.

Spark overwrites partitions one by one, deleting each before moving in its replacement. To avoid
data loss, new rows are staged first and then an intent record is written. A crash before that
leaves the tables unchanged. After it, any later run can apply the staged rows idempotently.
"""

import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from homefeed import storage
from homefeed.sinks.tables import in_few_files, partition_folder, partition_writer

_INTENT, _DONE = "intent.json", "done.json"
# Marker written next to a table's staged rows once all are applied, so recovery skips the table.
_INSTALLED = "_installed"
_LOG = logging.getLogger(__name__)


class PartitionReplacement(NamedTuple):
    """A full overwrite of the given `partitions` of `table` with `rows`, which may be empty.

    Partitions are identified by path, such as 'year=2024/month=1'. `rows` may be read from the
    partitions being replaced, and are sorted by `order` and written with `options`. If `seal` is
    set, an empty marker file with that name is written to each partition.
    """

    table: str
    partitions: Sequence[str]
    rows: DataFrame
    file_format: str = "parquet"
    seal: str | None = None
    order: Sequence[str] = ()
    options: Mapping[str, str] = {}

    @property
    def partition_by(self) -> list[str]:
        return [segment.partition("=")[0] for segment in self.partitions[0].split("/")]


class RewriteJournal:
    """Tracks in-progress rewrites in `<base_path>/_rewrites`. Supports one writer at a time.

    `check_lease` is called before each change, and raises if this process may no longer write.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        check_lease: Callable[[], None] = lambda: None,
    ):
        self._spark = spark
        self._home = base_path
        self._folder = f"{base_path}/_rewrites"
        self._confirm = check_lease
        self._own = storage.OwnedFolderRegistry(spark)

    def rewrite(self, *changes: PartitionReplacement) -> None:
        """Apply either all of the changes or none of them."""
        non_empty = [change for change in changes if change.partitions]
        if not non_empty:
            return
        rewrite_dir = self._own.claim(f"{self._folder}/{uuid.uuid4().hex}")
        try:
            steps = [
                self._stage(change, f"{rewrite_dir}/{i}")
                for i, change in enumerate(non_empty)
            ]
            self._confirm()
        except BaseException:
            self._own.release(rewrite_dir)
            raise
        storage.write_record(self._spark, f"{rewrite_dir}/{_INTENT}", {"steps": steps})
        self._finish(rewrite_dir, steps)
        self._own.release(rewrite_dir)

    def recover(self) -> bool:
        """Complete interrupted rewrites and return whether there were any."""
        pending = self._unfinished()
        for rewrite_dir, steps in pending.items():
            self._finish(rewrite_dir, steps)
            _LOG.warning(
                "finished a rewrite that broke off; its copy in %s may be deleted",
                rewrite_dir,
            )
        return bool(pending)

    def as_finished(self, table_path: str, df: DataFrame) -> DataFrame:
        """Return the table's rows in `df` with pending rewrites applied, without writing."""
        for rewrite_dir, steps in self._unfinished().items():
            for change, _ in self._staged(rewrite_dir, steps):
                if change.table == table_path:
                    is_replaced = partition_folder(*change.partition_by).isin(
                        change.partitions
                    )
                    df = df.filter(~is_replaced).unionByName(change.rows)
        return df

    def install(
        self, change: PartitionReplacement, empty_partitions: Sequence[str]
    ) -> None:
        """Overwrite the target partitions with the staged rows. Idempotent."""
        writer = partition_writer(change.rows, change.partition_by)
        writer.save(change.table, change.file_format, **change.options)
        empty_df = change.rows.drop(*change.partition_by).limit(0)
        for partition in empty_partitions:
            empty_df.write.save(
                f"{change.table}/{partition}", change.file_format, "overwrite"
            )
        if change.seal:
            for partition in change.partitions:
                storage.write_text(
                    self._spark, f"{change.table}/{partition}/{change.seal}"
                )

    def _stage(self, change: PartitionReplacement, staging_dir: str) -> dict:
        """Stage the rows in the target table's layout and return the journal step to apply them."""
        columns = change.partition_by
        sorted_df = in_few_files(change.rows, *columns).sortWithinPartitions(
            *columns, *change.order
        )
        sorted_df.write.partitionBy(*columns).parquet(staging_dir)
        staged = storage.listing(
            self._spark, staging_dir, "/".join(f"{name}=*" for name in columns)
        )
        # Use relative paths for tables under the base path, so recovery works after a move or copy.
        is_under_base_path = f"{change.table}/".startswith(f"{self._home}/")
        return {
            "is_at_home": is_under_base_path,
            "table": (
                change.table.removeprefix(self._home)
                if is_under_base_path
                else storage.qualify_path(self._spark, change.table)
            ),
            "schema": change.rows.schema.toNullable().toDDL(),
            "file_format": change.file_format,
            "options": dict(change.options),
            "seal": change.seal,
            "partitions": list(change.partitions),
            "emptied": sorted(
                set(change.partitions) - {unquote(entry.name) for entry in staged}
            ),
        }

    def _unfinished(self) -> dict[str, list[dict]]:
        entries = storage.listing(self._spark, self._folder, f"*/{_INTENT}")
        paths = (f"{self._folder}/{entry.name.partition('/')[0]}" for entry in entries)
        intents = {
            path: storage.read_record(self._spark, f"{path}/{_INTENT}")
            for path in paths
        }
        return {
            rewrite_dir: intent["steps"]
            for rewrite_dir, intent in intents.items()
            if intent
        }

    def _staged(
        self, rewrite_dir: str, steps: list[dict]
    ) -> Iterator[tuple[PartitionReplacement, list[str]]]:
        for i, step in enumerate(steps):
            table_path = (
                self._home + step["table"] if step["is_at_home"] else step["table"]
            )
            df = self._spark.read.schema(step["schema"]).parquet(f"{rewrite_dir}/{i}")
            change = PartitionReplacement(
                table_path, step["partitions"], df, step["file_format"], step["seal"]
            )
            yield change._replace(options=step.get("options", {})), step["emptied"]

    def _finish(self, rewrite_dir: str, steps: list[dict]) -> None:
        for i, (change, empty_partitions) in enumerate(
            self._staged(rewrite_dir, steps)
        ):
            self._confirm()
            marker_path = f"{rewrite_dir}/{i}/{_INSTALLED}"
            if not storage.exists(self._spark, marker_path):
                self.install(change, empty_partitions)
                storage.write_text(self._spark, marker_path)
        storage.move_folder(
            self._spark, f"{rewrite_dir}/{_INTENT}", f"{rewrite_dir}/{_DONE}"
        )
