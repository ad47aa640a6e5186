"""Versioned tables where each micro-batch writes a new version to its own folder.

A version becomes visible only once its write completes, so readers and restarted jobs never see
partial data. Versions written by this process are deleted one batch after they are superseded.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homefeed import storage
from homefeed.operators.joins import filter_by_keys
from homefeed.sinks.tables import empty_table


class _VersionedTable(ABC):
    """Base for tables stored in `version=<number>_<attempt>_<batch>` folders, numbered from 1."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._own = storage.OwnedFolderRegistry(spark)

    def read(self) -> DataFrame:
        return self._read(self._in_use().values())

    def version(self) -> int:
        """Return the latest version number, which equals the number of committed batches."""
        return max(self._in_use(), default=0)

    def holds(self, batch_id: str) -> bool:
        """Return whether this batch wrote the latest version, meaning it is being replayed."""
        folders = self._in_use()
        return bool(folders) and folders[max(folders)].endswith(f"_{batch_id}")

    @abstractmethod
    def _rests_on(self, version: int) -> int:
        """Return the parent version that must be read with this one, or 0 if there is none."""

    def _in_use(self) -> dict[int, str]:
        """Return the folders of the latest committed version and its ancestors, by version."""
        folders: dict[int, str] = {}
        names = storage.list_partition_values(self._spark, self._path, "version")
        for name in sorted(names, reverse=True):
            version = int(name.partition("_")[0])
            folder = f"{self._path}/version={name}"
            is_required = not folders or version == self._rests_on(min(folders))
            if is_required and storage.is_write_complete(self._spark, folder):
                folders[version] = folder
        return folders

    def _read(self, folders: Iterable[str]) -> DataFrame:
        if paths := list(folders):
            return self._spark.read.schema(self._schema).parquet(*paths)
        return empty_table(self._spark, self._schema)

    def _write_after(
        self, active_versions: dict[int, str], df: DataFrame, batch_id: str
    ) -> str:
        version = max(active_versions, default=0) + 1
        folder = (
            f"{self._path}/version={version:012d}_{uuid.uuid4().hex[:8]}_{batch_id}"
        )
        df.write.parquet(self._own.claim(folder))
        self._own.release_all_but([folder, *active_versions.values()])
        return folder


class SnapshotTable(_VersionedTable):
    """A table that each batch replaces with a full snapshot."""

    def write(self, df: DataFrame, batch_id: str) -> str:
        """Write `df` as the latest version and return its folder."""
        return self._write_after(self._in_use(), df, batch_id)

    def _rests_on(self, version: int) -> int:
        return 0


class LogStructuredTable(_VersionedTable):
    """An incrementally compacted table, for data too large to rewrite on every batch.

    Every second batch is compacted with the previous one, every fourth with the previous three,
    and so on. After n batches, about log2(n) versions are active and a row has been rewritten about
    log2(n) times. `merge` compacts rows within one version, while `read` returns all active
    versions, so readers should select the columns and keys they need and then `merge` the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def matching(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Return the stored rows whose `key` appears in `keys_df`. A small batch avoids shuffling
        the stored rows, and scans few of them if `merge` sorts by that key."""
        return (
            filter_by_keys(self.read(), keys_df, key) if self.version() else self.read()
        )

    def add(self, df: DataFrame, batch_id: str) -> None:
        active = self._in_use()
        parent = self._rests_on(max(active, default=0) + 1)
        to_compact_df = self._read(
            folder for version, folder in active.items() if version > parent
        )
        self._write_after(active, self._merge(to_compact_df.unionByName(df)), batch_id)

    def _rests_on(self, version: int) -> int:
        # Clear the lowest set bit: the parent of 7 is 6, the parent of 6 is 4, and 4 has none.
        return version & (version - 1)
