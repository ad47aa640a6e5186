"""A keyed table that uses tiered compaction to limit file counts across many small batches.

Each partition has directories `tier=0`, `tier=1` and so on. A batch appends a file to tier 0. When
that tier is full, it is compacted into tier 1; if tier 1 has grown many times larger, it is first
promoted to tier 2 in the same way. After n batches a partition has O(log n) files, and a row has
been rewritten O(log n) times.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed import storage
from homefeed.sinks.journal import RewriteJournal, PartitionReplacement
from homefeed.sinks.lease import Lease, acquire_lease
from homefeed.sinks.tables import (
    cached,
    empty_table,
    in_few_files,
    partition_folder,
    list_partitions,
    read_table_or_empty,
)

GROWTH = 8


def get_tiers_to_promote(tier0_file_count: int, tier_bytes: Mapping[int, int]) -> range:
    """Return the tiers of a partition that are due for promotion to the next tier."""
    if tier0_file_count < GROWTH:
        return range(0)
    non_full_tiers = (
        n for n in count(1) if tier_bytes.get(n, 0) <= GROWTH * tier_bytes[n - 1]
    )
    return range(next(non_full_tiers))


class TieredTable:
    """A Parquet table with one row per `key`. A per-batch lease serializes its writers.

    A key must always map to the same `partition` value, a date or a number. `settle` merges rows
    that share a key into one. It receives the existing row with its `tier` and new rows with a
    null `tier`, and must preserve the existing tier.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str,
        key: str,
        settle: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, tier int"
        self._partition = partition
        self._folders = (partition, "tier")
        self._key = key
        self._settle = settle
        self._own = storage.OwnedFolderRegistry(spark)
        self._has_rows = False

    def read(self) -> DataFrame:
        df = read_table_or_empty(self._spark, self._path, self._schema)
        return (
            RewriteJournal(self._spark, self._path)
            .as_finished(self._path, df)
            .drop("tier")
        )

    def some_rows(self) -> DataFrame | None:
        """Read an arbitrary partition without listing the others, or return None if none exist."""
        for value in storage.list_partition_values(
            self._spark, self._path, self._partition
        ):
            if tiers := self._survey([f"{self._partition}={value}"])[0]:
                return self._read(tiers).drop("tier")
        return None

    def upsert(self, updates_df: DataFrame) -> None:
        """Upsert `updates_df`, listing and reading only the affected partitions. Within those,
        only tiers that contain a matching key or are due for compaction are rewritten.
        """
        with acquire_lease(self._spark, f"{self._path}/_lease", "upsert") as lease:
            self._journal(lease).recover()
            self._store(updates_df.withColumn("tier", F.lit(None).cast("int")), lease)

    def _journal(self, lease: Lease) -> RewriteJournal:
        return RewriteJournal(self._spark, self._path, lease.confirm)

    def _store(self, updates_df: DataFrame, lease: Lease) -> None:
        if self._is_empty():
            self._append(updates_df, lease)
            return
        with cached(updates_df):
            partitions = list_partitions(updates_df, self._partition)
            if not partitions:
                return
            tiers, moves = self._survey(partitions)
            matched_df = self._read(tiers).join(updates_df, self._key, "left_semi")
            matched_tiers = list_partitions(matched_df, *self._folders) if tiers else []
            if matched_tiers:
                self._journal(lease).rewrite(
                    self._merged(updates_df, partitions, matched_tiers, moves={})
                )
            elif moves:
                tiers_to_compact = [*moves, *moves.values()]
                self._journal(lease).rewrite(
                    self._merged(updates_df, partitions, tiers_to_compact, moves)
                )
            else:
                self._append(updates_df, lease)

    def _is_empty(self) -> bool:
        if not self._has_rows:
            self._has_rows = any(
                storage.list_partition_values(self._spark, self._path, self._partition)
            )
        return not self._has_rows

    def _survey(self, partitions: Sequence[str]) -> tuple[list[str], dict[str, str]]:
        """List the tier directories of `partitions` and map full tiers to promotion targets."""
        tiers, moves = [], {}
        for partition in partitions:
            file_counts, tier_bytes = Counter(), Counter()
            for file in storage.listing(
                self._spark, f"{self._path}/{partition}", "tier=*/part-*"
            ):
                tier = int(file.name.partition("/")[0].removeprefix("tier="))
                file_counts[tier] += 1
                tier_bytes[tier] += file.size
            tiers += (f"{partition}/tier={tier}" for tier in tier_bytes)
            for tier in get_tiers_to_promote(file_counts[0], tier_bytes):
                moves[f"{partition}/tier={tier}"] = f"{partition}/tier={tier + 1}"
        return tiers, moves

    def _read(self, tiers: Sequence[str]) -> DataFrame:
        paths = (f"{self._path}/{tier}" for tier in tiers)
        if existing_paths := [
            path for path in paths if storage.exists(self._spark, path)
        ]:
            reader = self._spark.read.schema(self._schema).option(
                "basePath", self._path
            )
            return reader.parquet(*existing_paths)
        return empty_table(self._spark, self._schema)

    def _settled(self, rows: DataFrame) -> DataFrame:
        return self._settle(rows).withColumn("tier", F.zeroifnull("tier"))

    def _append(self, updates_df: DataFrame, lease: Lease) -> None:
        # Spark's append mode would also commit completed tasks left by an earlier failed write.
        staging_dir = self._own.claim(f"{self._path}/_incoming/{uuid.uuid4().hex}")
        rebalanced_df = in_few_files(self._settled(updates_df), self._partition)
        rebalanced_df.write.partitionBy(*self._folders).parquet(staging_dir)
        lease.confirm()
        storage.move_contents(self._spark, staging_dir, self._path)
        self._own.release(staging_dir)

    def _merged(
        self,
        updates_df: DataFrame,
        partitions: Sequence[str],
        tiers: Sequence[str],
        moves: Mapping,
    ) -> PartitionReplacement:
        tiers_to_rewrite = sorted(
            {*tiers, *(f"{partition}/tier=0" for partition in partitions)}
        )
        increment = partition_folder(*self._folders).isin(list(moves)).cast("int")
        existing_df = self._read(tiers_to_rewrite).withColumn(
            "tier", F.col("tier") + increment
        )
        merged_df = self._settled(existing_df.unionByName(updates_df))
        return PartitionReplacement(self._path, tiers_to_rewrite, merged_df)
