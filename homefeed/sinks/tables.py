"""Helpers for creating Parquet tables, overwriting partitions and upserting rows."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from homefeed import storage
from homefeed.operators.joins import join_null_safe

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune downstream joins and unions."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(ArrayType(_to_struct_type(schema)))))
        .limit(0)
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the table at `path` with `schema`, or return an empty DataFrame if it does not exist."""
    schema = _to_struct_type(schema)
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for several actions. Lineage is preserved, so executor loss is recoverable."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def in_few_files(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Rebalance by partition to avoid writing small files. Large partitions are split by size."""
    return rows.hint("rebalance", *partition_by)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the table already exists."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return read_table_or_empty(rows.sparkSession, path, rows.schema)


def partition_writer(rows: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
    """Return a writer that dynamically overwrites only the partitions present in `rows`."""
    if not partition_by:
        raise ValueError("replacing partitions needs at least one partition column")
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return writer.partitionBy(*partition_by)


def replace_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite the partitions present in `rows` and return the whole table."""
    partition_writer(rows, partition_by).parquet(path)
    return read_table_or_empty(rows.sparkSession, path, rows.schema)


def partition_folder(*partition_by: str) -> Column:
    """Build a row's partition path, such as 'year=2024/month=1', from numeric or date columns."""
    segments = (
        F.concat(
            F.lit(f"{name}="),
            F.coalesce(F.col(name).cast("string"), F.lit(NULL_PARTITION)),
        )
        for name in partition_by
    )
    return F.concat_ws("/", *segments)


def list_partitions(rows: DataFrame, *partition_by: str) -> list[str]:
    """Collect the partition paths in `rows`. Dates have low cardinality, so the list is small."""
    paths_df = (
        rows.select(*partition_by).distinct().select(partition_folder(*partition_by))
    )
    return sorted(row[0] for row in paths_df.collect())


def append_batch(
    rows: DataFrame, path: str, batch: str, partition_by: Sequence[str] = ()
) -> None:
    """Write a micro-batch to its own partitions, so a replay overwrites the earlier attempt."""
    batch_df = rows.withColumn("batch", F.lit(batch))
    partition_writer(batch_df, [*partition_by, "batch"]).parquet(path)


class UpsertTable:
    """A partitioned table that applies changes by rewriting only the affected partitions.

    Merged partitions are fully staged before they replace the old ones. If the application
    crashes in between, replaying the batch completes the write from the staged copy. The table
    supports one writer at a time, and the partition column must not be null.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, partition: str
    ):
        self._spark = spark
        self._path = path
        self._schema = _to_struct_type(schema)
        self._partition = partition
        self._staging = f"{path}/_staged"
        self._own = storage.OwnedFolderRegistry(spark)

    def read(self) -> DataFrame:
        return read_table_or_empty(self._spark, self._path, self._schema)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(their existing rows, updates_df)`."""
        staging_dir = self._staged_copy(batch) if batch else None
        if not staging_dir and not storage.list_partition_values(
            self._spark, self._path, self._partition
        ):
            # Skip staging, since an empty table has no data to lose in a crash.
            self._replace(merge_fn(empty_table(self._spark, self._schema), updates_df))
            return
        # Cast to string, since dates before 1582 do not round-trip through Python.
        partition_col = F.col(self._partition).cast("string")
        with cached(updates_df):
            # Read the updates on replay too, since a stream commits state only as they are read.
            affected_values = [
                row[0] for row in updates_df.select(partition_col).distinct().collect()
            ]
            if not affected_values:
                return
            if not staging_dir:
                existing_df = self.read().filter(partition_col.isin(affected_values))
                staging_dir = self._own.claim(
                    f"{self._staging}/attempt={uuid.uuid4().hex}_{batch}"
                )
                merge_fn(existing_df, updates_df).select(
                    *self._schema.names
                ).write.parquet(staging_dir)
        self._replace(read_table_or_empty(self._spark, staging_dir, self._schema))
        self._own.release(staging_dir)

    def upsert(
        self, updates_df: DataFrame, keys: Sequence[str], batch: str | None = None
    ) -> None:
        """Replace existing rows that match an update on `keys`, and insert the other updates."""

        def upsert_rows(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return join_null_safe(
                existing_df, new_df.select(*keys), keys, "left_anti"
            ).unionByName(new_df)

        self.merge(updates_df, upsert_rows, batch)

    def _staged_copy(self, batch: str) -> str | None:
        """Return the staging directory completed by an earlier attempt at this batch, if any."""
        for attempt in storage.list_partition_values(
            self._spark, self._staging, "attempt"
        ):
            staging_dir = f"{self._staging}/attempt={attempt}"
            if attempt.endswith(f"_{batch}") and storage.is_write_complete(
                self._spark, staging_dir
            ):
                return staging_dir
        return None

    def _replace(self, rows: DataFrame) -> None:
        rebalanced_df = in_few_files(rows.select(*self._schema.names), self._partition)
        partition_writer(rebalanced_df, [self._partition]).parquet(self._path)
