"""Batch and streaming readers for stored tables, using their declared schemas."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from homefeed import storage
from homefeed.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a folder."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream `<data_dir>/<name>.parquet`. The first micro-batch includes all existing files."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", TABLE_SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    if storage.is_file(spark, path):
        # The file source rejects a single file path, but accepts a glob matching only that file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**(options or {})).parquet(path)
