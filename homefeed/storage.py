"""Utilities for Hadoop-compatible file systems and scratch space on shared storage."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterable
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class FileStatus(NamedTuple):
    """File or folder metadata. `modified` is in epoch milliseconds, by the file system's clock."""

    name: str
    size: int
    modified: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    fs_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        fs_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        fs_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _resolve_hadoop_path(spark, path)
    return fs.exists(fs_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, fs_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(fs_path)


def is_local(spark: SparkSession, path: str) -> bool:
    return _resolve_hadoop_path(spark, path)[0].getScheme() == "file"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of `path`, so that any process can resolve it."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(fs_path).toString()


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether the folder contains any non-hidden entries."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    children = fs.listStatus(fs_path) if fs.exists(fs_path) else ()
    return any(
        not status.getPath().getName().startswith(("_", ".")) for status in children
    )


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the folder has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of the `column=value` partition folders directly under `path`."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(fs_path)]
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def list_data_files(spark: SparkSession, path: str) -> list[str]:
    """List the names of the data files directly under `path`, excluding Spark's hidden files."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(fs_path)]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def listing(spark: SparkSession, folder: str, pattern: str = "*") -> list[FileStatus]:
    """List glob `pattern` matches in `folder`, including hidden files, with relative names."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    fs, fs_path = _resolve_hadoop_path(spark, f"{escaped_folder}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        FileStatus(
            "/".join(status.getPath().toString().split("/")[-depth:]),
            status.getLen(),
            status.getModificationTime(),
        )
        for status in fs.globStatus(fs_path) or ()
    ]


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small file from the driver."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(fs_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def write_record(spark: SparkSession, path: str, record: dict) -> None:
    write_text(spark, path, json.dumps(record, indent=1))


def read_record(spark: SparkSession, path: str) -> dict | None:
    """Read JSON saved by `write_record`. Return None if it is missing or partially written."""
    fs, fs_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return None
    with closing(fs.open(fs_path)) as stream:
        text = stream.readAllBytes()
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return None


def make_folder(spark: SparkSession, path: str) -> None:
    fs, fs_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(fs_path)


def move_folder(spark: SparkSession, source: str, target: str) -> None:
    fs, fs_path = _resolve_hadoop_path(spark, source)
    if exists(spark, target) or not fs.rename(
        fs_path, _resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move data files from `source` into the existing `target` folder, keeping relative paths."""
    fs, fs_path = _resolve_hadoop_path(spark, source)

    def move_recursively(folder, dest_folder) -> None:
        for status in fs.listStatus(folder):
            child = status.getPath()
            if child.getName().startswith(("_", ".")):
                continue
            dest_path = dest_folder.suffix(f"/{child.getName()}")
            if status.isDirectory() and fs.exists(dest_path):
                move_recursively(child, dest_path)
            elif not fs.rename(child, dest_path):
                raise OSError(
                    f"could not move {child.toString()} to {dest_path.toString()}"
                )

    move_recursively(fs_path, _resolve_hadoop_path(spark, target)[1])


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    fs, fs_path = _resolve_hadoop_path(spark, source)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, fs_path, *_resolve_hadoop_path(spark, target), False, fs.getConf()
    )


class OwnedFolderRegistry:
    """Tracks the folders created by this process and restricts deletion to them."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def claim(self, path: str) -> str:
        """Register `path` as owned unless it already exists. Call this before writing to it."""
        if not exists(self._spark, path):
            self._made.add(path)
        return path

    def owns(self, path: str) -> bool:
        """Return whether `path` is, or is inside, a folder claimed before it existed."""
        return any(f"{path}/".startswith(f"{owned_path}/") for owned_path in self._made)

    def release(self, path: str) -> None:
        if self.owns(path):
            fs, fs_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(fs_path, True)
            self._made.discard(path)

    def release_at_exit(self, path: str) -> None:
        if self.owns(path):
            fs, fs_path = _resolve_hadoop_path(self._spark, path)
            fs.deleteOnExit(fs_path)

    def release_all_but(self, retained_paths: Iterable[str]) -> None:
        for path in self._made.difference(retained_paths):
            self.release(path)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="homefeed-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, label: str, parent: str | None = None
) -> str:
    """Create an empty folder in `parent` or on shared storage, deleted on application exit."""
    path = f"{parent or get_shared_folder(spark)}/homefeed-{label}-{uuid.uuid4().hex}"
    fs, fs_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(fs_path)
    fs.deleteOnExit(fs_path)
    return path


class ScratchTable:
    """Materializes `rows` as a temporary Parquet table that survives executor loss.

    Unlike `checkpoint()`, a table gives the optimizer an accurate size and allows column pruning.
    """

    def __init__(self, rows: DataFrame, label: str):
        self._spark = rows.sparkSession
        self._folder = create_scratch_folder(self._spark, label)
        rows.write.parquet(f"{self._folder}/rows")
        self.rows = self._spark.read.schema(rows.schema).parquet(f"{self._folder}/rows")

    def release(self) -> None:
        """Delete the table's files immediately. `rows` must not be read afterwards."""
        fs, fs_path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(fs_path, True)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in a scratch table that is deleted on application exit."""
    return ScratchTable(rows, label).rows


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output folder: `out_dir` if given, otherwise a new scratch folder."""
    return out_dir.rstrip("/") if out_dir else create_scratch_folder(spark, "output")
