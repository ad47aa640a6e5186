"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from homefeed.schema import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return connection


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so that floating-point rounding cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `result` contains exactly the `expected` rows, ignoring order."""
    actual_rows = sorted(map(tuple, result.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def get_file_mtimes(folder: str, pattern: str = "*") -> dict[Path, int]:
    """Return the modification time of each file under `folder`, to verify that none changed."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(folder).rglob(pattern)
        if file.is_file()
    }


@contextmanager
def counted_work(spark: SparkSession) -> Iterator[Counter]:
    """Collect `rows_read` and `bytes_shuffled` metrics for this thread's non-streaming jobs.

    The yielded counter is populated when the context exits.
    """
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Spark evicts skipped stages from its status store first.
        if sc.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
            )


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
