"""Tests for table sinks, including replay, crash recovery and storage folder handling."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from homefeed import storage
from homefeed.operators.joins import PUSHED_KEYS, filter_by_keys
from homefeed.sinks import tables
from homefeed.sinks.versions import LogStructuredTable, SnapshotTable
from tests.compare import assert_rows

SCHEMA = "part int, key string, value int"


def list_versions(folder: str) -> list[int]:
    names = (
        path.name.removeprefix("version=") for path in Path(folder).glob("version=*")
    )
    return sorted(int(name.partition("_")[0]) for name in names)


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    table = tables.UpsertTable(spark, folder, SCHEMA, "part")
    table.upsert(
        spark.createDataFrame([(1, "a", 1), (2, None, 1), (2, "b", 1)], SCHEMA), ["key"]
    )
    files_before = set(Path(folder, "part=1").iterdir())
    table.upsert(spark.createDataFrame([(2, None, 5), (3, "c", 5)], SCHEMA), ["key"])
    assert_rows(table.read(), [(1, "a", 1), (2, None, 5), (2, "b", 1), (3, "c", 5)])
    assert set(Path(folder, "part=1").iterdir()) == files_before


def test_upsert_matches_pre_gregorian_date_partitions(spark, folder):
    days = spark.createDataFrame([("0002-01-07",), ("1582-10-11",)], "day string")
    table = tables.UpsertTable(spark, folder, "key string, day date", "day")
    for key in ("a", "b"):
        table.upsert(
            days.select(F.lit(key).alias("key"), days.day.cast("date")), ["key", "day"]
        )
    assert table.read().count() == 4


def test_replay_completes_interrupted_upsert(spark, folder, monkeypatch):
    def drop_partition_and_fail(df, partition_by):
        shutil.rmtree(Path(folder, "part=1"))
        raise ConnectionError

    def upsert(rows, batch_id):
        table = tables.UpsertTable(spark, folder, SCHEMA, "part")
        table.upsert(spark.createDataFrame(rows, SCHEMA), ["key"], batch_id)
        return table.read()

    upsert([(1, "a", 1)], "first")
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(tables, "partition_writer", drop_partition_and_fail)
        upsert([(1, "b", 2)], "second")
    assert_rows(upsert([(1, "b", 2)], "second"), [(1, "a", 1), (1, "b", 2)])


def test_snapshot_ignores_uncommitted_versions_and_retains_versions_from_other_runs(
    spark, folder
):
    SnapshotTable(spark, folder, "id bigint").write(spark.range(1), "earlier-run")
    table = SnapshotTable(spark, folder, "id bigint")
    for size in (2, 3, 4):
        latest_path = table.write(spark.range(size), f"batch-{size}")
    assert list_versions(folder) == [1, 3, 4]
    assert table.holds("batch-4")

    Path(latest_path, "_SUCCESS").unlink()
    assert not table.holds("batch-4")
    assert table.read().count() == 3


def test_log_structured_table_compacts_versions_without_data_loss(spark, folder):
    table = LogStructuredTable(
        spark, folder, "id bigint", merge=lambda df: df.distinct()
    )
    for batch_id in range(1, 8):
        table.add(spark.range(batch_id, batch_id + 2), f"batch-{batch_id}")
    assert list_versions(folder) == [4, 6, 7]
    assert_rows(table.read(), [(n,) for n in (1, 2, 3, 4, 5, 5, 6, 7, 7, 8)])
    assert_rows(table.matching(spark.range(7, 99), "id"), [(7,), (7,), (8,)])


@pytest.mark.parametrize("history", [1_000_000, 4_000_000])
def test_small_lookup_on_sorted_table_scans_at_most_one_page_per_key(
    spark, folder, history
):
    def make_keys(*bounds):
        return spark.range(*bounds).select(F.col("id").cast("string").alias("key"))

    table = LogStructuredTable(
        spark, folder, "key string", merge=lambda df: df.orderBy("key")
    )
    table.add(make_keys(history), "batch")
    matched_df = table.matching(make_keys(0, 960_000, 80_000), "key")
    assert {row.key for row in matched_df.collect()} == set(
        map(str, range(0, 960_000, 80_000))
    )
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    rows_per_page = 20_000
    assert scan.metrics().apply("numOutputRows").value() <= 12 * rows_per_page


@pytest.mark.parametrize("count", [0, 25, PUSHED_KEYS - 1, PUSHED_KEYS, 500])
def test_filter_by_keys_is_consistent_across_pushdown_threshold(spark, count):
    df = spark.createDataFrame(
        [(0, None), *((n, n) for n in range(600))], "value int, key int"
    )
    keys_df = spark.createDataFrame(
        [(None,), *((n,) for n in range(count))] * 2, "key int"
    )
    assert_rows(filter_by_keys(df, keys_df, "key"), [(n, n) for n in range(count)])


def test_release_does_not_delete_preexisting_folder(spark, folder):
    registry = storage.OwnedFolderRegistry(spark)
    registry.release(registry.claim(folder))
    assert Path(folder).exists()


@pytest.mark.parametrize("setting", ["hdfs://files/scratch/", None])
def test_cluster_requires_shared_folder_setting(setting):
    cluster_session = SimpleNamespace(
        conf={storage.SHARED_FOLDER_SETTING: setting},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    if setting:
        assert storage.get_shared_folder(cluster_session) == "hdfs://files/scratch"
    else:
        with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
            storage.get_shared_folder(cluster_session)
