"""Tests for FolderIndex with many small batches, replays and simulated crashes."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from homefeed.operators.documents import rollup_to_documents
from homefeed.operators.rollups import MEASURES
from homefeed.sinks import tiers
from homefeed.sinks.index import FolderIndex
from homefeed.sinks.journal import RewriteJournal
from tests.compare import assert_rows, get_file_mtimes

DAY_MINUTES = 1440


def make_minute_docs(spark, start_minute: int, end_minute: int, bedrooms: int = 1):
    """Build one document per epoch minute in [start_minute, end_minute)."""
    window_start, window_end = (
        F.timestamp_seconds(60 * (F.col("id") + n)) for n in (0, 1)
    )
    values = (F.lit(bedrooms).cast(dtype) for dtype in ("double", "bigint") * 2)
    rollup_df = spark.range(start_minute, end_minute, numPartitions=1).select(
        F.struct(window_start.alias("start"), window_end.alias("end")).alias("window"),
        F.lit("A").alias("city"),
        *(value.alias(name) for name, value in zip(MEASURES, values)),
    )
    return rollup_to_documents(rollup_df, "test")


def assert_bedrooms(index: FolderIndex, expected_by_minute: dict[int, int]) -> None:
    minute = (F.unix_seconds("time_window.start_at") / 60).cast("int")
    assert_rows(
        index.read().select(minute, "total_bedrooms"), expected_by_minute.items()
    )


def test_small_batches_are_compacted_and_replay_adds_no_duplicates(spark, folder):
    for minute in range(200):
        FolderIndex(spark, folder).upsert(make_minute_docs(spark, minute, minute + 1))
    assert len(get_file_mtimes(folder, "*.parquet")) <= tiers.GROWTH + 2

    index = FolderIndex(spark, folder)
    compacted_mtimes = get_file_mtimes(f"{folder}/day=1970-01-01/tier=1")
    index.upsert(make_minute_docs(spark, 199, 200))
    assert (
        compacted_mtimes
        and get_file_mtimes(f"{folder}/day=1970-01-01/tier=1") == compacted_mtimes
    )
    index.upsert(make_minute_docs(spark, 100, 201, bedrooms=2))
    assert_bedrooms(index, {minute: 1 + (minute >= 100) for minute in range(201)})


def test_write_amplification_is_logarithmic():
    uncompacted_files = 0
    tier_sizes = Counter()
    rows_written = 0
    for _ in range(100_000):
        if to_promote := tiers.get_tiers_to_promote(uncompacted_files, tier_sizes):
            for tier in reversed(to_promote):
                tier_sizes[tier + 1] += tier_sizes.pop(tier)
            uncompacted_files = 0
            rows_written = rows_written + sum(
                tier_sizes[tier + 1] for tier in to_promote
            )
        uncompacted_files += 1
        tier_sizes[0] += 1
    assert tier_sizes.total() == 100_000
    assert len(tier_sizes) <= 7
    assert rows_written / 100_000 < 30


def test_rows_are_promoted_through_multiple_tiers(spark, folder, monkeypatch):
    monkeypatch.setattr(tiers, "GROWTH", 2)
    index = FolderIndex(spark, folder)
    index.upsert(make_minute_docs(spark, 0, 1000))
    for minute in range(1000, 1005):
        index.upsert(make_minute_docs(spark, minute, minute + 1))
    assert sorted(tier_dir.name for tier_dir in Path(folder).glob("day=*/*")) == [
        f"tier={tier}" for tier in range(3)
    ]
    assert_bedrooms(index, dict.fromkeys(range(1005), 1))


def test_upsert_does_not_scan_other_day_partitions(spark, folder):
    index = FolderIndex(spark, folder)
    index.upsert(make_minute_docs(spark, DAY_MINUTES - 1, DAY_MINUTES + 1))
    # A directory at the wrong depth would break partition discovery on the whole table.
    invalid_partition = Path(folder, "day=1970-01-01/tier=0/stray=1")
    invalid_partition.mkdir()
    (invalid_partition / "part-0.parquet").write_bytes(b"not a table")
    index.upsert(make_minute_docs(spark, DAY_MINUTES, DAY_MINUTES + 2, bedrooms=2))
    shutil.rmtree(invalid_partition)
    assert_bedrooms(index, {DAY_MINUTES - 1: 1, DAY_MINUTES: 2, DAY_MINUTES + 1: 2})


def test_replay_completes_interrupted_compaction(spark, folder, monkeypatch):
    def delete_tier_and_fail(*args):
        shutil.rmtree(f"{folder}/day=1970-01-01/tier=0")
        raise ConnectionError

    monkeypatch.setattr(tiers, "GROWTH", 2)
    for minute in range(2):
        FolderIndex(spark, folder).upsert(make_minute_docs(spark, minute, minute + 1))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RewriteJournal, "install", delete_tier_and_fail)
        FolderIndex(spark, folder).upsert(make_minute_docs(spark, 2, 3))
    index = FolderIndex(spark, folder)
    assert_bedrooms(index, {0: 1, 1: 1, 2: 1})
    index.upsert(make_minute_docs(spark, 2, 3))
    assert spark.read.parquet(folder).count() == 3
