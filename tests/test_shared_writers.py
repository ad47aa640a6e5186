"""Tests for concurrent writes to a folder index or topic, using synthetic data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from homefeed.operators.offsets import find_offset_gaps
from homefeed.sinks.index import FolderIndex
from homefeed.sinks.lease import Lease, LeaseError, acquire_lease
from homefeed.sources.topics import FolderTopic
from tests.compare import assert_rows
from tests.test_index_tiers import make_minute_docs

NUM_WRITERS = 3


def run_concurrently(write_fn) -> None:
    with ThreadPoolExecutor(NUM_WRITERS) as pool:
        list(pool.map(write_fn, range(NUM_WRITERS)))


def numbers(spark):
    return spark.range(0, 10, 1, 2).select(
        F.encode(F.hex("id"), "utf-8").alias("payload")
    )


def test_concurrent_upserts_do_not_duplicate_or_lose_documents(spark, folder):
    run_concurrently(
        lambda i: FolderIndex(spark, folder).upsert(make_minute_docs(spark, i, i + 3))
    )
    indexed_df = FolderIndex(spark, folder).read()
    assert_rows(
        indexed_df.select("doc_id"),
        make_minute_docs(spark, 0, 5).select("doc_id").collect(),
    )
    revisions = indexed_df.select(
        F.minute("time_window.start_at"), "revision"
    ).distinct()
    assert_rows(revisions, enumerate([1, 2, 3, 2, 1]))


def test_concurrent_publishers_assign_unique_contiguous_offsets(spark, folder):
    run_concurrently(lambda _: FolderTopic(folder).publish(numbers(spark)))
    messages = FolderTopic(folder).read(spark)
    assert (
        messages.select("msg_partition", "msg_offset").distinct().count()
        == 10 * NUM_WRITERS
    )
    assert find_offset_gaps(messages).isEmpty()


def test_acquire_waits_for_stale_lease_to_expire(spark, folder, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(Lease, "_keep", lambda lease: None)
        stale_lease = Lease(spark, folder, "first", timedelta(seconds=2))
    with acquire_lease(spark, folder, "second"), pytest.raises(
        LeaseError, match="has lapsed"
    ):
        stale_lease.confirm()


def test_acquire_times_out_while_lease_is_held(spark, folder):
    with Lease(spark, folder, "first"), pytest.raises(
        LeaseError, match="held by the first"
    ):
        acquire_lease(spark, folder, "second", timedelta(seconds=1))


def test_writer_with_expired_lease_commits_nothing(spark, folder, monkeypatch):
    index = FolderIndex(spark, f"{folder}/index")
    topic = FolderTopic(f"{folder}/topic")
    monkeypatch.setattr(Lease, "_has_lapsed", lambda lease: True)
    with pytest.raises(LeaseError, match="has lapsed"):
        index.upsert(make_minute_docs(spark, 0, 1))
    with pytest.raises(LeaseError, match="has lapsed"):
        topic.publish(numbers(spark))
    assert index.read().isEmpty()
    assert topic.read(spark).isEmpty()
