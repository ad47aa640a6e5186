"""Tests for rollup checkpoint validation and the loss ledger.

Corrupt data and failures are simulated.
"""

import random
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from homefeed.functions.times import DAY, MINUTE
from homefeed.operators.offsets import find_offset_gaps
from homefeed.plans import sql, stream_rollups
from homefeed.schema import MESSAGE_SCHEMA
from homefeed.sinks.archive import RawArchive
from homefeed.sinks.console import ConsoleView
from homefeed.sinks.index import FolderIndex
from homefeed.sources.tables import stream_parquet
from homefeed.sources.topics import FolderTopic
from homefeed.streaming import rollups
from homefeed.streaming.flow import start_flow
from homefeed.streaming.late_rows import LateRowsLog
from homefeed.streaming.ledger import (
    MESSAGE_STATUSES,
    LossLedger,
    extract_message_metadata,
)
from homefeed.streaming.rollup_job import RollupJob, run_rollup
from homefeed.streaming.rollups import RollupSettings
from homefeed.streaming.runner import StreamRunner, await_all
from homefeed.streaming.stamps import CheckpointMismatch
from tests.compare import assert_matches_sql, assert_rows, get_file_mtimes
from tests.tables import (
    StreamSource,
    utc_time,
    make_df,
    make_messages,
    naive_time,
    payload,
)


@pytest.fixture
def feed(spark, folder):
    return StreamSource(spark, folder, "topic_messages")


@pytest.fixture
def runner(folder):
    return StreamRunner(f"{folder}/checkpoints")


@pytest.fixture
def index(spark, folder):
    return FolderIndex(spark, f"{folder}/index")


@pytest.fixture
def ledger(spark, folder):
    return LossLedger(spark, f"{folder}/ledger")


def make_payloads(*seconds: float, city: str = "A") -> list[bytes]:
    return [payload(second, city=city, bedrooms=1) for second in seconds]


def test_restart_with_changed_settings_fails_before_any_write(
    spark, folder, feed, runner, index, monkeypatch
):
    feed.add(make_messages(make_payloads(0, 200)))
    run_rollup(feed.stream(), index, runner.checkpoint_dir)
    feed.add(make_messages(make_payloads(201, 900)))
    mtimes_before = get_file_mtimes(folder)
    console = ConsoleView(spark, f"{folder}/console", rollups.CONSOLE_SCHEMA)
    overrides_by_error = {
        "window_seconds 60.0, not 300.0": {"size": 5 * MINUTE},
        "lateness_seconds 60.0, not 0.0": {"lateness": timedelta(0)},
        "time_unit millis, not auto": {"time_unit": "auto"},
        "max_lead_seconds None, not 0.0": {"max_lead": timedelta(0)},
        "key_map": {"key_map": {"city": "Town"}},
    }
    for expected_error, overrides in overrides_by_error.items():
        job = RollupJob(index, console, RollupSettings(**overrides))
        with pytest.raises(CheckpointMismatch, match=expected_error):
            job.start(feed.stream(), runner)
    drafts = make_df(spark, "topic_messages", make_messages(make_payloads(0)))
    topic = FolderTopic(f"{folder}/topic")
    archive = RawArchive(spark, f"{folder}/archive")
    with pytest.raises(CheckpointMismatch):
        start_flow(drafts, topic, archive, job, runner)
    with monkeypatch.context() as patch, pytest.raises(
        CheckpointMismatch, match="shift_seconds"
    ):
        patch.setattr(rollups, "_HEADROOM", DAY)
        run_rollup(feed.stream(), index, runner.checkpoint_dir)
    assert get_file_mtimes(folder) == mtimes_before

    run_rollup(feed.stream(), index, runner.checkpoint_dir)
    indexed_df = index.read().select("time_window.start_at", "total_bedrooms")
    assert_rows(indexed_df, [(naive_time(0), 1), (naive_time(180), 2)])


def test_existing_index_rejects_longer_windows_from_new_checkpoint(folder, feed, index):
    feed.add(make_messages(make_payloads(0, 60, 900)))
    run_rollup(feed.stream(), index, f"{folder}/first")
    mtimes_before = get_file_mtimes(folder)
    with pytest.raises(CheckpointMismatch, match="windows of 0:01:00, not 0:05:00"):
        run_rollup(feed.stream(), index, f"{folder}/second", 5 * MINUTE)
    assert get_file_mtimes(folder) == mtimes_before

    run_rollup(feed.stream(), index, f"{folder}/second", lateness=2 * MINUTE)
    indexed_df = index.read().select(
        "time_window.start_at", "total_bedrooms", "revision"
    )
    assert_rows(indexed_df, [(naive_time(0), 1, 2), (naive_time(60), 1, 2)])


def test_checkpoint_without_recorded_settings_is_rejected(feed, runner, index):
    feed.add(make_messages(make_payloads(0)))
    await_all(
        rollups.start_indexer(rollups.message_rollup(feed.stream()), index, runner)
    )
    with pytest.raises(CheckpointMismatch, match="unknown settings"):
        run_rollup(feed.stream(), index, runner.checkpoint_dir)


def test_dropped_rows_are_logged(spark, folder, feed, runner, index):
    log = LateRowsLog(spark, f"{folder}/late-rows")
    batches = (
        make_payloads(0, 600),
        [*make_payloads(1, 70, 599), *make_payloads(1, city="B")],
        make_payloads(601),
    )
    with log.listening():
        for payloads in batches:
            feed.add(make_messages(payloads))
            run_rollup(feed.stream(), index, runner.checkpoint_dir)
    assert_rows(log.read().select("batch", "input_rows", "dropped_rows"), [(2, 4, 3)])


def test_rollup_totals_reconcile_with_ledger_counts(
    spark, folder, feed, runner, index, ledger
):
    batches = (
        [
            *make_payloads(0, 0, 180),
            None,
            b"\xff",
            b"[]",
            b"{}",
            b'{"timestamp": "noon"}',
        ],
        make_payloads(119.999, 119.999, 120, 300),
        make_payloads(239, 240, 10_000),
    )
    for batch_id, payloads in enumerate(batches):
        feed.add(make_messages(payloads, 10 * batch_id))
        time.sleep(0.01)
    # Run the micro-batches back to back, so that a no-data batch cannot close windows in between.
    stream_df = stream_parquet(
        spark, f"{folder}/feed", MESSAGE_SCHEMA, {"maxFilesPerTrigger": "1"}
    )
    (query,) = RollupJob(index, ledger=ledger).start(stream_df, runner)
    await_all(query)
    assert len(query.lastProgress.sources) == 1
    assert_rows(
        ledger.entries().select(
            "watermark", "messages", *MESSAGE_STATUSES, "missing_offsets"
        ),
        [
            (None, 8, 3, 2, 0, 3, 0),
            (naive_time(120), 4, 0, 0, 2, 2, 2),
            (naive_time(240), 3, 0, 0, 1, 2, 8),
        ],
    )
    open_window_rows = 1
    assert (
        index.read().agg(F.sum("total_bedrooms")).first()[0]
        == 3 + 2 + 2 - open_window_rows
    )


def test_ledger_tracks_gaps_with_out_of_order_offsets(spark, ledger):
    rng = random.Random(5)
    settings = RollupSettings()
    seen = []
    positions = [
        (partition, offset)
        for partition in range(3)
        for offset in range(65_520, 65_560)
    ]
    for batch_id, size in enumerate([1, 12, 40, 90]):
        messages = [
            {
                "msg_partition": partition,
                "msg_offset": offset,
                "arrived_at": utc_time(offset),
            }
            for partition, offset in rng.choices(positions, k=size)
        ]
        metadata_df = extract_message_metadata(
            make_df(spark, "topic_messages", messages), settings
        )
        ledger.record(metadata_df, str(batch_id), settings)
        seen += messages
        gaps = find_offset_gaps(
            make_df(spark, "topic_messages", seen).distinct()
        ).collect()
        assert_rows(ledger.gaps(), gaps)
        entries = ledger.entries().filter(F.col("batch") == str(batch_id))
        assert_rows(
            entries.select("msg_partition", "missing_offsets"),
            [
                (
                    partition,
                    sum(gap.missing_count for gap in gaps if gap[0] == partition),
                )
                for partition in {message["msg_partition"] for message in messages}
            ],
        )


@pytest.mark.parametrize("last_table", ["gaps", "entries", "positions"])
def test_replay_records_ledger_entries_exactly_once(
    feed, runner, index, ledger, monkeypatch, last_table
):
    job = RollupJob(index, ledger=ledger)
    table = getattr(ledger, f"_{last_table}")
    original_write = table._write_after

    def write_and_fail(*args):
        original_write(*args)
        raise ConnectionError("no answer")

    feed.add(make_messages(make_payloads(0)) + make_messages(make_payloads(200), 5))
    await_all(*job.start(feed.stream(), runner))
    feed.add(make_messages(make_payloads(1), 2) + make_messages(make_payloads(400), 9))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="no answer"
    ):
        patch.setattr(table, "_write_after", write_and_fail)
        await_all(*job.start(feed.stream(), runner))
    await_all(*job.start(feed.stream(), runner))
    entries = ledger.entries().select("late", "counted", "missing_offsets")
    assert_rows(entries, [(0, 2, 4), (1, 1, 6)])
    assert_rows(
        ledger.gaps().select("first_missing", "last_missing"), [(1, 1), (3, 4), (6, 8)]
    )
    assert index.read().count() == 2
    with pytest.raises(CheckpointMismatch, match="another checkpoint"):
        job.start(feed.stream(), StreamRunner(f"{runner.checkpoint_dir}-new"))


def test_stored_gaps_match_full_topic_scan(spark, folder, ledger, small_tables):
    entries = stream_rollups.stream_loss_ledger(spark, small_tables, folder).collect()
    assert not ledger.gaps().isEmpty()
    assert_matches_sql(ledger.gaps(), small_tables, sql.statement("topic_offset_gaps"))
    assert_rows(stream_rollups.stream_loss_ledger(spark, small_tables, folder), entries)
