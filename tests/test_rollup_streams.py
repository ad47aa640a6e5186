"""Tests for watermarks, restarts and failure handling in the rollup job."""

import threading
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from homefeed.functions.times import MINUTE
from homefeed.operators.documents import flatten_documents
from homefeed.operators.rollups import flatten_window
from homefeed.sinks.console import ConsoleView
from homefeed.sinks.index import FolderIndex
from homefeed.sinks.tables import read_table_or_empty
from homefeed.streaming import rollups
from homefeed.streaming.rollup_job import RollupJob
from homefeed.streaming.runner import StreamRunner, await_all
from tests.compare import assert_rows
from tests.tables import (
    NEW_YEAR_MS,
    StreamSource,
    utc_time,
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


def send(feed, *events):
    """Add one message to the feed for each (seconds, living area) pair."""
    feed.add(
        make_messages(
            payload(seconds, city="A", livingArea=area) for seconds, area in events
        )
    )


def assert_areas(windows, areas_by_second):
    expected = [(naive_time(second), area) for second, area in areas_by_second.items()]
    assert_rows(windows.select("window_start", "total_living_area"), expected)


def test_late_rows_are_dropped_from_index_but_shown_on_console(
    spark, folder, feed, runner
):
    index = FolderIndex(spark, f"{folder}/index")
    console = ConsoleView(spark, f"{folder}/console", rollups.CONSOLE_SCHEMA)

    def run_job(*events):
        send(feed, *events)
        await_all(*RollupJob(index, console).start(feed.stream(), runner))
        return flatten_documents(index.read())

    assert_areas(run_job((10, 1), (59.999, 2), (60, 4)), {})
    assert_areas(run_job((20, 8), (120, 16)), {0: 11})
    assert_areas(run_job((30, 32), (61, 64), (180, 128)), {0: 11, 60: 68})
    assert_areas(console.read(), {0: 43, 60: 68, 120: 16, 180: 128})


@pytest.mark.parametrize(("max_lead", "areas"), [(None, {0: 1}), (MINUTE, {0: 7})])
def test_future_event_time_closes_all_windows_unless_clamped(
    spark, folder, feed, runner, max_lead, areas
):
    rollup = flatten_window(rollups.message_rollup(feed.stream(), max_lead=max_lead))
    for second, area, arrival in [
        (10, 1, 10),
        (10**8, 2, 20),
        (30, 4, 30),
        (200, 8, 200),
    ]:
        (message,) = make_messages([payload(second, livingArea=area)])
        feed.add([{**message, "arrived_at": utc_time(arrival)}])
        await_all(runner.append("windows", rollup, f"{folder}/windows"))
    assert_areas(read_table_or_empty(spark, f"{folder}/windows", rollup.schema), areas)


def test_batch_failure_after_write_creates_no_duplicates(spark, folder, feed, runner):
    index = FolderIndex(spark, f"{folder}/index")

    class FailAfterWriteIndex:
        def upsert(self, documents, batch):
            index.upsert(documents, batch)
            if not index.read().isEmpty():
                raise ConnectionError("no answer from the index")

    send(feed, (10, 1), (70, 2), (300, 4))
    rollup = rollups.message_rollup(feed.stream())
    with pytest.raises(StreamingQueryException, match="no answer"):
        await_all(rollups.start_indexer(rollup, FailAfterWriteIndex(), runner))
    await_all(rollups.start_indexer(rollup, index, runner))
    assert_areas(flatten_documents(index.read()), {0: 1, 60: 2})


def test_sink_failure_stops_other_queries(folder, feed):
    def fail_batch(batch_df, batch_id):
        raise OSError("the disk is full")

    send(feed, (0, 1))
    interval_runner = StreamRunner(f"{folder}/checkpoints", every=MINUTE)
    healthy_query = interval_runner.append("copy", feed.stream(), f"{folder}/copy")
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_all(
            healthy_query,
            interval_runner.each_batch("failing", feed.stream(), fail_batch),
        )
    assert not healthy_query.isActive


def test_stop_event_terminates_long_running_queries(folder, feed):
    interval_runner = StreamRunner(f"{folder}/checkpoints", every=MINUTE)
    query = interval_runner.append("copy", feed.stream(), f"{folder}/copy")
    stop = threading.Event()
    threading.Timer(1, stop.set).start()
    await_all(query, stop=stop)
    assert not query.isActive


def test_retried_message_is_deduplicated_across_runs(spark, folder, feed, runner):
    rollup = flatten_window(rollups.deduplicated_rollup(feed.stream()))
    for events in ([(10, 1), (10, 1), (20, 2)], [(10, 1), (10, 4), (200, 8)]):
        send(feed, *events)
        await_all(runner.append("windows", rollup, f"{folder}/windows"))
    assert_areas(read_table_or_empty(spark, f"{folder}/windows", rollup.schema), {0: 7})


def test_console_does_not_truncate_values(spark, folder, capsys):
    result = spark.range(1).select(F.lit("x" * 80).alias("city"))
    ConsoleView(spark, folder, result.schema).write(result, "first")
    assert "x" * 80 in capsys.readouterr().out


@pytest.mark.parametrize(("preview", "shown"), [(None, 250), (3, 3)])
def test_console_prints_all_rows_unless_preview_is_set(
    spark, folder, capsys, preview, shown
):
    result = spark.range(250).select(F.concat(F.lit("city-"), "id").alias("name"))
    ConsoleView(spark, folder, result.schema, preview).write(result, "first")
    assert capsys.readouterr().out.count("\ncity-") == shown


def test_new_windows_do_not_rewrite_existing_index_files(spark, folder, feed, runner):
    index = FolderIndex(spark, f"{folder}/index")

    def run_and_list_files(runner: StreamRunner) -> set[Path]:
        await_all(
            rollups.start_indexer(rollups.message_rollup(feed.stream()), index, runner)
        )
        return set(Path(folder, "index").rglob("*.parquet"))

    send(feed, (10, 1), (200, 2))
    initial_files = run_and_list_files(runner)
    send(feed, (400, 4))
    assert set() < initial_files < run_and_list_files(runner)
    run_and_list_files(StreamRunner(f"{folder}/replay"))
    assert_areas(flatten_documents(index.read()), {0: 1, 180: 2})


def test_closed_windows_are_evicted_from_state(folder, feed, runner):
    send(feed, *((60 * minute, 1) for minute in range(10)))
    query = runner.append(
        "windows", rollups.message_rollup(feed.stream()), f"{folder}/windows"
    )
    await_all(query)
    states = [progress.stateOperators[0] for progress in query.recentProgress]
    assert sum(state.numRowsUpdated - state.numRowsRemoved for state in states) == 2


def test_windows_of_any_size_are_epoch_aligned(spark, folder, feed, runner):
    send(feed, (0, 1), (500, 2))
    rollup = flatten_window(
        rollups.message_rollup(feed.stream(), timedelta(seconds=11))
    )
    await_all(runner.append("windows", rollup, f"{folder}/windows"))
    assert_areas(
        read_table_or_empty(spark, f"{folder}/windows", rollup.schema),
        {-(NEW_YEAR_MS // 1000 % 11): 1},
    )


def test_starting_query_preserves_session_config(spark, folder, feed, runner):
    conf_before = spark.conf.getAll
    await_all(runner.append("copy", feed.stream(), f"{folder}/copy"))
    assert spark.conf.getAll == conf_before
