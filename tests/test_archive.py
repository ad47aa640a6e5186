"""Tests for the archive under restarts, replays and reruns. Malformed messages are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from homefeed.operators.archive import (
    event_counts,
    minute_rollup,
    find_unarchived_messages,
)
from homefeed.plans import archive as plans
from homefeed.sinks import listing_table
from homefeed.sinks.archive import CommitLog, RawArchive, read_partitioned_lines
from homefeed.sinks.archive_rollup import ArchiveRollup
from homefeed.sinks.listing_table import ListingTable
from homefeed.sinks.versions import LogStructuredTable
from homefeed.sources.archive_files import read_archive_files
from homefeed.streaming import flow
from homefeed.streaming.runner import StreamRunner, await_all
from tests.compare import assert_rows, counted_work, get_file_mtimes
from tests.tables import (
    StreamSource,
    utc_time,
    make_df,
    make_messages,
    naive_time,
    payload,
    write_tables,
)


@pytest.fixture
def archive(spark, folder):
    return RawArchive(spark, f"{folder}/archive")


def lines_of(path: str, *texts: str) -> list[dict]:
    return [
        {"file_path": path, "line_no": n, "line": text}
        for n, text in enumerate(texts, 1)
    ]


def test_restart_does_not_lose_or_duplicate_messages(spark, folder, archive):
    source = StreamSource(spark, folder, "topic_messages")
    runner = StreamRunner(f"{folder}/checkpoints")
    for messages in (
        make_messages([b'{"a":\r\n1}', b"\xff"]),
        make_messages([b"[]", None], 2),
    ):
        source.add(messages)
        await_all(flow.start_archiver(source.stream(), archive, runner))
    assert_rows(archive.lines(), [(2024, 1, 1, '{"a":  1}'), (2024, 1, 1, "[]")])
    assert_rows(
        archive.rejects().select("msg_offset", "verdict", "payload"),
        [(1, "not_utf8", b"\xff"), (3, "missing", None)],
    )


def test_replayed_batch_overwrites_previous_attempt(spark, archive):
    messages = make_df(spark, "topic_messages", make_messages([b"1", b"1"]))
    for batch in ("first", "second", "second"):
        archive.write(messages, batch)
    assert archive.lines().count() == 4


def test_resumed_archiver_uses_own_committed_offsets_on_second_run(
    spark, folder, archive
):
    source = StreamSource(spark, folder, "topic_messages")
    source.add(make_messages([b"0", b"1", b"2", b"3"]))
    commit = {"group_name": "archiver", "msg_partition": 0, "committed_at": utc_time(0)}
    legacy_commits = make_df(spark, "offset_commits", [{**commit, "next_offset": 2}])
    log = CommitLog(spark, f"{folder}/commits", "archiver")
    for run in ("first", "second"):
        offsets = flow.get_resume_offsets(log, legacy_commits)
        runner = StreamRunner(f"{folder}/{run}")
        await_all(flow.resume_archiver(source.stream(), offsets, archive, log, runner))
    assert_rows(archive.lines().select("line"), [("2",), ("3",)])
    assert_rows(log.read().select("next_offset", "messages"), [(4, 2)])


def test_compaction_is_idempotent(spark, folder):
    lines = lines_of("/raw/2023/12/1/a.json", "1", '{"cut') + lines_of(
        "/raw/2023/12/2/b", "1", "2"
    )
    data_dir = write_tables(f"{folder}/tables", archive_lines=lines)
    for _ in range(2):
        plans.archive_compaction(spark, data_dir, folder)
    compacted = read_partitioned_lines(spark, f"{folder}/archive")
    assert_rows(compacted, [(2023, 12, 1, "1"), (2023, 12, 2, "2")])
    malformed = spark.read.parquet(f"{folder}/broken").select("file_path", "line_no")
    assert_rows(malformed, [("/raw/2023/12/1/a.json", 2)])


@pytest.mark.parametrize("few_are_loaded", [True, False])
def test_each_file_is_loaded_once(spark, folder, monkeypatch, few_are_loaded):
    monkeypatch.setattr(listing_table, "is_small", lambda files: few_are_loaded)
    first = lines_of("/raw/2024/1/1/a.json", payload(0).decode(), "{}")
    second = lines_of("/raw/2024/1/1/b.json", payload(0).decode())
    table = ListingTable(spark, folder)
    for lines in (first, first + second, first + second):
        table.load(make_df(spark, "archive_lines", lines))
    expected = [
        (lines[0]["file_path"], load_no)
        for load_no, lines in enumerate((first, second), 1)
    ]
    assert_rows(table.listings().select("file_path", "load_no"), expected)
    assert_rows(table.quarantine().select("line", "load_no"), [("{}", 1)])


def test_retry_overwrites_failed_load(spark, folder, monkeypatch):
    def failing_add(table, df, batch):
        raise ConnectionError

    lines = make_df(
        spark, "archive_lines", lines_of("/raw/2024/1/1/a", payload(0).decode(), "{}")
    )
    table = ListingTable(spark, folder)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(LogStructuredTable, "add", failing_add)
        table.load(lines)
    assert table.load(lines) == 1
    assert (table.listings().count(), table.quarantine().count()) == (1, 1)


def test_unarchived_messages_are_written_to_repair_table(spark, folder):
    archived = payload(0, zpid=1)
    missing = payload(0, zpid=2)
    data_dir = write_tables(
        f"{folder}/tables",
        topic_messages=make_messages([archived, missing, missing]),
        archive_lines=lines_of(
            "/raw/2024/1/1/a.json", archived.decode().replace(" ", "")
        ),
    )
    plans.archive_topic_reconcile(spark, data_dir, folder)
    repair = spark.read.parquet(f"{folder}/repair")
    assert_rows(repair.select("msg_offset", "payload"), [(1, missing), (2, missing)])


def test_skew_handling_does_not_lose_or_add_messages(spark):
    archived, missing, unique = (payload(0, zpid=zpid) for zpid in (1, 2, 3))
    messages = make_df(
        spark,
        "topic_messages",
        make_messages([archived] * 9 + [missing] * 9 + [unique]),
    )
    lines = make_df(
        spark, "archive_lines", lines_of("/raw/2024/1/1/a.json", archived.decode())
    )
    repair = find_unarchived_messages(messages, event_counts(lines, messages), flood=2)
    assert_rows(repair.select("msg_offset"), [(offset,) for offset in range(9, 19)])


def test_legacy_archive_files_are_read_as_numbered_lines(spark, folder):
    day_dir = Path(folder, "2023/12/1")
    day_dir.mkdir(parents=True)
    (day_dir / "a.json").write_bytes(b'{}\r\n\n{"cut\n')
    expected = lines_of("/raw/2023/12/1/a.json", "{}", "", '{"cut')
    assert_rows(
        read_archive_files(spark, folder), [tuple(line.values()) for line in expected]
    )


def test_compaction_preserves_carriage_returns_and_counts_input_duplicates(
    spark, folder
):
    lines = lines_of("/raw/2023/12/1/a", "[1,\r2]\r", "[1, 2] ", "[1, 2] ", "{")
    data_dir = write_tables(
        f"{folder}/in", archive_lines=lines + lines_of("/raw/2023/12/2/b", "[1, 2] ")
    )
    report = plans.archive_compaction(spark, data_dir, folder).drop(
        "day", "files_before"
    )
    assert_rows(report, [(4, 1, 1, 2), (1, 0, 1, 0)])
    assert_rows(
        read_partitioned_lines(spark, f"{folder}/archive").select("line"),
        [("[1,\r2]\r",), ("[1, 2] ",)],
    )


def get_part_file_mtimes(folder: str) -> dict[Path, int]:
    return get_file_mtimes(folder, "part-*")


def test_lifecycle_ingests_compacts_rolls_up_and_reconciles_archive(spark, folder):
    first, second = (
        payload(seconds, zpid=1, city="A", bedrooms=2) for seconds in (0, 90)
    )
    payloads_by_day = {
        0: [first, first, b"ping"],
        1: [first],
        7: [first, second],
        14: [b"[]"],
    }
    arrivals = [
        (day, content)
        for day, contents in payloads_by_day.items()
        for content in contents
    ]
    messages = [
        message | {"arrived_at": utc_time(day * 86_400)}
        for message, (day, _) in zip(
            make_messages(content for _, content in arrivals), arrivals
        )
    ]
    data_dir = write_tables(f"{folder}/in", topic_messages=messages)
    expected = [
        (date(2024, 1, 1), 3, 1, 1, 1, 2, 4, 0),
        (date(2024, 1, 2), 1, 0, 1, 0, 0, None, 0),
        (date(2024, 1, 8), 2, 0, 1, 1, 0, None, 0),
        (date(2024, 1, 15), 1, 0, 0, 1, 0, None, 0),
    ]
    assert_rows(plans.archive_lifecycle_job(spark, data_dir, folder), expected)
    mtimes = get_part_file_mtimes(f"{folder}/archive/kind=lines")
    assert not any("batch=" in str(file) for file in mtimes)
    assert_rows(plans.archive_lifecycle_job(spark, data_dir, folder), expected)
    assert get_part_file_mtimes(f"{folder}/archive/kind=lines") == mtimes


def test_lifecycle_reuses_reconciliation_for_daily_totals(spark, folder):
    messages = make_messages(payload(0, zpid=zpid) for zpid in range(500))
    data_dir = write_tables(f"{folder}/in", topic_messages=messages)
    with counted_work(spark) as metrics:
        report = plans.archive_lifecycle_job(spark, data_dir, folder)
        assert_rows(report, [(date(2024, 1, 1), 500, 0, 0, 500, 1, None, 0)])
    assert 500 < metrics["rows_read"] < 12 * 500


def test_lifecycle_counts_all_messages_but_reports_only_events_as_missing(
    spark, folder, archive
):
    retracted = [payload(0, zpid=1, brokerName="A")] * 2 + [payload(0, brokerName="A")]
    others = [payload(0, zpid=2), b'{"zpid": 3}', b"[]", b"", None]
    data_dir = write_tables(
        f"{folder}/in", topic_messages=make_messages(retracted + others)
    )
    plans.archive_lifecycle_job(spark, data_dir, folder)
    archive.retract("A")
    report = plans.archive_lifecycle_job(spark, data_dir, folder)
    assert_rows(report, [(date(2024, 1, 1), 8, 2, 1, 3, 1, None, 1)])


def test_crash_recovery_computes_days_once_and_reports_emptied_days(spark, folder):
    broker_line = '{"brokerName": "A"}'
    lines = lines_of("/raw/2024/1/1/x", broker_line, broker_line)
    lines += lines_of("/raw/2024/1/2/y", *map(str, range(100, 600)))
    lines += lines_of("elsewhere", "100", "", None)
    data_dir = write_tables(f"{folder}/in", archive_lines=lines)
    days = (date(2024, 1, 1), date(2024, 1, 2), None)
    totals = {
        "refused": [(2, 38), (500, 1500), (3, 3)],
        "retracted": [(0, 0), (500, 1500), (3, 3)],
        "compacted": [(0, 0), (500, 1500), (0, 0)],
    }
    expected = [
        (stage, day, *counts)
        for stage in totals
        for day, counts in zip(days, totals[stage])
    ]
    with counted_work(spark) as metrics:
        assert_rows(plans.archive_crash_recovery(spark, data_dir, folder), expected)
    assert 500 < metrics["rows_read"] < 15 * 500


def test_broker_retraction_rewrites_only_affected_data(spark, folder, archive):
    def make_line(seconds: float, broker: str, bedrooms: int) -> str:
        return payload(seconds, brokerName=broker, bedrooms=bedrooms).decode()

    day = 86_400
    retained = [
        make_line(1, "B", 2),
        make_line(1, "B", 2),
        make_line(70, "a", 4),
        "",
        '{"brokerName": "A"',
    ]
    lines = lines_of(
        "/raw/2024/1/1/x",
        make_line(0, "A", 1),
        make_line(0, "A", 1),
        '{"brokerName": "A"}',
        *retained,
    )
    lines += lines_of("/raw/2024/1/2/y", make_line(day, "A", 8)) + lines_of(
        "elsewhere", make_line(0, "A", 3)
    )
    lines += lines_of("/raw/2024/1/3/z", make_line(2 * day, "B", 16))
    data_dir = write_tables(f"{folder}/in", archive_lines=lines)
    changes = plans.broker_retraction_job(spark, data_dir, folder)
    assert_rows(
        changes.select(
            "window_start", "action", "removed_lines", "listing_count", "total_bedrooms"
        ),
        [(naive_time(0), "updated", 3, 1, 2), (naive_time(day), "deleted", 1, 0, None)],
    )
    assert_rows(
        archive.lines(),
        [
            *((2024, 1, 1, text) for text in retained),
            (2024, 1, 3, make_line(2 * day, "B", 16)),
        ],
    )
    stored = ArchiveRollup(spark, f"{folder}/rollup").read()
    assert_rows(stored, minute_rollup(archive.lines()).collect())

    mtimes = get_part_file_mtimes(folder)
    assert any("day=3/batch=former" in str(file) for file in mtimes)
    assert plans.broker_retraction_job(spark, data_dir, folder).isEmpty()
    assert get_part_file_mtimes(folder) == mtimes
