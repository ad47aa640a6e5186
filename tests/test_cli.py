"""CLI tests that use local directories in place of message brokers and a search server."""

import shutil

import pytest

from homefeed import cli
from homefeed.plans import catalog
from homefeed.sinks.archive import RawArchive
from homefeed.sinks.index import FolderIndex
from homefeed.sources.tables import read_table
from homefeed.sources.topics import FolderTopic
from homefeed.streaming.late_rows import LateRowsLog
from homefeed.streaming.ledger import LossLedger
from tests.compare import assert_rows
from tests.tables import make_df, make_messages, payload


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(command_line: str) -> str:
        cli.main(command_line.split())
        return capsys.readouterr().out

    return run_cli


def test_list_prints_every_plan(run):
    assert [line.partition(":")[0] for line in run("list").splitlines()] == sorted(
        catalog()
    )


def test_run_writes_result(spark, run, awkward_tables, folder):
    assert "draft_id" in run(
        f"run listing_url --data {awkward_tables} --result {folder}/links"
    )
    assert spark.read.parquet(f"{folder}/links").count() == 300


def test_out_option_is_rejected_when_plan_does_not_use_it(run, awkward_tables, folder):
    with pytest.raises(SystemExit, match="--result"):
        run(f"run listing_url --data {awkward_tables} --out {folder}")


def test_separate_jobs_share_a_topic(spark, run, awkward_tables, folder):
    job_args = f"--topic {folder}/topic --checkpoints {folder}/checkpoints"
    run(f"publish {job_args} --cities {awkward_tables}/cities.parquet --count 200")
    assert '"homeStatus":"FOR_SALE"' in run(f"print {job_args} --rows 1")
    run(f"archive {job_args} --archive {folder}/archive")
    assert "average_price" in run(f"rollup {job_args} --index {folder}/index")
    assert RawArchive(spark, f"{folder}/archive").lines().count() == 200
    assert not FolderIndex(spark, f"{folder}/index").read().isEmpty()
    run(f"store --topic {folder}/topic --data {folder}/tables")
    assert read_table(spark, f"{folder}/tables", "topic_messages").count() == 200


def test_flow_rerun_does_not_republish(spark, run, awkward_tables, folder):
    path_args = " ".join(
        f"--{name} {folder}/{name}" for name in ("topic", "archive", "index")
    )
    drafts_arg = f"--drafts {awkward_tables}/listing_drafts.parquet"
    for _ in range(2):
        run(
            f"flow {path_args} {drafts_arg} --checkpoints {folder}/checkpoints --no-console"
        )
    assert RawArchive(spark, f"{folder}/archive").lines().count() == 300


def test_rollup_and_ingest_read_renamed_fields(spark, run, folder):
    payloads = [payload(0, Town="A", rooms={"beds": 2}), payload(500)]
    FolderTopic(f"{folder}/topic").publish(
        make_df(spark, "topic_messages", make_messages(payloads))
    )
    job_args = f"--topic {folder}/topic --checkpoints {folder}/checkpoints"
    rename_args = "--rename city=Town --rename bedrooms=rooms/beds"
    run(f"rollup {job_args} {rename_args} --index {folder}/index --no-console")
    assert_rows(
        FolderIndex(spark, f"{folder}/index").read().select("city", "total_bedrooms"),
        [("A", 2)],
    )
    run(f"ingest {job_args} {rename_args} --table {folder}/table")
    assert_rows(
        spark.read.parquet(f"{folder}/table").select("city", "bedrooms"),
        [("A", 2), (None, None)],
    )


def test_flow_accepts_rollup_options_and_supports_archive_maintenance(
    spark, run, awkward_tables, folder
):
    path_args = " ".join(
        f"--{name} {folder}/{name}"
        for name in ("topic", "archive", "index", "checkpoints")
    )
    generator_args = f"--cities {awkward_tables}/cities.parquet --count 100"
    rollup_args = "--window 30 --lateness 5 --time-unit auto --max-lead 60"
    run(f"flow {path_args} {generator_args} --no-console {rollup_args}")
    window = FolderIndex(spark, f"{folder}/index").read().first().time_window
    assert (window.end_at - window.start_at).total_seconds() == 30

    archive_arg = f"--archive {folder}/archive"
    table_arg = f"--table {folder}/rollup"
    assert "repeated_lines" in run(f"compact {archive_arg}")
    run(f"backfill {archive_arg} {table_arg}")
    assert "removed_lines" in run(f"retract {archive_arg} {table_arg} --broker Nobody")
    assert (
        spark.read.parquet(f"{folder}/rollup").groupBy().sum("listing_count").first()[0]
        == 100
    )


def test_rollup_records_dropped_rows_and_rejects_changed_settings(spark, run, folder):
    path_args = " ".join(
        f"--{name} {folder}/{name}" for name in ("topic", "index", "ledger")
    )
    rollup_command = (
        f"rollup {path_args} --checkpoints {folder}/checkpoints --no-console"
    )
    for payloads in ([payload(0), payload(500), b"ping"], [payload(1)]):
        FolderTopic(f"{folder}/topic").publish(
            make_df(spark, "topic_messages", make_messages(payloads))
        )
        run(rollup_command)
    entries = LossLedger(spark, f"{folder}/ledger").entries()
    assert_rows(entries.groupBy().sum("unreadable", "late", "counted"), [(1, 1, 2)])
    dropped = LateRowsLog(spark, f"{folder}/checkpoints/late-rows").read()
    assert_rows(dropped.select("dropped_rows"), [(1,)])
    with pytest.raises(SystemExit, match="window_seconds 60.0, not 300.0"):
        run(f"{rollup_command} --window 300")


def test_expire_summarizes_and_lists_old_partitions(spark, run, folder):
    messages = make_df(spark, "topic_messages", make_messages([payload(0, bedrooms=3)]))
    RawArchive(spark, f"{folder}/archive").write(messages, "first")
    archive_arg = f"--archive {folder}/archive"
    summary_arg = f"--summary {folder}/summary"
    assert "whole" in run(f"recover {archive_arg}")
    assert run(f"expire {archive_arg} {summary_arg} --before 2024-01-01") == ""
    (partition_path,) = run(
        f"expire {archive_arg} {summary_arg} --before 2024-01-02"
    ).splitlines()
    assert partition_path == f"{folder}/archive/kind=lines/year=2024/month=1/day=1"
    shutil.rmtree(partition_path)
    run(f"backfill {archive_arg} {summary_arg} --table {folder}/rollup")
    assert_rows(spark.read.parquet(f"{folder}/rollup").select("total_bedrooms"), [(3,)])
