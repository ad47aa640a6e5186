"""Tests for the archive under concurrent writers, crashes, compaction and expiry.

All lines are synthetic, and all failures and file corruption are simulated.
"""

import shutil
import time
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from homefeed import storage
from homefeed.functions.times import MINUTE
from homefeed.operators.archive import decode_lines, is_from_broker, minute_rollup
from homefeed.operators.bloom import apply_bloom_filter
from homefeed.sinks import retention
from homefeed.sinks.archive import RawArchive, read_partitioned_lines
from homefeed.sinks.archive_rollup import ArchiveRollup
from homefeed.sinks.journal import RewriteJournal, PartitionReplacement
from homefeed.sinks.lease import Lease, LeaseError
from homefeed.sinks.retention import ArchiveSummary, expire_days
from homefeed.streaming.flow import start_archiver
from homefeed.streaming.runner import StreamRunner
from tests.compare import assert_rows, counted_work, get_file_mtimes
from tests.tables import StreamSource, make_messages, naive_time, payload

SHORT_LEASE_DURATION = timedelta(seconds=2)


def line(seconds: float, broker: str = "B", bedrooms: int = 1) -> str:
    return payload(
        seconds, brokerName=broker, bedrooms=bedrooms, price=bedrooms
    ).decode()


def take_in(
    spark, archive: RawArchive, batch: str, lines_by_day: dict[int | None, list[str]]
) -> None:
    rows = [
        (text, day and date(2024, 1, day))
        for day, texts in lines_by_day.items()
        for text in texts
    ]
    archive.take_in(spark.createDataFrame(rows, "line string, date date"), batch)


def assert_days(lines, lines_by_day: dict[int | None, list[str]]) -> None:
    expected = [(day, text) for day, texts in lines_by_day.items() for text in texts]
    assert_rows(lines.select("day", "line"), expected)


def fail(*arguments, **options):
    raise ConnectionError


@pytest.fixture
def path(folder):
    return f"{folder}/archive"


@pytest.fixture
def archive(spark, path):
    return RawArchive(spark, path)


def test_running_archiver_locks_out_other_writers(spark, folder, path, archive):
    source = StreamSource(spark, folder, "topic_messages")
    source.add(make_messages([line(0, "A").encode()] * 2))
    archiver = start_archiver(
        source.stream(), archive, StreamRunner(f"{folder}/one", MINUTE)
    )
    while not archiver.lastProgress:
        archiver.awaitTermination(0.1)
    other_writer = RawArchive(spark, path)
    mtimes = get_file_mtimes(f"{path}/kind=lines")
    for write in (
        other_writer.compact,
        other_writer.recover,
        lambda: other_writer.retract("A"),
        lambda: ArchiveRollup(spark, f"{folder}/rollup").retract(other_writer, "A"),
        lambda: expire_days(
            other_writer, ArchiveSummary(spark, f"{folder}/summary"), date.max
        ),
        lambda: start_archiver(
            source.stream(), other_writer, StreamRunner(f"{folder}/two")
        ),
    ):
        with pytest.raises(LeaseError, match="held by the archiver"):
            write()
    assert get_file_mtimes(f"{path}/kind=lines") == mtimes

    archiver.stop()
    assert_rows(other_writer.compact(), [(2024, 1, 1, 1, 0)])
    assert not get_file_mtimes(f"{path}/_lease")


def test_active_holder_renews_lease_past_its_duration(spark, folder):
    with Lease(spark, folder, "first", SHORT_LEASE_DURATION) as lease:
        time.sleep(1.5 * SHORT_LEASE_DURATION.total_seconds())
        lease.confirm()
        with pytest.raises(LeaseError, match="held by the first"):
            Lease(spark, folder, "second")


def test_lease_expires_without_heartbeat_and_fails_confirmation(
    spark, folder, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(Lease, "_keep", lambda lease: None)
        stale_lease = Lease(spark, folder, "first", SHORT_LEASE_DURATION)
    with pytest.raises(LeaseError, match="lapses in"):
        Lease(spark, folder, "second")
    time.sleep(SHORT_LEASE_DURATION.total_seconds() + 0.1)
    with Lease(spark, folder, "second"), pytest.raises(LeaseError, match="has lapsed"):
        stale_lease.confirm()


@pytest.mark.parametrize(
    "step", ["staging", "first table", "day dropped", "last record"]
)
def test_interrupted_retraction_loses_no_lines(
    spark, folder, path, archive, monkeypatch, step
):
    before = {
        1: [line(0, "A"), line(1)],
        2: [line(86_400, "A")],
        None: [line(2, "A"), line(3)],
    }
    after = {1: [line(1)], None: [line(3)]}
    rollup = ArchiveRollup(spark, f"{folder}/rollup")
    original_install = RewriteJournal.install
    take_in(spark, archive, "former", before)
    rollup.backfill(archive.lines())

    def drop_partition_and_fail(journal, change, emptied):
        if change.file_format == "text":
            shutil.rmtree(f"{path}/kind=lines/year=2024/month=1/day=1")
            fail()
        original_install(journal, change, emptied)

    failures = {
        "staging": (storage, "write_record", fail),
        "first table": (RewriteJournal, "install", fail),
        "day dropped": (RewriteJournal, "install", drop_partition_and_fail),
        "last record": (storage, "move_folder", fail),
    }
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(*failures[step])
        rollup.retract(archive, "A")

    is_committed = step != "staging"
    expected = after if is_committed else before
    copy_path = shutil.copytree(path, f"{folder}/elsewhere")
    reopened = RawArchive(spark, copy_path)
    assert_days(reopened.lines(), expected)
    assert reopened.recover() == is_committed
    assert_days(read_partitioned_lines(spark, f"{copy_path}/kind=lines"), expected)
    assert_rows(rollup.read(), minute_rollup(reopened.lines()).collect())

    mtimes = get_file_mtimes(copy_path)
    assert not reopened.recover()
    assert get_file_mtimes(copy_path) == mtimes


def test_archiver_recovers_interrupted_compaction_before_appending(
    spark, folder, path, archive, monkeypatch
):
    take_in(spark, archive, "former", {1: ["1", "1", "{"]})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RewriteJournal, "install", fail)
        archive.compact()
    source = StreamSource(spark, folder, "topic_messages")
    reopened = RawArchive(spark, path)
    source.add(make_messages([b"2"]))
    start_archiver(
        source.stream(), reopened, StreamRunner(f"{folder}/checkpoints")
    ).awaitTermination()
    assert not reopened.recover()
    assert_days(reopened.lines(), {1: ["1", "2"]})
    assert_rows(
        reopened.rejects().select("day", "verdict", "payload"), [(1, "not_json", b"{")]
    )


def test_recovery_installs_only_pending_tables(spark, path, archive, monkeypatch):
    def fail_on_lines_table(journal, change, emptied):
        (fail if change.table.endswith("kind=lines") else original_install)(
            journal, change, emptied
        )

    def get_installed_mtimes() -> dict:
        return get_file_mtimes(f"{path}/_index") | get_file_mtimes(
            f"{path}/kind=rejects"
        )

    original_install = RewriteJournal.install
    take_in(spark, archive, "former", {1: ["1", "1", "{"], None: ["1", "2"]})
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RewriteJournal, "install", fail_on_lines_table)
        archive.compact()
    mtimes = get_installed_mtimes()
    assert RawArchive(spark, path).recover()
    assert mtimes and get_installed_mtimes() == mtimes
    assert_days(
        read_partitioned_lines(spark, f"{path}/kind=lines"), {1: ["1"], None: ["2"]}
    )


def test_compaction_reads_text_only_from_changed_partitions(spark, path, archive):
    take_in(
        spark,
        archive,
        "first",
        {2: [line(0), "[]"], 3: [line(1), line(2)], None: ["7", "8"]},
    )
    archive.compact()
    (unchanged_file,) = Path(path, "kind=lines/year=2024/month=1/day=2").glob("part-*")
    original_bytes = unchanged_file.read_bytes()
    # Force a checksum mismatch so that any read of this file fails.
    unchanged_file.write_bytes(original_bytes.upper())

    take_in(
        spark,
        archive,
        "second",
        {1: [line(1), "7"], 4: [line(0), "[]", line(9), line(9), ""]},
    )
    report = RawArchive(spark, path).compact().drop("year", "month")
    assert_rows(report, [(1, 0, 0), (3, 1, 0), (4, 3, 1), (None, 1, 0)])
    unchanged_file.write_bytes(original_bytes)
    expected = {
        1: [line(1), "7"],
        2: [line(0), "[]"],
        3: [line(2)],
        4: [line(9)],
        None: ["8"],
    }
    assert_days(archive.lines(), expected)
    assert archive.compact().isEmpty()


def test_compaction_avoids_extra_scans_for_table_size_or_days(spark, archive):
    take_in(spark, archive, "first", {1: [line(0)]})
    archive.compact()
    take_in(spark, archive, "second", {2: [line(n) for n in range(500)], None: ["7"]})
    with counted_work(spark) as metrics:
        report = archive.compact()
    assert_rows(report, [(2024, 1, 2, 1, 0), (None, None, None, 0, 0)])
    assert 500 < metrics["rows_read"] < 9 * 500


def test_compaction_report_omits_empty_days(spark, archive):
    take_in(spark, archive, "first", {1: [line(0, "A")], None: [line(1, "A")]})
    archive.retract("A")
    assert archive.compact().isEmpty()
    assert archive.lines().isEmpty()


def test_rewrite_writes_rows_in_sort_order(spark, folder):
    df = spark.range(100).select((-F.col("id")).alias("key"), F.lit(1).alias("tier"))
    RewriteJournal(spark, folder).rewrite(
        PartitionReplacement(f"{folder}/table", ["tier=1"], df, order=["key"])
    )
    stored = spark.read.parquet(f"{folder}/table").collect()
    assert [row.key for row in stored] == list(range(-99, 1))


def test_rewrites_preserve_archive_compression(spark, path, monkeypatch):
    def get_file_extensions() -> set[str]:
        return {file.suffix for file in Path(path).glob("kind=*/**/part-*")}

    archive = RawArchive(spark, path, "gzip")
    take_in(spark, archive, "former", {1: [line(0, "A"), line(1), line(1), "{"]})
    assert get_file_extensions() == {".gz"}
    archive.compact()
    assert get_file_extensions() == {".gz"}
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(RewriteJournal, "install", fail)
        archive.retract("A")
    assert RawArchive(spark, path).recover()
    assert get_file_extensions() == {".gz"}
    assert_days(archive.lines(), {1: [line(1)]})


def test_line_reingested_after_retraction_is_not_a_duplicate(spark, archive):
    take_in(spark, archive, "first", {1: [line(0, "A"), line(1)], 2: [line(2, "A")]})
    archive.compact()
    assert archive.retract("A") == [f"year=2024/month=1/day={day}" for day in (1, 2)]
    take_in(spark, archive, "second", {3: [line(0, "A"), line(1), line(2, "A")]})
    archive.compact()
    assert_days(archive.lines(), {1: [line(1)], 3: [line(0, "A"), line(2, "A")]})


@pytest.mark.parametrize("broker", ["Añil", "100.0", "true", "", '{"a":1}'])
def test_broker_filter_matches_any_json_representation(spark, broker):
    names = [
        '"Añil"',
        '"A\\u00f1il"',
        '"Añil "',
        "1e2",
        "true",
        '""',
        '{ "a" : 1 }',
        "null",
    ]
    texts = [f'{{"brokerName": {name}, "city": "Añil"}}' for name in names]
    texts.append('{"brokerName": "Añil"')
    lines = decode_lines(
        spark.createDataFrame(zip(texts), "line string"), ["broker_name"]
    )
    expected = lines.filter(F.col("broker_name") == broker).collect()
    assert expected
    assert_rows(lines.filter(is_from_broker(F.col("line"), broker)), expected)


@pytest.mark.parametrize(
    ("most_words", "most_passing"), [(1 << 20, 2_000), (16, 200_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, most_words, most_passing
):
    keys = spark.range(10_000)
    df = spark.range(210_000)
    filtered = apply_bloom_filter(df, keys, "id", most_words)
    assert filtered.filter("id < 10000").count() == 10_000
    assert filtered.filter("id >= 10000").count() <= most_passing


RETENTION_LINES_BY_DAY = {
    1: [line(0), line(0), line(10, bedrooms=2), "cut off {"],
    2: [line(0), line(20, bedrooms=4)],
    3: [line(20, bedrooms=4), line(30, "A", 9), line(70)],
    None: [line(10, bedrooms=2), line(80)],
}


def assert_rollup_metrics(
    summary: ArchiveSummary, archive: RawArchive, expired_count: int
) -> None:
    metrics = summary.rollup(archive.lines()).drop(
        "city", "total_living_area", "average_zestimate"
    )
    assert_rows(
        metrics,
        [
            (naive_time(0), expired_count, 4 - expired_count, 4.0, 16),
            (naive_time(60), 0, 2, 1.0, 2),
        ],
    )


def test_expiry_preserves_metrics_and_retained_partitions(spark, folder, path, archive):
    summary = ArchiveSummary(spark, f"{folder}/summary")
    take_in(spark, archive, "former", RETENTION_LINES_BY_DAY)
    retained_mtimes = get_file_mtimes(f"{path}/kind=lines/year=2024/month=1/day=3")
    for day, expired_count in [(1, 0), (2, 2), (3, 3), (2, 3)]:
        assert expire_days(archive, summary, date(2024, 1, day)) == []
        assert_rollup_metrics(summary, archive, expired_count)
    assert get_file_mtimes(f"{path}/kind=lines/year=2024") == retained_mtimes
    assert_days(
        archive.lines(),
        {3: RETENTION_LINES_BY_DAY[3], None: RETENTION_LINES_BY_DAY[None]},
    )

    take_in(spark, archive, "uploaded-again", {9: [line(0)]})
    assert_rollup_metrics(summary, archive, 3)
    rollup = ArchiveRollup(spark, f"{folder}/rollup", summary)
    rollup.backfill(archive.lines())
    assert_rows(
        rollup.retract(archive, "A").select("listing_count", "total_bedrooms"), [(3, 7)]
    )


@pytest.mark.parametrize(
    "failing",
    [(retention, "_by_minute"), (RawArchive, "discard")],
    ids=["summing", "deleting"],
)
def test_interrupted_expiry_does_not_lose_or_double_count_lines(
    spark, folder, archive, monkeypatch, failing
):
    summary = ArchiveSummary(spark, f"{folder}/summary")
    take_in(spark, archive, "former", RETENTION_LINES_BY_DAY)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(*failing, fail)
        expire_days(archive, summary, date(2024, 1, 3))
    assert_days(archive.lines(), RETENTION_LINES_BY_DAY)
    expire_days(archive, summary, date(2024, 1, 3))
    assert_rollup_metrics(summary, archive, 3)


def test_partitions_with_files_from_another_run_are_summarized_but_not_deleted(
    spark, folder, path, archive
):
    summary = ArchiveSummary(spark, f"{folder}/summary")
    take_in(spark, archive, "former", RETENTION_LINES_BY_DAY)
    take_in(spark, RawArchive(spark, path), "foreign", {2: [line(0)]})
    partition_paths = [
        f"{path}/kind=lines/year=2024/month=1/day={day}" for day in (1, 2)
    ]
    mtimes = get_file_mtimes(f"{path}/kind=lines")
    assert (
        expire_days(RawArchive(spark, path), summary, date(2024, 1, 3))
        == partition_paths
    )
    assert get_file_mtimes(f"{path}/kind=lines") == mtimes
    assert expire_days(archive, summary, date(2024, 1, 3)) == partition_paths[1:]
    assert_rollup_metrics(summary, archive, 3)
