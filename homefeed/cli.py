"""Command-line interface: `python -m homefeed <command>`.

A TOPIC is kafka://host:port[,host:port]/name or a folder. An INDEX is es://host:port/name or a
folder. Streaming commands process the available data and exit, or run continuously with --every.
"""

import argparse
import inspect
import logging
import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from homefeed.functions.listing_fields import LINK_BASE
from homefeed.operators.messages import TIME_UNITS
from homefeed.operators.publishing import drafts_to_messages
from homefeed.plans import catalog
from homefeed.schema import TABLE_SCHEMAS
from homefeed.session import build_session
from homefeed.sinks.archive import CommitLog, RawArchive
from homefeed.sinks.archive_rollup import ArchiveRollup
from homefeed.sinks.console import ConsoleView, print_rows
from homefeed.sinks.index import open_index
from homefeed.sinks.lease import LeaseError
from homefeed.sinks.retention import ArchiveSummary, expire_days
from homefeed.sinks.tables import write_table
from homefeed.sources import synthetic
from homefeed.sources.archive_files import read_archive_files
from homefeed.sources.tables import stream_parquet
from homefeed.sources.topics import KafkaTopic, open_topic
from homefeed.streaming import flow, rollups
from homefeed.streaming.late_rows import LateRowsLog
from homefeed.streaming.ledger import LossLedger
from homefeed.streaming.rollup_job import RollupJob
from homefeed.streaming.runner import StreamRunner, await_all
from homefeed.streaming.stamps import CheckpointMismatch


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, plan in sorted(catalog().items()):
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("homefeed").setLevel(logging.INFO)
    spark = build_session(options.master)
    with _log_late_rows(spark, options):
        try:
            queries = options.start(spark, options)
        except (CheckpointMismatch, LeaseError) as error:
            raise SystemExit(f"refused: {error}") from None
        with _shutdown_event() as stop_event:
            await_all(*queries, stop=stop_event)


def _log_late_rows(
    spark: SparkSession, options: argparse.Namespace
) -> AbstractContextManager:
    if options.command not in ("rollup", "flow"):
        return nullcontext()
    return LateRowsLog(spark, f"{options.checkpoints}/late-rows").listening()


@contextmanager
def _shutdown_event() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM, so signals don't interrupt Spark calls."""
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set()) for sig in signals
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)


def _run(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    plan = catalog()[options.plan]
    writes_tables = "out_dir" in inspect.signature(plan).parameters
    if options.out and not writes_tables:
        raise SystemExit(
            f"{options.plan} stores no tables; use --result to keep its rows"
        )
    result = plan(
        spark, options.data, **({"out_dir": options.out} if options.out else {})
    )
    if options.result:
        result = write_table(result, options.result)
    result.show(options.rows, truncate=False)
    return []


def _store(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    if options.topic:
        table_name = "topic_messages"
        df = open_topic(options.topic).read(spark)
    else:
        table_name = "archive_lines"
        df = read_archive_files(spark, options.old_archive)
    write_table(df, f"{options.data}/{table_name}.parquet")
    return []


def _publish(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    messages = _outgoing_messages(spark, options)
    topic = open_topic(options.topic)
    if messages.isStreaming:
        return [flow.start_publisher(messages, topic, _runner(options))]
    topic.publish(messages)
    return []


def _archive(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    topic = open_topic(options.topic)
    archive = _writable_archive(spark, options)
    if not options.commits:
        return [flow.start_archiver(topic.stream(spark), archive, _runner(options))]
    log = CommitLog(spark, f"{options.archive}/commits", options.group)
    previous_commits = spark.read.schema(TABLE_SCHEMAS["offset_commits"]).parquet(
        options.commits
    )
    offsets = flow.get_resume_offsets(log, previous_commits)
    if options.partitions and isinstance(topic, KafkaTopic):
        topic = topic.starting_at(offsets, options.partitions)
    return [
        flow.resume_archiver(
            topic.stream(spark), offsets, archive, log, _runner(options)
        )
    ]


def _rollup(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    messages = open_topic(options.topic).stream(spark)
    return _rollup_job(spark, options).start(messages, _runner(options))


def _print(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    messages = open_topic(options.topic).stream(spark)
    return [flow.start_printer(messages, _runner(options), options.rows)]


def _flow(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    return flow.start_flow(
        _outgoing_messages(spark, options),
        open_topic(options.topic),
        _writable_archive(spark, options),
        _rollup_job(spark, options),
        _runner(options),
    )


def _ingest(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    messages = open_topic(options.topic).stream(spark)
    return [
        flow.start_ingest(
            messages, dict(options.rename), options.table, _runner(options)
        )
    ]


def _compact(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    print_rows(_writable_archive(spark, options).compact())
    return []


def _backfill(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    _archive_rollup(spark, options).backfill(RawArchive(spark, options.archive).lines())
    return []


def _retract(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    archive = _writable_archive(spark, options)
    print_rows(_archive_rollup(spark, options).retract(archive, options.broker))
    return []


def _recover(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    recovered = RawArchive(spark, options.archive).recover()
    print(
        "finished a rewrite that had broken off"
        if recovered
        else "the archive is whole"
    )
    return []


def _expire(spark: SparkSession, options: argparse.Namespace) -> list[StreamingQuery]:
    archive = RawArchive(spark, options.archive)
    summary = ArchiveSummary(spark, options.summary)
    for partition_dir in expire_days(archive, summary, options.before):
        print(partition_dir)
    return []


def _writable_archive(spark: SparkSession, options: argparse.Namespace) -> RawArchive:
    return RawArchive(spark, options.archive, options.compression)


def _archive_rollup(spark: SparkSession, options: argparse.Namespace) -> ArchiveRollup:
    summary = ArchiveSummary(spark, options.summary) if options.summary else None
    return ArchiveRollup(spark, options.table, summary)


def _rollup_job(spark: SparkSession, options: argparse.Namespace) -> RollupJob:
    settings = rollups.RollupSettings(
        options.window,
        options.lateness,
        options.time_unit,
        options.max_lead,
        dict(options.rename),
    )
    ledger = LossLedger(spark, options.ledger) if options.ledger else None
    return RollupJob(
        open_index(spark, options.index), _console(spark, options), settings, ledger
    )


def _runner(options: argparse.Namespace) -> StreamRunner:
    return StreamRunner(options.checkpoints, options.every)


def _console(spark: SparkSession, options: argparse.Namespace) -> ConsoleView | None:
    if options.no_console:
        return None
    state_dir = _runner(options).state_folder("console")
    return ConsoleView(spark, state_dir, rollups.CONSOLE_SCHEMA, options.rows)


def _outgoing_messages(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the messages to publish, from a stream of stored drafts or from synthetic drafts."""
    if options.drafts:
        drafts = stream_parquet(spark, options.drafts, TABLE_SCHEMAS["listing_drafts"])
        return drafts_to_messages(drafts, options.link_base)
    cities = spark.read.schema(TABLE_SCHEMAS["cities"]).parquet(options.cities)
    if options.every:
        drafts = synthetic.stream_drafts(cities, options.count, options.seed)
    else:
        start_time = datetime.now(UTC) - options.count * synthetic.STEP
        drafts = synthetic.generate_drafts(
            cities, options.count, options.seed, start_time
        )
    return drafts_to_messages(drafts, options.link_base)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_secondary_source(text: str) -> tuple[str, list[str]]:
    column, path = text.split("=", 1)
    return column, path.split("/")


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    display_args = make_parent_parser()
    display_args.add_argument(
        "--rows", type=int, help="print only this many rows of each batch"
    )

    stream_args = make_parent_parser()
    stream_args.add_argument("--topic", required=True)
    stream_args.add_argument(
        "--checkpoints", required=True, help="shared folder for the job's progress"
    )
    stream_args.add_argument(
        "--every", type=_seconds, metavar="SECONDS", help="pace of an endless run"
    )

    publish_args = make_parent_parser()
    publish_source = publish_args.add_mutually_exclusive_group(required=True)
    publish_source.add_argument("--drafts", help="Parquet drafts to publish")
    publish_source.add_argument(
        "--cities", help="Parquet city list; makes up listings in those cities"
    )
    publish_args.add_argument(
        "--count", type=int, default=1, help="made-up listings per batch"
    )
    publish_args.add_argument("--seed", type=int, default=42)
    publish_args.add_argument("--link-base", default=LINK_BASE)

    archive_args = make_parent_parser()
    archive_args.add_argument(
        "--archive", required=True, help="folder of the raw archive"
    )

    compression_args = make_parent_parser()
    compression_args.add_argument(
        "--compression",
        choices=("none", "gzip", "bzip2"),
        default="none",
        help="of archive files",
    )
    writer_parents = (archive_args, compression_args)

    index_args = make_parent_parser()
    index_args.add_argument("--index", required=True)
    index_args.add_argument(
        "--no-console", action="store_true", help="feed the index only"
    )
    index_args.add_argument("--window", type=_seconds, default="60", metavar="SECONDS")
    index_args.add_argument(
        "--lateness", type=_seconds, default="60", metavar="SECONDS"
    )
    index_args.add_argument("--time-unit", choices=sorted(TIME_UNITS), default="millis")
    index_args.add_argument(
        "--max-lead",
        type=_seconds,
        metavar="SECONDS",
        help="distrust clocks further ahead",
    )
    index_args.add_argument(
        "--ledger", help="folder in which to account for every message"
    )

    rename_args = make_parent_parser()
    rename_args.add_argument(
        "--rename",
        type=_parse_secondary_source,
        action="append",
        default=[],
        metavar="COLUMN=KEY[/INNER]",
        help="where to read a column in messages that lack its own key",
    )

    table_args = make_parent_parser()
    table_args.add_argument(
        "--table", required=True, help="folder of the Parquet table to keep"
    )

    summary_args = make_parent_parser()
    summary_args.add_argument(
        "--summary", help="folder of the summary, once days have expired"
    )

    parser = argparse.ArgumentParser(prog="homefeed", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name, handler, summary, *parents) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(start=handler)
        return subparser

    add_command("list", None, "list the ready-made plans")
    run_parser = add_command("run", _run, "run a plan over a folder of tables")
    run_parser.add_argument("--rows", type=int, default=20, help="rows to print")
    run_parser.add_argument("plan", choices=sorted(catalog()), metavar="PLAN")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument("--out", help="folder for the tables that the plan stores")
    run_parser.add_argument(
        "--result", help="write the result to this new Parquet table"
    )
    store_parser = add_command(
        "store", _store, "store a topic or an old archive as an input of the plans"
    )
    store_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    store_source = store_parser.add_mutually_exclusive_group(required=True)
    store_source.add_argument("--topic")
    store_source.add_argument(
        "--old-archive", help="folder of JSON-lines files in year/month/day"
    )

    add_command(
        "publish", _publish, "send listings to the topic", stream_args, publish_args
    )
    add_command(
        "print", _print, "print the topic's messages", stream_args, display_args
    )
    archive_parser = add_command(
        "archive",
        _archive,
        "archive the topic by arrival date",
        stream_args,
        *writer_parents,
    )
    archive_parser.add_argument(
        "--commits", help="Parquet offset commits to resume from"
    )
    archive_parser.add_argument(
        "--group", default="archiver", help="whose commits to resume from"
    )
    archive_parser.add_argument(
        "--partitions",
        type=int,
        help="how many the Kafka topic has; it then starts at the commits",
    )
    add_command(
        "compact",
        _compact,
        "drop an archive's repeated lines and merge its files",
        *writer_parents,
    )
    add_command(
        "recover",
        _recover,
        "finish a rewrite of an archive that broke off",
        archive_args,
    )
    expire_parser = add_command(
        "expire", _expire, "sum up old days and list them for deletion", archive_args
    )
    expire_parser.add_argument(
        "--summary", required=True, help="folder of the lasting summary"
    )
    expire_parser.add_argument(
        "--before", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    archive_rollup_parents = (archive_args, table_args, summary_args)
    add_command(
        "backfill",
        _backfill,
        "roll an archive up by minute and city",
        *archive_rollup_parents,
    )
    retract_parser = add_command(
        "retract",
        _retract,
        "take a broker out of an archive",
        *archive_rollup_parents,
        compression_args,
    )
    retract_parser.add_argument(
        "--broker", required=True, help="the exact name; its lines are deleted"
    )
    add_command(
        "ingest",
        _ingest,
        "append the topic to a typed table",
        stream_args,
        rename_args,
        table_args,
    )
    rollup_parents = (stream_args, index_args, rename_args, display_args)
    add_command("rollup", _rollup, "roll the topic up into the index", *rollup_parents)
    add_command(
        "flow",
        _flow,
        "publish, archive and roll up together",
        *rollup_parents,
        publish_args,
        *writer_parents,
    )
    return parser
