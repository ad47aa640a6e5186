"""Topic jobs (publisher, archiver, ingest and printer), run standalone or with the rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homefeed.operators.messages import KeyMap, decode_listings
from homefeed.operators.offsets import get_latest_commits, unread_messages
from homefeed.sinks.archive import CommitLog, RawArchive
from homefeed.sinks.console import print_rows
from homefeed.sources.topics import Topic
from homefeed.storage import materialize
from homefeed.streaming.rollup_job import RollupJob
from homefeed.streaming.runner import StreamRunner, await_all, started_together


def start_publisher(
    messages: DataFrame, topic: Topic, runner: StreamRunner
) -> StreamingQuery:
    """Publish a stream of payloads to the topic with at-least-once delivery."""
    return runner.each_batch("publish", messages, topic.publish)


def start_archiver(
    messages: DataFrame,
    archive: RawArchive,
    runner: StreamRunner,
    log: CommitLog | None = None,
) -> StreamingQuery:
    """Archive a message stream. The checkpoint and `log` advance only after files are written.

    The archiver holds the archive's lease for its entire run, even while idle.
    """
    lease = archive.hold("archiver")

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        with lease.in_use():
            archive.write(batch_df, batch_id)
        if log:
            log.record(batch_df, batch_id)

    return lease.hand_over(lambda: runner.each_batch("archive", messages, write_batch))


def get_resume_offsets(log: CommitLog, legacy_commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per partition for the log's consumer group.

    The result is materialized so it stays fixed for the whole run. `legacy_commits` are the commits
    made before the group was migrated to this library.
    """
    commits = legacy_commits.unionByName(log.read().drop("messages"))
    return materialize(
        get_latest_commits(commits.filter(F.col("group_name") == log.group)), "resume"
    )


def resume_archiver(
    messages: DataFrame,
    offsets: DataFrame,
    archive: RawArchive,
    log: CommitLog,
    runner: StreamRunner,
) -> StreamingQuery:
    """Resume archiving at `offsets` from `get_resume_offsets`, committing new offsets to `log`."""
    return start_archiver(unread_messages(messages, offsets), archive, runner, log)


def start_printer(
    messages: DataFrame, runner: StreamRunner, limit: int | None = None
) -> StreamingQuery:
    """Print every message, or the first `limit` per batch, to inspect a topic's contents."""
    decoded_df = messages.withColumn(
        "payload", F.make_valid_utf8(F.col("payload").cast("string"))
    )
    return runner.each_batch(
        "print", decoded_df, lambda batch_df, _: print_rows(batch_df, limit)
    )


def start_ingest(
    messages: DataFrame, key_map: KeyMap, table_path: str, runner: StreamRunner
) -> StreamingQuery:
    """Decode each message into 44 typed fields and append it to a Parquet table exactly once."""
    listings = decode_listings(messages, key_map=key_map).drop("payload")
    return runner.append("ingest", listings, table_path)


def start_flow(
    messages: DataFrame,
    topic: Topic,
    archive: RawArchive,
    rollup: RollupJob,
    runner: StreamRunner,
) -> list[StreamingQuery]:
    """Publish a table or stream of payloads, and archive and index every message in the topic.

    Each consumer tracks its own progress and receives every message. Unless the runner runs
    indefinitely, the consumers start only after publishing completes.
    """
    spark = messages.sparkSession
    rollup.check(spark, runner)
    with started_together() as queries:
        if not messages.isStreaming:
            topic.publish(messages)
        elif runner.every:
            queries.append(start_publisher(messages, topic, runner))
        else:
            await_all(start_publisher(messages, topic, runner))
        queries.append(start_archiver(topic.stream(spark), archive, runner))
        queries += rollup.start(topic.stream(spark), runner)
    return queries
