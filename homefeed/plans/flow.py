"""End-to-end pipelines that run the publisher, archiver and rollup on one topic."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.times import utc_day
from homefeed.operators.archive import decode_lines
from homefeed.operators.publishing import drafts_to_messages
from homefeed.sinks.archive import DATE_PARTITION_COLUMNS, RawArchive
from homefeed.sinks.index import FolderIndex
from homefeed.sources.tables import read_table, stream_table
from homefeed.sources.topics import FolderTopic
from homefeed.storage import resolve_output_folder
from homefeed.streaming.flow import start_flow
from homefeed.streaming.rollup_job import RollupJob
from homefeed.streaming.runner import StreamRunner, await_all, stop_when_idle

_LIVE_TRIGGER_INTERVAL = timedelta(milliseconds=100)


def _tag_stage(df: DataFrame, stage: str, day: Column, *columns: str) -> DataFrame:
    return df.select(F.lit(stage).alias("stage"), day.alias("day"), *columns)


def _union_stages(*stage_dfs: DataFrame) -> DataFrame:
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_dfs
    )


def _stage_counts(*stages: str) -> list[Column]:
    return [F.count_if(F.col("stage") == stage).alias(stage) for stage in stages]


def listing_flow_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish, archive and index all drafts, and return each stage's totals per day and city.

    `published` always equals `archived`. The index omits the latest windows, which are still open.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    archive = RawArchive(spark, f"{output_dir}/archive")
    index = FolderIndex(spark, f"{output_dir}/index")
    drafts = read_table(spark, data_dir, "listing_drafts")
    topic = FolderTopic(f"{output_dir}/topic")
    runner = StreamRunner(f"{output_dir}/checkpoints")
    await_all(
        *start_flow(
            drafts_to_messages(drafts), topic, archive, RollupJob(index), runner
        )
    )

    total_columns = ("total_living_area", "total_bedrooms")
    archived_df = decode_lines(archive.lines(), ["city"])
    stages_df = _union_stages(
        _tag_stage(drafts, "published", utc_day("created_at"), "city"),
        _tag_stage(
            archived_df, "archived", F.make_date(*DATE_PARTITION_COLUMNS), "city"
        ),
        _tag_stage(
            index.read(),
            "indexed_windows",
            utc_day("time_window.start_at"),
            "city",
            *total_columns,
        ),
    )
    return stages_df.groupBy("day", "city").agg(
        *_stage_counts("published", "archived", "indexed_windows"),
        F.sum("total_living_area").alias("indexed_living_area"),
        F.sum("total_bedrooms").alias("indexed_bedrooms"),
    )


def live_topic_to_search_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the stored topic through a file-backed live pipeline and count each day's output.

    The three jobs run concurrently, as `python -m homefeed flow` runs them against message brokers
    and a search server, but are stopped once they have caught up.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    archive = RawArchive(spark, f"{output_dir}/archive")
    index = FolderIndex(spark, f"{output_dir}/index")
    topic = FolderTopic(f"{output_dir}/topic")
    runner = StreamRunner(f"{output_dir}/checkpoints", _LIVE_TRIGGER_INTERVAL)
    messages = stream_table(spark, data_dir, "topic_messages").select(
        "arrived_at", "payload"
    )
    stop_when_idle(*start_flow(messages, topic, archive, RollupJob(index), runner))

    stages_df = _union_stages(
        _tag_stage(topic.read(spark), "published", utc_day("arrived_at")),
        _tag_stage(archive.lines(), "archived", F.make_date(*DATE_PARTITION_COLUMNS)),
        _tag_stage(archive.rejects(), "rejected", F.make_date(*DATE_PARTITION_COLUMNS)),
        _tag_stage(index.read(), "indexed_windows", utc_day("time_window.start_at")),
    )
    counts = _stage_counts("published", "archived", "rejected", "indexed_windows")
    return stages_df.groupBy("day").agg(*counts)
