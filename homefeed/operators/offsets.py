"""Topic offset operators: gap detection, committed offsets and consumer lag."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.times import HOUR, period_start
from homefeed.operators.grouping import last_per_key
from homefeed.operators.joins import broadcast_if_small, join_lookup
from homefeed.operators.running import max_before, with_running_aggregates

_OFFSETS_PER_SLICE = 1 << 16
_MAX_FILTER_PARTITIONS = 100
_CONSUMER_KEYS = ("group_name", "msg_partition")


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between consecutive messages in a partition."""
    with_previous = with_running_aggregates(
        messages.select("msg_partition", "msg_offset", "arrived_at"),
        keys=["msg_partition"],
        position=F.col("msg_offset"),
        slice_width=_OFFSETS_PER_SLICE,
        values={"lower": max_before(F.struct("msg_offset", "arrived_at"))},
    )
    return with_previous.select(_gap_columns("lower")).filter(
        F.col("missing_count") > 0
    )


def _gap_columns(previous_col: str) -> list[Column]:
    """Build the columns describing the gap between a message and the one in `previous_col`."""
    previous_offset = F.col(f"{previous_col}.msg_offset")
    current_offset = F.col("msg_offset")
    return [
        F.col("msg_partition"),
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        F.col(f"{previous_col}.arrived_at").alias("before_at"),
        F.col("arrived_at").alias("after_at"),
    ]


def find_new_gaps(messages: DataFrame, bounds: DataFrame) -> DataFrame:
    """Find the gaps that a batch of `messages` introduces outside the offset range already read.

    `bounds` holds each partition's `least` and `greatest` message so far, as structs of
    `msg_offset` and `arrived_at`, so a gap between two batches is detected with the later batch.
    """
    boundary_messages = bounds.select(
        "msg_partition", F.inline(F.array("least", "greatest"))
    )
    gaps = find_offset_gaps(
        messages.select(boundary_messages.columns).union(boundary_messages)
    )
    unique_gaps = gaps.dropDuplicates(["msg_partition", "first_missing"])
    min_offset = F.col("least.msg_offset")
    max_offset = F.col("greatest.msg_offset")
    return (
        join_lookup(unique_gaps, bounds, ["msg_partition"], "first_missing", "left")
        .filter(
            min_offset.isNull()
            | ~F.col("first_missing").between(min_offset, max_offset)
        )
        .select(gaps.columns)
    )


def split_gaps(gaps: DataFrame, messages: DataFrame) -> DataFrame:
    """Split `gaps` at the late-arriving `messages` that fall inside them.

    Returns one row per segment of each affected gap, including those with a `missing_count` of 0.
    `ends_at_find` is true if a segment ends at a late message rather than at the end of its gap.
    """

    def with_previous(df: DataFrame, value: Column, *keys: str) -> DataFrame:
        position = F.col("msg_offset")
        aggs = {"previous": max_before(value)}
        return with_running_aggregates(
            df, ["msg_partition", *keys], position, _OFFSETS_PER_SLICE, aggs
        )

    def make_boundary(offset: Column, arrival_col: str) -> Column:
        return F.struct(
            offset.alias("msg_offset"), F.col(arrival_col).alias("arrived_at")
        )

    offset = F.col("msg_offset")
    gap_starts = gaps.select(
        "msg_partition",
        (F.col("first_missing") - 1).alias("msg_offset"),
        F.struct("first_missing", "last_missing", "before_at", "after_at").alias("gap"),
    )
    arrivals = messages.groupBy("msg_partition", "msg_offset").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    with_gap = with_previous(
        arrivals.unionByName(gap_starts, allowMissingColumns=True), F.col("gap")
    )
    late_arrivals = with_gap.select(*arrivals.columns, "previous.*").filter(
        offset <= F.col("last_missing")
    )
    bounds = F.array(
        make_boundary(F.col("first_missing") - 1, "before_at"),
        make_boundary(offset, "arrived_at"),
        make_boundary(F.col("last_missing") + 1, "after_at"),
    )
    split_points = late_arrivals.select(
        "msg_partition", F.col("last_missing").alias("gap_end"), F.inline(bounds)
    )
    segments = with_previous(
        split_points.distinct(), make_boundary(offset, "arrived_at"), "gap_end"
    )
    return segments.filter(F.col("previous").isNotNull()).select(
        *_gap_columns("previous"), (offset <= F.col("gap_end")).alias("ends_at_find")
    )


def get_latest_commits(commits: DataFrame, *keys: str) -> DataFrame:
    """Return the latest `next_offset` per group, partition and `keys`, even if it is a rewind."""
    order_cols = ["committed_at", "next_offset"]
    return last_per_key(commits, [*_CONSUMER_KEYS, *keys], order_cols, ["next_offset"])


def unread_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return each partition's messages from `next_offset` onward, or all if it has no position."""
    start_offsets = broadcast_if_small(positions.select("msg_partition", "next_offset"))
    start_offset = F.col("next_offset")
    return (
        messages.filter(~_is_known_consumed(positions))
        .join(start_offsets, "msg_partition", "left")
        .filter(start_offset.isNull() | (F.col("msg_offset") >= start_offset))
        .select(*messages.columns)
    )


def _is_known_consumed(positions: DataFrame) -> Column:
    """Build a predicate for consumed offsets that can be pushed down to a file source.

    It covers only the partitions with the highest offsets. The caller's join handles the rest.
    """
    top_positions = positions.orderBy(F.desc("next_offset")).take(
        _MAX_FILTER_PARTITIONS
    )
    predicates = [
        (F.col("msg_partition") == row.msg_partition)
        & (F.col("msg_offset") < row.next_offset)
        for row in top_positions
    ]
    return reduce(or_, predicates, F.lit(False))


def progress_since(
    positions: DataFrame, messages: DataFrame, commits: DataFrame, rejects: DataFrame
) -> DataFrame:
    """Summarize an archiver's progress per partition since it resumed from `positions`.

    The `messages` column of `commits` is the number of messages each commit covers. `rejects`
    lists the messages that were not archived.
    """
    start_offset = F.col("resumed_from")
    start_offsets = (
        messages.select("msg_partition")
        .distinct()
        .join(
            positions.withColumnRenamed("next_offset", "resumed_from"),
            "msg_partition",
            "left",
        )
    )
    # One row per commit or reject, each with the last offset that it covers.
    records = commits.select(
        "msg_partition", (F.col("next_offset") - 1).alias("msg_offset"), "messages"
    ).unionByName(
        rejects.select("msg_partition", "msg_offset"), allowMissingColumns=True
    )
    progress = (
        records.join(start_offsets, "msg_partition")
        .filter(start_offset.isNull() | (F.col("msg_offset") >= start_offset))
        .groupBy("msg_partition")
        .agg(
            F.sum("messages").alias("handled"),
            F.count_if(F.col("messages").isNull()).alias("rejected"),
            (F.max("msg_offset") + 1).alias("reached"),
        )
    )
    return start_offsets.join(progress, "msg_partition", "left").select(
        "msg_partition",
        start_offset,
        F.zeroifnull(F.col("handled") - F.col("rejected")).alias("archived"),
        F.zeroifnull("rejected").alias("rejected"),
        F.coalesce("reached", start_offset).alias("new_next_offset"),
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the lag of each consumer group in each topic partition.

    The groups' committed offsets split a partition into segments. Each message is counted once, in
    its segment, and a group's lag is the sum of the segments from its committed offset onward.
    """
    positions = get_latest_commits(commits)
    boundaries = positions.groupBy("msg_partition").agg(
        F.collect_set("next_offset").alias("cuts")
    )
    segment_start = F.array_max(
        F.filter("cuts", lambda boundary: boundary <= F.col("msg_offset"))
    )
    segments = (
        messages.join(broadcast_if_small(boundaries), "msg_partition", "left")
        .groupBy("msg_partition", segment_start.alias("next_offset"))
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.octet_length("payload")).alias("bytes"),
            F.min("arrived_at").alias("oldest"),
        )
    )
    all_groups = F.explode(commits.select(F.collect_set("group_name")).scalar())
    consumers = (
        messages.select("msg_partition")
        .distinct()
        .withColumn("group_name", all_groups)
        .join(positions, list(_CONSUMER_KEYS), "left")
    )
    unread_window = Window.partitionBy("msg_partition").orderBy(
        F.desc_nulls_last("next_offset")
    )
    return (
        consumers.unionByName(segments, allowMissingColumns=True)
        .select(
            "group_name",
            "msg_partition",
            "next_offset",
            F.zeroifnull(F.sum("messages").over(unread_window)).alias(
                "unread_messages"
            ),
            F.zeroifnull(F.sum("bytes").over(unread_window)).alias("unread_bytes"),
            F.min("oldest").over(unread_window).alias("oldest_unread_at"),
        )
        .filter(F.col("group_name").isNotNull())
    )


def hourly_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute each group's offset lag at the end of each hour, per partition that it consumes.

    From the partition's first message onward, an hour has a row if a message arrived or the group
    committed. Until a group's first commit, its lag is measured from that first message.
    """
    arrivals = messages.groupBy(
        "msg_partition", period_start("arrived_at", HOUR).alias("hour_start")
    ).agg(F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last"))
    hourly_commits = commits.withColumn(
        "hour_start", period_start("committed_at", HOUR)
    )
    running_window = Window.partitionBy(*_CONSUMER_KEYS).orderBy("hour_start")
    position = F.greatest("next_offset", "first_offset")
    return (
        arrivals.join(commits.select(*_CONSUMER_KEYS).distinct(), "msg_partition")
        .join(
            get_latest_commits(hourly_commits, "hour_start"),
            [*_CONSUMER_KEYS, "hour_start"],
            "full",
        )
        .select(
            *_CONSUMER_KEYS,
            "hour_start",
            F.min("first").over(running_window).alias("first_offset"),
            (F.max("last").over(running_window) + 1).alias("end_offset"),
            F.last("next_offset", ignorenulls=True)
            .over(running_window)
            .alias("next_offset"),
        )
        .filter(F.col("end_offset").isNotNull())
        .withColumn(
            "offsets_behind", F.greatest(F.col("end_offset") - position, F.lit(0))
        )
        .drop("first_offset")
    )
