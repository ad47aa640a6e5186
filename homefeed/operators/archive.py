"""Parse and aggregate raw archive lines, and reconcile them with their source topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.json_text import (
    prevent_filter_pushdown,
    is_json_value,
    utf8_text,
    get_json_field,
)
from homefeed.functions.numbers import floor_div
from homefeed.functions.times import MINUTE, period_start, utc_day
from homefeed.operators.grouping import last_per_key
from homefeed.operators.joins import SALTS, broadcast_if_small, salt
from homefeed.operators.listings import filter_dated_events
from homefeed.operators.messages import decode_listings
from homefeed.operators.rollups import (
    MEASURE_INPUTS,
    ROLLUP_INPUTS,
    listing_count,
    measures,
)
from homefeed.schema import FIELD_BY_COLUMN

# Identifies an event across the archive and the topic, regardless of its JSON text.
EVENT_KEY = ("zpid", "event_time")

_DATED_PATH_PATTERN = r"\A/raw/([1-9]\d{0,3})/([1-9]\d?)/([1-9]\d?)/[^/]+\z"
_TIMESTAMP_PATTERN = r'"timestamp": ?(\d{1,18})'
_DAY_MILLIS = 86_400_000


def parse_path_date(path: Column) -> Column:
    """Parse the date in '/raw/<year>/<month>/<day>/<file>'; null for other paths or invalid dates."""
    parts = (
        F.regexp_extract(path, _DATED_PATH_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    )
    return F.try_make_timestamp_ntz(*parts, F.lit(0), F.lit(0), F.lit(0)).cast("date")


def decode_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    return decode_listings(lines, columns, payload="line")


def payload_digest(payload_col: str) -> Column:
    """Return the payload's SHA-256 digest, so deduplication shuffles only 32 bytes per payload."""
    return F.unhex(F.sha2(payload_col, 256)).alias("digest")


def sent_day(line_col: str) -> Column:
    """Extract the epoch day of a line's timestamp without parsing the JSON; -1 if not found.

    Identical lines have the same value, so it narrows the search for earlier duplicates.
    """
    millis = F.nullif(
        F.regexp_extract(line_col, _TIMESTAMP_PATTERN, 1), F.lit("")
    ).cast("bigint")
    return F.coalesce(floor_div(millis, _DAY_MILLIS), F.lit(-1)).alias("sent_day")


def is_from_broker(line: Column, broker: str | None) -> Column:
    """Check whether a line's broker name equals `broker`. Never null; None matches no line."""
    if broker is None:
        return F.lit(False)
    is_match = get_json_field(
        utf8_text(line), FIELD_BY_COLUMN["broker_name"].key
    ).eqNullSafe(broker)
    if not broker[:1].isalpha():
        # Skip the substring prefilter: the name may be a JSON number or object, which the raw
        # line can serialize differently.
        return is_match
    return F.when(line.contains(broker) | line.contains("\\"), is_match).otherwise(
        False
    )


def decode_with_digest(
    messages: DataFrame, payload_col: str = "payload", *extra_cols: Column
) -> DataFrame:
    """Decode the rollup input columns, adding each payload's `digest` and any `extra_cols`."""
    decoded = decode_listings(messages, ROLLUP_INPUTS, payload=payload_col)
    return decoded.select(payload_digest(payload_col), *ROLLUP_INPUTS, *extra_cols)


def minute_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate measures over distinct lines by `window_start` and city, and add `event_date`."""
    return rollup_decoded_by_minute(decode_with_digest(lines, "line"))


def rollup_decoded_by_minute(decoded: DataFrame) -> DataFrame:
    """Compute `minute_rollup` from the output of `decode_with_digest`."""
    return (
        decoded.select("digest", *ROLLUP_INPUTS)
        .filter(F.col("event_time").isNotNull())
        .distinct()
        .groupBy(period_start("event_time", MINUTE).alias("window_start"), "city")
        .agg(listing_count(), *measures())
        .withColumn("event_date", utc_day("window_start"))
    )


def get_top_broker(lines: DataFrame) -> str | None:
    """Return the broker with the most lines, breaking ties by ascending name."""
    brokers = decode_lines(lines, ["broker_name"]).dropna(subset="broker_name")
    top_row = (
        brokers.groupBy("broker_name")
        .count()
        .orderBy(F.desc("count"), "broker_name")
        .first()
    )
    return top_row.broker_name if top_row else None


def flag_malformed_lines(lines: DataFrame) -> DataFrame:
    """Add `date` from the file path, and `is_broken` for lines that are not a single JSON value."""
    return lines.withColumn("date", parse_path_date(F.col("file_path"))).withColumn(
        "is_broken", prevent_filter_pushdown(~is_json_value(F.col("line")))
    )


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by `line`, keeping the earliest `date`."""
    return lines.groupBy("line").agg(F.min("date").alias("date"))


def event_counts(
    lines: DataFrame, messages: DataFrame, totals_by: Sequence[str] = ()
) -> DataFrame:
    """Count archive `lines` and topic `messages` per event.

    `totals_by` names columns of both inputs to subtotal by in the same pass. Subtotal rows are
    flagged `is_total`. When it is set, rows without a zpid or event time are retained; use
    `filter_dated_events` to select the event rows.
    """
    keys = [*EVENT_KEY, *totals_by]
    archive_events = decode_lines(lines, EVENT_KEY).select(
        *keys, F.lit(True).alias("is_line")
    )
    topic_events = decode_listings(messages, EVENT_KEY).select(
        *keys, F.lit(False).alias("is_line")
    )
    records = archive_events.unionByName(topic_events)
    counts = F.count_if("is_line").alias("lines"), F.count_if(~F.col("is_line")).alias(
        "messages"
    )
    if not totals_by:
        return filter_dated_events(records).groupBy(*EVENT_KEY).agg(*counts)
    is_total = (F.grouping("zpid") == 1).alias("is_total")
    return records.groupingSets([EVENT_KEY, totals_by], *keys).agg(*counts, is_total)


def reconcile_by_day(counts: DataFrame) -> DataFrame:
    """Summarize `event_counts` by UTC event date."""
    lines = F.col("lines")
    messages = F.col("messages")
    surplus = F.when((messages > 0) & (lines > messages), lines - messages).otherwise(0)
    return counts.groupBy(utc_day("event_time").alias("day")).agg(
        F.count_if((lines > 0) & (messages > 0)).alias("in_both"),
        F.count_if(lines == 0).alias("topic_only"),
        F.count_if(messages == 0).alias("archive_only"),
        F.sum(surplus).alias("surplus_lines"),
    )


def find_unarchived_messages(
    messages: DataFrame, counts: DataFrame, flood: int = 20_000
) -> DataFrame:
    """Return the full messages for events that are missing from the archive.

    A small set of missing events is broadcast to avoid a shuffle. To limit skew when a shuffle is
    needed, events with more than `flood` messages are salted by offset.
    """
    is_hot_key = F.col("messages") > flood
    hot_keys = counts.filter(is_hot_key).select(*EVENT_KEY, "messages")
    salted = (
        filter_dated_events(decode_listings(messages, EVENT_KEY))
        .join(broadcast_if_small(hot_keys), list(EVENT_KEY), "left")
        .withColumn("_salt", F.when(is_hot_key, salt("msg_offset")).otherwise(0))
    )
    salts = F.sequence(F.lit(0), F.when(is_hot_key, SALTS - 1).otherwise(0))
    missing = counts.filter(F.col("lines") == 0).select(
        *EVENT_KEY, F.explode(salts).alias("_salt")
    )
    unarchived = salted.join(broadcast_if_small(missing), missing.columns, "left_semi")
    return unarchived.select(*messages.columns)


def combined_daily_rollup(lines: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate measures by day and city across the archive and topic, counting each event once.

    Deduplication keeps the event's latest topic message, falling back to its last archive line.
    """
    columns = ["zpid", *ROLLUP_INPUTS]
    archive_events = decode_lines(lines, columns).select(
        *columns, "file_path", "line_no"
    )
    topic_events = decode_listings(messages, columns).select(
        *columns, "arrived_at", "msg_partition", "msg_offset"
    )
    records = filter_dated_events(
        archive_events.unionByName(topic_events, allowMissingColumns=True)
    ).withColumn("is_archived", F.col("arrived_at").isNull())
    # Archive lines have a null arrival time and nulls sort first, so messages take precedence.
    precedence = ["arrived_at", "msg_partition", "msg_offset", "file_path", "line_no"]
    latest = last_per_key(
        records, EVENT_KEY, precedence, ["city", "is_archived", *MEASURE_INPUTS]
    )
    return latest.groupBy(utc_day("event_time").alias("day"), "city").agg(
        listing_count(), F.count_if("is_archived").alias("from_archive"), *measures()
    )
