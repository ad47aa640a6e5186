"""Topic plans: message ingestion, data quality checks, offset gaps and consumer lag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.json_text import utf8_text
from homefeed.operators import drift, messages, offsets
from homefeed.schema import LISTING_COLUMNS, LISTING_SCHEMA, MESSAGE_SCHEMA
from homefeed.sinks.tables import read_table_or_empty, write_table
from homefeed.sources.tables import read_table, stream_table
from homefeed.storage import resolve_output_folder
from homefeed.streaming.flow import start_ingest
from homefeed.streaming.runner import StreamRunner, await_all

_OFFSET_COLUMNS = ("msg_partition", "msg_offset")

# Alternative JSON keys or nested paths that some producers are known to use.
KNOWN_KEY_ALIASES = {
    "city": "City",
    "days_on_site": "daysListed",
    "time_on_site": "timeListed",
    "is_site_owned": "isPortalOwned",
    "is_fsba": ("listingSubType", "is_FSBA"),
    "is_open_house": ("listingSubType", "is_openHouse"),
    "is_new_home": ("listingSubType", "is_newHome"),
}


def _read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_messages")


def message_stream_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the topic to a table from its earliest offsets and return each message as text."""
    output_dir = resolve_output_folder(spark, out_dir)
    stream = stream_table(spark, data_dir, "topic_messages")
    await_all(
        StreamRunner(f"{output_dir}/checkpoints").append(
            "scan", stream, f"{output_dir}/messages"
        )
    )
    return read_table_or_empty(spark, f"{output_dir}/messages", MESSAGE_SCHEMA).select(
        *_OFFSET_COLUMNS, "arrived_at", utf8_text(F.col("payload")).alias("message")
    )


def decode_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each message as a typed row of 44 fields. Corrupt records keep their raw payload."""
    decoded_df = messages.decode_listings(_read_topic(spark, data_dir)).select(
        *_OFFSET_COLUMNS,
        *LISTING_COLUMNS,
        "is_corrupt",
        F.when(F.col("is_corrupt"), F.col("payload")).alias("raw_payload"),
    )
    return write_table(
        decoded_df, f"{resolve_output_folder(spark, out_dir)}/listings"
    ).drop("raw_payload")


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat listing row per topic message, for ad hoc queries."""
    return messages.decode_listings(_read_topic(spark, data_dir)).select(
        *LISTING_COLUMNS
    )


def key_mapped_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key_map: messages.KeyMap = KNOWN_KEY_ALIASES,
) -> DataFrame:
    """Stream the topic into a typed table, falling back to aliases for missing canonical keys.

    Returns one row per message, with the fields in `key_map` and a count of those that were mapped.
    The stored table has all 44 fields.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    stream = stream_table(spark, data_dir, "topic_messages")
    table_path = f"{output_dir}/listings"
    await_all(
        start_ingest(
            stream, key_map, table_path, StreamRunner(f"{output_dir}/checkpoints")
        )
    )
    stored_df = read_table_or_empty(
        spark, table_path, f"{MESSAGE_SCHEMA}, {LISTING_SCHEMA}, mapped_fields int"
    )
    return stored_df.select(*_OFFSET_COLUMNS, *key_map, "mapped_fields")


def split_malformed_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write well-formed JSON and rejects to separate partitions, leaving payloads unchanged.

    Returns each message's `verdict`: 'object', 'array' or 'scalar' if it is well formed, otherwise
    'missing', 'empty', 'not_utf8' or 'not_json'.
    """
    route = F.when(F.col("is_well_formed"), "well_formed").otherwise("rejects")
    routed_df = messages.classify_messages(_read_topic(spark, data_dir)).withColumn(
        "route", route
    )
    stored_df = write_table(
        routed_df, f"{resolve_output_folder(spark, out_dir)}/messages", ["route"]
    )
    payload_size = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return stored_df.select(*_OFFSET_COLUMNS, "verdict", "is_well_formed", payload_size)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile producers' JSON keys and types to detect schema drift before it causes nulls."""
    return drift.profile_json_keys(_read_topic(spark, data_dir))


def event_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize event times across timestamp units and flag producer clocks that run ahead.

    `time_unit` is 'seconds', 'millis', 'micros', 'iso', or 'none' if falling back to arrival time.
    """
    return drift.repair_event_times(_read_topic(spark, data_dir)).select(
        *_OFFSET_COLUMNS,
        "time_unit",
        "event_time",
        F.unix_millis("event_time").alias("timestamp_ms"),
        "is_ahead",
    )


def rescue_mistyped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rollup inputs that strict decoding drops: quoted or fractional values, miscased keys."""
    return drift.rescue_fields(_read_topic(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing offsets, which the streaming jobs silently skip."""
    return offsets.find_offset_gaps(_read_topic(spark, data_dir))


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag in messages and bytes, per partition."""
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.consumer_lag(_read_topic(spark, data_dir), commits)


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's hourly lag to show when it stalled, rewound or caught up."""
    commits = read_table(spark, data_dir, "offset_commits")
    return offsets.hourly_lag(_read_topic(spark, data_dir), commits)
