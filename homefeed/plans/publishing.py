"""Jobs that generate listings and publish them to the topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.listing_fields import LINK_BASE
from homefeed.functions.times import from_epoch_millis
from homefeed.operators import messages
from homefeed.operators.publishing import (
    complete_drafts,
    drafts_to_messages,
    location_columns,
    valuations,
)
from homefeed.schema import FIELD_BY_COLUMN, LISTING_COLUMNS
from homefeed.sinks.tables import write_table
from homefeed.sources.synthetic import generate_drafts
from homefeed.sources.tables import read_table
from homefeed.sources.topics import FolderTopic
from homefeed.storage import resolve_output_folder

_PUBLISHED_FIELD_TYPES = {
    "zpid": "bigint",
    "city": "string",
    "price": "bigint",
    "address": "string",
    "detail_url": "string",
    "zestimate": "bigint",
    "rent_zestimate": "bigint",
    "tax_assessed_value": "bigint",
    "price_change": "bigint",
}
_GENERATED_COLUMNS = (
    "zpid",
    "city",
    "zipcode",
    "latitude",
    "longitude",
    "home_type",
    "price",
    "zestimate",
    "bedrooms",
    "bathrooms",
    "living_area",
    "lot_area_value",
)


def _entries() -> Column:
    """Parse the JSON payload into a map of all its keys to string values."""
    return F.from_json(F.col("payload").cast("string"), "map<string, string>")


def listing_publish_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    link_base: str = LINK_BASE,
) -> DataFrame:
    """Publish each draft as a complete message and read it back from the topic.

    Returns each message's timestamp, derived fields with their inputs, and key count.
    """
    topic = FolderTopic(f"{resolve_output_folder(spark, out_dir)}/topic")
    topic.publish(
        drafts_to_messages(read_table(spark, data_dir, "listing_drafts"), link_base)
    )
    payload_map = F.col("sent")
    fields = (
        payload_map[FIELD_BY_COLUMN[name].key].cast(data_type).alias(name)
        for name, data_type in _PUBLISHED_FIELD_TYPES.items()
    )
    return (
        topic.read(spark)
        .select(_entries().alias("sent"))
        .select(
            payload_map["timestamp"].cast("bigint").alias("timestamp_ms"),
            *fields,
            F.size(payload_map).alias("key_count"),
        )
    )


def republish_listing_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish stored events to a topic for replay. Each message decodes to its original event.

    Returns each payload as read from the topic, with its key count and null count.
    """
    topic = FolderTopic(
        f"{resolve_output_folder(spark, out_dir)}/topic", headers="event_id bigint"
    )
    events = read_table(spark, data_dir, "listing_events")
    topic.publish(messages.encode_listings(events, keep=["event_id", "arrived_at"]))
    return (
        topic.read(spark)
        .withColumn("values", F.map_values(_entries()))
        .select(
            "event_id",
            F.col("payload").cast("string").alias("payload"),
            F.size("values").alias("key_count"),
            (F.size("values") - F.size(F.array_compact("values"))).alias("null_count"),
        )
    )


def generate_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Write reproducible synthetic listings for load tests, by default one for each draft.

    Writes all 44 fields and returns the main ones. The same `seed` produces the same rows on any
    cluster.
    """
    if count is None:
        count = read_table(spark, data_dir, "listing_drafts").count()
    cities = read_table(spark, data_dir, "cities")
    listings = complete_drafts(generate_drafts(cities, count, seed))
    stored_df = write_table(
        listings.select(F.col("draft_id").alias("row_no"), *LISTING_COLUMNS),
        f"{resolve_output_folder(spark, out_dir)}/listings",
    )
    timestamp_ms = F.unix_millis("event_time").alias("timestamp_ms")
    return stored_df.select("row_no", timestamp_ms, *_GENERATED_COLUMNS)


def encode_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each draft to its message payload without publishing it."""
    listings = complete_drafts(read_table(spark, data_dir, "listing_drafts"))
    encoded_df = messages.encode_listings(listings, keep=["draft_id"])
    return encoded_df.withColumn("payload", F.col("payload").cast("string"))


def listing_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each draft's postal address as a single line."""
    drafts = read_table(spark, data_dir, "listing_drafts")
    return drafts.select("draft_id", location_columns()["address"].alias("address"))


def listing_url(
    spark: SparkSession, data_dir: str, link_base: str = LINK_BASE
) -> DataFrame:
    """Build the detail page URL for each draft."""
    drafts = read_table(spark, data_dir, "listing_drafts")
    return drafts.select(
        "draft_id", location_columns(link_base)["detail_url"].alias("detail_url")
    )


def listing_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each draft's estimated value, rent, tax value and price change in whole dollars."""
    valuation_columns = valuations()
    drafts = read_table(spark, data_dir, "listing_drafts")
    return drafts.withColumns(valuation_columns).select(
        "draft_id", "price", *valuation_columns
    )


def event_time_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each draft's timestamp in epoch milliseconds and the event time consumers decode."""
    millis = F.unix_millis("created_at")
    return read_table(spark, data_dir, "listing_drafts").select(
        "draft_id",
        millis.alias("timestamp_ms"),
        from_epoch_millis(millis).alias("event_time"),
    )
