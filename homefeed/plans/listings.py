"""Jobs that derive listing state and property identity from stored events."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators import addresses, identity, listings, sketches
from homefeed.sinks.tables import write_table
from homefeed.sources.deliveries import Deliveries
from homefeed.sources.tables import read_table
from homefeed.storage import resolve_output_folder
from homefeed.streaming.runner import StreamRunner, await_all
from homefeed.streaming.upserts import LatestListings


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_events")


def latest_listing_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay events in weekly batches and upsert each listing's latest state into a table.

    Values come from the listing's latest event, so stale or replayed events do not overwrite them.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    table = LatestListings(spark, f"{output_dir}/latest")
    deliveries = Deliveries.weekly(_read_events(spark, data_dir))
    for _ in deliveries:
        await_all(
            table.start(deliveries.stream(), StreamRunner(f"{output_dir}/checkpoints"))
        )
    return table.read(
        "zpid",
        "event_id",
        "event_time",
        "city",
        "home_type",
        "price",
        "broker_name",
        "first_seen",
    )


def listing_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each listing's price history as an SCD Type 2 table for point-in-time lookups.

    Returns one row per run of consecutive equal prices. `valid_to` is null for the current price.
    """
    history = listings.price_history(_read_events(spark, data_dir))
    return write_table(
        history, f"{resolve_output_folder(spark, out_dir)}/price_history"
    )


def active_inventory_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active listings per day and city.

    A listing stays active for seven days after an event, with its last known city and price.
    """
    return listings.active_inventory(_read_events(spark, data_dir))


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily listing sketches per city and use them to estimate distinct listing counts.

    Returns one row per `level` ('day', 'week' or 'all'), period and city. The standard error is
    0.8%.
    """
    daily_sketches = sketches.daily_listing_sketches(_read_events(spark, data_dir))
    stored_sketches = write_table(
        daily_sketches, f"{resolve_output_folder(spark, out_dir)}/sketches"
    )
    return sketches.distinct_listings(stored_sketches)


def approx_frequent_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the zpids and brokers that account for at least 0.5% of events, using bounded memory.

    Returns one row per field and value. `estimated_rows` overestimates by at most 0.125% of
    `total_rows`.
    """
    return sketches.frequent_values(
        _read_events(spark, data_dir), ["zpid", "broker_name"]
    )


def property_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign one property ID across a home's relistings, linked by shared addresses and photos.

    Returns one row per zpid. Each property is a connected component, identified by its lowest zpid.
    """
    return identity.property_groups(_read_events(spark, data_dir))


def relisted_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find homes listed under multiple zpids, with their age and price change across relistings."""
    return identity.relisting_histories(_read_events(spark, data_dir))


def fuzzy_address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match listings of the same property by street, unit, coordinates and size.

    Returns one row per matched zpid, with its address spelling and its property's ID and size.
    """
    return addresses.match_addresses(
        addresses.get_latest_match_fields(_read_events(spark, data_dir))
    )


def agent_listing_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match manually entered listings of the same property so they can be deduplicated.

    Returns one row per matched zpid. Different units in one building and homes at opposite ends of
    a street do not match.
    """
    return addresses.match_addresses(read_table(spark, data_dir, "agent_listings"))
