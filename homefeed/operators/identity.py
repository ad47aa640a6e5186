"""Entity resolution: find the listing IDs that refer to the same physical property."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed.functions.numbers import is_positive
from homefeed.functions.times import utc_day
from homefeed.operators.components import connected_components, links_by_shared_key
from homefeed.operators.joins import with_group_aggregates


def _components_with_size(edges: DataFrame) -> DataFrame:
    """Return each linked `zpid` with the minimum zpid and size of its connected component."""
    size_aggs = {"property_size": (F.sum, F.lit(1))}
    return with_group_aggregates(
        connected_components(edges), ["component"], "node", size_aggs
    ).select(
        F.col("node").alias("zpid"),
        F.col("component").alias("property_id"),
        "property_size",
    )


def _links_by_address_or_photo(events: DataFrame) -> DataFrame:
    match_keys = F.array(
        *(
            F.struct(F.lit(kind).alias("kind"), F.col(column).alias("text"))
            for kind, column in enumerate(("address", "img_src"))
        )
    )
    node_keys = events.select(
        F.col("zpid").alias("node"), F.explode(match_keys).alias("key")
    )
    return links_by_shared_key(node_keys.filter(F.col("key.text") != ""))


def property_groups(events: DataFrame) -> DataFrame:
    """Assign each zpid a property ID and group size, matching on shared addresses and photos."""
    events_with_zpid = events.filter(F.col("zpid").isNotNull())
    groups = _components_with_size(_links_by_address_or_photo(events_with_zpid))
    return (
        events_with_zpid.select("zpid")
        .distinct()
        .join(groups, "zpid", "left")
        .select(
            "zpid",
            F.coalesce("property_id", "zpid").alias("property_id"),
            F.coalesce("property_size", F.lit(1)).alias("property_size"),
        )
    )


def relisting_histories(events: DataFrame) -> DataFrame:
    """Summarize overall time on the market and prices for each property with multiple zpids.

    Relisting under a new zpid resets a listing's age and price history. `days_hidden` is the time
    between the first appearances of the oldest and newest zpids. Uses arrival time, since a single
    skewed producer clock would distort the duration.
    """
    events_with_zpid = events.filter(F.col("zpid").isNotNull())
    offer = F.when(
        is_positive(F.col("price")), F.struct("arrived_at", "event_id", "price")
    )
    listings = events_with_zpid.groupBy(F.col("zpid").alias("node")).agg(
        utc_day(F.min("arrived_at")).alias("first_day"),
        utc_day(F.max("arrived_at")).alias("last_day"),
        F.min(offer).alias("first_offer"),
        F.max(offer).alias("last_offer"),
    )
    first_seen = F.min("first_day")
    return (
        listings.join(
            connected_components(_links_by_address_or_photo(events_with_zpid)), "node"
        )
        .groupBy(F.col("component").alias("property_id"))
        .agg(
            F.count("*").alias("listings"),
            first_seen.alias("first_seen"),
            F.date_diff(F.max("last_day"), first_seen).alias("days_on_market"),
            F.date_diff(F.max("first_day"), first_seen).alias("days_hidden"),
            F.min("first_offer")["price"].alias("first_price"),
            F.max("last_offer")["price"].alias("last_price"),
        )
    )
