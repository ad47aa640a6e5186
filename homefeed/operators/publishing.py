"""Enrich the publisher's drafts into full listings and encode them as messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.listing_fields import (
    LINK_BASE,
    RENT_RATE,
    TAX_RATE,
    detail_url,
    postal_address,
    share_of_price,
)
from homefeed.operators.messages import encode_listings


def location_columns(base_url: str = LINK_BASE) -> dict[str, Column]:
    parts = F.col("street_address"), F.col("city"), F.col("zipcode")
    return {
        "address": postal_address(*parts),
        "detail_url": detail_url(*parts, base_url),
    }


def price_based_valuations() -> dict[str, Column]:
    """Return the valuation columns derived from the price alone."""
    return {
        "rent_zestimate": share_of_price(F.col("price"), RENT_RATE),
        "tax_assessed_value": share_of_price(F.col("price"), TAX_RATE),
    }


def valuations() -> dict[str, Column]:
    return {
        "zestimate": share_of_price(F.col("price"), F.col("estimate_factor")),
        **price_based_valuations(),
        "price_change": share_of_price(F.col("price"), F.col("change_rate")),
    }


def complete_drafts(drafts: DataFrame, base_url: str = LINK_BASE) -> DataFrame:
    """Add the event time, address, URL and valuations to complete all 44 listing fields."""
    return drafts.withColumns(
        {
            "event_time": F.col("created_at"),
            **location_columns(base_url),
            **valuations(),
        }
    )


def drafts_to_messages(drafts: DataFrame, base_url: str = LINK_BASE) -> DataFrame:
    """Encode each draft as a message, with `arrived_at` set to the draft's `created_at`."""
    listings = complete_drafts(drafts, base_url).withColumn(
        "arrived_at", F.col("created_at")
    )
    return encode_listings(listings, keep=["arrived_at"])
