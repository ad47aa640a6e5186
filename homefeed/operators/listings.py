"""Derive current listing state, price history and daily inventory from events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.numbers import is_positive, positive_or_null
from homefeed.functions.times import MINUTE, micros, utc_day
from homefeed.operators.grouping import last_per_key
from homefeed.operators.running import (
    count_before,
    max_before,
    min_after,
    with_running_aggregates,
)

# A listing's events are ordered by event time, with event ID as the tiebreaker.
EVENT_ORDER = ("event_time", "event_id")


def filter_dated_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null `zpid` and `event_time`."""
    return events.filter(F.col("zpid").isNotNull() & F.col("event_time").isNotNull())


def filter_priced_events(events: DataFrame) -> DataFrame:
    """Keep events with a `zpid`, an `event_time` and a finite, positive price."""
    return filter_dated_events(events).filter(is_positive(F.col("price")))


def current_listings(events: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `zpid` with the `columns` of its latest event."""
    return last_per_key(
        events.filter(F.col("zpid").isNotNull()), ["zpid"], EVENT_ORDER, columns
    )


def newest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per `zpid` with its earliest `first_seen`.

    Input order and duplicates do not affect the result.
    """
    columns = [
        column for column in states.columns if column not in ("zpid", "first_seen")
    ]
    first_seen = F.min("first_seen").alias("first_seen")
    return last_per_key(states, ["zpid"], EVENT_ORDER, columns, [first_seen])


def daily_snapshots(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the `columns` of the latest event per listing and UTC `day`."""
    dated_events = filter_dated_events(events).withColumn("day", utc_day("event_time"))
    return last_per_key(dated_events, ["zpid", "day"], EVENT_ORDER, columns)


def price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per listing and consecutive run of equal prices."""
    prices = last_per_key(
        filter_priced_events(events), ["zpid", "event_time"], ["event_id"], ["price"]
    )
    window_kwargs = {
        "keys": ["zpid"],
        "position": F.unix_micros("event_time"),
        "slice_width": micros(MINUTE),
    }
    previous = max_before(F.struct("event_time", "price"))
    changes = (
        with_running_aggregates(prices, **window_kwargs, values={"previous": previous})
        .select(
            "zpid",
            "event_time",
            "price",
            F.col("previous.price").alias("previous_price"),
        )
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
    )
    version_aggs = {
        "earlier_runs": count_before(),
        "valid_to": min_after(F.col("event_time")),
    }
    return with_running_aggregates(
        changes, **window_kwargs, values=version_aggs
    ).select(
        "zpid",
        (F.col("earlier_runs") + 1).cast("int").alias("version"),
        "price",
        "previous_price",
        F.col("event_time").alias("valid_from"),
        "valid_to",
    )


def active_inventory(events: DataFrame, active_days: int = 7) -> DataFrame:
    """Summarize active listings per day and city, counting each once in its state as of that day.

    A listing is active for `active_days` from each of its events, including the event day.
    """
    listing_window = Window.partitionBy("zpid").orderBy("day")
    last_day = filter_dated_events(events).select(utc_day(F.max("event_time"))).scalar()
    active_intervals = daily_snapshots(events, ["city", "price"]).select(
        "city",
        positive_or_null(F.col("price")).alias("price"),
        F.col("day").alias("first_day"),
        F.least(
            F.date_add("day", active_days - 1),
            F.date_sub(F.lead("day").over(listing_window), 1),
            last_day,
        ).alias("last_day"),
        F.lag("day").over(listing_window).isNull().alias("is_new"),
    )
    # Aggregate intervals before exploding them into days to generate far fewer rows.
    cohorts = active_intervals.groupBy("city", "first_day", "last_day").agg(
        F.count("*").alias("listings"),
        F.count_if("is_new").alias("new"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
    )
    new_listing_count = F.when(
        F.col("day") == F.col("first_day"), F.col("new")
    ).otherwise(0)
    day_offset = F.explode(F.sequence(F.lit(0), F.date_diff("last_day", "first_day")))
    return (
        cohorts.withColumn("offset", day_offset)
        .withColumn("day", F.date_add("first_day", "offset"))
        .groupBy("day", "city")
        .agg(
            F.sum("listings").alias("active_listings"),
            F.sum(new_listing_count).alias("new_listings"),
            F.try_divide(F.sum("price_sum"), F.sum("price_count")).alias(
                "average_price"
            ),
        )
    )
