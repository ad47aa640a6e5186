"""Detect alert conditions in a batch, using state from previous batches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.numbers import floor_div, is_finite
from homefeed.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    interval,
    micros,
    period_number,
    shift_timestamp,
)
from homefeed.operators.running import max_before, with_running_aggregates

BASELINE_SPAN = 7 * DAY
RELISTING_SPAN = DAY
INACTIVITY_SPAN = 2 * HOUR

# Arrival time in epoch microseconds that sorts before any real arrival.
_MIN_ARRIVAL_SENTINEL = -(2**62)


def merge_sessions(sessions: DataFrame, events: DataFrame, gap: timedelta) -> DataFrame:
    """Merge new `events` into each broker's `sessions`, splitting on inactivity longer than `gap`.

    New events are sessionized first, so a task processes at most one row per broker for each
    `gap` interval.
    """
    session_window = F.session_window("event_time", interval(gap))
    new_sessions = events.groupBy("broker_name", session_window).agg(
        F.count("*"), F.sum("living_area")
    )
    combined = sessions.union(
        new_sessions.select(
            "broker_name", "session_window.*", *new_sessions.columns[2:]
        )
    )
    window = Window.partitionBy("broker_name").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        combined.withColumn("is_apart", F.col("session_start") > max_previous_end)
        .withColumn("session", F.count_if("is_apart").over(window))
        .groupBy("broker_name", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("events").alias("events"),
            F.sum("total_living_area").alias("total_living_area"),
        )
        .drop("session")
    )


def union_with_known_prices(events: DataFrame, known_prices: DataFrame) -> DataFrame:
    """Union new events with each listing's last known price, which sorts first by `arrival`."""
    price_state = known_prices.withColumn("arrival", F.lit(_MIN_ARRIVAL_SENTINEL))
    new_events = events.withColumn("arrival", F.unix_micros("arrived_at"))
    return price_state.unionByName(new_events, allowMissingColumns=True)


def price_candidates(prices: DataFrame) -> DataFrame:
    """Deduplicate the output of `union_with_known_prices` by listing and event time.

    Keeps the earliest arrival, since later rows with the same event time cannot be updates.
    """
    earliest = F.min(F.struct("arrival", "event_id", "city", "price")).alias("first")
    return (
        prices.groupBy("zpid", "event_time")
        .agg(earliest)
        .select("zpid", "event_time", "first.*")
    )


def price_drops(candidates: DataFrame, min_drop_percent: int = 5) -> DataFrame:
    """Return price drops of at least `min_drop_percent`, ignoring out-of-order events."""
    with_previous = with_running_aggregates(
        candidates,
        keys=["zpid"],
        position=F.col("arrival"),
        tie_break="event_id",
        slice_width=micros(MINUTE),
        values={"last": max_before(F.struct("event_time", "price"))},
    )
    price = F.col("price")
    previous = F.col("last.price")
    is_newer = F.col("event_time") > F.col("last.event_time")
    return with_previous.filter(
        is_newer & (100 * price <= (100 - min_drop_percent) * previous)
    ).select(
        "event_id",
        "zpid",
        "event_time",
        "city",
        "price",
        previous.alias("previous_price"),
        ((previous - price) / previous).alias("drop_share"),
    )


def price_spikes(
    hourly_totals: DataFrame, factor: float = 2.0, min_events: int = 3
) -> DataFrame:
    """Return hours when a city's mean price is `factor` times above or below its trailing-week mean.

    `hourly_totals` must have `city`, `hour_start`, `events` and `price_sum`.
    """
    baseline_window = (
        Window.partitionBy("city")
        .orderBy(period_number("hour_start", HOUR))
        .rangeBetween(-(BASELINE_SPAN // HOUR), -1)
    )
    baseline_events = F.sum("events").over(baseline_window)
    with_baseline = hourly_totals.withColumns(
        {
            "average_price": F.col("price_sum") / F.col("events"),
            "baseline_events": baseline_events,
            "baseline_price": F.sum("price_sum").over(baseline_window)
            / baseline_events,
        }
    )
    mean = F.col("average_price")
    baseline = F.col("baseline_price")
    direction = F.when(mean >= factor * baseline, "up").when(
        mean <= baseline / factor, "down"
    )
    has_min_events = (F.col("events") >= min_events) & (
        F.col("baseline_events") >= min_events
    )
    return with_baseline.filter(has_min_events & direction.isNotNull()).select(
        "city",
        "hour_start",
        direction.alias("direction"),
        "events",
        "average_price",
        "baseline_events",
        "baseline_price",
    )


def activity_slots(
    events: DataFrame, slot_width: timedelta = INACTIVITY_SPAN
) -> DataFrame:
    """Return the first and last event time per city and time slot.

    A gap longer than `slot_width` cannot fall within a single slot, so no such gap is lost.
    """
    return (
        events.filter(F.col("event_time").isNotNull())
        .groupBy("city", period_number("event_time", slot_width).alias("slot"))
        .agg(
            F.min("event_time").alias("first_at"), F.max("event_time").alias("last_at")
        )
    )


def silences(slots: DataFrame, threshold: timedelta = INACTIVITY_SPAN) -> DataFrame:
    """Find inactivity gaps longer than `threshold` in each city's `activity_slots`.

    An ongoing gap has a null `silent_until` and is measured up to the latest event in any city.
    """
    gaps = slots.select(
        "city",
        F.col("last_at").alias("silent_from"),
        F.lead("first_at")
        .over(Window.partitionBy("city").orderBy("slot"))
        .alias("silent_until"),
    )
    gap_end = F.coalesce("silent_until", slots.select(F.max("last_at")).scalar())
    gap_micros = F.unix_micros(gap_end) - F.unix_micros("silent_from")
    return gaps.filter(gap_micros > micros(threshold)).withColumn(
        "silent_ms", floor_div(gap_micros, 1000)
    )


def relistings(events: DataFrame, lookback: timedelta = RELISTING_SPAN) -> DataFrame:
    """Match each new event to the latest earlier event with the same address and a different zpid.

    Only matches within `lookback` are returned. `events` must be deduplicated and have `is_new`.

    No pairwise comparison is needed: the match is either the latest earlier event at the address
    or, if that has the same zpid, its `rival` (the latest event before it with a different zpid).
    Both are computed within each minute and then across minutes, so a skewed address is never
    sorted in a single task.
    """
    observations = events.select(
        "address",
        "is_new",
        period_number("event_time", MINUTE).alias("minute"),
        F.unix_micros("event_time").alias("instant"),
        F.struct("event_time", "event_id", "zpid", "price").alias("sighting"),
    )
    minute_keys = ["address", "minute"]
    within_minute = _with_previous_listing(observations, minute_keys)
    latest_per_minute = (
        within_minute.groupBy(*minute_keys)
        .agg(F.max(F.struct("sighting", "rival")).alias("end"))
        .select(
            *minute_keys,
            F.explode(F.array("end.sighting", "end.rival")).alias("sighting")
        )
        .filter(F.col("sighting").isNotNull())
    )
    from_earlier_minutes = (
        _with_previous_listing(latest_per_minute, ["address"])
        .select(*minute_keys, _latest_before("minute", ["address"]).alias("far"))
        .filter(F.col("far").isNotNull())
        .distinct()
    )
    joined = within_minute.withColumn(
        "near", _latest_before("instant", minute_keys)
    ).join(from_earlier_minutes, minute_keys, "left")

    current, match = F.col("sighting"), F.col("match")
    candidates = [
        F.col(column)[field]
        for column in ("near", "far")
        for field in ("sighting", "rival")
    ]
    latest_match = F.greatest(
        *(F.when(other["zpid"] != current["zpid"], other) for other in candidates)
    )
    both_finite = is_finite(current["price"]) & is_finite(match["price"])
    return (
        joined.withColumn("match", latest_match)
        .filter(
            F.col("is_new")
            & (current["event_time"] <= shift_timestamp(match["event_time"], lookback))
        )
        .select(
            current["event_id"].alias("event_id"),
            current["zpid"].alias("zpid"),
            "address",
            match["event_id"].alias("earlier_event_id"),
            match["zpid"].alias("earlier_zpid"),
            F.when(both_finite, current["price"] - match["price"]).alias(
                "price_difference"
            ),
        )
    )


def _with_previous_listing(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `rival`, the latest preceding `sighting` with a different zpid."""
    window = Window.partitionBy(*keys).orderBy("sighting")
    previous = F.col("previous")
    previous_if_changed = F.when(previous["zpid"] != F.col("sighting.zpid"), previous)
    return (
        observations.withColumn("previous", F.lag("sighting").over(window))
        .withColumn("rival", F.max(previous_if_changed).over(window))
        .drop("previous")
    )


def _latest_before(order_by: str, keys: Sequence[str]) -> Column:
    """Return the latest `sighting` and its `rival` among rows with a strictly lower `order_by`."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return F.max(F.struct("sighting", "rival")).over(window)
