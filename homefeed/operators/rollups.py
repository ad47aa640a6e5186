"""Aggregate the four market measures by time and location.

Each measure ignores its own nulls and is null if it has no values. A NaN price makes the average
price NaN, and null cities form their own group.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.times import MINUTE, interval, period_start

MEASURE_INPUTS = ("price", "living_area", "zestimate", "bedrooms")
MEASURES = ("average_price", "total_living_area", "average_zestimate", "total_bedrooms")
ROLLUP_INPUTS = ("event_time", "city", *MEASURE_INPUTS)

_SUBTOTAL_COLUMNS = (
    "listing_count",
    "price_sum",
    "price_count",
    "zestimate_sum",
    "zestimate_count",
    "total_living_area",
    "total_bedrooms",
)


def measures() -> list[Column]:
    return [
        F.avg("price").alias("average_price"),
        F.sum("living_area").alias("total_living_area"),
        F.avg("zestimate").alias("average_zestimate"),
        F.sum("bedrooms").alias("total_bedrooms"),
    ]


def listing_count() -> Column:
    return F.count("*").alias("listing_count")


def subtotals() -> list[Column]:
    """Return additive sums and counts which, unlike means, can be rolled up to a coarser grain."""
    return [
        listing_count(),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_count"),
        F.sum(F.col("zestimate").cast("double")).alias("zestimate_sum"),
        F.count("zestimate").alias("zestimate_count"),
        F.sum("living_area").alias("total_living_area"),
        F.sum("bedrooms").alias("total_bedrooms"),
    ]


def merge_subtotals() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUBTOTAL_COLUMNS]


def with_means(df: DataFrame) -> DataFrame:
    """Add `average_price` and `average_zestimate`, computed from the subtotal columns."""
    return df.withColumns(
        {
            "average_price": F.try_divide("price_sum", "price_count"),
            "average_zestimate": F.try_divide("zestimate_sum", "zestimate_count"),
        }
    )


def window_rollup(
    events: DataFrame,
    size: timedelta = MINUTE,
    slide: timedelta | None = None,
    keys: Sequence[str] = ("city",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the measures by epoch-aligned event-time `window` and `keys` (batch or streaming).

    Events with a null event time are dropped. `extra` aggregate columns precede the measures.
    """
    window = F.window("event_time", interval(size), interval(slide or size))
    return events.groupBy(window, *keys).agg(*extra, *measures())


def flatten_window(rollup: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end`."""
    return rollup.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *(column for column in rollup.columns if column != "window"),
    )


def segment_rollup(
    events: DataFrame, keys: Sequence[str] = ("city", "home_type")
) -> DataFrame:
    """Aggregate the measures by `keys` over all time."""
    return events.groupBy(*keys).agg(*measures())


def period_subtotals(events: DataFrame, duration: timedelta) -> DataFrame:
    """Compute subtotals and means by event-time `period_start` and city."""
    start = period_start("event_time", duration).alias("period_start")
    timestamped_events = events.filter(F.col("event_time").isNotNull())
    return with_means(timestamped_events.groupBy(start, "city").agg(*subtotals()))


def rollup_periods(periods: DataFrame, duration: timedelta) -> DataFrame:
    """Roll up `period_subtotals` to longer periods without rescanning the events."""
    start = period_start("period_start", duration).alias("period_start")
    return with_means(periods.groupBy(start, "city").agg(*merge_subtotals()))
