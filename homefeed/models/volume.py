"""Forecast daily event volume per city, one week ahead.

The forecast blends three baselines: the city's mean volume scaled by the weekday seasonality
pooled across all cities, the city's exponentially weighted mean for that weekday over all earlier
weeks, and its count from the previous week. The first suits low-volume cities and the last suits
a changing feed, so the blend with the lowest error on the previous week is selected.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.times import utc_day
from homefeed.storage import materialize

_DAYS_PER_WEEK = 7
# Exponential decay factor: the weight of a week relative to the following week.
_DECAY = 0.85

# Candidate weights for the (pooled, per-city, last week) baselines, most stable blend first.
_BLEND_WEIGHTS = (
    (1, 0, 0),
    (0.5, 0.5, 0),
    (0.5, 0, 0.5),
    (0, 1, 0),
    (0, 0.5, 0.5),
    (0, 0, 1),
)


def daily_volumes(events: DataFrame) -> DataFrame:
    """Count distinct events per city and UTC arrival date."""
    arrivals = events.select(
        "event_id", "city", utc_day("arrived_at").alias("day")
    ).distinct()
    return arrivals.groupBy("city", "day").agg(F.count("*").alias("events"))


def forecast_last_week(volumes: DataFrame, cities: DataFrame) -> DataFrame:
    """Forecast each of the last seven days for every city in `cities`, using only earlier data."""
    volumes = materialize(volumes, "volumes")
    first_day, last_day = volumes.agg(F.min("day"), F.max("day")).first()
    forecasts = materialize(
        _baseline_forecasts(volumes, cities, first_day, last_day), "forecasts"
    )
    errors = forecasts.filter(F.col("weeks_back") == 1).agg(
        *(
            F.zeroifnull(F.sum(F.abs(_blend_forecasts(weights) - F.col("events"))))
            for weights in _BLEND_WEIGHTS
        )
    )
    best_weights, _ = min(
        zip(_BLEND_WEIGHTS, errors.first(), strict=True), key=lambda pair: pair[1]
    )
    return forecasts.filter(F.col("weeks_back") == 0).select(
        "city",
        "day",
        F.col("events").alias("actual_events"),
        F.col("last_week").alias("last_week_events"),
        _blend_forecasts(best_weights).alias("forecast_events"),
    )


def _blend_forecasts(weights: tuple[float, float, float]) -> Column:
    terms = zip(weights, ("pooled", "own", "last_week"), strict=True)
    return sum(float(weight) * F.col(name) for weight, name in terms)


def _baseline_forecasts(
    volumes: DataFrame, cities: DataFrame, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Compute the three baselines for each of the last two weeks, using only earlier weeks."""
    days_back = F.explode(F.sequence(F.lit(0), F.lit(2 * _DAYS_PER_WEEK - 1)))
    calendar = (
        cities.select("city", days_back.alias("days_back"))
        .withColumn("day", F.date_sub(F.lit(last_day), "days_back"))
        .filter(F.col("day").isNotNull())
        .select(
            "city",
            "day",
            F.floor(F.col("days_back") / _DAYS_PER_WEEK).alias("weeks_back"),
            F.weekday("day").alias("weekday"),
        )
    )
    history = volumes.select(
        "city", F.weekday("day").alias("weekday"), "events", F.col("day").alias("seen")
    )
    age_weeks = F.date_diff("day", "seen") / _DAYS_PER_WEEK

    def sum_events(condition: Column, weight: Column | int = 1) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, weight * F.col("events"))))

    # Days without events count as 0, but days before the feed started are excluded from the mean.
    history_weeks = F.floor(F.date_diff("day", F.lit(first_day)) / _DAYS_PER_WEEK)
    total_weight = F.when(
        history_weeks > 0, (1 - F.pow(_DECAY, history_weeks)) / (1 - _DECAY)
    )
    city_baselines = (
        calendar.join(history, ["city", "weekday"], "left")
        .groupBy(*calendar.columns)
        .agg(
            sum_events(age_weeks == 0).alias("events"),
            sum_events(age_weeks == 1).alias("last_week"),
            (
                sum_events(age_weeks > 0, F.pow(_DECAY, age_weeks - 1)) / total_weight
            ).alias("own"),
        )
    )

    def mean_baseline(*keys: str) -> Column:
        return F.avg("own").over(Window.partitionBy("weeks_back", *keys))

    level = F.zeroifnull(mean_baseline("city"))
    pooled = F.coalesce(
        level * F.try_divide(mean_baseline("weekday"), mean_baseline()), level
    )
    return city_baselines.withColumn("pooled", pooled).withColumn(
        "own", F.coalesce("own", "pooled")
    )
