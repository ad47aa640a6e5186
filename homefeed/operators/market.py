"""Market metrics, mostly over current listings. A null city or home type forms its own group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.listing_fields import price_per_sqft
from homefeed.functions.numbers import finite_or_null, is_positive, positive_or_null
from homefeed.functions.times import utc_day
from homefeed.operators.grouping import top_per_key
from homefeed.operators.joins import join_null_safe, join_salted
from homefeed.operators.quantiles import exact_quantiles, interpolated_quantile
from homefeed.operators.rollups import MEASURES, merge_subtotals, subtotals, with_means
from homefeed.schema import PRICE_BANDS, PRICE_RANGE
from homefeed.storage import materialize

SEGMENT_KEYS = ("city", "home_type")
AGE_BUCKETS = (0, 30, 60, 90, 180)

_OPEN_HOUSE_PATTERN = (
    r"\A(Mon|Tue|Wed|Thu|Fri|Sat|Sun)\. (1[0-2]|[1-9])([ap]m)-(1[0-2]|[1-9])([ap]m)\z"
)


def _filter_priced(df: DataFrame) -> DataFrame:
    return df.filter(is_positive(F.col("price")))


def _with_price_per_sqft(listings: DataFrame) -> DataFrame:
    per_sqft = price_per_sqft(F.col("price"), F.col("living_area"))
    return _filter_priced(listings).withColumn("price_per_sqft", per_sqft)


def subtotal_cube(
    listings: DataFrame, keys: Sequence[str] = (*SEGMENT_KEYS, "bedrooms")
) -> DataFrame:
    """Compute the measures for every subset of `keys`.

    `by_<key>` distinguishes a subtotal from a group with a null key. Listings are pre-aggregated
    by all keys, so the cube expands only those groups.
    """
    grouped = listings.withColumn("price", finite_or_null(F.col("price"))).groupBy(
        *keys
    )
    grouping_flags = {f"by_{key}": F.grouping(key) == 0 for key in keys}
    cube = (
        grouped.agg(*subtotals())
        .cube(*keys)
        .agg(
            *(flag.alias(name) for name, flag in grouping_flags.items()),
            *merge_subtotals(),
        )
    )
    return with_means(cube).select(*grouping_flags, *keys, "listing_count", *MEASURES)


def price_quartiles(listings: DataFrame) -> DataFrame:
    """Compute exact price quartiles and the median price per square foot by city and home type."""
    priced = _with_price_per_sqft(listings)
    quantiles = {
        "p25_price": interpolated_quantile("price", 0.25),
        "median_price": interpolated_quantile("price", 0.5),
        "p75_price": interpolated_quantile("price", 0.75),
        "median_price_per_sqft": interpolated_quantile("price_per_sqft", 0.5),
    }
    counts = priced.groupBy(*SEGMENT_KEYS).agg(F.count("*").alias("listings"))
    return join_null_safe(
        counts, exact_quantiles(priced, SEGMENT_KEYS, quantiles), SEGMENT_KEYS
    )


def find_price_outliers(
    listings: DataFrame, iqr_multiplier: float = 3.0, min_group_size: int = 8
) -> DataFrame:
    """Find listings whose price per square foot is an outlier within their segment.

    Outliers lie more than `iqr_multiplier` interquartile ranges below Q1 or above Q3.
    """
    value = F.col("price_per_sqft")
    q1 = F.col("q1")
    q3 = F.col("q3")
    valid_listings = _with_price_per_sqft(listings).filter(value.isNotNull())
    segment = F.struct(*SEGMENT_KEYS).alias("segment")
    unit_prices = materialize(valid_listings.select("zpid", segment, value), "measured")
    eligible_segments = (
        unit_prices.groupBy("segment").count().filter(F.col("count") >= min_group_size)
    )
    quartiles = exact_quantiles(
        unit_prices,
        ["segment"],
        {
            "q1": interpolated_quantile("price_per_sqft", 0.25),
            "q3": interpolated_quantile("price_per_sqft", 0.75),
        },
    ).join(eligible_segments, "segment", "left_semi")
    margin = iqr_multiplier * (q3 - q1)
    side = F.when(value < q1 - margin, "low").when(value > q3 + margin, "high")
    return (
        join_salted(unit_prices, quartiles, ["segment"], "zpid")
        .select("zpid", "segment.*", value, q1, q3, side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def valuation_errors(listings: DataFrame) -> DataFrame:
    """Summarize the error of the estimated value relative to the asking price, per city."""
    price = F.col("price")
    price_diff = F.col("zestimate") - F.col("price")
    errors = (
        _filter_priced(listings)
        .filter(F.col("zestimate") > 0)
        .withColumns(
            {"error": price_diff / price, "abs_error": F.abs(price_diff / price)}
        )
    )
    shares = errors.groupBy("city").agg(
        F.count("*").alias("listings"),
        (F.count_if(20 * F.abs(price_diff) <= price) / F.count("*")).alias(
            "share_within_5pct"
        ),
        (F.count_if(price_diff > 0) / F.count("*")).alias("share_above_price"),
    )
    medians = {
        f"median_{name}": interpolated_quantile(name, 0.5)
        for name in ("error", "abs_error")
    }
    return join_null_safe(
        shares, exact_quantiles(errors, ["city"], medians), ["city"]
    ).select("city", "listings", *medians, "share_within_5pct", "share_above_price")


def price_band_shares(listings: DataFrame) -> DataFrame:
    """Compute the count and share of each city's listings by price band, including empty bands."""
    price = F.col("price")
    band = F.when(price.isNull() | price.isNaN(), "unknown").when(
        price < PRICE_RANGE[0], "below"
    )
    for price_band in PRICE_BANDS:
        band = band.when(price <= price_band.high, price_band.name)
    names = [
        "unknown",
        "below",
        *(price_band.name for price_band in PRICE_BANDS),
        "above",
    ]
    counts = (
        listings.withColumn("band", band.otherwise("above"))
        .groupBy("city")
        .agg(
            F.count("*").alias("total"),
            *(F.count_if(F.col("band") == n).alias(n) for n in names),
        )
    )
    return counts.unpivot(["city", "total"], names, "band", "listings").select(
        "city", "band", "listings", (F.col("listings") / F.col("total")).alias("share")
    )


def top_brokers(listings: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each city's top brokers by listing count, with their share of brokered listings."""
    brokered = listings.filter(F.col("broker_name").isNotNull())
    brokers = brokered.groupBy("city", "broker_name").agg(
        F.count("*").alias("listings"),
        F.sum(positive_or_null(F.col("price"))).alias("listed_value"),
    )
    totals = brokered.groupBy("city").agg(F.count("*").alias("total"))
    ranked_brokers = top_per_key(
        brokers, ["city"], [F.desc("listings"), "broker_name"], top_n
    )
    share = F.col("listings") / F.col("total")
    return join_null_safe(ranked_brokers, totals, ["city"]).select(
        "city", "place", "broker_name", "listings", share.alias("share"), "listed_value"
    )


def daily_price_trend(events: DataFrame) -> DataFrame:
    """Compute the mean price, 7-day rolling mean and week-over-week ratio per city and day."""
    daily_prices = (
        _filter_priced(events.filter(F.col("event_time").isNotNull()))
        .groupBy("city", utc_day("event_time").alias("day"))
        .agg(F.count("*").alias("events"), F.sum("price").alias("price_sum"))
        .withColumn("average_price", F.col("price_sum") / F.col("events"))
    )
    city_window = Window.partitionBy("city").orderBy(F.unix_date("day"))
    rolling_7d = city_window.rangeBetween(-6, 0)
    lag_7d = city_window.rangeBetween(-7, -7)
    return daily_prices.select(
        "city",
        "day",
        "events",
        "average_price",
        (F.sum("price_sum").over(rolling_7d) / F.sum("events").over(rolling_7d)).alias(
            "average_price_7d"
        ),
        (F.col("average_price") / F.max("average_price").over(lag_7d)).alias(
            "week_ratio"
        ),
    )


def price_cuts_by_age(
    listings: DataFrame, age_buckets: Sequence[int] = AGE_BUCKETS
) -> DataFrame:
    """Count price cuts and increases, and average the relative cut, per city and age bucket."""
    age = F.col("days_on_site")
    change = F.col("price_change").cast("double")
    age_from = F.coalesce(
        *(F.when(age >= bound, bound) for bound in sorted(age_buckets, reverse=True))
    )
    cut_ratio = F.when(change < 0, -change / (F.col("price") - change))
    return (
        _filter_priced(listings)
        .filter(age >= min(age_buckets))
        .groupBy("city", age_from.alias("age_from"))
        .agg(
            F.count("*").alias("listings"),
            F.count_if(change < 0).alias("cuts"),
            F.count_if(change > 0).alias("raises"),
            F.avg(cut_ratio).alias("average_cut"),
        )
    )


def open_houses_by_hour(listings: DataFrame) -> DataFrame:
    """Count open houses per city, weekday and hour, parsed from strings such as 'Sat. 4pm-6pm'."""

    def extract_group(group: int) -> Column:
        return F.regexp_extract("open_house", _OPEN_HOUSE_PATTERN, group)

    def parse_hour(group: int) -> Column:
        return extract_group(group).try_cast("int") % 12 + F.when(
            extract_group(group + 1) == "pm", 12
        ).otherwise(0)

    start_hour = parse_hour(2)
    end_hour = parse_hour(4)
    hours = F.explode(
        F.when(end_hour > start_hour, F.sequence(start_hour, end_hour - 1))
    )
    return (
        listings.groupBy("city", "open_house")
        .count()
        .select(
            "city",
            "count",
            extract_group(1).alias("weekday"),
            hours.alias("hour_of_day"),
        )
        .groupBy("city", "weekday", "hour_of_day")
        .agg(F.sum("count").alias("open_homes"))
    )


def top_priced_listings(prices: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` listings with the highest `top_price` per `day` and city.

    Supports incremental updates: running on its own output plus new rows matches a full recompute.
    """
    max_prices = prices.groupBy("day", "city", "zpid").agg(
        F.max("top_price").alias("top_price")
    )
    return top_per_key(
        max_prices, ["day", "city"], [F.desc("top_price"), "zpid"], top_n
    )
