"""Market analytics on current listings, defined as the latest event for each zpid."""

from pyspark.sql import DataFrame, SparkSession

from homefeed.operators import maps, market
from homefeed.operators.comparables import COMPARABLE_INPUTS, find_nearest_comparables
from homefeed.operators.listings import current_listings
from homefeed.operators.rollups import MEASURE_INPUTS
from homefeed.sources.tables import read_table

_PRICE_AREA_COLUMNS = (*market.SEGMENT_KEYS, "price", "living_area")


def _listings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return current_listings(read_table(spark, data_dir, "listing_events"), *columns)


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of the measures by city, home type and bedrooms for dashboard filters."""
    return market.subtotal_cube(
        _listings(spark, data_dir, *market.SEGMENT_KEYS, *MEASURE_INPUTS)
    )


def city_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quartiles per city and home type, which are robust to outliers."""
    return market.price_quartiles(_listings(spark, data_dir, *_PRICE_AREA_COLUMNS))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price-per-square-foot outliers, such as typos, within each city and home type.

    An outlier is over three interquartile ranges outside the quartiles in a group of eight or more.
    """
    return market.find_price_outliers(_listings(spark, data_dir, *_PRICE_AREA_COLUMNS))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each city's listings across the publisher's price bands."""
    return market.price_band_shares(_listings(spark, data_dir, "city", "price"))


def broker_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five brokers per city, with their market share and total listed value."""
    return market.top_brokers(
        _listings(spark, data_dir, "city", "broker_name", "price")
    )


def city_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's daily mean event price, 7-day rolling mean and week-over-week change."""
    return market.daily_price_trend(read_table(spark, data_dir, "listing_events"))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error between estimated value and asking price per city."""
    return market.valuation_errors(
        _listings(spark, data_dir, "city", "price", "zestimate")
    )


def price_cuts_by_listing_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and size of price cuts by city and listing age."""
    columns = ("city", "price", "price_change", "days_on_site")
    return market.price_cuts_by_age(_listings(spark, data_dir, *columns))


def open_house_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count homes with an open house per city, weekday and hour."""
    return market.open_houses_by_hour(_listings(spark, data_dir, "city", "open_house"))


def geo_grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings and their prices by map grid cell at three zoom levels."""
    return maps.heatmap(_listings(spark, data_dir, "latitude", "longitude", "price"))


def high_price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous zones, across city boundaries, where most listings cost over three million.

    Returns one row per high-price 0.01-degree grid cell. Cells that share an edge or corner form a
    zone.
    """
    return maps.find_high_price_zones(
        _listings(spark, data_dir, "latitude", "longitude", "price")
    )


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each listing's five nearest price comparables with the same type and bedroom count.

    The search is exact within a 2 km radius and crosses city boundaries.
    """
    return find_nearest_comparables(_listings(spark, data_dir, *COMPARABLE_INPUTS))
