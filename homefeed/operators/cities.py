"""Standardize and validate listings against the publisher's city reference table."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.listing_fields import lot_acres
from homefeed.operators.joins import broadcast_if_small
from homefeed.schema import MAX_CITY_OFFSET_DEGREES
from homefeed.storage import materialize

CITY_CHECK_INPUTS = ("city", "zipcode", "latitude", "longitude")

_CELLS_PER_DEGREE = 10
_ROUNDING_MARGIN = 1e-9


def _is_in_bounding_box(centre: Column) -> Column:
    """Check whether the row is in the bounding box around `centre`; null without coordinates."""
    return (
        F.abs(F.col("latitude") - centre["latitude"]) <= MAX_CITY_OFFSET_DEGREES
    ) & (F.abs(F.col("longitude") - centre["longitude"]) <= MAX_CITY_OFFSET_DEGREES)


def _normalize_name(column: str) -> Column:
    """Trim a name, normalize it to Unicode NFC and lowercase it."""

    # Spark has no built-in Unicode normalization. The UDF is defined locally so that it is
    # serialized by value and executors do not need this package installed.
    @F.pandas_udf("string")
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC")

    return F.lower(normalize_nfc(F.trim(column)))


def _match_city_names(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Map each raw `city` value that matches a reference city to its canonical `name`."""
    names = cities.groupBy(_normalize_name("city").alias("name_key")).agg(
        F.min("city").alias("name")
    )
    raw_names = (
        events.select("city").distinct().withColumn("name_key", _normalize_name("city"))
    )
    return materialize(
        raw_names.join(names, "name_key").select("city", "name"), "spellings"
    )


def _cell(degrees: Column) -> Column:
    return F.floor(degrees * _CELLS_PER_DEGREE)


def _centres_by_cell(cities: DataFrame) -> DataFrame:
    """Index city centres by the coarse grid cells that their bounding boxes overlap."""
    max_offset = MAX_CITY_OFFSET_DEGREES + _ROUNDING_MARGIN
    city_cells = cities
    for axis, cell_column in (("latitude", "cell_row"), ("longitude", "cell_col")):
        cells = F.sequence(
            _cell(F.col(axis) - max_offset), _cell(F.col(axis) + max_offset)
        )
        city_cells = city_cells.withColumn(cell_column, F.explode(cells))
    centre = F.struct("city", "latitude", "longitude")
    return city_cells.groupBy("cell_row", "cell_col").agg(
        F.collect_list(centre).alias("centres")
    )


def standardize_listings(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Return each distinct event's canonical city and lot size in acres.

    The city is matched by name, falling back to zip code and then coordinates.
    """
    zip_key = F.substring("zipcode", 1, 5).alias("zip_key")
    name_lookup = _match_city_names(events, cities)
    zip_lookup = cities.groupBy(zip_key).agg(F.min("city").alias("zip"))

    def distance_sort_key(centre: Column) -> Column:
        delta_lat, delta_lon = (
            F.col(axis) - centre[axis] for axis in ("latitude", "longitude")
        )
        distance_sq = (delta_lat * delta_lat + delta_lon * delta_lon).alias("distance")
        return F.when(
            _is_in_bounding_box(centre),
            F.struct(distance_sq, centre["city"].alias("city")),
        )

    matches = {
        "name": F.col("name"),
        "zipcode": F.col("zip"),
        "position": F.array_min(F.transform("centres", distance_sort_key))["city"],
    }
    matched_by = F.coalesce(
        *(F.when(city.isNotNull(), method) for method, city in matches.items())
    )
    keyed = events.select(
        "event_id",
        "city",
        "latitude",
        "longitude",
        lot_acres(F.col("lot_area_value"), F.col("lot_area_unit")).alias("lot_acres"),
        zip_key,
        _cell(F.col("latitude")).alias("cell_row"),
        _cell(F.col("longitude")).alias("cell_col"),
    )
    return (
        keyed.join(broadcast_if_small(name_lookup), "city", "left")
        .join(broadcast_if_small(zip_lookup), "zip_key", "left")
        .join(
            broadcast_if_small(_centres_by_cell(cities)),
            ["cell_row", "cell_col"],
            "left",
        )
        .select(
            "event_id",
            F.coalesce(*matches.values()).alias("std_city"),
            F.coalesce(matched_by, F.lit("none")).alias("matched_by"),
            "lot_acres",
        )
        .distinct()
    )


def check_against_cities(listings: DataFrame, cities: DataFrame) -> DataFrame:
    """Add a `problems` array of failed city, zip code and coordinate checks; empty if all pass."""
    city_lookup = cities.select(
        "city", F.struct("zipcode", "latitude", "longitude").alias("_listed")
    )
    reference = F.col("_listed")
    in_bounds = F.coalesce(_is_in_bounding_box(reference), F.lit(False))
    errors = F.array(
        F.when(~F.col("zipcode").eqNullSafe(reference["zipcode"]), "wrong_zipcode"),
        F.when(~in_bounds, "stray_position"),
    )
    problems = F.when(reference.isNull(), F.lit(["unknown_city"])).otherwise(
        F.array_compact(errors)
    )
    joined = listings.join(broadcast_if_small(city_lookup), "city", "left")
    return joined.select(*listings.columns, problems.alias("problems"))
