"""Exact k-nearest-neighbour search over homes with the same type and bedroom count.

A fixed-size grid would compare every home with all others within the maximum distance, which is
quadratic in density. Instead, each location first gets a search radius known to contain enough
homes, and is then searched at a grid resolution that fits that radius. Dense areas use smaller
cells, so the work per location stays roughly constant as the number of homes grows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.geo import (
    EARTH_RADIUS_METRES,
    cartesian_metres,
    great_circle_metres,
    is_valid_coordinate,
    z_order,
)
from homefeed.functions.numbers import is_positive
from homefeed.operators.bloom import apply_bloom_filter
from homefeed.operators.grouping import top_per_key
from homefeed.operators.joins import join_lookup, join_salted
from homefeed.storage import materialize

COMPARABLE_INPUTS = ("home_type", "bedrooms", "latitude", "longitude", "price")

_CATEGORY_KEYS = ("home_type", "bedrooms")
_LOCATION_KEYS = (*_CATEGORY_KEYS, "latitude", "longitude")
_AXES = ("x", "y", "z")
_CELL_KEYS = ("level", "cell_x", "cell_y", "cell_z")
# Identifies a query location: its ID, its minimum zpid and, only if it has multiple homes, its
# `_LOCATION_KEYS`.
_PROBE_COLUMNS = ("spot", "zpid", "shared")

# Each grid level has cells a quarter as wide as the previous level, down to a few centimetres.
_LEVEL_RATIO = 4
_FINEST_LEVEL = 8
_ROUNDING_MARGIN_METRES = 1e-3
_HOMES_PER_PART = 500


def find_nearest_comparables(
    listings: DataFrame, count: int = 5, max_distance_m: float = 2000.0
) -> DataFrame:
    """Return each listing's `count` nearest comparables within `max_distance_m` metres.

    Ties are broken by ascending zpid.
    """
    valid_listings = listings.dropna(subset=list(_CATEGORY_KEYS)).filter(
        is_positive(F.col("price"))
        & is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    homes = materialize(valid_listings.select("zpid", *COMPARABLE_INPUTS), "homes")

    # Co-located homes share one search, which needs `count` + 1 results because it includes the
    # home itself. Only that many of the smallest zpids at a location can appear in any result.
    limit = count + 1
    is_shared = F.count("*").over(Window.partitionBy(*_LOCATION_KEYS)) > 1
    top_homes = top_per_key(homes, _LOCATION_KEYS, ["zpid"], limit).withColumn(
        "is_shared", is_shared
    )
    with_radius = _with_search_radius(top_homes, count, max_distance_m)
    candidates = materialize(
        with_radius.withColumn("spot", F.monotonically_increasing_id()), "candidates"
    )
    pairs = _join_within_radius(candidates, max_distance_m)
    nearest_pairs = top_per_key(
        pairs, ["spot"], ["distance_m", "comparable_zpid"], limit
    )
    comparable = F.struct("distance_m", "comparable_zpid", "comparable_price")
    sorted_comparables = F.sort_array(F.collect_list(comparable)).alias("nearest")
    nearest = materialize(
        nearest_pairs.groupBy(*_PROBE_COLUMNS).agg(sorted_comparables), "nearest"
    )

    neighbours = F.filter(
        "nearest", lambda home: home["comparable_zpid"] != F.col("zpid")
    )
    return (
        _expand_to_homes(homes, nearest)
        .select("zpid", F.posexplode(F.slice(neighbours, 1, count)))
        .select(
            "zpid",
            (F.col("pos") + 1).alias("place"),
            "col.comparable_zpid",
            "col.distance_m",
            "col.comparable_price",
        )
    )


def _expand_to_homes(homes: DataFrame, nearest: DataFrame) -> DataFrame:
    """Return each `zpid` with its location's `nearest` array. Only co-located homes need a join."""
    unshared = nearest.filter(F.col("shared").isNull())
    shared = nearest.filter(F.col("shared").isNotNull()).select("shared.*", "nearest")
    colocated = join_salted(
        _bloom_prefilter(homes, shared, _LOCATION_KEYS), shared, _LOCATION_KEYS, "zpid"
    )
    return unshared.select("zpid", "nearest").union(colocated.select("zpid", "nearest"))


def _bloom_prefilter(
    rows: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep `rows` whose `keys` occur in `build_side`, without shuffling `rows`.

    The result may include false positives.
    """
    key = F.xxhash64(*keys).alias("_key")
    return apply_bloom_filter(
        rows.select("*", key), build_side.select(key), "_key"
    ).drop("_key")


def _position() -> Column:
    return F.struct("latitude", "longitude")


def _with_search_radius(
    candidates: DataFrame, count: int, max_distance_m: float
) -> DataFrame:
    """Add a `radius` covering `count` other homes, capped at `max_distance_m`, and its grid `level`.

    Any `count` homes give an upper bound, and neighbours along a Z-order curve give a tight one.
    The curve is range-partitioned into equal-sized partitions so dense areas do not cause skew.
    """
    sort_keys = ["curve", "latitude", "longitude"]
    partitioned = (
        candidates.withColumn("curve", z_order(F.col("latitude"), F.col("longitude")))
        .repartitionByRange(*_CATEGORY_KEYS, *sort_keys)
        .withColumn("stretch", F.spark_partition_id())
    )
    window = Window.partitionBy("stretch", *_CATEGORY_KEYS).orderBy(*sort_keys)
    distances = [
        great_circle_metres(_position(), F.lag(_position(), offset).over(window))
        for offset in range(-count, count + 1)
        if offset
    ]
    sorted_distances = F.sort_array(
        F.array(*(F.least(distance, F.lit(max_distance_m)) for distance in distances))
    )
    radius = F.col("radius")
    level = F.floor(
        F.log(float(_LEVEL_RATIO), max_distance_m / (radius + _ROUNDING_MARGIN_METRES))
    )
    return (
        partitioned.select(
            *candidates.columns, sorted_distances[count - 1].alias("radius")
        )
        .withColumn(
            "level",
            F.greatest(F.lit(0), F.least(level, F.lit(_FINEST_LEVEL))).cast("int"),
        )
        .withColumns(cartesian_metres(F.col("latitude"), F.col("longitude")))
    )


def _join_within_radius(candidates: DataFrame, max_distance_m: float) -> DataFrame:
    """Join each location to every candidate within its radius, including its own homes."""
    locations = candidates.filter(F.col("place") == 1)
    levels = sorted(row.level for row in locations.select("level").distinct().collect())
    # Cell width is the level's maximum search diameter, so a location probes up to about 8 cells.
    cell_width = 2 * max_distance_m / F.pow(F.lit(_LEVEL_RATIO), "level")
    padded_radius = F.col("radius") + _ROUNDING_MARGIN_METRES

    probes = locations.withColumn(
        "shared", F.when(F.col("is_shared"), F.struct(*_LOCATION_KEYS))
    ).select(*_PROBE_COLUMNS, *_LOCATION_KEYS, *_AXES, "radius", "level")
    for axis in _AXES:
        first, last = (
            F.floor((F.col(axis) + sign * padded_radius) / cell_width)
            for sign in (-1, 1)
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
    grid_index = candidates.withColumn(
        "level", F.explode(F.lit(levels).cast("array<int>"))
    ).select(
        *_CATEGORY_KEYS,
        "level",
        *(F.floor(F.col(axis) / cell_width).alias(f"cell_{axis}") for axis in _AXES),
        _position().alias("other_position"),
        F.col("zpid").alias("comparable_zpid"),
        F.col("price").alias("comparable_price"),
    )

    # Filter on latitude first: it gives a lower bound on the distance and needs no trigonometry.
    delta_lat = F.abs(F.radians(F.col("other_position.latitude") - F.col("latitude")))
    distance = great_circle_metres(_position(), F.col("other_position"))
    return (
        _join_by_cell(probes, grid_index)
        .filter(delta_lat * EARTH_RADIUS_METRES <= padded_radius)
        .select(
            *_PROBE_COLUMNS,
            distance.alias("distance_m"),
            "comparable_zpid",
            "comparable_price",
        )
        .filter(F.col("distance_m") <= F.least(padded_radius, F.lit(max_distance_m)))
    )


def _join_by_cell(probes: DataFrame, grid_index: DataFrame) -> DataFrame:
    """Join probes to homes by grid cell, salting skewed cells.

    A coarse cell may cover an entire dense area, so its homes are salted and each probe is
    replicated across all salts. Bloom filters drop nearly all unmatched rows before the shuffle.
    """
    join_keys = [*_CATEGORY_KEYS, *_CELL_KEYS]
    probed_cells = materialize(probes.select(*join_keys).distinct(), "asked")
    candidates = _bloom_prefilter(grid_index, probed_cells, join_keys)
    salt_count = F.ceil(F.count("*") / _HOMES_PER_PART).alias("parts")
    salt_counts = materialize(candidates.groupBy(*join_keys).agg(salt_count), "cells")
    skewed_cells = salt_counts.filter(F.col("parts") > 1)

    def with_salt_count(rows: DataFrame, salt_by: str) -> DataFrame:
        return join_lookup(rows, skewed_cells, join_keys, salt_by, "left").fillna(
            1, ["parts"]
        )

    salted_candidates = with_salt_count(candidates, "comparable_zpid").withColumn(
        "part", F.pmod(F.xxhash64("comparable_zpid"), F.col("parts"))
    )
    all_salts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    salted_probes = with_salt_count(
        _bloom_prefilter(probes, salt_counts, join_keys), "spot"
    ).withColumn("part", all_salts)
    return salted_probes.drop("parts").join(
        salted_candidates.drop("parts"), [*join_keys, "part"]
    )
