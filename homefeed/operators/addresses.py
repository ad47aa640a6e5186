"""Entity resolution: match listings of the same property by fuzzy address, location and size.

Listings are first clustered into sites that have the same house number, street names within one
typo and nearby coordinates. This uses equality on blocking keys instead of pairwise comparisons,
so the cost stays linear even for large buildings. Each site is then split by the attributes that
distinguish its properties. No clusters are merged after the split, so transitive matches cannot
link different units or opposite ends of a street.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from homefeed import schema
from homefeed.functions.streets import fuzzy_match_keys, with_address_parts
from homefeed.operators.components import connected_components, links_by_shared_key
from homefeed.operators.joins import join_lookup, with_group_aggregates
from homefeed.storage import materialize

# Points this close on both axes always share a grid cell; points three times as far never do.
_PROXIMITY_DEGREES = 0.001
_GRID_SHIFTS = 3
# A larger gap between consecutive sorted living areas indicates different properties.
_AREA_GAP_PERCENT = 8
_MATCH_ATTRIBUTES = ("direction", "street_type", "unit", "bedrooms", "size_class")


def _has_valid_coordinates() -> Column:
    in_bounds = F.col("latitude").between(*schema.LATITUDE_RANGE) & F.col(
        "longitude"
    ).between(*schema.LONGITUDE_RANGE)
    return F.coalesce(in_bounds, F.lit(False))


def _null_if_implausible(column: str, bounds: tuple[int, int]) -> Column:
    """Null out values outside `bounds`, with a 10% tolerance for measurement error."""
    return F.when(
        F.col(column).between(0.9 * bounds[0], 1.1 * bounds[1]), F.col(column)
    )


def get_latest_match_fields(events: DataFrame) -> DataFrame:
    """Return one row per zpid with the latest valid value of each field used for matching."""
    match_fields = {
        "street_address": F.nullif(F.col("street_address"), F.lit("")),
        "unit": F.col("unit"),
        "zipcode": F.col("zipcode"),
        "position": F.when(_has_valid_coordinates(), F.struct("latitude", "longitude")),
        "bedrooms": _null_if_implausible("bedrooms", schema.BEDROOM_RANGE),
        "living_area": _null_if_implausible("living_area", schema.LIVING_AREA_RANGE),
    }
    latest_values = (
        F.max(
            F.when(
                value.isNotNull(),
                F.struct("event_time", "event_id", value.alias("value")),
            )
        )["value"].alias(name)
        for name, value in match_fields.items()
    )
    listings = (
        events.filter(F.col("zpid").isNotNull()).groupBy("zpid").agg(*latest_values)
    )
    return listings.select("*", "position.*").drop("position")


def match_addresses(listings: DataFrame) -> DataFrame:
    """Find listings that describe the same property as another listing, one row per zpid.

    Returns `zpid`, `property_id` (the minimum zpid), `property_size` and `street_address`. Listings
    at a site match if they agree on direction, street type, unit, bedrooms and, within a few
    percent, living area. A missing attribute is imputed from the site if the site has only one
    distinct value for it; if it has several, the listing is ambiguous and stays unmatched. A listing
    without valid coordinates is assigned to the matching site in its zip code, if there is only one.
    """
    parsed = materialize(
        with_address_parts(listings)
        .filter(F.col("name") != "")
        .withColumns({"is_placed": _has_valid_coordinates(), "node": F.col("zpid")}),
        "homes",
    )
    clustered = materialize(_with_size_class(_with_site(parsed)), "sited")
    min_max_aggs = {
        f"{agg_func.__name__}_{attribute}": (agg_func, F.col(attribute))
        for attribute in _MATCH_ATTRIBUTES
        for agg_func in (F.min, F.max)
    }
    imputed_cols, is_unambiguous = [], F.lit(True)
    for attribute in _MATCH_ATTRIBUTES:
        min_value = F.col(f"min_{attribute}")
        max_value = F.col(f"max_{attribute}")
        imputed_cols.append(F.coalesce(attribute, min_value).alias(attribute))
        is_unambiguous &= F.col(attribute).isNotNull() | min_value.eqNullSafe(max_value)
    keyed = (
        with_group_aggregates(clustered, ["site"], "zpid", min_max_aggs)
        .filter(is_unambiguous)
        .select("zpid", "street_address", F.struct("site", *imputed_cols).alias("home"))
    )
    property_aggs = {
        "property_id": (F.min, F.col("zpid")),
        "property_size": (F.sum, F.lit(1)),
    }
    return (
        with_group_aggregates(
            materialize(keyed, "classed"), ["home"], "zpid", property_aggs
        )
        .filter(F.col("property_size") > 1)
        .select("zpid", "property_id", "property_size", "street_address")
    )


def _with_site(listings: DataFrame) -> DataFrame:
    """Add each listing's `site`. Zip codes are used only to match listings without coordinates."""
    blocking_keys = materialize(_build_blocking_keys(listings), "keys")
    has_coords = F.col("is_placed")
    is_postal = F.col("is_postal")
    components = connected_components(
        links_by_shared_key(blocking_keys.filter(has_coords != is_postal))
    )

    def with_initial_site(df: DataFrame) -> DataFrame:
        return df.join(components, "node", "left").withColumn(
            "site", F.coalesce("component", "node")
        )

    zip_keys = with_initial_site(blocking_keys.filter(is_postal))
    candidates = (
        zip_keys.filter(has_coords)
        .groupBy("key")
        .agg(F.min("site").alias("least"), F.max("site").alias("greatest"))
    )
    site_mapping = (
        join_lookup(
            zip_keys.filter(~has_coords),
            materialize(candidates, "sites"),
            ["key"],
            "node",
        )
        .groupBy("site")
        .agg(F.min("least").alias("host"), F.max("greatest").alias("greatest"))
        .filter(F.col("host") == F.col("greatest"))
    )
    joined = join_lookup(
        with_initial_site(listings),
        materialize(site_mapping, "hosts"),
        ["site"],
        "node",
        "left",
    )
    return joined.select(*listings.columns, F.coalesce("host", "site").alias("site"))


def _build_blocking_keys(listings: DataFrame) -> DataFrame:
    """Return the grid and zip code blocking keys that each `node` may share with another."""

    def build_block(is_postal: bool, *key_parts: Column) -> Column:
        block_hash = F.xxhash64("number", *key_parts).alias("place")
        return F.when(
            F.col("zipcode") != "" if is_postal else F.col("is_placed"),
            F.struct(F.lit(is_postal).alias("is_postal"), block_hash),
        )

    # Use three diagonally shifted grids: each axis can split a nearby pair in at most one of them,
    # so the pair shares a cell in at least one.
    axes = [F.col(axis) / _PROXIMITY_DEGREES for axis in ("latitude", "longitude")]
    grid_blocks = (
        build_block(
            False,
            F.lit(shift),
            *(F.floor((axis + shift) / _GRID_SHIFTS) for axis in axes),
        )
        for shift in range(_GRID_SHIFTS)
    )
    block_array = F.array_compact(
        F.array(build_block(True, F.col("zipcode")), *grid_blocks)
    )
    blocks = listings.select(
        "node", "name", "is_placed", F.explode(block_array).alias("block")
    )

    def has_multiple_values(column: str) -> Column:
        return F.min(F.xxhash64(column)) != F.max(F.xxhash64(column))

    # Nearly all blocks have a single listing and can be skipped. Most of the rest have a single
    # spelling and need no fuzzy match keys.
    is_needed = has_multiple_values("node") & ~(
        F.col("block.is_postal") & F.bool_and("is_placed")
    )
    block_flags = blocks.groupBy("block").agg(
        is_needed.alias("is_needed"), has_multiple_values("name").alias("varies")
    )
    name_keys = F.when(F.col("varies"), fuzzy_match_keys(F.col("name"))).otherwise(
        F.array(F.xxhash64("name"))
    )
    return (
        join_lookup(
            blocks,
            materialize(block_flags.filter("is_needed"), "blocks"),
            ["block"],
            "node",
        )
        .withColumn("spelling", F.explode(name_keys))
        .select(
            "node",
            "is_placed",
            "block.is_postal",
            F.struct("block", "spelling").alias("key"),
        )
    )


def _with_size_class(listings: DataFrame) -> DataFrame:
    """Add a `size_class` that groups similar living areas within each site.

    Rounding the log-scaled areas keeps their cardinality low.
    """
    log_area = F.round(
        100 * F.log(_null_if_implausible("living_area", schema.LIVING_AREA_RANGE))
    ).cast("int")
    binned = materialize(
        listings.withColumns(
            {
                "bedrooms": _null_if_implausible("bedrooms", schema.BEDROOM_RANGE),
                "size": F.struct("site", log_area.alias("area")),
            }
        ).select("zpid", "street_address", "site", "size", *_MATCH_ATTRIBUTES[:-1]),
        "sized",
    )
    area_window = Window.partitionBy("size.site").orderBy("size.area")
    is_new_class = (
        F.col("size.area") - F.lag("size.area").over(area_window) > _AREA_GAP_PERCENT
    )
    size_classes = (
        binned.select("size")
        .filter(F.col("size.area").isNotNull())
        .distinct()
        .withColumn("starts_run", is_new_class)
        .select("size", F.count_if("starts_run").over(area_window).alias("size_class"))
    )
    return join_lookup(
        binned, materialize(size_classes, "sizes"), ["size"], "zpid", "left"
    )
