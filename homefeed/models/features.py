"""Shared numeric features for listing models, kept non-null and finite even on dirty input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed import schema
from homefeed.functions.listing_fields import lot_acres

HOME_INPUTS = (
    "city",
    "zipcode",
    "latitude",
    "longitude",
    "home_type",
    "bedrooms",
    "bathrooms",
    "living_area",
    "lot_area_value",
    "lot_area_unit",
)

# Defaults for imputing missing and out-of-range values.
_DEFAULT_BEDROOMS = 3
_DEFAULT_ACRES = 0.6
_AREA_PER_BEDROOM = sum(schema.AREA_PER_BEDROOM) / 2
_PLAUSIBLE_ACRES = (0.01, 100.0)


def is_held_out() -> Column:
    """Return whether a listing is in the deterministic 20% holdout set."""
    return F.col("zpid").endswith("0") | F.col("zpid").endswith("5")


def has_plausible_price() -> Column:
    return F.col("price").between(*schema.PRICE_RANGE)


def examples_or_fallback(
    examples: DataFrame, label_col: str, default: float | str
) -> DataFrame:
    """Return `examples`, or one placeholder row if it is empty, so the model fits a constant."""
    if not examples.isEmpty():
        return examples
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in examples.schema
    )
    return (
        examples.sparkSession.range(1)
        .select(*null_columns)
        .withColumn(label_col, F.lit(default))
    )


def in_range_or_null(value: Column, bounds: tuple[float, float]) -> Column:
    return F.when(value.between(*bounds), value)


def size_features() -> dict[str, Column]:
    """Return log-transformed room count, living area and lot size features.

    If either bedrooms or living area is missing or out of range, it is imputed from the other.
    """
    valid_bedrooms = in_range_or_null(F.col("bedrooms"), schema.BEDROOM_RANGE)
    valid_area = in_range_or_null(F.col("living_area"), schema.LIVING_AREA_RANGE)
    bedrooms = F.coalesce(
        valid_bedrooms, valid_area / _AREA_PER_BEDROOM, F.lit(_DEFAULT_BEDROOMS)
    )
    bathrooms = in_range_or_null(
        F.col("bathrooms"), (1, schema.BEDROOM_RANGE[1] + schema.MAX_EXTRA_BATHROOMS)
    )
    acres = in_range_or_null(
        lot_acres(F.col("lot_area_value"), F.col("lot_area_unit")), _PLAUSIBLE_ACRES
    )
    return {
        "log_area": F.log(F.coalesce(valid_area, bedrooms * _AREA_PER_BEDROOM)),
        "log_bedrooms": F.log(bedrooms),
        "log_bathrooms": F.log(F.coalesce(bathrooms, bedrooms)),
        "log_acres": F.log(F.coalesce(acres, F.lit(_DEFAULT_ACRES))),
    }
