"""Derived listing fields. Each is null if any of its inputs is null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from homefeed.functions.numbers import truncate

LINK_BASE = "https://listings.example/homes"
STATE = "CA"

# Monthly rent and assessed tax value, as fractions of the asking price.
RENT_RATE = 0.004
TAX_RATE = 0.7

SQUARE_FEET_PER_ACRE = 43_560


def postal_address(street: Column, city: Column, zipcode: Column) -> Column:
    """Format an address as '<street>, <city>, CA <zipcode>'."""
    return F.concat(street, F.lit(", "), city, F.lit(f", {STATE} "), zipcode)


def detail_url(
    street: Column, city: Column, zipcode: Column, base_url: str = LINK_BASE
) -> Column:
    """Build '<base_url>/<street>-<city>-CA-<zipcode>/'. Only the street's spaces become hyphens."""
    slug = F.replace(street, F.lit(" "), F.lit("-"))
    prefix = F.lit(f"{base_url.rstrip('/')}/")
    return F.concat(
        prefix, slug, F.lit("-"), city, F.lit(f"-{STATE}-"), zipcode, F.lit("/")
    )


def share_of_price(price: Column, rate: Column | float) -> Column:
    """Multiply in double precision and truncate to whole dollars: 655400 * 0.7 gives 458779."""
    return truncate(price.cast("double") * rate)


def lot_acres(value: Column, unit: Column) -> Column:
    return F.when(unit == "acres", value).when(
        unit == "sqft", value / SQUARE_FEET_PER_ACRE
    )


def price_per_sqft(price: Column, living_area: Column) -> Column:
    return F.when(living_area > 0, price / living_area)
