"""Generate synthetic listings in the publisher's value ranges, as a table or stream of any size."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed import schema
from homefeed.functions.listing_fields import STATE
from homefeed.functions.times import DAY, micros
from homefeed.operators.joins import broadcast_if_small

START = datetime(2024, 1, 1, tzinfo=UTC)
STEP = timedelta(seconds=2)

# Fictional names for the generated addresses, brokers and photo URLs.
_STREET_NAMES = (
    "Alder",
    "Aspen",
    "Canyon",
    "Chaparral",
    "Cypress",
    "Foothill",
    "Harbor",
    "Juniper",
    "Lagoon",
    "Manzanita",
    "Meadow",
    "Mission",
    "Orchard",
    "Poppy",
    "Quarry",
    "Redwood",
    "Sage",
    "Sierra",
    "Sycamore",
    "Vista",
)
_STREET_TYPES = ("Ave", "Bend", "Ct", "Loop", "Rd", "Row", "St", "Trail", "Walk")
_BROKERS = (
    "Blue Door Homes",
    "Brightkey Realty",
    "Fernhill & Partners",
    "Goldenrod Estates",
    "Hearthside Group",
    "Larkspur Realty",
    "Northgate Homes",
    "Porchlight Brokers",
    "Stonefield & Co.",
    "Tidewater Properties",
)
_PHOTO_BASE = "https://img.example/p/"

# Column values shared by all generated listings.
_CONSTANTS = {
    "home_status": "FOR_SALE",
    "state": STATE,
    "country": "USA",
    "currency": "USD",
    "lot_area_unit": "acres",
    "is_preforeclosure_auction": False,
    "is_non_owner_occupied": True,
    "is_premier_builder": False,
    "is_site_owned": False,
    "has_image": True,
    "is_fsba": True,
    "is_open_house": True,
}
_CONSTRUCTION_TYPES = (None, "BUILDER_SPEC", "NEW_CONSTRUCTION_TYPE_OTHER")


@dataclass(frozen=True)
class _DeterministicRandom:
    """Generates pseudorandom columns by hashing the seed, the row's `draft_id` and a name.

    Unlike `rand`, the values do not depend on partitioning, batch boundaries or task retries.
    """

    seed: int

    def bits(self, name: str) -> Column:
        return F.xxhash64(
            F.lit(self.seed).cast("bigint"), F.col("draft_id"), F.lit(name)
        )

    def uniform(self, name: str, low: float = 0.0, high: float = 1.0) -> Column:
        return low + F.shiftrightunsigned(self.bits(name), 11) * ((high - low) / 2**53)

    def integer(self, name: str, low: Column | int, high: Column | int) -> Column:
        return low + F.pmod(self.bits(name), F.lit(high - low + 1))

    def coin(self, name: str) -> Column:
        return self.bits(name) < 0

    def choice(self, name: str, values: Sequence) -> Column:
        return F.lit(list(values))[self.integer(name, 0, len(values) - 1).cast("int")]

    def half_of_the_time(self, name: str, value: Column) -> Column:
        return F.when(self.coin(f"has {name}"), value)


def generate_drafts(
    cities: DataFrame,
    count: int,
    seed: int = 42,
    start: datetime = START,
    step: timedelta = STEP,
) -> DataFrame:
    """Generate `count` listing drafts, with IDs starting at 0 and creation times `step` apart."""
    created_at = F.timestamp_micros(
        F.unix_micros(F.lit(start)) + F.col("id") * micros(step)
    )
    base_df = cities.sparkSession.range(count).withColumn("created_at", created_at)
    return _build_drafts(base_df.withColumnRenamed("id", "draft_id"), cities, seed)


def stream_drafts(cities: DataFrame, per_batch: int = 1, seed: int = 42) -> DataFrame:
    """Return an unbounded stream of drafts, with `created_at` set to the micro-batch timestamp."""
    reader = cities.sparkSession.readStream.format("rate-micro-batch")
    base_df = reader.load(rowsPerBatch=per_batch).select(
        F.col("value").alias("draft_id"), F.current_timestamp().alias("created_at")
    )
    return _build_drafts(base_df, cities, seed)


def _build_drafts(base_df: DataFrame, cities: DataFrame, seed: int) -> DataFrame:
    """Sample the draft fields independently. As in real input, they may be inconsistent."""
    city_count = cities.count()
    if not city_count:
        raise ValueError("synthetic listings need at least one city")
    rng = _DeterministicRandom(seed)
    keyed_df = base_df.withColumns(
        {
            "city_no": rng.integer("city", 0, city_count - 1),
            "bedrooms": rng.integer("bedrooms", *schema.BEDROOM_RANGE),
        }
    )
    constants = {column: F.lit(value) for column, value in _CONSTANTS.items()}
    drafts = keyed_df.join(
        broadcast_if_small(_index_cities(cities)), "city_no"
    ).withColumns({**constants, **_home(rng), **_build_offer_columns(rng)})
    return drafts.to(StructType.fromDDL(schema.TABLE_SCHEMAS["listing_drafts"]))


def _index_cities(cities: DataFrame) -> DataFrame:
    city_array = F.sort_array(
        F.collect_list(F.struct("city", "zipcode", "latitude", "longitude"))
    )
    indexed_df = cities.agg(city_array.alias("cities")).select(F.posexplode("cities"))
    return indexed_df.select(F.col("pos").alias("city_no"), "col.*")


def _home(rng: _DeterministicRandom) -> dict[str, Column]:
    bedrooms = F.col("bedrooms")
    max_jitter = schema.MAX_CITY_OFFSET_DEGREES
    return {
        "street_address": F.concat_ws(
            " ",
            rng.integer("house number", 1_000, 99_998).cast("string"),
            rng.choice("street name", _STREET_NAMES),
            rng.choice("street type", _STREET_TYPES),
        ),
        "unit": F.lit(None),
        "latitude": F.col("latitude")
        + rng.uniform("latitude", -max_jitter, max_jitter),
        "longitude": F.col("longitude")
        + rng.uniform("longitude", -max_jitter, max_jitter),
        "home_type": rng.choice("home type", schema.HOME_TYPES),
        "bathrooms": rng.integer("bathrooms", 1, bedrooms + schema.MAX_EXTRA_BATHROOMS),
        "living_area": F.floor(
            bedrooms * rng.uniform("area", *schema.AREA_PER_BEDROOM)
        ),
        "lot_area_value": F.round(rng.uniform("lot", *schema.LOT_ACRES_RANGE), 4),
        "is_new_home": rng.coin("new home"),
        "new_construction_type": rng.choice("construction", _CONSTRUCTION_TYPES),
    }


def _build_offer_columns(rng: _DeterministicRandom) -> dict[str, Column]:
    changed_at = F.unix_micros("created_at") + rng.integer(
        "change day", -30, 30
    ) * micros(DAY)
    open_house = F.format_string(
        "Sat. %dpm-%dpm", rng.integer("opens", 4, 10), rng.integer("closes", 5, 8)
    )
    photo_id = F.md5(rng.bits("photo").cast("string"))
    return {
        "zpid": rng.integer("zpid", *schema.ZPID_RANGE),
        "price": _price(rng),
        "estimate_factor": rng.uniform("estimate", 0.9, 1.1),
        "change_rate": rng.half_of_the_time("change", rng.uniform("change", -0.1, 0.1)),
        "date_price_changed": rng.half_of_the_time(
            "change day", F.unix_millis(F.timestamp_micros(changed_at))
        ),
        "price_reduction": F.lit(None),
        "open_house": rng.half_of_the_time("open house", open_house),
        "broker_name": rng.choice("broker", _BROKERS),
        "days_on_site": rng.integer("days on site", 0, 200),
        "time_on_site": rng.integer("time on site", 100_000, 20_000_000),
        "is_featured": rng.coin("featured"),
        "is_showcase_listing": rng.coin("showcase"),
        "img_src": F.concat(F.lit(_PHOTO_BASE), photo_id, F.lit(".jpg")),
        "video_count": rng.choice("videos", (None, 0, 1, 2)),
    }


def _price(rng: _DeterministicRandom) -> Column:
    """Choose a price band weighted by its share, then sample a price uniformly within it."""
    *lower_bands, top_band = schema.PRICE_BANDS
    band_sample = rng.uniform("price band")
    lower_band_prices = [
        F.when(band_sample < threshold, rng.integer("price", band.low, band.high))
        for band, threshold in zip(
            lower_bands, accumulate(band.share for band in lower_bands), strict=True
        )
    ]
    return F.coalesce(
        *lower_band_prices, rng.integer("price", top_band.low, top_band.high)
    )
