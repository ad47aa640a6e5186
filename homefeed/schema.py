"""Listing field definitions, their JSON wire format, table schemas and value ranges."""

from typing import NamedTuple


class Field(NamedTuple):
    """A listing field's column name, JSON key and Spark type."""

    column: str
    key: str
    type: str


# The 44 listing fields, in serialization order.
FIELDS = (
    Field("event_time", "timestamp", "timestamp"),
    Field("zpid", "zpid", "string"),
    Field("home_status", "homeStatus", "string"),
    Field("detail_url", "detailUrl", "string"),
    Field("address", "address", "string"),
    Field("street_address", "streetAddress", "string"),
    Field("city", "city", "string"),
    Field("state", "state", "string"),
    Field("country", "country", "string"),
    Field("zipcode", "zipcode", "string"),
    Field("latitude", "latitude", "double"),
    Field("longitude", "longitude", "double"),
    Field("home_type", "homeType", "string"),
    Field("price", "price", "double"),
    Field("currency", "currency", "string"),
    Field("zestimate", "zestimate", "int"),
    Field("rent_zestimate", "rentZestimate", "int"),
    Field("tax_assessed_value", "taxAssessedValue", "int"),
    Field("lot_area_value", "lotAreaValue", "double"),
    Field("lot_area_unit", "lotAreaUnit", "string"),
    Field("bathrooms", "bathrooms", "int"),
    Field("bedrooms", "bedrooms", "int"),
    Field("living_area", "livingArea", "int"),
    Field("days_on_site", "daysOnSite", "int"),
    Field("is_featured", "isFeatured", "boolean"),
    Field("is_preforeclosure_auction", "isPreforeclosureAuction", "boolean"),
    Field("time_on_site", "timeOnSite", "int"),
    Field("is_non_owner_occupied", "isNonOwnerOccupied", "boolean"),
    Field("is_premier_builder", "isPremierBuilder", "boolean"),
    Field("is_site_owned", "isSiteOwned", "boolean"),
    Field("is_showcase_listing", "isShowcaseListing", "boolean"),
    Field("img_src", "imgSrc", "string"),
    Field("has_image", "hasImage", "boolean"),
    Field("broker_name", "brokerName", "string"),
    Field("is_fsba", "listingSubType.is_FSBA", "boolean"),
    Field("price_change", "priceChange", "int"),
    Field("date_price_changed", "datePriceChanged", "bigint"),
    Field("open_house", "openHouse", "string"),
    Field("price_reduction", "priceReduction", "string"),
    Field("unit", "unit", "string"),
    Field("is_open_house", "listingSubType.is_openHouse", "boolean"),
    Field("new_construction_type", "newConstructionType", "string"),
    Field("is_new_home", "listingSubType.is_newHome", "boolean"),
    Field("video_count", "videoCount", "int"),
)
FIELD_BY_COLUMN = {field.column: field for field in FIELDS}
LISTING_COLUMNS = tuple(FIELD_BY_COLUMN)

# Fields derived by the publisher, and therefore absent from drafts.
DERIVED_COLUMNS = (
    "event_time",
    "address",
    "detail_url",
    "zestimate",
    "rent_zestimate",
    "tax_assessed_value",
    "price_change",
)


class PriceBand(NamedTuple):
    """An inclusive range of whole-dollar asking prices and its share of a typical feed."""

    name: str
    low: int
    high: int
    share: float


# The publisher's value ranges. All bounds are inclusive.
HOME_TYPES = ("SINGLE_FAMILY", "CONDO", "MANUFACTURED", "MULTI_FAMILY")
PRICE_BANDS = (
    PriceBand("entry", 400_000, 1_000_000, 0.4),
    PriceBand("middle", 1_000_001, 3_000_000, 0.3),
    PriceBand("high", 3_000_001, 10_000_000, 0.2),
    PriceBand("luxury", 10_000_001, 100_000_000, 0.1),
)
PRICE_RANGE = (PRICE_BANDS[0].low, PRICE_BANDS[-1].high)
ZPID_RANGE = (19_000_000, 442_999_999)
BEDROOM_RANGE = (1, 12)
MAX_EXTRA_BATHROOMS = 2
AREA_PER_BEDROOM = (400, 800)
LIVING_AREA_RANGE = (
    BEDROOM_RANGE[0] * AREA_PER_BEDROOM[0],
    BEDROOM_RANGE[1] * AREA_PER_BEDROOM[1],
)
LOT_ACRES_RANGE = (0.1, 8.0)
MAX_CITY_OFFSET_DEGREES = 0.05
LATITUDE_RANGE = (32, 42)
LONGITUDE_RANGE = (-125, -114)

LISTING_SCHEMA = ", ".join(f"{field.column} {field.type}" for field in FIELDS)
MESSAGE_SCHEMA = (
    "msg_partition bigint, msg_offset bigint, arrived_at timestamp, payload binary"
)
MEASURE_SCHEMA = (
    "average_price double, total_living_area bigint, "
    "average_zestimate double, total_bedrooms bigint"
)
TIME_WINDOW_TYPE = "struct<start_at: timestamp, end_at: timestamp>"

_DRAFT_FIELD_SCHEMA = ", ".join(
    f"{field.column} {'bigint' if field.column in ('zpid', 'price') else field.type}"
    for field in FIELDS
    if field.column not in DERIVED_COLUMNS
)

TABLE_SCHEMAS = {
    "topic_messages": MESSAGE_SCHEMA,
    "listing_events": f"event_id bigint, arrived_at timestamp, {LISTING_SCHEMA}",
    "listing_drafts": (
        f"draft_id bigint, created_at timestamp, {_DRAFT_FIELD_SCHEMA}, "
        "estimate_factor double, change_rate double"
    ),
    "archive_lines": "file_path string, line_no bigint, line string",
    "index_docs": (
        f"doc_id bigint, indexed_at timestamp, time_window {TIME_WINDOW_TYPE}, "
        f"city string, {MEASURE_SCHEMA}"
    ),
    "offset_commits": (
        "group_name string, msg_partition bigint, next_offset bigint, committed_at timestamp"
    ),
    "cities": "city string, zipcode string, latitude double, longitude double",
    "agent_listings": (
        "zpid bigint, street_address string, unit string, city string, zipcode string, "
        "latitude double, longitude double, bedrooms int, living_area int, img_src string"
    ),
}
