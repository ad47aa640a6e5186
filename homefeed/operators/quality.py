"""Data quality checks for stored listing events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed import schema
from homefeed.functions.times import MINUTE, shift_timestamp
from homefeed.operators.joins import broadcast_if_small
from homefeed.operators.publishing import price_based_valuations, location_columns

_EVENING_HOURS_PATTERN = r" (1[01]|[1-9])pm-(1[01]|[1-9])pm\z"


def _false_if_null(condition: Column) -> Column:
    """Treat a null condition as false."""
    return F.coalesce(condition, F.lit(False))


def validate_listings(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Validate events against the publisher's value ranges, adding `failed_rules` and `is_valid`.

    A rule fails if any of its inputs is null or NaN.
    """
    bedrooms = F.col("bedrooms").cast("bigint")
    min_area, max_area = (bedrooms * area for area in schema.AREA_PER_BEDROOM)
    numeric_zpid = F.when(
        F.col("zpid").rlike(r"\A[0-9]+\z"), F.col("zpid").try_cast("bigint")
    )
    rules = {
        "time": F.col("event_time") <= shift_timestamp("arrived_at", MINUTE),
        "zpid": numeric_zpid.between(*schema.ZPID_RANGE),
        "city": F.col("_is_listed"),
        "home_type": F.col("home_type").isin(*schema.HOME_TYPES),
        "price": F.col("price").between(*schema.PRICE_RANGE),
        "bedrooms": bedrooms.between(*schema.BEDROOM_RANGE),
        "bathrooms": F.col("bathrooms").between(
            1, bedrooms + schema.MAX_EXTRA_BATHROOMS
        ),
        "living_area": F.col("living_area").between(min_area, max_area),
    }
    failed_rules = F.concat_ws(
        ",", *(F.when(~_false_if_null(rule), name) for name, rule in rules.items())
    )
    city_lookup = broadcast_if_small(
        cities.select("city", F.lit(True).alias("_is_listed"))
    )
    return (
        events.join(city_lookup, "city", "left")
        .select(*events.columns, failed_rules.alias("failed_rules"))
        .withColumn("is_valid", F.col("failed_rules") == "")
    )


def audit_derived_fields(events: DataFrame) -> DataFrame:
    """Return one row per event and derived field whose stored and recomputed values differ."""
    comparisons = [
        F.struct(
            F.lit(column).alias("field"),
            F.col(column).cast("string").alias("stored_value"),
            expected.cast("string").alias("expected_value"),
        )
        for column, expected in {
            **location_columns(),
            **price_based_valuations(),
        }.items()
    ]
    expected = F.col("expected_value")
    return (
        events.select("event_id", F.inline(F.array(*comparisons)))
        .filter(expected.isNotNull() & ~expected.eqNullSafe(F.col("stored_value")))
        .distinct()
    )


def count_contradictions(events: DataFrame) -> DataFrame:
    """Count the distinct events that fail each cross-field consistency check, per broker."""
    has_change = F.col("price_change").isNotNull()
    changed_at = F.col("date_price_changed")
    start_hour, end_hour = (
        F.regexp_extract("open_house", _EVENING_HOURS_PATTERN, group).try_cast("int")
        for group in (1, 2)
    )
    checks = {
        "change_without_date": has_change & changed_at.isNull(),
        "date_without_change": ~has_change & changed_at.isNotNull(),
        "change_in_future": changed_at > F.unix_millis("event_time"),
        "open_house_backwards": end_hour <= start_hour,
        "flag_without_open_house": F.col("is_open_house")
        & F.col("open_house").isNull(),
        "flag_without_image": F.col("has_image") & F.col("img_src").isNull(),
    }
    flags = events.select(
        "event_id",
        "broker_name",
        *(_false_if_null(check).alias(name) for name, check in checks.items())
    )
    return (
        flags.distinct()
        .groupBy("broker_name")
        .agg(
            F.count("*").alias("events"),
            *(F.count_if(name).alias(name) for name in checks)
        )
    )


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile all 44 fields in one scan: row, null and exact distinct counts, and string lengths."""
    cells = F.array(
        *(_to_typed_slots(index, field) for index, field in enumerate(schema.FIELDS))
    )
    has_value = (
        F.col("text").isNotNull()
        | F.col("whole").isNotNull()
        | F.col("real").isNotNull()
    )
    value_counts = (
        events.select(F.inline(cells))
        .groupBy("number", "text", "whole", "real")
        .agg(F.count("*").alias("rows"))
        .select(
            "number",
            "rows",
            has_value.alias("has_value"),
            F.length("text").alias("length"),
        )
    )
    # Add a zero-count row per field so that every field is profiled even if the table is empty.
    placeholders = events.sparkSession.range(
        len(schema.FIELDS), numPartitions=1
    ).select(
        F.col("id").cast("int").alias("number"),
        F.lit(0).alias("rows"),
        F.lit(False).alias("has_value"),
    )
    profile = (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("number")
        .agg(
            F.sum("rows").alias("total_rows"),
            F.sum(F.when(~F.col("has_value"), F.col("rows"))).alias("null_rows"),
            F.count_if("has_value").alias("distinct_values"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
        )
    )
    field_name = F.lit(list(schema.LISTING_COLUMNS))[F.col("number")]
    return profile.select(field_name.alias("field"), *profile.columns[1:])


def _to_typed_slots(field_index: int, field: schema.Field) -> Column:
    """Pack a field's value losslessly into the string, bigint or double slot of a struct."""
    value = (
        F.unix_micros(field.column)
        if field.type == "timestamp"
        else F.col(field.column)
    )
    target_slot = {"string": "text", "double": "real"}.get(field.type, "whole")
    slot_types = {"text": "string", "whole": "bigint", "real": "double"}
    slot_cols = (
        (value if name == target_slot else F.lit(None)).cast(slot_type).alias(name)
        for name, slot_type in slot_types.items()
    )
    return F.struct(F.lit(field_index).alias("number"), *slot_cols)
