"""Detect schema drift in producer messages and recover values lost to it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.json_text import (
    prevent_filter_pushdown,
    json_type,
    json_type_of_schema,
    utf8_text,
    get_json_field,
)
from homefeed.functions.times import MINUTE, infer_timestamp, shift_timestamp
from homefeed.operators.messages import decode_listings
from homefeed.operators.rollups import MEASURE_INPUTS
from homefeed.schema import FIELD_BY_COLUMN, FIELDS

MAX_CLOCK_SKEW = MINUTE

_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?\z"
_MISCASED_CITY_KEYS = ("City", "CITY")


def _as_variant(payload: str = "payload") -> Column:
    return F.try_parse_json(utf8_text(F.col(payload)))


def profile_json_keys(messages: DataFrame) -> DataFrame:
    """Count messages per top-level key and JSON type, with first and last arrival times."""
    documents = messages.select("arrived_at", _as_variant().alias("document"))
    entries = documents.lateralJoin(
        messages.sparkSession.tvf.variant_explode(F.col("document").outer())
    ).filter(F.col("key").isNotNull())
    by_schema = entries.groupBy(
        "key", F.schema_of_variant("value").alias("schema")
    ).agg(
        F.count("*").alias("messages"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    return by_schema.groupBy(
        F.col("key").alias("json_key"),
        json_type_of_schema(F.col("schema")).alias("json_type"),
        F.col("key").isin([field.key for field in FIELDS]).alias("is_known"),
    ).agg(
        F.sum("messages").alias("messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _exceeds_clock_skew(max_skew: timedelta) -> Column:
    return F.col("event_time") > shift_timestamp("arrived_at", max_skew)


def repair_event_times(
    messages: DataFrame, max_skew: timedelta = MAX_CLOCK_SKEW
) -> DataFrame:
    """Infer the timestamp format and add `time_unit`, `event_time` and `is_ahead`.

    Messages without a usable timestamp fall back to their arrival time. `is_ahead` flags event
    times more than `max_skew` after arrival, which would make on-time messages count as late.
    """
    text = utf8_text(F.col("payload"))
    key = FIELD_BY_COLUMN["event_time"].key
    return (
        messages.withColumn(
            "_number", prevent_filter_pushdown(get_json_field(text, key, "bigint"))
        )
        .withColumn(
            "_sent", infer_timestamp(F.col("_number"), get_json_field(text, key))
        )
        .select(
            *messages.columns,
            F.coalesce("_sent.unit", F.lit("none")).alias("time_unit"),
            F.coalesce("_sent.instant", "arrived_at").alias("event_time"),
        )
        .withColumn("is_ahead", _exceeds_clock_skew(max_skew))
    )


def correct_clock_skew(
    events: DataFrame, max_skew: timedelta = MAX_CLOCK_SKEW
) -> DataFrame:
    """Replace event times more than `max_skew` after arrival with the arrival time."""
    corrected_time = F.when(
        _exceeds_clock_skew(max_skew), F.col("arrived_at")
    ).otherwise(F.col("event_time"))
    return events.withColumn("event_time", corrected_time)


def rescue_fields(messages: DataFrame) -> DataFrame:
    """Recover rollup inputs lost by strict decoding, returning one row per message and field.

    Numbers are recovered from fractions, overflow and strings such as '$460,100', and the city
    from a miscased key. Only the few messages that are corrupt or lack a city are parsed again.
    """
    candidates = decode_listings(messages, ["city", *MEASURE_INPUTS]).filter(
        F.col("is_corrupt") | F.col("city").isNull()
    )
    document = F.col("_document")

    def get_variant(key: str) -> Column:
        return F.try_variant_get(document, f"$.{key}", "variant")

    def build_entry(field: str, number: Column, text: Column) -> Column:
        return F.struct(
            F.lit(field).alias("field"),
            number.cast("double").alias("number_value"),
            text.cast("string").alias("text_value"),
        )

    def recover_number(column: str) -> Column:
        value = get_variant(FIELD_BY_COLUMN[column].key)
        digits = F.regexp_substr(
            F.translate(_string_or_null(value), "$,", ""), F.lit(_NUMBER_PATTERN)
        )
        number = F.when(json_type(value) == "number", value.try_cast("double"))
        return F.when(F.col(column).isNull(), F.coalesce(number, digits.cast("double")))

    fallback_city = F.coalesce(
        *(_string_or_null(get_variant(key)) for key in _MISCASED_CITY_KEYS)
    )
    entries = [
        *(
            build_entry(column, recover_number(column), F.lit(None))
            for column in MEASURE_INPUTS
        ),
        build_entry(
            "city", F.lit(None), F.when(get_variant("city").isNull(), fallback_city)
        ),
    ]
    return (
        candidates.withColumn("_document", _as_variant())
        .select("msg_partition", "msg_offset", F.inline(F.array(*entries)))
        .filter(F.col("number_value").isNotNull() | F.col("text_value").isNotNull())
    )


def _string_or_null(value: Column) -> Column:
    return F.when(json_type(value) == "string", value.cast("string"))
