"""Serialize and deserialize listings as JSON messages."""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from homefeed.functions.json_text import (
    CORRUPT_RECORD_FIELD,
    prevent_filter_pushdown,
    is_json_value,
    starts_with_bracket,
    parse_object,
    utf8_text,
    value_at,
)
from homefeed.functions.times import from_epoch_millis, infer_timestamp
from homefeed.schema import FIELD_BY_COLUMN, LISTING_COLUMNS, Field

# The wire type of the timestamp for each producer timestamp format.
TIME_UNITS = {"millis": "bigint", "native": "timestamp", "auto": "bigint"}

# Maps a column to its fallback source: a top-level JSON key or a path into nested objects.
KeyMap = Mapping[str, str | Sequence[str]]

WELL_FORMED_VERDICTS = ("object", "array", "scalar")

# Spark's parser accepts these as infinity, but the wire format does not.
_NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")


def _wire_fields(
    columns: Sequence[str], renamed_keys: Mapping[str, str] | None
) -> list[Field]:
    fields = [FIELD_BY_COLUMN[column] for column in columns]
    return [f._replace(key=(renamed_keys or {}).get(f.column, f.key)) for f in fields]


def decode_listings(
    messages: DataFrame,
    columns: Sequence[str] = LISTING_COLUMNS,
    *,
    payload: str = "payload",
    time_unit: str = "millis",
    renamed_keys: Mapping[str, str] | None = None,
    key_map: KeyMap | None = None,
) -> DataFrame:
    """Parse each message and add the listing `columns`, plus `is_readable` and `is_corrupt`.

    Malformed payloads never raise. A type mismatch nulls only that field; a payload that is not a
    UTF-8 JSON object is unreadable and nulls all fields. Both mark the message as corrupt, unless
    the payload is null or empty. Request only the columns you need, as the parser skips the rest.

    `time_unit` is 'millis' for epoch milliseconds, 'native' for epoch seconds and ISO strings, or
    'auto' for producers that mix these and microseconds. Milliseconds parsed as 'native' give
    far-future timestamps that would advance a watermark past all valid rows. `renamed_keys` maps a
    column to its JSON key for producers that name it differently.

    `key_map` is for topics that mix such producers with standard ones. A fallback is used only
    when the column's own key is absent, and `mapped_fields` counts the fields filled this way.
    """
    if time_unit not in TIME_UNITS:
        raise ValueError(
            f"time_unit must be one of {sorted(TIME_UNITS)}, not {time_unit!r}"
        )
    if unknown := set(key_map or ()) - set(LISTING_COLUMNS):
        raise ValueError(f"the key map names unknown columns: {sorted(unknown)}")
    fields = _wire_fields(columns, renamed_keys)
    text = utf8_text(F.col(payload))
    record = F.col("_record")

    values = {}
    error_conditions = [record.isNull(), record[CORRUPT_RECORD_FIELD].isNotNull()]
    for field in fields:
        parse_as = partial(value_at, text, [field.key])
        values[field.column] = _cast_wire_value(
            field, record[field.key], parse_as, time_unit
        )
        if field.type == "double":
            error_conditions.append(
                _is_nonstandard_infinity(record[field.key], parse_as)
            )

    is_valid = record.isNotNull() & record[CORRUPT_RECORD_FIELD].isNull()
    is_readable = is_valid | (is_json_value(text) & starts_with_bracket(text, "{"))
    has_payload = F.coalesce(F.octet_length(payload), F.lit(0)) > 0
    types = {field.key: _wire_type(field, time_unit) for field in fields}
    decoded = messages.withColumn(
        "_record", prevent_filter_pushdown(parse_object(text, types))
    ).select(
        *messages.columns,
        *(value.alias(column) for column, value in values.items()),
        is_readable.alias("is_readable"),
        (has_payload & reduce(or_, error_conditions)).alias("is_corrupt"),
    )
    if key_map is None:
        return decoded
    mapped_fields = [field for field in fields if field.column in key_map]
    fallbacks = {
        f.column: _fallback_value(f, key_map[f.column], text, time_unit)
        for f in mapped_fields
    }
    return _with_fallback_values(decoded, fallbacks)


def _wire_type(field: Field, time_unit: str) -> str:
    return TIME_UNITS[time_unit] if field.type == "timestamp" else field.type


def _cast_wire_value(
    field: Field, value: Column, parse_as: Callable[[str], Column], time_unit: str
) -> Column:
    """Convert a value according to the wire format. `parse_as` reparses it as another type."""
    if field.type == "double":
        return F.when(~_is_nonstandard_infinity(value, parse_as), value)
    if field.type != "timestamp" or time_unit == "native":
        return value
    if time_unit == "auto":
        return infer_timestamp(value, parse_as("string"))["instant"]
    return from_epoch_millis(value)


def _is_nonstandard_infinity(
    value: Column, parse_as: Callable[[str], Column]
) -> Column:
    """Check for a nonstandard infinity literal. Only infinite values are reparsed."""
    is_nonstandard = parse_as("string").isin(*_NONSTANDARD_INFINITIES)
    return F.when(F.abs(value) == math.inf, is_nonstandard).otherwise(False)


def _fallback_value(
    field: Field, source: str | Sequence[str], text: Column, time_unit: str
) -> Column:
    """Read the field from `source` when its own key is absent.

    Only messages that may contain the source key, possibly in escaped form, are reparsed.
    """
    path = [source] if isinstance(source, str) else source
    parse_as = partial(value_at, text, path)
    may_contain_key = text.contains(f'"{path[0]}"') | text.contains("\\")
    is_absent = ~F.array_contains(F.json_object_keys(text), field.key)
    value = _cast_wire_value(
        field, parse_as(_wire_type(field, time_unit)), parse_as, time_unit
    )
    return F.when(
        F.col("is_readable")
        & F.col(field.column).isNull()
        & may_contain_key
        & is_absent,
        value,
    )


def _with_fallback_values(
    decoded: DataFrame, fallbacks: dict[str, Column]
) -> DataFrame:
    if not fallbacks:
        return decoded.withColumn("mapped_fields", F.lit(0))
    fallback_struct = F.struct(
        *(value.alias(column) for column, value in fallbacks.items())
    )
    fallback_col = F.col("_second")
    filled = {column: F.coalesce(column, fallback_col[column]) for column in fallbacks}
    mapped_count = sum(
        fallback_col[column].isNotNull().cast("int") for column in fallbacks
    )
    return (
        decoded.withColumn("_second", prevent_filter_pushdown(fallback_struct))
        .withColumns({**filled, "mapped_fields": mapped_count})
        .drop("_second")
    )


def encode_listings(
    listings: DataFrame,
    keep: Sequence[str] = (),
    renamed_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the `keep` columns and a single-line JSON `payload` of all 44 keys, nulls included."""
    overrides = {"event_time": F.unix_millis("event_time")}
    if not isinstance(listings.schema["zpid"].dataType, IntegralType):
        overrides["zpid"] = _encode_zpid(F.col("zpid"))
    record = F.struct(
        *(
            overrides.get(field.column, F.col(field.column)).alias(field.key)
            for field in _wire_fields(LISTING_COLUMNS, renamed_keys)
        )
    )
    payload = F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
    return listings.select(*keep, payload.alias("payload"))


def _encode_zpid(zpid: Column) -> Column:
    """Encode `zpid` as a JSON number if it round-trips losslessly, otherwise as a JSON string."""
    text = zpid.cast("string")
    is_number = text.rlike(r"\A[1-9][0-9]{0,17}\z")
    return F.when(is_number, text.cast("bigint").cast("variant")).otherwise(
        text.cast("variant")
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Add `verdict` (the payload's JSON type or why it is invalid) and `is_well_formed`."""
    payload = F.col("payload")
    text = payload.cast("string")
    verdict = (
        F.when(payload.isNull(), "missing")
        .when(F.octet_length(payload) == 0, "empty")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(~is_json_value(text), "not_json")
        .when(starts_with_bracket(text, "{"), "object")
        .when(starts_with_bracket(text, "["), "array")
        .otherwise("scalar")
    )
    return messages.withColumn("verdict", prevent_filter_pushdown(verdict)).withColumn(
        "is_well_formed", F.col("verdict").isin(*WELL_FORMED_VERDICTS)
    )
