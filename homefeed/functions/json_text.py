"""JSON parsing for payloads that may be malformed or not valid UTF-8."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CORRUPT_RECORD_FIELD = "_damage"

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD,
}


def utf8_text(payload: Column) -> Column:
    """Decode the payload as a string; null if it is not valid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def parse_object(text: Column, field_types: dict[str, str]) -> Column:
    """Parse the given keys of a JSON object into a struct.

    A type mismatch nulls only that field, while malformed JSON nulls every field. In both cases
    the extra field `CORRUPT_RECORD_FIELD` is set. Blank text returns a null struct.
    """
    fields = [f"`{key}` {spark_type}" for key, spark_type in field_types.items()]
    schema = StructType.fromDDL(", ".join([*fields, f"{CORRUPT_RECORD_FIELD} string"]))
    return F.from_json(text, schema, _PARSER_OPTIONS)


def get_json_field(text: Column, key: str, spark_type: str = "string") -> Column:
    """Extract a top-level JSON field. Non-string values read as strings return their JSON text."""
    return parse_object(text, {key: spark_type})[key]


def value_at(text: Column, path: Sequence[str], spark_type: str) -> Column:
    """Like `get_json_field`, but extract the nested field at `path`."""
    schema = StructType.fromDDL(f"value {spark_type}")[0].dataType
    for key in reversed(path):
        schema = StructType().add(key, schema)
    value = F.from_json(text, schema, _PARSER_OPTIONS)
    for key in path:
        value = value[key]
    return value


def prevent_filter_pushdown(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters.

    The optimizer pushes a filter below a projection by repeating the projected expression, which
    would parse every message several times. It never pushes one below a generator.
    """
    return F.explode(F.array(value))


def is_json_value(text: Column) -> Column:
    """Check whether the text is a single JSON value of any type. Never null.

    The text is wrapped in an object, followed by a sentinel field. The parser reaches the sentinel
    only if the value is well-formed, and skips the value without materialising it.
    """
    wrapped = F.concat(F.lit('{"value":'), text, F.lit(',"_reached_end":true}'))
    return get_json_field(wrapped, "_reached_end", "boolean").isNotNull()


def starts_with_bracket(text: Column, bracket: str) -> Column:
    """Check whether the first character after any JSON whitespace is `bracket`."""
    return text.rlike(rf"\A[ \t\r\n]*\{bracket}")


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    return json_type_of_schema(F.schema_of_variant(value))


def json_type_of_schema(schema: Column) -> Column:
    """Map a `schema_of_variant` result to its JSON type name."""
    return (
        F.when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.isNotNull(), "number")
    )


def to_single_line(text: Column) -> Column:
    """Replace each line break with a space, which does not change the meaning of valid JSON."""
    # Line breaks are rare, and `contains` is much cheaper than `regexp_replace`.
    has_line_break = text.contains("\n") | text.contains("\r")
    return F.when(has_line_break, F.regexp_replace(text, r"[\r\n]", " ")).otherwise(
        text
    )
