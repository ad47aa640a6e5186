"""Reference implementations of each plan in plain DuckDB SQL, not designed to scale.

The tests compare the Spark plans against these. Each statement reads the stored tables by name,
along with the shared views below. All timestamps in the views are timezone-naive UTC.
"""

import re
from importlib import resources

from homefeed.schema import FIELDS, Field

# Listed in dependency order: later views may read earlier ones.
_SHARED_VIEWS = (
    "stored_events",
    "current_listings",
    "property_groups",
    "stored_documents",
    "completed_drafts",
    "message_texts",
    "decoded_messages",
    "decoded_lines",
    "refiled_lines",
    "decoded_refiled",
    "guessed_times",
)
_DECODED_VIEW_SOURCES = {
    "decoded_messages": "SELECT * FROM message_texts",
    "decoded_refiled": "SELECT * FROM refiled_lines",
    "decoded_lines": (
        "SELECT *, CASE WHEN json_valid(line) THEN line::JSON END AS doc FROM archive_lines"
    ),
}


def statement_names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Return the SQL for the named plan, with the shared views it needs prepended as CTEs."""
    query = _read(f"{name}.sql")
    ctes: list[str] = []
    for view in reversed(_SHARED_VIEWS):
        if any(re.search(rf"\b{view}\b", sql) for sql in (query, *ctes)):
            ctes.insert(0, f"{view} AS (\n{_view_sql(view)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})" if ctes else query


def _view_sql(name: str) -> str:
    return (
        _decode_sql(_DECODED_VIEW_SOURCES[name])
        if name in _DECODED_VIEW_SOURCES
        else _read(f"views/{name}.sql")
    )


def _read(file_name: str) -> str:
    return resources.files(__name__).joinpath(file_name).read_text(encoding="utf-8")


def _decode_sql(source_query: str) -> str:
    """Build SQL that extends `source_query` with the 44 listing fields from its JSON `doc`."""
    columns = ",\n  ".join(f"{_value(field)} AS {field.column}" for field in FIELDS)
    is_mistyped = "\n  OR ".join(
        f"({_json_type_sql(field)} <> 'NULL' AND {_strict_cast_sql(field)} IS NULL)"
        for field in FIELDS
    )
    return (
        f"SELECT *,\n  {columns},\n  coalesce(json_type(doc) = 'OBJECT', false) AS is_readable,\n"
        f"  coalesce({is_mistyped}, false) AS is_mistyped\nFROM ({source_query})\n"
    )


def _json_type_sql(field: Field) -> str:
    return f"""json_type(doc, '$."{field.key}"')"""


def _strict_cast_sql(field: Field) -> str:
    raw_value = f"""json_extract_string(doc, '$."{field.key}"')"""
    is_integer = f"{_json_type_sql(field)} IN ('BIGINT', 'UBIGINT')"
    type_check = {
        "string": "true",
        "boolean": f"{_json_type_sql(field)} = 'BOOLEAN'",
        "double": (
            f"{is_integer} OR {_json_type_sql(field)} = 'DOUBLE' OR {raw_value} IN ('NaN', 'Infinity', '-Infinity')"
        ),
    }.get(field.type, is_integer)
    sql_type = "bigint" if field.type == "timestamp" else field.type
    return f"CASE WHEN {type_check} THEN try_cast({raw_value} AS {sql_type}) END"


def _value(field: Field) -> str:
    value = _strict_cast_sql(field)
    if field.type != "timestamp":
        return value
    return f"CASE WHEN {value} BETWEEN 0 AND 253402300799999 THEN epoch_ms({value}) END"
