"""Timestamp and UTC calendar helpers. None of these depends on the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from homefeed.functions.numbers import floor_div

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# 9999-12-31 23:59:59.999 UTC, the latest valid message timestamp.
_MAX_EPOCH_MILLIS = 253_402_300_799_999

# (unit, exclusive upper bound for epoch values in that unit, microseconds per unit)
_EPOCH_UNITS = (
    ("seconds", 10**11, 1_000_000),
    ("millis", 10**14, 1_000),
    ("micros", 10**17, 1),
)
_ISO_INSTANT = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z\z"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def interval(duration: timedelta) -> str:
    """Format a duration as an interval string for `window`, `withWatermark` and triggers."""
    return f"{micros(duration)} microseconds"


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp; null outside the years 1970 to 9999."""
    return F.when(millis.between(0, _MAX_EPOCH_MILLIS), F.timestamp_millis(millis))


def infer_timestamp(epoch: Column, iso_text: Column) -> Column:
    """Parse `epoch`, falling back to `iso_text`, into a struct of `unit` and `instant`.

    The epoch unit is inferred from its magnitude. Null if neither input is a valid timestamp.
    """

    def build_candidate(condition: Column, unit: str, timestamp: Column) -> Column:
        return F.when(
            condition, F.struct(F.lit(unit).alias("unit"), timestamp.alias("instant"))
        )

    epoch_candidates = (
        build_candidate(
            epoch.between(0, bound - 1), unit, F.timestamp_micros(epoch * unit_micros)
        )
        for unit, bound, unit_micros in _EPOCH_UNITS
    )
    iso = F.regexp_substr(iso_text, F.lit(_ISO_INSTANT)).try_cast("timestamp")
    return F.coalesce(*epoch_candidates, build_candidate(iso.isNotNull(), "iso", iso))


def shift_timestamp(timestamp: Column | str, duration: timedelta) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def period_number(timestamp: Column | str, period: timedelta) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor_div(F.unix_micros(timestamp), micros(period))


def period_start(timestamp: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros(period_number(timestamp, period) * micros(period))


def period_end(timestamp: Column | str, period: timedelta) -> Column:
    return F.timestamp_micros((period_number(timestamp, period) + 1) * micros(period))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    return F.trunc(day, "week")


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return week_start(utc_day(timestamp))


def date_parts(day: Column | str) -> dict[str, Column]:
    """Return the archive's year, month and day partition columns."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}
