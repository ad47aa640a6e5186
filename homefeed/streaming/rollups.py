"""Streaming rollups over event-time windows.

The watermark trails the maximum event time seen across all cities. In append mode, a window is
emitted once the watermark reaches its end; its state is then evicted and late rows for it are
dropped. Complete mode ignores the watermark, so the two modes can disagree on late rows.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homefeed.functions.times import DAY, MINUTE, interval, shift_timestamp
from homefeed.operators.archive import decode_with_digest
from homefeed.operators.documents import rollup_to_documents
from homefeed.operators.drift import correct_clock_skew
from homefeed.operators.messages import KeyMap, decode_listings
from homefeed.operators.rollups import (
    MEASURE_INPUTS,
    ROLLUP_INPUTS,
    listing_count,
    measures,
    window_rollup,
)
from homefeed.schema import MEASURE_SCHEMA
from homefeed.sinks.console import ConsoleView
from homefeed.sinks.index import Index
from homefeed.streaming.runner import StreamRunner
from homefeed.streaming.stamps import SettingsStamp

LATENESS = MINUTE
CONSOLE_SCHEMA = (
    f"window_start timestamp, window_end timestamp, city string, {MEASURE_SCHEMA}"
)

# 10,000 years: enough to shift any calendar date past the Unix epoch.
_HEADROOM = 3_652_425 * DAY


@dataclass(frozen=True)
class RollupSettings:
    """Arguments for `message_rollup`. Each one affects the state stored for open windows."""

    size: timedelta = MINUTE
    lateness: timedelta = LATENESS
    time_unit: str = "millis"
    max_lead: timedelta | None = None
    key_map: KeyMap | None = None

    def stamp(self) -> SettingsStamp:
        fallback_keys = {
            column: [source] if isinstance(source, str) else list(source)
            for column, source in (self.key_map or {}).items()
            if column in ROLLUP_INPUTS
        }
        return {
            **build_window_stamp(self.size, self.lateness),
            "time_unit": self.time_unit,
            "max_lead_seconds": (
                None if self.max_lead is None else self.max_lead.total_seconds()
            ),
            "key_map": fallback_keys,
        }


def build_window_stamp(
    size: timedelta = MINUTE,
    lateness: timedelta = LATENESS,
    step: timedelta | None = None,
) -> SettingsStamp:
    """Return the settings that the stored state of `aggregate_with_watermark` depends on."""
    step = step or size
    durations = {
        "window": size,
        "step": step,
        "lateness": lateness,
        "shift": _get_time_shift(step),
    }
    return {
        f"{name}_seconds": duration.total_seconds()
        for name, duration in durations.items()
    }


def _get_time_shift(step: timedelta) -> timedelta:
    return _HEADROOM // step * step


def aggregate_with_watermark(
    events: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    step: timedelta = MINUTE,
    lateness: timedelta = LATENESS,
) -> DataFrame:
    """Apply `aggregate` to events with a non-null event time, with a watermark delay of `lateness`.

    Spark's watermark starts at the epoch and would drop any older events. To avoid this, event
    times are shifted forward by a multiple of `step` before aggregation, and the resulting
    `window` is shifted back.
    """
    time_shift = _get_time_shift(step)
    shifted_events = events.filter(F.col("event_time").isNotNull()).withColumn(
        "event_time", shift_timestamp("event_time", time_shift)
    )
    bounds = (
        shift_timestamp(f"window.{bound}", -time_shift).alias(bound)
        for bound in ("start", "end")
    )
    windows = aggregate(shifted_events.withWatermark("event_time", interval(lateness)))
    return windows.withColumn("window", F.struct(*bounds))


def message_events(
    messages: DataFrame,
    columns: Sequence[str],
    time_unit: str,
    max_lead: timedelta | None,
    key_map: KeyMap | None,
) -> DataFrame:
    """Decode the given listing `columns` from messages, plus the `event_time` used by rollups."""
    events = decode_listings(messages, columns, time_unit=time_unit, key_map=key_map)
    return events if max_lead is None else correct_clock_skew(events, max_lead)


def message_rollup(
    messages: DataFrame,
    size: timedelta = MINUTE,
    lateness: timedelta = LATENESS,
    time_unit: str = "millis",
    max_lead: timedelta | None = None,
    key_map: KeyMap | None = None,
) -> DataFrame:
    """Aggregate raw messages into measures per window and city.

    A single far-future timestamp would permanently close all earlier windows. If `max_lead` is
    set, a message timestamped further ahead of its arrival than that uses its arrival time instead.
    """
    events = message_events(messages, ROLLUP_INPUTS, time_unit, max_lead, key_map)
    return aggregate_with_watermark(
        events, lambda df: window_rollup(df, size), size, lateness
    )


def start_indexer(
    rollup: DataFrame, index: Index, runner: StreamRunner
) -> StreamingQuery:
    """Upsert each closed window into the index. Deterministic IDs make replays idempotent."""
    return runner.each_batch(
        "index", rollup_to_documents(rollup, "stream"), index.upsert
    )


def start_console(
    result: DataFrame, console: ConsoleView, runner: StreamRunner
) -> StreamingQuery:
    """Display the complete aggregate after each batch. State is never evicted."""
    return runner.each_batch("console", result, console.write, "complete")


def deduplicated_rollup(
    messages: DataFrame, lateness: timedelta = LATENESS
) -> DataFrame:
    """Compute the per-minute rollup after deduplicating byte-identical payloads.

    Uses grouping rather than `dropDuplicates`. Grouping merges duplicates before the shuffle, so
    a heavily duplicated message does not cause task skew, and it evicts each message's state when
    its window closes.
    """

    def aggregate(watermarked_df: DataFrame) -> DataFrame:
        minute_window = F.window("event_time", interval(MINUTE))
        deduplicated_df = watermarked_df.groupBy(
            minute_window, "digest", "city", *MEASURE_INPUTS
        ).count()
        return deduplicated_df.groupBy("window", "city").agg(
            listing_count(), *measures()
        )

    return aggregate_with_watermark(
        decode_with_digest(messages), aggregate, lateness=lateness
    )
