"""Tests for plans on small synthetic inputs.

Expected results are calculated by hand, independently of each plan's reference SQL.
"""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from homefeed.plans import catalog
from homefeed.streaming.monitors import CityValidator
from tests.compare import assert_rows
from tests.tables import (
    CITIES,
    utc_time,
    make_messages,
    naive_time,
    payload,
    write_tables,
)

DAY_SECONDS = 86_400


@pytest.fixture
def run(spark, folder):
    def run_plan(plan: str, out_dir: str | None = None, **tables):
        data_dir = write_tables(f"{folder}/in", **tables)
        return catalog()[plan](spark, data_dir, *([out_dir] if out_dir else []))

    return run_plan


def events(columns: str, *rows: tuple, **defaults) -> list[dict]:
    """Build events with sequential IDs that arrive one second apart.

    The `seconds` column is shorthand for the event time.
    """
    records = []
    for i, row in enumerate(rows):
        event = {"event_id": i, "zpid": str(i), "arrived_at": utc_time(i), **defaults}
        event.update(zip(columns.split(), row, strict=True))
        records.append({"event_time": utc_time(event.pop("seconds", 0)), **event})
    return records


def test_streams_keep_events_from_before_1970(run):
    start = datetime(1969, 6, 1, tzinfo=UTC)
    price_points = [(0, 100.0)] * 3 + [(3600, 200.0)] * 3 + [(9000, 1.0)]
    rows = [
        (start + timedelta(seconds=seconds), price) for seconds, price in price_points
    ]
    records = events("event_time price", *rows, city="A", broker_name="B")
    first_hour = datetime(1969, 6, 1)
    second_hour = datetime(1969, 6, 1, 1)

    for plan in ("stream_rollup_late_data", "index_documents_replay"):
        windows = run(plan, listing_events=records).select(
            "window_start", "average_price"
        )
        assert_rows(windows, [(first_hour, 100.0), (second_hour, 200.0)])
    assert_rows(
        run("stream_broker_sessions", listing_events=records),
        [
            ("B", hour, hour + timedelta(minutes=10), 3, None)
            for hour in (first_hour, second_hour)
        ],
    )
    assert_rows(
        run("stream_price_spike_alerts", listing_events=records),
        [("A", second_hour, "up", 3, 200.0, 3, 100.0)],
    )


def test_gap_of_exactly_ten_minutes_extends_session(run):
    records = events(
        "seconds living_area", (0, 1), (600, 2), (1201, 4), (1862, 8), broker_name="B"
    )
    assert_rows(
        run("stream_broker_sessions", listing_events=records),
        [
            ("B", naive_time(0), naive_time(1200), 2, 3),
            ("B", naive_time(1201), naive_time(1801), 1, 4),
        ],
    )


def test_market_share_denominator_includes_brokers_outside_top_five(run):
    rows = [
        ("f", 5.0),
        ("f", math.nan),
        *((name, 0.0) for name in "edcba"),
        (None, 9.0),
    ]
    assert_rows(
        run("broker_market_share", listing_events=events("broker_name price", *rows)),
        [
            (None, 1, "f", 2, 2 / 7, 5.0),
            *((None, n, name, 1, 1 / 7, None) for n, name in enumerate("abcd", 2)),
        ],
    )


def test_price_band_upper_bound_is_inclusive(run):
    records = events(
        "price", (399_999.0,), (400_000.0,), (1e6,), (1e8 + 1,), (math.nan,), city="A"
    )
    counts = {
        "unknown": 1,
        "below": 1,
        "entry": 2,
        "middle": 0,
        "high": 0,
        "luxury": 0,
        "above": 1,
    }
    assert_rows(
        run("price_band_mix", listing_events=records),
        [("A", band, n, n / 5) for band, n in counts.items()],
    )


def test_estimate_errors(run):
    records = events(
        "zestimate", (80,), (100,), (105,), (110,), (0,), city="A", price=100.0
    )
    assert_rows(
        run("estimate_accuracy", listing_events=records),
        [("A", 4, 0.025, 0.075, 0.5, 0.5)],
    )


def test_price_cut_is_relative_to_previous_price(run):
    rows = [(0, -25), (29, -75), (29, 5), (30, None), (-1, -9)]
    records = events("days_on_site price_change", *rows, city="A", price=75.0)
    assert_rows(
        run("price_cuts_by_listing_age", listing_events=records),
        [("A", 0, 3, 2, 1, 0.375), ("A", 30, 1, 0, 0, None)],
    )


def test_weekly_mean_is_weighted_by_row_count(run):
    records = events(
        "seconds price",
        (0, 10.0),
        (0, 10.0),
        (6 * DAY_SECONDS, 40.0),
        (7 * DAY_SECONDS, 20.0),
        city="A",
    )
    assert_rows(
        run("city_daily_trend", listing_events=records).drop("city", "day"),
        [(2, 10.0, 10.0, None), (1, 40.0, 20.0, None), (1, 20.0, 30.0, 2.0)],
    )


def test_offset_gaps_and_lag(run):
    messages = [
        message
        for message in make_messages([b"ab"] * 8, 10)
        if message["msg_offset"] in (10, 11, 14, 17)
    ]
    gaps = run("topic_offset_gaps", topic_messages=messages)
    assert_rows(gaps.drop("before_at", "after_at"), [(0, 12, 13, 2), (0, 15, 16, 2)])

    commit_rows = [
        ("rewound", 0, 18, 0),
        ("rewound", 0, 12, 5),
        ("done", 0, 18, 0),
        ("elsewhere", 9, 1, 0),
    ]
    commits = [
        {
            "group_name": group,
            "msg_partition": partition,
            "next_offset": offset,
            "committed_at": utc_time(seconds),
        }
        for group, partition, offset, seconds in commit_rows
    ]
    assert_rows(
        run("consumer_group_lag", topic_messages=messages, offset_commits=commits),
        [
            ("rewound", 0, 12, 2, 4, naive_time(0)),
            ("done", 0, 18, 0, 0, None),
            ("elsewhere", 0, None, 4, 8, naive_time(0)),
        ],
    )


def test_only_mistyped_fields_are_rescued(run):
    payloads = [
        payload(0, price="$1,250.50", bedrooms=2.5, CITY="A"),
        payload(0, price=5, zestimate="1e3", city=None, City="B"),
    ]
    assert_rows(
        run("rescue_mistyped_fields", topic_messages=make_messages(payloads)),
        [
            (0, 0, "price", 1250.5, None),
            (0, 0, "bedrooms", 2.5, None),
            (0, 0, "city", None, "A"),
        ],
    )


def test_reverting_to_earlier_price_starts_new_period(run):
    records = events(
        "seconds price",
        (0, 5.0),
        (1, 5.0),
        (2, 9.0),
        (2, 6.0),
        (3, 5.0),
        (4, 0.0),
        zpid="z",
    )
    assert_rows(
        run("listing_price_history", listing_events=records),
        [
            ("z", 1, 5.0, None, naive_time(0), naive_time(2)),
            ("z", 2, 6.0, 5.0, naive_time(2), naive_time(3)),
            ("z", 3, 5.0, 6.0, naive_time(3), None),
        ],
    )


def test_out_of_order_event_does_not_trigger_price_drop_alert(run):
    records = events(
        "seconds price", (10, 100.0), (5, 50.0), (20, 95.0), (30, 91.0), zpid="z"
    )
    alerts = run("stream_price_drop_alerts", listing_events=records)
    assert_rows(
        alerts.select("event_id", "previous_price", "drop_share"), [(2, 100.0, 0.05)]
    )


def test_top_listings_are_deduplicated_by_zpid(run):
    records = events(
        "zpid price",
        ("a", 9.0),
        ("a", 8.0),
        ("c", 7.0),
        ("b", 7.0),
        ("d", 7.0),
        city="A",
    )
    assert_rows(
        run("stream_top_listings", listing_events=records).drop("day", "city"),
        [(1, "a", 9.0), (2, "b", 7.0), (3, "c", 7.0)],
    )


def test_days_on_market_accumulate_across_relistings(run):
    rows = [
        ("1", utc_time(0), "x", None, 9.0),
        ("2", utc_time(3 * DAY_SECONDS), "x", "photo", 8.0),
        ("3", utc_time(5 * DAY_SECONDS), "y", "photo", 7.0),
    ]
    rows += [
        ("3", utc_time(6 * DAY_SECONDS), "y", None, 6.0),
        ("4", utc_time(0), "z", None, 1.0),
    ]
    assert_rows(
        run(
            "relisted_homes",
            listing_events=events("zpid arrived_at address img_src price", *rows),
        ),
        [("1", 3, date(2024, 1, 1), 6, 5, 9.0, 6.0)],
    )


def test_dropped_late_rows_are_stored_with_all_columns(spark, run, folder):
    records = events(
        "seconds arrived_at",
        (0, utc_time(0)),
        (120, utc_time(0)),
        (1, utc_time(7 * DAY_SECONDS)),
        (61, utc_time(7 * DAY_SECONDS)),
        unit="u",
    )
    windows = run("late_rows_correction", folder, listing_events=records)
    assert_rows(
        windows.select("window_start", "lost_rows", "counted_rows"),
        [(naive_time(0), 1, 1)],
    )
    assert_rows(
        spark.read.parquet(f"{folder}/lost").select("event_id", "unit"), [(2, "u")]
    )


def test_replayed_documents_are_listed_for_deletion(spark, run, folder):
    window = {
        "time_window": {"start_at": utc_time(0), "end_at": utc_time(60)},
        "city": "A",
    }
    documents = [
        {"doc_id": n, "indexed_at": utc_time(seconds), **window}
        for n, seconds in enumerate((1, 9, 5))
    ]
    assert_rows(
        run("index_deduplicate", folder, index_docs=documents).select("doc_id"), [(1,)]
    )
    assert_rows(spark.read.parquet(f"{folder}/ids_to_delete"), [(0,), (2,)])


def test_only_corrupt_messages_retain_raw_payload(spark, run, folder):
    run(
        "decode_listings",
        folder,
        topic_messages=make_messages([payload(0), b'{"bedrooms": "3"}']),
    )
    assert_rows(
        spark.read.parquet(f"{folder}/listings").select("raw_payload"),
        [(None,), (b'{"bedrooms": "3"}',)],
    )


def test_valid_messages_pass_city_validation_unchanged(spark, run, folder):
    valid = payload(0, **CITIES[0])
    unmatched = payload(0, **CITIES[0] | {"zipcode": "0"})
    run(
        "stream_city_reference_check",
        folder,
        topic_messages=make_messages([valid, unmatched]),
        cities=CITIES,
    )
    assert_rows(
        CityValidator(spark, f"{folder}/messages").sound(),
        [(0, 0, naive_time(0), valid)],
    )
