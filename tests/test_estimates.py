"""Tests that compare sketch estimates with exact results."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from homefeed.operators import sketches
from homefeed.plans import listings, stream_rollups, topic
from tests.tables import utc_time, stored_events


def assert_percentiles(row, prices: list[float]) -> None:
    assert row.messages == len(prices)
    for percentile in sketches.PRICE_PERCENTILES:
        price = row[f"p{percentile}_price"]
        assert price in prices
        assert (
            sum(other < price for other in prices)
            <= (percentile + 1) / 100 * len(prices) + 1
        )
        assert (
            sum(other <= price for other in prices)
            >= (percentile - 1) / 100 * len(prices) - 1
        )


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables"])
def test_approx_distinct_listings_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    zpids_by_group = defaultdict(set)
    for event in stored_events(data_dir, "zpid", "event_time", "city"):
        if event["zpid"] is not None and event["event_time"]:
            day = event["event_time"].date()
            city = event["city"]
            week_start = day - timedelta(days=day.weekday())
            for group in (
                ("day", day, city),
                ("week", week_start, city),
                ("all", None, None),
            ):
                zpids_by_group[group].add(event["zpid"])
    counts = {group: len(zpids) for group, zpids in zpids_by_group.items()}
    rows = listings.approx_distinct_listings(spark, data_dir).collect()
    assert {row[:-1]: row[-1] for row in rows} == pytest.approx(counts, rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["large_tables", "awkward_tables"])
def test_all_frequent_senders_are_reported_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rows = listings.approx_frequent_senders(spark, data_dir).collect()
    for field in ("zpid", "broker_name"):
        counts = Counter(event[field] for event in stored_events(data_dir, field))
        del counts[None]
        total = counts.total()
        reported = {row.field_value: row for row in rows if row.field == field}
        assert {
            value for value, count in counts.items() if count >= total / 200
        } <= set(reported)
        for value, row in reported.items():
            assert row.total_rows == total
            assert (
                abs(row.estimated_rows - counts[value]) <= total / 400 <= counts[value]
            )


def test_streaming_percentiles_are_within_rank_error_bound(spark, awkward_tables):
    prices = defaultdict(list)
    for event in topic.flatten_listings(spark, awkward_tables).collect():
        if event.event_time and 0 < (event.price or 0) < math.inf:
            prices[event.event_time.date(), event.city].append(event.price)
    rows = stream_rollups.stream_approx_price_percentiles(
        spark, awkward_tables
    ).collect()
    assert len(rows) == len(prices)
    for row in rows:
        assert_percentiles(row, prices[row.day, row.city])


def test_percentiles_stay_accurate_for_group_much_larger_than_sketch(spark):
    price = (F.pmod(F.xxhash64("id"), F.lit(10**6)) + 1.0).alias("price")
    events = spark.range(100_000).select(
        F.lit(utc_time(0)).alias("event_time"), F.lit("A").alias("city"), price
    )
    (row,) = sketches.daily_price_percentiles(events).collect()
    assert_percentiles(row, [event.price for event in events.select("price").collect()])
