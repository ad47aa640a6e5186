"""Tests that price alerts read state only for a batch's listings and survive restarts and replays."""

from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from homefeed.streaming import monitors
from homefeed.streaming.price_memory import build_slot_mask
from homefeed.streaming.runner import StreamRunner, await_all
from tests.compare import assert_rows
from tests.tables import StreamSource, utc_time


def make_price_event(event_id: int, zpid: object, seconds: float, price: float) -> dict:
    timestamps = {"event_time": utc_time(seconds), "arrived_at": utc_time(event_id)}
    return {"event_id": event_id, "zpid": str(zpid), "price": price, **timestamps}


@pytest.fixture
def job(spark, folder):
    return monitors.PriceDropAlerts(spark, f"{folder}/alerts")


@pytest.fixture
def deliver(spark, folder, job):
    """Provide a function that runs the job on new events and returns its state store metrics."""
    source = StreamSource(spark, folder, "listing_events")

    def run_batch(events: list[dict]):
        source.add(events)
        query = job.start(source.stream(), StreamRunner(f"{folder}/checkpoints"))
        await_all(query)
        return query.lastProgress.stateOperators[0]

    return run_batch


def test_no_slot_mask_is_a_subset_of_another(spark):
    now = 1_700_000_000_000
    millis = {
        0,
        2**42 - 1,
        *range(now, now + 300),
        *(now ^ 2**bit for bit in range(42)),
    }
    timestamps_df = spark.createDataFrame(
        [(value,) for value in millis], "millis bigint"
    )
    masks = [
        row[0]
        for row in timestamps_df.select(
            build_slot_mask(F.timestamp_millis("millis"))
        ).collect()
    ]
    assert max(masks) < 2**48
    assert all(earlier & ~current for earlier, current in permutations(masks, 2))


def test_state_lookup_is_limited_to_listings_in_batch(job, deliver):
    all_ids = range(50_000)
    discounted_ids = range(0, 50_000, 5)
    deliver([make_price_event(n, n, 0, 100.0) for n in all_ids])
    state_metrics = deliver(
        [make_price_event(len(all_ids) + n, n, 1, 90.0) for n in discounted_ids]
    )
    assert state_metrics.numRowsUpdated == len(discounted_ids)
    assert state_metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert_rows(job.read().select("zpid"), [(str(n),) for n in discounted_ids])


def test_state_keeps_first_event_at_latest_timestamp(job, deliver):
    hot_key_events = [
        make_price_event(n, "é", n % 50, 1_000.0 + n) for n in range(25_000)
    ]
    deliver(hot_key_events[::-1])
    deliver(
        [make_price_event(30_000, "é", 49, 5.0), make_price_event(30_001, "é", 3, 6.0)]
    )
    deliver([make_price_event(30_002, "é", 50, 7.0)])
    assert_rows(job.read().select("event_id", "previous_price"), [(30_002, 1_049.0)])


def test_replayed_batch_reads_prices_from_prior_state(job, deliver, monkeypatch):
    original_append_batch = monitors.append_batch

    def append_and_fail(*args) -> None:
        original_append_batch(*args)
        raise OSError("the job ends here")

    deliver([make_price_event(1, 7, 0, 100.0)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(monitors, "append_batch", append_and_fail)
        deliver([make_price_event(2, 7, 1, 90.0)])
    deliver([make_price_event(3, 7, 2, 80.0)])
    assert_rows(
        job.read().select("event_id", "previous_price"), [(2, 100.0), (3, 90.0)]
    )
