"""Tests that stateful streaming jobs produce the same results regardless of batch boundaries."""

from datetime import timedelta

import pytest

from homefeed.plans import sql
from homefeed.sources.tables import read_table
from homefeed.streaming import monitors
from homefeed.streaming.runner import StreamRunner, await_all
from homefeed.streaming.upserts import LatestListings
from tests.compare import assert_matches_sql, assert_rows
from tests.tables import StreamSource, utc_time, make_df, stored_events


@pytest.fixture
def feed(spark, folder):
    return StreamSource(spark, folder, "listing_events")


@pytest.fixture
def runner(folder):
    return StreamRunner(f"{folder}/checkpoints")


def split_events_by_time(data_dir: str, parts: int = 3) -> list[list[dict]]:
    """Split stored events with a non-null event time into ordered batches, keeping ties together."""
    events = stored_events(data_dir)
    timestamps = sorted({event["event_time"] for event in events} - {None})
    batch_by_time = {
        ts: i * parts // len(timestamps) for i, ts in enumerate(timestamps)
    }
    return [
        [e for e in events if batch_by_time.get(e["event_time"]) == batch]
        for batch in range(parts)
    ]


@pytest.mark.parametrize(
    ("job_type", "statement"),
    [
        (monitors.RelistingMatches, "stream_relisting_matches"),
        (monitors.PriceSpikeAlerts, "stream_price_spike_alerts"),
    ],
)
def test_monitor_state_persists_across_restarts(
    spark, folder, feed, runner, awkward_tables, job_type, statement
):
    job = job_type(spark, f"{folder}/findings")
    for events in split_events_by_time(awkward_tables):
        feed.add(events)
        await_all(job.start(feed.stream(), runner))
    assert not job.read().isEmpty()
    assert_matches_sql(job.read(), awkward_tables, sql.statement(statement))


def test_late_event_corrects_silence_report(
    spark, folder, feed, runner, awkward_tables
):
    report = monitors.SilenceReport(spark, f"{folder}/silences")
    cities_df = read_table(spark, awkward_tables, "cities")
    for events in reversed(split_events_by_time(awkward_tables, parts=2)):
        feed.add(events)
        await_all(report.start(feed.stream(), cities_df, runner))
    assert_matches_sql(
        report.read(), awkward_tables, sql.statement("stream_city_silence")
    )


def test_duplicate_and_expired_events_produce_no_new_matches(
    spark, folder, feed, runner
):
    def make_event(event_id: int, hours: float, address: str = "1 Oak St") -> dict:
        fields = {"address": address, "event_time": utc_time(hours * 3600)}
        return {"event_id": event_id, "zpid": str(event_id), **fields}

    matches = monitors.RelistingMatches(spark, f"{folder}/matches")
    batches = (
        [make_event(1, 0), make_event(2, 1)],
        [make_event(2, 1), make_event(3, 50, "2 Elm St")],
        [make_event(2, 1)],
    )
    for events in batches:
        feed.add(events)
        await_all(matches.start(feed.stream(), runner, lateness=timedelta(hours=1)))
    assert_rows(matches.read().select("event_id", "earlier_event_id"), [(2, 1)])
    assert_rows(matches.passed_over().select("event_id"), [(2,)])


def test_future_dated_event_does_not_suppress_later_matches(
    spark, folder, feed, runner
):
    def make_event(event_id: int, hours: float, address: str) -> dict:
        timestamps = {
            "event_time": utc_time(hours * 3600),
            "arrived_at": utc_time(event_id * 3600),
        }
        return {
            "event_id": event_id,
            "zpid": str(event_id),
            "address": address,
            **timestamps,
        }

    matches = monitors.RelistingMatches(spark, f"{folder}/matches")
    for events in (
        [make_event(1, 1, "1 Oak St"), make_event(2, 2400, "2 Elm St")],
        [make_event(3, 3, "1 Oak St")],
    ):
        feed.add(events)
        await_all(matches.start(feed.stream(), runner))
    assert_rows(matches.read().select("event_id", "earlier_event_id"), [(3, 1)])


def test_late_and_replayed_events_never_overwrite_newer_ones(spark, folder):
    def make_event_df(event_id: int, seconds: float, city: str | None):
        row = {
            "event_id": event_id,
            "zpid": "7",
            "event_time": utc_time(seconds),
            "city": city,
        }
        return make_df(spark, "listing_events", [row])

    table = LatestListings(spark, folder)
    table.merge(make_event_df(1, 50, None), "first")
    table.merge(make_event_df(2, 10, "Old Town"), "second")
    table.merge(make_event_df(2, 10, "Old Town"), "second")
    table.merge(make_event_df(3, 20, "Old Town"), "third")
    (row,) = table.read().collect()
    assert (row.event_id, row.city, row.first_seen.second) == (1, None, 10)


def test_sessions_persist_across_restarts(spark, folder, feed, runner, awkward_tables):
    sessions = monitors.BrokerSessions(spark, f"{folder}/sessions")
    for events in split_events_by_time(awkward_tables):
        feed.add(events)
        await_all(sessions.start(feed.stream(), runner))
    assert_matches_sql(
        sessions.read(), awkward_tables, sql.statement("stream_broker_sessions")
    )


def test_session_closes_with_microsecond_precision(spark, folder, feed, runner):
    sessions = monitors.BrokerSessions(spark, f"{folder}/sessions")

    def run_and_read_sessions(*events: tuple[str, float]):
        feed.add(
            [
                {"broker_name": name, "event_time": utc_time(seconds)}
                for name, seconds in events
            ]
        )
        await_all(sessions.start(feed.stream(), runner))
        return sessions.read().select("broker_name", "events")

    assert_rows(run_and_read_sessions(("A", 0), ("B", 0), ("C", 660)), [])
    assert_rows(run_and_read_sessions(("B", 600), ("C", 660.000001)), [("A", 1)])
    assert_rows(
        run_and_read_sessions(("A", 600), ("C", 5000)), [("A", 1), ("B", 2), ("C", 2)]
    )
