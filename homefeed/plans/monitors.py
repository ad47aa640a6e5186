"""Jobs that run the streaming monitors on stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.sources.deliveries import Deliveries
from homefeed.sources.tables import read_table, stream_table
from homefeed.storage import resolve_output_folder
from homefeed.streaming import monitors
from homefeed.streaming.runner import StreamRunner, await_all
from homefeed.streaming.upserts import TopListings


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "listing_events")


def _create_runner(output_dir: str) -> StreamRunner:
    return StreamRunner(f"{output_dir}/checkpoints")


def stream_broker_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each broker's closed upload sessions, to detect bulk uploads and stuck feeds.

    A session closes after an inactivity gap of more than ten minutes.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    sessions = monitors.BrokerSessions(spark, f"{output_dir}/sessions")
    await_all(
        sessions.start(_stream_events(spark, data_dir), _create_runner(output_dir))
    )
    return sessions.read()


def stream_price_drop_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay events in weekly batches and alert when a listing's price drops by 5% or more.

    Events are processed in arrival order. Those no newer than the last known price are ignored.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    alerts = monitors.PriceDropAlerts(spark, f"{output_dir}/alerts")
    events = read_table(spark, data_dir, "listing_events")
    deliveries = Deliveries.weekly(events.select(*alerts.inputs))
    for _ in deliveries:
        await_all(alerts.start(deliveries.stream(), _create_runner(output_dir)))
    return alerts.read()


def stream_price_spike_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Alert on anomalies in a city's hourly mean price, which often indicate bad input.

    The thresholds are double and half the preceding week's mean. The hour and the week must each
    have at least three events.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    alerts = monitors.PriceSpikeAlerts(spark, f"{output_dir}/alerts")
    await_all(alerts.start(_stream_events(spark, data_dir), _create_runner(output_dir)))
    return alerts.read()


def stream_relisting_matches(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find events whose address appeared under a different zpid within the preceding day."""
    output_dir = resolve_output_folder(spark, out_dir)
    matches = monitors.RelistingMatches(spark, f"{output_dir}/matches")
    await_all(
        matches.start(_stream_events(spark, data_dir), _create_runner(output_dir))
    )
    return matches.read()


def stream_city_silence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report gaps of more than two hours in each city's feed, including ongoing gaps."""
    output_dir = resolve_output_folder(spark, out_dir)
    report = monitors.SilenceReport(spark, f"{output_dir}/silences")
    cities = read_table(spark, data_dir, "cities")
    await_all(
        report.start(
            _stream_events(spark, data_dir), cities, _create_runner(output_dir)
        )
    )
    return report.read()


def stream_city_reference_check(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine messages with an invalid city, zip code or location, and return the reasons."""
    output_dir = resolve_output_folder(spark, out_dir)
    validator = monitors.CityValidator(spark, f"{output_dir}/messages")
    messages = stream_table(spark, data_dir, "topic_messages")
    await_all(
        validator.start(
            messages, read_table(spark, data_dir, "cities"), _create_runner(output_dir)
        )
    )
    failure_reason = F.explode("problems").alias("problem")
    return validator.diverted().select(
        "msg_partition", "msg_offset", failure_reason, "city"
    )


def stream_top_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay events in weekly batches, keeping the top three listings by price per day and city."""
    output_dir = resolve_output_folder(spark, out_dir)
    top_listings = TopListings(spark, f"{output_dir}/top")
    events = read_table(spark, data_dir, "listing_events")
    deliveries = Deliveries.weekly(events.select("arrived_at", *top_listings.inputs))
    for _ in deliveries:
        await_all(top_listings.start(deliveries.stream(), _create_runner(output_dir)))
    return top_listings.read()
