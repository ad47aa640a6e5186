"""Streaming monitoring jobs that write alerts and reports.

Stateful jobs store their state in a table next to the checkpoint and process each micro-batch
with regular DataFrame operators. Per-key state functions would send all rows of a hot key through
one Python task; this approach distributes them like any other rows. Each batch writes its output
before its state, so a replay either repeats both writes or skips both. Only last known prices,
which never expire, are looked up in the state store instead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homefeed.functions.numbers import is_positive
from homefeed.functions.times import HOUR, MINUTE, interval, shift_timestamp
from homefeed.models.features import HOME_INPUTS, has_plausible_price
from homefeed.models.price import PriceModel
from homefeed.operators import alerts
from homefeed.operators.cities import CITY_CHECK_INPUTS, check_against_cities
from homefeed.operators.joins import broadcast_if_small
from homefeed.operators.listings import filter_dated_events, filter_priced_events
from homefeed.operators.messages import decode_listings
from homefeed.schema import MESSAGE_SCHEMA
from homefeed.sinks.tables import append_batch, cached, read_table_or_empty
from homefeed.sinks.versions import LogStructuredTable, SnapshotTable
from homefeed.streaming.price_memory import get_previous_prices
from homefeed.streaming.rollups import (
    LATENESS,
    aggregate_with_watermark,
    build_window_stamp,
)
from homefeed.streaming.runner import StreamRunner

BARGAIN_PRICE_RATIO = 0.7
SESSION_GAP = 10 * MINUTE


class _MonitorOutputTable:
    """Base class for a monitor's append-only output table."""

    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def read(self) -> DataFrame:
        return read_table_or_empty(self._spark, self._path, self.schema)


class BrokerSessions(_MonitorOutputTable):
    """Groups each broker's events into sessions, with consecutive events at most `gap` apart.

    A session is closed and written once it ends more than `lateness` before the latest event. This
    watermark has microsecond precision, unlike Spark's built-in one. Events older than the
    watermark are dropped, so a broker's sessions never overlap.
    """

    schema = (
        "broker_name string, session_start timestamp, session_end timestamp, events bigint, "
        "total_living_area bigint"
    )

    def start(
        self,
        events: DataFrame,
        runner: StreamRunner,
        gap: timedelta = SESSION_GAP,
        lateness: timedelta = LATENESS,
    ) -> StreamingQuery:
        open_sessions = SnapshotTable(
            self._spark, runner.state_folder("sessions"), self.schema
        )

        def is_before_watermark(time_col: str, sessions: DataFrame) -> Column:
            watermark = sessions.select(
                shift_timestamp(F.max("session_end"), -gap - lateness)
            ).scalar()
            return F.coalesce(F.col(time_col) < watermark, F.lit(False))

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            if open_sessions.holds(batch_id):
                return
            previous_sessions = open_sessions.read()
            on_time_events = batch_df.filter(
                ~is_before_watermark("event_time", previous_sessions)
            )
            with cached(
                alerts.merge_sessions(previous_sessions, on_time_events, gap)
            ) as sessions:
                append_batch(
                    sessions.filter(is_before_watermark("session_end", sessions)),
                    self._path,
                    batch_id,
                )
                open_sessions.write(
                    sessions.filter(~is_before_watermark("session_end", sessions)),
                    batch_id,
                )

        required_columns = ["broker_name", "event_time"]
        broker_events = events.select(*required_columns, "living_area").dropna(
            subset=required_columns
        )
        stamp = {
            "gap_seconds": gap.total_seconds(),
            "lateness_seconds": lateness.total_seconds(),
        }
        return runner.stamped(stamp).each_batch(
            "sessions", broker_events, process_batch
        )


class PriceDropAlerts(_MonitorOutputTable):
    """Emits an alert when a listing's price drops by 5% or more from its last known price."""

    schema = (
        "event_id bigint, zpid string, event_time timestamp, city string, price double, "
        "previous_price double, drop_share double"
    )
    inputs = ("event_id", "arrived_at", "zpid", "event_time", "city", "price")

    def start(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        """Start the query. Each batch reads only the prices it needs from the state store."""

        def process_batch(prices: DataFrame, batch_id: str) -> None:
            with cached(alerts.price_candidates(prices)) as candidates:
                append_batch(alerts.price_drops(candidates), self._path, batch_id)

        priced_events = filter_priced_events(events).select(*self.inputs)
        prices = alerts.union_with_known_prices(
            priced_events, get_previous_prices(priced_events)
        )
        stamped_runner = runner.stamped({"memory": "state store"})
        return stamped_runner.each_batch("price-drops", prices, process_batch, "update")


class PriceSpikeAlerts(_MonitorOutputTable):
    """Emits an alert for each closed hourly window where a city's mean price doubles or halves."""

    schema = (
        "city string, hour_start timestamp, direction string, events bigint, "
        "average_price double, baseline_events bigint, baseline_price double"
    )

    def start(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        def aggregate_hourly(watermarked_df: DataFrame) -> DataFrame:
            return watermarked_df.groupBy(
                F.window("event_time", interval(HOUR)), "city"
            ).agg(F.count("*").alias("events"), F.sum("price").alias("price_sum"))

        hourly_totals = aggregate_with_watermark(
            events.filter(is_positive(F.col("price"))), aggregate_hourly, HOUR
        ).select(
            "city", F.col("window.start").alias("hour_start"), "events", "price_sum"
        )
        baseline_table = SnapshotTable(
            self._spark, runner.state_folder("price-spikes"), hourly_totals.schema
        )

        def process_batch(closed_hours: DataFrame, batch_id: str) -> None:
            with cached(closed_hours):
                # Windows close in order, so these hours are all later than the stored ones.
                min_hour_micros, max_hour_micros = closed_hours.agg(
                    F.unix_micros(F.min("hour_start")),
                    F.unix_micros(F.max("hour_start")),
                ).first()
                if min_hour_micros is None or baseline_table.holds(batch_id):
                    return
                all_hours = baseline_table.read().unionByName(closed_hours)
                spikes = alerts.price_spikes(all_hours).filter(
                    F.unix_micros("hour_start") >= min_hour_micros
                )
                append_batch(spikes, self._path, batch_id)
                is_in_baseline = (
                    F.unix_micros(shift_timestamp("hour_start", alerts.BASELINE_SPAN))
                    > max_hour_micros
                )
                baseline_table.write(all_hours.filter(is_in_baseline), batch_id)

        return runner.stamped(build_window_stamp(HOUR)).each_batch(
            "price-spikes", hourly_totals, process_batch
        )


class RelistingMatches(_MonitorOutputTable):
    """Detects homes that are relisted under a different listing ID within a day."""

    schema = (
        "event_id bigint, zpid string, address string, earlier_event_id bigint, "
        "earlier_zpid string, price_difference double"
    )

    _sighting_schema = (
        "event_id bigint, zpid string, address string, event_time timestamp, price double, "
        "vouched_time timestamp"
    )

    def passed_over(self) -> DataFrame:
        """Return the events that arrived too late to be matched."""
        late_events = read_table_or_empty(
            self._spark, f"{self._path}-passed-over", self._sighting_schema
        )
        return late_events.drop("vouched_time")

    def start(
        self, events: DataFrame, runner: StreamRunner, lateness: timedelta = HOUR
    ) -> StreamingQuery:
        """Start the query, retaining events for a day plus `lateness` behind the latest event.

        When computing the retention cutoff, event time is capped at arrival time so that a
        far-future event cannot evict state early. An event delayed by more than `lateness` may miss
        its match. One already expired on arrival could be a duplicate and goes to `passed_over`.
        """
        capped_time = F.least("event_time", "arrived_at").alias("vouched_time")
        address_events = (
            filter_dated_events(events)
            .filter(F.col("address") != "")
            .select("event_id", "zpid", "address", "event_time", "price", capped_time)
        )

        def is_within_retention(history_df: DataFrame) -> Column:
            latest_time = history_df.select(F.max("vouched_time")).scalar()
            expires_at = shift_timestamp("event_time", alerts.RELISTING_SPAN + lateness)
            return F.coalesce(expires_at >= latest_time, F.lit(True))

        state_table = LogStructuredTable(
            self._spark,
            runner.state_folder("relistings"),
            address_events.schema,
            merge=lambda df: df.filter(is_within_retention(df)),
        )

        def process_batch(batch_df: DataFrame, batch_id: str) -> None:
            if state_table.holds(batch_id):
                return
            stored_events = state_table.matching(batch_df, "address").withColumn(
                "is_new", F.lit(False)
            )
            combined_events = stored_events.unionByName(
                batch_df.withColumn("is_new", F.lit(True))
            )
            deduplicated_events = (
                combined_events.filter(is_within_retention(state_table.read()))
                .groupBy(*address_events.columns)
                .agg(F.bool_and("is_new").alias("is_new"))
            )
            if state_table.version():
                late_events = batch_df.filter(~is_within_retention(state_table.read()))
                append_batch(late_events, f"{self._path}-passed-over", batch_id)
            with cached(deduplicated_events):
                append_batch(
                    alerts.relistings(deduplicated_events), self._path, batch_id
                )
                state_table.add(
                    deduplicated_events.filter("is_new").drop("is_new"), batch_id
                )

        return runner.each_batch("relistings", address_events, process_batch)


class SilenceReport:
    """Reports all inactivity gaps for the cities in the city list, refreshed on every batch.

    A gap appears as soon as other cities' events advance event time, and late events correct it.
    The state holds two timestamps per city and two-hour bucket.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "city string, silent_from timestamp, silent_until timestamp, silent_ms bigint"
        self._table = SnapshotTable(spark, path, schema)

    def read(self) -> DataFrame:
        return self._table.read()

    def start(
        self, events: DataFrame, cities: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        def write_report(slots: DataFrame, batch_id: str) -> None:
            with cached(slots):
                self._table.write(alerts.silences(slots), batch_id)

        known_city_events = events.join(
            broadcast_if_small(cities.select("city")), "city", "left_semi"
        )
        return runner.each_batch(
            "silences",
            alerts.activity_slots(known_city_events),
            write_report,
            "complete",
        )


class CityValidator:
    """Validates parseable messages against the city list.

    Full messages are written to the `route=sound` (valid) or `route=diverted` (invalid) partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def sound(self) -> DataFrame:
        return read_table_or_empty(
            self._spark, f"{self._path}/route=sound", MESSAGE_SCHEMA
        )

    def diverted(self) -> DataFrame:
        schema = f"{MESSAGE_SCHEMA}, city string, problems array<string>"
        return read_table_or_empty(self._spark, f"{self._path}/route=diverted", schema)

    def start(
        self, messages: DataFrame, cities: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        parsed_messages = decode_listings(messages, CITY_CHECK_INPUTS).filter(
            "is_readable"
        )
        route = F.when(F.size("problems") == 0, "sound").otherwise("diverted")
        routed_messages = check_against_cities(parsed_messages, cities).select(
            *messages.columns, "city", "problems", route.alias("route")
        )

        def write_batch(batch_df: DataFrame, batch_id: str) -> None:
            append_batch(batch_df, self._path, batch_id, ["route"])

        return runner.each_batch("city-check", routed_messages, write_batch)


class BargainScores(_MonitorOutputTable):
    """Predicts a price for each plausibly priced message and flags those priced well below it."""

    schema = (
        "msg_partition bigint, msg_offset bigint, price double, predicted_price double, "
        "is_bargain boolean"
    )

    def start(
        self, messages: DataFrame, model: PriceModel, runner: StreamRunner
    ) -> StreamingQuery:
        listings = decode_listings(messages, ["price", *HOME_INPUTS]).filter(
            has_plausible_price()
        )
        price = F.col("price")
        predicted_price = F.col("predicted_price")
        is_bargain = (price < BARGAIN_PRICE_RATIO * predicted_price).alias("is_bargain")
        scored_listings = model.predict(listings).select(
            "msg_partition", "msg_offset", price, predicted_price, is_bargain
        )
        return runner.append("bargains", scored_listings, self._path)
