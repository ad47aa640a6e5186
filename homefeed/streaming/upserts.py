"""Tables maintained by streaming upserts. Late rows are never dropped; replays are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from homefeed.functions.times import week_start, utc_day, utc_week
from homefeed.operators.listings import EVENT_ORDER, newest_states, filter_priced_events
from homefeed.operators.market import top_priced_listings
from homefeed.operators.rollups import listing_count, measures
from homefeed.operators.sketches import PRICE_PERCENTILES, daily_price_percentiles
from homefeed.schema import MEASURE_SCHEMA, TABLE_SCHEMAS
from homefeed.sinks.tables import UpsertTable
from homefeed.sinks.versions import LogStructuredTable
from homefeed.streaming.runner import StreamRunner


class _DailyCityTable:
    """A table keyed by day and city, partitioned by week to limit rewrites caused by late rows."""

    name: str
    columns: str

    def __init__(self, spark: SparkSession, path: str):
        schema = f"day date, city string, {self.columns}, week date"
        self._table = UpsertTable(spark, path, schema, "week")

    def read(self) -> DataFrame:
        return self._table.read().drop("week")

    def _start_upserts(
        self, daily_df: DataFrame, runner: StreamRunner
    ) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
            self._table.upsert(
                batch_df.withColumn("week", week_start("day")),
                ["day", "city"],
                batch_id,
            )

        return runner.each_batch(self.name, daily_df, upsert_batch, "update")


class DailyRollup(_DailyCityTable):
    """Measures per day and city, with the week of the latest arrival that updated them."""

    name = "daily-rollup"
    columns = f"listing_count bigint, last_delivery date, {MEASURE_SCHEMA}"

    def start(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        daily_df = (
            events.filter(F.col("event_time").isNotNull())
            .groupBy(utc_day("event_time").alias("day"), "city")
            .agg(
                listing_count(),
                utc_week(F.max("arrived_at")).alias("last_delivery"),
                *measures(),
            )
        )
        return self._start_upserts(daily_df, runner)


class DailyPercentiles(_DailyCityTable):
    """Approximate price percentiles per day and city. Each group's state is one small sketch."""

    name = "daily-percentiles"
    columns = ", ".join(
        ["messages bigint", *(f"p{p}_price double" for p in PRICE_PERCENTILES)]
    )

    def start(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return self._start_upserts(daily_price_percentiles(events), runner)


class TopListings(_DailyCityTable):
    """The highest-priced listings per day and city. The stored rankings are the only state."""

    name = "top-listings"
    columns = "place int, zpid string, top_price double"
    inputs = ("event_time", "city", "zpid", "price")

    def start(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        def rank_listings(prices: DataFrame) -> DataFrame:
            return top_priced_listings(prices).withColumn("week", week_start("day"))

        def merge_batch(prices: DataFrame, batch_id: str) -> None:
            self._table.merge(
                rank_listings(prices),
                lambda old, new: rank_listings(old.unionByName(new)),
                batch_id,
            )

        prices = filter_priced_events(events).select(
            utc_day("event_time").alias("day"),
            "city",
            "zpid",
            F.col("price").alias("top_price"),
        )
        return runner.each_batch(self.name, prices, merge_batch)


class LatestListings:
    """The full latest event for each listing, with the listing's `first_seen` timestamp.

    Listing IDs are random, so in-place updates would touch every partition on each batch. Batches
    are appended instead, and compacted with older rows as the table grows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{TABLE_SCHEMAS['listing_events']}, first_seen timestamp"
        self._table = LogStructuredTable(spark, path, schema, newest_states)

    def read(self, *columns: str) -> DataFrame:
        """Return one row per listing. Pass only the `columns` you need to reduce shuffle size."""
        stored_df = self._table.read()
        output_columns = columns or stored_df.columns
        required_columns = dict.fromkeys(
            ["zpid", "first_seen", *EVENT_ORDER, *output_columns]
        )
        return newest_states(stored_df.select(*required_columns)).select(
            *output_columns
        )

    def start(self, events: DataFrame, runner: StreamRunner) -> StreamingQuery:
        return runner.each_batch("latest-listings", events, self.merge)

    def merge(self, events: DataFrame, batch_id: str) -> None:
        if not self._table.holds(batch_id):
            keyed_events = events.filter(F.col("zpid").isNotNull())
            self._table.add(
                keyed_events.withColumn("first_seen", F.col("event_time")), batch_id
            )
