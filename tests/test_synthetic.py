"""Tests that synthetic listings stay in the publisher's ranges and are deterministic per seed."""

import math
import threading
from datetime import timedelta

import pytest

from homefeed import schema
from homefeed.operators.publishing import complete_drafts
from homefeed.operators.quality import validate_listings
from homefeed.plans.publishing import generate_listings
from homefeed.sources.synthetic import stream_drafts, generate_drafts
from homefeed.streaming.runner import StreamRunner
from tests.compare import assert_rows
from tests.tables import CITIES, NEW_YEAR_MS, make_df

ROW_COUNT = 20_000


@pytest.fixture
def cities(spark):
    return make_df(spark, "cities", CITIES)


def test_values_follow_expected_distributions(spark, empty_tables, folder):
    listings = generate_listings(
        spark, empty_tables, folder, count=ROW_COUNT
    ).toPandas()
    assert sorted(listings.row_no) == list(range(ROW_COUNT))
    assert (listings.timestamp_ms == NEW_YEAR_MS + 2000 * listings.row_no).all()
    assert listings.notna().all(axis=None)
    assert listings.lot_area_value.between(*schema.LOT_ACRES_RANGE).all()
    assert (listings.zestimate / listings.price).between(0.8999, 1.1).all()

    shares = [
        (listings.price.between(b.low, b.high), b.share) for b in schema.PRICE_BANDS
    ]
    shares += [(listings.home_type == name, 1 / 4) for name in schema.HOME_TYPES]
    shares += [(listings.bedrooms == bedrooms, 1 / 12) for bedrooms in range(1, 13)]
    for city in CITIES:
        city_mask = listings.city == city["city"]
        shares.append((city_mask, 1 / len(CITIES)))
        for axis in ("latitude", "longitude"):
            assert (
                listings[city_mask][axis] - city[axis]
            ).abs().max() <= schema.MAX_CITY_OFFSET_DEGREES
    for mask, share in shares:
        assert abs(mask.sum() - ROW_COUNT * share) < 5 * math.sqrt(
            ROW_COUNT * share * (1 - share)
        )
    assert spark.read.parquet(f"{folder}/listings").columns == [
        "row_no",
        *schema.LISTING_COLUMNS,
    ]


def test_generated_listings_pass_validation(cities):
    listings = complete_drafts(generate_drafts(cities, ROW_COUNT))
    events = listings.withColumn("arrived_at", listings.created_at)
    assert validate_listings(events, cities).where("NOT is_valid").isEmpty()


def test_rows_depend_on_seed_but_not_partitioning(cities):
    baseline_rows = generate_drafts(cities, 20).collect()
    assert_rows(
        generate_drafts(cities.repartition(3), 999).where("draft_id < 20"),
        baseline_rows,
    )
    assert not set(baseline_rows) & set(generate_drafts(cities, 20, seed=1).collect())


def test_generation_requires_at_least_one_city(cities):
    with pytest.raises(ValueError, match="city"):
        generate_drafts(cities.limit(0), 1)


def test_streaming_draft_ids_are_sequential_across_batches(cities, folder):
    batches, two_batches_done = [], threading.Event()

    def record_batch(drafts, _) -> None:
        batches.append(
            sorted(row.draft_id for row in drafts.select("draft_id").collect())
        )
        if len(batches) == 2:
            two_batches_done.set()

    runner = StreamRunner(folder, every=timedelta(milliseconds=100))
    query = runner.each_batch(
        "drafts", stream_drafts(cities, per_batch=3), record_batch
    )
    two_batches_done.wait(120)
    query.stop()
    assert batches[:2] == [[0, 1, 2], [3, 4, 5]]
