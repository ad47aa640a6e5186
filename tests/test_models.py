"""Tests that evaluate the models on held-out data or against a reference solution."""

import math
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from homefeed.models import volume
from homefeed.models.features import HOME_INPUTS, has_plausible_price, is_held_out
from homefeed.models.price import PriceModel
from homefeed.models.price_index import repeat_listing_index
from homefeed.models.segments import SEGMENT_INPUTS, Segments, filter_segmentable
from homefeed.operators.listings import current_listings, filter_dated_events
from homefeed.plans import models
from homefeed.schema import HOME_TYPES, PRICE_RANGE
from homefeed.sources.tables import read_table
from tests.compare import assert_rows
from tests.tables import CITIES, utc_time, make_df, write_tables

DAY_SECONDS = 86_400


def read_current_listings(spark, data_dir: str, *columns: str):
    return current_listings(read_table(spark, data_dir, "listing_events"), *columns)


def median_log_error(predicted, actual: pd.Series) -> float:
    return np.log(predicted / actual).abs().median()


def test_price_model_beats_median_baseline_on_holdout(spark, large_tables, folder):
    predictions = models.price_model(spark, large_tables, folder).toPandas()
    homes_df = read_current_listings(spark, large_tables, "price", *HOME_INPUTS).where(
        has_plausible_price()
    )
    labels = homes_df.select(
        "zpid", "price", is_held_out().alias("held_out")
    ).toPandas()
    assert sorted(predictions.zpid) == sorted(labels[labels.held_out].zpid)
    error = median_log_error(predictions.predicted_price, predictions.price)
    baseline = median_log_error(
        labels[~labels.held_out].price.median(), predictions.price
    )
    assert error <= 0.6 * baseline
    assert_rows(spark.read.parquet(f"{folder}/report"), [(error, baseline)])

    reloaded_df = PriceModel.load(spark, f"{folder}/model").predict(
        homes_df.where(is_held_out())
    )
    assert_rows(
        reloaded_df.select(*predictions.columns), predictions.itertuples(index=False)
    )


def test_stream_scoring_beats_median_baseline(spark, large_tables):
    scores = models.stream_bargain_scoring(spark, large_tables).toPandas()
    error = median_log_error(scores.predicted_price, scores.price)
    assert error <= 0.6 * median_log_error(scores.price.median(), scores.price)
    assert (scores.is_bargain == (scores.price < 0.7 * scores.predicted_price)).all()


def test_home_type_imputation_beats_majority_class_on_holdout(
    spark, large_tables, folder
):
    predictions = models.home_type_imputation(spark, large_tables, folder).toPandas()
    held_out = predictions.dropna(subset="known_type")
    assert held_out.zpid.str.endswith(("0", "5")).all()
    accuracy = (held_out.known_type == held_out.predicted_type).mean()
    assert accuracy >= held_out.known_type.value_counts(normalize=True).max() + 0.2
    assert spark.read.parquet(
        f"{folder}/report"
    ).first().model_accuracy == pytest.approx(accuracy)


def test_null_and_outlier_inputs_get_valid_predictions(spark, awkward_tables):
    min_price, max_price = PRICE_RANGE
    prices = (
        models.stream_bargain_scoring(spark, awkward_tables).toPandas().predicted_price
    )
    assert len(prices) and prices.between(min_price - 1, max_price + 1).all()
    types = models.home_type_imputation(spark, awkward_tables).toPandas().predicted_type
    assert len(types) and types.isin(HOME_TYPES).all()


@pytest.mark.parametrize(
    "plan",
    [
        models.price_model,
        models.home_type_imputation,
        models.market_segments,
        models.repeat_listing_price_index,
        models.city_volume_forecast,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_tables, plan):
    assert plan(spark, empty_tables).isEmpty()


def test_segments_are_compact_ordered_and_deterministic(spark, large_tables, folder):
    homes_df = filter_segmentable(
        read_current_listings(spark, large_tables, *SEGMENT_INPUTS)
    )
    assignments = (
        models.market_segments(spark, large_tables, folder)
        .join(homes_df, "zpid")
        .toPandas()
    )
    features = pd.concat(
        [
            np.log(assignments.price),
            np.log(assignments.living_area),
            assignments.bedrooms,
        ],
        axis=1,
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.segment).mean()
    assert list(centroids.index) == list(range(8))
    assert centroids.price.is_monotonic_increasing

    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.95
    assert (
        distances[assignments.index, assignments.segment].sum()
        <= 0.2 * (features**2).sum(axis=0).sum()
    )
    assert Segments.fit(homes_df.repartition(5).cache()) == Segments.load(
        spark, f"{folder}/segments"
    )


def test_price_index_matches_least_squares_solution(spark, awkward_tables):
    events_df = read_table(spark, awkward_tables, "listing_events").where(
        has_plausible_price()
    )
    prices = defaultdict(dict)
    for row in filter_dated_events(events_df).sort("event_time", "event_id").collect():
        prices[row.zpid][row.event_time.date()] = row.price
    listing_counts = Counter(day for by_day in prices.values() for day in by_day)
    days = sorted(listing_counts)
    pairs = [pair for by_day in prices.values() for pair in pairwise(by_day.items())]
    design_matrix = [
        [(day == later) - (day == earlier) for day in days]
        for (earlier, _), (later, _) in pairs
    ]
    log_returns = [math.log(later / earlier) for (_, earlier), (_, later) in pairs]
    log_levels = np.linalg.lstsq(design_matrix, log_returns)[0]
    index = 100 * np.exp(
        log_levels - log_levels[days.index(max(days, key=listing_counts.get))]
    )
    assert_rows(
        models.repeat_listing_price_index(spark, awkward_tables),
        [
            (day, listing_counts[day], value)
            for day, value in zip(days, index, strict=True)
        ],
    )


def test_price_index_is_null_for_days_disconnected_from_base_day(spark, folder):
    observations = [
        ("a", 0, 5e5),
        ("b", 0, 9e5),
        ("a", 1, 6e5),
        ("c", 2, 5e5),
        ("c", 3, 7e5),
    ]
    events = [
        {
            "event_id": event_id,
            "zpid": zpid,
            "event_time": utc_time(day * DAY_SECONDS),
            "price": price,
        }
        for event_id, (zpid, day, price) in enumerate(observations)
    ]
    index_df = models.repeat_listing_price_index(
        spark, write_tables(folder, listing_events=events)
    )
    assert_rows(index_df.drop("day"), [(2, 100.0), (1, 120.0), (1, None), (1, None)])


def test_forecast_beats_seasonal_naive_baseline(spark, large_tables):
    forecasts = models.city_volume_forecast(spark, large_tables).toPandas()
    assert len(forecasts) == 7 * read_table(spark, large_tables, "cities").count()
    errors = (
        forecasts[["forecast_events", "last_week_events"]]
        .sub(forecasts.actual_events, axis=0)
        .abs()
    )
    assert errors.forecast_events.sum() <= errors.last_week_events.sum()


def test_forecast_captures_weekly_seasonality_without_leakage(spark, folder):
    counts = [1 + day % 7 for day in range(21)] + [40] * 7
    arrivals = [
        utc_time(day * DAY_SECONDS)
        for day, count in enumerate(counts)
        for _ in range(count)
    ]
    city = CITIES[0]["city"]
    events = [
        {"event_id": n, "arrived_at": ts, "city": city} for n, ts in enumerate(arrivals)
    ]
    data_dir = write_tables(
        folder, listing_events=events + events[:9], cities=CITIES[:2]
    )
    assert_rows(
        models.city_volume_forecast(spark, data_dir).drop("city", "day"),
        [(40, count, float(count)) for count in counts[:7]] + [(0, 0, 0.0)] * 7,
    )


def test_forecast_includes_old_weeks_with_exponential_decay(spark, folder):
    city = CITIES[0]["city"]
    arrivals = [utc_time(0)] * 50 + [utc_time(20 * 7 * DAY_SECONDS)]
    events = [
        {"event_id": n, "arrived_at": ts, "city": city} for n, ts in enumerate(arrivals)
    ]
    volumes_df = volume.daily_volumes(make_df(spark, "listing_events", events))
    days = {row.day for row in volumes_df.collect()}
    forecasts_df = volume._baseline_forecasts(
        volumes_df, make_df(spark, "cities", CITIES[:1]), *sorted(days)
    )
    city_forecast = forecasts_df.where("events = 1").first().own
    assert city_forecast == pytest.approx(
        50 * 0.85**19 / sum(0.85**age for age in range(20))
    )


def test_price_index_supports_long_date_ranges(spark):
    prices = [500_000.0 + 10 * day for day in range(7_400)]
    events = [
        {
            "event_id": day,
            "zpid": "a",
            "event_time": utc_time(day * DAY_SECONDS),
            "price": price,
        }
        for day, price in enumerate(prices)
    ]
    index = (
        repeat_listing_index(make_df(spark, "listing_events", events))
        .orderBy("day")
        .toPandas()
    )
    assert np.allclose(
        index.price_index, [100 * price / prices[0] for price in prices], rtol=1e-9
    )


def test_price_index_is_unchanged_when_most_pairs_stay_distributed(spark):
    rng = np.random.default_rng(0)
    observations = zip(
        rng.integers(60, size=150), rng.integers(5, size=150), rng.random(150)
    )
    events = [
        {
            "event_id": n,
            "zpid": str(zpid),
            "event_time": utc_time(int(day) * DAY_SECONDS),
            "price": 5e5 * (1 + markup),
        }
        for n, (zpid, day, markup) in enumerate(observations)
    ]
    events_df = make_df(spark, "listing_events", events)
    assert_rows(
        repeat_listing_index(events_df, heavy_pairs=1),
        repeat_listing_index(events_df).collect(),
    )


def test_segment_centroids_converge(spark, small_tables):
    homes_df = filter_segmentable(
        read_current_listings(spark, small_tables, *SEGMENT_INPUTS)
    ).cache()
    segments = Segments.fit(homes_df)
    assignments = segments.assign(homes_df).toPandas()
    features = np.column_stack(
        [
            np.log(assignments.price),
            np.log(assignments.living_area),
            assignments.bedrooms,
        ]
    )
    means = (
        pd.DataFrame((features - segments.means) / segments.deviations)
        .groupby(assignments.segment)
        .mean()
    )
    assert (
        segments.steps >= 1 and np.abs(means.to_numpy() - segments.centres).max() < 0.01
    )
