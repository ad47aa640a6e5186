"""Jobs for model training, holdout evaluation and inference."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.models.features import HOME_INPUTS, has_plausible_price, is_held_out
from homefeed.models.home_type import HomeTypeModel, known_type, type_accuracy
from homefeed.models.price import PriceModel, evaluate_price_model
from homefeed.models.price_index import repeat_listing_index
from homefeed.models.segments import SEGMENT_INPUTS, Segments, filter_segmentable
from homefeed.models.volume import daily_volumes, forecast_last_week
from homefeed.operators.listings import current_listings
from homefeed.sinks.tables import write_table
from homefeed.sources.tables import read_table, stream_table
from homefeed.storage import materialize, resolve_output_folder
from homefeed.streaming.monitors import BargainScores
from homefeed.streaming.runner import StreamRunner, await_all

_log = logging.getLogger(__name__)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_events")


def _load_priced_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    listings = current_listings(_read_events(spark, data_dir), "price", *HOME_INPUTS)
    return materialize(listings.filter(has_plausible_price()), "homes")


def _report_scores(scores: DataFrame, path: str) -> None:
    for row in write_table(scores, path).head(1):
        _log.info("held-out scores, stored in %s: %s", path, row.asDict())


def price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train an asking price model on location and size, save it and score the holdout set.

    Listings whose zpid ends in 0 or 5 are held out. The saved `report` compares their median log
    error with a baseline that always predicts the median price.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    homes = _load_priced_homes(spark, data_dir)
    train_df = homes.filter(~is_held_out())
    model = PriceModel.fit(train_df)
    model.save(f"{output_dir}/model")
    scored_df = model.predict(homes.filter(is_held_out())).select(
        "zpid", "price", "predicted_price"
    )
    predictions = write_table(scored_df, f"{output_dir}/predictions")
    _report_scores(evaluate_price_model(predictions, train_df), f"{output_dir}/report")
    return predictions


def stream_bargain_scoring(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the topic with a price model trained on stored listings and flag underpriced homes.

    Returns one row per plausibly priced message. A bargain costs under 70% of its predicted price.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    PriceModel.fit(_load_priced_homes(spark, data_dir)).save(f"{output_dir}/model")
    model = PriceModel.load(spark, f"{output_dir}/model")
    scores = BargainScores(spark, f"{output_dir}/scores")
    messages = stream_table(spark, data_dir, "topic_messages")
    await_all(scores.start(messages, model, StreamRunner(f"{output_dir}/checkpoints")))
    return scores.read()


def home_type_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute missing or invalid home types, and score the holdout set for evaluation.

    `known_type` is null for imputed rows. The saved `report` compares holdout accuracy with a
    majority-class baseline.
    """
    output_dir = resolve_output_folder(spark, out_dir)
    listings = current_listings(
        _read_events(spark, data_dir), "price", "unit", *HOME_INPUTS
    )
    homes = materialize(listings.withColumn("known_type", known_type()), "homes")
    is_training = F.col("known_type").isNotNull() & ~is_held_out()
    train_df = homes.filter(is_training)
    scored_df = HomeTypeModel.fit(train_df).predict(homes.filter(~is_training))
    predictions = write_table(
        scored_df.select("zpid", "known_type", "predicted_type"),
        f"{output_dir}/predictions",
    )
    _report_scores(type_accuracy(predictions, train_df), f"{output_dir}/report")
    return predictions


def market_segments(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster listings into eight segments by price and size, and save the scaling and centroids.

    Returns one row per listing with a plausible price and size. Segments are deterministic and
    numbered by ascending price.
    """
    listings = current_listings(_read_events(spark, data_dir), *SEGMENT_INPUTS)
    homes = materialize(filter_segmentable(listings), "homes")
    model = Segments.fit(homes)
    model.save(spark, f"{resolve_output_folder(spark, out_dir)}/segments")
    return model.assign(homes).select("zpid", "segment")


def repeat_listing_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a mix-adjusted daily price index from listings observed on multiple days.

    The base day (index 100) is the highest-volume day. The index is null on days not linked to it
    by repeat observations.
    """
    return repeat_listing_index(_read_events(spark, data_dir))


def city_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual event volume per city for the final week, for capacity planning.

    There are seven rows per reference city. The final week is excluded from training, and
    `last_week_events` is the naive baseline.
    """
    volumes = daily_volumes(_read_events(spark, data_dir))
    return forecast_last_week(volumes, read_table(spark, data_dir, "cities"))
