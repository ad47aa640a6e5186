"""Predict asking prices from location and size."""

import math
from dataclasses import dataclass

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.functions.geo import grid_cell, is_valid_coordinate
from homefeed.models.features import examples_or_fallback, size_features
from homefeed.operators.quantiles import exact_quantiles, interpolated_quantile
from homefeed.schema import PRICE_RANGE

_CELLS_PER_DEGREE = 10
_RIDGE = 0.01
_TYPICAL_PRICE = 1_500_000.0


@dataclass(frozen=True)
class PriceModel:
    """A ridge regression of log price on log sizes, home type, city, zip code and grid cell.

    Location is encoded in three features, which limits the impact of one bad value. Feature hashing
    needs no vocabulary and handles unseen locations.
    """

    regression: LinearRegressionModel

    @classmethod
    def fit(cls, listings: DataFrame, hash_buckets: int = 1024) -> "PriceModel":
        """Fit the model on listings with plausible prices.

        Training takes a single pass for up to about 4000 hash buckets. Use more buckets if the
        data has many more distinct locations.
        """
        listings = examples_or_fallback(listings, "price", _TYPICAL_PRICE)
        estimator = LinearRegression(labelCol="log_price", regParam=_RIDGE)
        examples = _with_features(listings, hash_buckets).withColumn(
            "log_price", F.log("price")
        )
        return cls(estimator.fit(examples))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        return cls(LinearRegressionModel.read().session(spark).load(path))

    def save(self, path: str) -> None:
        self.regression.save(path)

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add `predicted_price`, clipped to the publisher's range, to batch or streaming input."""
        hash_buckets = self.regression.numFeatures - len(size_features())
        scored = self.regression.transform(_with_features(listings, hash_buckets))
        low, high = (F.lit(math.log(bound)) for bound in PRICE_RANGE)
        price = F.exp(F.greatest(low, F.least(high, F.col("prediction"))))
        return scored.select(*listings.columns, price.alias("predicted_price"))


def _with_features(listings: DataFrame, hash_buckets: int) -> DataFrame:
    coordinates = F.col("latitude"), F.col("longitude")
    cell = F.concat_ws(
        ",", *(grid_cell(degrees, _CELLS_PER_DEGREE) for degrees in coordinates)
    )
    categoricals = {
        "type_label": F.upper("home_type"),
        "city_label": F.lower(F.trim("city")),
        "zip_label": F.substring("zipcode", 1, 5),
        "cell_label": F.when(is_valid_coordinate(*coordinates), cell),
    }
    sizes = size_features()
    hasher = FeatureHasher(
        inputCols=list(categoricals), outputCol="labels", numFeatures=hash_buckets
    )
    assembler = VectorAssembler(inputCols=[*sizes, "labels"], outputCol="features")
    return assembler.transform(
        hasher.transform(listings.withColumns({**categoricals, **sizes}))
    )


def evaluate_price_model(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the median absolute log error of the model and of a baseline.

    The baseline always predicts the median training price.
    """
    median_price = exact_quantiles(
        training, [], {"median": interpolated_quantile("price", 0.5)}
    ).scalar()
    errors = predictions.select(
        F.abs(F.log(F.col("predicted_price") / F.col("price"))).alias("model"),
        F.abs(F.log(median_price / F.col("price"))).alias("baseline"),
    )
    return exact_quantiles(
        errors,
        [],
        {f"{n}_error": interpolated_quantile(n, 0.5) for n in errors.columns},
    )
