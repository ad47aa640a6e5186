"""Predict home types from room counts, lot size, price and location."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.models.features import (
    has_plausible_price,
    examples_or_fallback,
    size_features,
    in_range_or_null,
)
from homefeed.schema import HOME_TYPES

# Lower than any valid feature value, so the trees can isolate missing values with a split.
_MISSING_SENTINEL = -1000.0


def known_type() -> Column:
    """Return `home_type` if it exactly matches one of the publisher's types, otherwise null."""
    return F.when(F.col("home_type").isin(*HOME_TYPES), F.col("home_type"))


@dataclass(frozen=True)
class HomeTypeModel:
    forest: RandomForestClassificationModel

    @classmethod
    def fit(cls, listings: DataFrame, seed: int = 42) -> "HomeTypeModel":
        """Fit a random forest on listings labelled with a `known_type`."""
        listings = examples_or_fallback(listings, "known_type", HOME_TYPES[0])
        label = F.array_position(F.lit(list(HOME_TYPES)), F.col("known_type")) - 1
        # Declare the classes in the label metadata to avoid an extra pass to count them.
        label_metadata = {"ml_attr": {"type": "nominal", "vals": list(HOME_TYPES)}}
        examples = _with_features(listings).select(
            "features", label.cast("double").alias("label", metadata=label_metadata)
        )
        estimator = RandomForestClassifier(
            numTrees=12,
            maxDepth=7,
            minInstancesPerNode=4,
            featureSubsetStrategy="0.6",
            seed=seed,
        )
        return cls(estimator.fit(examples))

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add a non-null `predicted_type` column."""
        predicted_type = F.lit(list(HOME_TYPES))[F.col("prediction").cast("int")]
        scored = self.forest.transform(_with_features(listings))
        return scored.select(*listings.columns, predicted_type.alias("predicted_type"))


def _with_features(listings: DataFrame) -> DataFrame:
    sizes = size_features()
    log_price = F.when(has_plausible_price(), F.log("price"))
    nullable = {
        "log_price": log_price,
        "log_price_per_area": log_price - sizes["log_area"],
        "north": in_range_or_null(F.col("latitude"), (-90, 90)),
        "east": in_range_or_null(F.col("longitude"), (-180, 180)),
    }
    features = {
        **sizes,
        **{
            name: F.coalesce(value, F.lit(_MISSING_SENTINEL))
            for name, value in nullable.items()
        },
        "has_unit": F.col("unit").isNotNull().cast("double"),
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(listings.withColumns(features))


def type_accuracy(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with model and majority-class baseline accuracy on labelled listings."""
    majority_class = training.select(F.mode("known_type", deterministic=True)).scalar()
    matches = predictions.filter(F.col("known_type").isNotNull()).select(
        (F.col("known_type") == F.col("predicted_type")).cast("int").alias("model"),
        (F.col("known_type") == majority_class).cast("int").alias("baseline"),
    )
    return matches.agg(
        *(F.avg(name).alias(f"{name}_accuracy") for name in matches.columns)
    )
