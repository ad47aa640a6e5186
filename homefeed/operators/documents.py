"""Convert rollup rows to search index documents and query them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homefeed.functions.numbers import finite_or_null
from homefeed.functions.times import utc_week
from homefeed.operators.grouping import last_per_key
from homefeed.operators.rollups import MEASURES

_DOCUMENT_KEY = ("window_start", "city")
_WRITE_ORDER = ("indexed_at", "doc_id")


def document_id(window_start: Column, city: Column) -> Column:
    """Build a deterministic ID from the window and city, hashing the city to bound its length."""
    city_hash = F.coalesce(F.sha2(city, 256), F.lit("none"))
    return F.concat(F.unix_micros(window_start).cast("string"), F.lit("-"), city_hash)


def to_documents(windows: DataFrame, source: str) -> DataFrame:
    """Convert rows with a `time_window`, a city and the measures to documents with stable IDs.

    `source` tells readers of the index which job wrote the document.
    """
    doc_id = document_id(F.col("time_window.start_at"), F.col("city"))
    return windows.select(
        doc_id.alias("doc_id"),
        "time_window",
        "city",
        *MEASURES,
        F.lit(source).alias("source")
    )


def rollup_to_documents(rollup: DataFrame, source: str) -> DataFrame:
    """Convert a `window_rollup` grouped by city to documents."""
    bounds = F.struct(
        F.col("window.start").alias("start_at"), F.col("window.end").alias("end_at")
    )
    return to_documents(rollup.withColumn("time_window", bounds), source)


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Add `window_start` and `window_end` as top-level columns."""
    return documents.withColumns(
        {
            "window_start": F.col("time_window.start_at"),
            "window_end": F.col("time_window.end_at"),
        }
    )


def filter_dated_documents(documents: DataFrame) -> DataFrame:
    return flatten_documents(documents).filter(F.col("window_start").isNotNull())


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return the most recently written document for each window and city."""
    columns = [*_WRITE_ORDER, "time_window", *MEASURES]
    return last_per_key(
        filter_dated_documents(documents), _DOCUMENT_KEY, _WRITE_ORDER, columns
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate like `get_latest_documents`, counting `copies` and distinct `versions`."""
    versions = last_per_key(
        filter_dated_documents(documents),
        [*_DOCUMENT_KEY, *MEASURES],
        _WRITE_ORDER,
        [*_WRITE_ORDER, "time_window"],
        [F.count("*").alias("copies")],
    )
    return last_per_key(
        versions,
        _DOCUMENT_KEY,
        _WRITE_ORDER,
        [*_WRITE_ORDER, "time_window", *MEASURES],
        [F.sum("copies").alias("copies"), F.count("*").alias("versions")],
    )


def weekly_dashboard(documents: DataFrame) -> DataFrame:
    """Aggregate weekly metrics per city from the latest document for each minute.

    Documents have no row count, so the mean price weights all windows equally.
    """
    price = finite_or_null(F.col("average_price"))
    price_desc_key = F.when(price.isNotNull(), F.struct(-price, "window_start"))
    return (
        get_latest_documents(documents)
        .groupBy(utc_week("window_start").alias("week_start"), "city")
        .agg(
            F.count("*").alias("windows"),
            F.sum("total_living_area").alias("total_living_area"),
            F.sum("total_bedrooms").alias("total_bedrooms"),
            F.avg(price).alias("mean_window_price"),
            F.max(price).alias("peak_window_price"),
            F.min_by("window_start", price_desc_key).alias("peak_window_start"),
        )
    )
