"""Data quality jobs for stored listing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.operators import quality
from homefeed.operators.cities import standardize_listings
from homefeed.sinks.tables import write_table
from homefeed.sources.tables import read_table
from homefeed.storage import resolve_output_folder


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_events")


def listing_validation_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate events against the publisher's ranges and write valid and quarantine partitions.

    Returns one row per event, with the names of its `failed_rules`.
    """
    cities = read_table(spark, data_dir, "cities")
    validated_df = quality.validate_listings(_read_events(spark, data_dir), cities)
    routed_df = validated_df.withColumn(
        "route", F.when(F.col("is_valid"), "valid").otherwise("quarantine")
    )
    stored_df = write_table(
        routed_df, f"{resolve_output_folder(spark, out_dir)}/events", ["route"]
    )
    return stored_df.select("event_id", "is_valid", "failed_rules")


def listing_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize city names so misspellings do not split rollups, and convert lot areas to acres.

    `matched_by` indicates whether the city was matched by name, zip code or coordinates.
    """
    return standardize_listings(
        _read_events(spark, data_dir), read_table(spark, data_dir, "cities")
    )


def derived_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find derived addresses, URLs, rents and tax values inconsistent with their source fields."""
    return quality.audit_derived_fields(_read_events(spark, data_dir))


def listing_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each broker's events that fail cross-field consistency checks."""
    return quality.count_contradictions(_read_events(spark, data_dir))


def listing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and string lengths of all 44 fields to vet a feed before use."""
    return quality.profile_fields(_read_events(spark, data_dir))
