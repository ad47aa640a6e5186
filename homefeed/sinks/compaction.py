"""Compaction of an archive's small files into a few large files per day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed.operators.archive import (
    deduplicate_lines,
    parse_path_date,
    flag_malformed_lines,
)
from homefeed.operators.joins import join_null_safe
from homefeed.sinks.archive import (
    DATE_PARTITION_COLUMNS,
    to_partitioned_lines,
    read_partitioned_lines,
)
from homefeed.sinks.tables import in_few_files, partition_writer, replace_partitions


def compact_archive(
    lines_df: DataFrame, archive_path: str, quarantine_path: str
) -> DataFrame:
    """Deduplicate valid lines into their earliest date partition and quarantine malformed lines.

    A rerun overwrites the partitions it writes. Returns daily line counts for reconciliation.
    """
    flagged_df = flag_malformed_lines(lines_df)
    valid_df = flagged_df.filter(~F.col("is_broken"))
    deduped_df = to_partitioned_lines(deduplicate_lines(valid_df))
    partition_writer(
        in_few_files(deduped_df, *DATE_PARTITION_COLUMNS), DATE_PARTITION_COLUMNS
    ).text(archive_path)
    malformed_df = flagged_df.filter("is_broken").select(*lines_df.columns, "date")
    quarantine_df = replace_partitions(
        in_few_files(malformed_df, "date"), quarantine_path, ["date"]
    )

    input_counts_df = (
        lines_df.groupBy("file_path")
        .count()
        .groupBy(parse_path_date(F.col("file_path")).alias("date"))
        .agg(F.count("*").alias("files_before"), F.sum("count").alias("lines_before"))
    )
    output_counts_df = (
        read_partitioned_lines(lines_df.sparkSession, archive_path)
        .groupBy(F.make_date(*DATE_PARTITION_COLUMNS).alias("date"))
        .agg(F.count("*").alias("lines_after"))
    )
    report_df = input_counts_df
    malformed_counts_df = quarantine_df.groupBy("date").agg(
        F.count("*").alias("broken_lines")
    )
    for counts_df in (
        malformed_counts_df,
        _count_duplicates_by_day(valid_df),
        output_counts_df,
    ):
        report_df = join_null_safe(report_df, counts_df, ["date"], "left").fillna(0)
    return report_df.withColumnRenamed("date", "day")


def _count_duplicates_by_day(valid_df: DataFrame) -> DataFrame:
    """Count duplicates from the input, so a lost line shows up as a reconciliation mismatch."""
    counts_df = valid_df.groupBy(
        F.unhex(F.sha2("line", 256)).alias("digest"), "date"
    ).count()
    earliest_first = Window.partitionBy("digest").orderBy(F.asc_nulls_last("date"))
    duplicate_count = F.col("count") - (F.row_number().over(earliest_first) == 1).cast(
        "int"
    )
    by_day = counts_df.withColumn("repeats", duplicate_count).groupBy("date")
    return by_day.agg(F.sum("repeats").alias("repeated_lines"))
