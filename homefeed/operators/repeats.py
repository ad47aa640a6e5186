"""Identify duplicate and malformed archive lines by digest, without shuffling their text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homefeed.functions.json_text import is_json_value
from homefeed.operators.archive import payload_digest, sent_day
from homefeed.operators.bloom import apply_bloom_filter
from homefeed.operators.joins import filter_by_keys

_DATE_COLUMNS = ("year", "month", "day")
DIGEST_COLUMNS = ["sent_day", "digest", *_DATE_COLUMNS]


def count_line_copies(lines: DataFrame) -> DataFrame:
    """Return `DIGEST_COLUMNS`, `is_sound` (valid JSON) and `copies` per distinct line and day."""
    is_valid = is_json_value(F.col("line")).alias("is_sound")
    digests = lines.select(
        sent_day("line"), payload_digest("line"), *_DATE_COLUMNS, is_valid
    )
    return digests.groupBy(digests.columns).agg(F.count("*").alias("copies"))


def find_lines_to_remove(
    line_counts: DataFrame,
    known_digests: DataFrame | None,
    row_count: int | None = None,
) -> DataFrame:
    """Find the digests and days that have duplicate or malformed lines to remove.

    `line_counts` is the output of `count_line_copies`, and `known_digests` covers other days that
    are already deduplicated. One copy of each valid line is kept, on its earliest day (nulls last),
    as flagged by `keeps_one`. `repeated_lines` and `broken_lines` count the lines to remove.

    Only known digests that share a `sent_day` with the new lines are read, and only those that pass
    a Bloom filter of the new lines are shuffled. The filter is sized by `row_count`, the number of
    rows in `line_counts`, which takes an extra pass to compute if omitted.
    """
    if known_digests is not None:
        same_day_digests = filter_by_keys(known_digests, line_counts, "sent_day")
        candidates = apply_bloom_filter(
            same_day_digests, line_counts, "digest", key_count=row_count
        )
        defaults = {"is_sound": F.lit(True), "copies": F.lit(1)}
        line_counts = line_counts.unionByName(candidates.withColumns(defaults))
    earliest_first = Window.partitionBy("digest").orderBy(
        *map(F.asc_nulls_last, _DATE_COLUMNS)
    )
    is_valid = F.col("is_sound")
    removal_count = F.col("copies") - F.col("keeps_one").cast("int")
    return (
        line_counts.withColumn(
            "keeps_one", is_valid & (F.row_number().over(earliest_first) == 1)
        )
        .filter(removal_count > 0)
        .select(
            "digest",
            *_DATE_COLUMNS,
            "keeps_one",
            F.when(is_valid, removal_count).alias("repeated_lines"),
            F.when(~is_valid, removal_count).alias("broken_lines"),
        )
    )
