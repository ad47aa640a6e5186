"""Select rows per group. Rows are reduced map-side first, so hot keys stay cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return the keys and `columns` of the last row per key, sorted by `order_by`, nulls first.

    All values come from that one row. `extra_aggs` are computed over all rows for the key.
    """
    last_row = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_last")
    grouped = df.groupBy(*keys).agg(last_row, *extra_aggs)
    return grouped.select(*keys, "_last.*", *grouped.columns[len(keys) + 1 :])


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows per key, sorted by `order_by` and ranked from 1 in `place`.

    Spark applies a limit on `row_number` both before and after the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top_n)
