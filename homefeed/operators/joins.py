"""Join helpers that tolerate skewed keys."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 * 1024 * 1024
SALTS = 1024
PUSHED_KEYS = 200
# Parquet checks IN lists up to this length value by value, and longer ones only by min/max range.
_MAX_IN_FILTER_VALUES = 10


def salt(*columns: Column | str) -> Column:
    """Return a deterministic salt below `SALTS`, so retried tasks partition rows the same way."""
    return F.pmod(F.xxhash64(*columns), F.lit(SALTS))


def is_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> bool:
    """Check whether `rows` take at most `limit` bytes when serialized as JSON."""
    size_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= limit


def broadcast_if_small(rows: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint if `rows` fit in `limit` bytes; otherwise the join will shuffle."""
    return F.broadcast(rows) if is_small(rows, limit) else rows


def filter_by_keys(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Keep the `rows` whose string or integer `key` occurs in `lookup`. Null keys never match.

    Up to `PUSHED_KEYS` keys are pushed down as a predicate, so a scan of sorted Parquet files
    skips pages with no matches. Larger key sets use a semi join.
    """
    keys = lookup.select(key).distinct()
    key_values = [row[0] for row in keys.take(PUSHED_KEYS + 1)]
    if len(key_values) > PUSHED_KEYS:
        return rows.join(broadcast_if_small(keys), key, "left_semi").select(
            rows.columns
        )
    chunks = (
        key_values[start : start + _MAX_IN_FILTER_VALUES]
        for start in range(0, len(key_values), _MAX_IN_FILTER_VALUES)
    )
    return rows.filter(
        reduce(lambda acc, chunk: acc | F.col(key).isin(chunk), chunks, F.lit(False))
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner, left, semi and anti joins."""
    join_key = F.struct(*keys)
    right = right.withColumn("_key", join_key).drop(*keys)
    return left.withColumn("_key", join_key).join(right, "_key", how).drop("_key")


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a `lookup` with one row per key when neither side can be broadcast.

    Rows are salted by the hash of `spread_by`. Each lookup row is replicated only for the salts
    its key actually uses, which avoids needless copies for rare keys.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a `lookup` with one row per key, broadcasting if small and salting if not."""
    if is_small(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return join_salted(rows, lookup, keys, spread_by, how)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    aggregates: dict[str, tuple[Callable[[Column | str], Column], Column]],
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group into one task.

    `aggregates` maps each output column to an aggregate function and its input. The function must
    be able to merge its own partial results, like `min`, `max` and `sum`.
    """
    salted = rows.withColumn("_salt", salt(spread_by))
    partial_aggs = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items())
    )
    group_window = Window.partitionBy(*keys)
    merged = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(merged, [*keys, "_salt"]).drop("_salt")
