"""Track each listing's last known price in Spark's state store using a streaming aggregation.

Listing IDs are random and last prices never expire, so with a table, a batch of a few thousand
listings would read nearly every page of the full history. The state store does key lookups instead.

A running maximum already includes the current batch when it is emitted, but alerts need the
previous value. Each listing therefore has several maxima (slots), and each batch updates only a
subset chosen by its timestamp. No such subset contains another (Berger, "A Note on Error Detection
Codes for Asymmetric Channels", 1961), so the slots a batch does not update together cover every
earlier batch. This uses more state than a per-key state function, but runs no Python.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A millisecond timestamp of this bit width wraps around after 139 years.
_TIME_BITS = 42
_SLOTS = range(_TIME_BITS + _TIME_BITS.bit_length())


def get_previous_prices(events: DataFrame) -> DataFrame:
    """Return the last known `event_time` and `price` for each `zpid` in a batch of priced `events`.

    Only earlier batches are considered, so a new listing produces no row. Ties on event time are
    broken by earliest arrival. The query must run in update mode.

    Each batch costs one lookup per listing it contains, regardless of state size. Events are
    partially aggregated before the shuffle, so a hot listing does not cause task skew. A replayed
    batch sees the same timestamp and state as its first attempt.
    """
    slot_mask = build_slot_mask(F.current_timestamp())
    price_record = F.struct(
        "event_time",
        F.bitwise_not(F.unix_micros("arrived_at")).alias("earliness"),
        F.bitwise_not("event_id").alias("precedence"),
        "price",
    )
    slot_maxima = (
        F.max(F.when(_is_slot_set(slot), F.col("value"))).alias(f"slot{slot}")
        for slot in _SLOTS
    )
    unchanged_slots = (
        F.when(~_is_slot_set(slot), F.col(f"slot{slot}")) for slot in _SLOTS
    )
    return (
        events.select("zpid", price_record.alias("value"), slot_mask.alias("fed"))
        .groupBy("zpid")
        .agg(*slot_maxima)
        .withColumn("fed", slot_mask)
        .select("zpid", F.inline(F.array(F.greatest(*unchanged_slots))))
        .filter(F.col("event_time").isNotNull())
        .select("zpid", "event_time", "price")
    )


def build_slot_mask(timestamp: Column) -> Column:
    """Build a Berger code with one bit per slot: epoch millis, prefixed by their zero-bit count."""
    millis = F.unix_millis(timestamp).bitwiseAND(2**_TIME_BITS - 1)
    zero_count = (_TIME_BITS - F.bit_count(millis)).cast("bigint")
    return F.shiftleft(zero_count, _TIME_BITS) + millis


def _is_slot_set(slot: int) -> Column:
    return F.getbit("fed", F.lit(slot)) == 1
