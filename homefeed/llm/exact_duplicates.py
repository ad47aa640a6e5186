"""Exact deduplication by Grace hashing.

Records are spilled to shared storage and partitioned into buckets by content hash. A bucket that
fits in memory is deduplicated in one open-addressing table, which compares full contents, so hash
collisions cannot affect the result. An oversized bucket, as when one text has millions of copies,
is split into parts that fit. The surviving records of those parts are spilled again and
repartitioned with a new hash function, until every bucket fits.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from homefeed.llm.text import single_spaced, text_hash, sanitise_text
from homefeed.operators.joins import join_lookup
from homefeed.storage import ScratchTable, materialize

BUCKET_BYTES = 32 * 1024 * 1024
_SMALL_BUCKET_BYTES = 256 * 1024
_BYTES_PER_RECORD = 128
_IDENTITY_COLUMNS = ("record", "doc_id", "text_hash", "text_sha256")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = single_spaced,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Group the documents whose texts are identical after `normalise`.

    Returns one row per input row: `doc_id`, `keep_id` (the minimum id in its group), `group_size`,
    `kept`, `text_sha256` (of the normalised text) and `text_hash`.

    Null text is treated as empty. Exactly one row per group is kept, even if the minimum id is
    duplicated, and a row with a null id is kept only if all ids in its group are null. Empty input
    produces empty output. A task holds about `bucket_bytes` of text at a time, or eight texts if
    those are larger.
    """
    content = normalise(sanitise_text()).cast("binary").alias("content")
    records = docs.select("doc_id", text_hash(), content).select(
        "*",
        F.monotonically_increasing_id().alias("record"),
        F.sha2("content", 256).alias("text_sha256"),
        F.lit(1).cast("bigint").alias("group_size"),
    )
    is_kept = (F.col("record") == F.col("survivor")).alias("kept")
    return _settle(records, bucket_bytes, depth=0).select(
        "doc_id", "keep_id", "group_size", is_kept, "text_sha256", "text_hash"
    )


def _settle(records: DataFrame, bucket_bytes: int, depth: int) -> DataFrame:
    """Label each record with the `survivor`, `keep_id` and `group_size` of its duplicate group."""
    spill = ScratchTable(
        records.select(
            "*",
            F.xxhash64(F.lit(depth), "content").alias("hash"),
            (F.octet_length("content").cast("bigint") + _BYTES_PER_RECORD).alias(
                "bytes"
            ),
        ),
        "spill",
    )
    schema = _matched_schema(records.schema["doc_id"].dataType)
    buckets = _assign_buckets(spill.rows, bucket_bytes).groupBy("bucket", "part")
    matched = materialize(buckets.applyInArrow(_deduplicate_bucket, schema), "matched")
    spill.release()

    survivors = matched.filter(F.col("content").isNotNull())
    resolved = matched.filter(~F.col("is_partial")).drop("content", "is_partial")
    if survivors.isEmpty():
        return resolved
    merged_groups = _settle(
        survivors.select(records.columns), bucket_bytes, depth + 1
    ).select(F.col("record").alias("via"), "survivor", "keep_id", "group_size")
    partial = matched.filter("is_partial").select(
        *_IDENTITY_COLUMNS, F.col("survivor").alias("via")
    )
    return resolved.unionByName(partial.join(merged_groups, "via").drop("via"))


def _assign_buckets(spilled: DataFrame, bucket_bytes: int) -> DataFrame:
    """Add each record's `bucket`, and its `part` if that bucket is oversized."""
    total_bytes = spilled.agg(F.sum("bytes")).first()[0] or 0
    n_partitions = int(spilled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Cap buckets at the average partition size to avoid skew, even if memory would allow more.
    capacity = min(bucket_bytes, max(total_bytes // n_partitions, _SMALL_BUCKET_BYTES))
    n_buckets = max(1, math.ceil(4 * total_bytes / capacity))
    bucketed = spilled.withColumn("bucket", F.pmod("hash", F.lit(n_buckets)))

    # Always let eight records fit, so duplicates of a huge text are still reduced at each depth.
    load = F.sum(F.least("bytes", F.lit(max(1, capacity // 8))))
    oversized = (
        bucketed.groupBy("bucket")
        .agg(load.alias("load"))
        .filter(F.col("load") > capacity)
        .select("bucket", F.ceil(2 * F.col("load") / capacity).alias("parts"))
    )
    joined = join_lookup(
        bucketed, materialize(oversized, "overfull"), ["bucket"], "record", "left"
    )
    return joined.withColumn("part", F.pmod(F.xxhash64("record"), F.col("parts")))


def _matched_schema(id_type) -> StructType:
    return StructType.fromDDL(
        f"record bigint, doc_id {id_type.simpleString()}, text_hash bigint, text_sha256 string,"
        f" survivor bigint, keep_id {id_type.simpleString()}, group_size bigint,"
        " is_partial boolean, content binary"
    )


def _deduplicate_bucket(bucket: pa.Table) -> pa.Table:
    """Deduplicate one bucket. Survivors of a partial bucket keep their content for the next pass."""
    bucket = bucket.sort_by([("doc_id", "ascending"), ("record", "ascending")])
    first_idx = np.array(
        first_occurrence_indices(
            bucket["content"].to_pylist(), bucket["hash"].to_pylist()
        )
    )
    group_sizes = np.zeros(len(bucket), np.int64)
    np.add.at(group_sizes, first_idx, bucket["group_size"].to_numpy())
    is_partial = bucket["part"].is_valid().to_numpy()
    row_idx = np.arange(len(bucket))
    needs_next_pass = is_partial & (first_idx == row_idx)
    return pa.table(
        {
            **{name: bucket[name] for name in _IDENTITY_COLUMNS},
            "survivor": bucket["record"].take(first_idx),
            "keep_id": bucket["doc_id"].take(first_idx),
            "group_size": group_sizes[first_idx],
            "is_partial": is_partial,
            "content": bucket["content"].take(pa.array(row_idx, mask=~needs_next_pass)),
        }
    )


def first_occurrence_indices(
    contents: Sequence[bytes], hashes: Sequence[int]
) -> list[int]:
    """Return the index of each value's first occurrence in `contents`, using linear probing."""
    mask = (1 << (2 * len(contents)).bit_length()) - 1
    slots: list[int | None] = [None] * (mask + 1)
    first_indices = []
    for index, (content, content_hash) in enumerate(zip(contents, hashes, strict=True)):
        # The low bits determined the bucket, so use the high bits for the slot.
        slot = (content_hash >> 32) & mask
        while (stored_index := slots[slot]) is not None and contents[
            stored_index
        ] != content:
            slot = (slot + 1) & mask
        if stored_index is None:
            slots[slot] = index
        first_indices.append(slots[slot])
    return first_indices
