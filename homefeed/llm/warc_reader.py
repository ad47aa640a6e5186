"""Read WARC archives and reassemble segmented records across files."""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homefeed.llm.batches import BLOCK_BYTES, iter_rows
from homefeed.llm.file_pieces import iter_files, read_file_chunks
from homefeed.llm.warc_format import (
    Record,
    http_payload,
    parse_records,
    parse_unsigned_int,
)
from homefeed.operators.joins import join_lookup
from homefeed.storage import materialize

# Column names mapped to their source WARC header fields.
_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "page_id": "warc-page-id",
    "stated_digest": "warc-payload-digest",
    "refers_to_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_TYPES = {
    "file": pa.string(),
    **dict.fromkeys(_TEXT_FIELDS, pa.string()),
    **dict.fromkeys(_NUMBER_FIELDS, pa.int64()),
    "problem": pa.string(),
    "payload": pa.binary(),
}
_SCHEMA = ", ".join(
    f"{name} {str(dtype).replace('int64', 'bigint')}" for name, dtype in _TYPES.items()
)
_HEADER_COLUMNS = [name for name in _TYPES if name not in ("problem", "payload")]
# Delimiter per file extension: a byte that occurs in every record or gzip member.
_DELIMITERS = {".warc": "\n", ".gz": "\x1f"}


def read_archives(
    spark: SparkSession, path: str, summary: Mapping[str, Column] | None = None
) -> DataFrame:
    """Read the `.warc` and `.gz` files in `path`, returning one row per logical record.

    The columns are `file`, `record_id`, `record_type`, `url`, `date`, `content_type`, `page_id`,
    `stated_digest`, `refers_to_id`, `problem` and `payload`. The payload is the de-chunked body for
    HTTP messages, null for revisits, and the full content block for all other records.

    Corrupt records never fail the job. A record with missing segments, a total length mismatch or
    invalid framing has `problem` set and a null payload. Records are not deduplicated. If there are
    no files, the result is empty.

    Each file is streamed through a single task regardless of size, and only segments are shuffled.
    Unsegmented records are reparsed on every action unless `summary` is given. Its columns are
    computed from the payload and materialized in its place, in a single pass over the files.
    """
    plain, gzipped = (
        read_file_chunks(spark, path, extension, delimiter).mapInArrow(
            _parse_batches, _SCHEMA
        )
        for extension, delimiter in _DELIMITERS.items()
    )
    parsed = plain.union(gzipped)
    is_segment = F.col("segment").isNotNull()
    if summary is None:
        reassembled = _reassemble_segments(
            materialize(parsed.filter(is_segment), "segments")
        )
    else:
        projected = parsed.withColumns(
            {**summary, "payload": F.when(is_segment, F.col("payload"))}
        )
        materialized = materialize(projected, "records")
        reassembled = (
            _reassemble_segments(materialized.filter(is_segment))
            .withColumns(summary)
            .drop("payload")
        )
        parsed = materialized.drop("payload")
    return (
        parsed.filter(~is_segment)
        .unionByName(reassembled)
        .withColumn("page_id", F.col("page_id").try_cast("bigint"))
        .drop("origin_id", *_NUMBER_FIELDS)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its original response and add that page ID as `refers_to`.

    These are null if the response is not in `records`. The input is scanned several times, so
    materialize the required columns first.
    """
    is_revisit = F.col("record_type") == "revisit"
    revisits = records.filter(is_revisit)
    referenced_ids = revisits.select(
        F.col("refers_to_id").alias("record_id")
    ).distinct()
    originals = (
        records.filter(F.col("record_type") == "response")
        .join(referenced_ids, "record_id", "semi")
        .select(
            F.col("record_id").alias("refers_to_id"),
            F.col("page_id").alias("refers_to"),
            *columns,
        )
        .dropDuplicates(["refers_to_id"])
    )
    resolved = join_lookup(
        revisits.drop(*columns),
        materialize(originals, "originals"),
        ["refers_to_id"],
        "record_id",
        "left",
    )
    non_revisits = records.filter(~F.coalesce(is_revisit, F.lit(False)))
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Join each first segment to its continuations, grouped by origin ID and sorted by number."""
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "total_length", "payload"))
    )
    continuations = (
        segments.filter(F.col("segment") > 1)
        .dropDuplicates(["origin_id", "segment"])
        .groupBy(F.col("origin_id").alias("record_id"))
        .agg(sorted_segments.alias("tail"))
    )
    first_segments = segments.filter(F.col("segment") <= 1)
    orphans = continuations.join(
        first_segments.select("record_id").distinct(), "record_id", "anti"
    ).select("record_id", F.lit("first segment missing").alias("problem"))
    blocks = F.concat(F.array("payload"), F.col("tail.payload"))
    validated = first_segments.join(continuations, "record_id", "left").select(
        *_HEADER_COLUMNS,
        F.coalesce("problem", _segment_error(blocks)).alias("problem"),
        blocks.alias("blocks"),
    )
    return validated.mapInArrow(_decode_payloads, _SCHEMA).unionByName(
        orphans, allowMissingColumns=True
    )


def _segment_error(blocks: Column) -> Column:
    last_segment = F.element_at("tail", -1)
    actual_length = F.aggregate(
        blocks, F.lit(0).cast("bigint"), lambda acc, block: acc + F.length(block)
    )
    return (
        F.when(last_segment["total_length"].isNull(), "last segment missing")
        .when(last_segment["segment"] != F.size(blocks), "segment missing")
        .when(
            ~actual_length.eqNullSafe(last_segment["total_length"]),
            "total length differs",
        )
    )


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path, content in iter_files(batches):
        yield from _rows_to_batches(
            _record_to_row(path, record) for record in parse_records(content)
        )


def _record_to_row(path: str, record: Record) -> dict:
    row = {
        "file": path,
        **{column: record.fields.get(name) for column, name in _TEXT_FIELDS.items()},
        **{
            column: parse_unsigned_int(record.fields.get(name))
            for column, name in _NUMBER_FIELDS.items()
        },
        "problem": record.problem,
    }
    is_unsegmented = row["segment"] is None
    return (
        _with_payload(row, record.block)
        if is_unsegmented
        else row | {"payload": record.block}
    )


def _decode_payloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        dict(zip([*_HEADER_COLUMNS, "problem", "blocks"], row))
        for row in iter_rows(batches)
    )
    return _rows_to_batches(
        _with_payload(row, b"".join(row["blocks"] or [])) for row in rows
    )


def _with_payload(row: dict, block: bytes) -> dict:
    if row["problem"] or row["record_type"] == "revisit":
        return row | {"payload": None}
    is_http = (row["content_type"] or "").lower().startswith("application/http")
    payload = http_payload(block) if is_http else block
    return row | {
        "payload": payload,
        "problem": "broken HTTP framing" if payload is None else None,
    }


def _rows_to_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_TYPES)
    buffer = []
    buffered_bytes = 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["payload"] or b"") + 1024
        if buffered_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
