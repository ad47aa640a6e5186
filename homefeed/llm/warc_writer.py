"""Write web pages to WARC archives, storing duplicates as revisits and segmenting large records."""

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homefeed import storage
from homefeed.llm.batches import iter_rows
from homefeed.llm.warc_format import chunked, format_record
from homefeed.operators.joins import join_lookup

_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_MAX_CONCURRENT_RENAMES = 16


class SizeLimits(NamedTuple):
    """Maximum sizes in bytes of an HTTP chunk, a record block and a file (a soft limit)."""

    chunk_bytes: int = 4 * 1024
    segment_bytes: int = 16 * 1024
    file_bytes: int = 32 * 1024 * 1024


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    layout: SizeLimits = SizeLimits(),
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to the new directory `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is
    written as a response and the rest as revisits. A response larger than one segment is split into
    continuation records, which may span files. The page ID is stored in `WARC-Page-ID`.

    Null HTML becomes an empty payload, and a null ID or URL is omitted from the header. Duplicate
    rows are each written with the same record ID. Empty input produces a directory with no
    archives. Pages are not shuffled if the duplicate payload digests are small enough to broadcast.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.col("url")).alias("url"),
        payload.alias("payload"),
        F.when(
            F.octet_length(payload) >= min_revisit_bytes, F.sha2(payload, 256)
        ).alias("content"),
    )
    originals = (
        captures.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .drop("copies")
    )
    # Payloads too small to deduplicate use the page ID as their join key to avoid skew on null.
    keyed = captures.withColumn(
        "content", F.coalesce("content", F.col("page_id").cast("string"))
    )
    joined = join_lookup(
        keyed,
        storage.materialize(originals, "originals"),
        ["content"],
        "page_id",
        "left",
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    files = joined.select("page_id", "url", "payload", "original").mapInArrow(
        lambda batches: _build_files(batches, date, layout), "content binary"
    )
    # Spark's text sink writes bytes unchanged but appends a separator to each row. Each file's
    # trailing NUL byte has been stripped so that the separator restores it.
    as_text = files.select(F.col("content").cast("string"))
    as_text.write.options(lineSep="\0", maxRecordsPerFile=1, compression="none").text(
        path
    )
    spark = pages.sparkSession

    def rename(name: str) -> None:
        storage.move_folder(
            spark, f"{path}/{name}", f"{path}/{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, storage.list_data_files(spark, path)))


def _build_files(
    batches: Iterable[pa.RecordBatch], date: str, layout: SizeLimits
) -> Iterator[pa.RecordBatch]:
    members: list[bytes] = []
    buffered_bytes = 0
    for page in iter_rows(batches):
        for member in _page_records(*page, date, layout):
            members.append(member)
            buffered_bytes += len(member)
            if buffered_bytes >= layout.file_bytes:
                yield _file(members, date)
                members, buffered_bytes = [], 0
    if members:
        yield _file(members, date)


def _file(members: list[bytes], date: str) -> pa.RecordBatch:
    """Build a single-row batch holding one archive without its trailing NUL byte.

    A gzip member ends with its uncompressed size, whose last byte is zero for small records. If the
    last member does not end in NUL, an empty warcinfo record is appended.
    """
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id("warcinfo", hashlib.sha1(members[0]).hexdigest()),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    warcinfo = format_record(
        fields, b"software: homefeed\r\nformat: WARC File Format 1.1\r\n"
    )
    trailer_fields = {
        **fields,
        "WARC-Record-ID": _record_id(fields["WARC-Record-ID"], "closing"),
    }
    trailer = (
        [] if members[-1].endswith(b"\0") else [format_record(trailer_fields, b"")]
    )
    content = b"".join([warcinfo, *members, *trailer])
    return pa.record_batch({"content": pa.array([content[:-1]], pa.binary())})


def _page_records(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_page_id: int | None,
    date: str,
    layout: SizeLimits,
) -> Iterator[bytes]:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    record_id = _record_id(page_id, digest)
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, _URL_PUNCTUATION),
    }
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original_page_id is not None and original_page_id != page_id:
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Refers-To": _record_id(original_page_id, digest),
            "WARC-Profile": _REVISIT_PROFILE,
        }
        yield format_record(fields | revisit_fields, _HTTP_HEADER)
        return

    block = _HTTP_HEADER + chunked(payload, layout.chunk_bytes)
    offsets = range(0, len(block), layout.segment_bytes)
    segment_fields = {"WARC-Segment-Number": 1 if len(offsets) > 1 else None}
    yield format_record(fields | segment_fields, block[: layout.segment_bytes])
    for segment_number, offset in enumerate(offsets[1:], 2):
        continuation_fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(record_id, segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": record_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield format_record(
            continuation_fields, block[offset : offset + layout.segment_bytes]
        )


def _record_id(*parts: object) -> str:
    """Return a deterministic ID, so revisits can reference originals and retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"
