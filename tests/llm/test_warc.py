import gzip
import random
import tracemalloc
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from homefeed.llm import queries, sql
from homefeed.llm.file_pieces import read_file_chunks
from homefeed.llm.warc_format import parse_records
from homefeed.llm.warc_reader import read_archives, resolve_revisits
from homefeed.llm.warc_writer import SizeLimits, write_archives
from tests.compare import assert_rows
from tests.llm.corpus import assert_query_matches, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string, payload string"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS + b"5;note=x\r\nhello\r\nA\r\n, world\r\n!\r\n0\r\nTrailer: y\r\n\r\n"
)


def record(block: bytes, *header_lines: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *header_lines, f"content-length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(
    record_id: str, message: bytes = CHUNKED_RESPONSE, total: int | None = None
) -> list[bytes]:
    """Split a message into 11 WARC segments, so that lexicographic and numeric order differ."""
    blocks = [message[8 * i : 8 * i + 8] for i in range(10)] + [message[80:]]
    first_headers = (
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type: application/http",
    )
    continuation_headers = (
        "WARC-Type: continuation",
        f"WARC-Segment-Origin-ID: {record_id}",
    )
    last_headers = (
        *continuation_headers,
        f"WARC-Segment-Total-Length: {total or len(message)}",
    )
    return [
        record(
            block,
            *(
                first_headers
                if i == 1
                else continuation_headers if i < 11 else last_headers
            ),
            f"WARC-Segment-Number: {i}",
        )
        for i, block in enumerate(blocks, 1)
    ]


def test_archived_pages_matches_reference_sql(spark, small_tables, folder):
    pages = spark.read.parquet(f"{small_tables}/pages.parquet").toPandas()
    pages.loc[:39, "html"] = ["é" * 500, "x" * 999, None, "y" * 50_000] * 10
    pages.to_parquet(f"{folder}/pages.parquet")
    assert_query_matches(
        queries.archived_pages(spark, folder), folder, "pages", sql.ARCHIVED_PAGES
    )


def test_round_trip_preserves_edge_case_pages(spark, folder, no_broadcasts):
    page_with_delimiters = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n\0😀"
    long_page = generate_text(0, 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, page_with_delimiters),
        (4, long_page),
        (5, long_page),
        (5, long_page),
    ]
    rows += [(None, long_page), (None, generate_text(1))]
    pages = [
        (page_id, "http://a/\r\nb c" if page_id else None, html, "x")
        for page_id, html in rows
    ]
    limits = SizeLimits(chunk_bytes=700, segment_bytes=1000, file_bytes=30_000)
    write_archives(
        spark.createDataFrame(pages, PAGE_SCHEMA), f"{folder}/warc", layout=limits
    )

    files = list(Path(folder, "warc").glob("*.warc.gz"))
    assert len(files) > 5
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )
    records_df = resolve_revisits(read_archives(spark, f"{folder}/warc")).where(
        "record_type != 'warcinfo'"
    )
    expected_refers_to = [None, None, None, 5, None, None, 5, None]
    assert_rows(
        records_df.select("page_id", "url", "payload", "refers_to", "problem"),
        [
            (
                page_id,
                page_id and "http://a/%0D%0Ab%20c",
                (html or "").encode(),
                original_id,
                None,
            )
            for (page_id, html), original_id in zip(rows, expected_refers_to)
        ],
    )


def test_segments_are_ordered_and_verified(spark, tmp_path):
    # Synthetic records, most of them deliberately malformed.
    raw_records = [
        *segments("sound")[::-1],
        segments("sound")[4],
        *segments("headless")[1:],
        *segments("unfinished")[:-1],
        *segments("gap")[:3] + segments("gap")[4:],
        *segments("miscounted", total=7),
        *segments("misframed", CHUNKED_RESPONSE.replace(b"A\r\n", b"9\r\n")),
        record(b"plain", "WARC-Type: resource", "WARC-Record-ID:\r\n folded"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records[1::2]))
    )
    assert_rows(
        read_archives(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("sound", b"hello, world\r\n!", None),
            ("headless", None, "first segment missing"),
            ("unfinished", None, "last segment missing"),
            ("gap", None, "segment missing"),
            ("miscounted", None, "total length differs"),
            ("misframed", None, "broken HTTP framing"),
            ("folded", b"plain", None),
        ],
    )


def test_parser_reports_corruption_and_continues():
    def get_parse_errors(data: bytes) -> list:
        parsed_records = list(parse_records([data]))
        assert (
            list(parse_records(data[n : n + 1] for n in range(len(data))))
            == parsed_records
        )
        return [rec.problem for rec in parsed_records]

    valid_record = record(b"body")
    assert get_parse_errors(b"") == []
    assert get_parse_errors(valid_record + b"noise" + valid_record) == [
        None,
        "bytes outside any record",
        None,
    ]
    assert get_parse_errors(b"WARC/1.1\r\nA: b\r\n\r\n" + valid_record) == [
        "no content length",
        None,
    ]
    assert get_parse_errors(valid_record[:-6]) == ["block cut short"]
    assert get_parse_errors(
        gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    ) == [None, "damaged gzip data"]


def test_archived_pages_handles_empty_input(spark, folder):
    spark.createDataFrame([], PAGE_SCHEMA).write.parquet(f"{folder}/pages.parquet")
    assert queries.archived_pages(spark, folder).isEmpty()


# Simulated corruption: a flipped byte, truncation, a missing header and garbage bytes.
@pytest.mark.parametrize(
    "damage",
    [
        lambda member: member[:30_000]
        + bytes([member[30_000] ^ 0xFF])
        + member[30_001:],
        lambda member: member[:20_000],
        lambda member: member[10:],
        lambda member: b"\x1f\x8b\x08 stray",
    ],
)
def test_corrupt_gzip_member_does_not_affect_other_records(damage):
    blocks = [random.Random(seed).randbytes(40_000) for seed in range(4)]
    members = [gzip.compress(record(block), mtime=0) for block in blocks]
    members[1] = damage(members[1])
    parsed_records = list(parse_records(members))
    assert [rec.block for rec in parsed_records if not rec.problem] == [
        blocks[0],
        *blocks[2:],
    ]
    assert [rec.problem for rec in parsed_records if rec.problem] == [
        "damaged gzip data"
    ]


@pytest.mark.parametrize("extension", [".warc", ".warc.gz"])
def test_large_file_is_read_in_chunks_with_bounded_memory(spark, tmp_path, extension):
    blocks = [
        random.Random(n).randbytes(20_000) + b"\n\x1f"[n % 2 :] for n in range(1_500)
    ]
    raw_records = [
        record(block, f"WARC-Page-ID: {n}") for n, block in enumerate(blocks)
    ]
    raw_records = (
        [gzip.compress(rec, 1) for rec in raw_records]
        if "gz" in extension
        else raw_records
    )
    (tmp_path / f"large{extension}").write_bytes(b"".join(raw_records))
    assert_rows(
        read_archives(spark, str(tmp_path), {"sha": F.sha1("payload")}).select(
            "page_id", "sha"
        ),
        [(n, sha1(block).hexdigest()) for n, block in enumerate(blocks)],
    )
    chunks_df = read_file_chunks(
        spark, str(tmp_path), Path(f"x{extension}").suffix, "\n"
    )
    assert chunks_df.agg(F.max(F.octet_length("piece"))).first()[0] < 20_000

    tracemalloc.start()
    assert (
        sum(1 for _ in parse_records([*raw_records, *[bytes(20_000)] * 1_500])) == 1_501
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1_000_000


def test_written_archives_can_be_read_by_plain_python(spark, folder):
    pages = [(n, None, generate_text(n, 40 * n), "x") for n in range(30)]
    limits = SizeLimits(chunk_bytes=300, segment_bytes=1000, file_bytes=9_000)
    write_archives(
        spark.createDataFrame(pages, PAGE_SCHEMA), f"{folder}/warc", layout=limits
    )
    segments_by_origin, page_ids = {}, {}
    for file in Path(folder, "warc").glob("*.warc.gz"):
        remaining = gzip.decompress(file.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            fields = dict(
                line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
            )
            length = int(fields["Content-Length"])
            block, remaining = remaining[:length], remaining[length + 4 :]
            origin_id = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
            segments_by_origin.setdefault(origin_id, {})[
                int(fields.get("WARC-Segment-Number", 1))
            ] = block
            if fields["WARC-Type"] == "response":
                page_ids[origin_id] = int(fields["WARC-Page-ID"])

    payloads = dict.fromkeys(page_ids.values(), b"")
    for origin_id, page_id in page_ids.items():
        message = b"".join(
            block for _, block in sorted(segments_by_origin[origin_id].items())
        )
        size_hex, body = message.split(b"\r\n\r\n", 1)[1].split(b"\r\n", 1)
        while length := int(size_hex, 16):
            payloads[page_id] += body[:length]
            size_hex, body = body[length + 2 :].split(b"\r\n", 1)
    assert payloads == {page[0]: page[2].encode() for page in pages}
    responses_df = read_archives(spark, f"{folder}/warc").where(
        "record_type = 'response'"
    )
    assert_rows(responses_df.select("page_id", "payload"), payloads.items())
