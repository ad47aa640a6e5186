"""Serialise and parse WARC 1.1 records (ISO 28500) and the HTTP messages they contain."""

import zlib
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from itertools import chain
from typing import NamedTuple

CRLF = b"\r\n"
_BLANK_LINE = CRLF * 2
_VERSION = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WINDOW = 31
_READ_BYTES = 16 * 1024
# Corruption is detected some way past its actual offset, and valid members may start in between.
_LOOK_BACK_BYTES = 1024 * 1024


class Record(NamedTuple):
    """A parsed WARC record. `fields` has lowercase keys, and `problem` holds any parse error."""

    fields: dict[str, str]
    block: bytes
    problem: str | None = None


class _CorruptMemberError(Exception):
    """Raised for a corrupt or truncated gzip member. `read` holds its most recently read bytes."""

    def __init__(self, lookback: bytearray):
        super().__init__()
        self.read = lookback


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record as a standalone gzip member, omitting fields that are None."""
    fields = {**fields, "Content-Length": len(block)}
    lines = [
        f"{name}: {value}".encode()
        for name, value in fields.items()
        if value is not None
    ]
    record = CRLF.join([b"WARC/1.1", *lines]) + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, level=1, wbits=_GZIP_WINDOW)


def parse_records(content: Iterable[bytes]) -> Iterator[Record]:
    """Yield the records of a plain or gzipped file, given its `content` in chunks of any size.

    Only one record is held in memory at a time. After corrupt data, parsing resumes at the next
    record.
    """
    chunks = chain.from_iterable(map(_iter_chunks, content))
    buffer = bytearray()
    _fill_buffer(buffer, chunks, len(_GZIP_MAGIC))
    if not buffer.startswith(_GZIP_MAGIC):
        yield from _iter_records(chain([buffer], chunks))
        return
    while buffer:
        chunks = chain(_iter_chunks(buffer), chunks)
        try:
            yield from _iter_records(_inflate(chunks))
            return
        except _CorruptMemberError as error:
            yield Record({}, b"", "damaged gzip data")
            buffer = _next_member(error.read[1:], chunks)


def _fill_buffer(buffer: bytearray, chunks: Iterator[bytes], length: int) -> bool:
    """Fill `buffer` to at least `length` bytes. Return False if EOF is reached first."""
    while len(buffer) < length and (chunk := next(chunks, None)) is not None:
        buffer += chunk
    return len(buffer) >= length


def _iter_records(chunks: Iterator[bytes]) -> Iterator[Record]:
    buffer = bytearray()

    def find(marker: bytes) -> int:
        search_start = 0
        while (offset := buffer.find(marker, search_start)) < 0:
            search_start = max(0, len(buffer) - len(marker))
            if not _fill_buffer(buffer, chunks, len(buffer) + 1):
                break
        return offset

    while True:
        if _skip_to(_VERSION, buffer, chunks):
            yield Record({}, b"", "bytes outside any record")
        if not buffer:
            return
        header_end = find(_BLANK_LINE)
        header = bytes(buffer[:header_end] if header_end >= 0 else buffer)
        del buffer[: len(header) + len(_BLANK_LINE)]
        fields = _parse_fields(header)
        if (length := parse_unsigned_int(fields.get("content-length"))) is None:
            yield Record(fields, b"", "no content length")
            continue
        _fill_buffer(buffer, chunks, length)
        block = bytes(buffer[:length])
        del buffer[:length]
        yield Record(fields, block, None if len(block) == length else "block cut short")


def _skip_to(marker: bytes, buffer: bytearray, chunks: Iterator[bytes]) -> bool:
    """Skip to the next `marker` or EOF. Return whether any non-whitespace bytes were skipped."""
    skipped_any = False
    while (offset := buffer.find(marker)) < 0:
        skip_length = max(0, len(buffer) - len(marker))
        skipped_any |= bool(buffer[:skip_length].strip())
        del buffer[:skip_length]
        if not _fill_buffer(buffer, chunks, len(buffer) + 1):
            offset = len(buffer)
            break
    skipped_any |= bool(buffer[:offset].strip())
    del buffer[:offset]
    return skipped_any


def _iter_chunks(data: bytes) -> Iterator[bytes]:
    return (
        data[offset : offset + _READ_BYTES]
        for offset in range(0, len(data), _READ_BYTES)
    )


def _inflate(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Incrementally decompress a stream of concatenated gzip members."""
    decoder = zlib.decompressobj(_GZIP_WINDOW)
    lookback = bytearray()
    for chunk in chunks:
        del lookback[:-_LOOK_BACK_BYTES]
        lookback += chunk
        while chunk:
            try:
                content = decoder.decompress(chunk)
            except zlib.error as error:
                raise _CorruptMemberError(lookback) from error
            yield content
            chunk = decoder.unused_data
            if decoder.eof:
                decoder = zlib.decompressobj(_GZIP_WINDOW)
                lookback = bytearray(chunk)
    if lookback:
        raise _CorruptMemberError(lookback)


def _next_member(buffer: bytearray, chunks: Iterator[bytes]) -> bytearray:
    """Return `buffer` advanced to the next gzip member starting with a record, or empty at EOF."""
    while True:
        _skip_to(_GZIP_MAGIC, buffer, chunks)
        _fill_buffer(buffer, chunks, _READ_BYTES)
        with suppress(zlib.error):
            decoder = zlib.decompressobj(_GZIP_WINDOW)
            if (
                not buffer
                or decoder.decompress(buffer[:_READ_BYTES], len(_VERSION)) == _VERSION
            ):
                return buffer
        del buffer[:1]


def _parse_fields(header: bytes) -> dict[str, str]:
    """Parse WARC or HTTP header fields, skipping the start line and joining folded lines."""
    text = header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    fields = (line.partition(":") for line in text.split("\r\n")[1:])
    return {
        name.strip().lower(): value.strip() for name, colon, value in fields if colon
    }


def parse_unsigned_int(text: str | None) -> int | None:
    is_number = text and text.isascii() and text.isdigit() and len(text) < 19
    return int(text) if is_number else None


def chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode `payload` with chunked transfer encoding (RFC 9112)."""
    chunks = (
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    )
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in (*chunks, b""))


def http_payload(message: bytes) -> bytes | None:
    """Return the HTTP body with any chunked encoding removed, or None if the framing is invalid."""
    header, blank_line, body = message.partition(_BLANK_LINE)
    if not blank_line:
        return None
    if "chunked" not in _parse_fields(header).get("transfer-encoding", "").lower():
        return body
    try:
        return b"".join(_chunks(body))
    except ValueError:
        return None


def _chunks(body: bytes) -> Iterable[bytes]:
    """Yield the data of each HTTP chunk, ignoring chunk extensions and trailers."""
    offset = 0
    while True:
        line_end = body.index(CRLF, offset)
        size = int(body[offset:line_end].partition(b";")[0], 16)
        if size == 0:
            return
        offset = line_end + len(CRLF) + size
        if size < 0 or body[offset : offset + len(CRLF)] != CRLF:
            raise ValueError("a chunk does not end where its size says")
        yield body[offset - size : offset]
        offset += len(CRLF)
