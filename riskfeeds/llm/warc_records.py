"""Parse and serialise WARC 1.1 (ISO 28500) records, uncompressed or as one gzip member per record."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from contextlib import suppress
from io import BytesIO
from typing import BinaryIO, NamedTuple

PLAIN_MAGIC = b"WARC/1."
GZIP_MAGIC = b"\x1f\x8b\x08"

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_FIELD = re.compile(rb"([!-9;-~]+):(.*)\r\n")
_CODING_FIELD = re.compile(rb"\n(content|transfer)-encoding:([^\r\n]*)")
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;.*)?\r\n")
_BLANK_LINE = b"\r\n\r\n"
_READ_BUFFER_BYTES = 1 << 14


class Record(NamedTuple):
    """A WARC record: header fields keyed by lowercase name, and the content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The dechunked and decompressed HTTP body, or the whole block for a non-HTTP record.

        Some crawlers store a decoded body with its original headers, and some truncate the body. Decoding
        therefore stops at the first encoding that fails to decode or is unsupported.
        """
        if not self.fields.get("content-type", "").startswith("application/http"):
            return self.block
        headers, _, body = self.block.partition(_BLANK_LINE)
        with suppress(KeyError, ValueError, EOFError, gzip.BadGzipFile, zlib.error):
            for encoding in reversed(_parse_encodings(headers.lower())):
                body = _DECODERS[encoding](body)
        return body


def serialise_record(fields: Mapping[str, str], block: bytes, compress: bool) -> bytes:
    """Serialise a record to WARC bytes, optionally compressed as a gzip member."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items()),
        f"Content-Length: {len(block)}",
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE
    return zlib.compress(record, level=3, wbits=31) if compress else record


def find_next_offset(
    stream: BinaryIO, offset: int, file_size: int, is_gzip: bool
) -> int | None:
    """Return the offset of the next record, or None if no well-formed record starts at ``offset``."""
    stream.seek(offset)
    try:
        if is_gzip:
            prefix = b""
            for chunk in _decompress_gzip_member(stream):
                prefix = (prefix + chunk)[: len(PLAIN_MAGIC)]
            return stream.tell() if prefix == PLAIN_MAGIC else None
        block_end = _content_length(_read_fields(stream)) + stream.tell()
    except (ValueError, zlib.error):
        return None
    stream.seek(min(block_end, file_size))
    return stream.tell() if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def read_records_between(
    stream: BinaryIO, start: int, end: int, is_gzip: bool
) -> Iterator[tuple[int, Record]]:
    """Yield ``(offset, record)`` between two verified boundaries. Records in a gzip member share its offset."""
    stream.seek(start)
    while (offset := stream.tell()) < end:
        if is_gzip:
            member = b"".join(_decompress_gzip_member(stream))
            yield from (
                (offset, record)
                for _, record in read_records_between(
                    BytesIO(member), 0, len(member), False
                )
            )
        else:
            fields = _read_fields(stream)
            block = stream.read(_content_length(fields))
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError("a record does not end where its length says")
            yield offset, Record(fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if not _VERSION.fullmatch(stream.readline(16)):
        raise ValueError("no record starts here")
    fields, name = {}, None
    while (line := stream.readline()) != b"\r\n":
        if name and line.startswith((b" ", b"\t")):
            fields[name] = (
                f"{fields[name]} {line.strip().decode(errors='replace')}".lstrip()
            )
        elif field_match := _FIELD.fullmatch(line):
            name = field_match[1].decode().lower()
            fields[name] = field_match[2].strip().decode(errors="replace")
        else:
            raise ValueError("a header line is no field")
    return fields


def _content_length(fields: Mapping[str, str]) -> int:
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    return int(fields["content-length"])


def _decompress_gzip_member(stream: BinaryIO) -> Iterator[bytes]:
    """Yield decompressed chunks of the gzip member at the current position, then seek to the end of the member."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (chunk := stream.read(_READ_BUFFER_BYTES)):
            raise ValueError("a gzip member is cut off")
        yield decompressor.decompress(chunk)
    stream.seek(stream.tell() - len(decompressor.unused_data))


def _parse_encodings(headers: bytes) -> list[bytes]:
    """Return the encodings in lowercased HTTP headers, in the order applied: content first, then transfer."""
    fields = sorted(
        _CODING_FIELD.findall(headers), key=lambda field: field[0] == b"transfer"
    )
    return [
        encoding
        for _, value in fields
        for encoding in value.replace(b",", b" ").split()
    ]


def _decode_chunked(body: bytes) -> bytes:
    stream, chunks = BytesIO(body), []
    while size_match := _CHUNK_SIZE.fullmatch(stream.readline()):
        if not (chunk_size := int(size_match[1], 16)):
            return b"".join(chunks)
        chunks.append(stream.read(chunk_size))
        if stream.readline() != b"\r\n":
            break
    raise ValueError("the body is not in whole chunks")


# Decoders for the supported HTTP encodings, keyed by registered name.
_DECODERS = {
    b"chunked": _decode_chunked,
    b"deflate": zlib.decompress,
    b"gzip": gzip.decompress,
    b"identity": bytes,
    b"x-gzip": gzip.decompress,
}
