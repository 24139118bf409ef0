"""WARC round-trip tests across split sizes and payloads that resemble records. All pages are synthetic."""

import gzip
import zlib
from datetime import datetime, timezone
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskfeeds.llm.warc import (
    CorruptArchiveError,
    build_page_index,
    read_warc,
    write_warc,
)
from riskfeeds.llm.warc_records import serialise_record
from tests.llm.corpora import generate_prose
from tests.support.compare import assert_same_rows

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(block), block)
    )


@pytest.mark.parametrize("compress", [True, False], ids=["gzip", "plain"])
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path, compress):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_prose(1, 40_000)
    nested_warc = (record(b"forged") * 9).decode()
    html_by_id = {
        -3: duplicate_html,
        1: short_html,
        2: short_html,
        3: None,
        4: "",
        5: long_html,
        6: nested_warc,
        **dict.fromkeys(range(10, 40), duplicate_html),
    }
    rows = [
        (page_id, None if page_id == 3 else "http://a.example/ b\r\nX: y", text)
        for page_id, text in html_by_id.items()
    ]
    pages_df = spark.createDataFrame(
        [*rows, rows[0], (None, "", duplicate_html)], PAGE_SCHEMA
    ).withColumn("digest", F.lit("extra"))
    summary_df = write_warc(
        pages_df.coalesce(2), str(tmp_path), NOON, compress=compress
    )
    assert sum(row.n_records for row in summary_df.collect()) == len(html_by_id)

    def build_expected_row(page_id, payload):
        type_and_reference = ("revisit", -3) if page_id >= 10 else ("response", None)
        url = "about:blank" if page_id == 3 else "http://a.example/%20b%0D%0AX:%20y"
        return (
            page_id,
            len(payload),
            sha256(payload).hexdigest(),
            *type_and_reference,
            url,
        )

    index_df = build_page_index(read_warc(spark, str(tmp_path), split_bytes=30_000))
    assert_same_rows(
        index_df,
        [
            build_expected_row(page_id, (text or "").encode())
            for page_id, text in html_by_id.items()
        ],
    )


def test_written_record_conforms_to_warc_spec(spark, tmp_path):
    write_warc(
        spark.createDataFrame([(7, "http://a.example/", "hi")], PAGE_SCHEMA),
        str(tmp_path),
        NOON,
    )
    (archive,) = tmp_path.glob("*.warc.gz")
    assert gzip.decompress(archive.read_bytes()).decode() == (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:7>\r\nWARC-Date: 2024-05-01T12:00:00Z\r\n"
        f"WARC-Target-URI: http://a.example/\r\nWARC-Payload-Digest: sha256:{sha256(b'hi').hexdigest()}\r\n"
        "Content-Type: application/http; msgtype=response\r\nContent-Length: 80\r\n\r\n"
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )


@pytest.mark.parametrize("split_bytes", [97, 1 << 20])
def test_nested_archives_are_not_parsed_as_records(spark, tmp_path, split_bytes):
    # The last nested record ends where its enclosing record does, so the false chain reaches a real record boundary.
    plain_payloads = [
        record(b"forged") * count + record(b"last")[:-4] for count in range(6)
    ] + [b"WARC/1.1\r\n" * 9, b""]
    gzip_payloads = [gzip.compress(record(b"forged")) * count for count in range(6)]
    (tmp_path / "plain one.warc").write_bytes(b"".join(map(record, plain_payloads)))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block), 0) for block in gzip_payloads)
    )
    (tmp_path / "empty.warc").touch()
    records = (
        read_warc(spark, str(tmp_path), split_bytes).orderBy("path", "offset").collect()
    )
    assert [bytes(row.payload) for row in records] == plain_payloads + gzip_payloads
    assert {row.fields["warc-type"] for row in records} == {"resource"}


@pytest.mark.parametrize("pack", [gzip.compress, bytes], ids=["gzip", "plain"])
def test_truncated_archive_raises_if_strict_and_is_partially_read_otherwise(
    spark, tmp_path, pack
):
    (tmp_path / "cut.warc").write_bytes(
        pack(record(b"whole")) + pack(record(b"cut off here"))[:-9]
    )
    with pytest.raises(CorruptArchiveError):
        read_warc(spark, str(tmp_path))
    assert [
        bytes(row.payload)
        for row in read_warc(spark, str(tmp_path), strict=False).collect()
    ] == [b"whole"]


def test_http_body_decoding_is_best_effort(spark, tmp_path):
    def encode_chunked(body):
        return b"3;note=x\r\n%s\r\n%X\r\n%s\r\n0\r\nTrailer: y\r\n\r\n" % (
            body[:3],
            len(body) - 3,
            body[3:],
        )

    page = b"<p>one\r\n\r\ntwo</p>"
    gzipped = gzip.compress(page)
    cases = [
        (b"Transfer-Encoding: chunked", encode_chunked(page), page),
        (
            b"transfer-encoding:Chunked\r\nContent-Encoding: gzip",
            encode_chunked(gzipped),
            page,
        ),
        (b"Content-Encoding: gzip, deflate", zlib.compress(gzipped), page),
        (
            b"Content-Encoding: br\r\nTransfer-Encoding: chunked",
            encode_chunked(b"opaque"),
            b"opaque",
        ),
        (b"X-Crawler-Content-Encoding: gzip", gzipped, gzipped),
        (b"Content-Encoding: gzip", page, page),
        (b"Content-Encoding: gzip", gzipped[:-9], gzipped[:-9]),
        (b"Transfer-Encoding: chunked", page, page),
        (
            b"Transfer-Encoding: chunked",
            encode_chunked(page)[:22],
            encode_chunked(page)[:22],
        ),
        (b"Transfer-Encoding: chunked", b"", b""),
    ]
    blocks = (
        b"HTTP/1.1 200 OK\r\n%s\r\n\r\n%s" % (headers, body)
        for headers, body, _ in cases
    )
    fields = {"Content-Type": "application/http; msgtype=response"}
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(serialise_record(fields, block, compress=False) for block in blocks)
    )
    records = read_warc(spark, str(tmp_path)).orderBy("offset").collect()
    assert [bytes(row.payload) for row in records] == [payload for *_, payload in cases]


def test_empty_input_produces_no_records(spark, tmp_path):
    write_warc(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path), NOON)
    assert build_page_index(read_warc(spark, str(tmp_path))).count() == 0
