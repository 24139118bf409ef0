"""Write web pages to WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a record from a payload that looks like one: a nested WARC archive
contains fully valid records. The reader therefore verifies the chain of record boundaries first:

1. Each task scans one split for the magic bytes and emits every well-formed candidate with its successor's offset.
2. Pointer jumping, first within each split and then across splits in O(log n) rounds, keeps the candidates that are
   reachable from the start of the file.
3. Each task reads the verified byte range of one split.
"""

import re
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfeeds.llm import arrays, files, warc_records
from riskfeeds.llm.tables import (
    Batches,
    join_lookup,
    map_batches,
    deduplicate_by_id,
    empty_if_null,
    materialize_to_parquet,
)
from riskfeeds.operators.joins import lookup_join
from riskfeeds.session import get_shuffle_partitions
from riskfeeds.sources import filesystem

_PAGE_ID = "<urn:page:{}>"
_NO_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_BATCH_BYTES = 4 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when an archive's record chain ends before the end of the file."""


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
    compress: bool = True,
) -> DataFrame:
    """Write ``(page_id, url, html)`` to a new or empty folder, one archive per task; return ``(path, n_records)``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id is written as
    a ``response`` and the others as ``revisit`` records referring to it. Null HTML becomes an empty payload, a null
    URL becomes ``about:blank``, and spaces and control characters in URLs are percent-encoded. Page ids follow the
    same rules as document ids. A ``_SUCCESS`` file marks the folder as complete.
    """
    folder = files.create_output_folder(pages.sparkSession, folder)
    pages = deduplicate_by_id(
        pages.select("page_id", "url", "html"), "page_id", "html"
    ).select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit(_NO_URL)).alias("url"),
        empty_if_null("html").cast("binary").alias("payload"),
        F.sha2(empty_if_null("html"), 256).alias("digest"),
    )
    digests = materialize_to_parquet(
        pages.where(F.length("payload") >= min_revisit_bytes).select(
            "page_id", "digest"
        )
    )
    originals = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    revisits = lookup_join(digests, originals.where("copies > 1"), "digest").where(
        "page_id != original"
    )
    pages_with_original = join_lookup(
        pages,
        materialize_to_parquet(revisits.select("page_id", "original")),
        "page_id",
        how="left",
    )
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_warc_file, folder=folder, date=date, compress=compress
    )
    written_files = materialize_to_parquet(
        map_batches(pages_with_original, write_partition, "path string, n_records long")
    )
    filesystem.write_text(pages.sparkSession, f"{folder}/_SUCCESS", "")
    return written_files


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read every record exactly once from the plain or gzipped archives in a file, folder or glob.

    The columns are ``path``, ``offset``, ``fields`` (headers keyed by lowercase name) and ``payload``. A corrupt
    archive raises :class:`CorruptArchiveError`; with ``strict=False``, the records before the corruption are returned.
    """
    archives = materialize_to_parquet(
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "length")
        .where("length > 0")
    )
    splits = archives.withColumn(
        "start",
        F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))),
    )
    schema = "path string, is_gzip boolean, offset long, successor long, exit long"
    candidates = materialize_to_parquet(
        map_batches(
            _repartition_ranges(splits),
            partial(_scan_splits, split_bytes=split_bytes),
            schema,
        )
    )
    max_file_bytes = archives.select(F.zeroifnull(F.max("length"))).first()[0]
    byte_ranges = _find_reachable_candidates(
        candidates, hops=max_file_bytes // split_bytes
    )
    if strict:
        range_ends = byte_ranges.select("path", F.col("exit").alias("length"))
        if corrupt_archive := archives.join(
            range_ends, ["path", "length"], "left_anti"
        ).first():
            raise CorruptArchiveError(
                f"the records of {corrupt_archive.path} break off before its end"
            )
    schema = "path string, offset long, fields map<string, string>, payload binary"
    return map_batches(
        _repartition_ranges(byte_ranges.select("path", "is_gzip", "offset", "exit")),
        _read,
        schema,
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Build a page index from records written by :func:`write_warc`.

    The columns are ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)``. The size and SHA-256
    digest are computed from the payload as read; a revisit takes them from the response it refers to.
    """
    index = materialize_to_parquet(
        records.select(
            _extract_page_id("warc-record-id").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
            F.col("fields")["warc-type"].alias("record_type"),
            _extract_page_id("warc-refers-to").alias("refers_to"),
            F.col("fields")["warc-target-uri"].alias("url"),
        )
    )
    responses = index.where("record_type = 'response'")
    payloads = responses.select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    revisits = index.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(
        lookup_join(revisits, payloads, "refers_to", how="left")
    )


def _extract_page_id(field: str) -> Column:
    return F.regexp_extract(
        F.col("fields")[field], _PAGE_ID.format(r"(-?\d+)"), 1
    ).try_cast("long")


def _repartition_ranges(byte_ranges: DataFrame) -> DataFrame:
    # Each row is tiny but expensive to process, so AQE must not coalesce these partitions.
    return byte_ranges.repartition(get_shuffle_partitions(byte_ranges.sparkSession))


def _find_reachable_candidates(candidates: DataFrame, hops: int) -> DataFrame:
    """Return each split's first candidate reachable from offset 0. ``hops`` bounds the number of split crossings."""
    join_keys = ["path", "offset"]
    exits = candidates.select("path", F.col("exit").alias("offset")).distinct()
    entries = candidates.where("offset = 0").unionByName(
        candidates.join(exits, join_keys, "left_semi")
    )
    nodes = materialize_to_parquet(
        entries.withColumns(
            {"target": F.col("exit"), "is_reached": F.col("offset") == 0}
        )
    )
    for _ in range(hops.bit_length()):
        reached_targets = nodes.where("is_reached").select(
            "path", F.col("target").alias("offset"), F.lit(True).alias("is_hit")
        )
        next_hops = nodes.select(
            "path", F.col("offset").alias("target"), F.col("target").alias("beyond")
        )
        joined = nodes.join(reached_targets, join_keys, "left").join(
            next_hops, ["path", "target"], "left"
        )
        updates = {
            "target": F.coalesce("beyond", "target"),
            "is_reached": F.coalesce("is_hit", "is_reached"),
        }
        nodes = materialize_to_parquet(
            joined.withColumns(updates).drop("beyond", "is_hit")
        )
    return nodes.where("is_reached")


def _write_warc_file(
    batches: Batches, folder: str, date: str, compress: bool
) -> Batches:
    pages = (
        page
        for batch in arrays.slice_batches(batches, column="payload")
        for page in batch.to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    path = f"{folder}/pages-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
    with files.published(path) as stream:
        for count, page in enumerate(chain([first_page], pages), 1):
            stream.write(_serialise_page(page, date, compress))
    yield pa.record_batch({"path": [path], "n_records": [count]})


def _serialise_page(page: dict, date: str, compress: bool) -> bytes:
    is_revisit = page["original"] is not None
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _PAGE_ID.format(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), page["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _PAGE_ID.format(page["original"]),
        }
    block = _HTTP_HEAD % len(page["payload"]) + (b"" if is_revisit else page["payload"])
    return warc_records.serialise_record(fields, block, compress)


def _scan_splits(batches: Batches, split_bytes: int) -> Batches:
    """Yield each candidate record with its successor and ``exit``, where its chain leaves the split or breaks."""
    for split in (row for batch in batches for row in batch.to_pylist()):
        with files.open_seekable(split["path"]) as stream:
            is_gzip = (
                stream.read(len(warc_records.GZIP_MAGIC)) == warc_records.GZIP_MAGIC
            )
            magic = warc_records.GZIP_MAGIC if is_gzip else warc_records.PLAIN_MAGIC
            stream.seek(split["start"])
            matches = re.finditer(
                re.escape(magic), stream.read(split_bytes + len(magic) - 1)
            )
            offsets = [split["start"] + match.start() for match in matches]
            links = [
                (offset, next_offset)
                for offset in offsets
                if (
                    next_offset := warc_records.find_next_offset(
                        stream, offset, split["length"], is_gzip
                    )
                )
            ]
        if links:
            offsets, successors = np.array(links).T.copy()
            file_columns = {
                "path": [split["path"]] * len(links),
                "is_gzip": [is_gzip] * len(links),
            }
            exits = successors[_find_chain_ends(offsets, successors)]
            yield pa.record_batch(
                file_columns
                | {"offset": offsets, "successor": successors, "exit": exits}
            )


def _find_chain_ends(offsets: np.ndarray, successors: np.ndarray) -> np.ndarray:
    successor_indices = np.minimum(
        np.searchsorted(offsets, successors), len(offsets) - 1
    )
    pointer = np.where(
        offsets[successor_indices] == successors,
        successor_indices,
        np.arange(len(offsets)),
    )
    for _ in range(len(offsets).bit_length()):
        pointer = pointer[pointer]
    return pointer


def _read(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        with files.open_seekable(byte_range["path"]) as stream:
            records = warc_records.read_records_between(
                stream, byte_range["offset"], byte_range["exit"], byte_range["is_gzip"]
            )
            for offset, record in records:
                rows.append(
                    dict(
                        zip(
                            _RECORD_SCHEMA.names,
                            (byte_range["path"], offset, record.fields, record.payload),
                        )
                    )
                )
                buffered_bytes += len(record.block) + sum(
                    map(len, record.fields.values())
                )
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
