"""Exact substring deduplication with a distributed, sparse suffix array.

A byte is removed if it is covered by a window that also occurs earlier, either in a document with a smaller id or
at a lower offset in the same document (based on Lee et al., "Deduplicating Training Data Makes Language Models
Better", 2022). The result is exact: hashes are only used to prune suffixes that need not be compared.

1. Each task samples the suffixes of its texts, as described in :mod:`riskfeeds.llm.suffixes`, and resolves nearby
   duplicates locally. Suffixes whose prefix (``lead``) is unique in the corpus are dropped before their bytes are
   shuffled.
2. The remaining suffixes are range-partitioned by their leading bytes, using sampled boundaries. Ties are broken
   by position, so frequently repeated passages do not cause skew.
3. Each bucket is sorted with multikey quicksort, and longest common prefixes identify the duplicate windows
   within it.
4. A window can have a duplicate in another bucket only if it shares a prefix with its bucket's first or last
   suffix. These few boundary suffixes are repartitioned by their preceding bytes and compared in a second pass.
   Windows that are still unresolved, at most one per distinct value per bucket, are then compared directly.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskfeeds.llm import arrays
from riskfeeds.llm.suffixes import Anchors, SuffixArray, WindowGeometry
from riskfeeds.llm.tables import (
    Batches,
    map_batches,
    deduplicate_by_id,
    empty_if_null,
    materialize_to_parquet,
    select_texts,
)

# Task-local suffix states: no match found yet, its prefix hash repeats, or all its windows are duplicates.
_UNDECIDED, _CANDIDATE, _SETTLED = range(3)
_CONTEXT_BATCH_SIZE = 50_000
_SUFFIX_FIELDS = "after binary, before binary, doc_id long, place long"
_CUT_FIELDS = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def find_repeated_spans(
    docs: DataFrame, min_length: int = 100, bucket_size: int = 120_000
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each document, treating its text as UTF-8 bytes.

    ``spans`` holds the maximal byte ranges ``[start, end)`` covered by substrings of ``min_length`` bytes that also
    occur earlier, and ``kept`` holds the remaining bytes. Substrings never cross document boundaries, may overlap,
    and are matched against the original input. ``bucket_size`` is the approximate number of suffixes sorted per
    task; it does not affect the result.
    """
    texts = select_texts(docs)
    return _remove_spans(
        texts,
        _find_raw_spans(texts, WindowGeometry(min_length), bucket_size),
        whole_characters=False,
    )


def remove_repeated_spans(
    docs: DataFrame, min_length: int = 100, bucket_size: int = 120_000
) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_spans` from each document's text.

    Characters only partly covered by a span are kept so that the text remains valid UTF-8. Null text stays null,
    and fully duplicated text becomes an empty string.
    """
    row_struct = F.struct("*").withField("text", F.col("text").isNotNull())
    packed_df = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"),
        empty_if_null("text").alias("text"),
        row_struct.alias("row"),
    )
    deduped_df = _remove_spans(
        packed_df,
        _find_raw_spans(packed_df.drop("row"), WindowGeometry(min_length), bucket_size),
        whole_characters=True,
    )
    text = F.when(F.col("row.text"), F.col("kept").cast("string"))
    return deduped_df.select(F.col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_raw_spans(
    texts: DataFrame, windows: WindowGeometry, bucket_size: int
) -> DataFrame:
    """Return ``(doc_id, span)`` rows that cover all duplicate windows.

    Spans are packed as ``start << 32 | end`` and may overlap.
    """
    positions_df = _sample_candidate_positions(texts, windows)
    n_candidates = positions_df.select(
        F.zeroifnull(F.sum(F.size("candidates")))
    ).first()[0]
    candidates_df = texts.join(
        positions_df.where("size(candidates) > 0").drop("settled"), "doc_id"
    )
    suffixes_df = map_batches(
        candidates_df, partial(_extract_contexts, windows=windows), _SUFFIX_FIELDS
    )

    def partition_and_compare(df: DataFrame, n_rows: int, by_before: bool) -> DataFrame:
        partition_keys = (
            [F.substring("after", 1, windows.lead), "before"]
            if by_before
            else ["after"]
        )
        n_buckets = max(
            math.ceil(n_rows / bucket_size),
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        partitioned_df = df.repartitionByRange(
            n_buckets, *partition_keys, "doc_id", "place"
        )
        compare = partial(_sort_bucket, windows=windows, by_before=by_before)
        return materialize_to_parquet(
            map_batches(partitioned_df, compare, f"{_SUFFIX_FIELDS}, span long")
        )

    first_pass_df = partition_and_compare(suffixes_df, n_candidates, by_before=False)
    boundary_df = first_pass_df.where("span IS NULL").drop("span")
    second_pass_df = partition_and_compare(
        boundary_df, boundary_df.count(), by_before=True
    )
    bucket_spans_df = (
        first_pass_df.union(second_pass_df)
        .where("span IS NOT NULL")
        .select("doc_id", "span")
    )
    local_spans_df = positions_df.select("doc_id", F.explode("settled"))
    return bucket_spans_df.union(local_spans_df).union(
        _find_duplicate_windows(second_pass_df.where("span IS NULL"), windows)
    )


def _find_duplicate_windows(
    suffixes_df: DataFrame, windows: WindowGeometry
) -> DataFrame:
    """Explode the suffixes into windows and return ``(doc_id, span)`` for all but the first occurrence of each."""
    distance = F.col("distance")
    start = F.shiftright("place", 32) - distance
    by_content = Window.partitionBy(
        F.substring("after", 1, windows.length - distance),
        F.substring("before", 1, distance),
    )
    return (
        suffixes_df.withColumn(
            "distance",
            F.expr("explode(sequence(shiftright(place, 16) & 65535, place & 65535))"),
        )
        .withColumn("span", F.shiftleft(start, 32) + start + windows.length)
        .withColumn("rank", F.row_number().over(by_content.orderBy("doc_id", "span")))
        .where("rank > 1")
        .select("doc_id", "span")
    )


def _sample_candidate_positions(texts: DataFrame, windows: WindowGeometry) -> DataFrame:
    """Return each document's anchors with a repeated prefix hash (``candidates``) and resolved spans (``settled``)."""
    sampled_df = map_batches(
        texts,
        partial(_sample_suffixes, windows=windows),
        "lead long, doc_id long, place long, state byte",
    )
    state = F.col("state")
    return materialize_to_parquet(
        sampled_df.withColumn("holders", F.count("*").over(Window.partitionBy("lead")))
        .where((state != _UNDECIDED) | (F.col("holders") > 1))
        .groupBy("doc_id")
        .agg(
            F.collect_list(F.when(state != _SETTLED, F.col("place"))).alias(
                "candidates"
            ),
            F.collect_list(F.when(state == _SETTLED, F.col("place"))).alias("settled"),
        )
    )


def _remove_spans(
    texts: DataFrame, spans_df: DataFrame, whole_characters: bool
) -> DataFrame:
    joined_df = texts.join(
        spans_df.groupBy("doc_id").agg(F.collect_list("span").alias("marks")),
        "doc_id",
        "left",
    )
    schema = StructType([*texts.drop("text").schema, *StructType.fromDDL(_CUT_FIELDS)])
    return map_batches(
        joined_df, partial(_apply_spans, whole_characters=whole_characters), schema
    )


def _sample_suffixes(batches: Batches, windows: WindowGeometry) -> Batches:
    for batch in arrays.slice_batches(batches, 16 << 20):
        stripes = list(_sample_stripes(batch, windows))
        if not stripes:
            continue
        prefix_hashes, doc_ids, packed_positions, states = map(
            np.concatenate, zip(*stripes)
        )
        # Only the first suffix with each prefix hash uses it as its shuffle key. The rest get synthetic keys to avoid skew.
        undecided_idx = np.flatnonzero(states == _UNDECIDED)
        _, first_idx, inverse, counts = np.unique(
            prefix_hashes[undecided_idx],
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        states[undecided_idx[counts[inverse] > 1]] = _CANDIDATE
        shuffle_keys = arrays.mix64(
            arrays.mix64(doc_ids.view(np.uint64)) + packed_positions.view(np.uint64)
        )
        shuffle_keys[undecided_idx[first_idx]] = prefix_hashes[undecided_idx[first_idx]]
        yield from pa.table(
            {
                "lead": shuffle_keys.view(np.int64),
                "doc_id": doc_ids,
                "place": packed_positions,
                "state": states,
            }
        ).to_batches(_CONTEXT_BATCH_SIZE)


def _sample_stripes(
    batch: pa.RecordBatch, windows: WindowGeometry
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(lead, doc_id, place, state)`` arrays for the sampled suffixes.

    ``place`` holds the packed anchor, or the packed merged span for ``_SETTLED`` suffixes.
    """
    data, offsets = arrays.get_byte_buffers(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    padded = windows.padded(data)
    for anchors, prefix_hashes in windows.anchors(data, offsets):
        row_idx = np.searchsorted(offsets, anchors.position, "right") - 1
        is_duplicate = _has_earlier_duplicate(
            windows, padded, anchors, prefix_hashes, doc_ids[row_idx]
        )
        doc_anchors = anchors.moved(-offsets[row_idx])
        packed_anchors = doc_anchors.pack()[~is_duplicate]
        yield prefix_hashes[~is_duplicate], doc_ids[
            row_idx[~is_duplicate]
        ], packed_anchors, np.full(len(packed_anchors), _UNDECIDED, np.int8)
        position, near, far = doc_anchors.take(is_duplicate)
        row_idx, start, end = _merge_spans(
            row_idx[is_duplicate], position - far, position - near + windows.length
        )
        yield np.zeros(len(row_idx), np.uint64), doc_ids[
            row_idx
        ], start << 32 | end, np.full(len(row_idx), _SETTLED, np.int8)


def _has_earlier_duplicate(
    windows: WindowGeometry,
    padded: np.ndarray,
    anchors: Anchors,
    prefix_hashes: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Return a mask of the suffixes in a stripe with the same windows as an earlier suffix, e.g. in periodic text."""
    _, inverse, counts = np.unique(
        prefix_hashes, return_inverse=True, return_counts=True
    )
    candidate_idx = np.flatnonzero(counts[inverse] > 1)
    is_duplicate = np.zeros(len(prefix_hashes), bool)
    if len(candidate_idx):
        candidate_idx = candidate_idx[np.argsort(doc_ids[candidate_idx], kind="stable")]
        candidates = anchors.take(candidate_idx)
        extents = (
            np.column_stack([candidates.near, candidates.far])
            .astype(np.uint16)
            .view(np.uint8)
        )
        contexts = np.hstack([*windows.contexts(padded, candidates), extents])
        is_duplicate[candidate_idx] = True
        is_duplicate[
            candidate_idx[
                np.unique(contexts.view(f"V{contexts.shape[1]}"), return_index=True)[1]
            ]
        ] = False
    return is_duplicate


def _extract_contexts(batches: Batches, windows: WindowGeometry) -> Batches:
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.get_byte_buffers(batch["text"])
        padded = windows.padded(data)
        candidates = batch["candidates"].flatten().to_numpy()
        parent_idx = pc.list_parent_indices(batch["candidates"]).to_numpy()
        for start in range(0, len(candidates), _CONTEXT_BATCH_SIZE):
            packed_anchors = candidates[start : start + _CONTEXT_BATCH_SIZE]
            row_idx = parent_idx[start : start + _CONTEXT_BATCH_SIZE]
            after, before = windows.contexts(
                padded, Anchors.unpack(packed_anchors).moved(offsets[row_idx])
            )
            yield pa.record_batch(
                {
                    "after": arrays.matrix_to_binary(after),
                    "before": arrays.matrix_to_binary(before),
                    "doc_id": batch["doc_id"].take(row_idx),
                    "place": packed_anchors,
                }
            )


def _sort_bucket(batches: Batches, windows: WindowGeometry, by_before: bool) -> Batches:
    """Sort one bucket of suffixes and find the duplicate windows within it.

    Yields one span per suffix that has duplicate windows, followed by the boundary suffixes, which are narrowed to
    their unresolved windows and have a null ``span``.
    """
    batches = list(batches)
    if not batches:
        return
    bucket = pa.concat_batches(batches).sort_by(
        [("doc_id", "ascending"), ("place", "ascending")]
    )
    batches.clear()
    doc_ids, (position, near, far) = bucket["doc_id"].to_numpy(), Anchors.unpack(
        bucket["place"].to_numpy()
    )
    after = arrays.binary_to_matrix(bucket["after"])
    before = arrays.binary_to_matrix(bucket["before"])
    forward_sa = SuffixArray(after)
    backward_sa = SuffixArray(before)
    prefix_keys = forward_sa.classes(windows.lead) << 32
    sort_keys = prefix_keys | backward_sa.rank if by_before else forward_sa.rank
    boundary_idx = np.array([sort_keys.argmin(), sort_keys.argmax()])

    duplicates = _DistanceBounds(len(doc_ids))
    unresolved = _DistanceBounds(len(doc_ids))
    for distance in range(windows.reach + 1):
        after_classes = forward_sa.classes(windows.length - distance)
        before_classes = backward_sa.classes(distance)
        row_idx = forward_sa.order[
            ((near <= distance) & (distance <= far))[forward_sa.order]
        ]
        window_keys = after_classes[row_idx] << 32 | before_classes[row_idx]
        order = np.argsort(window_keys, kind="stable")
        row_idx, group_offsets = row_idx[order], arrays.find_run_offsets(
            window_keys[order]
        )
        first_idx = np.minimum.reduceat(row_idx, group_offsets[:-1])
        duplicates.add(
            row_idx[row_idx != np.repeat(first_idx, np.diff(group_offsets))], distance
        )
        range_keys = prefix_keys | before_classes if by_before else after_classes
        unresolved.add(
            first_idx[np.isin(range_keys[first_idx], range_keys[boundary_idx])],
            distance,
        )

    # All windows of a suffix overlap at its prefix, so its duplicate windows merge into a single span.
    row_idx, (anchor_pos, near, far) = duplicates.anchors(position)
    null_columns = {
        field.name: pa.nulls(len(row_idx), field.type) for field in bucket.schema
    }
    yield pa.record_batch(
        null_columns
        | {
            "doc_id": doc_ids[row_idx],
            "span": (anchor_pos - far) << 32 | (anchor_pos - near + windows.length),
        }
    )
    row_idx, anchors = unresolved.anchors(position)
    unresolved_batch = (
        bucket.drop_columns("place")
        .take(row_idx)
        .append_column("place", pa.array(anchors.pack()))
    )
    yield unresolved_batch.append_column("span", pa.nulls(len(row_idx), pa.int64()))


class _DistanceBounds:
    """The minimum and maximum window distance for each suffix. Distances must be added in ascending order."""

    def __init__(self, size: int) -> None:
        self._near, self._far = np.full((2, size), -1)

    def add(self, row_idx: np.ndarray, distance: int) -> None:
        self._near[row_idx[self._near[row_idx] < 0]] = self._far[row_idx] = distance

    def anchors(self, position: np.ndarray) -> tuple[np.ndarray, Anchors]:
        row_idx = np.flatnonzero(self._far >= 0)
        return row_idx, Anchors(position, self._near, self._far).take(row_idx)


def _merge_spans(
    row_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each row, and return them sorted by row and start."""
    start_keys = np.sort(row_idx << 32 | start)
    end_keys = np.sort(row_idx << 32 | end)
    is_gap = np.ones(len(row_idx) + 1, bool)
    is_gap[1:-1] = start_keys[1:] > end_keys[:-1]
    start_keys = start_keys[is_gap[:-1]]
    end_keys = end_keys[is_gap[1:]]
    return start_keys >> 32, start_keys & 0xFFFFFFFF, end_keys & 0xFFFFFFFF


def _apply_spans(batches: Batches, whole_characters: bool) -> Batches:
    for batch in arrays.slice_batches(batches):
        data, offsets = arrays.get_byte_buffers(batch["text"])
        packed_spans = batch["marks"].flatten().to_numpy()
        row_idx, start, end = _merge_spans(
            pc.list_parent_indices(batch["marks"]).to_numpy(),
            packed_spans >> 32,
            packed_spans & 0xFFFFFFFF,
        )
        doc_start = offsets[row_idx]
        if whole_characters:
            is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
            for _ in range(3):
                start = start + is_continuation_byte[doc_start + start]
                end = end - is_continuation_byte[doc_start + end]
        segment_lengths = np.diff(
            np.column_stack([doc_start + start, doc_start + end]).ravel(),
            prepend=0,
            append=len(data),
        )
        retained_bytes = data[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([start, end], ["start", "end"])
        yield (
            batch.drop_columns(["text", "marks"])
            .append_column("n_bytes", np.diff(offsets))
            .append_column("spans", arrays.to_list_array(spans, span_offsets))
            .append_column(
                "kept",
                arrays.to_binary_array(
                    retained_bytes,
                    offsets - arrays.lengths_to_offsets(end - start)[span_offsets],
                ),
            )
        )
