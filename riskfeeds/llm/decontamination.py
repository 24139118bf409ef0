"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each *window* of a benchmark item is a set of word shingles with their positions. A document can contain a window
only if it contains all of its shingles, so the shingle that is rarest in the corpus serves as a prefix
filter (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection", 2008).

1. Count the benchmark's shingles across the corpus, and pick each window's rarest shingle as its prefix token.
2. Join the occurrences of prefix tokens to their windows.
3. Apply length and position filters: the window, aligned on the token, must fit inside the document.
4. Verify containment word by word.

Tasks prefilter shingles with a size-capped Bloom filter. Only the filter is broadcast, and a benchmark that
exceeds its capacity just sends more false positives to the join.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm import arrays
from riskfeeds.llm.tables import (
    Batches,
    map_batches,
    empty_if_null,
    materialize_to_parquet,
    select_texts,
    without,
)
from riskfeeds.llm.words import ALPHANUMERIC, Words, hash_shingles
from riskfeeds.operators.joins import lookup_join

_SHINGLE_WORDS = 3
_MOST_FILTER_BLOCKS = 1 << 22
_BIT_FIELDS = (40, 46, 52, 58)
_PROBE_BATCH_SIZE = 20_000


class _Sieve(NamedTuple):
    """A blocked Bloom filter of shingle hashes, along with the shingle widths in words."""

    blocks: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, tokens: DataFrame) -> "_Sieve":
        count, widths = tokens.select(F.count("*"), F.collect_set("width")).first()
        blocks = np.zeros(min(2 << count.bit_length(), _MOST_FILTER_BLOCKS), np.int64)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
            for shift in _BIT_FIELDS
        )
        block_masks = (
            tokens.groupBy(F.col("token").bitwiseAND(len(blocks) - 1))
            .agg(F.bit_or(F.expr(mask_sql)))
            .toArrow()
        )
        blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
        return cls(blocks.view(np.uint64), widths)

    def sightings(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash, text index and word position of each shingle that may be in the filter."""
        hashes = words.hashes()
        matches = [np.zeros((3, 0), np.int64)]
        for width in self.widths:
            tokens, offsets = hash_shingles(hashes, words.offsets, width)
            blocks = self.blocks[
                (tokens & np.uint64(len(self.blocks) - 1)).view(np.int64)
            ]
            candidates = np.flatnonzero(blocks)
            for shift in _BIT_FIELDS:
                candidates = candidates[
                    blocks[candidates] >> (tokens[candidates] >> shift & 63) & 1 == 1
                ]
            text_index = np.searchsorted(offsets, candidates, "right") - 1
            matches.append(
                np.array(
                    [
                        tokens[candidates].view(np.int64),
                        text_index,
                        candidates - offsets[text_index],
                    ]
                )
            )
        return tuple(np.hstack(matches))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)`` for every document.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with ASCII letters lowercased. Each item yields sliding windows of ``window`` words, or a single
    window if it is shorter; a null item or one without words yields none. A document word is a hit if it falls within
    any occurrence of a window. ``spans`` are the maximal ``[start, end)`` runs of hits, and ``item_ids`` are the
    sorted, distinct, non-null ids of the matched items. A document is contaminated if it has at least one hit and
    hits make up at least ``min_percent`` percent of its words.
    """
    texts = select_texts(docs)
    sc = docs.sparkSession.sparkContext
    windows = _build_benchmark_windows(benchmark, window)
    prefixes = _build_prefix_index(texts, windows)
    probe = partial(_probe, sieve=sc.broadcast(_Sieve.of(prefixes)), reach=window - 1)
    schema = "doc_id long, n_words long, token long, position long, origin long, context array<string>"
    probes = materialize_to_parquet(map_batches(texts, probe, schema))

    start = F.col("position") - F.col("place")
    length = F.size("words")
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    is_contained = F.slice(
        "context", (start - F.col("origin") + 1).cast("int"), length
    ) == F.col("words")
    occurrences = materialize_to_parquet(
        lookup_join(probes.where("token IS NOT NULL"), prefixes, "token")
        .where(F.when(in_bounds, is_contained))
        .select(
            "doc_id",
            F.struct(start.alias("start"), (start + length).alias("end")).alias("span"),
            "passage",
        )
    )
    passages = occurrences.select("doc_id", "passage").distinct()
    matched_items = lookup_join(
        passages, windows.select("passage", "item_id"), "passage"
    )
    items_per_doc = matched_items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    n_hit = F.expr("aggregate(spans, 0L, (sum, span) -> sum + span.end - span.start)")
    return (
        probes.where("token IS NULL")
        .select("doc_id", "n_words")
        .join(_merge_spans(occurrences), "doc_id", "left")
        .join(items_per_doc, "doc_id", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("item_ids", "spans")}
        )
        .select("doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans")
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= min_percent * F.col("n_words")),
        )
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: float = 5
) -> DataFrame:
    """Drop the documents that :func:`find_contamination` flags as contaminated."""
    return without(
        docs,
        find_contamination(docs, benchmark, window, min_percent).where("contaminated"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return ``(item_id, passage, width, tokens)``: each window's text and its ordered ``width``-word shingle hashes."""
    items = benchmark.select("item_id", empty_if_null("text").alias("text"))
    width = min(window, _SHINGLE_WORDS)
    schema = f"{items.select('item_id').schema.toDDL()}, words array<string>, tokens array<long>"
    shingled = map_batches(items, partial(_shingle_items, width=width), schema).where(
        "size(words) > 0"
    )
    window_starts = F.explode(
        F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    )
    return materialize_to_parquet(
        shingled.withColumn("first", window_starts).select(
            "item_id",
            F.array_join(F.slice("words", "first", window), " ").alias("passage"),
            F.least(F.size("words"), F.lit(width)).alias("width"),
            F.slice("tokens", "first", window - width + 1).alias("tokens"),
        )
    )


def _build_prefix_index(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Index each distinct window by its rarest shingle (``token``), with that shingle's offset (``place``)."""
    shingles = windows.select(
        "passage", "width", F.posexplode("tokens").alias("place", "token")
    )
    count_shingles = partial(
        _count_shingles,
        sieve=texts.sparkSession.sparkContext.broadcast(_Sieve.of(shingles)),
    )
    counts = map_batches(texts.select("text"), count_shingles, "token long, count long")
    frequencies = counts.groupBy("token").agg(F.sum("count").alias("frequency"))
    rarest = F.min(
        F.struct(F.zeroifnull("frequency").alias("frequency"), "token", "place")
    )
    return materialize_to_parquet(
        lookup_join(shingles, frequencies, "token", how="left")
        .groupBy("passage", "width")
        .agg(rarest.alias("rarest"))
        .where("rarest.frequency > 0")
        .select(
            "passage",
            F.split("passage", " ").alias("words"),
            "width",
            "rarest.token",
            "rarest.place",
        )
    )


def _merge_spans(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document.

    Starts and ends are sorted independently, and a new span begins wherever a start exceeds the previous end.
    """
    bounds = occurrences.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("span.start")).alias("starts"),
        F.sort_array(F.collect_list("span.end")).alias("ends"),
    )
    merged_starts = F.expr(
        "filter(starts, (start, i) -> i = 0 OR start > ends[i - 1])"
    ).alias("start")
    merged_ends = F.expr(
        "filter(ends, (last, i) -> i + 1 = size(ends) OR starts[i + 1] > last)"
    ).alias("end")
    return bounds.select(
        "doc_id", F.arrays_zip(merged_starts, merged_ends).alias("spans")
    )


def _shingle_items(batches: Batches, width: int) -> Batches:
    for batch in arrays.slice_batches(batches):
        words = Words.of(batch["text"], ALPHANUMERIC)
        tokens, offsets = hash_shingles(words.hashes(), words.offsets, width)
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "words": arrays.to_list_array(
                    words.column().view(pa.string()), words.offsets
                ),
                "tokens": arrays.to_list_array(tokens.view(np.int64), offsets),
            }
        )


def _count_shingles(batches: Batches, sieve: Broadcast) -> Batches:
    for batch in arrays.slice_batches(batches):
        tokens, counts = np.unique(
            sieve.value.sightings(Words.of(batch["text"], ALPHANUMERIC))[0],
            return_counts=True,
        )
        yield pa.record_batch({"token": tokens, "count": counts})


def _probe(batches: Batches, sieve: Broadcast, reach: int) -> Batches:
    """Yield one null-token row per document, plus one row with the surrounding words per candidate prefix token."""
    for batch in arrays.slice_batches(batches):
        words = Words.of(batch["text"], ALPHANUMERIC)
        n_words = np.diff(words.offsets)
        null_columns = dict.fromkeys(
            ("token", "position", "origin"), pa.nulls(len(n_words), pa.int64())
        )
        null_context = pa.nulls(len(n_words), pa.list_(pa.string()))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": n_words,
                **null_columns,
                "context": null_context,
            }
        )

        matches, word_array = sieve.value.sightings(words), words.column().view(
            pa.string()
        )
        for start in range(0, len(matches[0]), _PROBE_BATCH_SIZE):
            token, text_index, position = (
                values[start : start + _PROBE_BATCH_SIZE] for values in matches
            )
            context_start = np.maximum(position - reach, 0)
            lengths = (
                np.minimum(position + reach + 1, n_words[text_index]) - context_start
            )
            context = word_array.take(
                arrays.concat_ranges(words.offsets[text_index] + context_start, lengths)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_index),
                    "n_words": n_words[text_index],
                    "token": token,
                    "position": position,
                    "origin": context_start,
                    "context": arrays.to_list_array(
                        context, arrays.lengths_to_offsets(lengths)
                    ),
                }
            )
