"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).
A gap is a sequence's remaining capacity. Pieces are assigned in rounds, each with the same steps:

1. Range-partition and sort the pending pieces together with the gaps of the open sequences, largest first.
2. Scan that order with a stack: a gap pushes its slots and a piece pops one, which is its successor, the
   smallest free gap that fits it. Ties are broken by rank. A row's stack height is derived from its rank and
   a carry per run of equal sizes, so the scan runs in parallel: a piece takes the preceding slot at the
   same height.
3. The longest unassigned pieces open new sequences. Shorter ones are deferred to fill the resulting gaps.
4. Update the gaps.

Only the runs are collected to the driver, at most ``2 * capacity`` plus the number of range partitions. The number
of rounds depends on the length distribution, not on the number of documents.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskfeeds.llm import arrays
from riskfeeds.llm.tables import (
    Batches,
    map_batches,
    materialize_to_parquet,
    select_texts,
)
from riskfeeds.llm.tokens import encoder_for, broadcast_tokenizer
from riskfeeds.operators.records import union_all
from riskfeeds.sources.scratch import release

_PIECE_KEYS = ["doc_id", "piece"]
_ROWS_PER_TASK = 100_000


class Run(NamedTuple):
    """``count`` consecutive rows of the same size and type in one range partition, starting at rank ``first``."""

    range: int
    size: int
    is_piece: bool
    first: int
    count: int


class Carry(NamedTuple):
    """Scan state carried into a run from the preceding runs.

    ``height`` is the number of free slots at the start of the run. In a run of gaps, each gap has ``seats`` slots.
    In a run of pieces, the first ``seated`` are assigned to existing gaps and the next ``opening`` to new
    sequences, with slots numbered from ``first_slot``.
    """

    height: int
    seats: int = 0
    seated: int = 0
    opening: int = 0
    first_slot: int = 0


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into ``(doc_id, piece, start, length, ids)`` rows.

    Every piece has ``capacity`` tokens, except that a document's first piece may be shorter. ``ids`` holds
    little-endian unsigned 32-bit integers. An empty text yields one piece containing only ``end_id``.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    splitter = partial(
        _tokenize_and_split, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    return map_batches(
        select_texts(docs),
        splitter,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_best_fit(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to pieces uniquely keyed by ``(doc_id, piece)``.

    Each ``length`` must be between 1 and ``capacity``. Ties are broken by ascending ``(doc_id, piece)``, so the
    result does not depend on the partitioning.
    """
    pieces_df = materialize_to_parquet(pieces_df.drop("sequence_id", "offset"))
    null_sequence_id = F.lit(None).cast("long").alias("sequence_id")
    state_df = pieces_df.select(
        *_PIECE_KEYS,
        null_sequence_id,
        F.zeroifnull("length").cast("long").alias("size"),
    )
    assigned_dfs = []
    n_sequences = 0
    pending = True
    ranked_df = state_df
    while pending:
        previous_df, (ranked_df, runs) = ranked_df, _rank_pieces_and_gaps(state_df)
        release(previous_df)
        if any(run.is_piece and not 1 <= run.size <= capacity for run in runs):
            raise ValueError(f"every piece must have 1 to {capacity} tokens")
        carries, n_sequences = plan_round(runs, capacity, n_sequences)
        # Later rounds have few rows, so coalesce to avoid one task and one file per shuffle partition.
        n_partitions = 1 + sum(run.count for run in runs) // _ROWS_PER_TASK
        assignments_df = materialize_to_parquet(
            _assign_pieces(ranked_df, runs, carries, capacity).coalesce(n_partitions)
        )
        assigned_dfs.append(
            assignments_df.where("sequence_id IS NOT NULL").drop("size")
        )
        pending = [
            run.size
            for run, carry in zip(runs, carries)
            if run.is_piece and run.count > carry.seated + carry.opening
        ]
        state_df = _next_state(
            ranked_df, assignments_df, capacity, min(pending, default=capacity)
        ).coalesce(n_partitions)
    window = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *_PIECE_KEYS)
    offset = F.zeroifnull(
        F.sum("length").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    return pieces_df.join(union_all(assigned_dfs), _PIECE_KEYS).withColumn(
        "offset", offset
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return ``(sequence_id, ids, pieces)``: each sequence's token ids and piece boundaries for attention masking."""
    layout = F.struct("offset", "length", *_PIECE_KEYS)
    ids = F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)")
    return packed_df.groupBy("sequence_id").agg(
        ids.alias("ids"), F.sort_array(F.collect_list(layout)).alias("pieces")
    )


def plan_round(
    runs: Sequence[Run], capacity: int, n_sequences: int
) -> tuple[list[Carry], int]:
    """Return each run's carry for one packing round, and the updated sequence count."""
    gap_runs = [run for run in runs if not run.is_piece]
    piece_runs = [run for run in runs if run.is_piece]
    max_gap_size = gap_runs[0].size if gap_runs else 0
    # Limit each gap's slots so it cannot overflow even if the longest pieces fill them all.
    max_piece_size = next(
        (run.size for run in piece_runs if run.size <= max_gap_size), capacity
    )
    n_large_gaps = sum(run.count for run in gap_runs if run.size >= max_piece_size)
    max_slots = math.ceil(sum(run.count for run in piece_runs) / max(n_large_gaps, 1))
    carries, height = [], 0
    for run in runs:
        if run.is_piece:
            carries.append(Carry(height, seated=min(height, run.count)))
        else:
            carries.append(
                Carry(height, seats=max(1, min(run.size // max_piece_size, max_slots)))
            )
        height += carries[-1].seats * run.count - carries[-1].seated
    return _open_sequences(runs, carries, capacity, n_sequences)


def _open_sequences(
    runs: Sequence[Run], carries: list[Carry], capacity: int, n_sequences: int
) -> tuple[list[Carry], int]:
    """Open sequences for the largest size class of unassigned pieces, with as many in each as are guaranteed to fit."""
    unassigned = {
        i: run.count - carries[i].seated for i, run in enumerate(runs) if run.is_piece
    }
    slots_per_sequence = {
        i: capacity // runs[i].size for i, count in unassigned.items() if count
    }
    if not slots_per_sequence:
        return carries, n_sequences
    min_slots = min(slots_per_sequence.values())
    candidates = [
        i
        for i in slots_per_sequence
        if slots_per_sequence[i] <= max(min_slots, min_slots * 3 // 2 - 1)
    ]
    # Defer the shortest candidates while existing gaps might still fit them in the next round.
    min_size = runs[candidates[-1]].size
    spare_slots = sum(
        run.count * max(0, run.size // min_size - carry.seats)
        for run, carry in zip(runs, carries)
        if carry.seats
    )
    quota = max(0, sum(unassigned[i] for i in candidates) - spare_slots)
    for n_slots, run_indices in groupby(candidates, slots_per_sequence.get):
        slot = n_sequences * n_slots
        for i in run_indices:
            n_assigned = min(unassigned[i], quota)
            carries[i] = carries[i]._replace(opening=n_assigned, first_slot=slot)
            slot = slot + n_assigned
            quota = quota - n_assigned
        n_sequences = -(-slot // n_slots)
    return carries, n_sequences


def _rank_pieces_and_gaps(state_df: DataFrame) -> tuple[DataFrame, list[Run]]:
    """Rank pieces and gaps by descending size, gaps first on ties, and return the ranked rows and their runs."""
    sort_keys = [F.desc("size"), "is_piece", "sequence_id", *_PIECE_KEYS]
    partitioned_df = state_df.withColumn(
        "is_piece", F.col("sequence_id").isNull()
    ).repartitionByRange(*sort_keys)
    rank_cols = {
        "range": F.spark_partition_id().cast("long"),
        "rank": F.monotonically_increasing_id(),
    }
    ranked_df = materialize_to_parquet(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumns(rank_cols)
    )
    runs = (
        ranked_df.groupBy("range", "size", "is_piece")
        .agg(F.min("rank"), F.count("*"))
        .coalesce(1)
        .collect()
    )
    return ranked_df, sorted((Run(*run) for run in runs), key=lambda run: run.first)


def _assign_pieces(
    ranked_df: DataFrame, runs: Sequence[Run], carries: Sequence[Carry], capacity: int
) -> DataFrame:
    """Return every pending piece with the ``sequence_id`` assigned in this round, or null if still unassigned."""
    fields = [
        (name, pa.bool_() if name == "is_piece" else pa.int64())
        for name in Run._fields + Carry._fields
    ]
    plan = pa.Table.from_pylist(
        [run._asdict() | carry._asdict() for run, carry in zip(runs, carries)],
        pa.schema(fields),
    )
    df = ranked_df.join(
        F.broadcast(ranked_df.sparkSession.createDataFrame(plan)),
        ["range", "size", "is_piece"],
    )
    df = df.withColumn("place", F.col("rank") - F.col("first"))

    gap_levels_sql = (
        "sequence(height + place * seats + 1, height + (place + 1) * seats)"
    )
    level = F.explode(F.expr(f"if(is_piece, array(height - place), {gap_levels_sql})"))
    # Slots and pieces alternate at each stack level, which has at most one row per run.
    successor = F.lag("sequence_id").over(Window.partitionBy("level").orderBy("rank"))
    matched_df = (
        df.where("NOT is_piece OR place < seated")
        .withColumn("level", level)
        .withColumn("target", successor)
    )
    new_sequence_id = F.expr(
        f"if(place < seated + opening, (first_slot + place - seated) DIV ({capacity} DIV size), NULL)"
    )
    unmatched_df = df.where("is_piece AND place >= seated").withColumn(
        "target", new_sequence_id
    )
    output_cols = [*_PIECE_KEYS, F.col("target").alias("sequence_id"), "size"]
    return (
        matched_df.where("is_piece")
        .select(*output_cols)
        .union(unmatched_df.select(*output_cols))
    )


def _next_state(
    ranked_df: DataFrame, assignments_df: DataFrame, capacity: int, min_size: int
) -> DataFrame:
    """Return the unassigned pieces and the gaps large enough for the shortest of them."""
    previous_df = ranked_df.where("NOT is_piece").select(
        "sequence_id", (capacity - F.col("size")).alias("size")
    )
    usage_df = previous_df.union(
        assignments_df.where("sequence_id IS NOT NULL").select(*previous_df.columns)
    )
    gaps_df = usage_df.groupBy("sequence_id").agg(
        (capacity - F.sum("size")).alias("size")
    )
    return union_all(
        [
            assignments_df.where("sequence_id IS NULL"),
            gaps_df.where(F.col("size") >= min_size),
        ]
    )


def _tokenize_and_split(
    batches: Batches, tokenizer: Broadcast, capacity: int, end_id: int
) -> Batches:
    for batch in arrays.slice_batches(batches):
        ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
        lengths = np.diff(offsets)
        counts = -(-lengths // capacity)
        row_ids = np.repeat(np.arange(len(counts)), counts)
        piece_ids = arrays.concat_ranges(np.zeros_like(counts), counts)
        starts = np.maximum(
            lengths[row_ids] - (counts[row_ids] - piece_ids) * capacity, 0
        )
        bounds = np.append(offsets[row_ids] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_ids),
                "piece": piece_ids.astype(np.int32),
                "start": starts,
                "length": np.diff(bounds),
                "ids": arrays.to_binary_array(ids.astype("<u4", copy=False), bounds),
            }
        )
