"""Test that packing preserves all tokens, respects capacity and is about as compact as sequential best-fit-decreasing."""

import bisect
import random
from collections import defaultdict

import numpy as np
import pytest

from riskfeeds.llm.packing import assemble_sequences, pack_best_fit, split_into_pieces
from riskfeeds.session import overridden
from tests.support.compare import assert_same_rows

PIECE_SCHEMA = "doc_id long, piece int, length long"
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (
                free_space.pop(best_fit_index)
                if best_fit_index < len(free_space)
                else capacity
            )
            - length,
        )
    return len(free_space)


def test_documents_round_trip_through_packed_sequences(
    any_corpus, tokenizer_path, plain_ids
):
    docs_df, corpus = any_corpus
    sequences = assemble_sequences(
        pack_best_fit(split_into_pieces(docs_df, tokenizer_path, 1024, 2), 1024)
    ).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids, expected_offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for offset, length, doc_id, piece in sequence.pieces:
            assert offset == expected_offset
            pieces_by_doc[doc_id][piece], expected_offset = (
                ids[offset : offset + length],
                expected_offset + length,
            )
        assert expected_offset == len(ids) <= 1024
    assert pieces_by_doc.keys() == corpus.keys()
    for doc_id, pieces in pieces_by_doc.items():
        assert [
            token for piece in range(len(pieces)) for token in pieces[piece]
        ] == plain_ids(corpus[doc_id]) + [2]
        assert all(len(ids) == 1024 for piece, ids in pieces.items() if piece)
    assert len(sequences) <= best_fit_decreasing(
        (
            len(ids)
            for doc_pieces in pieces_by_doc.values()
            for ids in doc_pieces.values()
        ),
        1024,
    )


@pytest.mark.parametrize(
    "lengths",
    [
        [600] + [1] * 3000,
        [300] * 1000 + random.Random(0).choices(range(1, 1025), k=2000),
        random.Random(1).choices(range(200, 520), k=2000),
    ],
    ids=["tiny", "one_hot_length", "awkward"],
)
def test_sequence_count_is_within_tolerance_of_sequential_best_fit(spark, lengths):
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)], PIECE_SCHEMA
    )
    with overridden(spark, NO_COALESCE_SETTINGS):
        rows = pack_best_fit(pieces_df, 1024).collect()
    sequence_lengths = np.bincount(
        [row.sequence_id for row in rows], [row.length for row in rows]
    )
    assert sorted(row.doc_id for row in rows) == list(range(len(lengths)))
    assert 0 < sequence_lengths.min() and sequence_lengths.max() <= 1024
    assert len(sequence_lengths) <= 1.001 * best_fit_decreasing(lengths, 1024) + 1


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.createDataFrame(
        [(doc_id, 0, 2 + doc_id % 7) for doc_id in range(300)], PIECE_SCHEMA
    )
    with overridden(spark, NO_COALESCE_SETTINGS):
        multi_partition_rows = pack_best_fit(pieces_df, 10).collect()
    assert_same_rows(pack_best_fit(pieces_df.coalesce(1), 10), multi_partition_rows)


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(ValueError):
        pack_best_fit(spark.createDataFrame([(1, 0, length)], PIECE_SCHEMA), 10)
