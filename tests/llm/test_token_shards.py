"""Tests that token shards store each token once in a seeded order and support exact, resumable reads."""

import numpy as np
import pytest

from riskfeeds.llm.permutation import Permutation
from riskfeeds.llm.token_shards import read_sequences, read_shards, write_shards
from tests.llm.corpora import index_by_id, create_corpus_df, generate_prose

END_OF_TEXT_TOKEN_ID = 50256
SMALL_CORPUS = {seed: generate_prose(seed, 5 * seed) for seed in range(30)}


@pytest.mark.parametrize("size", [0, 1, 2, 5, 64, 65, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = Permutation(size, "key")
    slots = permutation.slots(np.arange(size))
    assert sorted(slots) == list(range(size)) == permutation.items(slots).tolist()


def test_permutation_shuffles_by_key_and_rejects_out_of_range_indices():
    slots_a, slots_b = (
        Permutation(10**12, key).slots(np.arange(10_000)) for key in "ab"
    )
    correlations = np.corrcoef(
        [np.arange(10_000), slots_a, slots_b, np.roll(slots_a, 1)]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.05
    with pytest.raises(ValueError):
        Permutation(5, "a").slots([5])


def test_documents_round_trip_through_shards(
    spark, any_corpus, tmp_path, tokenizer_path, plain_ids
):
    docs_df, corpus = any_corpus
    manifest = write_shards(
        docs_df,
        str(tmp_path),
        tokenizer_path,
        END_OF_TEXT_TOKEN_ID,
        "key",
        128,
        300,
        waves=2,
    )
    sequences = index_by_id(read_shards(spark, str(tmp_path)), "sequence_id")
    token_stream = [
        token
        for sequence_id in range(manifest.n_sequences)
        for token in np.frombuffer(sequences[sequence_id].ids, "<u2")[
            : sequences[sequence_id].n_tokens
        ].tolist()
    ]
    expected = {
        doc_id: plain_ids(corpus[doc_id]) + [END_OF_TEXT_TOKEN_ID]
        for doc_id in sorted(corpus)
    }
    assert token_stream == [
        token for token_ids in expected.values() for token in token_ids
    ]
    doc_index = index_by_id(spark.read.parquet(f"{tmp_path}/documents"))
    assert {
        doc_id: token_stream[row.start : row.start + row.n_tokens]
        for doc_id, row in doc_index.items()
    } == expected
    assert (
        sum(shard.stat().st_size for shard in tmp_path.glob("shard-*"))
        == manifest.n_sequences * 256
    )


def test_shards_are_independent_of_partitions_and_waves_and_resumable(
    spark, tmp_path, tokenizer_path
):
    def write_and_read_shards(dir_name, num_partitions, waves):
        docs_df = create_corpus_df(spark, SMALL_CORPUS).repartition(num_partitions)
        output_dir = tmp_path / dir_name
        manifest = write_shards(
            docs_df, str(output_dir), tokenizer_path, 70_000, "key", 32, 5, waves
        )
        assert manifest.dtype == "<u4"
        return b"".join(
            shard.read_bytes() for shard in sorted(output_dir.glob("shard-*"))
        )

    shard_bytes = write_and_read_shards("first run", 1, 1)
    assert shard_bytes == write_and_read_shards("second", 7, 3)
    for slot in (0, 49, 50, 51, len(shard_bytes) // 128):
        resumed_blocks = read_sequences(str(tmp_path / "first run"), slot)
        assert (
            b"".join(block.tobytes() for block in resumed_blocks)
            == shard_bytes[slot * 128 :]
        )


def test_write_shards_rejects_non_empty_directory(spark, tmp_path, tokenizer_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError):
        write_shards(
            create_corpus_df(spark, SMALL_CORPUS),
            str(tmp_path),
            tokenizer_path,
            END_OF_TEXT_TOKEN_ID,
        )
