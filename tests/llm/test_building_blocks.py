"""Test executor-side helpers against plain Python references on arbitrary input."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskfeeds.llm import arrays, tables, tokens
from riskfeeds.llm.tokens import Encoder, vocabulary_path
from riskfeeds.llm.words import ALPHANUMERIC, NON_SPACE, Words, hash_shingles
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_CORPUS,
    index_by_id,
    create_edge_case_df,
)

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
fragments = st.sampled_from(
    [
        *"aAb1'.é漢🙂\x00\x1c\x85\xa0 \n\t\r",
        " ",
        "  ",
        "'s",
        "longerthaneight",
        "<|endoftext|>",
    ]
)
texts = st.lists(st.lists(fragments, max_size=25).map("".join), min_size=1, max_size=5)


@pytest.mark.parametrize(
    "kind, pattern", [(NON_SPACE, rb"\S+"), (ALPHANUMERIC, rb"[0-9a-z\x80-\xff]+")]
)
@deterministic_settings
@given(batch=texts)
def test_words_match_regex_and_shingle_hashes_are_one_to_one(kind, pattern, batch):
    expected = [re.findall(pattern, text.encode().lower()) for text in batch]
    words = Words.of(pa.array(["skipped", *batch]).slice(1), kind)
    assert arrays.to_list_array(words.column(), words.offsets).to_pylist() == expected
    shingles = [
        tuple(doc_words[start : start + 2])
        for doc_words in expected
        if doc_words
        for start in range(max(len(doc_words) - 1, 1))
    ]
    hashes = hash_shingles(words.hashes(), words.offsets, 2)[0].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(vocabulary_path(request.param))
    tokenizer.encode_special_tokens = True
    return Encoder(tokenizer.to_str()), tokenizer


@deterministic_settings
@given(batch=texts)
def test_per_word_encoding_matches_full_text_encoding(encoders, batch):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(batch), 7)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [7] for text in batch
    ]
    assert arrays.to_list_array(ids, offsets).to_pylist() == expected


def test_word_cache_collisions_do_not_change_token_ids(
    monkeypatch, tokenizer_path, plain_ids
):
    monkeypatch.setattr(tokens._WordCache, "_SLOT_BITS", 4)
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    nul_padded_words = " ".join(
        stem + "\0" * pad_length
        for stem in ("a", "é" * 10, "q" * 21)
        for pad_length in range(4)
    )
    for text in (
        EDGE_CASE_CORPUS[4],
        nul_padded_words,
        EDGE_CASE_CORPUS[6],
        f"{EDGE_CASE_CORPUS[7]} {EDGE_CASE_CORPUS[7]}",
        nul_padded_words,
        nul_padded_words,
        EDGE_CASE_CORPUS[4],
    ):
        assert encoder.encode(pa.array([text]), 7)[0].tolist() == plain_ids(text) + [7]


def test_rebatching_merges_groups_that_span_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4]
    batches = pa.table({"key": keys}).to_batches(2)
    groups = [
        group.tolist()
        for batch, offsets in arrays.rebatch_by_group(batches, "key")
        for group in np.split(batch["key"].to_numpy(), offsets[1:-1])
    ]
    assert groups == [[1] * 5, [2], [3, 3], [4] * 3]


@pytest.mark.parametrize(
    "limit", [0, tables.BROADCAST_CELLS], ids=["shuffled", "broadcast"]
)
def test_filtering_preserves_columns_for_shuffle_and_broadcast_joins(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(tables, "BROADCAST_CELLS", limit)
    filtered_df = tables.without(
        create_edge_case_df(spark), spark.range(2).toDF("doc_id")
    )
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    assert {doc_id: row.text for doc_id, row in index_by_id(filtered_df).items()} == {
        key: EDGE_CASE_CORPUS[key] for key in EDGE_CASE_CORPUS.keys() - {0, 1}
    }
