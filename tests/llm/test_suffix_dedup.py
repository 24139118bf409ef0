"""Tests that sparse suffix array deduplication matches a brute-force sliding-window reference."""

import random
import re

import numpy as np
import pytest

from riskfeeds.llm.suffix_dedup import find_repeated_spans, remove_repeated_spans
from riskfeeds.llm.suffixes import multikey_quicksort
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    index_by_id,
    create_corpus_df,
    create_edge_case_df,
    generate_prose,
)


def brute_force_deduplicate(corpus, length=100):
    seen, results = set(), {}
    for doc_id in sorted(corpus):
        data = corpus[doc_id].encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
            deduplicated,
        )
    return results


def collect_dedup_results(spans_df):
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in index_by_id(spans_df).items()
    }


def test_matches_brute_force_reference(any_corpus):
    docs_df, corpus = any_corpus
    assert collect_dedup_results(
        find_repeated_spans(docs_df)
    ) == brute_force_deduplicate(corpus)


def test_deduplicates_common_passage_across_buckets(spark):
    passage = generate_prose(0, 40)
    phrase = generate_prose(1, 14)[:85]
    corpus = {
        seed: f"{generate_prose(seed, 150)} {passage} {generate_prose(-seed - 999, 150)} {generate_prose(seed % 7, 4)}{phrase}{generate_prose(seed % 5, 9)}"
        for seed in range(2, 200)
    }
    assert collect_dedup_results(
        find_repeated_spans(create_corpus_df(spark, corpus), bucket_size=30)
    ) == brute_force_deduplicate(corpus)


@pytest.mark.parametrize("length", [16, 51])
def test_overlapping_repeats_with_small_alphabet(spark, length):
    rng = random.Random(length)
    fragments = ["a" * (length // 4), "ab", "\0" * (length // 3), "é" * (length // 8)]
    corpus = {
        doc_id: "".join(rng.choices(fragments, k=rng.randrange(400)))
        for doc_id in range(150)
    }
    assert collect_dedup_results(
        find_repeated_spans(create_corpus_df(spark, corpus), length, bucket_size=400)
    ) == brute_force_deduplicate(corpus, length)


def test_repeated_span_requires_min_length_within_one_document(spark):
    text = generate_prose(5, 100)
    corpus = {
        1: text,
        2: f"#{text[:99]}#",
        3: f"#{text[200:300]}#",
        4: text[300:360],
        5: text[360:420],
    }
    spans = {
        doc_id: result[1]
        for doc_id, result in collect_dedup_results(
            find_repeated_spans(create_corpus_df(spark, corpus))
        ).items()
    }
    assert spans == {1: [], 2: [], 3: [(1, 101)], 4: [], 5: []}


def test_span_removal_preserves_multibyte_characters(spark):
    passage = generate_prose(6, 40)
    corpus = {1: f"é{passage}é", 2: f"ĩ{passage}è"}
    assert (
        index_by_id(remove_repeated_spans(create_corpus_df(spark, corpus)))[2].text
        == "ĩè"
    )


def test_span_removal_preserves_other_columns_and_null_text(spark):
    docs_df = create_edge_case_df(spark)
    deduplicated_df = remove_repeated_spans(docs_df)
    rows = index_by_id(deduplicated_df)
    assert (
        deduplicated_df.dtypes == docs_df.dtypes
        and rows.keys() == EDGE_CASE_CORPUS.keys()
    )
    assert [rows[doc_id].text for doc_id in (-5, 0, 1, 4, 7)] == [
        EDGE_CASE_CORPUS[-5],
        None,
        "",
        "",
        "x",
    ]
    assert {row.kept for row in rows.values()} == {"extra"}


@pytest.mark.parametrize(
    "count, width, symbols", [(1, 5, 2), (3000, 21, 2), (3000, 8, 256), (500, 100, 1)]
)
def test_multikey_quicksort_is_a_stable_sort(count, width, symbols):
    strings = (
        np.random.default_rng(0).integers(0, symbols, (count, width)).astype(np.uint8)
    )
    assert multikey_quicksort(strings).tolist() == sorted(
        range(count), key=lambda i: strings[i].tobytes()
    )
