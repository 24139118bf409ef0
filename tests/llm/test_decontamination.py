"""Test that the prefix-filtered join finds every occurrence of each benchmark n-gram with no false positives."""

import re
from collections import defaultdict

import pytest

from riskfeeds.llm import decontamination
from riskfeeds.llm.decontamination import find_contamination, without_contaminated
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    index_by_id,
    replace_random_words,
    create_corpus_df,
    create_edge_case_df,
    generate_prose,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_decontaminate(corpus, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            item_ids_by_ngram[words[start : start + 13]].add(item_id)
    results = {}
    for doc_id, words in (
        (doc_id, tokenize_words(text)) for doc_id, text in corpus.items()
    ):
        match_mask, matched_item_ids = bytearray(len(words)), set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    match_mask[start : start + size] = b"\1" * size
                    matched_item_ids |= item_ids_by_ngram[
                        words[start : start + size]
                    ] - {None}
        spans = [match.span() for match in re.finditer(b"\1+", match_mask)]
        n_matched = sum(match_mask)
        results[doc_id] = (
            doc_id,
            len(words),
            n_matched,
            sorted(matched_item_ids),
            spans,
            n_matched > 0 and 20 * n_matched >= len(words),
        )
    return results


def test_matches_brute_force_reference(spark, samples, any_corpus):
    docs_df, corpus = any_corpus
    sample_items = map(
        tuple, spark.read.parquet(f"{samples}/sf0.001/benchmark.parquet").collect()
    )
    edge_case_items = [
        (900, None),
        (901, " ?! "),
        (902, "ONE"),
        (902, "ONE"),
        (None, EDGE_CASE_CORPUS[4]),
        (903, "Éé 漢字"),
        (904, EDGE_CASE_CORPUS[5][:9000]),
    ]
    items = [*sample_items, *edge_case_items]
    assert index_by_id(
        find_contamination(docs_df, spark.createDataFrame(items, ITEM_SCHEMA))
    ) == brute_force_decontaminate(corpus, items)


@pytest.mark.parametrize(
    "filter_blocks", [1, 1 << 22], ids=["saturated_filter", "roomy_filter"]
)
def test_ngram_and_threshold_boundaries(spark, monkeypatch, filter_blocks):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BLOCKS", filter_blocks)
    item_words = [f"q{i}" for i in range(30)]
    items = [
        (10, " ".join(item_words)),
        (9, " ".join(item_words[5:18])),
        (2, "so so so so"),
        (3, "just these five little words"),
    ]
    texts = [
        " ".join(item_words[:12]),
        " ".join(item_words[12:]),
        ", ".join(item_words[5:18]).upper(),
        replace_random_words(" ".join(item_words), 1, 1),
        " ".join(reversed(item_words)),
        " ".join(item_words[:13] + ["pad"] * 247),
        " ".join(["pad"] * 248 + item_words[:13]),
        " ".join(item_words[:13] * 2),
        "so " * 9 + "just these five little",
        "words so so so",
    ]
    corpus = dict(enumerate(texts))
    actual = index_by_id(
        find_contamination(
            create_corpus_df(spark, corpus), spark.createDataFrame(items, ITEM_SCHEMA)
        )
    )
    assert actual == brute_force_decontaminate(corpus, items)
    assert (actual[5].contaminated, actual[6].contaminated, actual[2].item_ids) == (
        True,
        False,
        [9, 10],
    )


def test_empty_benchmark_produces_no_matches(spark):
    result_df = find_contamination(
        create_corpus_df(spark, {1: generate_prose(1, 30)}),
        spark.createDataFrame([], ITEM_SCHEMA),
    )
    assert result_df.collect() == [(1, 30, 0, [], [], False)]


def test_filtering_drops_only_contaminated_documents(spark):
    benchmark_df = spark.createDataFrame(
        [("first", EDGE_CASE_CORPUS[4]), ("second", EDGE_CASE_CORPUS[5][:500])],
        "item_id string, text string",
    )
    assert index_by_id(
        without_contaminated(create_edge_case_df(spark), benchmark_df)
    ).keys() == EDGE_CASE_CORPUS.keys() - {-5, 4}
