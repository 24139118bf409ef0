"""Tests for exact text metrics and the label model's unsupervised estimates of rule accuracy."""

import random
import re
from collections import Counter

import pytest

from riskfeeds.llm import plans
from riskfeeds.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    apply_quality_rules,
    compute_text_metrics,
)
from tests.llm.corpora import index_by_id, create_corpus_df, generate_prose
from tests.support.compare import assert_same_rows, get_physical_plan

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_python_reference(any_corpus):
    docs_df, corpus = any_corpus
    scored_df = apply_quality_rules(docs_df)
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS),
        [compute_expected_metrics(*document) for document in corpus.items()],
    )
    assert scored_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_base_metrics_boundary_cases(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    repetitive_text = " ".join(distinct_words[:15] * 2 + distinct_words[20:])
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "ab c d a bc d",
        "x\nx\r\nx\n \n \n\nx",
        repetitive_text,
        repetitive_text + " w0 w1 w2",
    ]
    corpus = dict(
        enumerate([*texts, " ".join(distinct_words), " ".join(distinct_words[1:])])
    )
    assert_same_rows(
        apply_quality_rules(create_corpus_df(spark, corpus)).select(*BASE_COLUMNS),
        [compute_expected_metrics(*row) for row in corpus.items()],
    )


def test_expectation_maximisation_recovers_known_accuracies():
    rng = random.Random(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.5]
    true_labels = (GOOD if rng.random() < 0.7 else BAD for _ in range(40_000))
    vote_pattern_counts = Counter(
        tuple(
            (
                ABSTAIN
                if rng.random() < 0.3
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        )
        for label in true_labels
    )
    model = fit_label_model(vote_pattern_counts, len(accuracies))
    assert model.prior == pytest.approx(0.7, abs=0.02)
    for estimate, accuracy in zip(model.accuracies, accuracies):
        assert estimate == pytest.approx((accuracy, accuracy), abs=0.03)


def test_one_failed_rule_does_not_reject_a_document(spark):
    # Synthetic low-quality documents: uppercase prose with exclamation marks between words.
    low_quality_docs = {
        seed: generate_prose(seed, 200).upper().replace(" ", "!! ")
        for seed in range(100, 110)
    }
    corpus = (
        {seed: generate_prose(seed, 300) for seed in range(40)}
        | low_quality_docs
        | {99: generate_prose(99, 300).replace(".\n", "\n")}
    )
    scored_by_id = index_by_id(apply_quality_rules(create_corpus_df(spark, corpus)))
    assert scored_by_id[99].votes.sentences == BAD
    assert {
        doc_id for doc_id, row in scored_by_id.items() if not row.kept
    } == low_quality_docs.keys()


def test_predictions_agree_with_unseen_labels(spark, samples):
    tables_dir = f"{samples}/sf0.01"
    labels_df = plans.table(spark, tables_dir, "labels").withColumnRenamed(
        "quality", "good"
    )
    joined_df = plans.quality_rule_results(spark, tables_dir).join(labels_df, "doc_id")
    matches = [
        row.kept == bool(row.good)
        for row in joined_df.where("NOT base_failed").collect()
    ]
    assert sum(matches) >= 0.98 * len(matches)


def test_metrics_plan_tokenizes_once_without_python_udfs_or_shuffles(spark, samples):
    plan = get_physical_plan(
        compute_text_metrics(plans.table(spark, f"{samples}/sf0.001", "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count(r"[^\x20\x09-\x0D]+") == 1
