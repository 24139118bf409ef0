"""Tests for the quality classifier's held-out accuracy and its size-weighted site priors."""

import pytest
from pyspark.sql import functions as F

from riskfeeds.llm import plans
from riskfeeds.llm.quality_classifier import classify, extract_site, with_site_priors
from tests.llm.corpora import index_by_id, create_corpus_df, generate_prose

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
SCORE_SCHEMA = "doc_id long, host long, path long, log_odds double"


@pytest.fixture
def no_site(spark):
    return F.lit(None).cast("string"), F.lit(None).cast("string")


@pytest.mark.parametrize(("examples", "most_missed"), [(1500, 0.02), (400, 0.06)])
def test_held_out_accuracy(spark, samples, examples, most_missed):
    docs_df, labels_df = (
        plans.table(spark, f"{samples}/sf0.1", name) for name in ("documents", "labels")
    )
    predictions = index_by_id(
        classify(
            docs_df,
            labels_df.where("doc_id % 2 = 0"),
            *plans.document_site(),
            max_examples=examples,
        )
    )
    held_out = [
        (label, predictions[label.doc_id])
        for label in labels_df.where("doc_id % 2 = 1").collect()
    ]

    def compute_retention_rate(quality, toxic):
        kept_flags = [
            prediction.kept
            for label, prediction in held_out
            if (label.quality, label.toxic) == (quality, toxic)
        ]
        return sum(kept_flags) / len(kept_flags)

    assert compute_retention_rate(1, 0) >= 0.99
    assert (
        compute_retention_rate(0, 0) <= most_missed
        and compute_retention_rate(1, 1) <= most_missed
    )


def test_site_priors_decide_only_borderline_documents(spark):
    log_odds_by_site = {
        (1, 10): [6.0] * 200,
        (2, 20): [-6.0] * 200,
        (3, 30): [-6.0],
        (1, 11): [-6.0] * 30,
        (4, 40): [6.0] * 90,
    }
    background_rows = [
        (host, path, log_odds)
        for (host, path), scores in log_odds_by_site.items()
        for log_odds in scores
    ]
    probe_sites = dict(
        good=(1, 10),
        bad=(2, 20),
        sparse=(3, 30),
        bad_path=(1, 11),
        new_path=(2, 21),
        new=(5, 50),
    )
    rows = [
        *((*site, 0.0) for site in probe_sites.values()),
        (2, 20, 12.0),
        *background_rows,
    ]
    scored_by_id = index_by_id(
        with_site_priors(
            spark.createDataFrame(
                [(doc_id, *row) for doc_id, row in enumerate(rows)], SCORE_SCHEMA
            ),
            0.0,
        )
    )
    quality = {
        name: scored_by_id[doc_id].quality for doc_id, name in enumerate(probe_sites)
    }
    assert (
        quality["bad"]
        < 0.05
        < quality["sparse"]
        < quality["new"]
        < 0.95
        < quality["good"]
    )
    assert quality["bad_path"] < 0.2 and quality["new_path"] < 0.05
    assert quality["new"] == pytest.approx(
        sum(row.text_quality for row in scored_by_id.values()) / len(rows), abs=0.01
    )
    assert scored_by_id[len(probe_sites)].quality > 0.95


def test_homogeneous_site_priors_shrink_to_corpus_mean(spark):
    rows = [
        (doc_id, doc_id % 5, doc_id % 15, 6.0 if doc_id % 4 else -6.0)
        for doc_id in range(600)
    ]
    priors = [
        row.path_quality
        for row in with_site_priors(
            spark.createDataFrame(rows, SCORE_SCHEMA), 0.0
        ).collect()
    ]
    assert priors == pytest.approx([0.75] * 600, abs=0.005)


def test_classifies_all_documents_despite_dirty_labels(spark, any_corpus, no_site):
    docs_df, corpus = any_corpus
    labels = [(4, 1, 0), (4, 1, 0), (5, 1, None), (6, 0, 0), (6, 1, 0), (7, 0, 1)]
    labels += [(0, None, None), (None, 1, 1), (-9, 0, 0)]
    predictions = index_by_id(
        classify(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), *no_site)
    )
    assert predictions.keys() == corpus.keys()
    assert all(0 <= value <= 1 for row in predictions.values() for value in row[1:])


def test_keeps_all_documents_when_labels_are_empty(spark, no_site):
    docs_df = create_corpus_df(
        spark, {seed: generate_prose(seed, 60) for seed in range(7)}
    )
    assert all(
        row.kept
        for row in classify(
            docs_df, spark.createDataFrame([], LABEL_SCHEMA), *no_site
        ).collect()
    )


def test_extract_site_parses_urls(spark):
    urls = [
        "https://WWW.a.example:80/en/1?q=/x/",
        "http://a.example/page",
        "not a url",
        None,
    ]
    sites_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        *extract_site(F.col("url"))
    )
    assert list(map(tuple, sites_df.collect())) == [
        ("www.a.example", "en"),
        ("a.example", ""),
        (None, ""),
        (None, None),
    ]
