"""Test the Jaccard join's link counts and clusters against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from riskfeeds.llm import jaccard_join as steps
from riskfeeds.llm.arrays import lengths_to_offsets
from riskfeeds.llm.jaccard_join import jaccard_join, drop_near_duplicates
from riskfeeds.llm.minhash import MinHash
from tests.llm.corpora import (
    EDGE_CASE_CORPUS,
    index_by_id,
    replace_random_words,
    create_corpus_df,
    create_edge_case_df,
    generate_prose,
)
from tests.support.compare import assert_same_rows


def all_pairs_join(corpus, threshold=0.8):
    shingles = {}
    for doc_id, text in corpus.items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }
    cluster_ids, link_counts = {doc_id: doc_id for doc_id in corpus}, dict.fromkeys(
        corpus, 0
    )
    for left_id, right_id in combinations(corpus, 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        if (
            intersection_size
            / (len(shingles[left_id]) + len(shingles[right_id]) - intersection_size)
            >= threshold
        ):
            link_counts[left_id] += 1
            link_counts[right_id] += 1
            min_id, max_id = sorted((cluster_ids[left_id], cluster_ids[right_id]))
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return [(doc_id, cluster_ids[doc_id], link_counts[doc_id]) for doc_id in corpus]


def test_matches_all_pairs_reference(any_corpus):
    docs_df, corpus = any_corpus
    assert_same_rows(jaccard_join(docs_df), all_pairs_join(corpus))


@pytest.mark.parametrize("block_size, threshold", [(7, 0.8), (512, 0.6)])
def test_counts_each_link_once_in_large_clusters_and_chains(
    spark, block_size, threshold
):
    base_text = generate_prose(1, 200)
    boilerplate = generate_prose(2, 60)
    chain_words = generate_prose(3, 900).split(" ")
    near_duplicates = [
        replace_random_words(base_text, seed, seed % 5) for seed in range(90)
    ]
    boilerplate_texts = [
        f"{generate_prose(seed, seed % 40)} {boilerplate}" for seed in range(100, 160)
    ]
    chain_texts = [
        " ".join(chain_words[start : start + 150]) for start in range(0, 600, 12)
    ]
    corpus = dict(
        enumerate(
            [
                *chain_texts,
                *near_duplicates,
                *boilerplate_texts,
                *[near_duplicates[1]] * 100,
            ]
        )
    )
    result_df = jaccard_join(
        create_corpus_df(spark, corpus), MinHash(threshold), block_size=block_size
    )
    assert_same_rows(result_df, all_pairs_join(corpus, threshold))


def generate_near_duplicate_pages(n_copies):
    """Generate uniquely suffixed copies of a page and of one revision, plus increasingly divergent variants."""
    page = generate_prose(1, 200)
    copies = [page] * n_copies + [replace_random_words(page, 0, 3)] * 20
    variants = [replace_random_words(page, seed, seed) for seed in range(2, 8)]
    return dict(
        enumerate(
            [
                *(f"{text} stamp{i}" for i, text in enumerate(copies)),
                *variants,
                variants[0],
            ]
        )
    )


def test_dense_cluster_has_exact_link_counts_and_scales_linearly(spark, monkeypatch):
    original_pruned_visits = steps._pruned_visits
    row_counts = []

    def spy_pruned_visits(cells_df, minhash):
        visits_df = original_pruned_visits(cells_df, minhash)
        row_counts.append((cells_df.count(), visits_df.count()))
        return visits_df

    monkeypatch.setattr(steps, "_pruned_visits", spy_pruned_visits)
    for corpus in (
        generate_near_duplicate_pages(150),
        generate_near_duplicate_pages(600),
    ):
        assert_same_rows(
            jaccard_join(create_corpus_df(spark, corpus), block_size=16),
            all_pairs_join(corpus),
        )
    assert all(
        0 < large_count <= 5 * small_count
        for small_count, large_count in zip(*row_counts)
    )


def test_links_pair_at_threshold_but_not_below(spark):
    at_threshold, below_threshold = (
        [f"{prefix}{i}" for i in range(104)] for prefix in "ab"
    )
    corpus = dict(
        enumerate(
            " ".join(words)
            for words in (
                at_threshold,
                at_threshold[:84],
                below_threshold,
                below_threshold[:83],
            )
        )
    )
    assert_same_rows(
        jaccard_join(create_corpus_df(spark, corpus)),
        [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)],
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    assert index_by_id(
        drop_near_duplicates(create_edge_case_df(spark))
    ).keys() == EDGE_CASE_CORPUS.keys() - {1, 2, 4}


@pytest.mark.parametrize(
    "shared, surviving",
    [(160, 500), (80, 0)],
    ids=["similarity_0.8", "similarity_0.29"],
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, surviving):
    shingle_hashes = np.random.default_rng(0).integers(
        0, 2**64, (500, 2, 180), np.uint64
    )
    shingle_hashes[:, 1, :shared] = shingle_hashes[:, 0, :shared]
    signatures = MinHash().sketch(
        shingle_hashes.ravel(), lengths_to_offsets([180] * 1000)
    )
    left_indices, _ = MinHash().survivors(
        signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2)
    )
    assert len(left_indices) == surviving


def test_posterior_crosses_tolerance_at_each_pruning_threshold():
    minhash = MinHash(tolerance=1e-3)
    for n_compared, min_matches in minhash.hurdles:
        assert (
            minhash.posterior(min_matches - 1, n_compared)
            < 1e-3
            <= minhash.posterior(min_matches, n_compared)
        )
    n_bands, rows_per_band = minhash.banding
    assert (1 - 0.8**rows_per_band) ** n_bands <= minhash.miss_rate
