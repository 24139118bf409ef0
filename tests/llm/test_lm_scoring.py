"""Test the lattice against exhaustive segmentation, and both models' scores against their reference formulas."""

import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from riskfeeds.llm import plans
from riskfeeds.llm.lattice import Lattice, PieceTrie
from riskfeeds.llm.lm_scoring import PieceModel, fit, score
from riskfeeds.llm.tokens import vocabulary_path
from tests.llm.corpora import index_by_id, create_corpus_df, generate_prose
from tests.support.compare import assert_same_rows

TOY_MODEL = PieceModel.from_weights(
    {b"a": 5, b"b": 3, b" ": 2, b" a": 4, b"ab": 2, b"aba": 1, b" abab": 1, b"bb": 0.5}
)


@pytest.fixture(scope="module")
def subwords():
    return PieceModel.from_sentencepiece(vocabulary_path(plans.SUBWORDS))


def enumerate_segmentations(text):
    if not text:
        yield []
    for piece_id, piece in enumerate(TOY_MODEL.pieces):
        if text.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(text[len(piece) :])
            )


def test_forward_backward_matches_exhaustive_enumeration():
    words = [b"ababab", b"b", b"abba", "é".encode(), b"aaaaab", b"abab"]
    counts = np.arange(1, 7)
    likelihoods = []
    expected_counts = np.zeros(len(TOY_MODEL.pieces))
    for word, count in zip(words, counts):
        paths = [
            (path, math.exp(TOY_MODEL.log_weights[path].sum()))
            for path in enumerate_segmentations(b" " + word)
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, count * weight / likelihoods[-1])
    lattice = Lattice(pa.array(words), PieceTrie(TOY_MODEL.pieces))
    assert lattice.log_likelihoods(TOY_MODEL.log_weights) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(TOY_MODEL.log_weights, counts) == pytest.approx(
        expected_counts
    )


def test_scores_match_reference_formulas(any_corpus, subwords):
    docs_df, corpus = any_corpus
    model = fit(docs_df.where("doc_id % 2 = 0"), subwords, rounds=1)
    log_weights = dict(zip(model.subwords.pieces, model.subwords.log_weights))
    assert np.exp(
        [*log_weights.values(), model.subwords.log_end]
    ).sum() == pytest.approx(1)
    tokens_by_doc = {
        doc_id: [*text.encode().lower().split(), None]
        for doc_id, text in corpus.items()
    }
    counts = Counter(
        token
        for doc_id, doc_tokens in tokens_by_doc.items()
        if doc_id % 2 == 0
        for token in doc_tokens
    )

    @cache
    def compute_log_marginal(token):
        if token is None:
            return model.subwords.log_end
        text, alpha = b" " + token, [0.0]
        for end in range(1, len(text) + 1):
            starts = (
                start
                for start in range(max(end - 50, 0), end)
                if text[start:end] in log_weights
            )
            alpha.append(
                np.logaddexp.reduce(
                    [alpha[start] + log_weights[text[start:end]] for start in starts]
                )
            )
        return float(alpha[-1])

    def build_expected_row(doc_id, doc_tokens):
        baseline_score = sum(
            math.log10((counts[token] + 1) / (total_tokens + len(counts) + 1))
            for token in doc_tokens
        )
        n_known = sum(token in counts for token in doc_tokens)
        return (
            doc_id,
            len(doc_tokens),
            n_known,
            total_tokens,
            baseline_score,
            sum(map(compute_log_marginal, doc_tokens)) / math.log(10),
        )

    total_tokens = counts.total()
    assert_same_rows(
        score(docs_df, model, frequent_words=20),
        [build_expected_row(*document) for document in tokens_by_doc.items()],
    )


def test_training_raises_held_out_likelihood_above_noise(spark, subwords):
    training_df = create_corpus_df(
        spark, {seed: generate_prose(seed, 300) for seed in range(50)}
    )
    held_out_df = create_corpus_df(
        spark, {1: generate_prose(99, 300), 2: generate_prose(99, 300)[::-1]}
    )
    before, after = (
        index_by_id(score(held_out_df, fit(training_df, subwords, rounds)))
        for rounds in (0, 2)
    )
    assert after[1].score > before[1].score
    assert after[1].score > 0.8 * after[2].score
