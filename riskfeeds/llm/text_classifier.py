"""A lightweight document classifier: logistic regression on text shape features and discriminative terms.

A *term* is a word or a short byte prefix of one, which approximates stemming by grouping inflected forms. Its term
frequency (TF) weight increases with its count and decreases with document length, as in BM25.
"""

import zlib
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm import arrays
from riskfeeds.llm.tables import (
    Batches,
    join_lookup,
    map_batches,
    materialize_to_parquet,
)
from riskfeeds.llm.words import ALPHANUMERIC, Words, deduplicate_per_text, hash_shingles
from riskfeeds.operators.selection import top_n_per_group

_BYTE_GROUPS = [
    *(
        group.encode()
        for group in (
            ascii_lowercase,
            ascii_uppercase,
            digits,
            " ",
            "\n",
            punctuation,
            *punctuation,
        )
    ),
    bytes(range(128, 256)),
]
_BYTE_GROUP_MEMBERSHIP = np.array(
    [[byte in group for group in _BYTE_GROUPS] for byte in range(256)], float
)
_NUM_SHAPE_FEATURES = len(_BYTE_GROUPS) + 6
_MIN_STDDEV = 0.05
_DROPOUT = 0.25
_STEM_BYTES = (4, 5, 6, 7)
_AVG_DOC_WORDS = 300
# The count at which a term reaches half its maximum TF weight in a document of average length.
_TF_SATURATION_K1 = 3
_HASH_FILTER_BITS = 16
_MAX_ITERATIONS = 400


class Features:
    """Feature extraction for a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self._texts = texts
        self._words = Words.of(texts, ALPHANUMERIC)
        self._hashes = self._words.hashes()
        self._n_words = np.diff(self._words.offsets)

    def matrix(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return one row per text: its shape features, then the TF weight of each term in a sorted vocabulary."""
        hash_filter = np.zeros(1 << _HASH_FILTER_BITS, bool)
        hash_filter[vocabulary >> (64 - _HASH_FILTER_BITS)] = True
        counts = np.zeros((len(self._texts), len(vocabulary)))
        for terms, word_idx in self._terms:
            candidate_idx = np.flatnonzero(
                hash_filter[(terms >> (64 - _HASH_FILTER_BITS)).view(np.int64)]
            )
            vocab_idx = np.searchsorted(vocabulary[:-1], terms[candidate_idx])
            in_vocab = vocabulary[vocab_idx] == terms[candidate_idx]
            np.add.at(
                counts,
                (self._owners[word_idx[candidate_idx[in_vocab]]], vocab_idx[in_vocab]),
                1,
            )
        return np.hstack(
            [self._shape, _saturate_term_frequency(counts, self._n_words[:, None])],
            dtype=np.float32,
        )

    def strengths(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(text index, term hash, TF weight)`` arrays covering every term of every text."""
        for terms, word_idx in self._terms:
            text_idx = self._owners[word_idx]
            _, first_idx, counts = np.unique(
                terms + text_idx.view(np.uint64), return_index=True, return_counts=True
            )
            yield text_idx[first_idx], terms[first_idx], _saturate_term_frequency(
                counts, self._n_words[text_idx[first_idx]]
            )

    def families(self) -> np.ndarray:
        """Return one MinHash value per text. Near-duplicates are likely to have the same value."""
        shingles, offsets = deduplicate_per_text(
            *hash_shingles(self._hashes, self._words.offsets, 5)
        )
        return np.append(shingles.view(np.int64), 0)[
            np.where(self._n_words > 0, offsets[:-1], -1)
        ]

    @cached_property
    def _owners(self) -> np.ndarray:
        return arrays.offsets_to_segment_ids(self._words.offsets)

    @cached_property
    def _terms(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ``(term hashes, word indices)`` arrays for whole words and for each prefix length."""
        prefixes = arrays.sliding_uint64(self._words.data)[self._words.starts]
        term_groups = [(self._hashes, np.arange(len(prefixes)))]
        for prefix_len in _STEM_BYTES:
            word_idx = np.flatnonzero(self._words.lengths >= prefix_len)
            term_groups.append(
                (
                    (prefixes[word_idx] & np.uint64(256**prefix_len - 1))
                    * arrays.GOLDEN_GAMMA,
                    word_idx,
                )
            )
        return term_groups

    @cached_property
    def _shape(self) -> np.ndarray:
        data, byte_offsets = arrays.get_byte_buffers(self._texts)
        histograms = np.array(
            [
                np.bincount(text_bytes, minlength=256)
                for text_bytes in np.split(data, byte_offsets[1:-1])
            ]
        )
        shingles, shingle_offsets = hash_shingles(self._hashes, self._words.offsets, 3)
        is_consecutive_duplicate = np.ones(len(self._hashes), bool)
        is_consecutive_duplicate[
            arrays.find_run_offsets(self._owners, self._hashes)[:-1]
        ] = False

        def average_over_words(values: np.ndarray) -> np.ndarray:
            return np.diff(
                arrays.lengths_to_offsets(values)[self._words.offsets]
            ) / np.maximum(self._n_words, 1)

        return np.column_stack(
            [
                np.sqrt(
                    histograms
                    @ _BYTE_GROUP_MEMBERSHIP
                    / np.maximum(np.diff(byte_offsets), 1)[:, None]
                ),
                np.log1p(self._n_words),
                1 / np.sqrt(self._n_words + 1),
                np.log1p(average_over_words(self._words.lengths)),
                average_over_words(self._words.lengths <= 3),
                average_over_words(is_consecutive_duplicate),
                (np.diff(deduplicate_per_text(shingles, shingle_offsets)[1]) + 1)
                / (np.diff(shingle_offsets) + 1),
            ]
        )


class Classifier(NamedTuple):
    """Fitted weights for the columns of :meth:`Features.matrix`, and the label's log odds in the training set."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float
    prior_log_odds: float

    def log_odds(self, features: Features) -> np.ndarray:
        """Return the log odds of the positive class for each text."""
        return features.matrix(self.vocabulary) @ self.weights + self.bias


def fit_classifiers(
    texts: DataFrame,
    labels: DataFrame,
    targets: Mapping[str, float],
    max_examples: int = 10_000,
    max_terms: int = 512,
) -> dict[str, Classifier]:
    """Fit one classifier per entry in ``targets``, which maps a 0/1 column of ``labels`` to an L1 penalty on terms.

    The training set is a hash-based sample of at most ``max_examples`` labelled documents, deduplicated to one per
    near-duplicate cluster. Each classifier uses the ``max_terms`` terms most correlated with its label. The median
    term gets the given penalty and more discriminative terms get a smaller one (Zou, "The Adaptive Lasso and Its
    Oracle Properties", 2006), so that spurious correlations in a few examples do not displace predictive terms.

    Null labels are ignored, and multiple labels for one document are averaged. If there are no training examples,
    the log odds are 0.
    """
    labelled_df = labels.select(F.col("doc_id").cast("long"), *targets).dropna(
        "all", subset=list(targets)
    )
    mean_labels_df = labelled_df.groupBy("doc_id").agg(
        *(F.avg(F.col(name).cast("double")).alias(name) for name in targets)
    )
    sample_df = (
        mean_labels_df.join(texts.select("doc_id"), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    sample_texts_df = join_lookup(
        texts.select("doc_id", "text"), materialize_to_parquet(sample_df), "doc_id"
    )
    clustered_df = map_batches(
        sample_texts_df,
        _add_family_column,
        f"{sample_texts_df.schema.toDDL()}, family long",
    )
    train_df = materialize_to_parquet(
        top_n_per_group(clustered_df, ["family"], ["doc_id"], 1)
    )
    return {
        name: _fit(
            train_df.select("doc_id", "text", F.col(name).alias("label")).dropna(),
            max_terms,
            penalty,
        )
        for name, penalty in targets.items()
    }


def apply_classifiers(
    texts: DataFrame, classifiers: Mapping[str, Classifier]
) -> DataFrame:
    """Replace ``text`` with one log-odds column per classifier, named by its key in ``classifiers``."""
    schema = (
        texts.drop("text")
        .withColumns(dict.fromkeys(classifiers, F.lit(None).cast("double")))
        .schema
    )
    return map_batches(texts, partial(_score_batches, classifiers=classifiers), schema)


def _fit(train_df: DataFrame, max_terms: int, penalty: float) -> Classifier:
    n_examples, n_positive = train_df.select(
        F.count("*"), F.zeroifnull(F.sum("label"))
    ).first()
    prior = float(np.log((n_positive + 0.5) / (n_examples - n_positive + 0.5)))
    if n_positive in (0, n_examples):
        return Classifier(
            np.zeros(0, np.uint64), np.zeros(_NUM_SHAPE_FEATURES), prior, prior
        )
    moments_df = map_batches(
        train_df,
        partial(_compute_term_moments, rate=n_positive / n_examples),
        "term long, xy double, xx double",
    )
    term_scores_df = moments_df.groupBy("term").agg(
        F.round(F.sum("xy") ** 2 / F.sum("xx"), 6).alias("telling")
    )
    top_terms = (
        term_scores_df.where("telling > 0")
        .orderBy(F.desc("telling"), "term")
        .limit(max_terms)
        .collect()
    )
    vocabulary, order = np.unique(
        np.array([row.term for row in top_terms], np.int64).view(np.uint64),
        return_index=True,
    )
    penalties = np.array(
        [
            penalty * (top_terms[len(top_terms) // 2].telling / row.telling) ** 2
            for row in top_terms
        ]
    )[order]
    encode = partial(_encode_examples, vocabulary=vocabulary)
    encoded_df = map_batches(train_df, encode, "doc_id long, label double, row binary")
    rows = sorted(encoded_df.collect())
    features = np.array(
        [
            np.frombuffer(zlib.decompress(compressed), np.float32)
            for _, _, compressed in rows
        ]
    )
    labels = np.array([row.label for row in rows], np.float32)
    return Classifier(
        vocabulary, *_fit_logistic_regression(features, labels, penalties), prior
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit regularised logistic regression with FISTA (Beck and Teboulle, 2009) and return the weights and bias.

    Per-term L1 penalties keep the term weights sparse. Shape features use an L2 penalty and dropout, so that each
    low-quality signal is predictive on its own even if several always co-occur in the training set.
    """
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-6
    scale[:_NUM_SHAPE_FEATURES] += _MIN_STDDEV
    design = np.column_stack([features, np.ones(len(features), np.float32)])
    design[:, :-1] -= mean
    design[:, :-1] /= scale
    design[:, :_NUM_SHAPE_FEATURES] *= (
        np.random.default_rng(0).random((len(design), _NUM_SHAPE_FEATURES)) >= _DROPOUT
    )
    step_size = 4 / np.linalg.eigvalsh(design.T @ design)[-1]
    lasso, ridge = np.zeros((2, design.shape[1]), np.float32)
    lasso[_NUM_SHAPE_FEATURES:-1], ridge[:_NUM_SHAPE_FEATURES] = (
        step_size * penalties / scale[_NUM_SHAPE_FEATURES:],
        step_size,
    )
    weights = lookahead = np.zeros(design.shape[1], np.float32)
    for iteration in range(_MAX_ITERATIONS):
        prox_input = lookahead - step_size * (
            ((1 + np.tanh(design @ lookahead / 2)) / 2 - labels) @ design
        )
        new_weights = (
            np.sign(prox_input)
            * np.maximum(np.abs(prox_input) - lasso, 0)
            / (1 + ridge)
        )
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    unscaled_weights = (weights[:-1] / scale).astype(float)
    return unscaled_weights, float(weights[-1] - mean @ unscaled_weights)


def _saturate_term_frequency(counts: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    return counts / (
        counts + _TF_SATURATION_K1 * (0.25 + 0.75 * n_words / _AVG_DOC_WORDS)
    )


def _add_family_column(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches):
        yield batch.append_column("family", Features(batch["text"]).families())


def _compute_term_moments(batches: Batches, rate: float) -> Batches:
    """Yield per-term partial sums for computing the correlation between TF weight and label."""
    for batch in arrays.slice_batches(batches, 4 << 20):
        residuals = batch["label"].to_numpy() - rate
        for text_idx, terms, tf_weights in Features(batch["text"]).strengths():
            if len(terms):
                unique_terms, inverse = np.unique(terms, return_inverse=True)
                sums = {
                    "xy": np.bincount(inverse, tf_weights * residuals[text_idx]),
                    "xx": np.bincount(inverse, tf_weights**2),
                }
                yield pa.record_batch({"term": unique_terms.view(np.int64), **sums})


def _encode_examples(batches: Batches, vocabulary: np.ndarray) -> Batches:
    for batch in arrays.slice_batches(batches):
        # Feature vectors are sparse, so compression greatly reduces the data collected to the driver.
        compressed_rows = [
            zlib.compress(row, 1) for row in Features(batch["text"]).matrix(vocabulary)
        ]
        yield batch.select(["doc_id", "label"]).append_column(
            "row", pa.array(compressed_rows)
        )


def _score_batches(batches: Batches, classifiers: Mapping[str, Classifier]) -> Batches:
    for batch in arrays.slice_batches(batches):
        features = Features(batch["text"])
        scored_batch = batch.drop_columns("text")
        for name, classifier in classifiers.items():
            scored_batch = scored_batch.append_column(
                name, classifier.log_odds(features)
            )
        yield scored_batch
