"""Score documents by their marginal likelihood under a unigram subword language model.

A text is modelled as its words, each with a leading space, followed by an end token. Its probability is summed
over all segmentations into pieces of an existing vocabulary, using the forward algorithm in log space (Kudo,
"Subword Regularization", 2018). Pieces never cross word boundaries, so the sum factorises by word and is computed
once per distinct word in a batch. Weights are initialised from the vocabulary's scores and can be re-estimated on
a training corpus; the set of pieces is fixed.

A word-level model with add-one smoothing provides a baseline score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskfeeds.llm import arrays
from riskfeeds.llm.lattice import WORD_START, Lattice, PieceTrie
from riskfeeds.llm.tables import (
    Batches,
    map_batches,
    materialize_to_parquet,
    select_texts,
)
from riskfeeds.llm.words import Words
from riskfeeds.operators.joins import lookup_join

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_WORD_MARK = "▁".encode()
_MAX_FREQUENT_WORD_LENGTH = 64
_LATTICE_BYTES = 1 << 17


@dataclass(frozen=True)
class PieceModel:
    """Subword pieces and their natural log probabilities. Piece and end token probabilities together sum to one."""

    pieces: tuple[bytes, ...]
    log_weights: np.ndarray
    log_end: float

    @classmethod
    def from_weights(
        cls, weights: dict[bytes, float], end_rate: float = 1e-3
    ) -> "PieceModel":
        """Normalise positive weights. Missing single bytes get the minimum weight, so any text can be segmented."""
        weights = {
            bytes([byte]): min(weights.values()) for byte in range(256)
        } | weights
        values = np.array(list(weights.values()))
        return cls(
            tuple(weights),
            np.log(values / values.sum() * (1 - end_rate)),
            math.log(end_rate),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load the pieces of a SentencePiece model that can occur in lowercased words, weighted by their scores.

        Unigram vocabulary scores are log probabilities. BPE vocabulary scores are integers (negated merge ranks)
        and are converted to probabilities using Zipf's law.
        """
        vocabulary = SentencePieceProcessor(model_file=path)
        special_checks = (
            vocabulary.is_control,
            vocabulary.is_unknown,
            vocabulary.is_byte,
            vocabulary.is_unused,
        )
        scores = {
            vocabulary.id_to_piece(piece_id)
            .encode()
            .replace(_WORD_MARK, WORD_START): vocabulary.get_score(piece_id)
            for piece_id in range(len(vocabulary))
            if not any(check(piece_id) for check in special_checks)
        }
        valid_pieces = [
            piece
            for piece in scores
            if piece == piece.lower() and WORD_START not in piece[1:]
        ]
        if all(score.is_integer() for score in scores.values()):
            ranked_pieces = sorted(valid_pieces, key=scores.get, reverse=True)
            return cls.from_weights(
                {piece: 1 / rank for rank, piece in enumerate(ranked_pieces, 1)}
            )
        return cls.from_weights(
            {piece: math.exp(scores[piece]) for piece in valid_pieces}
        )


@dataclass(frozen=True)
class LanguageModel:
    """A subword model, the materialized ``(word, count)`` table of all training tokens, and its totals."""

    subwords: PieceModel
    counts: DataFrame
    n_tokens: int
    n_types: int


def fit(
    train_df: DataFrame,
    subwords: PieceModel,
    rounds: int = 2,
    prior_strength: float = 10_000,
) -> LanguageModel:
    """Count all training words and re-estimate the piece weights with ``rounds`` of expectation-maximisation.

    The initial weights act as a prior with a total pseudo-count of ``prior_strength``. They are left unchanged if
    ``rounds`` is 0 or there are no training documents.
    """
    batch_counts_df = map_batches(
        select_texts(train_df).select("text"), _count_words, "word binary, count long"
    )
    counts_df = materialize_to_parquet(
        batch_counts_df.groupBy("word").agg(F.sum("count").alias("count"))
    )
    is_end = F.col("word") == F.lit(_END_TOKEN)
    totals = F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    n_tokens, n_types, n_texts = counts_df.select(*map(F.zeroifnull, totals)).first()
    fitted = subwords
    for _ in range(rounds if n_tokens else 0):
        piece_counts = _compute_expected_counts(
            counts_df.where(~is_end), fitted
        ) + prior_strength * np.exp(subwords.log_weights)
        end_count = n_texts + prior_strength * math.exp(subwords.log_end)
        total = piece_counts.sum() + end_count
        fitted = replace(
            subwords,
            log_weights=np.log(piece_counts / total),
            log_end=math.log(end_count / total),
        )
    return LanguageModel(fitted, counts_df, n_tokens, n_types)


def score(
    docs: DataFrame, model: LanguageModel, frequent_words: int = 100_000
) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, train_tokens, base_score, score)`` per document; scores are log10.

    Tokens are the words (split on ASCII whitespace, with A-Z lowercased) plus one end token; a null or empty text
    has only the end token. ``n_known`` counts the tokens seen in training. ``score`` is the lattice's marginal
    likelihood and ``base_score`` is the add-one model's score, which is 0 if there were no training tokens.

    Only the counts of the ``frequent_words`` most frequent short words are broadcast. This keeps hot keys out of
    the join that looks up all other words.
    """
    sc = docs.sparkSession.sparkContext
    short_words_df = model.counts.where(F.length("word") <= _MAX_FREQUENT_WORD_LENGTH)
    frequent = (
        short_words_df.orderBy(
            F.col("word") != F.lit(_END_TOKEN), F.desc("count"), "word"
        )
        .limit(frequent_words + 1)
        .toArrow()
    )
    scorer = partial(
        _score_batches,
        subwords=sc.broadcast(model.subwords),
        frequent=sc.broadcast(frequent),
    )
    schema = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<binary>"
    scored_df = materialize_to_parquet(map_batches(select_texts(docs), scorer, schema))
    rare_stats_df = (
        lookup_join(
            scored_df.select("doc_id", F.explode("rare").alias("word")),
            model.counts,
            "word",
        )
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_log_counts"),
        )
    )
    log_total = math.log10(model.n_tokens + model.n_types + 1)
    return scored_df.join(rare_stats_df, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + F.zeroifnull("rare_log_counts")
            - F.col("n_tokens") * log_total
        ).alias("base_score"),
        "score",
    )


def _compute_expected_counts(counts_df: DataFrame, subwords: PieceModel) -> np.ndarray:
    e_step = partial(
        _run_e_step, subwords=counts_df.sparkSession.sparkContext.broadcast(subwords)
    )
    sums = (
        map_batches(counts_df, e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(sums[0].to_numpy(), sums[1].to_numpy(), len(subwords.pieces))


@lru_cache(maxsize=1)
def _get_trie(pieces: tuple[bytes, ...]) -> PieceTrie:
    return PieceTrie(pieces)


def _build_lattices(
    batches: Batches, subwords: PieceModel
) -> Iterator[tuple[pa.RecordBatch, Lattice]]:
    for batch in arrays.slice_batches(batches, _LATTICE_BYTES, "word"):
        yield batch, Lattice(batch["word"], _get_trie(subwords.pieces))


def _count_words(batches: Batches) -> Batches:
    for batch in arrays.slice_batches(batches, 8 << 20):
        words, counts = pc.value_counts(Words.of(batch["text"]).column()).flatten()
        yield pa.record_batch({"word": words, "count": counts})
        yield pa.record_batch({"word": [_END_TOKEN], "count": [batch.num_rows]})


def _run_e_step(batches: Batches, subwords: Broadcast) -> Batches:
    model = subwords.value
    piece_counts = np.zeros(len(model.pieces))
    for batch, lattice in _build_lattices(batches, model):
        piece_counts += lattice.expected_counts(
            model.log_weights, batch["count"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts != 0]}
    )


def _score_batches(
    batches: Batches, subwords: Broadcast, frequent: Broadcast
) -> Batches:
    model = subwords.value
    count_table = frequent.value

    def lookup_counts(words: pa.Array) -> np.ndarray:
        return (
            count_table["count"]
            .take(pc.index_in(words, count_table["word"]))
            .fill_null(0)
            .to_numpy()
        )

    end_count = lookup_counts(pa.array([_END_TOKEN]))[0]
    for batch in arrays.slice_batches(batches, 4 << 20):
        words = Words.of(batch["text"])
        tokens = words.column().dictionary_encode()
        word_ids = tokens.indices.to_numpy()
        row_ids = arrays.offsets_to_segment_ids(words.offsets)
        lattices = _build_lattices(
            [pa.record_batch({"word": tokens.dictionary})], model
        )
        log_probs = np.concatenate(
            [
                [],
                *(
                    lattice.log_likelihoods(model.log_weights)
                    for _, lattice in lattices
                ),
            ]
        )
        counts = lookup_counts(tokens.dictionary)
        rare_indices = np.flatnonzero((counts == 0)[word_ids])
        rare_offsets = np.searchsorted(rare_indices, words.offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(words.offsets) + 1,
                "n_known": np.diff(words.offsets - rare_offsets) + (end_count > 0),
                "log_counts": np.bincount(
                    row_ids, np.log10(counts + 1)[word_ids], batch.num_rows
                )
                + np.log10(end_count + 1),
                "score": (
                    np.bincount(row_ids, log_probs[word_ids], batch.num_rows)
                    + model.log_end
                )
                / math.log(10),
                "rare": arrays.to_list_array(
                    tokens.dictionary.take(word_ids[rare_indices]), rare_offsets
                ),
            }
        )
