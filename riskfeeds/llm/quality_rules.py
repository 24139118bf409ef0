"""Rule-based quality filtering by weak supervision, with built-in functions only.

Each rule votes good or bad, or abstains. Expectation-maximisation estimates from the votes alone how often each
rule is right (Dawid and Skene, 1979), and a document is judged by its posterior probability of being good. One
unreliable rule therefore no longer rejects what the reliable ones accept. Most measures follow Rae et al.,
"Scaling Language Models: Methods, Analysis & Insights from Training Gopher", 2021.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskfeeds.llm.tables import materialize_to_parquet, select_texts

GOOD, ABSTAIN, BAD = 1, 0, -1

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    *("the", "of", "and", "to", "a", "in", "is", "that", "it", "for", "with", "be"),
    *("der", "die", "das", "und", "zu", "von", "mit", "ist", "nicht", "den"),
    *("le", "la", "les", "de", "des", "du", "et", "un", "une", "que"),
    *("el", "los", "y", "en", "del", "se", "por", "con"),
)

_ASCII_WHITESPACE = r"\x20\x09-\x0D"
# Before any votes are seen: good text seldom breaks a rule, while one kind of junk still passes many.
_PRIOR_ACCURACY = {GOOD: 0.95, BAD: 0.5}
_PRIOR_VOTES = 10
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 500


class Rule(NamedTuple):
    """Two SQL conditions on the columns of :func:`measure`. A rule abstains if neither holds; ``bad`` comes first."""

    good: str
    bad: str

    def vote(self) -> Column:
        """:data:`GOOD`, :data:`BAD` or :data:`ABSTAIN`."""
        return (
            F.when(F.expr(self.bad), BAD)
            .when(F.expr(self.good), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = {
    "length": Rule("n_words >= 200", "n_words < 50"),
    "word_length": Rule(
        "word_chars BETWEEN 4 * n_words AND 7 * n_words",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    "symbols": Rule("n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    "punctuation": Rule("n_marks < 0.06 * word_chars", "n_marks > 0.1 * word_chars"),
    "capitals": Rule("n_capitals < 0.1 * word_chars", "n_capitals > 0.3 * word_chars"),
    "plain_words": Rule(
        "n_plain_words > 0.9 * n_words", "n_plain_words < 0.7 * n_words"
    ),
    "stop_words": Rule("n_stop_words >= 5", "n_stop_words < 2"),
    "sentences": Rule(
        "n_sentence_lines > 0.7 * n_lines", "n_sentence_lines < 0.2 * n_lines"
    ),
    "repeated_lines": Rule(
        "n_lines >= 5 AND n_dup_lines = 0", "n_dup_lines > 0.3 * n_lines"
    ),
    "repeated_words": Rule(
        "n_repeat_words < 0.1 * n_words", "n_repeat_words > 0.3 * n_words"
    ),
}
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


class Accuracy(NamedTuple):
    """How often a rule that votes is right, on good documents and on bad ones."""

    on_good: float
    on_bad: float

    def weight(self, vote: int) -> float:
        """The log odds that a vote adds in favour of a document."""
        if vote == GOOD:
            return math.log(self.on_good / (1 - self.on_bad))
        return math.log((1 - self.on_good) / self.on_bad) if vote == BAD else 0.0


class LabelModel(NamedTuple):
    """The share of good documents, and the accuracy of each rule."""

    prior: float
    accuracies: Sequence[Accuracy]

    def posterior(self, votes: Sequence[int]) -> float:
        """The probability that a document with these votes is good."""
        evidence = sum(
            accuracy.weight(vote) for accuracy, vote in zip(self.accuracies, votes)
        )
        return self.prior / (self.prior + (1 - self.prior) * math.exp(-evidence))

    def posterior_column(self, votes: Sequence[Column]) -> Column:
        """:meth:`posterior` as a column expression."""
        weights = (
            F.lit([accuracy.weight(vote) for vote in (BAD, ABSTAIN, GOOD)])
            for accuracy in self.accuracies
        )
        evidence = sum(
            (table[vote - BAD] for table, vote in zip(weights, votes)), F.lit(0.0)
        )
        return self.prior / (self.prior + (1 - self.prior) * F.exp(-evidence))


def apply_quality_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """The columns of :func:`measure`, then ``base_failed``, ``kept``, ``quality`` and each rule's vote in ``votes``.

    A text fails outright if it has under 50 words, as a null or empty one does, or if over half of them are
    repeats. Any other is kept if its posterior ``quality`` is at least ``min_quality``. The texts are read once.
    The model is fitted on all documents, through the counts of the at most ``3 ** len(rules)`` vote patterns.
    """
    votes = F.struct(*(rule.vote().alias(name) for name, rule in rules.items()))
    measured = materialize_to_parquet(compute_text_metrics(docs))
    model = fit_label_model(
        {tuple(row[0]): row[1] for row in measured.groupBy(votes).count().collect()},
        len(rules),
    )
    quality = model.posterior_column([rule.vote() for rule in rules.values()])
    failed = F.expr(BASE_FAILURE)
    return measured.withColumns(
        {
            "base_failed": failed,
            "kept": ~failed & (quality >= min_quality),
            "quality": quality,
            "votes": votes,
        }
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules look at. Words are split at ASCII white space, lines at ``\\n``.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words`` counts the words
    inside any run of three that the text holds more than once. ``n_stop_words`` counts different ones.
    """

    def matches(pattern: str) -> Column:
        return F.regexp_count("text", F.lit(pattern))

    split = select_texts(docs).withColumns(
        {
            "words": F.regexp_extract_all("text", F.lit(f"[^{_ASCII_WHITESPACE}]+"), 0),
            "lines": F.filter(
                F.split("text", "\n"),
                lambda line: line.rlike(f"[^{_ASCII_WHITESPACE}]"),
            ),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": matches("[#*$%&|<>]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            "aggregate(transform(repeats, (at, i) -> least(3, at - get(repeats, i - 1))), 0, (sum, n) -> sum + n)"
        ),
        "n_lines": F.size("lines"),
        "n_sentence_lines": matches(r"""[.!?"'](?=[ \t\r]*+(?:\n|\z))"""),
        "n_plain_words": matches(
            rf"""(?<![^{_ASCII_WHITESPACE}])["(]?\p{{L}}[\p{{L}}\p{{M}}'-]*+[")]?[.,;:!?]?(?![^{_ASCII_WHITESPACE}])"""
        ),
        "n_stop_words": F.size(F.array_intersect("words", F.lit(list(STOP_WORDS)))),
        "n_capitals": matches(r"\p{Lu}"),
        "n_marks": matches(r"\p{Punct}"),
    }
    return _with_repeated_trigrams(split).select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def fit_label_model(
    patterns: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Expectation-maximisation on how many documents got each pattern of votes.

    A weak prior that rules beat chance names the two classes, and stands in for a rule that hardly ever votes.
    """
    patterns = dict(sorted(patterns.items()))
    model = LabelModel(
        0.5, [Accuracy(_PRIOR_ACCURACY[GOOD], _PRIOR_ACCURACY[BAD])] * n_rules
    )
    for _ in range(_MAX_ITERATIONS):
        good = {
            votes: count * model.posterior(votes) for votes, count in patterns.items()
        }
        bad = {votes: count - good[votes] for votes, count in patterns.items()}
        accuracies = [
            Accuracy(
                _estimate_accuracy(good, rule, GOOD), _estimate_accuracy(bad, rule, BAD)
            )
            for rule in range(n_rules)
        ]
        change = sum(map(math.dist, accuracies, model.accuracies))
        model = LabelModel(
            (sum(good.values()) + 1) / (sum(patterns.values()) + 2), accuracies
        )
        if change < _CONVERGENCE_TOLERANCE:
            break
    return model


def _estimate_accuracy(
    members: Mapping[tuple[int, ...], float], rule: int, truth: int
) -> float:
    right = sum(count for votes, count in members.items() if votes[rule] == truth)
    cast = sum(count for votes, count in members.items() if votes[rule] != ABSTAIN)
    return (right + _PRIOR_ACCURACY[truth] * _PRIOR_VOTES) / (cast + _PRIOR_VOTES)


def _with_repeated_trigrams(split: DataFrame) -> DataFrame:
    """Add ``repeats``: where the runs of three ``words`` start that occur more than once, in order.

    Sorting numbers, a run's hash above its start, finds the few suspects cheaply. Those are then compared as text.
    """
    steps = {
        "keys": """sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
                (word, at) -> shiftleft(bigint(hash(word, words[at + 1], words[at + 2])), 32) | at))""",
        "suspects": """transform(
                filter(keys, (key, i) ->
                    shiftright(key ^ get(keys, i - 1), 32) = 0 OR shiftright(key ^ get(keys, i + 1), 32) = 0),
                key -> int(key & 2147483647))""",
        "runs": "sort_array(transform(suspects, at -> struct(array_join(slice(words, at + 1, 3), ' ') AS run, at)))",
        "repeats": """sort_array(
                filter(runs, (own, i) -> own.run = get(runs, i - 1).run OR own.run = get(runs, i + 1).run).at)""",
    }
    for name, expression in steps.items():
        split = split.withColumn(name, F.expr(expression))
    return split
