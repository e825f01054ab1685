"""Score document quality with weak supervision: rules vote or abstain, and their accuracies are learned from the votes.

No labels are needed. Rules that usually agree with the others get more weight, and documents are filtered
on their posterior probability of being good, so no single rule acts as a hard filter (Dawid and Skene, 1979;
Ratner et al., 2016). Texts are scanned once, using built-in functions and no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    exp,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dagloom.functions.arrays import let
from dagloom.llm.documents import text_or_empty
from dagloom.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Fitting collects only the distinct vote patterns to the driver, at most 3 ** MAX_RULES of them.
MAX_RULES = 12

# Prior on rule accuracy, as pseudo-counts: 8 correct out of 10 votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_TOLERANCE = 1e-9
_SYMBOL = "[#*$%&|<>]"
# Matches the suffix of a word starting at its first non-letter character.
_WORD_TAIL = r"[^\p{L}\p{M}\s]\S*"
# Matches words atypical of prose: those with a digit, a symbol or a run of exclamation or question marks.
_MALFORMED_WORD = r"""(?:[^\p{L}\p{M}\p{Pd}\p{Pi}\p{Pf}\s.,;:!?¿¡'"()]|[!?]{2})\S*"""
_SHORT_WORD = r"\s\p{Ll}{1,3}(?=\s)"
_UPPERCASE_WORD = r"\p{Lu}\p{Lu}\S*"
_SENTENCE_ENDS = (".", "!", "?", '"', "”", "»", "…", "。")


@dataclass(frozen=True)
class Rule:
    """A labeling function with two SQL predicates on ``compute_text_signals`` fields; abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> Column:
        """Return ``GOOD``, ``BAD`` or ``ABSTAIN``. Every rule abstains on text with no words."""
        return expr(
            f"CASE WHEN n_words = 0 THEN {ABSTAIN} WHEN {self.bad} THEN {BAD} WHEN {self.good} THEN {GOOD} "
            f"ELSE {ABSTAIN} END"
        )


RULES = (
    Rule(
        "symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols <= 0.02 * n_words"
    ),
    Rule(
        "letters",
        bad="n_letters < 0.75 * word_chars",
        good="n_letters >= 0.92 * word_chars",
    ),
    Rule(
        "odd_words",
        bad="n_odd_words > 0.25 * n_words",
        good="n_odd_words <= 0.1 * n_words",
    ),
    Rule(
        "function_words",
        bad="n_short_words < 0.05 * n_words",
        good="n_short_words >= 0.15 * n_words",
    ),
    Rule(
        "sentence_ends",
        bad="n_ended_lines < 0.15 * n_lines",
        good="n_ended_lines >= 0.98 * n_lines",
    ),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("shouting", bad="n_shouted_words > 0.5 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.3 * n_words"),
)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good documents and each rule's accuracy when it does not abstain."""

    good_share: float
    accuracies: tuple[float, ...]

    @staticmethod
    def fit(pattern_counts: Mapping[tuple[int, ...], int], n_rules: int) -> LabelModel:
        """Run expectation-maximization on the document count of each vote pattern until convergence."""
        model = LabelModel(0.5, (_PRIOR_RIGHT / _PRIOR_VOTES,) * n_rules)
        while True:
            model, previous = model._improved(pattern_counts), model
            param_pairs = zip(
                (model.good_share, *model.accuracies),
                (previous.good_share, *previous.accuracies),
            )
            if all(abs(new - old) < _TOLERANCE for new, old in param_pairs):
                return model

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of ``votes``."""
        return 1 / (1 + exp(-self._log_odds(votes)))

    def _log_odds(self, votes: Sequence[int] | Column) -> float | Column:
        return _logit(self.good_share) + sum(
            votes[i] * _logit(accuracy) for i, accuracy in enumerate(self.accuracies)
        )

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        """Run one EM iteration. A rule that is worse than chance gets zero weight; its votes are never inverted."""
        expected_good = {
            votes: count / (1 + math.exp(-self._log_odds(votes)))
            for votes, count in sorted(pattern_counts.items())
        }

        def estimate_accuracy(rule_index: int) -> float:
            voted_patterns = [
                votes for votes in expected_good if votes[rule_index] != ABSTAIN
            ]
            n_correct = sum(
                (
                    expected_good[votes]
                    if votes[rule_index] == GOOD
                    else pattern_counts[votes] - expected_good[votes]
                )
                for votes in voted_patterns
            )
            return max(
                0.5,
                (n_correct + _PRIOR_RIGHT)
                / (sum(map(pattern_counts.get, voted_patterns)) + _PRIOR_VOTES),
            )

        good_share = (sum(expected_good.values()) + 1) / (
            sum(pattern_counts.values()) + 2
        )
        return LabelModel(
            good_share, tuple(map(estimate_accuracy, range(len(self.accuracies))))
        )


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the text signals, ``votes``, ``base_failed``, ``quality`` and ``kept`` for every row.

    ``base_failed`` flags texts with fewer than ``MIN_WORDS`` words, or with over half their words in repeated
    phrases. ``quality`` is the posterior under a model fitted on the votes of all rows. A document is
    ``kept`` if it passes the base checks and its ``quality`` is at least ``min_probability``.

    Null or empty text has no words and fails the base checks. Text is never truncated. Null and
    duplicate ids are passed through, and duplicate rows are each counted in the fit and returned. Other
    columns are ignored, and empty input gives an empty result.
    """
    return _apply_quality_rules(docs, col("doc_id"), rules, min_probability)


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, preserving all columns regardless of name."""
    return (
        _apply_quality_rules(docs, struct("*").alias("row"), rules, min_probability)
        .filter("kept")
        .select("row.*")
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit a label model to the ``votes`` column of all rows."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"between 1 and {MAX_RULES} rules are needed")
    return LabelModel.fit(
        {
            tuple(votes): count
            for votes, count in votes_df.groupBy("votes").count().collect()
        },
        n_rules,
    )


def compute_text_signals(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Words are split on ASCII whitespace.

    Blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an earlier line, and ``n_repeat_words``
    counts words covered by a trigram that occurs more than once.
    """

    def build_signals(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        tails = parts["tails"]
        word_chars = length(array_join(words, ""))
        terminated_lines = F.filter(
            lines,
            lambda line: right(rtrim(line, lit(" \t\r")), lit(1)).isin(*_SENTENCE_ENDS),
        )
        signals = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": regexp_count(tails, lit(_SYMBOL)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
            "n_lines": size(lines),
            "n_ended_lines": size(terminated_lines),
            "n_letters": word_chars
            - length(regexp_replace(tails, r"[\p{L}\p{M} ]+", "")),
            "n_odd_words": regexp_count(tails, lit(_MALFORMED_WORD)),
            "n_short_words": regexp_count(text, lit(_SHORT_WORD)),
            "n_shouted_words": regexp_count(text, lit(_UPPERCASE_WORD)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in signals.items())
        )

    parts = struct(
        array_remove(split(text, r"\s"), "").alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
        array_join(regexp_extract_all(text, lit(_WORD_TAIL), 0), " ").alias("tails"),
    )
    return let(parts, build_signals)


def _apply_quality_rules(
    docs: DataFrame,
    passthrough_col: Column,
    rules: Sequence[Rule],
    min_probability: float,
) -> DataFrame:
    signals_df = docs.select(
        passthrough_col, inline(array(compute_text_signals(text_or_empty())))
    )
    votes_df = materialize(
        signals_df.withColumn("votes", array(*(rule.vote for rule in rules)))
    )
    scored_df = votes_df.select(
        "*",
        expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words AS base_failed"
        ),
        fit_label_model(votes_df, len(rules))
        .probability(col("votes"))
        .alias("quality"),
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= min_probability)
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated trigrams. Sorting makes duplicates adjacent, so cost is near linear for any text."""

    def find_repeated_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["hash"].isin(
                get(sorted_trigrams, i - 1)["hash"], get(sorted_trigrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(3))
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        sorted_trigrams = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        return when(all_distinct, 0).otherwise(
            let(let(sorted_trigrams, find_repeated_starts), count_covered_words)
        )

    starts = sequence(lit(0), size(words) - 3)
    trigram_hashes = transform(
        starts, lambda i: xxhash64(words[i], words[i + 1], words[i + 2])
    )
    return when(size(words) > 3, let(trigram_hashes, count_from_hashes)).otherwise(0)


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
