"""Weakly supervised quality filtering, using only built-in Spark functions.

Each rule is a labeling function that votes good or bad on a document, or abstains. Rule accuracies are
estimated from the votes across the corpus, without ground-truth labels. Documents are filtered on their
posterior probability of being good, so a false positive from a single rule need not drop a document.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, when, xxhash64

from flagfall.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from flagfall.llm.text_signals import text_signals
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_PROBABILITY = 0.5

# Distinct vote patterns are collected to the driver, and there can be up to 3 ** MAX_RULES of them.
MAX_RULES = 12


class Rule(NamedTuple):
    """SQL predicates over the :func:`text_signals` counts. The rule abstains if neither is true."""

    bad: str = "false"
    good: str = "false"


RULES: Mapping[str, Rule] = {
    "symbols": Rule(bad="n_symbols > 0.25 * n_words"),
    "shouting": Rule(bad="capital_chars > 0.4 * word_chars"),
    "word_length": Rule(bad="word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    "repeated_lines": Rule(bad="n_dup_lines > 0.4 * n_lines"),
    "repeated_passages": Rule(bad="n_repeat_words > 0.25 * n_words"),
    "small_vocabulary": Rule(
        bad="n_words >= 20 AND n_distinct_words < 2 * sqrt(n_words)"
    ),
    "plain_words": Rule(
        bad="n_plain_words < 0.6 * n_words",
        good="n_plain_words > 0.75 * n_words AND n_distinct_words >= 3 * sqrt(n_words)",
    ),
    "sentences": Rule(
        bad="n_words > 200 * (n_sentences + 1)",
        good="n_words BETWEEN 3 * n_sentences AND 60 * n_sentences AND n_symbols + n_repeat_words < 0.25 * n_words",
    ),
}


class QualityAssessment(NamedTuple):
    """Per-document verdicts and the fitted label model, whose accuracies follow the rule order."""

    verdicts: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> QualityAssessment:
    """Assess the quality of each row's full text. Texts are scanned once and never shuffled.

    Each verdict has ``doc_id``, ``text_hash``, the :func:`text_signals` counts, ``votes``,
    ``quality_probability``, ``base_failed`` and ``kept``. A text fails the base checks, and is rejected
    regardless of the votes, if it has fewer than 20 words (including null and empty texts) or if over 30%
    of its words are in repeated passages. Otherwise it is kept if its probability is at least
    ``min_probability``. Duplicate rows are counted and assessed individually, other columns are ignored,
    and empty input produces no verdicts.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    signals = docs.select(
        "doc_id", _text_hash(col("text")), inline(array(text_signals(col("text"))))
    )
    with_votes = materialize(signals).withColumn(
        "votes", array(*map(_vote, rules.values()))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = fit_label_model(pattern_counts, len(rules))

    word_count = col("n_words")
    base_failed = (word_count < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    probability = model.posterior_of(col("votes"))
    is_kept = ~base_failed & (probability >= min_probability)
    verdicts = with_votes.withColumns(
        {
            "quality_probability": probability,
            "base_failed": base_failed,
            "kept": is_kept,
        }
    )
    return QualityAssessment(verdicts, model)


def drop_low_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, preserving all columns."""
    rejected = (
        assess_quality(docs, rules, min_probability)
        .verdicts.filter("NOT kept")
        .select("doc_id", "text_hash")
    )
    rejected = broadcast_if_small(materialize(rejected))
    join_condition = docs["doc_id"].eqNullSafe(rejected["doc_id"]) & (
        _text_hash(docs["text"]) == rejected["text_hash"]
    )
    return docs.join(rejected, join_condition, "left_anti")


def _vote(rule: Rule) -> Column:
    return when(expr(rule.bad), BAD).when(expr(rule.good), GOOD).otherwise(ABSTAIN)


def _text_hash(text: Column) -> Column:
    """Hash the text to distinguish rows with duplicate or null ids."""
    return xxhash64(text).alias("text_hash")
