"""Tests for quality rules: the label model, verdicts on synthetic low-quality text, and agreement with held-out labels."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import array, col, inline

from flagfall.definitions import load_sql_definition
from flagfall.llm import queries
from flagfall.llm.label_model import BAD, fit_label_model
from flagfall.llm.quality import RULES, Rule, drop_low_quality, assess_quality
from flagfall.llm.text_signals import text_signals
from tests.builders import make_df, collect_sorted_tuples
from tests.comparison import assert_matches_sql
from tests.llm.corpus import make_documents_df, generate_text, with_conflicting_columns


def generate_corrupted_text(seed):
    """Return four deliberately corrupted variants of a generated text."""
    words = generate_text(seed).split()
    return [
        " | ".join(words),
        "### ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:10] * 8),
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(1)
    accuracies = (0.95, 0.85, 0.75, 0.6, 0.5)
    pattern_counts = Counter()
    for _ in range(40_000):
        label = 1 if rng.random() < 0.6 else -1
        pattern_counts[
            tuple(
                (rng.random() < 0.7) * (label if rng.random() < a else -label)
                for a in accuracies
            )
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.6, *accuracies), abs=0.02
    )


def test_noisy_rule_is_outvoted(spark):
    texts = [
        *(generate_text(seed, 60 + seed) for seed in range(60)),
        *generate_corrupted_text(1),
        *generate_corrupted_text(2),
    ]
    rules = {**RULES, "superstition": Rule(bad="n_words % 3 = 0")}
    verdicts, model = assess_quality(
        with_conflicting_columns(
            make_documents_df(spark, texts), "votes", "kept", "n_words"
        ),
        rules,
    )
    rows = sorted(verdicts.collect())
    assert [row.kept for row in rows] == [True] * 60 + [False] * 8
    assert sum(row.kept and BAD in row.votes for row in rows) == 20
    assert model.accuracies[-1] == 0.5
    assert all(
        row.quality_probability == pytest.approx(model.posterior(row.votes))
        for row in rows
    )


def test_text_signals_match_hand_computed_counts(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        None,
        "é😀 <b>\n \né😀 <b>\n \né😀 <b> ",
        f"{eight_gram} x {eight_gram} y",
        "z " * 9,
        "z " * 8,
    ]
    counts = make_documents_df(spark, texts).select(
        "doc_id", inline(array(text_signals(col("text"))))
    )
    assert collect_sorted_tuples(
        counts,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ) == [
        (0, 0, 0, 0, 0, 0),
        (1, 6, 15, 6, 1, 0),
        (2, 18, 18, 0, 0, 16),
        (3, 9, 9, 0, 0, 9),
        (4, 8, 8, 0, 0, 0),
    ]


def test_counts_match_sql_definition(spark, odd_corpus):
    counts = queries.quality_verdicts(spark, odd_corpus).drop(
        "kept", "quality_probability"
    )
    assert_matches_sql(counts, odd_corpus, load_sql_definition("base_quality_counts"))


def test_verdicts_agree_with_labels(spark, large_corpus):
    verdicts = queries.quality_verdicts(spark, large_corpus).filter("NOT base_failed")
    labels = queries.read_table(spark, large_corpus, "labels")
    confusion_matrix = Counter(
        collect_sorted_tuples(verdicts.join(labels, "doc_id"), "quality", "kept")
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.03 * confusion_matrix[0, False]


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    expected = [
        (None, generate_text(1), "x"),
        (1, generate_text(2), "y"),
        (1, generate_text(2), "y"),
    ]
    low_quality = [
        (None, generate_corrupted_text(1)[1], "x"),
        (1, None, "y"),
        (2, "", None),
    ]
    assert (
        collect_sorted_tuples(
            drop_low_quality(
                make_df(
                    spark,
                    "doc_id long, text string, text_hash string",
                    expected + low_quality,
                )
            )
        )
        == expected
    )
