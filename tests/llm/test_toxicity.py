"""Tests for toxicity scoring: ordinal regression parameter recovery and accuracy on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from flagfall.llm import queries
from flagfall.llm.ordinal import SparseRows, fit_ordinal
from flagfall.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"

# Synthetic insults indexed by grade, from non-toxic to most severe.
INSULTS = [[], ["dolt", "ninny"], ["blockhead", "lout"], ["scoundrel", "wretch"]]


def generate_toxic_text(seed, grade):
    rng = random.Random(seed)
    words = generate_text(seed).split()
    for _ in range(3 * bool(grade)):
        words.insert(
            rng.randrange(len(words)), rng.choice(INSULTS[grade]).title() + "!"
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def graded_model(spark):
    labels = [
        *((n, n % 4) for n in range(400)),
        (None, 3),
        (0, None),
        (1, 0),
        (4, -1),
        (10**6, 2),
    ]
    docs = make_documents_df(spark, [generate_toxic_text(n, n % 4) for n in range(400)])
    return fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels), levels=4)


def test_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, -1.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((30_000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    model = fit_ordinal(
        SparseRows(len(features), *np.nonzero(features), np.ones(features.sum())),
        3,
        grades,
        4,
    )
    assert np.r_[model.weights, model.thresholds] == pytest.approx(
        np.r_[weights, thresholds], abs=0.08
    )


def test_predicts_grade_and_expected_severity_for_held_out_documents(
    spark, graded_model
):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [generate_toxic_text(n + 1000, n % 4) for n in range(200)]
        ),
        "grade",
        "toxic",
    )
    rows = score_toxicity(docs, graded_model).collect()
    assert all(row.toxic == (row.doc_id % 4 > 0) for row in rows)
    assert sum(row.grade == row.doc_id % 4 for row in rows) >= 195
    assert np.mean([abs(row.expected_severity - row.doc_id % 4) for row in rows]) < 0.15


def test_drop_toxic_scans_full_text_and_keeps_edge_case_rows(spark, graded_model):
    expected = [
        (None, "calm", "x"),
        (None, "calm", "x"),
        *((n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, toxic string",
        [*expected, (99, "la " * 50_000 + generate_toxic_text(1, 3), "x")],
    )
    assert collect_sorted_tuples(drop_toxic(docs, graded_model)) == expected


def test_feature_selection_keeps_all_informative_terms(spark):
    # Placeholder tokens represent insults: 9,000 common ones, plus one with less evidence than any of them.
    common_terms = " ".join(f"q{n:04d}" for n in range(9000))
    texts = [
        f"{text} {n}"
        for n, text in enumerate([common_terms] * 20 + ["zzz"] * 15 + ["calm"] * 60)
    ]
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n < 35)) for n in range(len(texts))])
    model = fit_toxicity(make_documents_df(spark, texts), labels)
    scored = score_toxicity(make_documents_df(spark, ["zzz", "calm"]), model)
    assert collect_sorted_tuples(scored, "doc_id", "toxic") == [(0, True), (1, False)]
    assert len(model.terms) == 9001


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)], [(0, None)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, labels):
    docs = make_documents_df(spark, [generate_toxic_text(1, 3)])
    assert collect_sorted_tuples(
        score_toxicity(docs, fit_toxicity(docs, make_df(spark, LABEL_SCHEMA, labels)))
    ) == [(0, 0.0, 0, 0.0, False)]


def test_predictions_agree_with_held_out_corpus_labels(spark, large_corpus):
    docs, labels = (
        queries.read_table(spark, large_corpus, name)
        for name in ("documents", "labels")
    )
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter("doc_id % 4 > 0")))
    # Corrupted documents inherit the toxic label of their source text, even if no insult remains.
    test_labels = labels.filter(
        "doc_id % 4 = 0 AND (quality = 1 OR toxic = 0)"
    ).selectExpr("doc_id", "toxic AS flag")
    held_out = scored.join(test_labels, "doc_id").collect()
    confusion_matrix = Counter((row.flag, row.toxic) for row in held_out)
    assert confusion_matrix[1, False] <= 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.005 * confusion_matrix[0, False]
    assert {row.grade for row in held_out} == {0, 1, 2}
