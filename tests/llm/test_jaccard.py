"""Tests for the grouped prefix join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from flagfall.llm import jaccard, shingles
from flagfall.llm.jaccard import (
    drop_near_duplicates,
    find_similar_components,
    find_similar_pairs,
)
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_near_duplicate,
    generate_text,
    with_conflicting_columns,
)


def shingle_set(text, width):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_similar_pairs(sets, threshold):
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        pair
        for pair in pairs
        if pair[2] and Fraction(*pair[2:]) >= Fraction(str(threshold))
    ]


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst, *_ in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_edge_case_texts():
    """Build near-duplicate clusters with and without the original, a transitive chain, a shared passage and short texts."""
    rng = random.Random(5)
    passage = generate_text(99, 60)
    words = [f"w{n}" for n in range(200)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(1),
        *[generate_text(3)] * 20,
    ]
    texts += [
        make_near_duplicate(generate_text(cluster), seed, seed % 6)
        for cluster in (1, 2)
        for seed in range(1, 60)
        if seed % 6
    ]
    texts += [" ".join(words[start : start + 39]) for start in range(0, 100, 5)]
    texts += [f"{passage} {generate_text(seed + 200, seed)}" for seed in range(1, 30)]
    texts += [" ".join(rng.choices("ab", k=rng.randint(1, 14))) for _ in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("similarity", "width"), [(0.75, 5), (0.6, 3)])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, similarity, width):
    monkeypatch.setattr(jaccard, "GROUPS_PER_BLOCK", 4)
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 2000)
    texts = make_edge_case_texts()
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "size", "set_id", "shingles", "component_id"
    )
    sets = [shingle_set(text, width) for text in texts]
    edges = brute_force_similar_pairs(sets, similarity)
    set_ids = [sets.index(s) if s else n for n, s in enumerate(sets)]
    doc_ids = range(len(sets))
    sizes = list(map(len, sets))

    assert collect_sorted_tuples(
        find_similar_components(docs, similarity, width)
    ) == list(zip(doc_ids, sizes, label_connected_components(len(sets), edges)))
    pairs, membership = find_similar_pairs(docs, similarity, width)
    assert collect_sorted_tuples(membership) == list(zip(doc_ids, sizes, set_ids))
    assert collect_sorted_tuples(pairs) == [
        edge
        for edge in edges
        if set_ids[edge[0]] == edge[0] and set_ids[edge[1]] == edge[1]
    ]


def test_deduplication_keeps_one_row_per_component(spark):
    text = generate_text(1, 200)
    expected = [
        (None, text, "no id"),
        (-4, make_near_duplicate(text, 1, 1), "near"),
        (5, None, "null"),
        (6, "", "empty"),
        (7, "b", "b"),
    ]
    duplicates = [
        (2, text, "first"),
        (2, text, "first"),
        (3, text.replace(" ", "\t"), "copy"),
        (7, "a", "a"),
    ]
    docs = make_df(spark, "doc_id long, text string, row string", expected + duplicates)
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == expected
