"""Tests for exact top-k search against a brute-force reference."""

import random

import numpy as np
import pytest

from flagfall.llm.kd_tree import HIGHEST, LOWEST, BlockSearch, build_tree
from flagfall.llm.search import quantize, find_top_matches
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query_vector in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query_vector, vector)), n)
            for n, vector in candidates
            if n != query_id
        ]
        yield from (
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize(
    ("dimensions", "reach", "k"), [(2, 3, 5), (12, 100, 40), (3, 2**30, 3)]
)
def test_top_k_matches_brute_force(spark, dimensions, reach, k):
    rng = random.Random(dimensions)
    rows = [
        (n - 100, [rng.randint(-reach, reach) for _ in range(dimensions)])
        for n in range(200)
    ]
    rows += [
        *((n, rows[0][1]) for n in range(100, 200)),
        (200, []),
        (201, [0] * dimensions),
        (202, [1] * 20),
    ]
    queries = rows[::5] + rows[-2:]
    candidates = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows + rows[:9]), "shard", "score"
    )
    sizes = {"shard_vectors": 40, "block_queries": 25, "leaf_vectors": 4}
    matches = find_top_matches(
        make_df(spark, VECTOR_SCHEMA, queries), candidates, k, **sizes
    )
    assert collect_sorted_tuples(matches) == list(brute_force_top_k(queries, rows, k))


def test_bounding_boxes_and_known_kth_score_prune_most_candidates():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (4096, 3)).astype(float)
    tree = build_tree(np.arange(len(vectors)), vectors, 16)

    def count_scored(lower_bound):
        search = BlockSearch(
            np.array([-1]),
            vectors[:1],
            np.array([lower_bound]),
            np.array([HIGHEST]),
            5,
            1000,
        )
        search.search(tree)
        return search.scored

    assert 0 < count_scored(LOWEST) < len(vectors) / 20
    assert count_scored(3 * 1000**2) == 0


def test_handles_fewer_than_k_candidates_and_invalid_rows(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (2, None),
        (3, [None, 1.0]),
        (4, [float("nan"), 1.0]),
        (None, [1.0]),
    ]
    vectors = quantize(make_df(spark, "vec_id long, embedding array<float>", rows))
    assert collect_sorted_tuples(find_top_matches(vectors, vectors, 5)) == [
        (0, 1, 1, 255 * 128),
        (1, 1, 0, 255 * 128),
    ]


def test_scores_saturate_on_overflow(spark):
    vectors = quantize(
        make_df(
            spark,
            "vec_id long, embedding array<float>",
            [(0, [3e38]), (1, [3e38]), (2, [-3e38])],
        )
    )
    assert collect_sorted_tuples(
        find_top_matches(vectors.filter("vec_id = 0"), vectors, 5)
    ) == [(0, 1, 1, HIGHEST), (0, 2, 2, LOWEST)]
