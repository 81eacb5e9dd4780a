"""Tests for sharding: balanced sizes, compact bounding boxes and contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from flagfall.llm import queries
from flagfall.llm.sharding import assign_shards
from tests.builders import make_df, collect_sorted_tuples
from tests.llm.corpus import with_conflicting_columns


def get_shard_sizes(rows):
    """Return the size of each shard, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += max(row.size or 0, 0)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


def test_grid_is_partitioned_into_quadrants(spark):
    grid = make_df(
        spark,
        "doc_id long, size long, x int, y int",
        [(n, 10, n % 8, n // 8 * 1000) for n in range(64)],
    )
    assignments = assign_shards(
        with_conflicting_columns(grid, "shard", "slot", "band", "row"),
        ["x", "y"],
        target_bytes=160,
    ).collect()
    assert get_shard_sizes(assignments) == dict.fromkeys(range(4), 160)
    assert all(
        row.shard == 2 * (row.x >= 4) + (row.y >= 4000) and row.band == "clash"
        for row in assignments
    )


def test_sharding_splits_skewed_key_and_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.randint(1, 60), rng.random(), rng.choice(["en", "de", None]))
        for n in range(600)
    ]
    rows += [(n, 30, 0.5, "en") for n in range(600, 900)]
    rows += [
        (900, None, float("nan"), None),
        (None, -5, None, "en"),
        *[(901, 7, float("inf"), "de")] * 2,
    ]
    df = make_df(spark, "doc_id long, size long, score double, lang string", rows)
    assignments = assign_shards(df, ["score", "lang"], shards=5)
    sizes = get_shard_sizes(assignments.collect())
    assert assignments.count() == len(rows)
    assert all(abs(sizes[shard] - sizes.total() / 5) <= 60 for shard in range(5))
    repartitioned = assign_shards(df.repartition(7), ["score", "lang"], shards=5)
    assert collect_sorted_tuples(
        repartitioned, "doc_id", "shard", "slot"
    ) == collect_sorted_tuples(assignments, "doc_id", "shard", "slot")


@pytest.mark.parametrize("sizes", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 9}])
def test_requires_exactly_one_positive_size_argument(spark, sizes):
    with pytest.raises(ValueError):
        assign_shards(spark.range(1), ["id"], **sizes)


def test_document_shards_are_balanced(spark, odd_corpus):
    texts = dict(
        collect_sorted_tuples(
            queries.read_table(spark, odd_corpus, "documents"), "doc_id", "text"
        )
    )
    assignments = queries.document_shards(spark, odd_corpus).collect()
    content = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    assert sorted(row[:3] for row in assignments) == [
        (n, len(text) + 8, zlib.crc32(text)) for n, text in content.items()
    ]
    sizes = get_shard_sizes(assignments)
    max_doc_size = max(row.size for row in assignments)
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max_doc_size for shard in range(24)
    )
    rows_by_content = defaultdict(list)
    for row in assignments:
        rows_by_content[content[row.doc_id]].append(row)
    assert all(
        len({row.shard for row in rows}) == 1
        for rows in rows_by_content.values()
        if len(rows) * rows[0].size <= max_doc_size
    )
