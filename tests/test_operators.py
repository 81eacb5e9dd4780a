"""Test generic operators against brute-force results on random rows with many ties, nulls and one hot key."""

import hashlib
import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta

import pytest
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from flagfall.operators import timelines
from flagfall.operators.changes import diff_rows
from flagfall.operators.components import connected_components
from flagfall.operators.evolution import align_to_schema, widen_schema
from flagfall.operators.order_statistics import (
    continuous_medians,
    discrete_medians,
    stratified_hash_sample,
)
from flagfall.operators.proximity import (
    SQUARE_CELLS,
    cluster_by_proximity,
    prune_isolated_points,
)
from flagfall.operators.ranking import rank_descending
from flagfall.operators.timelines import (
    compute_daily_peak_overlap,
    compute_time_to_next_event,
)
from tests.builders import make_df, collect_sorted_tuples


def group_pairs(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged_component = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged_component, merged_component))
    return component_by_node


@pytest.mark.parametrize("medians", [discrete_medians, continuous_medians])
def test_medians_are_exact(spark, medians):
    rng = random.Random(2)
    rows = [("hot", round(rng.gauss(5, 0.01), 4)) for _ in range(1000)]
    rows += [
        (f"small {size}", rng.uniform(-50, 50))
        for size in range(1, 9)
        for _ in range(size)
    ]
    rows += [
        (None, 1.0),
        (None, 1e12),
        (None, None),
        ("tied", 0.0),
        ("tied", 0.0),
        ("tied", 3.0),
        ("tied", 3.0),
    ]
    counts_df = (
        make_df(spark, "key string, value double", rows).groupBy("key", "value").count()
    )

    result_df = medians(counts_df, ["key"], "value").select(
        "key", "size", "lower_median", "median"
    )

    groups = group_pairs(row for row in rows if row[1] is not None)
    expected = {
        (key, len(group), statistics.median_low(group), statistics.median(group))
        for key, group in groups.items()
    }
    assert set(result_df.collect()) == expected


@pytest.mark.parametrize("one_in", [1, 7, 100])
def test_stratified_hash_sample_returns_exact_size_per_stratum(spark, one_in):
    sizes = {"hot": 3000, "even": 700, "single": 1, None: 101}
    rows = [
        (key, hashlib.md5(f"{key}{n}".encode()).hexdigest())
        for key, size in sizes.items()
        for n in range(size)
    ]

    result_df = stratified_hash_sample(
        make_df(spark, "key string, digest string", rows), ["key"], "digest", one_in
    )

    expected = []
    for key, digests in group_pairs(rows).items():
        sample_size = math.ceil(len(digests) / one_in)
        expected += [
            (key, digest, len(digests) / sample_size)
            for digest in sorted(digests)[:sample_size]
        ]
    assert Counter(result_df.collect()) == Counter(expected)


def test_connected_components_handles_chain_star_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(chain),
        *[(299, leaf) for leaf in range(200, 299)],
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]

    result_df = connected_components(
        make_df(spark, "node bigint, peer bigint", [*edges, (7, None)])
    )

    component_by_node = find_connected_components(itertools.chain(*edges), edges)
    assert collect_sorted_tuples(result_df) == sorted(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )


def test_connected_components_converges_on_long_chain(spark):
    result_df = connected_components(
        spark.range(1, 5000).selectExpr("id AS node", "id - 1 AS peer")
    )
    assert collect_sorted_tuples(result_df.groupBy("component").count()) == [(0, 4999)]


def test_proximity_clusters_match_pairwise_comparison(spark):
    rng, max_distance = random.Random(4), 10
    tile_boundary = max_distance * SQUARE_CELLS
    random_points = {
        (
            rng.choice(["a", None]),
            tile_boundary + rng.randint(-90, 90),
            rng.randint(0, 180),
        )
        for _ in range(500)
    }
    points_at_threshold = {
        ("b", tile_boundary + step * max_distance, 500 - step * max_distance)
        for step in range(-3, 4)
    }
    points_beyond_threshold = {
        ("c", 0, 0),
        ("c", max_distance + 1, 0),
        ("c", 0, max_distance + 1),
    }
    points = random_points | points_at_threshold | points_beyond_threshold

    label = concat_ws("/", "x", "y")
    result_df = cluster_by_proximity(
        make_df(spark, "key string, x bigint, y bigint", points),
        ["key"],
        max_distance,
        label,
    )

    def are_neighbours(left, right):
        return (
            left[0] == right[0]
            and max(abs(left[1] - right[1]), abs(left[2] - right[2])) <= max_distance
        )

    cluster_by_point = find_connected_components(
        points,
        [pair for pair in itertools.combinations(points, 2) if are_neighbours(*pair)],
    )
    expected = [
        (*point, "{}/{}".format(*min(member[1:] for member in cluster)), len(cluster))
        for point, cluster in cluster_by_point.items()
        if len(cluster) > 1
    ]
    assert Counter(
        result_df.select("key", "x", "y", "cluster_label", "cluster_size").collect()
    ) == Counter(expected)


def test_prune_isolated_points_keeps_all_points_with_neighbours(spark):
    max_distance, offsets = 3, range(-3, 4)
    shifts = [
        (x, dx, dy)
        for x in range(10, 16)
        for dx in offsets
        for dy in offsets
        if dx or dy
    ]
    paired_points = [
        point
        for key, (x, dx, dy) in enumerate(shifts)
        for point in ((key, x, 20), (key, x + dx, 20 + dy))
    ]
    isolated_points = [(None, 10, 20), (None, 10, 20), (None, 30, 20), (-1, 10, 21)]
    result_df = prune_isolated_points(
        make_df(spark, "key int, x bigint, y bigint", paired_points + isolated_points),
        ["key"],
        max_distance,
    )
    assert collect_sorted_tuples(result_df) == sorted(paired_points)


@pytest.mark.parametrize("steps", [3, 3600])
def test_time_to_next_event_uses_strictly_later_targets_within_horizon(
    spark, monkeypatch, steps
):
    monkeypatch.setattr(timelines, "STEPS_PER_HORIZON", steps)
    rng, horizon = random.Random(5), 20
    events = [
        (rng.choice("aab"), rng.randrange(600), rng.random() < 0.1) for _ in range(600)
    ]
    events += [
        ("c", 19, False),
        ("c", 20, False),
        ("c", 40, True),
        ("c", 40, False),
        ("d", 5, False),
    ]

    result_df = compute_time_to_next_event(
        make_df(spark, "key string, tick bigint, is_target boolean", events),
        "key",
        horizon,
    )

    target_ticks = group_pairs(
        (key, tick) for key, tick, is_target in events if is_target
    )
    source_counts = Counter(
        (key, tick) for key, tick, is_target in events if not is_target
    )
    expected = [
        (
            key,
            tick,
            count,
            min(
                (
                    target_tick - tick
                    for target_tick in target_ticks[key]
                    if 0 < target_tick - tick <= horizon
                ),
                default=None,
            ),
        )
        for (key, tick), count in source_counts.items()
    ]
    assert Counter(result_df.collect()) == Counter(expected)


def test_daily_peak_overlap_matches_brute_force(spark):
    rng = random.Random(6)
    base_time = datetime(2024, 3, 5)
    step = timedelta(minutes=90)
    intervals = []
    for _ in range(150):
        start = base_time + rng.randrange(300) * step
        intervals.append(
            (rng.choice("aab"), start, start + rng.choice([1, 2, 5, 40]) * step)
        )

    intervals_df = make_df(
        spark, "key string, start timestamp_ntz, end timestamp_ntz", intervals
    )
    result_df = compute_daily_peak_overlap(intervals_df, "key", "start", "end")

    expected = []
    for (key, day), starts in group_pairs(
        ((key, start.date()), start) for key, start, _ in intervals
    ).items():
        timestamps = sorted([datetime.combine(day, time()), *starts])
        overlap_counts = [
            sum(
                interval_key == key and start <= ts < end
                for interval_key, start, end in intervals
            )
            for ts in timestamps
        ]
        expected.append(
            (
                key,
                day,
                len(starts),
                max(overlap_counts),
                timestamps[overlap_counts.index(max(overlap_counts))],
            )
        )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_rank_descending_ranks_ties_equally_and_preserves_nulls(spark):
    df = make_df(spark, "value double", [(3.0,), (None,), (1.0,), (3.0,)])
    assert collect_sorted_tuples(df, "value", rank_descending(col("value"))) == [
        (None, None),
        (1.0, 3),
        (3.0, 1),
        (3.0, 1),
    ]


def test_diff_rows_uses_null_safe_equality(spark):
    before_df = make_df(
        spark, "id int, text string", [(1, None), (2, None), (3, "gone")]
    )
    after_df = make_df(
        spark, "id int, text string", [(1, None), (2, "filled"), (4, None)]
    )
    expected = [(2, "filled", "update"), (3, "gone", "delete"), (4, None, "insert")]
    assert collect_sorted_tuples(diff_rows(before_df, after_df, "id")) == expected


def test_align_to_schema_returns_null_for_lossy_casts(spark):
    seat_counts = (2.0, 1.5, 2.0**63, -1e300, None)
    df = make_df(
        spark,
        "`Seats.Taken` double, unwanted int",
        [(seats, 0) for seats in seat_counts],
    )
    aligned_df = align_to_schema(
        df, StructType.fromDDL("absent string, `seats.taken` bigint")
    )
    assert aligned_df.dtypes == [("absent", "string"), ("seats.taken", "bigint")]
    assert aligned_df.collect() == [(None, 2), *[(None, None)] * 4]


def test_align_to_schema_preserves_wall_clock_time_when_casting_to_ntz(spark):
    timestamps_df = spark.sql("SELECT TIMESTAMP '2024-03-10 02:30:00Z' AS at")
    assert align_to_schema(
        timestamps_df, StructType.fromDDL("at timestamp_ntz")
    ).head() == (
        datetime(2024, 3, 10, 2, 30),
    )


@pytest.mark.usefixtures("spark")
def test_widen_schema_adds_columns_and_preserves_existing_types():
    table_schema, incoming_schema, declared_schema = map(
        StructType.fromDDL, ["a bigint", "Novel float, A double, b double", "b bigint"]
    )
    assert widen_schema(
        table_schema, [incoming_schema], declared_schema
    ) == StructType.fromDDL("a bigint, novel float, b bigint")
    with pytest.raises(ValueError, match="differ only in case"):
        widen_schema(
            table_schema,
            [StructType.fromDDL("fee double, Fee double")],
            declared_schema,
        )
