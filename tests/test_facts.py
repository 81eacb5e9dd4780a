"""Tests for staging, the hour dimension and the fact table against hand-computed values."""

import hashlib

import pytest
from pyspark.sql.functions import col, max_by, struct

from flagfall.functions.clock import truncate_to_hour
from flagfall.functions.codes import CARD, CASH, FLEX
from flagfall.plans.dimensions import hour_dimension
from flagfall.plans.facts import (
    COLUMN_DEPENDENCIES,
    DEDUP_ORDER,
    TIME_ATTRIBUTES,
    precedence,
    deduplicate_trips,
    build_trip_facts,
)
from flagfall.plans.staging import stage
from flagfall.quality.vendors import compare_reporting_gaps
from flagfall.sources.feeds import GREEN, YELLOW
from tests.builders import (
    make_raw_df,
    make_staged_df,
    make_trip,
    collect_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows, assert_same_tables
from tests.odd_rows import make_edge_case_trips

# Pairs of duplicates. One rule keeps the first, even though a lower-priority rule favors the second.
DEDUP_CASES = [
    ({"month": "2024-02", "passenger_count": 4}, {}),
    ({"passenger_count": 6, "trip_distance": 9.0}, {"passenger_count": None}),
    ({"ratecodeid": 5}, {"trip_distance": 2.5}),
    ({"payment_type": 2}, {"ratecodeid": None}),
    ({"fare_amount": 10.0000000001}, {"payment_type": 2}),
    ({"tip_amount": 9.0}, {"fare_amount": 10.0000000001}),
    ({"total_amount": 12.0000000001}, {"tip_amount": 3.0}),
    ({"extra": 1.0}, {"total_amount": 12.0000000001}),
    ({"airport_fee": 1.0}, {"extra": 2.0}),
    ({"extra": 1.0}, {"airport_fee": 1.0}),
]


def make_dedup_candidates(side):
    return [
        make_trip(f"2024-01-10 08:{index:02d}:00", **pair[side])
        for index, pair in enumerate(DEDUP_CASES)
    ]


def test_feeds_differ_only_in_airport_and_trip_type_columns(spark):
    trip = make_trip(airport_fee=1.75, trip_type=2)
    yellow_df = make_staged_df(spark, [trip])
    green_df = make_staged_df(spark, [trip], GREEN)
    feed_columns = (
        "taxi_type",
        "trip_type_desc",
        "airport_fee",
        "is_airport_trip",
        "calculated_total",
    )
    assert yellow_df.dtypes == green_df.dtypes
    assert collect_sorted_tuples(yellow_df, *feed_columns) == [
        ("yellow", None, 1.75, True, 13.75)
    ]
    assert collect_sorted_tuples(green_df, *feed_columns) == [
        ("green", "Dispatch", None, False, 12.0)
    ]


def test_non_positive_measures_invalidate_trip_but_nulls_do_not(spark):
    measures = (
        "fare_amount",
        "trip_distance",
        "total_amount",
        "passenger_count",
        "minutes",
    )
    trips = [
        make_trip(**{name: value}) for value in (0, -1, None) for name in measures
    ] + [make_trip(minutes=0.99)]
    assert values(make_staged_df(spark, trips), "is_invalid_trip") == [True] * 10 + [
        False
    ] * 5 + [True]


def test_missing_raw_columns_are_treated_as_null(spark):
    staged_df = stage(
        {
            YELLOW: make_raw_df(spark, [make_trip()]).drop(
                "cbd_congestion_fee", "airport_fee"
            )
        }
    )
    assert collect_sorted_tuples(
        staged_df, "cbd_congestion_fee", "airport_fee", "is_airport_trip"
    ) == [(0.0, None, None)]


def test_legacy_gap_adds_charges_instead_of_subtracting(spark):
    gaps_df = compare_reporting_gaps(
        make_staged_df(spark, [make_trip(airport_fee=1.0, total_amount=14.0)])
    )
    assert collect_sorted_tuples(gaps_df, "reporting_gap", "compat_gap") == [(1.0, 6.0)]


def test_fact_row_has_surrogate_key_attributes_and_ratios(spark, zones):
    fact = (
        build_trip_facts(
            make_staged_df(spark, [make_trip(passenger_count=3, dolocationid=77)]),
            zones,
        )
        .head()
        .asDict()
    )
    natural_key = b"2024-01-10 08:00:00-2024-01-10 08:10:00-1-77-2-yellow-10.000000000-12.000000000"
    expected = {
        "trip_id": hashlib.md5(natural_key).hexdigest(),
        "pu_borough": "Hill",
        "pu_zone": "Summit",
        "do_zone": None,
        "time_slot": "morning_rush",
        "day_of_week_name": "Wednesday",
        "revenue_per_mile": 6.0,
        "revenue_per_min": 1.2,
        "tip_rate": 0.2,
        "revenue_per_passenger": 4.0,
    }
    assert {name: fact[name] for name in expected} == expected


def test_dedup_rules_apply_in_priority_order(spark, zones):
    duplicates_df = make_staged_df(
        spark,
        make_dedup_candidates(1) + make_dedup_candidates(0) + make_dedup_candidates(1),
    )
    assert_same_rows(
        build_trip_facts(duplicates_df, zones),
        build_trip_facts(make_staged_df(spark, make_dedup_candidates(0)), zones),
    )


def test_max_by_precedence_matches_deduplication(spark):
    duplicates_df = make_staged_df(
        spark,
        make_dedup_candidates(1) + make_dedup_candidates(0) + make_dedup_candidates(1),
    )
    top_ranked_df = duplicates_df.groupBy("pickup_datetime").agg(
        max_by(struct(*DEDUP_ORDER), precedence()).alias("best")
    )
    assert collect_sorted_tuples(top_ranked_df, "best.*") == collect_sorted_tuples(
        deduplicate_trips(duplicates_df), *DEDUP_ORDER
    )


def test_invalid_or_unpaid_duplicate_does_not_replace_valid_trip(spark, zones):
    duplicates = [
        make_trip(),
        make_trip(month="2024-02", passenger_count=0),
        make_trip(month="2024-03", payment_type=FLEX),
    ]
    staged_df = make_staged_df(spark, duplicates)
    assert values(build_trip_facts(staged_df, zones), "payment_type") == [CARD]
    assert values(
        build_trip_facts(staged_df, zones, payment_types=[FLEX, CARD, CASH]),
        "payment_type",
    ) == [FLEX]


@pytest.fixture(scope="module")
def disputed_rows(spark):
    return make_staged_df(
        spark,
        make_dedup_candidates(1)
        + make_edge_case_trips()
        + make_dedup_candidates(0)
        + make_dedup_candidates(1),
    )


@pytest.fixture(scope="module")
def whole_facts(disputed_rows, zones):
    return build_trip_facts(disputed_rows, zones).toArrow()


@pytest.mark.parametrize(
    "column", ["do_zone", "trip_duration_min", *DEDUP_ORDER, *COLUMN_DEPENDENCIES]
)
def test_projected_column_matches_full_fact_table(
    disputed_rows, whole_facts, zones, column
):
    projected_df = build_trip_facts(disputed_rows, zones, ["trip_id", column])
    assert_same_tables(projected_df.toArrow(), whole_facts.select(["trip_id", column]))


def test_time_attributes_match_hour_dimension_join(disputed_rows, zones):
    facts_df = build_trip_facts(disputed_rows, zones)
    hours_df = hour_dimension(disputed_rows)
    keyed_df = facts_df.select(
        "trip_id", truncate_to_hour(col("pickup_datetime")).alias("hour_timestamp")
    )
    joined_df = keyed_df.join(hours_df, "hour_timestamp", "left")
    assert_same_rows(
        facts_df.select("trip_id", *TIME_ATTRIBUTES),
        joined_df.select("trip_id", *TIME_ATTRIBUTES),
    )
