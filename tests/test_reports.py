"""Test report edge cases that generated trips rarely cover, using hand-calculated expected values."""

from datetime import date, datetime

import pytest

from flagfall.operators import joins
from flagfall.plans import marts
from flagfall.plans.dimensions import hour_dimension
from flagfall.plans.facts import build_trip_facts
from flagfall.privacy.masking import drop_zone_columns, pseudonymize
from flagfall.privacy.release import compute_k_anonymous_counts
from flagfall.privacy.risk import compute_anonymity_set_sizes, find_weekly_patterns
from flagfall.quality.duplicates import find_duplicate_submissions
from flagfall.quality.files import compute_row_funnel
from flagfall.quality.refunds import match_refunds, compute_revenue_after_refunds
from flagfall.quality.vendors import find_vendor_outages
from flagfall.quality.zones import diff_zone_versions
from flagfall.reports.demand import compute_daily_trend, build_hourly_series
from flagfall.reports.earnings import top_zones
from flagfall.reports.revenue import (
    compute_borough_growth,
    compute_fee_impact,
    compare_revenue_policies,
)
from flagfall.reports.routes import find_fare_outliers
from tests.builders import (
    file_name,
    make_df,
    make_reversal,
    make_staged_df,
    make_trip,
    collect_sorted_tuples,
)


@pytest.fixture
def facts_of(spark, zones):
    return lambda trips: build_trip_facts(make_staged_df(spark, trips), zones)


def test_null_airport_fee_is_excluded_from_airport_and_standard_averages(facts_of):
    trips = [
        make_trip(airport_fee=fee, total_amount=total)
        for fee, total in ((1.75, 60.0), (0.0, 10.0), (None, 20.0))
    ]
    metric_columns = (
        "avg_fare",
        "airport_revenue",
        "avg_airport_fare",
        "avg_standard_fare",
        "airport_trip_share",
    )
    assert collect_sorted_tuples(marts.revenue(facts_of(trips)), *metric_columns) == [
        (30.0, 60.0, 60.0, 10.0, 1 / 3)
    ]


def test_zones_tied_to_six_decimals_are_ranked_by_name(facts_of):
    totals = {1: 12.0000001, 2: 12.0}
    tied_trips = [
        make_trip(pulocationid=zone, total_amount=totals[zone], vendorid=vendor)
        for zone in totals
        for vendor in (1, 2)
    ]
    ranked_df = top_zones(
        facts_of([*tied_trips, make_trip(pulocationid=3, total_amount=99.0)]),
        min_trips=2,
    )
    assert collect_sorted_tuples(ranked_df, "place", "pu_zone") == [
        (1, "Slope"),
        (2, "Summit"),
    ]


def test_growth_ratio_is_null_when_comparison_month_is_missing(facts_of):
    totals = {"2024-01": 10.0, "2024-03": 30.0, "2024-12": 20.0, "2025-01": 40.0}
    growth_df = compute_borough_growth(
        facts_of(
            [
                make_trip(f"{month}-05 08:00:00", total_amount=totals[month])
                for month in totals
            ]
        )
    )
    assert collect_sorted_tuples(
        growth_df, "year", "month", "month_ratio", "year_ratio", "year_to_date"
    ) == [
        (2024, 1, None, None, 10.0),
        (2024, 3, None, None, 40.0),
        (2024, 12, None, None, 60.0),
        (2025, 1, 2.0, 4.0, 40.0),
    ]


def test_fare_outliers_must_exceed_twice_the_lower_median(facts_of):
    fares = (8.0, 9.0, 10.0, 19.0, 20.0, 21.0)
    outliers_df = find_fare_outliers(
        facts_of([make_trip(fare_amount=fare) for fare in fares])
    )
    assert collect_sorted_tuples(
        outliers_df, "fare_amount", "peer_trips", "median_fare"
    ) == [(21.0, 6, 10.0)]


def test_skipped_week_ends_streak(facts_of):
    mondays = ("01-01", "01-08", "01-22", "01-29", "02-05")
    trips = [make_trip(f"2024-{day} 08:29:59") for day in mondays] + [
        make_trip("2024-01-15 08:30:00")
    ]
    patterns_df = find_weekly_patterns(facts_of(trips))
    assert collect_sorted_tuples(
        patterns_df, "start_minute", "weeks_seen", "longest_streak"
    ) == [(8 * 60 + 15, 5, 3)]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [joins.MAX_BROADCAST_BYTES, 0],
    ids=["few reversals", "many reversals"],
)
def test_refunds_cancel_only_charges_with_same_trip_and_amount(
    spark, facts_of, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    refunded_once = make_trip(vendorid=None)
    refunded_twice = make_trip(vendorid=1)
    half_refunded = make_trip(vendorid=2)
    rows = [
        refunded_once,
        make_reversal(refunded_once),
        refunded_twice,
        *[make_reversal(refunded_twice)] * 2,
        half_refunded,
        make_reversal(half_refunded, total_amount=-6.0),
    ]
    staged_df = make_staged_df(spark, rows)
    assert collect_sorted_tuples(
        match_refunds(staged_df), "vendor_id", "status", "is_in_revenue"
    ) == [
        (None, "matched", True),
        (1, "unbalanced", True),
        (2, "orphan", False),
    ]
    assert collect_sorted_tuples(
        compute_revenue_after_refunds(facts_of(rows), staged_df)
    ) == [("yellow", "2024-01", 3, 36.0, 2, 24.0, 12.0)]


def test_outage_detection_ignores_late_rows_and_low_volume_vendors(spark):
    boundary_trips = [make_trip(f"2024-01-{day} 08:00:00") for day in ("01", "10")]
    rows = [
        *boundary_trips * 10,
        make_trip("2024-01-05 08:00:00", month="2024-02"),
        *[{**trip, "vendorid": 6} for trip in boundary_trips],
    ]
    outages_df = find_vendor_outages(make_staged_df(spark, rows))
    assert collect_sorted_tuples(outages_df) == [
        ("yellow", 2, date(2024, 1, 2), date(2024, 1, 9), 8, 16.0)
    ]


def test_ongoing_outage_extends_to_latest_date_across_vendors(spark):
    rows = [
        *[make_trip("2024-01-10 08:00:00")] * 20,
        make_trip("2024-01-31 08:00:00", vendorid=1),
    ]
    outages_df = find_vendor_outages(make_staged_df(spark, rows))
    assert collect_sorted_tuples(outages_df) == [
        ("yellow", 2, date(2024, 1, 11), date(2024, 1, 31), 21, 420.0)
    ]


def test_fee_impact_uses_max_fee_across_duplicates_and_exact_period_boundaries(
    spark, zones
):
    charged_trip = make_trip("2025-01-05 00:00:00", cbd_congestion_fee=0.75)
    rows = [
        make_trip("2024-11-09 23:59:59"),
        make_trip("2024-11-10 00:00:00"),
        make_trip("2025-01-04 23:59:59", trip_distance=4.0, total_amount=20.0),
        charged_trip,
        {
            **charged_trip,
            "month": "2025-02",
            "cbd_congestion_fee": None,
            "trip_distance": 1.0,
        },
        {**charged_trip, "payment_type": 3, "cbd_congestion_fee": 9.0},
        make_trip("2025-02-01 08:00:00", pulocationid=99),
        make_trip("2025-03-02 00:00:00"),
    ]
    assert collect_sorted_tuples(
        compute_fee_impact(make_staged_df(spark, rows), zones)
    ) == [
        ("Hill", "after", 1, 1, 0.75, 12.0, 6.0),
        ("Hill", "before", 2, 0, 0.0, 16.0, 18.0),
    ]


def test_trip_submitted_as_flex_and_card_counts_once_per_policy(spark):
    rows = [
        make_trip(),
        make_trip(payment_type=0),
        make_trip(payment_type=0, total_amount=30.0),
        make_trip(payment_type=None, vendorid=1),
    ]
    rows.append(make_trip(None, payment_type=0, total_amount=None))
    assert collect_sorted_tuples(
        compare_revenue_policies(make_staged_df(spark, rows), [1, 2], [0])
    ) == [
        ("yellow", None, 0, 0.0, 1, 0.0),
        ("yellow", "2024-01", 1, 12.0, 2, 42.0),
    ]


def test_coarser_granularity_leaves_fewer_uniquely_identifiable_trips(zones, facts_of):
    trips = [
        make_trip(),
        make_trip("2024-01-10 08:00:59"),
        make_trip("2024-01-10 08:01:00", pulocationid=2),
    ]
    anonymity_df = compute_anonymity_set_sizes(
        facts_of([*trips, make_trip("2024-01-10 09:00:00"), make_trip(None)]), zones
    )
    assert collect_sorted_tuples(anonymity_df) == [
        ("borough", "day", 1, 4, 0, 4, 0.0),
        ("borough", "hour", 2, 3, 1, 4, 0.25),
        ("borough", "minute", 3, 2, 2, 4, 0.5),
        ("zone", "day", 2, 3, 1, 4, 0.25),
        ("zone", "hour", 3, 2, 2, 4, 0.5),
        ("zone", "minute", 3, 2, 2, 4, 0.5),
    ]


def test_daily_trend_uses_history_before_start_date(facts_of):
    trips_per_day = {
        "01-01": 4,
        "01-02": 4,
        "01-03": 4,
        "01-29": 3,
        "01-30": 2,
        "02-01": 2,
    }
    trips = [
        make_trip(f"2024-{day} 08:0{minute}:00")
        for day, count in trips_per_day.items()
        for minute in range(count)
    ]
    trend_df = compute_daily_trend(
        facts_of(trips), date(2024, 1, 29), date(2024, 2, 1)
    ).filter("taxi_type = 'yellow'")
    assert [row[2:] for row in collect_sorted_tuples(trend_df)] == [
        (3, 3 / 7, 1.0, "surge"),
        (2, 5 / 7, 1.0, "normal"),
        (0, 5 / 7, 1.0, "slump"),
        (2, 1.0, 0.0, "no_history"),
    ]


def test_funnel_accounts_for_all_rows_and_exact_duplicates_are_distinguished_from_variants(
    spark,
):
    rows = [
        make_trip(),
        make_trip(),
        make_trip(month="2024-02"),
        make_trip(trip_distance=0.0),
        make_trip(payment_type=None),
    ]
    staged_df = make_staged_df(spark, rows)
    assert [
        row[1:] for row in collect_sorted_tuples(compute_row_funnel(staged_df))
    ] == [
        (file_name("2024-01"), 4, 1, 1, 2, 0, None),
        (file_name("2024-02"), 1, 0, 0, 0, 1, 12.0),
    ]
    duplicates = [
        row[4:] for row in collect_sorted_tuples(find_duplicate_submissions(staged_df))
    ]
    assert duplicates == [(5, 3, 2, file_name("2024-01"), file_name("2024-02"))]


def test_trip_within_changed_zone_counts_once(spark, zones, facts_of):
    revised_rows = [
        (1, "Hill", "Summit ", "Core"),
        (2, "Hill", "Slope", "Core"),
        (4, "Shore", "Dune", "Outer"),
    ]
    revised_zones_df = make_df(
        spark,
        "location_id bigint, borough string, zone string, service_zone string",
        revised_rows,
    )
    changes_df = diff_zone_versions(
        zones,
        revised_zones_df,
        facts_of([make_trip(dolocationid=1), make_trip(dolocationid=4)]),
    )
    expected = [("delete", 3, 0), ("insert", 4, 1), ("update", 1, 2)]
    assert (
        collect_sorted_tuples(changes_df, "change_type", "location_id", "total_trips")
        == expected
    )


def test_hourly_series_keeps_hours_with_only_rejected_trips(spark, facts_of):
    rows = [
        make_trip(),
        make_trip("2024-01-10 08:59:59"),
        make_trip("2024-01-13 03:00:00", payment_type=4),
        make_trip(None),
    ]
    series_df = build_hourly_series(
        hour_dimension(make_staged_df(spark, rows)), facts_of(rows)
    )
    assert collect_sorted_tuples(
        series_df,
        "hour_timestamp",
        "time_slot",
        "is_weekend",
        "total_trips",
        "gross_revenue",
    ) == [
        (datetime(2024, 1, 10, 8), "morning_rush", False, 2, 24.0),
        (datetime(2024, 1, 13, 3), "overnight", True, 0, 0.0),
    ]


def test_small_groups_are_generalized_until_k_anonymous(facts_of):
    same_zone = [make_trip(), make_trip(vendorid=1)]
    same_borough = [make_trip(pulocationid=2), make_trip(dolocationid=1)]
    same_month = [make_trip("2024-01-11 08:00:00"), make_trip("2024-01-12 08:00:00")]
    counts_df = compute_k_anonymous_counts(
        facts_of([*same_zone, *same_borough, *same_month, make_trip(pulocationid=3)]),
        min_crowd=2,
    )
    assert collect_sorted_tuples(counts_df) == [
        ("borough_hour", datetime(2024, 1, 10, 8), "Hill", "Hill", None, None, 2),
        ("borough_month", datetime(2024, 1, 1), "Hill", "Hill", None, None, 2),
        ("withheld", None, None, None, None, None, 1),
        ("zone_hour", datetime(2024, 1, 10, 8), "Hill", "Hill", 1, 2, 2),
    ]


def test_masking_drops_zone_columns_and_rejects_unknown_column(facts_of):
    facts_df = facts_of([make_trip()])
    leaked_columns = [
        name
        for name in drop_zone_columns(facts_df).columns
        if name.endswith(("zone", "location_id", "trip_id"))
    ]
    assert leaked_columns == []
    with pytest.raises(ValueError, match="pickup_time"):
        pseudonymize(facts_df, ["pickup_time"])
