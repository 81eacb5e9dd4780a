"""Tests that approximate results stay within their stated error bounds."""

import math

from pyspark.sql.functions import col

from flagfall.datasets import Extract
from flagfall.definitions import expand_sql_references
from flagfall.reports.earnings import (
    QUANTILE_ACCURACY,
    QUANTILES,
    approx_revenue_per_mile_quantiles,
)
from flagfall.reports.routes import (
    COVERAGE_TABLE,
    approx_service_coverage,
    estimate_coverage,
    build_coverage_sketches,
)
from tests.builders import collect_sorted_tuples
from tests.comparison import fetch_sql_rows

ORDERED_RATIOS_SQL = """
SELECT pu_borough, pu_zone, time_slot, list(revenue_per_mile ORDER BY revenue_per_mile)
FROM $fct_trips WHERE revenue_per_mile IS NOT NULL GROUP BY ALL
"""

SERVED_TRIPS_SQL = """
SELECT
    taxi_type, strftime(pickup_datetime, '%Y-%m'), pu_location_id, do_location_id, date_trunc('hour', pickup_datetime)
FROM $keyed_rows WHERE is_paid AND pickup_datetime IS NOT NULL AND pu_location_id + do_location_id IS NOT NULL
"""


def assert_estimates(row, trips):
    routes = {(origin, destination) for *_, origin, destination, _ in trips}
    zone_hours = {(origin, hour) for *_, origin, _, hour in trips}
    assert row["row_count"] == len(trips)
    assert math.isclose(row["approx_routes"], len(routes), rel_tol=0.03)
    assert math.isclose(row["approx_zone_hours"], len(zone_hours), rel_tol=0.03)


def test_quantiles_are_within_rank_error_bounds(spark, odd_extract):
    exact = {
        tuple(key): ratios
        for *key, ratios in fetch_sql_rows(
            odd_extract, expand_sql_references(ORDERED_RATIOS_SQL)
        )
    }
    estimates = {
        row[:3]: row
        for row in approx_revenue_per_mile_quantiles(spark, odd_extract).collect()
    }
    assert estimates.keys() == exact.keys()
    for key, ratios in exact.items():
        count = len(ratios)
        rank_error = 1 / QUANTILE_ACCURACY
        assert estimates[key]["total_trips"] == count
        for name, q in QUANTILES.items():
            low = max(1, math.floor((q - rank_error) * count))
            high = min(count, math.ceil((q + rank_error) * count) + 1)
            assert ratios[low - 1] <= estimates[key][name] <= ratios[high - 1]


def test_estimates_coverage_by_month_feed_and_stored_range(
    spark, odd_extract, tmp_path
):
    trips = fetch_sql_rows(odd_extract, expand_sql_references(SERVED_TRIPS_SQL))
    estimates = {
        row[:2]: row
        for row in approx_service_coverage(spark, odd_extract, str(tmp_path)).collect()
    }
    assert estimates.keys() == {row[:2] for row in trips} | {
        ("yellow", "all"),
        ("green", "all"),
        ("all", "all"),
    }
    for (feed, month), row in estimates.items():
        assert_estimates(
            row,
            [
                trip
                for trip in trips
                if feed in (trip[0], "all") and month in (trip[1], "all")
            ],
        )

    sketches_df = spark.read.parquet(str(tmp_path / COVERAGE_TABLE))
    spring_df = sketches_df.filter(col("pickup_month").between("2024-03", "2024-05"))
    total_row = estimate_coverage(spring_df).filter("taxi_type = 'all'").head()
    assert_estimates(
        total_row, [trip for trip in trips if "2024-03" <= trip[1] <= "2024-05"]
    )


def test_duplicate_rows_do_not_change_coverage(spark, sample_extract):
    staged_df = Extract(spark, sample_extract).staged()
    estimates = [
        estimate_coverage(build_coverage_sketches(df)).drop("row_count")
        for df in (staged_df, staged_df.union(staged_df))
    ]
    assert collect_sorted_tuples(estimates[0]) == collect_sorted_tuples(estimates[1])
