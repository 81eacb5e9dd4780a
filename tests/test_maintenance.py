"""Test incremental warehouse loads and repairs for correct rows, minimal rewrites, and safe restarts."""

import shutil
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import lit, raise_error

from flagfall.datasets import Warehouse
from flagfall.learning.forecast import demand_forecast
from flagfall.operators.changes import CHANGE_TYPE_COLUMN
from flagfall.plans import marts
from flagfall.plans.dimensions import hour_dimension
from flagfall.plans.facts import build_trip_facts
from flagfall.plans.subtotals import aggregate_subtotals
from flagfall.quality.suite import dq_full_suite
from flagfall.reports.demand import daily_demand_trend, hourly_demand_series
from flagfall.reports.revenue import congestion_fee_impact
from flagfall.sources.feeds import GREEN, YELLOW
from flagfall.sources.stored_table import StoredTable
from flagfall.warehouse.audit import audit_fact_table
from flagfall.warehouse.build import (
    compute_control_totals,
    full_build,
    run_monthly_refresh,
)
from flagfall.warehouse.compaction import compact_warehouse, compact_and_read_facts
from flagfall.warehouse.increments import (
    merge_after_mark,
    merge_new_files,
    refresh_revenue_mart,
    find_missed_late_trips,
)
from flagfall.warehouse.ingest import load_rows
from flagfall.warehouse.models import build_marts, refresh_subtotals, mart_revenue
from flagfall.warehouse.releases import count_column_changes, diff_releases
from flagfall.warehouse.repairs import (
    rebuild_months,
    replace_source_files,
    restate_zones,
)
from tests.builders import (
    data_files,
    make_df,
    write_landing_file,
    make_raw_df,
    make_staged_df,
    make_trip,
    collect_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows, assert_same_tables
from tests.stops import Stopped, run_with_interruptions

# The integer part of the distance identifies the trip; corrections change only the fractional part.
JANUARY_TRIP = make_trip(
    "2024-01-10 08:00:00", trip_distance=1.0, pulocationid=3, dolocationid=3
)
FEBRUARY_TRIP = make_trip("2024-02-10 08:00:00", trip_distance=2.0)
MARCH_TRIP = make_trip("2024-03-10 02:30:00", trip_distance=3.0)
MAY_TRIP = make_trip("2024-05-10 08:00:00", trip_distance=4.0)
UNDATED_TRIP = make_trip(None, trip_distance=5.0, month="2024-05")
HISTORICAL_TRIPS = [
    JANUARY_TRIP,
    FEBRUARY_TRIP,
    {**FEBRUARY_TRIP, "month": "2024-05", "trip_distance": 2.1},
    MARCH_TRIP,
    MAY_TRIP,
    UNDATED_TRIP,
]
STORED_DISTANCES = [1.0, 2.1, 3.0, 4.0, 5.0]

NEW_ROWS = [
    {**FEBRUARY_TRIP, "month": "2024-04", "trip_distance": 2.2},
    {**MARCH_TRIP, "month": "2024-06", "trip_distance": 3.1},
    {**JANUARY_TRIP, "month": "2024-06", "payment_type": 4},
    {**MAY_TRIP, "month": "2024-06", "vendorid": 1, "trip_distance": 6.0},
    make_trip("2024-05-20 08:00:00", month="2024-06", trip_distance=7.0),
    make_trip("2024-06-10 08:00:00", trip_distance=8.0),
    make_trip(None, month="2024-06", vendorid=1, trip_distance=9.0),
]


@pytest.fixture(scope="module")
def built_folder(spark, zones, tmp_path_factory):
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("built")))
    load_rows(warehouse.raw_tables[YELLOW], make_raw_df(spark, HISTORICAL_TRIPS))
    full_build(warehouse, warehouse, zones)
    return warehouse.folder.path


@pytest.fixture
def warehouse(spark, built_folder, tmp_path):
    return Warehouse(spark, shutil.copytree(built_folder, tmp_path / "warehouse"))


@pytest.fixture
def grown(spark, warehouse):
    load_rows(warehouse.raw_tables[YELLOW], make_raw_df(spark, NEW_ROWS))
    return warehouse


def get_trip_distances(warehouse):
    return sorted(values(warehouse.facts(), "trip_distance"))


def get_rewritten_months(table, job):
    files_before = data_files(table.folder.path)
    job()
    return {
        Path(path).parts[0].removeprefix("pickup_month=")
        for path in files_before - data_files(table.folder.path)
    }


def assert_equals_full_build(warehouse):
    assert_same_rows(
        warehouse.facts(), build_trip_facts(warehouse.staged(), warehouse.zones())
    )


def assert_no_missing_or_duplicate_trips(warehouse, lasting=(1, 2, 3, 4, 5)):
    trip_ids = [int(distance) for distance in get_trip_distances(warehouse)]
    assert len(trip_ids) == len(set(trip_ids))
    assert set(lasting) <= set(trip_ids)


def test_merge_new_files_rewrites_only_months_with_corrections(grown):
    assert get_rewritten_months(grown.fact_table, lambda: merge_new_files(grown)) == {
        "2024-03"
    }
    assert get_trip_distances(grown) == [1.0, 2.1, 3.1, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]

    files_before = data_files(grown.folder.path)
    merge_new_files(grown)
    assert data_files(grown.folder.path) == files_before


def test_merge_new_files_matches_full_build_despite_interruptions(grown):
    run_with_interruptions(
        lambda: merge_new_files(grown),
        lambda: assert_no_missing_or_duplicate_trips(grown),
    )
    assert_equals_full_build(grown)


def test_watermark_merge_appends_only_newer_trips_despite_interruptions(grown):
    def merge():
        run_with_interruptions(
            lambda: merge_after_mark(grown),
            lambda: assert_no_missing_or_duplicate_trips(grown),
        )
        merge_after_mark(grown)

    assert get_rewritten_months(grown.fact_table, merge) == set()
    assert get_trip_distances(grown) == [*STORED_DISTANCES, 7.0, 8.0]


def test_trips_excluded_by_watermark_are_reported_with_reason(spark):
    incoming_df = make_staged_df(
        spark, [*NEW_ROWS, make_trip("2024-04-01 08:00:00", trip_distance=10.0)]
    )
    missed_df = find_missed_late_trips(
        make_staged_df(spark, HISTORICAL_TRIPS), incoming_df
    )
    assert sorted(values(missed_df, "reason")) == [
        "at_mark",
        "before_mark",
        "no_pickup",
    ]
    missed_df = find_missed_late_trips(
        make_staged_df(spark, [UNDATED_TRIP]),
        make_staged_df(spark, [JANUARY_TRIP, UNDATED_TRIP]),
    )
    assert collect_sorted_tuples(missed_df, "mark", "reason") == [(None, "no_mark")]


@pytest.mark.parametrize("merge", [merge_new_files, merge_after_mark])
def test_initial_merge_performs_full_load(spark, zones, merge):
    warehouse = Warehouse.create(spark)
    warehouse.publish_zones(zones)
    load_rows(warehouse.raw_tables[GREEN], make_raw_df(spark, HISTORICAL_TRIPS, GREEN))
    merge(warehouse)
    assert get_trip_distances(warehouse) == STORED_DISTANCES


def test_revenue_mart_refreshes_only_months_with_new_paid_rows(grown):
    merge_new_files(grown)
    assert "2024-01" not in get_rewritten_months(
        grown.revenue_mart, lambda: refresh_revenue_mart(grown)
    )
    assert_same_rows(grown.revenue_mart.read(), marts.revenue(grown.facts()))
    assert refresh_revenue_mart(grown) == []


def test_marts_refresh_changed_and_emptied_partitions_without_scanning_others(grown):
    merge_new_files(grown)
    grown.fact_table.replace_months(grown.facts().limit(0), ["2024-02"])
    expected_tables = {
        name: build_mart(grown.facts()).toArrow()
        for name, build_mart in marts.MARTS.items()
    }
    # Corrupt the unchanged partition so that any attempt to read it fails.
    for path in Path(grown.fact_table.folder / "pickup_month=2024-01").rglob(
        "*.parquet"
    ):
        path.write_bytes(b"not Parquet")
    build_marts(grown)
    for name, expected_table in expected_tables.items():
        assert_same_tables(grown.table(name).toArrow(), expected_table)
    assert (
        get_rewritten_months(grown.subtotal_table, lambda: refresh_subtotals(grown))
        == set()
    )


def test_subtotals_match_facts_after_overwrite_with_fewer_months_despite_interruptions(
    warehouse,
):
    warehouse.fact_table.overwrite(warehouse.facts(months=["2024-03", None]))
    run_with_interruptions(lambda: refresh_subtotals(warehouse), lambda: None)
    assert_same_rows(
        refresh_subtotals(warehouse), aggregate_subtotals(warehouse.facts())
    )


def test_rebuild_months_leaves_other_partitions_unchanged_despite_interruptions(grown):
    def rebuild():
        run_with_interruptions(
            lambda: rebuild_months(grown, "2024-03", "2024-05"),
            lambda: assert_no_missing_or_duplicate_trips(grown),
        )

    assert get_rewritten_months(grown.fact_table, rebuild) == {"2024-03", "2024-05"}
    assert get_trip_distances(grown) == [1.0, 2.1, 3.1, 4.0, 5.0, 6.0, 7.0]


def test_audit_flags_months_with_missing_extra_or_stale_trips(grown):
    grown.fact_table.append(
        grown.facts(months=["2024-02"]).withColumn("tip_amount", lit(0.0))
    )
    assert collect_sorted_tuples(audit_fact_table(grown)) == [
        (None, 1, 2, 1, 0, 0, 12.0, 24.0, True),
        ("2024-01", 1, 1, 0, 0, 0, 12.0, 12.0, False),
        ("2024-02", 2, 1, 0, 1, 0, 24.0, 12.0, True),
        ("2024-03", 1, 1, 0, 0, 1, 12.0, 12.0, True),
        ("2024-05", 1, 3, 2, 0, 0, 12.0, 36.0, True),
        ("2024-06", 0, 1, 1, 0, 0, 0.0, 12.0, True),
    ]
    rebuild_months(grown, "2024-02", "2024-06", undated=True)
    assert not any(values(audit_fact_table(grown), "needs_rebuild"))


def test_single_correction_rewrites_one_day_partition_and_skips_merged_loads(
    spark, warehouse
):
    for month, new_trip in (
        ("2024-06", make_trip("2024-03-11 08:00:00")),
        ("2024-07", {**MARCH_TRIP, "trip_distance": 3.1}),
    ):
        # Corrupt the already merged raw files so that any attempt to read them fails.
        for path in Path(warehouse.folder / YELLOW.raw_table).rglob("*.parquet"):
            path.write_bytes(b"not Parquet")
        files_before = data_files(warehouse.fact_table.folder.path)
        load_rows(
            warehouse.raw_tables[YELLOW],
            make_raw_df(spark, [{**new_trip, "month": month}]),
        )
        merge_new_files(warehouse)
    changed_files = files_before ^ data_files(warehouse.fact_table.folder.path)
    assert [str(Path(file_path).parent) for file_path in changed_files] == [
        "pickup_month=2024-03/pickup_day=10"
    ] * 2
    assert get_trip_distances(warehouse) == [1.0, 2.0, 2.1, 3.1, 4.0, 5.0]


@pytest.mark.parametrize(
    "name", ["dim_zones", "mart_zone_demand", "mart_revenue", "fct_trips"]
)
def test_task_failure_during_publish_preserves_existing_table(warehouse, name):
    df = warehouse.table(name)
    original_rows = collect_sorted_tuples(warehouse.table(name))
    with pytest.raises(Exception, match="lost task"):
        warehouse.publish(name, df.union(df.filter(raise_error("lost task").isNull())))
    assert (
        collect_sorted_tuples(warehouse.table(name))
        == collect_sorted_tuples(warehouse.publish(name, df))
        == original_rows
    )
    assert not [
        path
        for path in data_files(warehouse.folder.path)
        if "_draft" in path and "_temporary" not in path
    ]


def test_compaction_preserves_rows_and_merge_progress(spark, warehouse):
    raw_table = warehouse.raw_tables[YELLOW]
    for month_number in range(6, 10):
        load_rows(
            raw_table,
            make_raw_df(
                spark,
                [
                    {
                        **JANUARY_TRIP,
                        "month": f"2024-0{month_number}",
                        "vendorid": month_number,
                    }
                ],
            ),
        )
        if month_number < 8:
            merge_new_files(warehouse)
    assert set(
        collect_sorted_tuples(
            compact_and_read_facts(warehouse), "files_before", "files_after"
        )
    ) == {(1, 1), (3, 1)}
    compact_warehouse(warehouse)
    assert len(data_files(raw_table.table.folder / "pickup_month=2024-01")) == 2
    assert sorted(
        values(warehouse.staged_after(warehouse.merged_loads()), "vendor_id")
    ) == [8, 9]
    merge_new_files(warehouse)
    assert_equals_full_build(warehouse)


def test_quality_checks_and_marts_read_stored_facts_without_rebuilding(
    spark, warehouse
):
    warehouse.fact_table.append(warehouse.facts(months=["2024-01"]))
    warehouse_path = warehouse.folder.path
    files_before = data_files(warehouse.fact_table.folder.path)
    assert values(
        dq_full_suite(spark, warehouse_path, warehouse_path).filter(
            "check_name = 'unique'"
        ),
        "status",
    ) == ["fail"]
    assert (
        sum(values(mart_revenue(spark, warehouse_path, warehouse_path), "total_trips"))
        == len(STORED_DISTANCES) + 1
    )
    assert data_files(warehouse.fact_table.folder.path) == files_before


@pytest.mark.parametrize(
    ("report", "period"),
    [
        (daily_demand_trend, [(date(2024, 3, 1), date(2024, 3, 31))]),
        (demand_forecast, [(date(2024, 2, 1), date(2024, 2, 29)), 28]),
        (congestion_fee_impact, [date(2024, 3, 1), 28]),
    ],
)
def test_period_report_scans_only_required_month_partitions(
    spark, built_folder, report, period
):
    original_scan = StoredTable.scan
    scanned_files = []

    def spy_scan(*args):
        df = original_scan(*args)
        scanned_files.extend(path for path in df.inputFiles() if "pickup_month" in path)
        return df

    with mock.patch.object(StoredTable, "scan", spy_scan):
        assert not report(spark, built_folder, *period).isEmpty()
    assert {Path(path).parts[-3] for path in scanned_files} == {
        "pickup_month=2024-02",
        "pickup_month=2024-03",
    }


def test_diff_releases_compares_by_key_and_column(spark, built_folder, grown):
    full_build(grown, grown, grown.zones().replace("Pier", "Marina"))
    rows = collect_sorted_tuples(diff_releases(Warehouse(spark, built_folder), grown))
    changes = {(model, column): counts for model, column, *counts in rows}
    assert changes["dim_zones", "zone"] == [0, 0, 3, 1]
    assert (
        changes["fct_trips", "trip_distance"]
        == changes["fct_trips", "pu_zone"]
        == [4, 0, 5, 1]
    )
    assert changes["fct_trips", "total_amount"] == [4, 0, 5, 0]
    assert changes["dim_time", "time_slot"] == [2, 0, 5, 0]


def test_count_column_changes_compares_doubles_with_tolerance(spark):
    before_df = make_df(
        spark,
        "key int, value double",
        [(None, 1e12), (1, 0.0), (2, None), (3, None), (4, 1.0), (5, 1.0)],
    )
    after_df = make_df(
        spark,
        "key int, value double",
        [(None, 1e12 + 1), (1, 1e-10), (2, None), (3, 0.0), (4, 1.001)],
    )
    assert collect_sorted_tuples(
        count_column_changes(before_df, after_df, ["key"])
    ) == [("value", 0, 1, 5, 2)]
    assert collect_sorted_tuples(
        count_column_changes(after_df, before_df, ["key"])
    ) == [("value", 1, 0, 5, 2)]


def test_rebuild_months_raises_without_raw_tables(spark, zones):
    warehouse = Warehouse.create(spark)
    warehouse.fact_table.overwrite(
        build_trip_facts(make_staged_df(spark, HISTORICAL_TRIPS), zones)
    )
    with pytest.raises(ValueError, match="no raw tables"):
        rebuild_months(warehouse, "2024-01", "2024-05")
    assert get_trip_distances(warehouse) == STORED_DISTANCES


@pytest.fixture
def editions(spark):
    redelivered_trips = [
        {**MAY_TRIP, "trip_distance": 4.1},
        make_trip("2024-05-11 08:00:00", trip_distance=6.0),
    ]
    return {
        YELLOW: make_raw_df(
            spark,
            [*redelivered_trips, make_trip("2024-06-01 08:00:00", trip_distance=7.0)],
        )
    }


def test_replace_source_files_upserts_deletes_and_restores_superseded_records(
    warehouse, editions
):
    march_files = data_files(warehouse.fact_table.folder / "pickup_month=2024-03")
    changes_df = replace_source_files(warehouse, editions)
    expected = [(2.0, "update"), (4.1, "update"), (5.0, "delete"), (6.0, "insert")]
    assert (
        collect_sorted_tuples(changes_df, "trip_distance", CHANGE_TYPE_COLUMN)
        == expected
    )
    assert (
        data_files(warehouse.fact_table.folder / "pickup_month=2024-03") == march_files
    )
    assert replace_source_files(warehouse, editions).isEmpty()


def test_hour_dimension_reflects_replaced_files_and_hourly_series_counts_all_trips(
    spark, warehouse, editions
):
    replace_source_files(warehouse, editions)
    assert_same_rows(warehouse.hours(), hour_dimension(warehouse.staged()))
    load_rows(
        warehouse.raw_tables[YELLOW],
        make_raw_df(spark, [make_trip("2024-08-01 08:00:00")]),
    )
    merge_new_files(warehouse)
    series_df = hourly_demand_series(spark, warehouse.folder.path).dropna()
    assert sum(values(series_df, "total_trips")) == warehouse.facts().count()


def test_replace_source_files_matches_full_build_despite_interruptions(
    warehouse, editions
):
    run_with_interruptions(
        lambda: replace_source_files(warehouse, editions),
        lambda: assert_no_missing_or_duplicate_trips(warehouse, lasting=(1, 2, 3, 4)),
    )
    assert get_trip_distances(warehouse) == [1.0, 2.0, 3.0, 4.1, 6.0]
    assert warehouse.raw(YELLOW).count() == 5
    assert_equals_full_build(warehouse)


def test_restate_zones_rewrites_only_months_with_renamed_zones(warehouse):
    revised_zones_df = (
        warehouse.zones()
        .replace("Pier", "Marina")
        .withColumn("service_zone", lit("Any"))
    )
    assert get_rewritten_months(
        warehouse.fact_table, lambda: restate_zones(warehouse, revised_zones_df)
    ) == {"2024-01"}
    assert "Marina" in values(warehouse.facts(), "do_zone")
    assert_equals_full_build(warehouse)


def test_monthly_refresh_recovers_from_interruption_before_mart_build(
    warehouse, tmp_path
):
    def merge_and_interrupt(target_warehouse):
        merge_new_files(target_warehouse)
        raise Stopped

    write_landing_file(
        tmp_path / "landing", "2024-06", [make_trip("2024-06-10 08:00:00")] * 2, GREEN
    )
    with pytest.raises(Stopped):
        run_monthly_refresh(
            warehouse,
            str(tmp_path / "landing"),
            "2024-06",
            warehouse.zones(),
            merge_and_interrupt,
        )
    quality_result = run_monthly_refresh(
        warehouse, str(tmp_path / "landing"), "2024-06", warehouse.zones()
    )

    totals = {
        row["model"]: (row["trips"], row["revenue"])
        for row in compute_control_totals(warehouse).collect()
    }
    assert totals["int_trips_unioned"] == (8, 96.0)
    assert {totals[name] for name in ("fct_trips", *marts.MARTS)} == {(6, 72.0)}
    assert quality_result.report.count() == 35
