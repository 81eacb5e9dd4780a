"""Tests for the shuffle and scan volumes of warehouse jobs, and that large-table code paths return the same rows."""

import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from flagfall import session
from flagfall.datasets import REVENUE_MART, Warehouse
from flagfall.operators import joins, sieves
from flagfall.operators.checks import accepted_values, not_null, run_checks, unique
from flagfall.plans import marts
from flagfall.plans.dimensions import hour_dimension
from flagfall.plans.facts import build_trip_facts
from flagfall.plans.subtotals import aggregate_subtotals
from flagfall.quality.suite import check_all, fact_checks
from flagfall.session import overridden
from flagfall.sources import monthly_table, stored_table
from flagfall.sources.feeds import YELLOW
from flagfall.warehouse import build, models, releases
from flagfall.warehouse.audit import audit_fact_table
from flagfall.warehouse.days import deduplicate_trips_by_day
from flagfall.warehouse.increments import (
    merge_after_mark,
    merge_new_files,
    refresh_revenue_mart,
)
from flagfall.warehouse.ingest import load_rows
from flagfall.warehouse.merge import merge_trips
from flagfall.warehouse.models import build_fact_table, build_mart
from flagfall.warehouse.releases import count_column_changes
from flagfall.warehouse.repairs import (
    rebuild_months,
    replace_source_files,
    restate_zones,
)
from tests.builders import (
    data_files,
    make_df,
    make_raw_df,
    make_staged_df,
    make_trip,
    collect_sorted_tuples,
)
from tests.comparison import assert_same_rows
from tests.shuffles import count_scanned_rows, measure_shuffle_bytes

TRIP_COUNT = 12_000


def make_synthetic_trips(month, count):
    """Generate trips on the first two days of a month, with random values to limit compression."""
    rng = random.Random(month)
    month_start = datetime.fromisoformat(f"{month}-01")
    measures = ("trip_distance", "fare_amount", "tip_amount", "total_amount")
    return [
        make_trip(
            str(month_start + timedelta(seconds=offset)),
            **{name: rng.randrange(1, 9000) / 100 for name in measures},
        )
        for offset in rng.sample(range(2 * 86_400), count)
    ]


JANUARY, FEBRUARY, MARCH = (
    make_synthetic_trips(f"2024-0{month}", TRIP_COUNT // 2) for month in (1, 2, 3)
)


@pytest.fixture(scope="module")
def built_folder(spark, zones, tmp_path_factory):
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("built")))
    load_rows(warehouse.raw_tables[YELLOW], make_raw_df(spark, JANUARY + FEBRUARY))
    build_fact_table(warehouse, warehouse, warehouse.publish_zones(zones))
    return warehouse.folder.path


@pytest.fixture
def warehouse(spark, built_folder, tmp_path):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield Warehouse(spark, shutil.copytree(built_folder, tmp_path / "warehouse"))
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_big(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 20_000)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


def assert_equals_full_build(warehouse):
    assert_same_rows(
        warehouse.facts(), build_trip_facts(warehouse.staged(), warehouse.zones())
    )


def test_release_diff_shuffles_full_rows_only_when_changed(spark, warehouse, as_if_big):
    before_df = warehouse.facts()
    is_short = col("trip_distance") < 1
    results = []
    after_df = before_df.withColumn(
        "tip_amount", col("tip_amount") + is_short.cast("double")
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: results.extend(
                collect_sorted_tuples(
                    count_column_changes(before_df, after_df, ["trip_id"])
                )
            ),
        )
        < 70 * TRIP_COUNT
    )
    assert [row for row in results if row[-1]] == [
        ("tip_amount", 0, 0, TRIP_COUNT, before_df.filter(is_short).count())
    ]


@pytest.mark.parametrize("words", [1, sieves.WORDS])
def test_large_and_small_table_diffs_match_with_null_and_duplicate_keys(
    spark, monkeypatch, words
):
    rng = random.Random(0)
    amounts = [None, 0.0, -0.0, 1e-10, 1.0, float("nan")]
    rows_by_release = [
        [(rng.choice([None, *range(300)]), rng.choice(amounts)) for _ in range(400)]
        for _ in range(2)
    ]
    before_df, after_df = (
        make_df(spark, "key int, value double", [*rows, (None, 1.0)])
        for rows in rows_by_release
    )
    expected = collect_sorted_tuples(count_column_changes(before_df, after_df, ["key"]))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sieves, "WORDS", words)
    assert (
        collect_sorted_tuples(count_column_changes(before_df, after_df, ["key"]))
        == expected
    )


def test_large_day_partition_is_split_across_files_and_deduplicated(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(stored_table, "ROWS_PER_FILE", 500)
    load_rows(
        warehouse.raw_tables[YELLOW],
        make_raw_df(spark, [{**trip, "month": "2024-03"} for trip in JANUARY]),
    )
    build_fact_table(warehouse, warehouse, warehouse.zones())
    assert (
        len(
            data_files(
                warehouse.fact_table.folder / "pickup_month=2024-01/pickup_day=01"
            )
        )
        > 1
    )
    assert_equals_full_build(warehouse)


def test_overridden_config_is_restored_when_last_context_exits(spark):
    config_key = "spark.sql.files.openCostInBytes"
    first, second = (overridden(spark, {config_key: "1m"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "1m"
    assert spark.conf.get(config_key, None) is None


def test_replacing_source_files_does_not_shuffle_unchanged_facts_as_full_rows(
    spark, warehouse, as_if_big
):
    late_trip = {**JANUARY[0], "month": "2024-02", "vendorid": 1}
    replacements = {
        YELLOW: make_raw_df(
            spark, [late_trip, {**FEBRUARY[1], "tip_amount": 0.0}, *FEBRUARY[2:]]
        )
    }
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.append(replace_source_files(warehouse, replacements))
        )
        < 140 * TRIP_COUNT
    )
    assert collect_sorted_tuples(results[0], "change_type") == [
        ("delete",),
        ("insert",),
        ("update",),
    ]
    assert_equals_full_build(warehouse)


def test_merge_shuffles_large_batch_once_and_upserts_only_latest_versions(
    spark, warehouse, as_if_big
):
    duplicates = [
        {**trip, "month": month}
        for trip, month in zip(FEBRUARY, ["2024-01", "2024-03"] * 10)
    ]
    batch_df = make_staged_df(spark, MARCH + duplicates)
    zones_df = warehouse.zones()
    assert measure_shuffle_bytes(
        spark, lambda: merge_trips(warehouse.fact_table, batch_df, zones_df)
    ) < 120 * len(MARCH)
    assert_same_rows(
        warehouse.facts(),
        build_trip_facts(warehouse.staged().union(batch_df), zones_df),
    )


def test_compaction_distributes_days_across_tasks_without_shuffling_rows(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(monthly_table, "OPEN_FILES", 2)
    table = Warehouse.create(spark).fact_table
    for predicate in ("trip_id < '8'", "trip_id >= '8'"):
        table.append(warehouse.facts().filter(predicate))
    assert measure_shuffle_bytes(spark, table.compact) < 2 * TRIP_COUNT
    task_ids = [Path(name).name.split("-")[1] for name in data_files(table.folder.path)]
    assert (len(task_ids), len(set(task_ids))) == (4, 2)
    assert_same_rows(table.read(), warehouse.facts())


def test_audit_uses_single_shuffle_of_narrow_rows(spark, warehouse):
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.extend(audit_fact_table(warehouse).collect())
        )
        < 160 * TRIP_COUNT
    )
    assert [(row["expected_trips"], row["needs_rebuild"]) for row in results] == [
        (TRIP_COUNT // 2, False)
    ] * 2


@pytest.fixture
def corrected(spark, warehouse):
    corrections = [
        {**trip, "month": "2024-03", "tip_amount": 0.0}
        for trip in JANUARY[:20] + FEBRUARY[:20]
    ]
    load_rows(warehouse.raw_tables[YELLOW], make_raw_df(spark, corrections))
    return warehouse


def test_merging_corrections_does_not_shuffle_other_trips_in_affected_partitions(
    spark, corrected
):
    assert (
        measure_shuffle_bytes(spark, lambda: merge_new_files(corrected))
        < 5 * TRIP_COUNT
    )
    assert_equals_full_build(corrected)


def test_renaming_zones_does_not_shuffle_trips(spark, warehouse):
    revised_zones_df = warehouse.zones().replace("Summit", "Peak")
    assert (
        measure_shuffle_bytes(spark, lambda: restate_zones(warehouse, revised_zones_df))
        < TRIP_COUNT
    )
    assert_equals_full_build(warehouse)


def test_revenue_mart_refresh_does_not_shuffle_existing_trips(spark, corrected):
    build_mart(corrected, REVENUE_MART, corrected.facts())
    assert (
        measure_shuffle_bytes(spark, lambda: refresh_revenue_mart(corrected))
        < 5 * TRIP_COUNT
    )
    assert_same_rows(corrected.revenue_mart.read(), marts.revenue(corrected.facts()))


def test_checks_shuffle_only_candidate_duplicate_ids(spark, warehouse):
    warehouse.fact_table.append(warehouse.facts().limit(3))
    results = []
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.extend(check_all(warehouse, warehouse).collect())
        )
        < 20 * TRIP_COUNT
    )
    assert [row["failures"] for row in results if row["check_name"] == "unique"] == [3]


def test_build_shuffles_each_trip_once_and_writes_one_file_per_day(spark, warehouse):
    assert (
        measure_shuffle_bytes(
            spark, lambda: build_fact_table(warehouse, warehouse, warehouse.zones())
        )
        < 80 * TRIP_COUNT
    )
    assert len(data_files(warehouse.fact_table.folder.path)) == 4
    assert_equals_full_build(warehouse)


def test_trips_after_watermark_are_shuffled_once(spark, warehouse):
    load_rows(warehouse.raw_tables[YELLOW], make_raw_df(spark, MARCH))
    assert measure_shuffle_bytes(spark, lambda: merge_after_mark(warehouse)) < 80 * len(
        MARCH
    )
    assert_equals_full_build(warehouse)


def test_rebuilt_months_are_shuffled_once(spark, corrected):
    assert (
        measure_shuffle_bytes(
            spark, lambda: rebuild_months(corrected, "2024-01", "2024-02")
        )
        < 80 * TRIP_COUNT
    )
    assert_equals_full_build(corrected)


def test_load_shuffles_only_rows_outside_source_file_month(spark):
    out_of_month_trips = [
        {**trip, "month": "2024-03"} for trip in [*JANUARY[:20], make_trip(None)]
    ]
    raw_table = Warehouse.create(spark).raw_tables[YELLOW]
    raw_df = make_raw_df(
        spark, out_of_month_trips[:10] + MARCH + out_of_month_trips[10:]
    )
    assert measure_shuffle_bytes(spark, lambda: load_rows(raw_table, raw_df)) < 3 * len(
        MARCH
    )
    assert len(data_files(raw_table.table.folder / "pickup_month=2024-01")) == 1
    assert_same_rows(raw_table.read(), raw_df)


def test_merging_new_files_shuffles_packed_rows_and_preserves_outlier_values(
    spark, warehouse
):
    outlier = {
        **MARCH[0],
        "fare_amount": 3679.875,
        "tip_amount": -1.0,
        "pulocationid": -1,
        "passenger_count": None,
    }
    load_rows(
        warehouse.raw_tables[YELLOW], make_raw_df(spark, [outlier, *MARCH, outlier])
    )
    assert measure_shuffle_bytes(spark, lambda: merge_new_files(warehouse)) < 35 * len(
        MARCH
    )
    assert_equals_full_build(warehouse)


def test_large_refresh_does_not_shuffle_hashes_of_unaffected_trips(
    spark, corrected, as_if_big
):
    build_mart(corrected, REVENUE_MART, corrected.facts())
    assert (
        measure_shuffle_bytes(spark, lambda: refresh_revenue_mart(corrected))
        < 5 * TRIP_COUNT
    )
    assert_equals_full_build(corrected)
    assert_same_rows(corrected.revenue_mart.read(), marts.revenue(corrected.facts()))


@pytest.mark.parametrize("months_per_sum", [1, 12])
def test_subtotal_refresh_shuffles_only_for_aggregation(
    spark, warehouse, monkeypatch, months_per_sum
):
    monkeypatch.setattr(models, "MONTHS_PER_SUM", months_per_sum, raising=False)
    aggregation_bytes = measure_shuffle_bytes(
        spark, aggregate_subtotals(warehouse.facts()).collect
    )
    assert (
        measure_shuffle_bytes(spark, lambda: models.refresh_subtotals(warehouse))
        < 1.2 * aggregation_bytes
    )
    assert_same_rows(
        warehouse.subtotal_table.read(), aggregate_subtotals(warehouse.facts())
    )


def test_uniqueness_check_shuffles_less_than_one_full_hash_per_id(spark):
    row_count, results = 400_000, []
    ids_df = spark.range(row_count, numPartitions=2).selectExpr(
        f"md5(string(nullif(id % {row_count - 5}, 0))) AS id"
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: results.extend(run_checks(ids_df, [unique("id")]).collect())
        )
        < 7 * row_count
    )
    assert [row["failures"] for row in results] == [4]


def test_large_merge_does_not_reshuffle_trips_in_new_partitions(
    spark, warehouse, as_if_big
):
    watermark_day_trip = {**make_trip("2024-02-02 23:59:59"), "month": "2024-03"}
    load_rows(
        warehouse.raw_tables[YELLOW], make_raw_df(spark, [watermark_day_trip, *MARCH])
    )
    new_trips_df = deduplicate_trips_by_day(
        warehouse.fact_table, warehouse.staged(months=["2024-03"])
    )
    deduplication_bytes = measure_shuffle_bytes(spark, new_trips_df.collect)
    assert measure_shuffle_bytes(
        spark, lambda: merge_after_mark(warehouse)
    ) < deduplication_bytes + 2 * len(MARCH)
    assert_equals_full_build(warehouse)


def test_stored_ids_use_about_16_bytes_and_are_readable_by_duckdb_and_pyarrow(
    warehouse,
):
    folder = warehouse.fact_table.folder
    files = [folder / name for name in data_files(folder.path)]
    size_query = f"SELECT sum(total_compressed_size) FROM parquet_metadata({files}) WHERE path_in_schema = 'trip_id'"
    assert duckdb.sql(size_query).fetchall()[0][0] < 17.5 * TRIP_COUNT
    expected = collect_sorted_tuples(warehouse.facts())
    assert (
        sorted(duckdb.read_parquet(files, hive_partitioning=False).fetchall())
        == expected
    )
    assert (
        sorted(
            tuple(row.values())
            for row in pq.read_table(files, partitioning=None).to_pylist()
        )
        == expected
    )


def test_full_build_scans_raw_rows_twice_for_facts_and_hour_dimension(
    spark, warehouse, zones, monkeypatch
):
    monkeypatch.setattr(build, "publish_and_validate", lambda *_: None)
    monkeypatch.setattr(stored_table, "ROWS_PER_FILE", 500)
    unpaid_trips = [
        make_trip("2024-03-05 08:00:00", payment_type=None),
        make_trip("2024-03-10 02:30:00", fare_amount=0.0),
    ]
    load_rows(
        warehouse.raw_tables[YELLOW],
        make_raw_df(spark, unpaid_trips + [make_trip(None, month="2024-03")] * 2),
    )
    assert (
        2 * TRIP_COUNT
        < count_scanned_rows(
            spark, lambda: build.full_build(warehouse, warehouse, zones)
        )
        < 2.1 * TRIP_COUNT
    )
    assert (
        len(
            data_files(
                warehouse.fact_table.folder / "pickup_month=2024-01/pickup_day=01"
            )
        )
        > 1
    )
    assert_same_rows(warehouse.hours(), hour_dimension(warehouse.staged()))
    assert_equals_full_build(warehouse)


def test_checks_scan_facts_twice_even_with_duplicate_ids(spark, warehouse):
    warehouse.fact_table.append(warehouse.facts().limit(3))
    checks = fact_checks()
    assert count_scanned_rows(
        spark, run_checks(warehouse.facts(), checks).collect
    ) == 2 * (TRIP_COUNT + 3) + len(checks)


def test_checks_sharing_a_scan_keep_their_own_null_and_duplicate_semantics(spark):
    rows = [
        ("a", 0.0),
        ("a", -0.0),
        ("a", None),
        ("b", float("nan")),
        (None, float("nan")),
        (None, None),
        ("", 1.0),
    ]
    df = make_df(spark, "id string, amount double", rows)
    checks = [
        unique("id"),
        not_null("id"),
        unique("amount"),
        accepted_values("id", ["b"]),
    ]
    expected = [
        ("accepted_values", "id", 2),
        ("not_null", "id", 2),
        ("unique", "amount", 2),
        ("unique", "id", 1),
    ]
    assert (
        collect_sorted_tuples(
            run_checks(df, checks), "check_name", "column_name", "failures"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(run_checks(df.limit(0), checks), "failures") == [(0,)] * 4
    )


def test_release_diff_scans_each_fact_table_twice(
    spark, built_folder, corrected, as_if_big, monkeypatch
):
    monkeypatch.setattr(releases, "MODEL_KEYS", {"fct_trips": ("trip_id",)})
    build_fact_table(corrected, corrected, corrected.zones())
    production = Warehouse(spark, built_folder)
    results = []
    assert (
        count_scanned_rows(
            spark,
            lambda: results.extend(
                collect_sorted_tuples(releases.diff_releases(production, corrected))
            ),
        )
        < 4.1 * TRIP_COUNT
    )
    assert ("fct_trips", "tip_amount", 0, 0, TRIP_COUNT, 40) in results


def test_task_estimate_from_file_size_is_at_least_estimate_from_row_count(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    assert session.estimate_task_count_from_files(
        spark, warehouse.facts()
    ) >= session.estimate_task_count(spark, TRIP_COUNT)


def test_audit_scans_raw_rows_and_facts_once(spark, warehouse):
    assert (
        count_scanned_rows(spark, lambda: audit_fact_table(warehouse).collect())
        < 2.1 * TRIP_COUNT
    )


def test_audit_deduplicates_resent_and_undated_trips_when_days_are_split_across_tasks(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 2000)
    resent_trips = [
        {**trip, "month": "2024-03"}
        for trip in [*JANUARY[:50], make_trip(None, vendorid=None)] * 3
    ]
    load_rows(warehouse.raw_tables[YELLOW], make_raw_df(spark, resent_trips))
    results = collect_sorted_tuples(
        audit_fact_table(warehouse),
        "pickup_month",
        "expected_trips",
        "missing_trips",
        "changed_trips",
    )
    assert results == [
        (None, 1, 1, 0),
        ("2024-01", TRIP_COUNT // 2, 0, 50),
        ("2024-02", TRIP_COUNT // 2, 0, 0),
    ]


def test_audit_without_raw_rows_reports_all_facts_as_surplus(spark, warehouse, zones):
    empty_warehouse = Warehouse.create(spark)
    build_fact_table(
        empty_warehouse, empty_warehouse, empty_warehouse.publish_zones(zones)
    )
    assert (
        collect_sorted_tuples(audit_fact_table(empty_warehouse), "pickup_month") == []
    )
    empty_warehouse.fact_table.append(warehouse.facts(months=["2024-01"]))
    assert collect_sorted_tuples(
        audit_fact_table(empty_warehouse), "expected_trips", "surplus_trips"
    ) == [(0, TRIP_COUNT // 2)]


def test_querying_audit_result_does_not_recompute_it(spark, warehouse):
    audit_df = audit_fact_table(warehouse)
    assert count_scanned_rows(spark, audit_df.filter("needs_rebuild").count) == 0


@pytest.mark.parametrize("few", [0, joins.MAX_BROADCAST_ROWS])
def test_merge_rescans_trips_in_new_partitions_only_to_write_them(
    spark, warehouse, monkeypatch, few
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", few)
    table = warehouse.fact_table
    zones_df = warehouse.zones()
    existing_trips = [
        make_trip("2024-02-20 08:00:00", vendorid=None),
        make_trip(None, month="2024-02"),
    ]
    table.append(build_trip_facts(make_staged_df(spark, existing_trips), zones_df))
    resent_trips = [
        {**trip, "month": month, "tip_amount": 0.0}
        for trip, month in zip(existing_trips, ["2024-01", "2024-03"])
    ]
    batch_df = make_staged_df(
        spark,
        MARCH
        + resent_trips * 2
        + [{**JANUARY[0], "month": "2024-03", "payment_type": None}],
    )
    assert (
        len(MARCH)
        < count_scanned_rows(spark, lambda: merge_trips(table, batch_df, zones_df))
        < 1.1 * len(MARCH)
    )
    all_staged_df = (
        warehouse.staged().union(make_staged_df(spark, existing_trips)).union(batch_df)
    )
    assert_same_rows(warehouse.facts(), build_trip_facts(all_staged_df, zones_df))
    assert table.read().columns == warehouse.facts().columns


@pytest.mark.parametrize(
    "batch",
    [[], [make_trip(payment_type=4)], JANUARY[:3] * 2],
    ids=["empty", "unpaid", "replayed"],
)
def test_batch_without_new_trips_leaves_files_unchanged(spark, warehouse, batch):
    files_before = data_files(warehouse.folder.path)
    merge_trips(warehouse.fact_table, make_staged_df(spark, batch), warehouse.zones())
    assert data_files(warehouse.folder.path) == files_before
