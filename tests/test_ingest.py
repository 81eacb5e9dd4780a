"""Tests for ingesting monthly trip files and the zone lookup CSV."""

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from flagfall.datasets import Warehouse
from flagfall.quality.landed import (
    audit_landing,
    detect_schema_drift,
    waiting_schema_drift,
)
from flagfall.sources.feeds import GREEN, SOURCE_FILE, YELLOW
from flagfall.sources.landing import month_range
from flagfall.warehouse.ingest import load_landing
from flagfall.warehouse.models import load_zone_list
from tests.builders import (
    data_files,
    file_name,
    make_df,
    write_landing_file,
    make_trip,
    collect_sorted_tuples,
)
from tests.stops import Stopped, stop_before_journal_entry

ZONE_HEADER = "LocationID,Borough,Zone,service_zone\n"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.create(spark, str(tmp_path / "new" / "warehouse"))


def count_rows_per_file(warehouse):
    return dict(warehouse.raw(YELLOW).groupBy(SOURCE_FILE).count().collect())


def test_month_range_spans_years_and_rejects_invalid_end():
    assert month_range("2024-11", "2025-01") == ["2024-11", "2024-12", "2025-01"]
    for end_month in ("2024-10", "2024-13"):
        with pytest.raises(ValueError):
            month_range("2024-11", end_month)


def test_loads_only_published_months_and_is_idempotent(warehouse, landing):
    write_landing_file(
        landing,
        "2024-01",
        [make_trip(), make_trip(), make_trip(None), make_trip("2023-12-31 23:00:00")],
    )
    write_landing_file(landing, "2024-02", [])
    write_landing_file(landing, "2024-03", [make_trip("2024-03-01 08:00:00")], GREEN)
    write_landing_file(landing, "2024-05", [make_trip("2024-05-01 08:00:00")])
    (landing / "raw/yellow/2024/01/stray.parquet").write_text(
        "made up for the test: not a Parquet file"
    )

    loaded_row_counts = load_landing(warehouse, str(landing), as_of="2024-04")
    assert loaded_row_counts == {
        file_name("2024-01"): 4,
        file_name("2024-03", GREEN): 1,
    }
    assert warehouse.raw_tables[YELLOW].table.months() == ["2023-12", "2024-01", None]

    initial_files = data_files(warehouse.folder.path)
    write_landing_file(landing, "2024-01", [make_trip(tip_amount=5.0)])
    assert load_landing(warehouse, str(landing), as_of="2024-04") == {}
    assert data_files(warehouse.folder.path) == initial_files


def test_load_handles_new_and_missing_columns_and_case_and_type_changes(
    warehouse, landing
):
    pickup_data = {YELLOW.pickup_column: [datetime(2024, 1, 5)] * 2}
    original_data = {
        **pickup_data,
        "passenger_count": [1, 2],
        "airport_fee": [0.0, 0.5],
        "extra": [1.0, 1.0],
    }
    write_landing_file(landing, "2024-01", pa.table(original_data))
    load_landing(warehouse, str(landing), as_of="2024-01")
    initial_files = data_files(warehouse.folder.path)

    drifted_data = {
        "Channel": [" App ", None],
        "Airport_fee": [1.0, 1.5],
        "passenger_count": [3.0, 1.5],
        **pickup_data,
    }
    write_landing_file(landing, "2024-02", pa.table(drifted_data))
    load_landing(warehouse, str(landing), as_of="2024-02")

    raw_df = warehouse.raw(YELLOW)
    assert raw_df.columns == [
        YELLOW.pickup_column,
        "passenger_count",
        "airport_fee",
        "extra",
        SOURCE_FILE,
        "channel",
    ]
    assert collect_sorted_tuples(
        raw_df, "airport_fee", "passenger_count", "extra", "channel"
    ) == [
        (0.0, 1, 1.0, None),
        (0.5, 2, 1.0, None),
        (1.0, 3, None, " App "),
        (1.5, None, None, None),
    ]
    assert initial_files < data_files(warehouse.folder.path)


def test_interrupted_load_is_not_committed_and_retry_removes_orphan_rows(
    spark, warehouse, landing
):
    write_landing_file(landing, "2024-01", [make_trip()])
    write_landing_file(
        landing,
        "2024-02",
        [make_trip("2024-02-01 08:00:00"), make_trip("2023-06-01 08:00:00")],
    )
    with pytest.raises(Stopped), stop_before_journal_entry(3):
        load_landing(warehouse, str(landing), as_of="2024-02", files_per_load=1)
    assert count_rows_per_file(warehouse) == {file_name("2024-01"): 1}

    write_landing_file(landing, "2024-02", [make_trip("2024-02-01 08:00:00")])
    assert load_landing(warehouse, str(landing), as_of="2024-02") == {
        file_name("2024-02"): 1
    }
    assert count_rows_per_file(warehouse) == warehouse.raw_tables[YELLOW].files()
    assert spark.read.parquet(warehouse.folder / YELLOW.raw_table).count() == 2


def test_rejects_reserved_partition_column_name(warehouse, landing):
    write_landing_file(landing, "2024-01", pa.table({"load_id": [1]}))
    with pytest.raises(ValueError, match="reserved"):
        load_landing(warehouse, str(landing), as_of="2024-01")


def test_schema_drift_classifies_changes_and_counts_lossy_casts(spark):
    table_schema = StructType.fromDDL(
        "seats bigint, fare double, flag string, _source_file string"
    )
    landed_df = make_df(
        spark,
        "Fare double, seats double, channel string, _source_file string",
        [(1.0, 2.0, None, "a"), (1.0, 1.5, "app", "a"), (None, None, None, "a")],
    )
    assert collect_sorted_tuples(
        detect_schema_drift(table_schema, landed_df).drop(SOURCE_FILE)
    ) == [
        ("channel", "new", None, "string", 1, 0),
        ("fare", "unchanged", "double", "double", 2, 0),
        ("flag", "missing", "string", None, 0, 0),
        ("seats", "retyped", "bigint", "double", 2, 1),
    ]


def test_detects_schema_drift_per_pending_file(warehouse, landing):
    pickup_data = {YELLOW.pickup_column: [datetime(2024, 1, 5)]}
    write_landing_file(
        landing, "2024-01", pa.table({**pickup_data, "passenger_count": [1]})
    )
    load_landing(warehouse, str(landing), as_of="2024-01")
    write_landing_file(
        landing, "2024-02", pa.table({**pickup_data, "passenger_count": [1.5]})
    )
    write_landing_file(
        landing, "2024-03", pa.table({**pickup_data, "channel": ["app"]})
    )
    drift_df = waiting_schema_drift(warehouse, str(landing), "2024-03").filter(
        "drift != 'unchanged'"
    )
    assert collect_sorted_tuples(drift_df, SOURCE_FILE, "column_name", "drift") == [
        (file_name("2024-02"), "passenger_count", "retyped"),
        (file_name("2024-03"), "channel", "new"),
        (file_name("2024-03"), "passenger_count", "missing"),
    ]


def test_landing_audit_matches_rows_one_to_one(warehouse, landing):
    for month in ("2024-01", "2024-02", "2024-03"):
        write_landing_file(
            landing, month, [make_trip(), make_trip(), make_trip(None, extra=1.0)]
        )
    load_landing(warehouse, str(landing), as_of="2024-03")
    write_landing_file(
        landing,
        "2024-02",
        [make_trip(), make_trip(), make_trip(), make_trip(None, mta_tax=1.0)],
    )
    next(landing.glob("raw/yellow/2024/03/*")).unlink()
    write_landing_file(landing, "2024-04", [])
    audit_df = audit_landing(warehouse, str(landing), "2024-05")
    assert collect_sorted_tuples(
        audit_df.filter("taxi_type = 'yellow'").drop("taxi_type")
    ) == [
        (file_name("2024-01"), 3, 3, 0, 0, "loaded"),
        (file_name("2024-02"), 4, 3, 2, 1, "changed"),
        (file_name("2024-03"), 0, 3, 0, 3, "vanished"),
        (file_name("2024-04"), 0, 0, 0, 0, "waiting"),
        (file_name("2024-05"), 0, 0, 0, 0, "not_published"),
    ]


def test_zone_names_are_loaded_verbatim(warehouse, tmp_path):
    csv_body = '1,N/A,"Pier, ""Old"" ",Unknown\n2,null, Côte\\n ,""\n3,Hill,"Two\nlines",Core\n'
    (tmp_path / "zones.csv").write_text(ZONE_HEADER + csv_body, encoding="utf-8")
    assert collect_sorted_tuples(
        load_zone_list(warehouse, str(tmp_path / "zones.csv"))
    ) == [
        (1, "N/A", 'Pier, "Old" ', "Unknown"),
        (2, "null", " Côte\\n ", ""),
        (3, "Hill", "Two\nlines", "Core"),
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (ZONE_HEADER + "1,a,b,c\n1,d,e,f\n", "2 zones with the id 1"),
        (ZONE_HEADER + "one,a,b,c\n", "MALFORMED"),
        (ZONE_HEADER + "1,a,b,c,d\n", "MALFORMED"),
        ("LocationID,Zone,Borough,service_zone\n1,a,b,c\n", "header does not conform"),
    ],
    ids=["repeated id", "id is no number", "too many fields", "swapped columns"],
)
def test_invalid_zone_list_does_not_overwrite_dimension(
    warehouse, zones, tmp_path, text, complaint
):
    warehouse.publish_zones(zones)
    (tmp_path / "zones.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        load_zone_list(warehouse, str(tmp_path / "zones.csv"))
    assert collect_sorted_tuples(warehouse.zones()) == collect_sorted_tuples(zones)
