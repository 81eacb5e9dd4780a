"""Test the physical plan properties that determine whether a job scales to 1000x the data."""

import io
import re
from contextlib import redirect_stdout
from unittest import mock

import pytest

from flagfall.datasets import Extract, Warehouse
from flagfall.operators import joins
from flagfall.plans.dimensions import with_zone_names
from flagfall.reports.demand import daily_demand_trend
from flagfall.sources.feeds import YELLOW
from flagfall.warehouse.ingest import load_rows
from tests.builders import make_raw_df, make_trip
from tests.comparison import assert_same_rows


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df):
    """Return the physical plan's operator names, with children before their parents."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def get_scan_details(df, label):
    return " ".join(re.findall(rf"^{label}: (.*)", get_query_plan(df), re.MULTILINE))


@pytest.fixture
def extract(spark, sample_extract):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield Extract(spark, sample_extract)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_staging_does_not_shuffle(extract):
    assert "Exchange" not in get_plan_operators(extract.staged())


def test_facts_use_single_shuffle_with_map_side_deduplication(extract):
    operators = get_plan_operators(extract.facts())
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "WindowGroupLimit"
    assert operators.count("BroadcastHashJoin") == 2


def test_columns_derived_from_trip_key_do_not_require_sort(extract):
    assert "Sort" not in get_plan_operators(
        extract.facts("pu_borough", "time_slot", "trip_duration_min")
    )


def test_unused_charge_columns_are_pruned(extract):
    assert "tolls_amount" in get_scan_details(
        extract.facts("reporting_gap"), "ReadSchema"
    )
    assert "tolls_amount" not in get_scan_details(
        extract.facts("revenue_per_mile"), "ReadSchema"
    )


def test_filters_are_pushed_down_through_deduplication(spark, sample_extract):
    pushed_filters = get_scan_details(
        daily_demand_trend(spark, sample_extract), "PushedFilters"
    )
    assert "In(payment_type" in pushed_filters
    assert "GreaterThanOrEqual(tpep_pickup_datetime" in pushed_filters


def test_month_and_load_filters_prune_partitions(spark):
    raw_table = Warehouse.create(spark).raw_tables[YELLOW]
    load_rows(
        raw_table, make_raw_df(spark, [make_trip(), make_trip("2024-02-01 08:00:00")])
    )
    january_df = raw_table.read(["2024-01", None])
    assert ["pickup_month=2024-01" in path for path in january_df.inputFiles()] == [
        True
    ]
    assert "load_id" in get_scan_details(january_df, "PartitionFilters")
    assert raw_table.read(["2030-01"]).isEmpty()


def test_dimension_too_large_to_broadcast_falls_back_to_shuffle_join(extract):
    trips_df = extract.staged().select("pu_location_id", "do_location_id")
    with mock.patch.object(joins, "MAX_BROADCAST_BYTES", 0):
        shuffle_joined_df = with_zone_names(trips_df, extract.zones())
    assert "BroadcastExchange" not in get_plan_operators(shuffle_joined_df)
    assert_same_rows(shuffle_joined_df, with_zone_names(trips_df, extract.zones()))
