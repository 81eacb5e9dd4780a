"""Verify that every job and report with a SQL definition matches the SQL result exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flagfall.catalog import REPORTS
from flagfall.datasets import Extract, Warehouse
from flagfall.definitions import SQL_DEFINITION_PATHS, load_sql_definition
from flagfall.plans.marts import MARTS
from flagfall.plans.subtotals import aggregate_subtotals
from flagfall.quality import suite
from flagfall.sources.feeds import FEEDS
from flagfall.sources.scratch import materialize
from flagfall.warehouse import build, models
from flagfall.warehouse.ingest import load_rows
from tests.comparison import assert_matches_sql

MODELS = [
    models.stg_yellow_tripdata,
    models.stg_green_tripdata,
    models.int_trips_unioned,
    models.dim_time,
    models.fct_trips,
    models.mart_revenue,
    models.mart_zone_demand,
    models.mart_driver_performance,
    models.mart_demand_patterns,
    models.mart_customer_behavior,
    build.warehouse_full_build,
    suite.dq_staging_gate,
    suite.dq_full_suite,
]
QUERIES = {
    query.__name__: query
    for query in [*MODELS, *REPORTS.values()]
    if query.__name__ in SQL_DEFINITION_PATHS
}

# Queries that return rows even on empty input, are iterative, or divide by a total.
EMPTY_INPUT_QUERY_NAMES = [
    "warehouse_full_build",
    "dq_staging_gate",
    "revenue_by_rate_type",
    "daily_demand_trend",
    "reidentification_risk",
    "approx_heavy_routes",
    "zone_flow_rank",
    "zone_travel_times",
    "near_duplicate_clusters",
    "fct_trips_incremental",
    "replace_resent_files",
]


def run_selected_cases_concurrently(request, spark, extract_dir, test_func):
    """Run a test's selected cases concurrently, since a single small query leaves most cores idle."""

    def assert_query_matches_sql(name):
        assert_matches_sql(
            QUERIES[name](spark, extract_dir), extract_dir, load_sql_definition(name)
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            name: pool.submit(assert_query_matches_sql, name) for name in query_names
        }


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_extract):
    return run_selected_cases_concurrently(
        request, spark, odd_extract, test_result_matches_its_definition
    )


@pytest.fixture(scope="module")
def on_no_rows(request, spark, empty_extract):
    return run_selected_cases_concurrently(
        request, spark, empty_extract, test_result_without_trips_matches_its_definition
    )


@pytest.mark.parametrize("name", QUERIES)
def test_result_matches_its_definition(on_odd_rows, name):
    on_odd_rows[name].result()


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERY_NAMES)
def test_result_without_trips_matches_its_definition(on_no_rows, name):
    on_no_rows[name].result()


def test_marts_from_subtotals_match_their_definitions(spark, odd_extract):
    subtotals_df = materialize(aggregate_subtotals(Extract(spark, odd_extract).facts()))
    for name, mart in MARTS.items():
        assert_matches_sql(
            mart.from_subtotals(subtotals_df), odd_extract, load_sql_definition(name)
        )


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_raw_table_after_loading_matches_its_definition(spark, odd_extract, feed):
    extract = Extract(spark, odd_extract)
    raw_table = Warehouse.create(spark).raw_tables[feed]
    load_rows(raw_table, extract.raw(feed))
    load_rows(raw_table, extract.landed(feed))
    assert_matches_sql(
        raw_table.read(), odd_extract, load_sql_definition(f"grown_{feed.name}_rows")
    )
