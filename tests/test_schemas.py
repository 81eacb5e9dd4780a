"""Test catalog access to models and masked trips from another session after loads and refreshes."""

import pyarrow as pa
import pytest

from flagfall.datasets import Extract, Warehouse
from flagfall.plans.marts import MARTS
from flagfall.plans.staging_sql import build_staging_query
from flagfall.privacy.masking import ZONE_LEVEL_COLUMNS
from flagfall.sources.feeds import FEEDS, GREEN, SOURCE_FILE
from flagfall.sources.names import CatalogSchema, generate_temp_schema_name
from flagfall.warehouse.build import full_build, run_monthly_refresh
from flagfall.warehouse.ingest import load_landing
from flagfall.warehouse.schemas import (
    get_analyst_totals,
    publish_schemas,
    describe_published_columns,
)
from tests.builders import (
    data_files,
    write_landing_file,
    make_trip,
    make_trip_table,
    collect_sorted_tuples,
    values,
)
from tests.comparison import assert_same_rows

ENGINEERS = "taxi_engineers"
ANALYSTS = "taxi_analysts"


@pytest.fixture(scope="module")
def warehouse(spark, zones, tmp_path_factory):
    """Build a warehouse with both schemas, then refresh it with a new column, a new feed and a corrected trip."""
    landing_dir = tmp_path_factory.mktemp("landing")
    warehouse = Warehouse.create(spark, str(tmp_path_factory.mktemp("named warehouse")))
    publish_schemas(warehouse, ENGINEERS, ANALYSTS)
    write_landing_file(
        landing_dir,
        "2024-01",
        [make_trip(), make_trip(pulocationid=2, trip_distance=6.0)],
    )
    load_landing(warehouse, str(landing_dir), "2024-01")
    full_build(warehouse, warehouse, zones)

    february_table = make_trip_table(
        [make_trip("2024-02-01 08:00:00"), make_trip(trip_distance=3.0)]
    ).drop_columns(SOURCE_FILE)
    write_landing_file(
        landing_dir,
        "2024-02",
        february_table.append_column("channel", pa.array(["app", None])),
    )
    write_landing_file(landing_dir, "2024-02", [make_trip(None)], GREEN)
    run_monthly_refresh(warehouse, str(landing_dir), "2024-02", warehouse.zones())
    return warehouse


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_sql_staging_matches_dataframe_staging(spark, odd_extract, feed):
    extract = Extract(spark, odd_extract)
    query = build_staging_query(
        feed,
        f"parquet.`{odd_extract}/{feed.raw_table}.parquet`",
        extract.raw(feed).columns,
    )
    assert_same_rows(spark.sql(query), extract.staged(feed))


def test_new_session_sees_current_models_and_column_metadata(spark, warehouse):
    schema = CatalogSchema(spark.newSession(), ENGINEERS)
    columns = {
        (row.table_name, row.column_name): row
        for row in describe_published_columns(schema).collect()
    }
    assert len({table for table, _ in columns}) == 13
    assert columns["raw_yellow_tripdata", "channel"].filled_rows == 1
    assert columns["int_trips_unioned", "pu_location_id"][2:6] == (
        "view",
        "bigint",
        5,
        True,
    )
    assert columns["fct_trips", "pickup_datetime"][2:6] == (
        "table",
        "timestamp_ntz",
        3,
        True,
    )
    assert not columns["fct_trips", "dropoff_datetime"].is_sensitive
    assert_same_rows(schema.read("fct_trips"), warehouse.facts())


def test_analyst_schema_includes_all_trips_without_zone_columns(spark, warehouse):
    schema = CatalogSchema(spark.newSession(), ANALYSTS)
    totals_df = get_analyst_totals(schema)
    assert collect_sorted_tuples(
        totals_df.groupBy("table_name").sum("trips", "revenue")
    ) == [(name, 4, 48.0) for name in sorted([*MARTS, "masked_trips"])]
    assert set(",".join(values(totals_df, "column_names")).split(",")).isdisjoint(
        ZONE_LEVEL_COLUMNS
    )
    combined_zones_df = schema.read("mart_zone_demand").filter(
        "day_of_week_name = 'Wednesday'"
    )
    assert collect_sorted_tuples(
        combined_zones_df, "total_trips", "avg_revenue_per_mile"
    ) == [(2, 3.0)]


def test_republishing_schemas_does_not_rewrite_data_files(spark, warehouse):
    files_before = data_files(warehouse.folder.path)
    for name in (ANALYSTS, ENGINEERS):
        spark.sql(f"DROP SCHEMA {name} CASCADE")
    for _ in range(2):
        publish_schemas(Warehouse(spark.newSession(), warehouse.folder.path), ENGINEERS)
    assert spark.table(f"{ANALYSTS}.masked_trips").count() == 4
    assert data_files(warehouse.folder.path) == files_before


def test_publish_rejects_conflicting_schema_names(spark, zones, warehouse):
    other_warehouse = Warehouse.create(spark)
    other_warehouse.publish_zones(zones)
    with pytest.raises(FileExistsError, match="another table"):
        publish_schemas(other_warehouse, ENGINEERS)
    with pytest.raises(ValueError, match="apart"):
        publish_schemas(other_warehouse, *[generate_temp_schema_name()] * 2)
