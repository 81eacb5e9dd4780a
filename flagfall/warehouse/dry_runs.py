"""Dry runs of maintenance jobs against a temporary warehouse populated from an extract.

Each function runs the real job on the copy and returns the result. The extract is never modified.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.datasets import REVENUE_MART, Extract, Warehouse
from flagfall.operators.changes import CHANGE_TYPE_COLUMN
from flagfall.plans.measures import gross_revenue, pickup_month, total_trips
from flagfall.session import run_concurrently
from flagfall.sources.feeds import FEEDS, SOURCE_FILE
from flagfall.sources.monthly_table import in_months
from flagfall.sources.names import CatalogSchema, generate_temp_schema_name
from flagfall.warehouse.audit import audit_fact_table
from flagfall.warehouse.build import full_build, refresh_models
from flagfall.warehouse.increments import (
    merge_after_mark,
    merge_new_files,
    refresh_revenue_mart,
)
from flagfall.warehouse.ingest import import_raw_tables, load_rows
from flagfall.warehouse.models import build_fact_table, build_mart
from flagfall.warehouse.releases import diff_releases
from flagfall.warehouse.repairs import (
    rebuild_months,
    replace_source_files,
    restate_zones,
)
from flagfall.warehouse.schemas import (
    get_analyst_totals,
    publish_schemas,
    describe_published_columns,
)


def build_temp_warehouse(extract: Extract) -> Warehouse:
    """Create a temporary warehouse, load the extract's raw rows and build the fact table."""
    warehouse = Warehouse.create(extract.spark)
    load_jobs = [
        partial(warehouse.publish_zones, extract.zones()),
        partial(import_raw_tables, warehouse, extract),
    ]
    zones, _ = run_concurrently(extract.spark, load_jobs)
    build_fact_table(warehouse, warehouse, zones)
    return warehouse


def load_landed(warehouse: Warehouse, extract: Extract) -> Warehouse:
    """Load an extract's landed files, skipping those already loaded."""
    load_jobs = [
        partial(load_rows, raw_table, extract.landed(feed))
        for feed, raw_table in warehouse.raw_tables.items()
    ]
    run_concurrently(extract.spark, load_jobs)
    return warehouse


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after merging the new trips picked up after its high watermark."""
    extract = Extract(spark, data_dir)
    warehouse = load_landed(build_temp_warehouse(extract), extract)
    merge_after_mark(warehouse)
    return warehouse.facts()


def fct_trips_merge_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after merging all trips in the new files, including late rows and corrections."""
    extract = Extract(spark, data_dir)
    warehouse = load_landed(build_temp_warehouse(extract), extract)
    merge_new_files(warehouse)
    return warehouse.facts()


def mart_revenue_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue mart after an incremental refresh, with ``is_refreshed`` flagging recomputed months."""
    extract = Extract(spark, data_dir)
    warehouse = build_temp_warehouse(extract)
    build_mart(warehouse, REVENUE_MART, warehouse.facts())
    refreshed_months = refresh_revenue_mart(load_landed(warehouse, extract))
    mart = warehouse.revenue_mart
    return mart.read().withColumn(
        "is_refreshed", in_months(mart.month, refreshed_months)
    )


def fact_month_rebuild(
    spark: SparkSession, data_dir: str, first: str = "2024-11", last: str = "2025-01"
) -> DataFrame:
    """Load new files, rebuild a range of pickup months, and return trips and revenue per feed, month and file."""
    extract = Extract(spark, data_dir)
    warehouse = load_landed(build_temp_warehouse(extract), extract)
    rebuilt_months = rebuild_months(warehouse, first, last)
    totals = (
        warehouse.facts()
        .groupBy("taxi_type", pickup_month(), SOURCE_FILE)
        .agg(total_trips(), gross_revenue())
    )
    return totals.withColumn(
        "is_rebuilt", in_months(col("pickup_month"), rebuilt_months)
    )


def replace_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips inserted, updated and deleted when resent files replace their original versions."""
    extract = Extract(spark, data_dir)
    warehouse = build_temp_warehouse(extract)
    return replace_source_files(
        warehouse, {feed: extract.landed(feed) for feed in FEEDS}
    ).select(
        "trip_id",
        CHANGE_TYPE_COLUMN,
        "taxi_type",
        SOURCE_FILE,
        "pickup_datetime",
        "payment_type",
        "rate_code_id",
        "passenger_count",
        "trip_distance",
        "tip_amount",
        "total_amount",
    )


def fact_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the fact table after a high-watermark merge, with resent files applied to the raw tables only."""
    extract = Extract(spark, data_dir)
    warehouse = build_temp_warehouse(extract)
    resent_rows = {
        raw_table: raw_table.editions_among(extract.landed(feed))
        for feed, raw_table in warehouse.raw_tables.items()
    }
    merge_after_mark(load_landed(warehouse, extract))
    run_concurrently(
        spark,
        [
            partial(raw_table.replace_files, rows)
            for raw_table, rows in resent_rows.items()
        ],
    )
    return audit_fact_table(warehouse)


def fact_zone_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips whose zone or borough names change under the extract's revised zone lookup."""
    extract = Extract(spark, data_dir)
    return restate_zones(build_temp_warehouse(extract), extract.revised_zones())


def warehouse_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how each model would change if the new files and the revised zone lookup were released."""
    extract = Extract(spark, data_dir)
    production = Warehouse.create(spark)
    candidate = Warehouse.create(spark)

    def build_candidate() -> None:
        import_raw_tables(candidate, extract)
        full_build(load_landed(candidate, extract), candidate, extract.revised_zones())

    run_concurrently(
        spark,
        [partial(full_build, production, extract, extract.zones()), build_candidate],
    )
    return diff_releases(production, candidate)


def warehouse_catalog(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """List every published column and its sensitivity note, as read from the catalog by a new session."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.create(spark, warehouse_dir)
    schema = schema or generate_temp_schema_name()
    import_raw_tables(warehouse, extract)
    full_build(warehouse, warehouse, extract.zones())
    publish_schemas(warehouse, schema)
    return describe_published_columns(CatalogSchema(spark.newSession(), schema))


def analyst_layer(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Return the analyst schema's totals, as read by a new session after a full build and a monthly refresh."""
    extract = Extract(spark, data_dir)
    warehouse = Warehouse.create(spark, warehouse_dir)
    schema = schema or generate_temp_schema_name()
    import_raw_tables(warehouse, extract)
    publish_schemas(warehouse, f"{schema}_engineers", analyst_schema=schema)
    full_build(warehouse, warehouse, extract.zones())
    refresh_models(load_landed(warehouse, extract), extract.zones(), merge_after_mark)
    return get_analyst_totals(CatalogSchema(spark.newSession(), schema))
