"""End-to-end warehouse pipelines: the full build and the monthly refresh."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from flagfall.datasets import FACT_TABLE, Extract, TripData, Warehouse
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.fares import sum_rounded_to_cents
from flagfall.plans.marts import MARTS
from flagfall.plans.measures import row_count
from flagfall.plans.staging_sql import ALL_TRIPS_VIEW
from flagfall.quality.suite import Verdict, check_all, store_report
from flagfall.session import run_concurrently
from flagfall.sources.scratch import work_tables
from flagfall.warehouse.days import count_hourly_pickups
from flagfall.warehouse.increments import merge_new_files
from flagfall.warehouse.ingest import load_landing
from flagfall.warehouse.models import (
    DIMENSIONS,
    VIEWS,
    build_fact_table,
    build_hour_dimension,
    build_marts,
    publish_view,
)
from flagfall.warehouse.schemas import refresh_analyst_layer


def full_build(warehouse: Warehouse, source: TripData, zones: DataFrame) -> Verdict:
    """Build all eleven models from the raw rows of ``source``, which may be the warehouse itself."""
    zones = warehouse.publish_zones(zones)
    with work_tables(warehouse.spark) as materialize:
        pickup_counts = materialize(count_hourly_pickups(source.staged()))
        build_facts = partial(build_fact_table, warehouse, source, zones, pickup_counts)
        run_concurrently(
            warehouse.spark,
            [
                build_facts,
                partial(build_hour_dimension, warehouse, source, pickup_counts),
            ],
        )
    return publish_and_validate(warehouse, source)


def run_monthly_refresh(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: str,
    zones: DataFrame,
    merge_facts: Callable[[Warehouse], None] = merge_new_files,
) -> Verdict:
    """Load new files, merge them into the fact table, rebuild downstream models and validate.

    Each step derives its remaining work from the stored tables, so rerun the job to resume after a failure.
    """
    load_landing(warehouse, landing_dir, as_of)
    return refresh_models(warehouse, zones, merge_facts)


def refresh_models(
    warehouse: Warehouse, zones: DataFrame, merge_facts: Callable[[Warehouse], None]
) -> Verdict:
    """Run the post-ingestion steps of the monthly refresh. The raw tables must already be up to date."""
    warehouse.publish_zones(zones)
    build_hours = partial(build_hour_dimension, warehouse, warehouse)
    run_concurrently(warehouse.spark, [partial(merge_facts, warehouse), build_hours])
    return publish_and_validate(warehouse, warehouse)


def publish_and_validate(warehouse: Warehouse, source: TripData) -> Verdict:
    """Publish the views, rebuild the marts and the analyst layer, and save the data quality report."""

    def validate() -> Verdict:
        return store_report(warehouse, check_all(warehouse, source))

    view_jobs = [partial(publish_view, source, name) for name in VIEWS]
    validation_result, *_ = run_concurrently(
        warehouse.spark, [validate, partial(build_marts, warehouse), *view_jobs]
    )
    refresh_analyst_layer(warehouse)
    return validation_result


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each published model's row count, trips and revenue. Every mart must reconcile with the fact table."""

    def compute_model_totals(
        df: DataFrame, name: str, materialization: str, trips: Column, revenue: Column
    ) -> DataFrame:
        return df.select(
            lit(name).alias("model"),
            lit(materialization).alias("materialization"),
            row_count(),
            trips.cast("bigint").alias("trips"),
            revenue.cast("double").alias("revenue"),
        )

    table_names = [*DIMENSIONS, *MARTS]
    tables = dict(
        zip(
            table_names,
            run_concurrently(
                warehouse.spark,
                [partial(warehouse.table, name) for name in table_names],
            ),
        )
    )
    fact_aggs = count("*"), sum_rounded_to_cents("total_amount")
    mart_aggs = or_zero(F.sum("total_trips")), sum_rounded_to_cents("gross_revenue")
    model_totals = [
        _compute_view_totals(warehouse.spark.table(ALL_TRIPS_VIEW)),
        *[
            compute_model_totals(tables[name], name, "table", lit(None), lit(None))
            for name in DIMENSIONS
        ],
        compute_model_totals(warehouse.facts(), FACT_TABLE, "incremental", *fact_aggs),
        *[
            compute_model_totals(tables[name], name, "table", *mart_aggs)
            for name in MARTS
        ],
    ]
    return reduce(DataFrame.union, model_totals)


def _compute_view_totals(all_trips: DataFrame) -> DataFrame:
    """Compute the totals of all three views in a single scan of the union view."""
    totals = []
    for name, feeds in VIEWS.items():
        is_in_view = col("taxi_type").isin([feed.name for feed in feeds])
        num_rows = count_if(is_in_view)
        revenue = sum_rounded_to_cents(when(is_in_view, col("total_amount")))
        values = {
            "model": name,
            "materialization": "view",
            "row_count": num_rows,
            "trips": num_rows,
            "revenue": revenue,
        }
        totals.append(
            struct(*(lit(value).alias(column) for column, value in values.items()))
        )
    return all_trips.agg(array(*totals).alias("totals")).select(inline("totals"))


def warehouse_full_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and validate a warehouse from an extract, and return its control totals."""
    warehouse = Warehouse.create(spark, warehouse_dir)
    extract = Extract(spark, data_dir)
    full_build(warehouse, extract, extract.zones())
    return compute_control_totals(warehouse)
