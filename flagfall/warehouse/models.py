"""Publish staging models as views and all other models as tables.

Each function named after a model builds only that model and its dependencies from the inputs in
``data_dir``, and returns the published result. A temporary warehouse is used if ``warehouse_dir`` is
omitted. If ``data_dir`` is itself a warehouse, marts are built from its existing fact table.
"""

import logging
from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.datasets import (
    FACT_TABLE,
    HOUR_TABLE,
    REVENUE_MART,
    ZONE_TABLE,
    TripData,
    Warehouse,
    open_trips,
)
from flagfall.functions.clock import month_label
from flagfall.plans.dimensions import hour_dimension, build_zone_dimension
from flagfall.plans.marts import MARTS
from flagfall.plans.staging_sql import ALL_TRIPS_VIEW
from flagfall.plans.subtotals import aggregate_subtotals
from flagfall.session import run_concurrently
from flagfall.sources.feeds import FEEDS, GREEN, YELLOW
from flagfall.sources.monthly_table import Month, in_months
from flagfall.sources.zone_list import read_zone_list
from flagfall.warehouse.days import build_facts_by_day, plan_write_distribution

log = logging.getLogger(__name__)

VIEWS = {**{feed.staging_model: (feed,) for feed in FEEDS}, ALL_TRIPS_VIEW: FEEDS}
DIMENSIONS = (ZONE_TABLE, HOUR_TABLE)

# Months per aggregation batch. Bounds the subtotals held by each task regardless of the length of the history.
MONTHS_PER_SUM = 12


def publish_view(source: TripData, name: str) -> DataFrame:
    """Register a staging model as a temporary view without writing any data."""
    source.staged(*VIEWS[name]).createOrReplaceTempView(name)
    return source.spark.table(name)


def load_zone_list(warehouse: Warehouse, csv_path: str) -> DataFrame:
    """Overwrite the zone dimension with the zones from a CSV file."""
    return warehouse.publish_zones(read_validated_zone_list(warehouse.spark, csv_path))


def read_validated_zone_list(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read zones from a CSV file, rejecting null or duplicate IDs to prevent fan-out when joined to trips."""
    zones = build_zone_dimension(read_zone_list(spark, csv_path))
    if (
        invalid_row := zones.groupBy("location_id")
        .count()
        .filter("location_id IS NULL OR count > 1")
        .head()
    ):
        raise ValueError(
            f"{csv_path} has {invalid_row['count']} zones with the id {invalid_row['location_id']}"
        )
    return zones


def build_hour_dimension(
    warehouse: Warehouse, source: TripData, pickups: DataFrame | None = None
) -> DataFrame:
    """Overwrite the hour dimension. Pass the source's hourly ``pickups`` to avoid scanning the raw data."""
    return warehouse.publish(
        HOUR_TABLE, hour_dimension(source.staged() if pickups is None else pickups)
    )


def refresh_hours(warehouse: Warehouse, months: Collection[Month]) -> None:
    """Recompute the hour dimension for the given pickup months, reading only those months of the raw tables."""
    if (hour_table := warehouse.stored(HOUR_TABLE)).exists():
        hour_table.settle()
        other_months_df = hour_table.read().filter(
            ~in_months(month_label(col("hour_timestamp")), months)
        )
        hour_table.overwrite(
            other_months_df.unionByName(hour_dimension(warehouse.staged(months=months)))
        )


def ensure_stored_facts(source: TripData, fallback: Warehouse) -> Warehouse:
    """Return ``source`` if it is a warehouse; otherwise build its fact table in ``fallback`` and return that."""
    if isinstance(source, Warehouse):
        return source
    build_fact_table(fallback, source, source.zones())
    return fallback


def build_fact_table(
    warehouse: Warehouse,
    source: TripData,
    zones: DataFrame,
    pickups: DataFrame | None = None,
) -> None:
    """Rebuild the fact table from all raw rows. Pass the source's hourly ``pickups`` to avoid recounting them."""
    log.info("building %s", FACT_TABLE)
    merged_loads = (
        warehouse.last_loads() if source.folder.path == warehouse.folder.path else {}
    )
    table = warehouse.fact_table
    distribution = None if pickups is None else plan_write_distribution(table, pickups)
    table.overwrite(
        build_facts_by_day(table, source.staged(), zones, distribution),
        merged_loads=merged_loads,
    )


def refresh_subtotals(warehouse: Warehouse) -> DataFrame:
    """Refresh and return the fact subtotals, scanning only months written by any job since the last refresh."""
    fact_table = warehouse.fact_table
    table = warehouse.subtotal_table
    versions = fact_table.versions()
    table.settle()
    if not table.exists():
        table.overwrite(
            _aggregate_month_subtotals(warehouse, fact_table.partitions_in()),
            summed=versions,
        )
    elif stale_months := {
        month for month, _ in versions.items() ^ table.notes()["summed"].items()
    }:
        log.info("summing %d changed months of %s", len(stale_months), FACT_TABLE)
        table.replace(
            _aggregate_month_subtotals(warehouse, sorted(stale_months)),
            stale_months,
            summed=versions,
        )
    return table.read()


def build_marts(warehouse: Warehouse) -> None:
    """Rebuild all marts with a single scan of the fact table's changed months."""
    subtotals_df = refresh_subtotals(warehouse)
    merged_loads = warehouse.merged_loads()

    def build(name: str) -> None:
        _store_mart(
            warehouse, name, MARTS[name].from_subtotals(subtotals_df), merged_loads
        )

    run_concurrently(warehouse.spark, [partial(build, name) for name in MARTS])


def build_mart(warehouse: Warehouse, name: str, facts_df: DataFrame) -> DataFrame:
    """Rebuild one mart directly from fact rows and return the stored table."""
    _store_mart(warehouse, name, MARTS[name](facts_df), warehouse.merged_loads())
    return warehouse.table(name)


def stg_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage yellow trips in the common schema, with duration, reconciliation, validity and decoded codes."""
    return publish_view(open_trips(spark, data_dir), YELLOW.staging_model)


def stg_green_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage green trips in the common schema, with trip type and without airport charges."""
    return publish_view(open_trips(spark, data_dir), GREEN.staging_model)


def int_trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged rows of both feeds, including invalid and duplicate rows."""
    return publish_view(open_trips(spark, data_dir), ALL_TRIPS_VIEW)


def dim_time(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the time dimension, with calendar attributes and a time slot for every hour that has a pickup."""
    return build_hour_dimension(
        Warehouse.create(spark, warehouse_dir), open_trips(spark, data_dir)
    )


def fct_trips(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the fact table, with one enriched row per valid, paid trip."""
    warehouse = Warehouse.create(spark, warehouse_dir)
    source = open_trips(spark, data_dir)
    build_fact_table(warehouse, source, source.zones())
    return warehouse.facts()


def mart_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue by borough, rate type, month and feed."""
    return _build_single_mart(spark, data_dir, warehouse_dir, REVENUE_MART)


def mart_zone_demand(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate demand by pickup zone, time slot, weekday and feed."""
    return _build_single_mart(spark, data_dir, warehouse_dir, "mart_zone_demand")


def mart_driver_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute earnings per mile and minute by pickup zone, hour, weekend flag and feed."""
    return _build_single_mart(spark, data_dir, warehouse_dir, "mart_driver_performance")


def mart_demand_patterns(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Aggregate and rank demand by weekday, hour and feed."""
    return _build_single_mart(spark, data_dir, warehouse_dir, "mart_demand_patterns")


def mart_customer_behavior(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize tipping and payment split by payment type, vendor and feed."""
    return _build_single_mart(spark, data_dir, warehouse_dir, "mart_customer_behavior")


def _aggregate_month_subtotals(warehouse: Warehouse, months: list[str]) -> DataFrame:
    """Aggregate the given fact table partitions into subtotals, to be written without another shuffle."""
    batches = [
        months[start : start + MONTHS_PER_SUM]
        for start in range(0, len(months) or 1, MONTHS_PER_SUM)
    ]
    subtotal_dfs = (
        aggregate_subtotals(warehouse.fact_table.scan(batch)) for batch in batches
    )
    return reduce(
        DataFrame.union, map(warehouse.subtotal_table.kept_by_tasks, subtotal_dfs)
    )


def _build_single_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, name: str
) -> DataFrame:
    warehouse = Warehouse.create(spark, warehouse_dir)
    return build_mart(
        warehouse,
        name,
        ensure_stored_facts(open_trips(spark, data_dir), warehouse).facts(),
    )


def _store_mart(
    warehouse: Warehouse, name: str, df: DataFrame, merged_loads: dict[str, int]
) -> None:
    log.info("building %s", name)
    warehouse.stored(name).overwrite(df, merged_loads=merged_loads)
