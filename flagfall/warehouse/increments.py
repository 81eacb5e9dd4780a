"""Incrementally update the fact table and the revenue mart from newly loaded files.

There are two incremental strategies. :func:`merge_new_files` processes every row of the new files
and matches a full build. :func:`merge_after_mark` processes only trips after the high watermark (the latest
stored pickup), so it never changes history but misses late rows; :func:`find_missed_late_trips` lists them.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from flagfall.datasets import REVENUE_MART, Extract, Warehouse
from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.operators.joins import prefilter_by_keys
from flagfall.plans import marts
from flagfall.plans.facts import (
    RIDE_KEY,
    DEDUP_ORDER,
    TRIP_KEY,
    is_revenue_trip,
    deduplicate_trips,
    trip_id,
)
from flagfall.plans.staging import stage
from flagfall.sources.feeds import FEEDS, SOURCE_FILE
from flagfall.sources.monthly_table import Month, MonthlyTable
from flagfall.warehouse.merge import merge_trips
from flagfall.warehouse.models import build_fact_table, build_mart

log = logging.getLogger(__name__)


def merge_new_files(warehouse: Warehouse) -> None:
    """Upsert trips from unmerged loads into the fact table, or build the table if it does not exist."""
    table = warehouse.fact_table
    latest_loads = warehouse.last_loads()
    table.settle()
    if not table.exists():
        build_fact_table(warehouse, warehouse, warehouse.zones())
    elif (merged_loads := warehouse.merged_loads()) != latest_loads:
        merge_trips(
            table,
            warehouse.staged_after(merged_loads),
            warehouse.zones(),
            merged_loads=latest_loads,
        )


def merge_after_mark(warehouse: Warehouse) -> None:
    """Merge trips picked up strictly after the high watermark, or build the table if it does not exist."""
    table = warehouse.fact_table
    if not table.exists():
        build_fact_table(warehouse, warehouse, warehouse.zones())
        return
    # A partial merge has already advanced the latest pickup, so persist the watermark until the merge completes.
    watermark = table.notes().get("open_mark") or _get_high_watermark(table)
    if watermark is None:
        log.warning(
            "the fact table has no pickup time to take as the mark, so nothing is merged"
        )
        return
    log.info("merging trips picked up after %s", watermark)
    table.note(open_mark=watermark)
    loaded_months = {
        month
        for raw_table in warehouse.raw_tables.values()
        for month in raw_table.table.months()
        if month
    }
    recent_rows = warehouse.staged(
        months=[
            month for month in loaded_months if month >= watermark[: len("YYYY-MM")]
        ]
    )
    merge_trips(
        table,
        recent_rows.filter(col("pickup_datetime") > timestamp_ntz_literal(watermark)),
        warehouse.zones(),
        open_mark=None,
    )


def refresh_revenue_mart(warehouse: Warehouse) -> list[Month]:
    """Merge new files, recompute the mart only for months in which they have paid trips, and return those months."""
    merge_new_files(warehouse)
    mart = warehouse.revenue_mart
    if not mart.exists():
        build_mart(warehouse, REVENUE_MART, warehouse.facts())
        return mart.months()
    # The mart tracks its own progress, so a failure after the merge cannot make it skip a month.
    unprocessed_rows = warehouse.staged_after(mart.notes()["merged_loads"])
    if affected_months := list(
        warehouse.fact_table.count_by_month(unprocessed_rows.filter(is_revenue_trip()))
    ):
        revenue = marts.revenue(warehouse.fact_table.read(affected_months))
        mart.replace_months(
            revenue, affected_months, merged_loads=warehouse.last_loads()
        )
    return affected_months


def find_missed_late_trips(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return the paid trips in ``staged`` that are missing from ``stored`` and that a high-watermark merge would skip.

    ``stored`` only needs the trip key columns and may contain duplicates.
    """
    watermark = lit(_get_latest_pickup(stored)).cast("timestamp_ntz")
    pickup = col("pickup_datetime")
    skipped = staged.filter(
        is_revenue_trip() & ~coalesce(pickup > watermark, lit(False))
    )
    # Deduplicating stored and new rows together performs the anti-join without an extra shuffle.
    stored_keys = prefilter_by_keys(stored, skipped, RIDE_KEY).select(
        *TRIP_KEY, lit(False).alias("is_new")
    )
    candidates = skipped.withColumn("is_new", lit(True)).unionByName(
        stored_keys, allowMissingColumns=True
    )
    reason = (
        when(pickup.isNull(), "no_pickup")
        .when(watermark.isNull(), "no_mark")
        .when(pickup == watermark, "at_mark")
    )
    missed_trips = deduplicate_trips(candidates, ["is_new", *DEDUP_ORDER]).filter(
        "is_new"
    )
    return missed_trips.select(
        trip_id().alias("trip_id"),
        "taxi_type",
        SOURCE_FILE,
        "pickup_datetime",
        "total_amount",
        watermark.alias("mark"),
        reason.otherwise("before_mark").alias("reason"),
    )


def high_water_mark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips in an extract's new files that a high-watermark merge would silently skip."""
    extract = Extract(spark, data_dir)
    new_rows = stage({feed: extract.newly_landed(feed) for feed in FEEDS})
    return find_missed_late_trips(extract.staged().filter(is_revenue_trip()), new_rows)


def _get_high_watermark(table: MonthlyTable) -> str | None:
    months_desc = sorted(filter(None, table.months()), reverse=True)
    return next(
        filter(
            None, (_get_latest_pickup(table.read([month])) for month in months_desc)
        ),
        None,
    )


def _get_latest_pickup(trips: DataFrame) -> str | None:
    return trips.agg(F.max("pickup_datetime").cast("string")).head()[0]
