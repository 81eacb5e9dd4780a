"""Build fact rows by day. Duplicates share a pickup time, so one shuffle serves both deduplication and the write."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from flagfall.functions.clock import truncate_to_hour
from flagfall.operators.bit_fields import (
    PACKING_CONF,
    BitField,
    BitLayout,
    hundredths_field,
    timestamp_field,
    hundredths_sum_field,
)
from flagfall.plans.facts import (
    KEY_AMOUNT_COLUMNS,
    ROUTE_KEY,
    TIMESTAMP_COLUMNS,
    to_fact_rows,
    is_revenue_trip,
    deduplicate_trips,
    trip_key,
)
from flagfall.session import overridden
from flagfall.sources.monthly_table import MonthlyTable
from flagfall.sources.scratch import Materializer
from flagfall.sources.stored_table import WriteDistribution


def count_hourly_pickups(staged: DataFrame) -> DataFrame:
    """Count valid ``paid_rows`` per hour (as ``pickup_datetime``), for every hour with a pickup, valid or not."""
    hour = truncate_to_hour(col("pickup_datetime")).alias("pickup_datetime")
    return staged.groupBy(hour).agg(count_if(is_revenue_trip()).alias("paid_rows"))


def plan_write_distribution(
    table: MonthlyTable, pickup_counts: DataFrame
) -> WriteDistribution:
    """Plan the fact table's write distribution from the output of :func:`count_hourly_pickups`."""
    return table.spread_for(table.count_by_partition(pickup_counts, col("paid_rows")))


def build_facts_by_day(
    table: MonthlyTable,
    staged: DataFrame,
    zones: DataFrame,
    distribution: WriteDistribution | None = None,
) -> DataFrame:
    """Build fact rows from staged rows, partitioned for writing to the fact table."""
    return to_fact_rows(
        deduplicate_trips_by_day(table, staged, distribution), zones, *table.places
    )


def materialize_facts(
    table: MonthlyTable,
    staged: DataFrame,
    zones: DataFrame,
    materialize: Materializer,
    distribution: WriteDistribution | None = None,
) -> DataFrame:
    """Build fact rows that are cheap to rescan and remain clustered by day. Derived columns are not materialized.

    Any columns that ``materialize`` adds are kept.
    """
    with overridden(staged.sparkSession, PACKING_CONF):
        trips = deduplicate_trips_by_day(table, staged, distribution).drop(
            *table.places
        )
        materialized = materialize(trips)
    return to_fact_rows(materialized, zones, *materialized.drop(*trips.columns).columns)


def deduplicate_trips_by_day(
    table: MonthlyTable,
    staged: DataFrame,
    distribution: WriteDistribution | None = None,
) -> DataFrame:
    """Return one row per valid, paid trip, with the fact table's write distribution columns."""
    repartitioned = table.dealt(
        staged.filter(is_revenue_trip()),
        trip_key().values(),
        _trip_bit_layout(),
        distribution,
    )
    return deduplicate_trips(repartitioned, within=table.places)


def _trip_bit_layout() -> BitLayout:
    """Return a bit-packing layout sized for a typical trip. The widths only affect shuffle size."""
    return [
        dict.fromkeys(TIMESTAMP_COLUMNS, timestamp_field()),
        {
            **dict.fromkeys(KEY_AMOUNT_COLUMNS, hundredths_field(16)),
            **dict.fromkeys(("tip_amount", "trip_distance"), hundredths_field(14)),
            "passenger_count": BitField(4),
        },
        {
            "calculated_total": hundredths_sum_field(16),
            **dict.fromkeys(ROUTE_KEY, BitField(9)),
            "payment_type": BitField(2),
            "vendor_id": BitField(4),
            "rate_code_id": BitField(7),
        },
    ]
