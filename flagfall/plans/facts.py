"""The trip fact table: one enriched row per valid, paid trip, deduplicated across vendor submissions."""

from collections.abc import Collection, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, bitwise_not, col, desc, struct

from flagfall.functions.arithmetic import safe_ratio
from flagfall.functions.codes import REVENUE_PAYMENT_TYPES
from flagfall.functions.keys import amount_key, to_decimal_amount, surrogate_key
from flagfall.operators.ranking import top_n_per_group
from flagfall.plans.dimensions import (
    TRIP_END_PREFIXES,
    ZONE_NAME_COLUMNS,
    calendar_columns,
    with_zone_names,
)
from flagfall.plans.staging import derived_columns
from flagfall.sources.feeds import SOURCE_FILE

TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ROUTE_KEY = ("pu_location_id", "do_location_id")

# Rows are duplicates when their ride keys match and their amounts match to nine decimal places.
RIDE_KEY = (*TIMESTAMP_COLUMNS, *ROUTE_KEY, "vendor_id", "taxi_type")
KEY_AMOUNT_COLUMNS = ("fare_amount", "total_amount")
TRIP_KEY = (*RIDE_KEY, *KEY_AMOUNT_COLUMNS)

# Keep the record from the latest file. Break ties on the remaining columns, ascending with nulls last.
DEDUP_ORDER = (
    SOURCE_FILE,
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "payment_type",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "calculated_total",
    "is_airport_trip",
)

# Numerator and denominator of each per-trip metric.
RATIOS = {
    "revenue_per_mile": ("total_amount", "trip_distance"),
    "revenue_per_min": ("total_amount", "trip_duration_min"),
    "tip_rate": ("tip_amount", "fare_amount"),
    "revenue_per_passenger": ("total_amount", "passenger_count"),
}

# Source columns of each derived fact column that depends on more than the trip key.
COLUMN_DEPENDENCIES = {
    **RATIOS,
    "payment_type_desc": ("payment_type",),
    "rate_code_desc": ("rate_code_id",),
    "reporting_gap": ("total_amount", "calculated_total"),
    "reconciliation_status": ("total_amount", "calculated_total"),
}

TIME_ATTRIBUTES = ("time_slot", "hour_of_day", "day_of_week_name", "is_weekend")
FACT_COLUMNS = (
    "trip_id",
    *RIDE_KEY,
    "payment_type",
    "payment_type_desc",
    "rate_code_id",
    "rate_code_desc",
    SOURCE_FILE,
    *ZONE_NAME_COLUMNS,
    *TIME_ATTRIBUTES,
    "passenger_count",
    "trip_distance",
    "trip_duration_min",
    "is_airport_trip",
    "fare_amount",
    "tip_amount",
    "total_amount",
    "calculated_total",
    "reporting_gap",
    "reconciliation_status",
    *RATIOS,
)


def is_revenue_trip(payment_types: Collection[int] = REVENUE_PAYMENT_TYPES) -> Column:
    """Return whether a staged row is valid and has one of ``payment_types``; null for a null payment type."""
    return col("payment_type").isin(*payment_types) & ~col("is_invalid_trip")


@cache
def trip_key() -> dict[str, Column]:
    """Return the trip key's grouping expressions by column name."""
    return {
        name: amount_key(col(name)) if name in KEY_AMOUNT_COLUMNS else col(name)
        for name in TRIP_KEY
    }


@cache
def trip_id() -> Column:
    """Return the trip's surrogate key. It depends only on the trip key, so it is stable across runs and engines."""
    return surrogate_key(
        *map(col, RIDE_KEY),
        *[to_decimal_amount(col(name)) for name in KEY_AMOUNT_COLUMNS],
    )


def select_trip_keys(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the trip key and ``extra_columns``."""
    return df.select(
        *RIDE_KEY,
        *[trip_key()[name].alias(name) for name in KEY_AMOUNT_COLUMNS],
        *extra_columns,
    )


def with_trip_id(keys: DataFrame) -> DataFrame:
    """Convert trip keys to their published schema, with ``trip_id`` first and the amounts as decimals."""
    amounts = [to_decimal_amount(col(name)).alias(name) for name in KEY_AMOUNT_COLUMNS]
    return keys.select(trip_id().alias("trip_id"), *RIDE_KEY, *amounts)


def deduplicate_trips(
    df: DataFrame, order_by: Sequence[str] = DEDUP_ORDER, within: Sequence[str] = ()
) -> DataFrame:
    """Return one record per trip, with its key columns and the ``order_by`` columns used to choose it.

    ``within`` lists extra columns that ``df`` is already partitioned by. They must be equal across a trip's duplicates.
    """
    candidates = df.selectExpr(*dict.fromkeys([*within, *TRIP_KEY, *order_by]))
    return top_n_per_group(
        candidates,
        [*within, *trip_key().values()],
        list(map(_dedup_sort_order, order_by)),
        1,
    ).drop("place")


@cache
def precedence() -> Column:
    """Return a sort key for comparing duplicates. It is highest for the record :func:`deduplicate_trips` keeps."""
    # Nulls sort lowest in a struct, so inverting the values makes the first "ascending, nulls last" row the maximum.
    integral_columns = (
        "passenger_count",
        "rate_code_id",
        "payment_type",
        "is_airport_trip",
    )
    file_column, *tiebreakers = DEDUP_ORDER
    inverted = [
        (
            bitwise_not(col(name).cast("bigint"))
            if name in integral_columns
            else -col(name)
        )
        for name in tiebreakers
    ]
    return struct(file_column, *inverted)


def build_revenue_trips(
    staged: DataFrame,
    columns: Sequence[str],
    payment_types: Collection[int] = REVENUE_PAYMENT_TYPES,
) -> DataFrame:
    """Return deduplicated revenue trips with the requested fact columns. Zone names are not supported.

    Filtering runs first, so an invalid duplicate never replaces a valid record. Only the prefix of
    ``DEDUP_ORDER`` that can affect the requested columns is used, so the rest is neither read nor
    shuffled. If they all derive from the trip key, a plain ``distinct`` is enough.
    """
    revenue_trips = staged.filter(is_revenue_trip(payment_types))
    required_columns = {
        source for name in columns for source in COLUMN_DEPENDENCIES.get(name, (name,))
    }
    prefix_length = max(
        (i for i, name in enumerate(DEDUP_ORDER, start=1) if name in required_columns),
        default=0,
    )
    trips = (
        deduplicate_trips(revenue_trips, DEDUP_ORDER[:prefix_length])
        if prefix_length
        else select_trip_keys(revenue_trips).distinct()
    )
    return _with_derived_columns(trips, columns).selectExpr(*columns)


def build_trip_facts(
    staged: DataFrame,
    zones: DataFrame,
    columns: Sequence[str] = FACT_COLUMNS,
    payment_types: Collection[int] = REVENUE_PAYMENT_TYPES,
) -> DataFrame:
    """Build the trip fact table, optionally with a subset of its columns."""
    prefixes = [
        prefix
        for prefix in TRIP_END_PREFIXES
        if f"{prefix}_borough" in columns or f"{prefix}_zone" in columns
    ]
    base_columns = [
        name
        for name in dict.fromkeys([*ROUTE_KEY, *columns])
        if name not in ZONE_NAME_COLUMNS
    ]
    return with_zone_names(
        build_revenue_trips(staged, base_columns, payment_types), zones, prefixes
    ).selectExpr(*columns)


def to_fact_rows(trips: DataFrame, zones: DataFrame, *extra_columns: str) -> DataFrame:
    """Enrich the output of :func:`deduplicate_trips` to full fact rows, followed by ``extra_columns``."""
    return with_zone_names(
        _with_derived_columns(trips, FACT_COLUMNS), zones
    ).selectExpr(*FACT_COLUMNS, *extra_columns)


def _with_derived_columns(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    derived = _derived_fact_columns()
    with_duration = trips.withColumn("trip_duration_min", derived["trip_duration_min"])
    return with_duration.withColumns(
        {name: derived[name] for name in columns if name in derived}
    )


@cache
def _dedup_sort_order(name: str) -> Column:
    return desc(name) if name == SOURCE_FILE else asc_nulls_last(name)


@cache
def _derived_fact_columns() -> dict[str, Column]:
    calendar = calendar_columns("pickup_datetime")
    return {
        **derived_columns(),
        "trip_id": trip_id(),
        **{name: calendar[name] for name in TIME_ATTRIBUTES},
        **{name: safe_ratio(*operands) for name, operands in RATIOS.items()},
    }
