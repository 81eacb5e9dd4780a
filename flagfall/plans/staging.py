"""Staging layer: conform both feeds to one schema and flag invalid trips without dropping any rows."""

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit

from flagfall.functions.arithmetic import or_zero
from flagfall.functions.clock import elapsed_time
from flagfall.functions.codes import payment_label, rate_label, trip_type_label
from flagfall.functions.fares import (
    CHARGE_COLUMNS,
    itemized_total,
    reconciliation_status,
    reporting_gap,
)
from flagfall.operators.evolution import align_to_schema
from flagfall.sources.feeds import SOURCE_FILE, Feed

STAGED_COLUMNS = (
    "vendor_id",
    SOURCE_FILE,
    "pickup_datetime",
    "dropoff_datetime",
    "trip_type",
    "trip_type_desc",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "pu_location_id",
    "do_location_id",
    "payment_type",
    *CHARGE_COLUMNS,
    "total_amount",
    "trip_duration_min",
    "calculated_total",
    "reporting_gap",
    "reconciliation_status",
    "is_invalid_trip",
    "payment_type_desc",
    "rate_code_desc",
    "is_airport_trip",
    "taxi_type",
)

# Maps each rule name to the column it checks. A trip is invalid if any of these is zero or negative.
VALIDITY_RULES = {
    "bad_fare": "fare_amount",
    "bad_distance": "trip_distance",
    "bad_total": "total_amount",
    "bad_duration": "trip_duration_min",
    "bad_passengers": "passenger_count",
}


def stage(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return one staged row per raw row of the given feeds. Supports both batch and streaming DataFrames."""
    trips = union_feeds(raw_by_feed)
    for columns in (_total_columns(), derived_columns(), _validity_columns()):
        trips = trips.withColumns(columns)
    return trips.selectExpr(*STAGED_COLUMNS)


def union_feeds(raw_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the raw feeds under common column names, filling missing columns with nulls."""
    return reduce(
        DataFrame.unionByName,
        [_to_common_schema(df, feed) for feed, df in raw_by_feed.items()],
    )


@cache
def derived_columns() -> dict[str, Column]:
    """Return the derived staging expressions, so downstream models can recompute the columns instead of shuffling them."""
    gap = reporting_gap()
    return {
        "trip_duration_min": elapsed_time(
            col("pickup_datetime"), col("dropoff_datetime"), "minute"
        ),
        "reporting_gap": gap,
        "reconciliation_status": reconciliation_status(gap),
        "payment_type_desc": payment_label(col("payment_type")),
        "rate_code_desc": rate_label(col("rate_code_id")),
    }


def get_column_renames(feed: Feed) -> dict[str, str]:
    """Return the raw-to-staged name mapping for the columns that staging renames."""
    return {
        "vendorid": "vendor_id",
        feed.pickup_column: "pickup_datetime",
        feed.dropoff_column: "dropoff_datetime",
        "ratecodeid": "rate_code_id",
        "pulocationid": "pu_location_id",
        "dolocationid": "do_location_id",
    }


def _to_common_schema(raw_df: DataFrame, feed: Feed) -> DataFrame:
    return (
        align_to_schema(raw_df, feed.schema)
        .withColumnsRenamed(get_column_renames(feed))
        .withColumns(_feed_columns(feed))
    )


@cache
def _feed_columns(feed: Feed) -> dict[str, Column]:
    columns = {"taxi_type": lit(feed.name)}
    if feed.serves_airports:
        columns.update(is_airport_trip=col("airport_fee") > 0)
    else:
        columns.update(is_airport_trip=lit(False), airport_fee=lit(None).cast("double"))
    if feed.reports_trip_type:
        columns.update(trip_type_desc=trip_type_label(col("trip_type")))
    else:
        columns.update(
            trip_type_desc=lit(None).cast("string"), trip_type=lit(None).cast("bigint")
        )
    return columns


@cache
def _total_columns() -> dict[str, Column]:
    return {
        "cbd_congestion_fee": or_zero("cbd_congestion_fee"),
        "calculated_total": itemized_total(),
    }


@cache
def _validity_columns() -> dict[str, Column]:
    # ``least`` skips nulls, so a missing measure never makes a trip invalid.
    return {
        "is_invalid_trip": coalesce(least(*VALIDITY_RULES.values()) <= 0, lit(False))
    }
