"""Build the zone and hour dimensions and enrich trips with their attributes."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, dayofweek, hour, month, year

from flagfall.functions.clock import (
    OFF_PEAK,
    truncate_to_hour,
    is_weekend,
    time_slot,
    weekday_name,
)
from flagfall.operators.joins import join_dimension

# Prefixes of the pickup and dropoff columns.
TRIP_END_PREFIXES = ("pu", "do")
ZONE_NAME_COLUMNS = ("pu_borough", "pu_zone", "do_borough", "do_zone")


def build_zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Return one row per zone. ``location_id`` is unique, but zone names are not."""
    zones = zone_lookup.toDF(*[name.lower() for name in zone_lookup.columns])
    return zones.selectExpr(
        "locationid AS location_id", "borough", "zone", "service_zone"
    )


def hour_dimension(staged: DataFrame) -> DataFrame:
    """Return one row per distinct pickup hour, including null, across both valid and invalid trips."""
    hours = staged.select(
        truncate_to_hour(col("pickup_datetime")).alias("hour_timestamp")
    ).distinct()
    enriched = hours.withColumns(calendar_columns("hour_timestamp"))
    return enriched.fillna({"is_weekend": False, "time_slot": OFF_PEAK})


@cache
def calendar_columns(timestamp_column: str) -> dict[str, Column]:
    """Derive the hour dimension's attributes from a timestamp column. All are null for a null timestamp.

    The fact table uses these expressions directly, avoiding a join to a dimension built from the same trips.
    """
    timestamp = col(timestamp_column)
    return {
        "hour_of_day": hour(timestamp).cast("bigint"),
        "day_of_week_num": dayofweek(timestamp).cast("bigint"),
        "day_of_week_name": weekday_name(timestamp),
        "month": month(timestamp).cast("bigint"),
        "year": year(timestamp).cast("bigint"),
        "is_weekend": is_weekend(timestamp),
        "time_slot": time_slot(timestamp),
    }


def with_zone_names(
    df: DataFrame, zones: DataFrame, ends: Sequence[str] = TRIP_END_PREFIXES
) -> DataFrame:
    """Add the pickup (``pu``) and dropoff (``do``) borough and zone names. Unmatched location ids get nulls."""
    for prefix in ends:
        aliases = {"borough": f"{prefix}_borough", "zone": f"{prefix}_zone"}
        df = join_dimension(df, f"{prefix}_location_id", zones, "location_id", aliases)
    return df
