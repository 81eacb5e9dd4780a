"""Fleet reports: utilization, net flow by zone, peak concurrency and wait times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero, safe_ratio, integer_divide
from flagfall.functions.clock import MICROS_PER_HOUR, MICROS_PER_SECOND, to_micros
from flagfall.functions.predicates import has
from flagfall.operators.timelines import (
    compute_daily_peak_overlap,
    compute_time_to_next_event,
)
from flagfall.plans.facts import ROUTE_KEY, TIMESTAMP_COLUMNS
from flagfall.plans.measures import avg_aggs, total_trips


def explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode trips into pickup and dropoff events in one scan, dropping those with a null ``location_id`` or ``at``."""
    event_structs = [
        struct(
            col(zone_col).alias("location_id"),
            col(time_col).alias("at"),
            lit(is_pickup).alias("is_pickup"),
        )
        for zone_col, time_col, is_pickup in (
            ("pu_location_id", "pickup_datetime", True),
            ("do_location_id", "dropoff_datetime", False),
        )
    ]
    return trips.select(inline(array(*event_structs))).filter(has("location_id", "at"))


def utilization(facts: DataFrame) -> DataFrame:
    """Compute occupied time and trips per active hour (a clock hour with a pickup) by zone and hour of day."""
    active_days = count_distinct(col("pickup_datetime").cast("date"))
    by_zone_hour = facts.filter(has("pickup_datetime")).groupBy(
        "pu_borough", "pu_zone", "hour_of_day"
    )
    return by_zone_hour.agg(
        total_trips(),
        active_days.alias("active_days"),
        (count("*") / active_days).alias("trips_per_active_hour"),
        F.sum("trip_duration_min").alias("occupied_minutes"),
        *avg_aggs("trip_duration_min", "revenue_per_min"),
    )


def compute_net_flow(trips: DataFrame) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) and its running total by zone and hour of day."""
    by_zone_hour = explode_trip_events(trips).groupBy(
        "location_id", F.hour("at").cast("bigint").alias("hour_of_day")
    )
    counts = by_zone_hour.agg(
        count_if("is_pickup").alias("pickups"),
        count_if(~col("is_pickup")).alias("dropoffs"),
    )
    net_inflow = col("dropoffs") - col("pickups")
    running_inflow = F.sum(net_inflow).over(
        Window.partitionBy("location_id").orderBy("hour_of_day")
    )
    return counts.withColumns(
        {"net_inflow": net_inflow, "running_inflow": running_inflow}
    )


def compute_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent trips per feed and day, and when it was first reached."""
    valid_trips = trips.filter(has("pickup_datetime", "dropoff_datetime"))
    peaks = compute_daily_peak_overlap(
        valid_trips, "taxi_type", "pickup_datetime", "dropoff_datetime"
    )
    return peaks.withColumnsRenamed(
        {"day": "trip_date", "started": "trips_started", "peak": "peak_trips"}
    )


def compute_pickup_wait_times(
    trips: DataFrame, max_wait_seconds: int = 3600
) -> DataFrame:
    """Summarize the time from a dropoff to the next pickup in the same zone, by zone and hour of day.

    Waits longer than ``max_wait_seconds`` are excluded from the wait statistics.
    """
    events = explode_trip_events(trips).select(
        "location_id",
        to_micros(col("at")).alias("tick"),
        col("is_pickup").alias("is_target"),
    )
    waits = compute_time_to_next_event(
        events, "location_id", max_wait_seconds * MICROS_PER_SECOND
    )
    hour = integer_divide("tick", MICROS_PER_HOUR) % 24
    wait_seconds = col("wait") / MICROS_PER_SECOND
    matched_dropoffs = F.sum(when(has("wait"), col("count")))
    return waits.groupBy("location_id", hour.alias("hour_of_day")).agg(
        F.sum("count").alias("dropoffs"),
        or_zero(matched_dropoffs).alias("followed_dropoffs"),
        safe_ratio(F.sum(wait_seconds * col("count")), matched_dropoffs).alias(
            "avg_wait_seconds"
        ),
        F.max(wait_seconds).alias("max_wait_seconds"),
    )


def zone_hour_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip duration and trips per active hour by pickup zone and hour of day."""
    pickup_cols = ("pu_borough", "pu_zone", "pickup_datetime", "hour_of_day")
    return utilization(
        open_trips(spark, data_dir).facts(
            *pickup_cols, "trip_duration_min", "revenue_per_min"
        )
    )


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each zone's surplus or deficit of cabs by hour of day."""
    return compute_net_flow(
        open_trips(spark, data_dir).facts(*TIMESTAMP_COLUMNS, *ROUTE_KEY)
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent trips per feed and day."""
    return compute_peak_concurrency(
        open_trips(spark, data_dir).facts("taxi_type", *TIMESTAMP_COLUMNS)
    )


def next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the wait between a dropoff and the next pickup in the same zone."""
    return compute_pickup_wait_times(
        open_trips(spark, data_dir).facts(*TIMESTAMP_COLUMNS, *ROUTE_KEY)
    )
