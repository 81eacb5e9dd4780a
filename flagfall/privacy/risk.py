"""Re-identification risk metrics for trip data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    hour,
    inline,
    lag,
    lit,
    posexplode,
    struct,
    when,
)

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import safe_ratio, integer_divide
from flagfall.functions.clock import MICROS_PER_MINUTE, to_micros, weekday_name
from flagfall.functions.predicates import has
from flagfall.operators.joins import join_dimension
from flagfall.plans.dimensions import TRIP_END_PREFIXES
from flagfall.plans.facts import ROUTE_KEY

PLACE_LEVELS = ("zone", "borough")

# Bucket size in minutes for each pickup time granularity.
TIME_LEVELS = {"minute": 1, "hour": 60, "day": 24 * 60}

SMALL_GROUP_THRESHOLD = 5


def compute_anonymity_set_sizes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count unique trips and trips in small anonymity sets at each location and time granularity."""
    levels = [
        (place_level, time_level)
        for place_level in PLACE_LEVELS
        for time_level in TIME_LEVELS
    ]
    # Identify each borough by its minimum zone ID so that all shuffled columns are numeric.
    boroughs = zones.withColumn(
        "borough_id", F.min("location_id").over(Window.partitionBy("borough"))
    )
    trips = trips.filter(has("pickup_datetime"))
    for prefix in TRIP_END_PREFIXES:
        trips = join_dimension(
            trips,
            f"{prefix}_location_id",
            boroughs,
            "location_id",
            {"borough_id": f"{prefix}_borough_id"},
        )
    minute = integer_divide(to_micros(col("pickup_datetime")), MICROS_PER_MINUTE)

    def build_quasi_identifier(level: int, place_level: str, time_level: str) -> Column:
        area_column = "location_id" if place_level == "zone" else "borough_id"
        return struct(
            lit(level).alias("level"),
            col(f"pu_{area_column}").alias("origin"),
            col(f"do_{area_column}").alias("destination"),
            integer_divide("minute", TIME_LEVELS[time_level]).alias("period"),
        )

    quasi_identifiers = array(
        *[
            build_quasi_identifier(level, *level_names)
            for level, level_names in enumerate(levels)
        ]
    )
    generalized = trips.withColumn("minute", minute).select(inline(quasi_identifiers))
    group_size = col("count")
    metrics = (
        generalized.groupBy(*generalized.columns)
        .count()
        .groupBy("level")
        .agg(
            count("*").alias("group_count"),
            F.max(group_size).alias("largest_group"),
            count_if(group_size == 1).alias("unique_trips"),
            F.sum(when(group_size < SMALL_GROUP_THRESHOLD, group_size)).alias(
                f"trips_below_{SMALL_GROUP_THRESHOLD}"
            ),
            safe_ratio(count_if(group_size == 1), F.sum(group_size)).alias(
                "unique_share"
            ),
        )
    )
    level_names = [
        struct(
            lit(place_level).alias("place_level"), lit(time_level).alias("time_level")
        )
        for place_level, time_level in levels
    ]
    all_levels = trips.sparkSession.range(1).select(
        posexplode(array(*level_names)).alias("level", "names")
    )
    _, *count_columns, share_column = metrics.columns
    return (
        all_levels.join(metrics, "level", "left")
        .select("names.*", *count_columns, share_column)
        .fillna(0, count_columns)
    )


def find_weekly_patterns(
    trips: DataFrame, min_weeks: int = 4, slot_minutes: int = 15
) -> DataFrame:
    """Find routes taken on the same weekday and in the same time slot in at least ``min_weeks`` weeks."""
    pickup = col("pickup_datetime")
    minute_of_day = (hour(pickup) * 60 + F.minute(pickup)).cast("bigint")
    slot_start = (minute_of_day - minute_of_day % slot_minutes).alias("start_minute")
    daily_trips = trips.filter(has("pickup_datetime", *ROUTE_KEY)).groupBy(
        *ROUTE_KEY, slot_start, pickup.cast("date").alias("day")
    )
    daily_trips = daily_trips.count().withColumn(
        "day_of_week_name", weekday_name(col("day"))
    )

    # After aggregation, each pattern has at most one row per week, regardless of trip volume.
    pattern_key = [*ROUTE_KEY, "day_of_week_name", "start_minute"]
    pattern_window = Window.partitionBy(*pattern_key).orderBy("day")
    starts_streak = ~datediff("day", lag("day").over(pattern_window)).eqNullSafe(7)
    streak_start = F.max(when(col("starts_streak"), col("day")))
    streak_days = datediff(
        "day",
        streak_start.over(pattern_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    streaks = daily_trips.withColumn("starts_streak", starts_streak).withColumn(
        "streak_days", streak_days
    )
    patterns = streaks.groupBy(*pattern_key).agg(
        F.sum("count").alias("total_trips"),
        count("*").alias("weeks_seen"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        (F.max("streak_days") / 7 + 1).cast("bigint").alias("longest_streak"),
    )
    return patterns.filter(col("weeks_seen") >= min_weeks)


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many trips are uniquely identifiable by location and time, to show the effect of masking."""
    data = open_trips(spark, data_dir)
    return compute_anonymity_set_sizes(
        data.facts("pickup_datetime", *ROUTE_KEY), data.zones()
    )


def recurring_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly recurring trips that could identify a regular rider."""
    return find_weekly_patterns(
        open_trips(spark, data_dir).facts("pickup_datetime", *ROUTE_KEY)
    )
