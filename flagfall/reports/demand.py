"""Reports on taxi demand over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lit, lpad, sequence, when

from flagfall.datasets import open_trips
from flagfall.functions.clock import truncate_to_hour, is_in_date_range
from flagfall.functions.predicates import has
from flagfall.operators.ranking import rank_descending, share_of_total
from flagfall.plans.dimensions import calendar_columns
from flagfall.plans.measures import gross_revenue, total_trips
from flagfall.sources.feeds import FEEDS
from flagfall.sources.landing import months_between

TREND_PERIOD = (date(2024, 1, 1), date(2025, 3, 31))

# Flag a day that differs by more than ANOMALY_FACTOR from its weekday's average over the previous BASELINE_WEEKS.
BASELINE_WEEKS = 4
ANOMALY_FACTOR = 2


def rank_weekdays_and_hours(trips: DataFrame) -> DataFrame:
    """Rank weekdays (breakdown ``day``) and hours of the day (``hour``) by trip count over the same trips."""
    hour = lpad(col("hour_of_day").cast("string"), 2, "0")
    by_day_hour = trips.filter(has("pickup_datetime")).groupBy(
        "day_of_week_name", "hour_of_day"
    )
    by_day_hour = by_day_hour.agg(total_trips(), gross_revenue()).withColumns(
        {"day": col("day_of_week_name"), "hour": hour}
    )
    totals = (
        by_day_hour.unpivot(
            ["total_trips", "gross_revenue"], ["day", "hour"], "breakdown", "label"
        )
        .groupBy("breakdown", "label")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            F.sum("gross_revenue").alias("gross_revenue"),
        )
    )
    return totals.withColumns(
        {
            "trip_share": share_of_total("total_trips", within=["breakdown"]),
            "demand_rank": rank_descending(col("total_trips"), within=["breakdown"]),
        }
    )


def compute_daily_trend(
    trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count trips per feed and day, including empty days, with a 7-day rolling average and an anomaly flag."""
    pickup = col("pickup_datetime")
    history_start = start_date - timedelta(weeks=BASELINE_WEEKS)
    counts = trips.filter(is_in_date_range(pickup, history_start, end_date))
    counts = counts.groupBy("taxi_type", pickup.cast("date").alias("trip_date")).agg(
        total_trips()
    )
    date_spine = (
        trips.sparkSession.range(1)
        .select(explode(lit([feed.name for feed in FEEDS])).alias("taxi_type"))
        .withColumn("trip_date", explode(sequence(lit(history_start), lit(end_date))))
    )
    daily_counts = date_spine.join(counts, date_spine.columns, "left").fillna(
        0, "total_trips"
    )

    trips, baseline = col("total_trips"), col("usual_trips")
    feed_window = Window.partitionBy("taxi_type").orderBy("trip_date")
    rolling_sum = F.sum(trips).over(feed_window.rowsBetween(-6, 0))
    same_weekday_sum = sum(
        lag(trips, 7 * week).over(feed_window) for week in range(1, BASELINE_WEEKS + 1)
    )
    trend = daily_counts.withColumns(
        {
            "avg_7_days": rolling_sum / 7,
            "usual_trips": same_weekday_sum / BASELINE_WEEKS,
        }
    )
    demand_flag = (
        when(baseline == 0, "no_history")
        .when(trips > baseline * ANOMALY_FACTOR, "surge")
        .when(trips < baseline / ANOMALY_FACTOR, "slump")
        .otherwise("normal")
    )
    return trend.filter(col("trip_date") >= lit(start_date)).withColumn(
        "demand_flag", demand_flag
    )


def build_hourly_series(hour_dim: DataFrame, trips: DataFrame) -> DataFrame:
    """Join trip counts and revenue to the hour dimension, filling 0 where every submitted trip was rejected.

    Hours with streamed trips are included even if they are not yet in the dimension.
    """
    totals = trips.groupBy(
        truncate_to_hour(col("pickup_datetime")).alias("hour_timestamp")
    )
    totals = totals.agg(total_trips(), gross_revenue())
    series = hour_dim.join(totals, "hour_timestamp", "full").filter(
        has("hour_timestamp")
    )
    return series.withColumns(calendar_columns("hour_timestamp")).fillna(
        0, ["total_trips", "gross_revenue"]
    )


def busiest_days_and_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekdays and hours of the day, each ranked by trip count."""
    trips = open_trips(spark, data_dir).facts(
        "pickup_datetime", "day_of_week_name", "hour_of_day", "total_amount"
    )
    return rank_weekdays_and_hours(trips)


def daily_demand_trend(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = TREND_PERIOD
) -> DataFrame:
    """Report daily trips per feed, flagging surges, slumps and days that are missing from the data."""
    start_date, end_date = period
    months = months_between(start_date - timedelta(weeks=BASELINE_WEEKS), end_date)
    return compute_daily_trend(
        open_trips(spark, data_dir).facts(
            "taxi_type", "pickup_datetime", months=months
        ),
        start_date,
        end_date,
    )


def hourly_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report an hourly time series of trips and revenue, with calendar attributes for slicing."""
    data = open_trips(spark, data_dir)
    return build_hourly_series(
        data.hours(), data.facts("pickup_datetime", "total_amount")
    )
