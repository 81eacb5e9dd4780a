"""Forecast daily pickups per zone for the coming weeks."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, dayofweek, explode, lit, sequence, when

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero, safe_ratio
from flagfall.functions.clock import is_in_date_range
from flagfall.sources.landing import months_between
from flagfall.sources.scratch import materialize

HISTORY_DATE_RANGE = (date(2024, 1, 1), date(2025, 2, 28))
FORECAST_DAYS = 28

# Half-life of the exponential decay used to estimate a zone's current demand level.
HALF_LIFE_DAYS = 28

# Trip count at which a zone's own weekly seasonality has the same weight as the citywide prior.
SEASONALITY_PRIOR_TRIPS = 200


def count_daily_pickups(
    trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count ``trips`` per ``location_id`` and ``day``. Days with no trips are omitted."""
    pickup = col("pickup_datetime")
    by_zone_day = trips.filter(is_in_date_range(pickup, start_date, end_date)).groupBy(
        "pu_location_id", pickup.cast("date")
    )
    return by_zone_day.count().toDF("location_id", "day", "trips")


def forecast_by_weekday(
    daily_counts: DataFrame, zones: DataFrame, train_start: date, train_end: date
) -> DataFrame:
    """Forecast ``predicted_trips`` per zone and ``weekday`` from the days ``train_start`` through ``train_end``.

    The forecast is the zone's recent demand level times its weekday share. Shares of low-volume zones shrink
    toward the citywide shares. ``baseline_trips`` is a seasonal naive baseline: the latest count for that weekday.
    """
    age_days = datediff(lit(train_end), "day")
    # Decay by whole weeks so that the level is not biased toward the most recent weekdays.
    weight = F.pow(lit(0.5), (age_days - age_days % 7) / HALF_LIFE_DAYS)
    total_weight = sum(
        0.5 ** ((days - days % 7) / HALF_LIFE_DAYS)
        for days in range((train_end - train_start).days + 1)
    )
    observed = daily_counts.filter(col("day").between(train_start, train_end)).groupBy(
        "location_id", dayofweek("day").alias("weekday")
    )
    observed = observed.agg(
        F.sum("trips").alias("trips"),
        F.sum(col("trips") * weight).alias("weighted"),
        F.sum(when(age_days < 7, col("trips"))).alias("baseline_trips"),
    )
    zone_weekdays = zones.select(
        "location_id", explode(sequence(lit(1), lit(7))).alias("weekday")
    )
    weekday_stats = zone_weekdays.join(observed, zone_weekdays.columns, "left").fillna(
        0
    )
    weekday_stats = weekday_stats.withColumn(
        "city_trips", F.sum("trips").over(Window.partitionBy("weekday"))
    )

    def sum_over_zone(col_name: str) -> Column:
        return F.sum(col_name).over(Window.partitionBy("location_id"))

    city_share = or_zero(safe_ratio("city_trips", sum_over_zone("city_trips")))
    smoothed_share = (col("trips") + SEASONALITY_PRIOR_TRIPS * city_share) / (
        sum_over_zone("trips") + SEASONALITY_PRIOR_TRIPS
    )
    predicted = 7 * smoothed_share * sum_over_zone("weighted") / total_weight
    return weekday_stats.select(
        *zone_weekdays.columns, "baseline_trips", predicted.alias("predicted_trips")
    )


def backtest(
    trips: DataFrame, zones: DataFrame, train_start: date, train_end: date, days: int
) -> DataFrame:
    """Return predicted and actual pickups per zone for each of the ``days`` days after ``train_end``."""
    forecast_start = train_end + timedelta(1)
    forecast_end = train_end + timedelta(days)
    daily_counts = materialize(count_daily_pickups(trips, train_start, forecast_end))
    weekday_forecast = forecast_by_weekday(daily_counts, zones, train_start, train_end)
    with_dates = weekday_forecast.withColumn(
        "day", explode(sequence(lit(forecast_start), lit(forecast_end)))
    )
    with_actuals = with_dates.filter(dayofweek("day") == col("weekday")).join(
        daily_counts, ["location_id", "day"], "left"
    )
    return with_actuals.select(
        "location_id",
        col("day").alias("forecast_date"),
        or_zero("trips").alias("actual_trips"),
        "baseline_trips",
        "predicted_trips",
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    history: tuple[date, date] = HISTORY_DATE_RANGE,
    days: int = FORECAST_DAYS,
) -> DataFrame:
    """Forecast daily pickups in every listed zone for the ``days`` days after ``history`` (four weeks by default)."""
    dataset, (train_start, train_end) = open_trips(spark, data_dir), history
    trips = dataset.facts(
        "pu_location_id",
        "pickup_datetime",
        months=months_between(train_start, train_end + timedelta(days)),
    )
    return backtest(trips, dataset.zones(), train_start, train_end, days)
