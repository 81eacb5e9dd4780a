"""The five data marts. Each is a single aggregation with a map-side combine before the shuffle."""

from collections.abc import Callable
from functools import update_wrapper

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, when

from flagfall.functions.clock import WEEKDAYS
from flagfall.functions.codes import CARD
from flagfall.operators.ranking import rank_descending, share_of_total
from flagfall.plans.subtotals import to_subtotal_rows, gross_revenue, mean, total_trips


class Mart:
    """Decorator that lets a mart defined over subtotals be called on fact rows, with the same result."""

    def __init__(self, from_subtotals: Callable[[DataFrame], DataFrame]):
        self.from_subtotals = from_subtotals
        update_wrapper(self, from_subtotals)

    def __call__(self, facts: DataFrame) -> DataFrame:
        return self.from_subtotals(to_subtotal_rows(facts))


@Mart
def revenue(rows: DataFrame) -> DataFrame:
    """Aggregate revenue, average fares and airport metrics by borough, rate type, month and feed."""
    is_airport = col("is_airport_trip")
    return rows.groupBy(
        "pu_borough", "rate_code_desc", "year", "month", "taxi_type"
    ).agg(
        total_trips(),
        gross_revenue(),
        mean("total_amount").alias("avg_fare"),
        F.sum(when(is_airport, col("sum_total_amount")).otherwise(0.0)).alias(
            "airport_revenue"
        ),
        mean("total_amount", among="is_airport_trip").alias("avg_airport_fare"),
        mean("total_amount", among="NOT is_airport_trip").alias("avg_standard_fare"),
        mean("revenue_per_mile"),
        (F.sum(when(is_airport, col("trips")).otherwise(0)) / F.sum("trips")).alias(
            "airport_trip_share"
        ),
    )


@Mart
def zone_demand(rows: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup zone name, time slot, weekday and feed."""
    return rows.groupBy(
        "pu_zone",
        "pu_borough",
        "time_slot",
        "day_of_week_name",
        "is_weekend",
        "taxi_type",
    ).agg(
        total_trips(),
        gross_revenue(),
        *map(mean, ("revenue_per_mile", "trip_distance", "trip_duration_min")),
    )


@Mart
def driver_performance(rows: DataFrame) -> DataFrame:
    """Aggregate duration and earnings by pickup zone name, hour of day, weekend flag and feed.

    ``trips_per_hour`` is a group's trip count divided by its number of distinct hours of day. Each group has
    exactly one, or none if the pickup time is null, so no distinct count is needed. For trips per clock hour,
    see the utilization report.
    """
    aggregated = rows.groupBy(
        "pu_zone", "pu_borough", "hour_of_day", "time_slot", "is_weekend", "taxi_type"
    ).agg(
        total_trips(),
        *map(mean, ("trip_duration_min", "revenue_per_mile", "revenue_per_min")),
        gross_revenue(),
    )
    trips_per_hour = when(
        col("hour_of_day").isNotNull(), col("total_trips").cast("double")
    )
    return aggregated.withColumn("trips_per_hour", trips_per_hour)


@Mart
def demand_patterns(rows: DataFrame) -> DataFrame:
    """Aggregate demand by weekday, hour and feed, then rank the few hundred rows by descending trip count."""
    aggregated = rows.groupBy(
        "day_of_week_name", "hour_of_day", "time_slot", "is_weekend", "taxi_type"
    ).agg(
        total_trips(),
        gross_revenue(),
        mean("trip_duration_min"),
        mean("revenue_per_mile"),
    )
    return aggregated.withColumns(
        {
            "day_of_week_num": array_position(
                lit(list(WEEKDAYS)), col("day_of_week_name")
            ),
            "demand_rank": rank_descending(col("total_trips")),
        }
    )


@Mart
def customer_behavior(rows: DataFrame) -> DataFrame:
    """Aggregate card tips, share of all trips and revenue per passenger by payment type, vendor and feed."""
    tip_aggs = [
        mean(name, among=f"payment_type = {CARD}")
        for name in ("tip_rate", "tip_amount")
    ]
    aggregated = rows.groupBy(
        "payment_type", "payment_type_desc", "vendor_id", "taxi_type"
    ).agg(total_trips(), *tip_aggs, mean("revenue_per_passenger"), gross_revenue())
    *leading_columns, last_column = aggregated.columns
    return aggregated.select(
        *leading_columns,
        share_of_total("total_trips").alias("payment_type_share"),
        last_column,
    )


MARTS = {
    "mart_revenue": revenue,
    "mart_zone_demand": zone_demand,
    "mart_driver_performance": driver_performance,
    "mart_demand_patterns": demand_patterns,
    "mart_customer_behavior": customer_behavior,
}
