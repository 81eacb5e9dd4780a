"""Reports on passenger booking and payment methods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import safe_ratio
from flagfall.functions.clock import time_slot
from flagfall.operators.ranking import share_of_total
from flagfall.plans.dimensions import with_zone_names
from flagfall.plans.facts import RATIOS, is_revenue_trip
from flagfall.plans.measures import (
    avg_fare,
    card_avg_aggs,
    gross_revenue,
    avg_aggs,
    row_count,
    total_trips,
)
from flagfall.sources.feeds import GREEN


def summarize_by_payment_type(trips: DataFrame) -> DataFrame:
    """Compare cash and card trips within each feed, including tip rate and revenue per passenger."""
    summary = trips.groupBy("taxi_type", "payment_type_desc").agg(
        total_trips(),
        gross_revenue(),
        *card_avg_aggs("tip_rate"),
        *avg_aggs("revenue_per_passenger")
    )
    return summary.select(
        "taxi_type",
        "payment_type_desc",
        "total_trips",
        share_of_total("total_trips", within=["taxi_type"]).alias("trip_share"),
        "gross_revenue",
        "avg_tip_rate",
        "avg_revenue_per_passenger",
    )


def summarize_by_trip_type(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Summarize paid trips by borough, time slot and trip type. Uses staged rows because facts have no trip type."""
    segment_key = ["pu_borough", "time_slot"]
    paid_trips = with_zone_names(
        staged.filter(is_revenue_trip()), zones, ends=("pu",)
    ).withColumns(
        {
            "time_slot": time_slot(col("pickup_datetime")),
            "revenue_per_mile": safe_ratio(*RATIOS["revenue_per_mile"]),
        }
    )
    summary = paid_trips.groupBy(*segment_key, "trip_type_desc").agg(
        row_count(), avg_fare(), *avg_aggs("revenue_per_mile")
    )
    share = share_of_total("row_count", within=segment_key).alias("type_share")
    return summary.select(
        *segment_key,
        "trip_type_desc",
        "row_count",
        share,
        "avg_fare",
        "avg_revenue_per_mile"
    )


def customer_payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the payment type split and tip rate for each feed."""
    measures = ("total_amount", "tip_rate", "revenue_per_passenger")
    return summarize_by_payment_type(
        open_trips(spark, data_dir).facts(
            "taxi_type", "payment_type", "payment_type_desc", *measures
        )
    )


def green_hail_vs_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare street-hailed and dispatched green taxi trips."""
    data = open_trips(spark, data_dir)
    return summarize_by_trip_type(data.staged(GREEN), data.zones())
