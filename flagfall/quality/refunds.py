"""Refund matching and net revenue. Vendors reverse a charge by resubmitting the ride with negative amounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.keys import amount_key, to_decimal_amount
from flagfall.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    prefilter_by_keys,
)
from flagfall.plans.facts import RIDE_KEY, ROUTE_KEY, TIMESTAMP_COLUMNS, is_revenue_trip
from flagfall.plans.measures import pickup_month, total_trips
from flagfall.sources.feeds import SOURCE_FILE
from flagfall.sources.scratch import materialize

# Ride key columns in output order. A reversal cancels charges with the same ride key and amount.
REFUND_KEY = ("taxi_type", "vendor_id", *TIMESTAMP_COLUMNS, *ROUTE_KEY)


def refund_amount() -> Column:
    """Return the absolute total amount as a grouping key."""
    return amount_key(F.abs("total_amount")).alias("amount")


def is_reversal() -> Column:
    """Return whether a staged row is a reversal, i.e. has a negative total."""
    return col("total_amount") < 0


def match_refunds(staged: DataFrame) -> DataFrame:
    """Match reversals to the charges they cancel, and flag charges still counted as revenue.

    Reversals and charges are counted in one aggregation, so duplicates cannot cause join fan-out.
    """
    reversed_rides = prefilter_by_keys(staged, staged.filter(is_reversal()), RIDE_KEY)
    ride_counts = (
        reversed_rides.filter(col("total_amount") != 0)
        .groupBy(*RIDE_KEY, refund_amount())
        .agg(
            count_if(is_reversal()).alias("reversals"),
            count_if(~is_reversal()).alias("charges"),
            F.min(when(is_reversal(), col(SOURCE_FILE))).alias("reversal_file"),
            (count_if(is_revenue_trip()) > 0).alias("is_in_revenue"),
        )
    )
    status = when(col("charges") == 0, "orphan").when(
        col("charges") == col("reversals"), "matched"
    )
    return ride_counts.filter(col("reversals") > 0).select(
        *REFUND_KEY,
        to_decimal_amount(col("amount")).alias("amount"),
        "reversals",
        "charges",
        status.otherwise("unbalanced").alias("status"),
        "reversal_file",
        "is_in_revenue",
    )


def compute_revenue_after_refunds(trips: DataFrame, staged: DataFrame) -> DataFrame:
    """Compute monthly net revenue: gross revenue minus that of fact trips with a matching staged reversal."""
    reversals = materialize(
        staged.filter(is_reversal()).select(*RIDE_KEY, refund_amount()).distinct()
    )
    refund_flags = broadcast_if_small(reversals.withColumn("is_refunded", lit(True)))
    flagged_trips = null_safe_join(
        trips.select("*", refund_amount()), refund_flags, reversals.columns, "left"
    )
    monthly_totals = flagged_trips.groupBy("taxi_type", pickup_month()).agg(
        total_trips(),
        or_zero(F.sum("total_amount")).alias("gross_revenue"),
        count("is_refunded").alias("refunded_trips"),
        or_zero(F.sum(when(col("is_refunded"), col("total_amount")))).alias(
            "refunded_revenue"
        ),
    )
    return monthly_totals.withColumn(
        "net_revenue", col("gross_revenue") - col("refunded_revenue")
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reversals matched to their charges, to show the refunded revenue in the fact table."""
    return match_refunds(open_trips(spark, data_dir).staged())


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue per feed, net of refunds."""
    data = open_trips(spark, data_dir)
    return compute_revenue_after_refunds(
        data.facts(*RIDE_KEY, "total_amount"), data.staged()
    )
