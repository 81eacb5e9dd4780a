"""Aggregate expressions shared by marts and reports to keep metric definitions consistent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from flagfall.functions.clock import month_label
from flagfall.functions.codes import CARD
from flagfall.plans.dimensions import calendar_columns
from flagfall.sources.feeds import SOURCE_FILE


def total_trips() -> Column:
    """Count trips."""
    return count("*").alias("total_trips")


def row_count() -> Column:
    """Count rows as submitted, including duplicates."""
    return count("*").alias("row_count")


def gross_revenue() -> Column:
    """Sum the total amount charged to passengers."""
    return F.sum("total_amount").alias("gross_revenue")


def avg_fare() -> Column:
    """Average the total amount charged to passengers."""
    return avg("total_amount").alias("avg_fare")


def avg_aggs(*columns: str) -> list[Column]:
    """Return ``avg_<name>`` for each column. For a ratio, this is the mean of ratios, not a ratio of sums."""
    return [avg(name).alias(f"avg_{name}") for name in columns]


def card_avg_aggs(*columns: str) -> list[Column]:
    """Like :func:`avg_aggs`, but over card payments only, because cash tips are not recorded."""
    return [
        avg(when(col("payment_type") == CARD, col(name))).alias(f"avg_{name}")
        for name in columns
    ]


def airport_and_standard_fare_aggs() -> list[Column]:
    """Average the total amount separately for airport and standard trips, excluding null ``is_airport_trip``."""
    is_airport = col("is_airport_trip")
    total = col("total_amount")
    return [
        avg(when(is_airport, total)).alias("avg_airport_fare"),
        avg(when(~is_airport, total)).alias("avg_standard_fare"),
    ]


def source_file_range_aggs() -> list[Column]:
    """Return the minimum and maximum source file name."""
    return [
        F.min(SOURCE_FILE).alias("first_file"),
        F.max(SOURCE_FILE).alias("last_file"),
    ]


def pickup_range_aggs() -> list[Column]:
    """Return the earliest and latest pickup time."""
    return [
        F.min("pickup_datetime").alias("first_pickup"),
        F.max("pickup_datetime").alias("last_pickup"),
    ]


def pickup_year_and_month() -> list[Column]:
    """Return the pickup year and month as numeric grouping keys."""
    return [
        calendar_columns("pickup_datetime")[name].alias(name)
        for name in ("year", "month")
    ]


def pickup_month() -> Column:
    """Return the pickup month as a ``YYYY-MM`` grouping key."""
    return month_label(col("pickup_datetime")).alias("pickup_month")
