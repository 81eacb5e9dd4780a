"""Gross revenue reports: sources, charge breakdown and growth."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    max_by,
    struct,
    when,
)

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero, safe_ratio
from flagfall.functions.clock import is_in_date_range, timestamp_ntz_literal
from flagfall.functions.codes import FLEX, REVENUE_PAYMENT_TYPES
from flagfall.functions.fares import CHARGE_COLUMNS, sum_rounded_to_cents
from flagfall.functions.predicates import has
from flagfall.operators.order_statistics import continuous_medians
from flagfall.plans.dimensions import with_zone_names
from flagfall.plans.facts import is_revenue_trip, precedence, trip_key
from flagfall.plans.measures import (
    airport_and_standard_fare_aggs,
    gross_revenue,
    pickup_month,
    pickup_year_and_month,
    total_trips,
)
from flagfall.sources.landing import months_between
from flagfall.sources.scratch import materialize

CONGESTION_FEE_START = date(2025, 1, 5)
COMPARISON_WINDOW_DAYS = 56


def summarize_by_rate_type(trips: DataFrame) -> DataFrame:
    """Aggregate revenue by feed and rate type, with subtotals and a grand total labeled ``all``."""
    keys = ["taxi_type", "rate_code_desc"]
    # Pre-aggregate because the cube expands each input row into four.
    aggregated = trips.groupBy(*keys).agg(
        total_trips(), gross_revenue(), count("total_amount").alias("priced")
    )
    cubed = aggregated.cube(*keys).agg(
        F.sum("total_trips").alias("total_trips"),
        F.sum("gross_revenue").alias("gross_revenue"),
        safe_ratio(F.sum("gross_revenue"), F.sum("priced")).alias("avg_fare"),
    )
    is_grand_total = isnull("taxi_type") & isnull("rate_code_desc")
    grand_total = F.max(when(is_grand_total, col("gross_revenue"))).over(
        Window.partitionBy()
    )
    return cubed.withColumn(
        "revenue_share", safe_ratio("gross_revenue", grand_total)
    ).fillna("all", keys)


def compare_airport_trips(trips: DataFrame) -> DataFrame:
    """Compare trip counts and average fares of airport and standard trips by month."""
    is_airport = col("is_airport_trip")
    monthly_totals = trips.groupBy(*pickup_year_and_month()).agg(
        count_if(is_airport).alias("airport_trips"),
        count_if(~is_airport).alias("standard_trips"),
        count_if(is_airport.isNull()).alias("unknown_trips"),
        or_zero(F.sum(when(is_airport, col("total_amount")))).alias("airport_revenue"),
        *airport_and_standard_fare_aggs(),
    )
    return monthly_totals.withColumn(
        "premium_ratio", safe_ratio("avg_airport_fare", "avg_standard_fare")
    )


def compare_revenue_policies(
    staged: DataFrame, payment_types: Collection[int], extra_types: Collection[int]
) -> DataFrame:
    """Compute monthly trips and revenue for ``payment_types``, with and without ``extra_types``.

    Duplicates of a trip have the same total to nine decimal places, so both policies share one deduplication.
    """
    trips = (
        staged.filter(is_revenue_trip([*payment_types, *extra_types]))
        .groupBy(*trip_key().values())
        .agg(
            bool_or(is_revenue_trip(payment_types)).alias("counts"),
            F.min("total_amount").alias("charged"),
        )
    )
    return trips.groupBy("taxi_type", pickup_month()).agg(
        count_if("counts").alias("total_trips"),
        or_zero(F.sum(when(col("counts"), col("charged")))).alias("gross_revenue"),
        count("*").alias("trips_with_flex"),
        or_zero(F.sum("charged")).alias("revenue_with_flex"),
    )


def compute_borough_growth(facts: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios and year-to-date revenue per borough."""
    monthly_totals = (
        facts.filter(has("pickup_datetime", "pu_borough"))
        .groupBy("pu_borough", *pickup_year_and_month())
        .agg(total_trips(), or_zero(F.sum("total_amount")).alias("gross_revenue"))
    )
    borough_window = Window.partitionBy("pu_borough").orderBy(
        col("year") * 12 + col("month")
    )

    def growth_ratio(lag_months: int) -> Column:
        # A range frame matches on the month index, so a missing month yields null instead of an earlier month.
        prior_revenue = F.max("gross_revenue").over(
            borough_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_ratio("gross_revenue", prior_revenue)

    ytd_revenue = F.sum("gross_revenue").over(
        Window.partitionBy("pu_borough", "year").orderBy("month")
    )
    return monthly_totals.withColumns(
        {
            "month_ratio": growth_ratio(1),
            "year_ratio": growth_ratio(12),
            "year_to_date": ytd_revenue,
        }
    )


def compute_charge_breakdown(staged: DataFrame) -> DataFrame:
    """Break down monthly revenue, before deduplication, into the nine charges and an unitemized remainder."""
    component_cols = {
        **{charge: charge for charge in CHARGE_COLUMNS},
        "unitemized": "reporting_gap",
    }
    monthly_totals = (
        staged.filter(is_revenue_trip() & has("total_amount"))
        .groupBy("taxi_type", pickup_month())
        .agg(
            gross_revenue(),
            *[
                or_zero(sum_rounded_to_cents(column)).alias(name)
                for name, column in component_cols.items()
            ],
        )
    )
    components = monthly_totals.unpivot(
        ["taxi_type", "pickup_month", "gross_revenue"],
        list(component_cols),
        "component",
        "amount",
    )
    return components.withColumn(
        "amount_share", safe_ratio("amount", "gross_revenue")
    ).drop("gross_revenue")


def compute_fee_impact(
    staged: DataFrame,
    zones: DataFrame,
    start: date = CONGESTION_FEE_START,
    days: int = COMPARISON_WINDOW_DAYS,
) -> DataFrame:
    """Compare demand, fee revenue, fares and speed per borough before and after the fee's start date.

    The fact table has no fee column, so the fee is read from the staged rows during deduplication.
    """
    pickup = col("pickup_datetime")
    keys = ["pu_borough", "period"]
    staged_in_range = staged.filter(
        is_revenue_trip()
        & is_in_date_range(pickup, start - timedelta(days), start + timedelta(days - 1))
    )
    speed = safe_ratio(60 * col("trip_distance"), "trip_duration_min")
    trips = staged_in_range.groupBy(*trip_key().values()).agg(
        max_by(struct("total_amount", speed.alias("mph")), precedence()).alias(
            "survivor"
        ),
        F.max(when(col("cbd_congestion_fee") > 0, col("cbd_congestion_fee"))).alias(
            "fee"
        ),
    )
    period = when(pickup < timestamp_ntz_literal(start), "before").otherwise("after")
    trips_with_borough = with_zone_names(trips, zones, ends=("pu",)).filter(
        has("pu_borough")
    )
    by_speed = materialize(
        trips_with_borough.groupBy(
            "pu_borough", period.alias("period"), "survivor.mph"
        ).agg(
            count("*").alias("count"),
            count("fee").alias("charged"),
            F.sum("fee").alias("fees"),
            count("survivor.total_amount").alias("priced"),
            F.sum("survivor.total_amount").alias("revenue"),
        )
    )
    totals = by_speed.groupBy(*keys).agg(
        F.sum("count").alias("total_trips"),
        F.sum("charged").alias("charged_trips"),
        or_zero(F.sum("fees")).alias("fee_revenue"),
        safe_ratio(F.sum("revenue"), F.sum("priced")).alias("avg_fare"),
    )
    median_speeds = continuous_medians(
        by_speed.select(*keys, "mph", "count"), keys, "mph"
    )
    return totals.join(
        median_speeds.select(*keys, col("median").alias("median_mph")), keys, "left"
    )


def revenue_by_rate_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gross revenue by rate type and feed, with subtotals."""
    return summarize_by_rate_type(
        open_trips(spark, data_dir).facts("taxi_type", "rate_code_desc", "total_amount")
    )


def airport_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly fare premium of airport trips over standard trips."""
    return compare_airport_trips(
        open_trips(spark, data_dir).facts(
            "pickup_datetime", "is_airport_trip", "total_amount"
        )
    )


def gross_revenue_with_flex(
    spark: SparkSession,
    data_dir: str,
    payment_types: Collection[int] = REVENUE_PAYMENT_TYPES,
) -> DataFrame:
    """Report monthly gross revenue with and without flex fares."""
    return compare_revenue_policies(
        open_trips(spark, data_dir).staged(), payment_types, extra_types=[FLEX]
    )


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly gross revenue growth per borough."""
    return compute_borough_growth(
        open_trips(spark, data_dir).facts(
            "pu_borough", "pickup_datetime", "total_amount"
        )
    )


def fare_component_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of monthly revenue from fares, tips, tolls, taxes and surcharges."""
    return compute_charge_breakdown(open_trips(spark, data_dir).staged())


def congestion_fee_impact(
    spark: SparkSession,
    data_dir: str,
    start: date = CONGESTION_FEE_START,
    days: int = COMPARISON_WINDOW_DAYS,
) -> DataFrame:
    """Compare the periods before and after the congestion fee took effect (eight weeks each by default)."""
    dataset = open_trips(spark, data_dir)
    months = months_between(start - timedelta(days), start + timedelta(days - 1))
    return compute_fee_impact(
        dataset.staged(months=months), dataset.zones(), start, days
    )
