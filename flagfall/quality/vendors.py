"""Vendor submission audits: invalid trips, unreconciled totals and data outages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    when,
)

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.clock import to_month_index
from flagfall.functions.codes import KNOWN_VENDORS, REVENUE_PAYMENT_TYPES, payment_label
from flagfall.functions.fares import legacy_reporting_gap, sum_rounded_to_cents
from flagfall.operators.ranking import share_of_total
from flagfall.plans.measures import pickup_month, row_count
from flagfall.plans.staging import VALIDITY_RULES
from flagfall.sources.feeds import SOURCE_FILE, file_month_number

VENDOR_KEY = ("taxi_type", "vendor_id")


def count_invalid_reasons(staged: DataFrame) -> DataFrame:
    """Count invalid rows per vendor, in total and by rule. A row counts under every rule it violates."""
    invalid_count = count_if("is_invalid_trip")
    return staged.groupBy(*VENDOR_KEY).agg(
        row_count(),
        invalid_count.alias("invalid_rows"),
        (invalid_count / count("*")).alias("invalid_share"),
        *[
            count_if(col(measure) <= 0).alias(rule_name)
            for rule_name, measure in VALIDITY_RULES.items()
        ],
    )


def summarize_gaps_by_vendor(staged: DataFrame) -> DataFrame:
    """Summarize how often, and by how much, each vendor's totals differ from the itemized charges."""
    gap_stats = staged.groupBy(*VENDOR_KEY, "reconciliation_status").agg(
        row_count(),
        sum_rounded_to_cents("reporting_gap").alias("gap_sum"),
        F.round(F.max(F.abs("reporting_gap")), 2).alias("max_abs_gap"),
    )
    return gap_stats.select(
        *VENDOR_KEY,
        "reconciliation_status",
        "row_count",
        share_of_total("row_count", within=VENDOR_KEY).alias("vendor_share"),
        "gap_sum",
        "max_abs_gap",
        coalesce(col("vendor_id").isin(*KNOWN_VENDORS), lit(False)).alias(
            "is_known_vendor"
        ),
    )


def compare_reporting_gaps(staged: DataFrame) -> DataFrame:
    """Return each row's documented ``reporting_gap`` alongside the ``compat_gap`` used by legacy reports."""
    return staged.select(
        "taxi_type",
        SOURCE_FILE,
        "vendor_id",
        "pickup_datetime",
        "total_amount",
        "calculated_total",
        "reporting_gap",
        legacy_reporting_gap().alias("compat_gap"),
        "reconciliation_status",
    )


def summarize_payments_by_month(staged: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by payment type and month, including types excluded from gross revenue."""
    payment_type = col("payment_type")
    is_negative = col("total_amount") < 0
    aggs = {
        "row_count": count("*"),
        "invalid_rows": count_if("is_invalid_trip"),
        "negative_rows": count_if(is_negative),
        "net_amount": or_zero(sum_rounded_to_cents("total_amount")),
        "negative_amount": or_zero(
            sum_rounded_to_cents(when(is_negative, col("total_amount")))
        ),
    }
    groups = staged.groupBy("taxi_type", pickup_month(), payment_type)
    return groups.agg(*[expr.alias(name) for name, expr in aggs.items()]).select(
        "taxi_type",
        "pickup_month",
        payment_type,
        payment_label(payment_type).alias("payment_type_desc"),
        coalesce(~payment_type.isin(*REVENUE_PAYMENT_TYPES), lit(True)).alias(
            "is_excluded"
        ),
        *aggs,
    )


def find_vendor_outages(staged: DataFrame, min_expected_rows: int = 10) -> DataFrame:
    """Find runs of days with no rows where a vendor's average volume predicts at least ``min_expected_rows``.

    Only rows dated in their file's month count, so late-arriving or misdated rows cannot hide a gap. An
    ongoing outage extends to the last day on which any vendor has a row.
    """
    pickup = col("pickup_datetime")
    day = col("day")
    in_period = staged.filter(
        to_month_index(pickup) == file_month_number(col(SOURCE_FILE))
    )
    daily_counts = in_period.groupBy(
        *VENDOR_KEY, pickup.cast("date").alias("day")
    ).count()

    vendor_window = Window.partitionBy(*VENDOR_KEY)
    next_day = coalesce(
        lead(day).over(vendor_window.orderBy(day)),
        date_add(F.max(day).over(Window.partitionBy()), 1),
    )
    gap_days = (datediff(next_day, day) - 1).cast("bigint")
    active_span = (
        datediff(F.max(day).over(vendor_window), F.min(day).over(vendor_window)) + 1
    )
    gaps = daily_counts.select(
        *VENDOR_KEY,
        date_add(day, 1).alias("first_day"),
        date_sub(next_day, 1).alias("last_day"),
        gap_days.alias("silent_days"),
        (gap_days * F.sum("count").over(vendor_window) / active_span).alias(
            "expected_rows"
        ),
    )
    return gaps.filter(col("expected_rows") >= min_expected_rows)


def invalid_trip_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid trip counts by reason, per feed and vendor."""
    return count_invalid_reasons(open_trips(spark, data_dir).staged())


def reconciliation_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reconciliation status and gap sizes per feed and vendor."""
    return summarize_gaps_by_vendor(open_trips(spark, data_dir).staged())


def reporting_gap_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the current and legacy gap of every staged row, for comparing migrated reports with their originals."""
    return compare_reporting_gaps(open_trips(spark, data_dir).staged())


def excluded_payment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report disputes, voids, free rides and flex fares alongside card and cash payments, by month."""
    return summarize_payments_by_month(open_trips(spark, data_dir).staged())


def vendor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges with no trips from a vendor, e.g. due to an outage or a missing file."""
    return find_vendor_outages(open_trips(spark, data_dir).staged())
