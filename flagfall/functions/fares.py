"""Fare calculations: itemized charges and their reconciliation with the trip total."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from flagfall.functions.arithmetic import or_zero

# Itemized charges that should add up to the total, in summation order.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Reconciliation statuses, and the maximum gap in dollars that counts as reconciled.
RECONCILED = "reconciled"
UNDERREPORTED = "underreported_components"
OVERCOUNTED = "overcounted_components"
GAP_TOLERANCE = 0.01


def itemized_total(charge_columns: Sequence[str] = CHARGE_COLUMNS) -> Column:
    """Sum the charge columns from left to right, treating nulls as 0."""
    return reduce(operator.add, map(or_zero, charge_columns))


def reporting_gap() -> Column:
    """Return the charged total minus the itemized total; negative if less was charged than itemized."""
    return col("total_amount") - col("calculated_total")


def legacy_reporting_gap() -> Column:
    """Compute the gap with the legacy formula, which subtracts only the fare and adds the other charges.

    The airport fee is excluded. Use this only for comparison with legacy reports.
    """
    other_charges = [
        or_zero(charge)
        for charge in CHARGE_COLUMNS
        if charge not in ("fare_amount", "airport_fee")
    ]
    return reduce(
        operator.add, other_charges, col("total_amount") - or_zero("fare_amount")
    )


def reconciliation_status(gap: Column, tolerance: float = GAP_TOLERANCE) -> Column:
    """Classify a reporting gap. A null total covers none of the charges, so it is classified as overcounted."""
    return (
        when(gap > tolerance, UNDERREPORTED)
        .when(gap >= -tolerance, RECONCILED)
        .otherwise(OVERCOUNTED)
    )


def sum_rounded_to_cents(amount: Column | str) -> Column:
    """Sum an amount across rows, rounding only the final result to cents."""
    return F.round(F.sum(amount), 2)
