"""Fact rows pre-aggregated by all mart grouping keys. Subtotals are additive, so each month can be refreshed alone.

Each subtotal has a ``trips`` count, plus ``sum_`` and ``count_`` columns for every measure. The number of
subtotals per month is bounded by the cardinality of the zones, hours and codes, regardless of trip volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.plans.facts import RATIOS, TIME_ATTRIBUTES
from flagfall.plans.measures import pickup_year_and_month

GROUP_KEYS = (
    "taxi_type",
    "pu_borough",
    "pu_zone",
    *TIME_ATTRIBUTES,
    "vendor_id",
    "payment_type",
    "payment_type_desc",
    "rate_code_desc",
    "is_airport_trip",
)
MEASURES = ("total_amount", "tip_amount", "trip_distance", "trip_duration_min", *RATIOS)

_SINGLE_TRIP_EXPRS = {
    "trips": "1L",
    **{f"sum_{name}": f"double({name})" for name in MEASURES},
    **{f"count_{name}": f"bigint({name} IS NOT NULL)" for name in MEASURES},
}


def to_subtotal_rows(facts: DataFrame) -> DataFrame:
    """Convert each fact row to a single-trip subtotal."""
    measure_columns = [
        F.expr(f"{expr} AS {name}") for name, expr in _SINGLE_TRIP_EXPRS.items()
    ]
    return facts.select(*pickup_year_and_month(), *GROUP_KEYS, *measure_columns)


def aggregate_subtotals(facts: DataFrame) -> DataFrame:
    """Aggregate fact rows into subtotals by pickup ``year``, ``month`` and ``GROUP_KEYS``."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in _SINGLE_TRIP_EXPRS]
    return to_subtotal_rows(facts).groupBy("year", "month", *GROUP_KEYS).agg(*sums)


def total_trips() -> Column:
    """Sum the trip counts across subtotals."""
    return F.sum("trips").alias("total_trips")


def gross_revenue() -> Column:
    """Sum the total amount charged to passengers across subtotals."""
    return F.sum("sum_total_amount").alias("gross_revenue")


def mean(measure: str, among: str = "true") -> Column:
    """Return ``avg_<measure>`` over non-null values whose keys match the SQL predicate ``among``; null if none do."""
    total, count = (
        f"sum({prefix}_{measure}) FILTER (WHERE {among})" for prefix in ("sum", "count")
    )
    return F.expr(f"try_divide({total}, {count})").alias(f"avg_{measure}")
