"""Reports on revenue per mile by location and time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, percentile_approx

from flagfall.datasets import open_trips
from flagfall.functions.predicates import has
from flagfall.operators.ranking import top_n_per_group, rank_descending
from flagfall.plans.dimensions import ZONE_NAME_COLUMNS
from flagfall.plans.measures import gross_revenue, avg_aggs, total_trips

ZONE_SLOT_KEY = ("pu_borough", "pu_zone", "time_slot")
SHIFT_KEY = ("day_of_week_name", "time_slot")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def rank_borough_slots(facts: DataFrame) -> DataFrame:
    """Rank each pickup borough and time slot pair by average revenue per mile, highest first."""
    groups = facts.filter(has("pu_borough", "time_slot")).groupBy(
        "pu_borough", "time_slot"
    )
    totals = groups.agg(total_trips(), gross_revenue(), *avg_aggs("revenue_per_mile"))
    return totals.withColumn("revenue_rank", rank_descending(_rounded_mean()))


def top_zones(facts: DataFrame, top_n: int = 10, min_trips: int = 10) -> DataFrame:
    """Return each time slot's top pickup zones by revenue per mile, requiring ``min_trips`` for a reliable mean."""
    groups = facts.filter(has("pu_zone", "time_slot", "revenue_per_mile")).groupBy(
        "time_slot", "pu_borough", "pu_zone"
    )
    totals = groups.agg(total_trips(), gross_revenue(), *avg_aggs("revenue_per_mile"))
    return _select_top_ranked(
        totals, ["time_slot"], ["pu_borough", "pu_zone"], top_n, min_trips
    )


def top_routes(facts: DataFrame, top_n: int = 3, min_trips: int = 5) -> DataFrame:
    """Return the top zone-to-zone routes by revenue per mile for each weekday and time slot."""
    groups = facts.filter(
        has("pu_zone", "do_zone", "time_slot", "revenue_per_mile")
    ).groupBy(*SHIFT_KEY, *ZONE_NAME_COLUMNS)
    totals = groups.agg(
        total_trips(), *avg_aggs("revenue_per_mile", "trip_duration_min")
    )
    return _select_top_ranked(totals, SHIFT_KEY, ZONE_NAME_COLUMNS, top_n, min_trips)


def revenue_per_mile_quantiles(facts: DataFrame) -> DataFrame:
    """Compute the approximate median and upper percentiles per zone and time slot, using bounded-size sketches."""
    sketch = percentile_approx(
        "revenue_per_mile", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    summary = (
        facts.filter(has("revenue_per_mile"))
        .groupBy(*ZONE_SLOT_KEY)
        .agg(total_trips(), sketch.alias("quantiles"))
    )
    quantiles = [
        col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return summary.select(*ZONE_SLOT_KEY, "total_trips", *quantiles)


def north_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the headline metric: revenue per mile by pickup borough and time slot."""
    facts = open_trips(spark, data_dir).facts(
        "pu_borough", "time_slot", "total_amount", "revenue_per_mile"
    )
    return rank_borough_slots(facts)


def best_zones_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten pickup zones with the highest revenue per mile in each time slot."""
    return top_zones(
        open_trips(spark, data_dir).facts(
            *ZONE_SLOT_KEY, "total_amount", "revenue_per_mile"
        )
    )


def best_shift_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three routes with the highest revenue per mile for each weekday and time slot."""
    return top_routes(
        open_trips(spark, data_dir).facts(
            *SHIFT_KEY, *ZONE_NAME_COLUMNS, "revenue_per_mile", "trip_duration_min"
        )
    )


def approx_revenue_per_mile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per mile quantiles, which are less sensitive than the mean to very short trips."""
    return revenue_per_mile_quantiles(
        open_trips(spark, data_dir).facts(*ZONE_SLOT_KEY, "revenue_per_mile")
    )


def _rounded_mean() -> Column:
    """Round the mean so that floating-point error from summation order does not affect ranking."""
    return F.round("avg_revenue_per_mile", 6)


def _select_top_ranked(
    totals: DataFrame,
    partition_columns: Sequence[str],
    tiebreakers: Sequence[str],
    top_n: int,
    min_trips: int,
) -> DataFrame:
    order_by = [_rounded_mean().desc(), *map(asc, tiebreakers)]
    top_ranked = top_n_per_group(
        totals.filter(col("total_trips") >= min_trips),
        partition_columns,
        order_by,
        top_n,
    )
    return top_ranked.select(
        *partition_columns,
        col("place").cast("bigint"),
        *totals.columns[len(partition_columns) :]
    )
