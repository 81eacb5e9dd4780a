"""K-anonymous trip counts, at the finest granularity that meets a minimum group size."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from flagfall.datasets import open_trips
from flagfall.functions.clock import truncate_to_hour
from flagfall.plans.facts import ROUTE_KEY
from flagfall.privacy.risk import SMALL_GROUP_THRESHOLD

BOROUGH_COLUMNS = ("pu_borough", "do_borough")
CELL_KEY = ("detail", "period_start", *BOROUGH_COLUMNS, *ROUTE_KEY)
WITHHELD = "withheld"


def compute_k_anonymous_counts(
    facts: DataFrame, min_crowd: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Count each trip in the finest location and time cell that has at least ``min_crowd`` trips.

    Smaller cells are rolled up to the next ``detail`` level. Trips left after the last level are suppressed
    into one ``withheld`` row with null location and time, so the counts still sum to the total.
    """
    cells = facts.withColumns(
        {"period_start": col("pickup_datetime"), "total_trips": lit(1)}
    )
    released_dfs = []
    for level, generalized_columns in _generalization_levels().items():
        grouped = cells.withColumns(
            {"detail": lit(level), **generalized_columns}
        ).groupBy(*CELL_KEY)
        cells = grouped.agg(F.sum("total_trips").alias("total_trips"))
        meets_threshold = col("total_trips") >= (0 if level == WITHHELD else min_crowd)
        released_dfs.append(cells.filter(meets_threshold))
        cells = cells.filter(~meets_threshold)
    return reduce(DataFrame.union, released_dfs)


def anonymous_trip_counts(
    spark: SparkSession, data_dir: str, min_crowd: int = SMALL_GROUP_THRESHOLD
) -> DataFrame:
    """Return origin-destination counts, keeping zone and hour only for cells with at least ``min_crowd`` trips."""
    return compute_k_anonymous_counts(
        open_trips(spark, data_dir).facts(
            "pickup_datetime", *BOROUGH_COLUMNS, *ROUTE_KEY
        ),
        min_crowd,
    )


def _generalization_levels() -> dict[str, dict[str, Column]]:
    """Return the column generalizations that each level applies on top of the previous one."""
    period_start = col("period_start")
    return {
        "zone_hour": {"period_start": truncate_to_hour(period_start)},
        "borough_hour": dict.fromkeys(ROUTE_KEY, lit(None).cast("bigint")),
        "borough_day": {
            "period_start": period_start.cast("date").cast("timestamp_ntz")
        },
        "borough_month": {
            "period_start": trunc(period_start.cast("date"), "month").cast(
                "timestamp_ntz"
            )
        },
        WITHHELD: {
            "period_start": lit(None).cast("timestamp_ntz"),
            **dict.fromkeys(BOROUGH_COLUMNS, lit(None).cast("string")),
        },
    }
