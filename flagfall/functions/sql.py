"""Fare and time functions for querying the published views in Spark SQL."""

from pyspark.sql import SparkSession

from flagfall.functions.clock import OFF_PEAK, TIME_SLOTS
from flagfall.functions.fares import CHARGE_COLUMNS


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``time_slot``, ``itemized_total``, ``safe_ratio`` and ``pseudonym`` as temporary SQL functions."""
    when_clauses = " ".join(
        f"WHEN hour(moment) BETWEEN {start} AND {end} THEN '{slot}'"
        for slot, (start, end) in TIME_SLOTS.items()
    )
    charge_params = ", ".join(f"{charge} DOUBLE DEFAULT 0" for charge in CHARGE_COLUMNS)
    total_expr = " + ".join(f"coalesce({charge}, 0)" for charge in CHARGE_COLUMNS)
    for definition in (
        f"time_slot(moment TIMESTAMP_NTZ) RETURN CASE {when_clauses} WHEN moment IS NOT NULL THEN '{OFF_PEAK}' END",
        f"itemized_total({charge_params}) RETURN {total_expr}",
        "safe_ratio(numerator DOUBLE, denominator DOUBLE) RETURN try_divide(numerator, denominator)",
        "pseudonym(value STRING) RETURN sha2(value, 256)",
    ):
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
