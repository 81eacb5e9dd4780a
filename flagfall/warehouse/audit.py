"""Reconcile the stored fact table against a full build to find the months that differ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when, xxhash64

from flagfall.datasets import Warehouse
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.keys import row_hash
from flagfall.operators.bit_fields import PACKING_CONF
from flagfall.plans.facts import FACT_COLUMNS
from flagfall.plans.measures import pickup_month
from flagfall.session import (
    overridden,
    get_parallelism,
    estimate_task_count,
    estimate_task_count_from_files,
)
from flagfall.sources.stored_table import WriteDistribution
from flagfall.warehouse.days import build_facts_by_day


def compare_months(
    stored: DataFrame, expected: DataFrame, num_tasks: int | None = None
) -> DataFrame:
    """Count missing, surplus and changed trips per pickup month, with a ``needs_rebuild`` flag.

    Stored duplicates count as surplus, and a trip counts as changed if none of its stored rows match.
    Each row is shuffled once, reduced to its amount, a 96-bit id hash and a 64-bit row hash.
    If ``num_tasks`` is omitted, the stored rows are counted first to size the shuffle.
    """

    def select_fingerprints(facts: DataFrame, is_stored: bool) -> DataFrame:
        content_hash = row_hash(FACT_COLUMNS).alias("version")
        stored_flag = lit(is_stored).alias("is_stored")
        id_hashes = xxhash64("trip_id").alias("id_high"), F.hash("trip_id").alias(
            "id_low"
        )
        return facts.select(
            *id_hashes, content_hash, "total_amount", stored_flag, pickup_month()
        )

    is_stored = col("is_stored")
    amount = col("total_amount")
    key_columns = ("pickup_month", "id_high", "id_low")
    num_tasks = num_tasks or estimate_task_count(stored.sparkSession, stored.count())
    fingerprints = select_fingerprints(stored, True).union(
        select_fingerprints(expected, False)
    )
    fingerprints = fingerprints.repartition(
        max(num_tasks, get_parallelism(stored.sparkSession)), *key_columns
    )
    version_totals = fingerprints.groupBy(*key_columns, "version").agg(
        count_if(is_stored).alias("stored_trips"),
        count_if(~is_stored).alias("expected_trips"),
        F.sum(when(is_stored, amount)).alias("stored_revenue"),
        F.sum(when(~is_stored, amount)).alias("expected_revenue"),
    )
    count_aggs, revenue_aggs = (
        [
            or_zero(F.sum(f"{side}_{measure}")).alias(f"{side}_{measure}")
            for side in ("stored", "expected")
        ]
        for measure in ("trips", "revenue")
    )
    matched_count = least("stored_trips", "expected_trips")
    trip_totals = version_totals.groupBy(*key_columns).agg(
        *count_aggs, *revenue_aggs, F.sum(matched_count).alias("unchanged")
    )
    mismatch_counts = {
        "missing_trips": F.sum(col("expected_trips") - matched_count),
        "surplus_trips": F.sum(col("stored_trips") - matched_count),
        "changed_trips": F.sum(matched_count - col("unchanged")),
    }
    mismatch_aggs = [count.alias(name) for name, count in mismatch_counts.items()]
    needs_rebuild = (sum(mismatch_counts.values()) > 0).alias("needs_rebuild")
    return trip_totals.groupBy("pickup_month").agg(
        *count_aggs, *mismatch_aggs, *revenue_aggs, needs_rebuild
    )


def audit_fact_table(warehouse: Warehouse) -> DataFrame:
    """Reconcile the fact table against its raw tables and zones, month by month. Nothing is written."""
    spark, stored = warehouse.spark, warehouse.facts()
    num_tasks = estimate_task_count(
        spark,
        sum(
            sum(raw_table.files().values())
            for raw_table in warehouse.raw_tables.values()
        ),
    )
    # These rows are never written, so every day can be split across all tasks without a count to detect skew.
    expected = build_facts_by_day(
        warehouse.fact_table,
        warehouse.staged(),
        warehouse.zones(),
        WriteDistribution(num_tasks, lit(num_tasks)),
    )
    report = compare_months(
        stored, expected, estimate_task_count_from_files(spark, stored)
    )
    # The config overrides only apply inside this block, so collect the result (one row per month) here.
    with overridden(spark, PACKING_CONF):
        return spark.createDataFrame(report.toArrow(), report.schema)
