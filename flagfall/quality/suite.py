"""The 35 data quality checks: 26 on the staged feeds, which gate every change, and 9 on the fact table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, least, lit

from flagfall.datasets import FACT_TABLE, TripData, Warehouse, open_trips
from flagfall.functions.codes import (
    KNOWN_VENDORS,
    PAYMENT_TYPES,
    REVENUE_PAYMENT_TYPES,
    TRIP_TYPES,
)
from flagfall.functions.fares import OVERCOUNTED, RECONCILED, UNDERREPORTED
from flagfall.operators.checks import (
    CHECK_ID_COLUMNS,
    WARN,
    Check,
    RowCheck,
    accepted_values,
    assertion,
    not_null,
    relationships,
    run_checks,
    unique,
    find_violations,
)
from flagfall.plans.facts import ROUTE_KEY, TIMESTAMP_COLUMNS
from flagfall.plans.measures import source_file_range_aggs, row_count
from flagfall.sources.feeds import FEEDS, SOURCE_FILE, YELLOW, Feed
from flagfall.warehouse.models import ensure_stored_facts

REPORT_TABLE = "dq_report"
FAILING_ROWS_TABLE = "dq_failing_rows"


@dataclass(frozen=True)
class Verdict:
    """The stored report of a validation run, with the number of checks that failed or warned."""

    report: DataFrame
    errors: int
    warnings: int

    @property
    def passed(self) -> bool:
        """Whether the run had no errors. Warnings do not fail a run."""
        return self.errors == 0


def code_checks(feed: Feed) -> list[RowCheck]:
    """Return checks against the published code lists. An unknown trip type does not affect revenue, so it only warns."""
    checks = [accepted_values("payment_type", PAYMENT_TYPES)]
    if feed.reports_trip_type:
        checks.append(accepted_values("trip_type", TRIP_TYPES, severity=WARN))
    return checks


def zone_checks(zones: DataFrame) -> list[RowCheck]:
    """Return referential integrity checks for the pickup and dropoff location IDs."""
    return [relationships(column, zones, "location_id") for column in ROUTE_KEY]


def staging_checks(feed: Feed, zones: DataFrame) -> list[RowCheck]:
    """Return all checks for one staged feed."""
    required_columns = (
        "vendor_id",
        *TIMESTAMP_COLUMNS,
        "total_amount",
        *ROUTE_KEY,
        "is_invalid_trip",
    )
    checks = [
        *map(not_null, required_columns),
        *zone_checks(zones),
        *code_checks(feed),
        accepted_values("taxi_type", [feed.name]),
    ]
    if not feed.serves_airports:
        checks.append(
            assertion(
                f"{feed.name}_has_no_airport_trips",
                "is_airport_trip",
                col("is_airport_trip"),
            )
        )
    if feed == YELLOW:
        has_unexplained_gap = (col("reconciliation_status") != RECONCILED) & ~col(
            "vendor_id"
        ).isin(*KNOWN_VENDORS)
        checks.append(
            accepted_values(
                "reconciliation_status", [RECONCILED, UNDERREPORTED, OVERCOUNTED]
            )
        )
        checks.append(
            assertion("total_amount_reconciles", "total_amount", has_unexplained_gap)
        )
    return checks


def fact_checks() -> list[Check]:
    """Return all checks for the fact table."""
    has_non_positive_measure = (
        least("total_amount", "trip_distance", "trip_duration_min") <= 0
    )
    return [
        *map(
            not_null,
            (
                "trip_id",
                "pickup_datetime",
                "total_amount",
                "revenue_per_mile",
                "pu_borough",
            ),
        ),
        unique("trip_id"),
        accepted_values("taxi_type", [feed.name for feed in FEEDS]),
        accepted_values("payment_type", REVENUE_PAYMENT_TYPES),
        assertion(
            "no_negative_revenue_in_facts", "total_amount", has_non_positive_measure
        ),
    ]


def check_staging(source: TripData, zones: DataFrame) -> DataFrame:
    """Build the staging check report, scanning each feed once."""
    reports = [
        _build_report(
            feed.staging_model, source.staged(feed), staging_checks(feed, zones)
        )
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, reports)


def check_all(
    warehouse: Warehouse, source: TripData, zones: DataFrame | None = None
) -> DataFrame:
    """Build the report of all checks on the staged rows of ``source`` and the warehouse's stored facts."""
    staging_report = check_staging(
        source, warehouse.zones() if zones is None else zones
    )
    return staging_report.unionByName(
        _build_report(FACT_TABLE, warehouse.facts(), fact_checks())
    )


def store_report(warehouse: Warehouse, report: DataFrame) -> Verdict:
    """Run every check in a report without failing fast, and write the results to the warehouse."""
    stored_report = warehouse.publish(REPORT_TABLE, report)
    errors, warnings = stored_report.agg(
        *[count_if(col("status") == status) for status in ("fail", "warn")]
    ).head()
    return Verdict(stored_report, errors, warnings)


def dq_staging_gate(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report failures per staging check. No fact table is needed, so this is cheap enough to run on every change."""
    source = open_trips(spark, data_dir)
    return store_report(
        Warehouse.create(spark, warehouse_dir), check_staging(source, source.zones())
    ).report


def dq_full_suite(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report failures per staging and fact check. The fact table is built first only if the source is an extract."""
    warehouse = Warehouse.create(spark, warehouse_dir)
    source = open_trips(spark, data_dir)
    return store_report(
        warehouse,
        check_all(ensure_stored_facts(source, warehouse), source, source.zones()),
    ).report


def dq_failing_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store each staged row once per failed check, with the columns needed to trace it to a vendor."""
    source = open_trips(spark, data_dir)
    zones = source.zones()
    violations = _find_staging_violations(
        source, {feed: staging_checks(feed, zones) for feed in FEEDS}
    ).select(
        *CHECK_ID_COLUMNS,
        "taxi_type",
        SOURCE_FILE,
        "vendor_id",
        *TIMESTAMP_COLUMNS,
        *ROUTE_KEY,
        "payment_type",
        "trip_type",
        "total_amount",
        "calculated_total",
    )
    return Warehouse.create(spark, warehouse_dir).publish(
        FAILING_ROWS_TABLE, violations
    )


def dq_unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report codes outside the published lists, with the row count and source file range of each."""
    violations = _find_staging_violations(
        open_trips(spark, data_dir), {feed: code_checks(feed) for feed in FEEDS}
    )
    bad_value = col("value").cast("bigint").alias("bad_value")
    return violations.groupBy("taxi_type", "column_name", bad_value, "severity").agg(
        row_count(), *source_file_range_aggs()
    )


def dq_orphan_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location IDs referenced by trips but missing from the zone lookup."""
    source = open_trips(spark, data_dir)
    violations = find_violations(source.staged(), zone_checks(source.zones()))
    location_id = col("value").cast("bigint").alias("location_id")
    return violations.groupBy("taxi_type", "column_name", location_id).agg(
        row_count(), *source_file_range_aggs()
    )


def _build_report(model: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return run_checks(df, checks).select(lit(model).alias("model"), "*")


def _find_staging_violations(
    source: TripData, checks_by_feed: dict[Feed, list[RowCheck]]
) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [
            find_violations(source.staged(feed), checks_by_feed[feed])
            for feed in checks_by_feed
        ],
    )
