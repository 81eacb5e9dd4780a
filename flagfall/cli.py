"""Load, build, check and query a warehouse of taxi trips."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.catalog import REPORTS, REPORTS_BY_TOPIC
from flagfall.datasets import Warehouse, open_trips
from flagfall.quality.landed import audit_landing, waiting_schema_drift
from flagfall.quality.suite import Verdict, check_all, check_staging, store_report
from flagfall.session import build_session
from flagfall.sources.landing import FIRST_MONTH, month_range
from flagfall.sources.monthly_table import SMALL_FILE_BYTES
from flagfall.streaming.inbox import process_available, follow
from flagfall.streaming.jobs import JOB_NAMES, build_streaming_job
from flagfall.warehouse import repairs
from flagfall.warehouse.audit import audit_fact_table
from flagfall.warehouse.build import (
    compute_control_totals,
    full_build,
    run_monthly_refresh,
    publish_and_validate,
)
from flagfall.warehouse.compaction import compact_warehouse
from flagfall.warehouse.increments import (
    merge_after_mark,
    merge_new_files,
    refresh_revenue_mart,
)
from flagfall.warehouse.ingest import import_raw_tables, read_landed_month, load_landing
from flagfall.warehouse.models import read_validated_zone_list
from flagfall.warehouse.releases import diff_releases
from flagfall.warehouse.schemas import (
    register_session_views_and_functions,
    publish_schemas,
)

MAX_DISPLAY_ROWS = 40

# Exit codes. Python exits with 1 on an unhandled exception, which is the only case worth retrying.
SUCCESS, BAD_ARGUMENTS, CHECKS_FAILED = 0, 2, 3


def month(text: str) -> str:
    """Validate and normalize a ``YYYY-MM`` argument."""
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse's tables"},
    "landing": {
        "help": "folder that holds raw/FEED/YYYY/MM/FEED_tripdata_YYYY-MM.parquet"
    },
    "inbox": {
        "help": "folder with a subfolder of arriving Parquet files for each feed"
    },
    "data": {"help": "a warehouse, or an extract of <table>.parquet files"},
    "zones": {"help": "CSV file of the zone list"},
    "month": {"type": month, "help": "YYYY-MM"},
    "first": {"type": month, "help": "first month, as YYYY-MM"},
    "last": {"type": month, "help": "last month, as YYYY-MM"},
    "job": {"choices": JOB_NAMES},
    "name": {"choices": REPORTS, "metavar": "name", "help": "one of the reports below"},
    "statement": {"help": "Spark SQL over the models, such as fct_trips"},
    "candidate": {"help": "folder of the warehouse that is to be released"},
    "schema": {"help": "schema for the raw tables and all models"},
    "--analysts": {
        "help": "a further schema, for the trips and marts at borough level only"
    },
    "--columns": {
        "action": "store_true",
        "help": "show how the columns of the waiting files differ instead",
    },
    "--small-bytes": {
        "type": int,
        "default": SMALL_FILE_BYTES,
        "help": "size of a small file (default: %(default)s)",
    },
    "--zones": {"help": "CSV file of the zone list (default: keep the present one)"},
    "--source": {
        "help": "first import the raw rows and zones of this extract or warehouse"
    },
    "--since": {
        "type": month,
        "default": FIRST_MONTH,
        "help": "first month to load (default: %(default)s)",
    },
    "--as-of": {
        "type": month,
        "default": f"{date.today():%Y-%m}",
        "help": "last month to load (default: this month)",
    },
    "--after-mark": {
        "action": "store_true",
        "help": "merge only trips later than the latest stored pickup",
    },
    "--undated": {
        "action": "store_true",
        "help": "also rebuild the trips without a pickup time",
    },
    "--staging-only": {
        "action": "store_true",
        "help": "leave out the checks of the fact table",
    },
    "--follow": {
        "action": "store_true",
        "help": "keep running instead of stopping when all files are done",
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files of a feed in one batch (default: no limit)",
    },
    "--output": {
        "help": "write the whole result as Parquet to this new folder instead of showing its start"
    },
}


def load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new monthly files from the landing directory into the raw tables."""
    row_counts = load_landing(
        Warehouse.create(spark, options.warehouse),
        options.landing,
        options.as_of,
        options.since,
    )
    print(f"{len(row_counts)} files with {sum(row_counts.values())} rows loaded")


def status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the status of each monthly file: unpublished, pending, loaded, modified since loading, or missing."""
    audit_fn = waiting_schema_drift if options.columns else audit_landing
    status_df = audit_fn(
        Warehouse(spark, options.warehouse),
        options.landing,
        options.as_of,
        options.since,
    )
    _write_or_show(status_df.orderBy(*status_df.columns[:3]), options.output)


def build(spark: SparkSession, options: argparse.Namespace) -> Verdict:
    """Build all models from the raw tables, run the checks and show control totals."""
    warehouse = Warehouse.create(spark, options.warehouse)
    source = open_trips(spark, options.source) if options.source else warehouse
    zones = (
        read_validated_zone_list(spark, options.zones)
        if options.zones
        else source.zones()
    )
    if options.source:
        import_raw_tables(warehouse, source)
    validation = full_build(warehouse, warehouse, zones)
    _show(compute_control_totals(warehouse))
    return validation


def refresh(spark: SparkSession, options: argparse.Namespace) -> Verdict:
    """Run the monthly refresh: load new files, merge into the fact table, rebuild the marts and run the checks."""
    warehouse = Warehouse.create(spark, options.warehouse)
    zones = (
        read_validated_zone_list(spark, options.zones)
        if options.zones
        else warehouse.zones()
    )
    merge_fn = merge_after_mark if options.after_mark else merge_new_files
    return run_monthly_refresh(
        warehouse, options.landing, options.as_of, zones, merge_fn
    )


def refresh_revenue(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge loaded files between monthly runs and recompute only the affected months of the revenue mart."""
    print(
        f"{len(refresh_revenue_mart(Warehouse(spark, options.warehouse)))} months recomputed"
    )


def check(spark: SparkSession, options: argparse.Namespace) -> Verdict:
    """Run the data quality checks and save the report."""
    warehouse = Warehouse(spark, options.warehouse)
    results = (
        check_staging(warehouse, warehouse.zones())
        if options.staging_only
        else check_all(warehouse, warehouse)
    )
    return store_report(warehouse, results)


def audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the months in which the fact table differs from a full build."""
    audit_df = audit_fact_table(Warehouse(spark, options.warehouse))
    _write_or_show(
        audit_df.filter("needs_rebuild").orderBy("pickup_month"), options.output
    )


def diff(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show which columns of each model differ between this warehouse and a candidate."""
    diff_df = diff_releases(
        Warehouse(spark, options.warehouse), Warehouse(spark, options.candidate)
    )
    _write_or_show(
        diff_df.filter("added_rows + removed_rows + changed_rows > 0"), options.output
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Register the tables in the Spark catalog. Later jobs keep the entries in sync."""
    publish_schemas(
        Warehouse(spark, options.warehouse), options.schema, options.analysts
    )


def rebuild_months(spark: SparkSession, options: argparse.Namespace) -> Verdict:
    """Rebuild the fact table from the raw tables for a range of pickup months."""
    warehouse = Warehouse(spark, options.warehouse)
    repairs.rebuild_months(warehouse, options.first, options.last, options.undated)
    return publish_and_validate(warehouse, warehouse)


def replace_files(spark: SparkSession, options: argparse.Namespace) -> Verdict:
    """Replace a month's loaded files with the current versions in the landing directory."""
    warehouse = Warehouse(spark, options.warehouse)
    changes_df = repairs.replace_source_files(
        warehouse, read_landed_month(spark, options.landing, options.month)
    )
    print(f"{changes_df.count()} trips changed")
    return publish_and_validate(warehouse, warehouse)


def restate_zones(spark: SparkSession, options: argparse.Namespace) -> Verdict:
    """Apply a new zone list and update the zone names in the stored trips."""
    warehouse = Warehouse(spark, options.warehouse)
    changes_df = repairs.restate_zones(
        warehouse, read_validated_zone_list(spark, options.zones)
    )
    print(f"{changes_df.count()} trips changed")
    return publish_and_validate(warehouse, warehouse)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small files in the fact and raw tables for a range of months."""
    months = month_range(options.first, options.last)
    compact_warehouse(Warehouse(spark, options.warehouse), months, options.small_bytes)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over incoming files, resuming from its last checkpoint."""
    warehouse = Warehouse.create(spark, options.warehouse)
    writers = build_streaming_job(
        options.job, options.inbox, warehouse, options.files_per_batch
    )
    if options.follow:
        follow(spark, *writers)
    else:
        process_available(*writers)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report."""
    _write_or_show(REPORTS[options.name](spark, options.data), options.output)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Query the models and the masked trips in SQL."""
    register_session_views_and_functions(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options.output)


COMMANDS: dict[
    Callable[[SparkSession, argparse.Namespace], Verdict | None], tuple[str, ...]
] = {
    load: ("warehouse", "landing", "--since", "--as-of"),
    status: ("warehouse", "landing", "--since", "--as-of", "--columns", "--output"),
    build: ("warehouse", "--zones", "--source"),
    refresh: ("warehouse", "landing", "--zones", "--as-of", "--after-mark"),
    refresh_revenue: ("warehouse",),
    check: ("warehouse", "--staging-only"),
    audit: ("warehouse", "--output"),
    diff: ("warehouse", "candidate", "--output"),
    publish: ("warehouse", "schema", "--analysts"),
    rebuild_months: ("warehouse", "first", "last", "--undated"),
    replace_files: ("warehouse", "landing", "month"),
    restate_zones: ("warehouse", "zones"),
    compact: ("warehouse", "first", "last", "--small-bytes"),
    stream: ("warehouse", "inbox", "job", "--follow", "--files-per-batch"),
    report: ("data", "name", "--output"),
    sql: ("warehouse", "statement", "--output"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    try:
        validation = options.command(spark or build_session(), options)
    except FileNotFoundError as exc:
        print(f"flagfall: error: {exc}", file=sys.stderr)
        return BAD_ARGUMENTS
    if validation is None:
        return SUCCESS
    _show(validation.report.filter(col("status") != "pass"))
    print(f"{validation.errors} checks failed, {validation.warnings} warned")
    return SUCCESS if validation.passed else CHECKS_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flagfall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            epilog=_format_report_list() if command is report else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def _format_report_list() -> str:
    lines = []
    for topic, reports in REPORTS_BY_TOPIC.items():
        lines += [
            f"{topic}:",
            *[f"  {fn.__name__:35}{fn.__doc__.splitlines()[0]}" for fn in reports],
            "",
        ]
    return "\n".join(lines)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
