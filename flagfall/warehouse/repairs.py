"""Backfills and restatements outside the scope of a monthly run. Rebuild the marts after running any of them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from flagfall.datasets import Warehouse
from flagfall.operators.changes import (
    CHANGE_TYPE_COLUMN,
    DELETE,
    INSERT,
    diff_rows,
    prune_unchanged_rows,
)
from flagfall.plans.dimensions import ZONE_NAME_COLUMNS, with_zone_names
from flagfall.plans.facts import FACT_COLUMNS
from flagfall.session import run_concurrently
from flagfall.sources.feeds import SOURCE_FILE, Feed, list_source_files
from flagfall.sources.landing import month_range
from flagfall.sources.monthly_table import Month
from flagfall.sources.raw_table import RawTable
from flagfall.sources.scratch import materialize, work_tables
from flagfall.sources.stored_table import mark_shuffle_free
from flagfall.warehouse.days import build_facts_by_day, materialize_facts
from flagfall.warehouse.merge import apply_changes
from flagfall.warehouse.models import refresh_hours


def rebuild_months(
    warehouse: Warehouse, start_month: str, end_month: str, undated: bool = False
) -> list[Month]:
    """Rebuild an inclusive range of pickup months and return them. ``undated`` adds trips with no pickup month."""
    if not any(warehouse.last_loads().values()):
        raise ValueError(f"{warehouse.folder.path} has no raw tables to rebuild from")
    months = [*month_range(start_month, end_month), *([None] if undated else [])]
    table = warehouse.fact_table
    table.replace_months(
        build_facts_by_day(table, warehouse.staged(months=months), warehouse.zones()),
        months,
    )
    return months


def replace_source_files(
    warehouse: Warehouse, landed_dfs: Mapping[Feed, DataFrame]
) -> DataFrame:
    """Replace loaded files with the landed rows that share their ``_source_file``; return the fact table changes.

    Landed files that were never loaded are ignored. A trip removed from one file may still exist in
    another, so the months covered by both file versions are recomputed and diffed against the stored facts.
    """
    spark = warehouse.spark
    table = warehouse.fact_table
    replacements = {
        raw: raw.editions_among(landed_dfs[feed])
        for feed, raw in warehouse.raw_tables.items()
        if feed in landed_dfs
    }
    affected_months = run_concurrently(
        spark, [partial(_get_affected_months, *item) for item in replacements.items()]
    )

    # Record the affected months first, since they cannot be determined once the old rows are deleted.
    stale_months = list(
        set(table.notes().get("stale_months", [])).union(*affected_months)
    )
    table.note(stale_months=stale_months)
    replace_jobs = [
        partial(raw.replace_files, df)
        for (raw, df), months in zip(replacements.items(), affected_months)
        if months
    ]
    run_concurrently(spark, replace_jobs)

    refresh_hours(warehouse, stale_months)
    with work_tables(spark) as store:
        rebuilt_df = materialize_facts(
            table, warehouse.staged(months=stale_months), warehouse.zones(), store
        )
        changes_df = materialize(
            diff_rows(
                *prune_unchanged_rows(
                    table.read(stale_months), rebuilt_df, "trip_id", store
                ),
                "trip_id",
            )
        )
    added_df = changes_df.filter(col(CHANGE_TYPE_COLUMN) != DELETE).drop(
        CHANGE_TYPE_COLUMN
    )
    removed_df = changes_df.filter(col(CHANGE_TYPE_COLUMN) != INSERT)
    apply_changes(table, added_df, removed_df, stale_months=[])
    return changes_df


def restate_zones(warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Publish a new zone dimension, update the facts' zone names, and return changed trips with old and new names."""
    table, zones = warehouse.fact_table, warehouse.publish_zones(zones)
    table.settle()
    rename_map = {name: f"old_{name}" for name in ZONE_NAME_COLUMNS}

    def with_new_zone_names(facts_df: DataFrame) -> DataFrame:
        return with_zone_names(facts_df.withColumnsRenamed(rename_map), zones)

    report_columns = [
        "trip_id",
        "pu_location_id",
        "do_location_id",
        *rename_map.values(),
        *ZONE_NAME_COLUMNS,
    ]
    diff_df = with_new_zone_names(table.read()).filter(
        array(*rename_map.values()) != array(*ZONE_NAME_COLUMNS)
    )
    changed_df = materialize(diff_df.select(*report_columns, "pickup_datetime"))
    if days := table.count_by_partition(changed_df):
        table.replace(
            mark_shuffle_free(
                with_new_zone_names(table.scan(days)).select(*FACT_COLUMNS)
            ),
            days,
        )
    return changed_df.select(*report_columns)


def _get_affected_months(raw: RawTable, rows: DataFrame) -> set[Month]:
    existing_df = raw.read().filter(col(SOURCE_FILE).isin(list_source_files(rows)))
    return {*raw.months_of(rows), *raw.months_of(existing_df)}
