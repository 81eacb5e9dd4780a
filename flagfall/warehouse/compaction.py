"""Compact the small files produced by frequent loads and merges."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import create_map, lit

from flagfall.datasets import Warehouse
from flagfall.session import run_concurrently
from flagfall.sources.monthly_table import SMALL_FILE_BYTES, Month


def compact_warehouse(
    warehouse: Warehouse,
    months: Collection[Month] | None = None,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> None:
    """Compact the given months (default: all) of the fact and raw tables. Data and job progress are unchanged."""
    fact_table = warehouse.fact_table
    merged_loads = warehouse.merged_loads()
    jobs = (
        [partial(fact_table.compact, months, small_file_bytes)]
        if fact_table.exists()
        else []
    )
    for feed, raw_table in warehouse.raw_tables.items():
        if raw_table.table.exists():
            jobs.append(
                partial(
                    raw_table.compact,
                    merged_loads.get(feed.name, 0),
                    months,
                    small_file_bytes,
                )
            )
    run_concurrently(warehouse.spark, jobs)


def compact_and_read_facts(
    warehouse: Warehouse, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact the fact table, and return its rows with their month's ``files_before`` and ``files_after``."""
    table = warehouse.fact_table

    def count_files_by_month() -> Column:
        counts = table.data_files().groupBy(table.partition(1)).count().collect()
        return create_map(*(lit(value) for row in counts for value in row)).cast(
            "map<string, bigint>"
        )

    counts_before = count_files_by_month()
    table.compact(small_bytes=small_file_bytes)
    file_count_columns = {
        "files_before": counts_before[table.partition(1)],
        "files_after": count_files_by_month()[table.partition(1)],
    }
    return table.scan().withColumns(file_count_columns).drop(*table.levels)
