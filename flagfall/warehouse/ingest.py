"""Ingest monthly files into the raw tables, loading each file exactly once."""

from collections.abc import Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from flagfall.datasets import Extract, TripData, Warehouse
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.fares import sum_rounded_to_cents
from flagfall.plans.measures import pickup_range_aggs, row_count
from flagfall.plans.staging import union_feeds
from flagfall.session import run_concurrently
from flagfall.sources.feeds import FEEDS, SOURCE_FILE, Feed
from flagfall.sources.landing import (
    FIRST_MONTH,
    list_expected_files,
    list_published_files,
    read_files,
)
from flagfall.sources.raw_table import RawTable
from flagfall.sources.storage import Folder

# Files per Spark job. Larger batches improve cluster utilization; smaller ones lose less work on failure.
FILES_PER_LOAD = 24

PLAN_AS_OF = "2025-06"


def load_landing(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: str,
    first_month: str = FIRST_MONTH,
    files_per_load: int = FILES_PER_LOAD,
) -> dict[str, int]:
    """Load both feeds' published months through ``as_of``; return the number of rows added per file."""
    landing = Folder(warehouse.spark, landing_dir)
    load_jobs = [
        partial(
            load_files,
            raw_table,
            list_published_files(landing, feed, as_of, first_month),
            files_per_load,
        )
        for feed, raw_table in warehouse.raw_tables.items()
    ]
    return {
        name: count
        for row_counts in run_concurrently(warehouse.spark, load_jobs)
        for name, count in row_counts.items()
    }


def load_files(
    raw_table: RawTable, paths: Mapping[str, str], files_per_load: int = FILES_PER_LOAD
) -> dict[str, int]:
    """Load Parquet files from a name-to-path mapping. Already loaded names are skipped, regardless of content."""
    raw_table.table.settle()
    pending_files = sorted(paths.keys() - raw_table.files().keys())
    row_counts = {}
    for start in range(0, len(pending_files), files_per_load):
        batch = {
            name: paths[name] for name in pending_files[start : start + files_per_load]
        }
        row_counts.update(raw_table.append(read_files(raw_table.table.spark, batch)))
    return row_counts


def load_rows(raw_table: RawTable, rows: DataFrame) -> dict[str, int]:
    """Like :func:`load_files`, but for complete files in a single DataFrame with a ``_source_file`` column."""
    return raw_table.append(
        [rows.filter(~col(SOURCE_FILE).isin(list(raw_table.files())))]
    )


def import_raw_tables(warehouse: Warehouse, source: TripData) -> None:
    """Import any files not yet loaded from the raw tables of an extract or another warehouse."""
    load_jobs = [
        partial(load_rows, raw_table, source.raw(feed))
        for feed, raw_table in warehouse.raw_tables.items()
    ]
    run_concurrently(warehouse.spark, load_jobs)


def read_landed_month(
    spark: SparkSession, landing_dir: str, month: str
) -> dict[Feed, DataFrame]:
    """Read the given month's file for each feed that has published it."""
    landing = Folder(spark, landing_dir)
    return {
        feed: rows
        for feed in FEEDS
        for rows in read_files(spark, list_published_files(landing, feed, month, month))
    }


def compute_load_totals(source: TripData, *group_keys: Column) -> DataFrame:
    """Compute control totals of the raw tables per feed, source file and any additional grouping keys."""
    raw_rows = union_feeds({feed: source.raw(feed) for feed in FEEDS})
    return raw_rows.groupBy("taxi_type", SOURCE_FILE, *group_keys).agg(
        row_count(),
        F.sum("passenger_count").alias("passengers"),
        F.count("cbd_congestion_fee").alias("cbd_fee_rows"),
        F.count("airport_fee").alias("airport_fee_rows"),
        sum_rounded_to_cents("total_amount").alias("amount"),
        *pickup_range_aggs(),
    )


def get_file_status(
    source: TripData, listing: DataFrame, as_of: str, first_month: str = FIRST_MONTH
) -> DataFrame:
    """Return the status of each expected file: ``loaded``, ``waiting`` or ``not_published``.

    ``listing`` has the ``object_path`` and ``landed_at`` of each object in the landing folder. An empty
    file adds no rows to a raw table, so it stays ``waiting``.
    """
    files = [
        file._asdict()
        for feed in FEEDS
        for file in list_expected_files(feed, as_of, first_month)
    ]
    expected = source.spark.createDataFrame(pa.Table.from_pylist(files))
    landed = listing.filter(
        col("object_path").isin([file["object_path"] for file in files])
    )
    loaded = compute_load_totals(source).select(
        "taxi_type", col(SOURCE_FILE).alias("file_name"), "row_count"
    )
    joined = expected.join(landed, "object_path", "left").join(
        loaded, ["taxi_type", "file_name"], "left"
    )
    status = when(isnotnull("row_count"), "loaded").when(
        isnotnull("landed_at"), "waiting"
    )
    return joined.select(
        *expected.columns,
        "landed_at",
        or_zero("row_count").alias("loaded_rows"),
        status.otherwise("not_published").alias("status"),
    )


def ingest_plan(
    spark: SparkSession, data_dir: str, as_of: str = PLAN_AS_OF
) -> DataFrame:
    """Report the loaded and outstanding files of an extract with a ``landing_objects`` listing."""
    extract = Extract(spark, data_dir)
    return get_file_status(extract, extract.table("landing_objects"), as_of)
