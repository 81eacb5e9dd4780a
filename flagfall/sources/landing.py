"""Discover and read the monthly feed files that arrive at fixed paths in the landing folder."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from flagfall.session import run_concurrently
from flagfall.sources.feeds import LANDED_FILE, SOURCE_FILE, Feed
from flagfall.sources.storage import Folder

FIRST_MONTH = "2024-01"


class MonthlyFile(NamedTuple):
    """A file that a feed is expected to publish."""

    taxi_type: str
    year: int
    month: int
    file_name: str
    object_path: str


def month_range(start_month: str, end_month: str) -> list[str]:
    """Return every ``YYYY-MM`` from ``start_month`` to ``end_month``, inclusive."""
    start, end = (
        datetime.strptime(label, "%Y-%m") for label in (start_month, end_month)
    )
    if end < start:
        raise ValueError(f"{end_month} is before {start_month}")
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


def months_between(start_date: date, end_date: date) -> list[str]:
    """Return the months that overlap the inclusive date range."""
    return month_range(f"{start_date:%Y-%m}", f"{end_date:%Y-%m}")


def list_expected_files(
    feed: Feed, as_of: str, start_month: str = FIRST_MONTH
) -> list[MonthlyFile]:
    """List the feed's expected file for each month through ``as_of``, whether or not it is published."""
    files = []
    for label in month_range(start_month, as_of):
        year, month = label.split("-")
        name = f"{feed.name}_tripdata_{label}.parquet"
        files.append(
            MonthlyFile(
                feed.name,
                int(year),
                int(month),
                name,
                f"raw/{feed.name}/{year}/{month}/{name}",
            )
        )
    return files


def list_published_files(
    landing: Folder, feed: Feed, as_of: str, start_month: str = FIRST_MONTH
) -> dict[str, str]:
    """Map file name to path for the expected files present in the landing folder. Other files are ignored."""
    if not landing.exists():
        raise FileNotFoundError(f"there is no landing folder at {landing.path}")
    expected = list_expected_files(feed, as_of, start_month)
    return {
        file.file_name: landing / file.object_path
        for file in expected
        if landing.has(file.object_path)
    }


def read_files(spark: SparkSession, paths: Mapping[str, str]) -> list[DataFrame]:
    """Read each Parquet file with its own schema and add its name as ``_source_file``.

    Returns one DataFrame per distinct schema. ``mergeSchema`` is not an option because it fails when a
    column's type differs between files.
    """
    names_by_path = {path: name for name, path in paths.items()}
    return [
        reduce(
            DataFrame.union,
            [
                df.withColumn(SOURCE_FILE, lit(names_by_path[path]))
                for path, df in schema_group.items()
            ],
        )
        for schema_group in _group_by_schema(spark, list(names_by_path))
    ]


def read_deliveries(spark: SparkSession, paths: Sequence[str]) -> list[DataFrame]:
    """Like :func:`read_files`, for files that may contain parts of monthly files; see :func:`with_source_file`."""
    return [
        with_source_file(spark.read.parquet(*schema_group))
        for schema_group in _group_by_schema(spark, paths)
    ]


def with_source_file(df: DataFrame) -> DataFrame:
    """Populate ``_source_file`` from its existing value or ``file_name``, falling back to the input file's name."""
    source_cols = [name for name in (SOURCE_FILE, LANDED_FILE) if name in df.columns]
    return df.withColumn(
        SOURCE_FILE, coalesce(*source_cols, "_metadata.file_name")
    ).drop(LANDED_FILE)


def _group_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[dict[str, DataFrame]]:
    schema_groups = defaultdict(dict)
    for path, df in zip(
        paths,
        run_concurrently(spark, [partial(spark.read.parquet, path) for path in paths]),
    ):
        schema_groups[df.schema.json()][path] = df
    return list(schema_groups.values())
