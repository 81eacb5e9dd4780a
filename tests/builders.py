"""Builders for small test datasets. All trips and place names are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flagfall.plans.staging import stage
from flagfall.sources.feeds import SOURCE_FILE, YELLOW, Feed
from flagfall.sources.landing import list_expected_files

Trip = dict[str, Any]

ZONES = [
    (1, "Hill", "Summit", "Core"),
    (2, "Hill", "Slope", "Core"),
    (3, "Shore", "Pier", "Outer"),
]


def make_trip(
    pickup: str | None = "2024-01-10 08:00:00",
    minutes: float | None = 10,
    **overrides: Any,
) -> Trip:
    """Build a valid card trip whose charges reconcile. The source file's ``month`` defaults to the pickup month."""
    start = datetime.fromisoformat(pickup) if pickup else None
    return {
        "pickup": start,
        "dropoff": (
            start + timedelta(minutes=minutes)
            if start and minutes is not None
            else None
        ),
        "month": pickup[:7] if pickup else "2024-01",
        "vendorid": 2,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "trip_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "airport_fee": 0.0,
        "total_amount": 12.0,
        **overrides,
    }


def make_reversal(trip: Trip, **overrides: Any) -> Trip:
    """Build a reversal record that negates a trip's fare and total amounts."""
    return {
        **trip,
        "payment_type": 4,
        "fare_amount": -trip["fare_amount"],
        "total_amount": -trip["total_amount"],
        **overrides,
    }


def file_name(month: str, feed: Feed = YELLOW) -> str:
    """Return the source file name for a feed and month."""
    return f"{feed.name}_tripdata_{month}.parquet"


def make_trip_table(
    trips: Iterable[Trip], feed: Feed = YELLOW, schema: pa.Schema | None = None
) -> pa.Table:
    """Build an Arrow table of trips using the feed's column names."""
    rows = []
    for trip in trips:
        timestamps = {
            feed.pickup_column: trip["pickup"],
            feed.dropoff_column: trip["dropoff"],
        }
        rows.append(
            {
                **trip,
                **timestamps,
                **dict.fromkeys(
                    [SOURCE_FILE, "file_name"], file_name(trip["month"], feed)
                ),
            }
        )
    return pa.Table.from_pylist(rows, schema or to_arrow_schema(feed.schema))


def make_raw_df(
    spark: SparkSession, trips: Iterable[Trip], feed: Feed = YELLOW
) -> DataFrame:
    """Build a DataFrame of trips with the feed's raw schema."""
    return spark.createDataFrame(make_trip_table(trips, feed), feed.schema)


def make_staged_df(
    spark: SparkSession, trips: Iterable[Trip], feed: Feed = YELLOW
) -> DataFrame:
    """Build a DataFrame of staged trips."""
    return stage({feed: make_raw_df(spark, trips, feed)})


def write_landing_file(
    landing_dir: Path, month: str, data: Sequence[Trip] | pa.Table, feed: Feed = YELLOW
) -> None:
    """Write a monthly Parquet file to its expected path in the landing directory."""
    (file,) = list_expected_files(feed, month, month)
    path = landing_dir / file.object_path
    path.parent.mkdir(parents=True, exist_ok=True)
    table = (
        data
        if isinstance(data, pa.Table)
        else make_trip_table(data, feed).drop_columns(SOURCE_FILE)
    )
    pq.write_table(table, path)


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def values(df: DataFrame, column: Column | str) -> list:
    """Collect one column into a list, preserving row order."""
    return [row[0] for row in df.select(column).collect()]


def collect_sorted_tuples(df: DataFrame, *columns: Column | str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def data_files(root_dir: Path | str) -> set[str]:
    """List Parquet files recursively. Spark uses new file names for each write, so a rewrite changes the set."""
    return {
        str(path.relative_to(root_dir)) for path in Path(root_dir).rglob("*.parquet")
    }
