"""Shared Spark session and data extract fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from flagfall.session import build_session
from tests.builders import ZONES, make_df
from tests.odd_rows import TRIP_TABLES, with_edge_case_rows

STATIC_TABLES = ("taxi_zone_lookup", "taxi_zone_revision", "landing_objects")

# The tests run thousands of tiny jobs, so runtime is dominated by code compilation and memory allocation.
TEST_SPARK_CONF = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.buffer.pageSize": "1m",
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a Spark session in a non-UTC time zone to expose timestamp handling bugs."""
    conf = {
        **TEST_SPARK_CONF,
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing the generated tables at several scale factors."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def sample_extract(data_folder: Path) -> str:
    """Return the path to an extract with 15 months of generated trips."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def odd_extract(sample_extract: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sample extract, adding handwritten edge-case rows to each trip table."""
    output_dir = tmp_path_factory.mktemp("odd")
    for name in (*TRIP_TABLES, *STATIC_TABLES):
        table = pq.read_table(f"{sample_extract}/{name}.parquet")
        pq.write_table(
            with_edge_case_rows(name, table) if name in TRIP_TABLES else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_extract(sample_extract: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the sample extract, leaving the trip tables empty."""
    output_dir = tmp_path_factory.mktemp("empty")
    for name in (*TRIP_TABLES, *STATIC_TABLES):
        table = pq.read_table(f"{sample_extract}/{name}.parquet")
        pq.write_table(
            table.slice(0, 0) if name in TRIP_TABLES else table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def zones(spark: SparkSession) -> DataFrame:
    """Return the zone dimension for the handwritten test trips."""
    return make_df(
        spark,
        "location_id bigint, borough string, zone string, service_zone string",
        ZONES,
    )
