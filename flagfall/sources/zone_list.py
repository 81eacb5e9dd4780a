"""The curated list of zones, which is maintained as a CSV file."""

from pyspark.sql import DataFrame, SparkSession

ZONE_LIST_SCHEMA = "LocationID bigint, Borough string, Zone string, service_zone string"


def read_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV with its text preserved exactly, failing on a mismatched header or a malformed record."""
    zones_df = spark.read.csv(
        path,
        schema=ZONE_LIST_SCHEMA,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        encoding="UTF-8",
        escape='"',
        multiLine=True,
    )
    # Spark reads empty strings as null, but the zone list has no nulls.
    return zones_df.fillna("")
