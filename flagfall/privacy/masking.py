"""Masked and pseudonymized trip data for sharing outside the data team."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flagfall.datasets import open_trips
from flagfall.functions.keys import pseudonym
from flagfall.sources.feeds import SOURCE_FILE

MASKED_TRIPS = "masked_trips"

# Includes the trip id, because the zones could be recovered from it by brute-forcing every zone pair.
ZONE_LEVEL_COLUMNS = (
    "trip_id",
    "pu_location_id",
    "do_location_id",
    "pu_zone",
    "do_zone",
)
SENSITIVE_COLUMNS = ("pickup_datetime", "pu_location_id", "do_location_id")
EXPORTED_COLUMNS = (
    "taxi_type",
    SOURCE_FILE,
    "vendor_id",
    *SENSITIVE_COLUMNS,
    "payment_type",
    "trip_distance",
    "trip_duration_min",
    "total_amount",
)


def drop_zone_columns(facts: DataFrame) -> DataFrame:
    """Drop every column that could identify a zone."""
    return facts.drop(*ZONE_LEVEL_COLUMNS)


def pseudonymize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace columns with their hashes, e.g. ``pu_location_id`` becomes ``pu_location_hash``.

    Hashing is deterministic, so joins and counts still work. It also means that anyone who can
    guess a value can confirm it: the values are obfuscated, not secret.
    """
    if missing_columns := set(columns) - set(df.columns):
        raise ValueError(
            f"cannot hide columns that the rows lack: {sorted(missing_columns)}"
        )
    hashes = {
        name: pseudonym(col(name)).alias(
            name.removesuffix("_datetime").removesuffix("_id") + "_hash"
        )
        for name in columns
    }
    return df.select(*[hashes.get(name, name) for name in df.columns])


def mask_to_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a temp view of the fact rows for analysts, with locations generalized to boroughs."""
    drop_zone_columns(open_trips(spark, data_dir).facts()).createOrReplaceTempView(
        MASKED_TRIPS
    )
    return spark.table(MASKED_TRIPS)


def hash_sensitive_fields(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = SENSITIVE_COLUMNS
) -> DataFrame:
    """Return an export of the staged rows with the sensitive columns hashed."""
    return pseudonymize(
        open_trips(spark, data_dir).staged().select(*EXPORTED_COLUMNS), columns
    )
