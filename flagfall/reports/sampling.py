"""Deterministic stratified sampling of the fact table."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.datasets import open_trips
from flagfall.operators.order_statistics import stratified_hash_sample

STRATUM_KEY = ("taxi_type", "pu_borough")
SAMPLED_COLUMNS = (
    "trip_id",
    *STRATUM_KEY,
    "pickup_datetime",
    "time_slot",
    "total_amount",
    "revenue_per_mile",
)


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, one_in: int = 100
) -> DataFrame:
    """Sample one in ``one_in`` trips per feed and borough, with weights, to validate mart changes cheaply.

    Selects the trips with the smallest IDs. IDs are hashes, so the sample is effectively random but
    reproducible across runs.
    """
    dataset = open_trips(spark, data_dir)
    return stratified_hash_sample(
        dataset.reusable(dataset.facts(*SAMPLED_COLUMNS)),
        STRATUM_KEY,
        "trip_id",
        one_in,
    )
