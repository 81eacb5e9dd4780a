"""Detection of duplicate and near-duplicate trip submissions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, xxhash64

from flagfall.datasets import open_trips
from flagfall.functions.clock import MICROS_PER_SECOND, to_micros
from flagfall.functions.fares import CHARGE_COLUMNS
from flagfall.functions.predicates import has
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.proximity import cluster_by_proximity, prune_isolated_points
from flagfall.plans.facts import (
    KEY_AMOUNT_COLUMNS,
    RIDE_KEY,
    ROUTE_KEY,
    TIMESTAMP_COLUMNS,
    TRIP_KEY,
    is_revenue_trip,
    with_trip_id,
    build_revenue_trips,
    trip_id,
    trip_key,
    select_trip_keys,
)
from flagfall.plans.measures import source_file_range_aggs
from flagfall.sources.feeds import SOURCE_FILE
from flagfall.sources.scratch import materialize

# Vendor-reported attributes outside the ride key. The other staged columns are derived from reported values.
REPORTED_COLUMNS = (
    "trip_type",
    "passenger_count",
    "trip_distance",
    "rate_code_id",
    "store_and_fwd_flag",
    "payment_type",
)


def find_duplicate_submissions(staged: DataFrame) -> DataFrame:
    """Return one row per duplicated trip key, with its number of ``copies`` and distinct ``variants``.

    Duplicates are rare, so the first pass shuffles only a hash of each key to find candidates. The
    second pass compares the candidates in full, which also eliminates hash collisions.
    """
    hashed = staged.withColumn("key_hash", xxhash64(*trip_key().values()))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter(col("count") > 1).drop("count")
    )
    candidates = hashed.join(
        broadcast_if_small(duplicate_hashes), "key_hash", "left_semi"
    )
    content_columns = (*REPORTED_COLUMNS, *CHARGE_COLUMNS, "total_amount")
    versions = (
        candidates.groupBy(*RIDE_KEY, *content_columns, SOURCE_FILE)
        .count()
        .withColumn("content", struct(*content_columns))
    )
    trips = versions.groupBy(
        trip_id().alias("trip_id"), "taxi_type", "vendor_id", "pickup_datetime"
    ).agg(
        F.sum("count").alias("copies"),
        count_distinct("content").alias("variants"),
        count_distinct(SOURCE_FILE).alias("file_count"),
        *source_file_range_aggs(),
    )
    return trips.filter(col("copies") > 1)


def find_time_shifted_duplicates(
    staged: DataFrame, max_shift_seconds: int = 10
) -> DataFrame:
    """Transitively cluster fact trips that differ only by small timestamp shifts.

    The earliest trip provides the cluster ID; the others are flagged ``is_surplus``. Starting from
    staged rows means that only the few near-duplicate candidates have to be deduplicated.
    """
    amount_keys = {f"{name}_key": trip_key()[name] for name in KEY_AMOUNT_COLUMNS}
    point_columns = {
        **amount_keys,
        "x": to_micros(col("pickup_datetime")),
        "y": to_micros(col("dropoff_datetime")),
    }
    blocking_key = [*ROUTE_KEY, "vendor_id", "taxi_type", *amount_keys]
    tolerance_micros = max_shift_seconds * MICROS_PER_SECOND
    candidates = prune_isolated_points(
        staged.filter(is_revenue_trip() & has(*TIMESTAMP_COLUMNS)).withColumns(
            point_columns
        ),
        blocking_key,
        tolerance_micros,
    )
    return cluster_by_proximity(
        build_revenue_trips(candidates, TRIP_KEY).withColumns(point_columns),
        blocking_key,
        tolerance_micros,
        trip_id(),
    ).select(
        col("label").alias("trip_id"),
        col("cluster_label").alias("cluster_id"),
        "cluster_size",
        (col("label") != col("cluster_label")).alias("is_surplus"),
        "total_amount",
    )


def trip_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every distinct trip key, valid or not, to the surrogate key used in all other results."""
    return with_trip_id(
        select_trip_keys(open_trips(spark, data_dir).staged()).distinct()
    )


def dq_duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips submitted more than once, distinguishing exact duplicates from conflicting versions."""
    return find_duplicate_submissions(open_trips(spark, data_dir).staged())


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resubmitted trips that remain in the fact table because their timestamps differ by seconds."""
    return find_time_shifted_duplicates(open_trips(spark, data_dir).staged())
