"""Cluster zones by hourly demand profile into types such as commuter, office, nightlife and airport."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    sqrt,
    struct,
    transform,
    when,
)

from flagfall.datasets import open_trips
from flagfall.functions.predicates import has
from flagfall.session import run_concurrently
from flagfall.sources.scratch import materialize

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)

# k-means samples its initial centroids per partition, so reproducible results require fixed partitioning.
PROFILE_PARTITIONS = 2


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Return the ``profile`` (24 hourly pickup shares) and peak hour of each zone with at least ``min_trips`` trips."""
    hourly_counts = (
        trips.filter(has("pu_location_id", "hour_of_day"))
        .groupBy("pu_location_id", "hour_of_day")
        .count()
    )
    by_hour = map_from_entries(collect_list(struct("hour_of_day", "count")))
    zones = hourly_counts.groupBy(col("pu_location_id").alias("location_id")).agg(
        F.sum("count").alias("total_trips"), by_hour.alias("by_hour")
    )
    counts = transform(
        sequence(lit(0), lit(23)), lambda hour: coalesce(col("by_hour")[hour], lit(0))
    )
    return zones.filter(col("total_trips") >= min_trips).select(
        "location_id",
        "total_trips",
        (array_position(counts, array_max(counts)) - 1).alias("peak_hour"),
        transform(counts, lambda count: count / col("total_trips")).alias("profile"),
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster the zones and compute each one's distance to its centroid. A cluster's ID is its smallest zone ID."""
    profiles = (
        materialize(profiles)
        .repartition(PROFILE_PARTITIONS, "location_id")
        .sortWithinPartitions("location_id")
    )
    if profiles.select("profile").distinct().count() > num_clusters:
        features_df = profiles.withColumn("features", array_to_vector(col("profile")))
        fit_tasks = [
            partial(KMeans(k=num_clusters, seed=seed).fit, features_df)
            for seed in SEEDS
        ]
        best_model = min(
            run_concurrently(profiles.sparkSession, fit_tasks),
            key=lambda model: round(model.summary.trainingCost, 9),
        )
        clustered = best_model.transform(features_df).withColumnRenamed(
            "prediction", "group"
        )
    else:
        clustered = profiles.withColumn("group", col("profile"))

    zone_cols = ["location_id", "total_trips", "peak_hour", "cluster_id"]
    shares = _fill_empty_clusters(clustered, num_clusters).select(
        *zone_cols, posexplode("profile").alias("hour", "share")
    )
    deviation = col("share") - avg("share").over(
        Window.partitionBy("cluster_id", "hour")
    )
    squared_deviations = shares.withColumn("square", deviation * deviation)
    return squared_deviations.groupBy(*zone_cols).agg(
        sqrt(F.sum("square")).alias("distance")
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters with similar hourly demand profiles."""
    return cluster_profiles(
        build_hourly_profiles(
            open_trips(spark, data_dir).facts("pu_location_id", "hour_of_day")
        )
    )


def _fill_empty_clusters(clustered: DataFrame, num_clusters: int) -> DataFrame:
    """Assign cluster IDs, splitting off single-zone clusters if there are too few (e.g. with identical profiles)."""
    zone_id = col("location_id")
    labeled = clustered.withColumn(
        "cluster_id", F.min(zone_id).over(Window.partitionBy("group"))
    )
    num_missing = num_clusters - clustered.select("group").distinct().count()
    zones_to_split = (
        labeled.filter(zone_id != col("cluster_id"))
        .orderBy(zone_id)
        .limit(num_missing)
        .select(zone_id)
        .collect()
    )
    is_split_off = zone_id.isin([row[0] for row in zones_to_split])
    return labeled.withColumn(
        "cluster_id", when(is_split_off, zone_id).otherwise(col("cluster_id"))
    )
