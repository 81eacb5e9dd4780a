"""Community detection of operating areas: groups of zones whose trips mostly stay within the group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, when

from flagfall.datasets import open_trips
from flagfall.network.links import filter_to_known_zones
from flagfall.operators.modularity import find_communities, with_communities
from flagfall.plans.facts import ROUTE_KEY
from flagfall.sources.scratch import materialize


def detect_zone_communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each connected zone's community (its lowest zone id) and its total and intra-community trip counts."""
    inter_zone_trips = filter_to_known_zones(trips, zones).filter(
        col("origin") != col("destination")
    )
    pairs = inter_zone_trips.groupBy(
        least("origin", "destination"), greatest("origin", "destination")
    ).count()
    pairs = materialize(pairs.toDF("node", "peer", "weight"))
    edges = pairs.union(pairs.select("peer", "node", "weight"))

    internal_weight = when(
        col("community") == col("peer_community"), col("weight")
    ).otherwise(0)
    grouped = with_communities(edges, find_communities(edges)).groupBy(
        "node", "community"
    )
    return grouped.agg(
        F.sum("weight").alias("zone_trips"),
        F.sum(internal_weight).alias("inside_trips"),
    ).select(
        col("node").alias("location_id"),
        F.min("node").over(Window.partitionBy("community")).alias("community_id"),
        "zone_trips",
        "inside_trips",
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into operating areas based only on trip flows."""
    data = open_trips(spark, data_dir)
    return detect_zone_communities(data.facts(*ROUTE_KEY), data.zones())
