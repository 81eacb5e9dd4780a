"""Typical driving times between all pairs of zones, including pairs with no direct trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, lit, when

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import integer_divide
from flagfall.functions.predicates import has
from flagfall.network.links import filter_to_known_zones
from flagfall.operators.joins import broadcast_by_row_count, broadcast_if_small
from flagfall.operators.order_statistics import discrete_medians
from flagfall.plans.facts import ROUTE_KEY
from flagfall.session import get_parallelism
from flagfall.sources.scratch import checkpoint, materialize

# Number of iterations planned as a single query between checkpoints.
ITERATIONS_PER_PASS = 3


def build_median_time_edges(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Return the lower median ``minutes`` per inter-zone (``origin``, ``destination``) with at least ``min_trips``."""
    route_keys = ["origin", "destination"]
    valid_trips = filter_to_known_zones(trips.filter(has("trip_duration_min")), zones)
    counts = (
        valid_trips.filter(col("origin") != col("destination"))
        .groupBy(*route_keys, "trip_duration_min")
        .count()
    )
    medians = discrete_medians(counts, route_keys, "trip_duration_min")
    return medians.filter(col("size") >= min_trips).select(
        *route_keys, col("lower_median").alias("minutes")
    )


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path in ``minutes`` for each connected pair of zones, breaking ties by fewest ``legs``.

    Runs Bellman-Ford from all origins at once. Each iteration extends only the paths improved by the previous
    one. A path's origin never changes, so no shuffle is needed between the iterations of a pass.
    """
    edges = materialize(edges)
    edge_count, origin_count = edges.agg(count("*"), count_distinct("origin")).head()
    # Every shortest path has fewer legs than this, so a single cost can order paths by minutes and then by legs.
    leg_limit = origin_count + 1
    direct_paths = edges.select(
        "origin", "destination", (col("minutes") * leg_limit + 1).alias("cost")
    )
    transitions = broadcast_by_row_count(
        checkpoint(_build_relaxation_edges(direct_paths)), 3 * edge_count
    )

    cost = col("cost") + col("move_cost")
    previous_cost = F.min(when(col("move_cost") == 0, col("cost")))
    aggs = F.min(cost).alias("cost"), (~F.min(cost).eqNullSafe(previous_cost)).alias(
        "is_improved"
    )
    paths = direct_paths.withColumn("is_improved", lit(True))
    while not paths.filter("is_improved").isEmpty():
        paths = paths.repartition(
            min(origin_count, get_parallelism(edges.sparkSession)), "origin"
        )
        for _ in range(ITERATIONS_PER_PASS):
            candidates = paths.join(transitions, ["destination", "is_improved"]).filter(
                col("origin") != col("reached")
            )
            paths = (
                candidates.groupBy("origin", "reached")
                .agg(*aggs)
                .withColumnRenamed("reached", "destination")
            )
        paths = checkpoint(paths)
    return paths.join(
        broadcast_if_small(edges), ["origin", "destination"], "left"
    ).select(
        col("origin").alias("from_location_id"),
        col("destination").alias("to_location_id"),
        integer_divide("cost", leg_limit).alias("minutes"),
        (col("cost") % leg_limit).alias("legs"),
        col("minutes").alias("direct_minutes"),
    )


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest typical driving times between zones, for repositioning empty cabs."""
    data = open_trips(spark, data_dir)
    return compute_shortest_paths(
        build_median_time_edges(
            data.facts(*ROUTE_KEY, "trip_duration_min"), data.zones()
        )
    )


def _build_relaxation_edges(direct_paths: DataFrame) -> DataFrame:
    """Build outgoing edges that extend improved paths, plus zero-cost self-loops that retain every path."""
    outgoing_edges = direct_paths.select("origin", lit(True), "destination", "cost")
    destinations = direct_paths.select("destination").distinct()
    self_loops = destinations.select(
        "destination", explode(lit([True, False])), "destination", lit(0)
    )
    return outgoing_edges.union(self_loops).toDF(
        "destination", "is_improved", "reached", "move_cost"
    )
