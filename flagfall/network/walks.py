"""Markov chain models of cab location and earnings, assuming each trip starts in the previous drop-off zone."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero, safe_ratio
from flagfall.functions.clock import TIME_SLOTS
from flagfall.functions.predicates import has
from flagfall.network.links import filter_to_known_zones
from flagfall.operators.joins import broadcast_by_row_count
from flagfall.plans.facts import ROUTE_KEY
from flagfall.sources.scratch import checkpoint, materialize

# Number of iterations planned as a single query between checkpoints.
ITERATIONS_PER_PASS = 8


def compute_zone_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each zone's outbound and inbound trip counts and its weighted PageRank (``flow_score``).

    With probability ``damping`` a cab follows one of its zone's outbound trips. Otherwise, or if there are
    none, it teleports to a random zone. Iteration stops when the estimated L1 error is within ``tolerance``.
    """
    edges = materialize(
        filter_to_known_zones(trips, zones).groupBy("origin", "destination").count()
    )
    endpoints = (
        zones.select("location_id", lit(0).alias("out_trips"), lit(0).alias("in_trips"))
        .union(edges.select("origin", "count", lit(0)))
        .union(edges.select("destination", lit(0), "count"))
    )
    degrees = checkpoint(
        endpoints.groupBy("location_id").agg(
            *[F.sum(name).alias(name) for name in endpoints.columns[1:]]
        )
    )
    arrivals = col("in_trips") + 1
    zone_count, total_arrivals, teleport_id = degrees.agg(
        count("*"), F.sum(arrivals), F.min("location_id") - 1
    ).head()

    transitions = _build_transition_matrix(
        edges, degrees, zone_count, damping, jumping=lit(teleport_id)
    )
    initial_shares = degrees.select("location_id", arrivals / lit(total_arrivals)).toDF(
        "origin", "share"
    )
    shares = _compute_stationary_distribution(
        transitions, initial_shares, zone_count + 1, tolerance
    ).toDF("location_id", "share")
    zone_shares = shares.filter(col("location_id") != lit(teleport_id))
    score = col("share") / zone_shares.agg(F.sum("share")).scalar()
    scored = degrees.join(
        broadcast_by_row_count(zone_shares, zone_count), "location_id"
    )
    return scored.select(*degrees.columns, score.alias("flow_score"))


def compute_expected_shift_earnings(
    trips: DataFrame, zones: DataFrame, num_trips: int = 8
) -> DataFrame:
    """Compute exact expected revenue and minutes for ``num_trips`` consecutive trips, per time slot and start zone.

    Uses dynamic programming: the value of n trips from a zone is the mean, over its outbound trips, of
    the trip's own value plus the value of n - 1 trips from its destination.
    """
    state_keys = ["time_slot", "origin"]
    valid_trips = filter_to_known_zones(
        trips.filter(has("time_slot", "total_amount", "trip_duration_min")), zones
    )
    edges = valid_trips.groupBy(*state_keys, "destination").agg(
        count("*").alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("trip_duration_min").alias("minutes"),
    )
    edges = materialize(edges).repartition(*state_keys)
    state_count = zones.count() * (len(TIME_SLOTS) + 1)

    expectations = [
        (
            F.sum(col(name) + col("trips") * or_zero(f"expected_{name}"))
            / F.sum("trips")
        ).alias(f"expected_{name}")
        for name in ("revenue", "minutes")
    ]
    with_next_values = edges.withColumns(
        {"expected_revenue": lit(0.0), "expected_minutes": lit(0.0)}
    )
    for _ in range(num_trips - 1):
        values = (
            with_next_values.groupBy(*state_keys)
            .agg(*expectations)
            .withColumnRenamed("origin", "destination")
        )
        with_next_values = edges.join(
            broadcast_by_row_count(values, state_count),
            ["time_slot", "destination"],
            "left",
        )
    values = with_next_values.groupBy(*state_keys).agg(
        F.sum("trips").alias("start_trips"), *expectations
    )
    hourly_revenue = safe_ratio(60 * col("expected_revenue"), "expected_minutes")
    return values.withColumnRenamed("origin", "location_id").withColumn(
        "revenue_per_hour", hourly_revenue
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank to show where cabs end up in the long run."""
    data = open_trips(spark, data_dir)
    return compute_zone_pagerank(data.facts(*ROUTE_KEY), data.zones())


def start_zone_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected earnings of an eight-trip shift for each start zone and time slot."""
    data = open_trips(spark, data_dir)
    return compute_expected_shift_earnings(
        data.facts(*ROUTE_KEY, "time_slot", "total_amount", "trip_duration_min"),
        data.zones(),
    )


def _build_transition_matrix(
    edges: DataFrame,
    degrees: DataFrame,
    zone_count: int,
    damping: float,
    jumping: Column,
) -> DataFrame:
    """Return the probability (``chance``) of each transition from an ``origin`` to a ``destination``.

    Teleports go through the auxiliary state ``jumping``, which needs two rows per zone instead of one per
    pair of zones and preserves the zones' relative shares. That state has a self-loop with probability 0.5
    so that the distribution cannot oscillate between it and the zones.
    """
    zone = col("location_id")
    probability = (
        damping * col("count") / F.sum("count").over(Window.partitionBy("origin"))
    )
    return (
        edges.select("origin", "destination", probability.alias("chance"))
        .union(
            degrees.select(
                zone, jumping, when(col("out_trips") > 0, 1 - damping).otherwise(1.0)
            )
        )
        .union(degrees.select(jumping, zone, safe_ratio(lit(0.5), lit(zone_count))))
        .union(edges.sparkSession.range(1).select(jumping, jumping, lit(0.5)))
    )


def _compute_stationary_distribution(
    transitions: DataFrame, shares: DataFrame, state_count: int, tolerance: float
) -> DataFrame:
    """Compute the stationary ``share`` of each ``origin`` by power iteration from an initial distribution."""
    transitions = materialize(transitions.hint("rebalance")).repartition("destination")
    inflow = F.sum(col("chance") * col("share"))
    prev_delta = 0.0
    while True:
        prev_shares = broadcast_by_row_count(
            shares.toDF("origin", "before"), state_count
        )
        for _ in range(ITERATIONS_PER_PASS):
            contributions = transitions.join(
                broadcast_by_row_count(shares, state_count), "origin"
            )
            shares = (
                contributions.groupBy("destination").agg(inflow).toDF("origin", "share")
            )
        shares = checkpoint(shares)
        delta = (
            shares.join(prev_shares, "origin")
            .agg(F.sum(F.abs(col("share") - col("before"))))
            .head()[0]
        )
        # Deltas decay geometrically, so the remaining ones sum to delta^2 / (prev_delta - delta).
        if delta < tolerance or delta**2 < tolerance * (prev_delta - delta):
            return shares
        prev_delta = delta
