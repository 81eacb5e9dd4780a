"""Route reports: origin-destination flows, fare outliers, frequent routes and service coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from flagfall.datasets import Warehouse, open_trips
from flagfall.functions.arithmetic import safe_ratio
from flagfall.functions.clock import truncate_to_hour, time_slot
from flagfall.functions.predicates import has
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.order_statistics import continuous_medians, discrete_medians
from flagfall.operators.ranking import share_of_total
from flagfall.plans.facts import ROUTE_KEY, TRIP_KEY, is_revenue_trip, trip_id
from flagfall.plans.measures import gross_revenue, pickup_month, row_count
from flagfall.sources.scratch import materialize

COVERAGE_TABLE = "service_coverage_sketches"

# A sketch retains 2**14 hashes: counts up to that size are exact, larger ones have a standard error of 0.8%.
SKETCH_BITS = 14


def compute_borough_flows(facts: DataFrame) -> DataFrame:
    """Compute trips, revenue and exact median duration per borough pair and time slot."""
    origin_keys = ["time_slot", "pu_borough"]
    keys = [*origin_keys, "do_borough"]
    by_duration = facts.groupBy(*keys, "trip_duration_min").agg(
        count("*").alias("count"),
        gross_revenue(),
        F.sum("revenue_per_mile").alias("ratio_sum"),
        count("revenue_per_mile").alias("ratio_count"),
    )
    flows = discrete_medians(
        by_duration,
        keys,
        "trip_duration_min",
        F.sum("count").alias("total_trips"),
        F.sum("gross_revenue").alias("gross_revenue"),
        safe_ratio(F.sum("ratio_sum"), F.sum("ratio_count")).alias(
            "avg_revenue_per_mile"
        ),
    )
    return flows.select(
        *keys,
        "total_trips",
        share_of_total("total_trips", within=origin_keys).alias("origin_share"),
        "gross_revenue",
        "avg_revenue_per_mile",
        col("median").alias("median_duration_min"),
    )


def find_fare_outliers(
    trips: DataFrame, factor: float = 2.0, min_peers: int = 5
) -> DataFrame:
    """Return trips whose fare exceeds ``factor`` times the median for their route and rate type.

    Scans the input twice.
    """
    peer_keys = [*ROUTE_KEY, "rate_code_desc"]
    valid_trips = trips.filter(has(*ROUTE_KEY, "fare_amount"))
    medians = continuous_medians(
        valid_trips.groupBy(*peer_keys, "fare_amount").count(), peer_keys, "fare_amount"
    )
    baseline_fares = medians.filter(col("size") >= min_peers).select(
        *peer_keys,
        col("size").alias("peer_trips"),
        col("lower_median").alias("median_fare"),
    )
    joined = valid_trips.join(
        broadcast_if_small(materialize(baseline_fares)), peer_keys
    )
    return joined.filter(col("fare_amount") > factor * col("median_fare")).select(
        trip_id().alias("trip_id"),
        "vendor_id",
        *peer_keys,
        "trip_distance",
        "fare_amount",
        "peer_trips",
        "median_fare",
        safe_ratio("fare_amount", "median_fare").alias("fare_ratio"),
    )


def find_frequent_routes(staged: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the route and time slot combinations with at least ``min_share`` of the staged revenue rows.

    The number of zone pairs is bounded regardless of trip volume. Map-side aggregation of all pairs
    costs no more than a sketch would, so ``approx_rows`` is exact.
    """
    slot = time_slot(col("pickup_datetime")).alias("time_slot")
    route_counts = (
        _filter_served_trips(staged)
        .groupBy(*ROUTE_KEY, slot)
        .agg(count("*").alias("approx_rows"))
    )
    counts_with_total = route_counts.withColumn(
        "total_rows", route_counts.agg(F.sum("approx_rows")).scalar()
    )
    return counts_with_total.filter(
        safe_ratio("approx_rows", "total_rows") >= min_share
    )


def build_coverage_sketches(staged: DataFrame) -> DataFrame:
    """Build mergeable sketches of the distinct routes and zone-hours served, per feed and month.

    A theta sketch retains the smallest hashes, so it is unaffected by row order and duplicates.
    """
    zone_hour = xxhash64("pu_location_id", truncate_to_hour(col("pickup_datetime")))
    by_month = _filter_served_trips(staged).groupBy("taxi_type", pickup_month())
    return by_month.agg(
        row_count(),
        theta_sketch_agg(xxhash64(*ROUTE_KEY), SKETCH_BITS).alias("routes"),
        theta_sketch_agg(zone_hour, SKETCH_BITS).alias("zone_hours"),
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct routes and zone-hours per feed and month, per feed, and overall.

    Filter the sketches first to restrict the estimates to a range of months.
    """

    def estimate_distinct(name: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(name, SKETCH_BITS)).alias(
            f"approx_{name}"
        )

    keys = ["taxi_type", "pickup_month"]
    aggs = [
        F.sum("row_count").alias("row_count"),
        estimate_distinct("routes"),
        estimate_distinct("zone_hours"),
    ]
    return sketches.rollup(*keys).agg(*aggs).fillna("all", keys)


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report origin-destination metrics at borough level, the granularity intended for analysts."""
    measures = ("total_amount", "revenue_per_mile", "trip_duration_min")
    return compute_borough_flows(
        open_trips(spark, data_dir).facts(
            "time_slot", "pu_borough", "do_borough", *measures
        )
    )


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips whose fare is far above the median for their route and rate type."""
    dataset = open_trips(spark, data_dir)
    return find_fare_outliers(
        dataset.reusable(dataset.facts(*TRIP_KEY, "rate_code_desc", "trip_distance"))
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequent combinations of route and time slot."""
    return find_frequent_routes(open_trips(spark, data_dir).staged())


def approx_service_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the monthly sketches and use them to estimate the number of routes and zone-hours served."""
    sketches = build_coverage_sketches(open_trips(spark, data_dir).staged())
    return estimate_coverage(
        Warehouse.create(spark, warehouse_dir).publish(COVERAGE_TABLE, sketches)
    )


def _filter_served_trips(staged: DataFrame) -> DataFrame:
    return staged.filter(is_revenue_trip() & has("pickup_datetime", *ROUTE_KEY))
