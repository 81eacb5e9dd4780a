"""Anomaly detection for trips that pass the fixed validation rules but are statistical outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    get,
    greatest,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero, safe_ratio
from flagfall.learning.estimators import resolve_model_dir
from flagfall.learning.features import trip_size
from flagfall.operators.joins import broadcast_if_small

# Compare trips within their rate type, since airport trips differ from short city trips.
PEER_GROUP_COLUMN = "rate_code_desc"

# Distance between the 1st and 99th percentiles of a normal distribution, in standard deviations.
CENTRAL_RANGE = 4.65

# Floor on the standard deviation, so that low-variance features do not flag negligible deviations.
MIN_SPREAD = 0.15

ANOMALY_THRESHOLD = 5.0
OUTPUT_COLUMNS = (
    "trip_id",
    "taxi_type",
    "vendor_id",
    "pickup_datetime",
    "trip_distance",
    "trip_duration_min",
    "fare_amount",
)


def train_anomaly_model(trips: DataFrame, model_dir: str) -> None:
    """Save the median and spread of each feature per rate type. Both are estimated from percentiles,
    which are robust to outliers."""

    def robust_stats(feature: Column) -> Column:
        percentiles = percentile_approx(feature, [0.01, 0.5, 0.99], 1000)
        p01, median, p99 = (get(percentiles, index) for index in range(3))
        spread = greatest((p99 - p01) / CENTRAL_RANGE, lit(MIN_SPREAD))
        return struct(median.alias("centre"), spread.alias("spread"))

    stats_df = trips.groupBy(PEER_GROUP_COLUMN).agg(
        *[
            robust_stats(feature).alias(f"usual_{name}")
            for name, feature in _anomaly_features().items()
        ]
    )
    stats_df.write.parquet(model_dir)


def score_anomalies(trips: DataFrame, model_dir: str) -> DataFrame:
    """Score each trip by its largest absolute robust z-score and report the corresponding feature."""
    stats_df = broadcast_if_small(trips.sparkSession.read.parquet(model_dir))
    feature_scores = []
    for name, feature in _anomaly_features().items():
        z_score = F.abs(feature - col(f"usual_{name}.centre")) / col(
            f"usual_{name}.spread"
        )
        feature_scores.append(
            struct(
                z_score.alias("score"), when(z_score.isNotNull(), name).alias("trait")
            )
        )
    scored_df = trips.join(stats_df, PEER_GROUP_COLUMN, "left").withColumn(
        "worst", greatest(*feature_scores)
    )
    score = or_zero("worst.score")
    return scored_df.select(
        *OUTPUT_COLUMNS,
        "total_amount",
        score.alias("anomaly_score"),
        col("worst.trait").alias("main_reason"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly"),
    )


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Train the anomaly model and score every fact row to detect malformed or fraudulent trips."""
    trips = open_trips(spark, data_dir).facts(
        *OUTPUT_COLUMNS, PEER_GROUP_COLUMN, "total_amount", "tip_amount", "tip_rate"
    )
    model_dir = resolve_model_dir(spark, model_dir)
    train_anomaly_model(trips, model_dir)
    return score_anomalies(trips, model_dir)


def _anomaly_features() -> dict[str, Column]:
    """Return the feature expressions, log-scaled so that double and half the typical value are equally anomalous."""
    miles = col("trip_distance")
    minutes = col("trip_duration_min")
    other_charges = col("total_amount") - col("fare_amount") - or_zero("tip_amount")
    return {
        "distance": log(miles),
        "duration": log(minutes),
        "speed": log(miles) - log(minutes),
        "fare": log("fare_amount") - log(trip_size(miles, minutes)),
        "tip": asinh("tip_rate"),
        "other_charges": asinh(safe_ratio(other_charges, "fare_amount")),
    }
