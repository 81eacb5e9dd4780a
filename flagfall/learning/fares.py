"""Predict expected fares, for auditing the fares actually charged."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, percentile, when

from flagfall.datasets import open_trips
from flagfall.functions.codes import RATE_CODES
from flagfall.functions.predicates import has
from flagfall.learning.estimators import (
    TRAINING_END,
    condensed,
    fit_regression,
    resolve_model_dir,
    picked_up_before,
    predict_regression,
)
from flagfall.learning.features import (
    CITY_READING_BOUNDS,
    MINUTES_PER_MILE,
    DEFAULT_MILES,
    ReadingBounds,
    log2_bucket,
    known_rate_code,
    trip_size,
)

INPUT_COLUMNS = (
    "rate_code_id",
    "pu_location_id",
    "do_location_id",
    "trip_distance",
    "trip_duration_min",
)
CATEGORICAL_FEATURES = ["pu_hint", "do_hint"]

# Above twice the median fare for a trip's size, each doubling divides the sample weight by this factor. The residual
# only doubles, so more extreme outliers have less influence on the fit and none need to be filtered out.
OUTLIER_DOWNWEIGHT_FACTOR = 16


def train_fare_model(
    trips: DataFrame, model_dir: str, bounds: ReadingBounds = CITY_READING_BOUNDS
) -> None:
    """Train and save a model of the base fare, per-mile price and per-minute price for each rate code."""
    train_df = (
        _with_imputed_readings(trips, bounds)
        .withColumn("label", col("fare_amount"))
        .filter(has("label"))
    )
    price_bucket = log2_bucket(
        col("label") / trip_size(col("miles"), col("minutes"))
    ).alias("price_band")
    size_buckets = [
        log2_bucket(name, steps=4).alias(f"{name}_band")
        for name in ("miles", "minutes")
    ]
    with condensed(
        train_df,
        ["rate", *CATEGORICAL_FEATURES, *size_buckets, price_bucket],
        averaged=["miles", "minutes", "label"],
    ) as weighted_df:
        median_bucket = (
            weighted_df.agg(percentile("price_band", 0.5, col("weight"))).head()[0] or 0
        )
        doublings = greatest(col("price_band") - median_bucket - 1, lit(0))
        features = _meter_features()
        weight = col("weight") / F.pow(lit(OUTLIER_DOWNWEIGHT_FACTOR), doublings)
        fit_regression(
            weighted_df.withColumns({**features, "weight": weight}),
            list(features),
            CATEGORICAL_FEATURES,
            model_dir,
        )


def predict_fares(
    trips: DataFrame, model_dir: str, bounds: ReadingBounds = CITY_READING_BOUNDS
) -> DataFrame:
    """Return each trip's actual fare and the saved model's prediction."""
    scored = predict_regression(
        _with_imputed_readings(trips, bounds).withColumns(_meter_features()), model_dir
    )
    predicted_fare = when(col("prediction") < 0, 0.0).otherwise(col("prediction"))
    return scored.select(
        "trip_id", "fare_amount", predicted_fare.alias("predicted_fare")
    )


def fare_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: date = TRAINING_END,
    bounds: ReadingBounds = CITY_READING_BOUNDS,
) -> DataFrame:
    """Train on trips before ``training_end`` and predict fares for later trips."""
    trips = open_trips(spark, data_dir).facts(
        "trip_id", "pickup_datetime", "fare_amount", *INPUT_COLUMNS
    )
    model_dir = resolve_model_dir(spark, model_dir)
    train_fare_model(trips.filter(picked_up_before(training_end)), model_dir, bounds)
    return predict_fares(
        trips.filter(has("fare_amount") & ~picked_up_before(training_end)),
        model_dir,
        bounds,
    )


def _with_imputed_readings(trips: DataFrame, bounds: ReadingBounds) -> DataFrame:
    """Add ``rate``, ``miles`` and ``minutes``, imputing a missing distance or duration from the other.

    Zones are used as features when the rate code is unknown, since nothing else then indicates an airport tariff.
    """
    miles = coalesce(
        bounds.miles(), bounds.minutes() / MINUTES_PER_MILE, lit(DEFAULT_MILES)
    )
    rate_code = known_rate_code()
    return trips.withColumns(
        {
            "miles": miles,
            "minutes": coalesce(bounds.minutes(), miles * MINUTES_PER_MILE),
            "rate": rate_code,
            "pu_hint": when(rate_code.isNull(), col("pu_location_id")),
            "do_hint": when(rate_code.isNull(), col("do_location_id")),
        }
    )


def _meter_features() -> dict[str, Column]:
    """Build global mile and minute features plus per-rate interactions, so rare rates shrink toward the global fit."""
    miles, minutes = col("miles"), col("minutes")
    features = {"miles": miles, "minutes": minutes}
    for code in RATE_CODES:
        indicator = col("rate").eqNullSafe(code).cast("double")
        features.update(
            {
                f"base_{code}": indicator,
                f"miles_{code}": indicator * miles,
                f"minutes_{code}": indicator * minutes,
            }
        )
    return features
