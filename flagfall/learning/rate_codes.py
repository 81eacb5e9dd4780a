"""Impute missing or invalid trip rate codes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from flagfall.datasets import open_trips
from flagfall.functions.predicates import has
from flagfall.learning.estimators import (
    TRAINING_END,
    fit_classifier,
    resolve_model_dir,
    picked_up_before,
    predict_class,
)
from flagfall.learning.features import (
    CITY_READING_BOUNDS,
    ReadingBounds,
    log2_bucket,
    known_rate_code,
)

CATEGORICAL_FEATURES = [
    "taxi_type",
    "do_location_id",
    "is_airport_trip",
    "miles_band",
    "whole_fare",
    "is_in_fives",
]
INPUT_COLUMNS = (
    "rate_code_id",
    "taxi_type",
    "do_location_id",
    "is_airport_trip",
    "trip_distance",
    "fare_amount",
)


def train_rate_model(
    trips: DataFrame, model_dir: str, bounds: ReadingBounds = CITY_READING_BOUNDS
) -> None:
    """Train and save a rate code classifier. The main signals are the destination and round, unmetered fares."""
    fit_classifier(
        _with_features(trips, bounds).filter(has("label")),
        CATEGORICAL_FEATURES,
        model_dir,
    )


def predict_rate_codes(
    trips: DataFrame, model_dir: str, bounds: ReadingBounds = CITY_READING_BOUNDS
) -> DataFrame:
    """Predict each trip's rate code, tagged ``holdout`` if the actual code is known and ``imputed`` otherwise."""
    return predict_class(_with_features(trips, bounds), model_dir).select(
        "trip_id",
        when(has("label"), "holdout").otherwise("imputed").alias("trip_group"),
        "rate_code_id",
        col("likeliest").alias("predicted_rate_code"),
    )


def rate_code_imputation(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: date = TRAINING_END,
    bounds: ReadingBounds = CITY_READING_BOUNDS,
) -> DataFrame:
    """Train on trips with a known rate code before ``training_end`` and predict the code for all other trips."""
    trips = open_trips(spark, data_dir).facts(
        "trip_id", "pickup_datetime", *INPUT_COLUMNS
    )
    model_dir = resolve_model_dir(spark, model_dir)
    is_training_row = picked_up_before(training_end) & known_rate_code().isNotNull()
    train_rate_model(trips.filter(is_training_row), model_dir, bounds)
    return predict_rate_codes(
        trips.filter(~is_training_row.eqNullSafe(True)), model_dir, bounds
    )


def _with_features(trips: DataFrame, bounds: ReadingBounds) -> DataFrame:
    fare = col("fare_amount")
    return trips.withColumns(
        {
            "label": known_rate_code(),
            "miles_band": log2_bucket(bounds.miles()),
            "whole_fare": when(
                (fare % 1 == 0) & (fare <= bounds.highest_fixed_fare), fare
            ).otherwise(0),
            "is_in_fives": fare % 5 == 0,
        }
    )
