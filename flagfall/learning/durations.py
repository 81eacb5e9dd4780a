"""Predict trip duration from features known at pickup."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, exp, lit, log

from flagfall.datasets import open_trips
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
    DEFAULT_MILES,
    ReadingBounds,
    log2_bucket,
)

NUMERIC_FEATURES = ["log_miles", "log_miles_squared"]
CATEGORICAL_FEATURES = ["pu_location_id", "do_location_id", "hour_of_day", "is_weekend"]
INPUT_COLUMNS = (*CATEGORICAL_FEATURES, "trip_distance", "trip_duration_min")


def train_duration_model(
    trips: DataFrame, model_dir: str, bounds: ReadingBounds = CITY_READING_BOUNDS
) -> None:
    """Train and save a regression of trip duration on distance, zones and time of day.

    The model is linear in log duration, which limits the impact of outliers from meters left running.
    """
    label = log("trip_duration_min")
    train_df = _with_features(
        trips.filter(has("trip_duration_min")), bounds
    ).withColumn("label", label)
    group_cols = [
        *CATEGORICAL_FEATURES,
        log2_bucket(bounds.miles(), steps=2).alias("miles_band"),
    ]
    with condensed(
        train_df, group_cols, averaged=[*NUMERIC_FEATURES, "label"]
    ) as weighted_df:
        fit_regression(weighted_df, NUMERIC_FEATURES, CATEGORICAL_FEATURES, model_dir)


def predict_durations(
    trips: DataFrame, model_dir: str, bounds: ReadingBounds = CITY_READING_BOUNDS
) -> DataFrame:
    """Return each trip's actual duration and the saved model's prediction."""
    scored = predict_regression(_with_features(trips, bounds), model_dir)
    return scored.select(
        "trip_id", "trip_duration_min", exp("prediction").alias("predicted_minutes")
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: date = TRAINING_END,
    bounds: ReadingBounds = CITY_READING_BOUNDS,
) -> DataFrame:
    """Train on trips before ``training_end`` and predict durations for later trips."""
    trips = (
        open_trips(spark, data_dir)
        .facts("trip_id", "pickup_datetime", *INPUT_COLUMNS)
        .filter(has("trip_duration_min"))
    )
    model_dir = resolve_model_dir(spark, model_dir)
    train_duration_model(
        trips.filter(picked_up_before(training_end)), model_dir, bounds
    )
    return predict_durations(
        trips.filter(~picked_up_before(training_end)), model_dir, bounds
    )


def _with_features(trips: DataFrame, bounds: ReadingBounds) -> DataFrame:
    log_miles = log(coalesce(bounds.miles(), lit(DEFAULT_MILES)))
    return trips.withColumns(
        dict(zip(NUMERIC_FEATURES, (log_miles, log_miles * log_miles)))
    )
