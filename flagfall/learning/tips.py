"""Predict whether a card payer will tip. Cash trips are excluded because cash tips are not recorded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, try_element_at, when

from flagfall.datasets import open_trips
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.codes import CARD
from flagfall.functions.predicates import has
from flagfall.learning.estimators import (
    TRAINING_END,
    fit_classifier,
    resolve_model_dir,
    picked_up_before,
    predict_class,
)
from flagfall.learning.features import log2_bucket

CONTEXT_FEATURES = (
    "taxi_type",
    "pu_borough",
    "do_borough",
    "rate_code_desc",
    "hour_of_day",
    "is_weekend",
)
CATEGORICAL_FEATURES = [*CONTEXT_FEATURES, "fare_band"]
INPUT_COLUMNS = (*CONTEXT_FEATURES, "fare_amount", "payment_type")


def train_tip_model(trips: DataFrame, model_dir: str) -> None:
    """Train and save a tip classifier using location, time, rate code and fare features."""
    train_df = _prepare_card_trips(trips).withColumn(
        "label", col("is_tipped").cast("int")
    )
    fit_classifier(train_df, CATEGORICAL_FEATURES, model_dir)


def predict_tip_probabilities(trips: DataFrame, model_dir: str) -> DataFrame:
    """Return whether each card trip was tipped and the saved model's predicted tip probability."""
    probability = when(
        has("chances"), or_zero(try_element_at("chances", lit(1).cast("bigint")))
    )
    return predict_class(_prepare_card_trips(trips), model_dir).select(
        "trip_id", "is_tipped", probability.alias("tip_probability")
    )


def tip_model(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    training_end: date = TRAINING_END,
) -> DataFrame:
    """Train the tip model on trips before ``training_end`` and score later card trips."""
    trips = open_trips(spark, data_dir).facts(
        "trip_id", "pickup_datetime", "tip_amount", *INPUT_COLUMNS
    )
    model_dir = resolve_model_dir(spark, model_dir)
    train_tip_model(trips.filter(picked_up_before(training_end)), model_dir)
    return predict_tip_probabilities(
        trips.filter(~picked_up_before(training_end)), model_dir
    )


def _prepare_card_trips(trips: DataFrame) -> DataFrame:
    card_trips = trips.filter((col("payment_type") == CARD) & has("tip_amount"))
    return card_trips.withColumns(
        {"is_tipped": col("tip_amount") > 0, "fare_band": log2_bucket("fare_amount")}
    )
