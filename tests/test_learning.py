"""Test that models beat their baselines on holdout trips, handle dirty rows, and avoid data leakage."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from flagfall.definitions import expand_sql_references
from flagfall.learning import estimators
from flagfall.learning.anomalies import (
    score_anomalies,
    train_anomaly_model,
    trip_anomaly_scores,
)
from flagfall.learning.durations import trip_duration_model
from flagfall.learning.fares import predict_fares, fare_model
from flagfall.learning.forecast import backtest, demand_forecast
from flagfall.learning.rate_codes import rate_code_imputation
from flagfall.learning.tips import predict_tip_probabilities, tip_model, train_tip_model
from flagfall.learning.zone_profiles import cluster_profiles, zone_profile_clusters
from flagfall.plans.facts import build_trip_facts
from flagfall.sources.feeds import FEEDS
from tests.builders import (
    make_df,
    make_staged_df,
    make_trip,
    make_trip_table,
    collect_sorted_tuples,
    values,
)
from tests.comparison import fetch_sql_rows

PROFILE_SCHEMA = (
    "location_id bigint, total_trips bigint, peak_hour bigint, profile array<double>"
)

BASELINES_SQL = """
SELECT median(fare_amount), median(trip_duration_min), mode(rate_code_id)
FROM $fct_trips WHERE pickup_datetime < '2025-01-01'
"""

HOLDOUT_COUNTS_SQL = """
SELECT count(fare_amount), count(trip_duration_min), count(tip_amount) FILTER (payment_type = 1)
FROM $fct_trips WHERE pickup_datetime >= '2025-01-01'
"""

HOURLY_PICKUPS_SQL = """
SELECT pu_location_id, list(hour_of_day) FROM $fct_trips
WHERE pu_location_id IS NOT NULL AND hour_of_day IS NOT NULL GROUP BY ALL HAVING count(*) >= 20 ORDER BY 1
"""


@pytest.fixture(scope="module")
def baseline(odd_extract):
    return dict(
        zip(
            ("fare", "duration", "rate"),
            fetch_sql_rows(odd_extract, expand_sql_references(BASELINES_SQL))[0],
        )
    )


@pytest.fixture(scope="module")
def held_out(odd_extract):
    return dict(
        zip(
            ("fare", "duration", "tip"),
            fetch_sql_rows(odd_extract, expand_sql_references(HOLDOUT_COUNTS_SQL))[0],
        )
    )


def relative_median_error(actual, predicted, baseline_value):
    return (actual - predicted).abs().median() / (
        actual - baseline_value
    ).abs().median()


def test_saved_fare_model_beats_baseline_without_target_leakage(
    spark, zones, odd_extract, baseline, held_out, tmp_path
):
    scored_pdf = fare_model(spark, odd_extract, str(tmp_path / "model")).toPandas()
    assert len(scored_pdf) == held_out["fare"]
    assert scored_pdf.predicted_fare.between(0, 10_000).all()
    assert (
        relative_median_error(
            scored_pdf.fare_amount, scored_pdf.predicted_fare, baseline["fare"]
        )
        < 0.3
    )

    same_feature_trips = [
        make_trip(fare_amount=1.0),
        make_trip(fare_amount=900.0, total_amount=950.0),
    ]
    predictions_df = predict_fares(
        build_trip_facts(make_staged_df(spark, same_feature_trips), zones),
        str(tmp_path / "model"),
    )
    first_prediction, second_prediction = values(predictions_df, "predicted_fare")
    assert first_prediction == second_prediction


def test_duration_model_beats_baseline(spark, odd_extract, baseline, held_out):
    scored_pdf = trip_duration_model(spark, odd_extract).toPandas()
    assert len(scored_pdf) == held_out["duration"]
    assert scored_pdf.predicted_minutes.between(0.99, 361).all()
    assert (
        relative_median_error(
            scored_pdf.trip_duration_min,
            scored_pdf.predicted_minutes,
            baseline["duration"],
        )
        < 0.6
    )


def test_regression_fits_one_coefficient_per_category(spark, tmp_path):
    rows = [
        (zone, float(index % 7), 1000) for index, zone in enumerate([None, *range(700)])
    ]
    training_df = make_df(spark, "zone bigint, label double, weight bigint", rows)
    estimators.fit_regression(training_df, [], ["zone"], str(tmp_path / "model"))
    predictions_df = estimators.predict_regression(
        training_df, str(tmp_path / "model")
    ).selectExpr("label", "round(prediction, 6)")
    assert [
        label
        for label, _ in sorted(
            set(collect_sorted_tuples(predictions_df)), key=lambda pair: pair[1]
        )
    ] == list(range(7))


def test_classifier_converges_or_raises(spark, tmp_path, monkeypatch):
    training_df = make_df(
        spark, "kind int, label int", [(n % 5, int(n % 5 > n % 7)) for n in range(700)]
    )
    estimators.fit_classifier(training_df, ["kind"], str(tmp_path / "model"))
    probabilities_df = (
        estimators.predict_class(training_df, str(tmp_path / "model"))
        .selectExpr("kind", "chances[1]")
        .distinct()
    )
    assert [
        probability for _, probability in collect_sorted_tuples(probabilities_df)
    ] == pytest.approx([kind / 7 for kind in range(5)], abs=0.03)
    monkeypatch.setattr(estimators, "GUARD_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="not converged"):
        estimators.fit_classifier(training_df, ["kind"], str(tmp_path / "cut short"))


def test_tip_model_meets_auc_and_calibration_thresholds(spark, odd_extract, held_out):
    scored_pdf = tip_model(spark, odd_extract).toPandas()
    tipped_count = scored_pdf.is_tipped.sum()
    untipped_count = (~scored_pdf.is_tipped).sum()
    rank_sum = scored_pdf.tip_probability.rank()[scored_pdf.is_tipped].sum()
    assert len(scored_pdf) == held_out["tip"]
    assert scored_pdf.tip_probability.between(0, 1).all()
    assert (rank_sum - tipped_count * (tipped_count + 1) / 2) / (
        tipped_count * untipped_count
    ) > 0.68
    assert scored_pdf.tip_probability.mean() == pytest.approx(
        scored_pdf.is_tipped.mean(), abs=0.06
    )


def test_rate_code_imputation_beats_baseline(spark, odd_extract, baseline):
    scored_pdf = rate_code_imputation(spark, odd_extract).toPandas()
    holdout_pdf = scored_pdf[scored_pdf.trip_group == "holdout"]
    assert (
        scored_pdf.rate_code_id.between(1, 6) == (scored_pdf.trip_group == "holdout")
    ).all()
    assert scored_pdf.predicted_rate_code.between(1, 6).all()
    error_count = (holdout_pdf.predicted_rate_code != holdout_pdf.rate_code_id).sum()
    assert error_count < 0.6 * (holdout_pdf.rate_code_id != baseline["rate"]).sum()


@pytest.mark.parametrize(
    "model", [fare_model, trip_duration_model, tip_model, rate_code_imputation]
)
def test_holdout_trips_are_excluded_from_training(
    spark, sample_extract, tmp_path, model
):
    holdout_trips = [
        make_trip(f"2025-01-01 00:{minute:02d}:00", tip_amount=minute % 2)
        for minute in range(4)
    ]
    for feed in FEEDS:
        pq.write_table(
            make_trip_table(holdout_trips, feed), tmp_path / f"{feed.raw_table}.parquet"
        )
    pq.write_table(
        pq.read_table(f"{sample_extract}/taxi_zone_lookup.parquet"),
        tmp_path / "taxi_zone_lookup.parquet",
    )
    scored_df = model(spark, str(tmp_path))
    assert values(scored_df, scored_df.columns[-1]) == [None] * 8


@pytest.mark.parametrize(("tip", "chance"), [(0.0, 0.0), (2.0, 1.0)])
def test_classifier_trained_on_single_class_predicts_that_class(
    spark, zones, tmp_path, tip, chance
):
    facts_df = build_trip_facts(
        make_staged_df(spark, [make_trip(tip_amount=tip)]), zones
    )
    train_tip_model(facts_df, str(tmp_path / "model"))
    assert values(
        predict_tip_probabilities(facts_df, str(tmp_path / "model")), "tip_probability"
    ) == [chance]


def test_forecast_beats_seasonal_naive_baseline(spark, odd_extract):
    forecast_pdf = demand_forecast(spark, odd_extract).toPandas()
    assert (
        len(forecast_pdf)
        == len(forecast_pdf.drop_duplicates(["location_id", "forecast_date"]))
        == 260 * 28
    )
    assert (forecast_pdf.predicted_trips >= 0).all()
    errors = {
        column: np.linalg.norm(forecast_pdf[column] - forecast_pdf.actual_trips)
        for column in ("predicted_trips", "baseline_trips")
    }
    assert errors["predicted_trips"] < 0.95 * errors["baseline_trips"]


def test_backtest_forecasts_constant_demand_despite_holdout_surge(spark, zones):
    train_start = date(2024, 1, 1)
    train_end = date(2024, 2, 25)
    steady_trips = [
        (1, datetime(2024, 1, 1) + timedelta(days))
        for days in range((train_end - train_start).days + 1)
    ] * 3
    surge_trips = [(1, datetime(2024, 2, 26))] * 50
    trips_df = make_df(
        spark,
        "pu_location_id bigint, pickup_datetime timestamp_ntz",
        steady_trips + surge_trips,
    )
    assert collect_sorted_tuples(
        backtest(trips_df, zones, train_start, train_end, days=1).drop("forecast_date")
    ) == [
        (1, 50, 3, pytest.approx(3)),
        (2, 0, 0, 0.0),
        (3, 0, 0, 0.0),
    ]


def test_zone_clusters_have_low_inertia_and_exact_centroid_distances(
    spark, odd_extract
):
    zone_ids, pickup_hours = zip(
        *fetch_sql_rows(odd_extract, expand_sql_references(HOURLY_PICKUPS_SQL))
    )
    counts = np.array(
        [np.bincount(zone_hours, minlength=24) for zone_hours in pickup_hours]
    )
    profiles = counts / counts.sum(axis=1, keepdims=True)

    clusters_pdf = (
        zone_profile_clusters(spark, odd_extract)
        .toPandas()
        .sort_values("location_id", ignore_index=True)
    )

    centroids = np.array(
        [
            profiles[clusters_pdf.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in clusters_pdf.cluster_id
        ]
    )
    assert tuple(clusters_pdf.location_id) == zone_ids
    assert list(clusters_pdf.peak_hour) == list(counts.argmax(axis=1))
    assert clusters_pdf.cluster_id.nunique() == 4
    assert (
        clusters_pdf.cluster_id
        == clusters_pdf.groupby("cluster_id").location_id.transform("min")
    ).all()
    assert list(clusters_pdf.distance) == pytest.approx(
        np.linalg.norm(profiles - centroids, axis=1)
    )
    assert (clusters_pdf.distance**2).sum() < 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_clustering_is_independent_of_input_order(spark):
    rng = random.Random(8)
    profiles = [(zone, 20, 0, [rng.random(), rng.random()]) for zone in range(60)]
    forward_df, reversed_df = (
        cluster_profiles(make_df(spark, PROFILE_SCHEMA, rows))
        for rows in (profiles, profiles[::-1])
    )
    assert collect_sorted_tuples(
        forward_df, "location_id", "cluster_id"
    ) == collect_sorted_tuples(reversed_df, "location_id", "cluster_id")


@pytest.mark.parametrize(("zone_count", "cluster_count"), [(0, 0), (3, 3), (6, 4)])
def test_identical_profiles_produce_no_empty_clusters(spark, zone_count, cluster_count):
    profiles_df = make_df(
        spark, PROFILE_SCHEMA, [(zone, 20, 0, [1.0, 0.0]) for zone in range(zone_count)]
    )
    assert (
        len(set(values(cluster_profiles(profiles_df), "cluster_id"))) == cluster_count
    )


def test_injected_anomalies_are_flagged_with_reason(spark, zones, tmp_path):
    rng, normal_trips = random.Random(7), []
    for _ in range(600):
        miles = rng.uniform(1, 4)
        minutes_per_mile = rng.uniform(4, 6)
        fare = 3 + 3.5 * miles
        normal_trips.append(
            make_trip(
                minutes=miles * minutes_per_mile,
                trip_distance=miles,
                fare_amount=fare,
                total_amount=fare + 2,
            )
        )
    # Synthetic anomalies, each identified by its vendor ID.
    anomalous_trips = [
        make_trip(vendorid=91, fare_amount=900.0, total_amount=902.0),
        make_trip(vendorid=92, tip_amount=500.0, total_amount=510.0),
        make_trip(vendorid=93, minutes=2, trip_distance=4.0),
    ]
    facts_df = build_trip_facts(
        make_staged_df(
            spark,
            [
                *normal_trips,
                *anomalous_trips,
                make_trip(minutes=None, trip_distance=None),
            ],
        ),
        zones,
    )
    train_anomaly_model(facts_df, str(tmp_path / "model"))
    flagged_df = score_anomalies(facts_df, str(tmp_path / "model")).where("is_anomaly")
    assert collect_sorted_tuples(flagged_df, "vendor_id", "main_reason") == [
        (91, "fare"),
        (92, "tip"),
        (93, "speed"),
    ]


def test_all_trips_are_scored_and_anomaly_rate_is_low(spark, odd_extract):
    scored_pdf = (
        trip_anomaly_scores(spark, odd_extract)
        .select("anomaly_score", "is_anomaly")
        .toPandas()
    )
    assert [(len(scored_pdf),)] == fetch_sql_rows(
        odd_extract, expand_sql_references("SELECT count(*) FROM $fct_trips")
    )
    assert np.isfinite(scored_pdf.anomaly_score).all()
    assert 0 < scored_pdf.is_anomaly.mean() < 0.02
