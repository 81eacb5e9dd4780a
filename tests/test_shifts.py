"""Test FIFO matching against a sequential reference implementation, and the shift inference built on it."""

import random
from datetime import datetime, timedelta

import pytest

from flagfall.functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE
from flagfall.operators import queues
from flagfall.operators.queues import match_fifo
from flagfall.plans.facts import build_trip_facts
from flagfall.reports import shifts as shift_report
from flagfall.reports.shifts import infer_cab_shifts, inferred_cab_shifts
from tests.builders import make_df, make_staged_df, make_trip, collect_sorted_tuples
from tests.shuffles import measure_shuffle_bytes

EVENT_SCHEMA = "zone int, at long, id int"


def match_requests_sequentially(offers, requests, max_wait_micros):
    available_offers = sorted(offers)
    for zone, request_time, request_id in sorted(requests):
        if offer := next(
            (
                candidate
                for candidate in available_offers
                if candidate[0] == zone
                and 0 <= request_time - candidate[1] <= max_wait_micros
            ),
            None,
        ):
            available_offers.remove(offer)
            yield request_id, offer[2]


@pytest.mark.parametrize("patience", [0, MICROS_PER_HOUR])
def test_fifo_matching_equals_sequential_reference(spark, patience):
    rng = random.Random(patience)

    def make_event(event_id):
        zone, minutes = rng.choice([(1, 90), (2, 900), (3, 9000)])
        return (
            zone,
            rng.randrange(0, minutes, 5) * MICROS_PER_MINUTE + (rng.random() < 0.2),
            event_id,
        )

    offers, requests = (
        [make_event(event_id) for event_id in range(600)] for _ in range(2)
    )
    matches_df = match_fifo(
        make_df(spark, EVENT_SCHEMA, offers),
        make_df(spark, EVENT_SCHEMA, requests),
        ["zone"],
        patience,
    )
    assert collect_sorted_tuples(matches_df) == sorted(
        match_requests_sequentially(offers, requests, patience)
    )


def test_inferred_shifts_match_hand_calculated_values(spark, zones):
    trips = [
        make_trip("2024-01-31 23:00:00", pulocationid=1, dolocationid=2),
        make_trip(
            "2024-01-31 23:05:00", pulocationid=3, dolocationid=2, total_amount=None
        ),
        make_trip("2024-02-01 00:10:00", minutes=20, pulocationid=2, dolocationid=99),
        make_trip("2024-02-01 00:30:00", minutes=30, pulocationid=99, dolocationid=1),
        make_trip("2024-02-01 00:15:01", pulocationid=2, dolocationid=3),
        make_trip("2024-02-01 01:00:00", pulocationid=1, dolocationid=None),
    ]
    shifts_df = infer_cab_shifts(build_trip_facts(make_staged_df(spark, trips), zones))
    assert collect_sorted_tuples(
        shifts_df,
        "total_trips",
        "occupied_seconds",
        "waiting_seconds",
        "utilization",
        "gross_revenue",
    ) == [
        (1, 600.0, 0.0, 1.0, None),
        (1, 600.0, 0.0, 1.0, 12.0),
        (3, 3600.0, 3600.0, 0.5, 36.0),
    ]


def test_empty_input_produces_no_shifts(spark, empty_extract):
    assert inferred_cab_shifts(spark, empty_extract).isEmpty()


@pytest.mark.parametrize("hours", [7, 24, 60])
def test_long_lived_offers_are_matched_at_most_once(spark, monkeypatch, hours):
    monkeypatch.setattr(queues, "EVENTS_PER_GROUP", 50)
    rng = random.Random(hours)
    max_wait_micros = hours * MICROS_PER_HOUR
    offers, requests = (
        [
            (
                rng.choice([1] * 30 + [2] * 5 + [3]),
                rng.randrange(-99, 600) * MICROS_PER_HOUR,
                event_id,
            )
            for event_id in range(800)
        ]
        for _ in range(2)
    )
    matches_df = match_fifo(
        make_df(spark, EVENT_SCHEMA, offers),
        make_df(spark, EVENT_SCHEMA, requests),
        ["zone"],
        max_wait_micros,
    )
    assert collect_sorted_tuples(matches_df) == sorted(
        match_requests_sequentially(offers, requests, max_wait_micros)
    )


def make_round_trips(spark, cab_ids, trips_per_cab):
    """Generate two-minute trips separated by one-minute waits, with each cab staying in its own zone."""
    pickup_times = [
        datetime(2024, 3, 9) + timedelta(minutes=3 * i) for i in range(trips_per_cab)
    ]
    rows = [
        (
            f"{cab_id} {pickup}",
            "green",
            pickup,
            pickup + timedelta(minutes=2),
            cab_id,
            cab_id,
            1.0,
        )
        for cab_id in cab_ids
        for pickup in pickup_times
    ]
    time_fields = "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    route_fields = "pu_location_id long, do_location_id long"
    return make_df(
        spark,
        f"trip_id string, taxi_type string, {time_fields}, {route_fields}, total_amount double",
        rows,
    )


def test_long_shifts_do_not_repeatedly_shuffle_trips(spark):
    trips_df = make_round_trips(spark, range(10), 1500)
    trip_counts = []
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: trip_counts.extend(
                collect_sorted_tuples(infer_cab_shifts(trips_df), "total_trips")
            ),
        )
        < 200 * 15_000
    )
    assert trip_counts == [(1500,)] * 10


def test_shift_is_not_split_at_span_boundaries(spark, monkeypatch):
    monkeypatch.setattr(shift_report, "TRIPS_PER_SPAN", 200)
    shift_start = datetime(2024, 3, 9)
    shift_end = datetime(2024, 3, 10, 2, 29)
    expected = (
        f"1 {shift_start}",
        "green",
        530,
        shift_start,
        shift_end,
        530 * 120.0,
        529 * 60.0,
        1060 / 1589,
        530.0,
    )
    assert collect_sorted_tuples(
        infer_cab_shifts(make_round_trips(spark, [1], 530))
    ) == [expected]
