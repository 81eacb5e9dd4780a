"""Synthetic trips covering the edge cases of every rule. All data faults are deliberate."""

import pyarrow as pa

from flagfall.sources.feeds import FEEDS
from tests.builders import Trip, make_reversal, make_trip, make_trip_table

TRIP_TABLES = {
    name: feed for feed in FEEDS for name in (feed.raw_table, feed.landed_table)
}


def with_edge_case_rows(table_name: str, table: pa.Table) -> pa.Table:
    """Return an extract's trip table with the edge-case rows appended."""
    feed = TRIP_TABLES[table_name]
    trips = (
        make_edge_case_trips()
        if table_name == feed.raw_table
        else _make_landed_edge_cases()
    )
    return pa.concat_tables([table, make_trip_table(trips, feed, table.schema)])


def make_edge_case_trips() -> list[Trip]:
    """Build the edge-case trips for a raw table."""
    return [
        *_make_missing_value_trips(),
        *_make_timestamp_edge_cases(),
        *_make_amount_edge_cases(),
        *_make_code_edge_cases(),
        *_make_duplicate_trips(),
    ]


def _make_missing_value_trips() -> list[Trip]:
    fields = [name for name in make_trip() if name != "month"]
    one_null_2024 = [
        {**make_trip(f"2024-02-05 10:{index:02d}:00"), name: None}
        for index, name in enumerate(fields)
    ]
    one_null_2025 = [
        {**make_trip(f"2025-02-05 10:{index:02d}:00"), name: None}
        for index, name in enumerate(fields)
    ]
    all_null = {**dict.fromkeys(fields), "month": "2024-02"}
    return [
        *one_null_2024,
        *one_null_2024,
        *one_null_2025,
        all_null,
        *[{**all_null, "payment_type": 2}] * 2,
    ]


def _make_timestamp_edge_cases() -> list[Trip]:
    return [
        make_trip("2024-03-10 02:30:00"),
        make_trip("2024-03-10 01:55:00", minutes=70),
        make_trip("2024-11-03 01:30:00", minutes=60),
        make_trip("2024-02-29 23:59:59.999999", minutes=1),
        make_trip("2024-04-01 00:00:00.120000", minutes=0.999),
        make_trip("2024-04-02 23:50:00", minutes=10),
        make_trip("2024-04-03 00:00:00", minutes=3 * 24 * 60),
        make_trip("2024-04-04 12:00:00", minutes=-1.5),
        make_trip("1969-12-31 23:55:00", month="2024-04"),
        make_trip("2024-05-01 12:00:00", month="undated"),
        make_trip("2024-05-02 12:00:00", month="2024-13"),
    ]


def _make_amount_edge_cases() -> list[Trip]:
    totals = (
        12.01,
        11.99,
        12.0100001,
        1e-7,
        1e-12,
        0.0,
        -0.0,
        12.0000000005,
        12345678.25,
    )
    return [
        *[
            make_trip(f"2024-06-01 09:{index:02d}:00", total_amount=total)
            for index, total in enumerate(totals)
        ],
        make_trip("2024-06-02 09:00:00", trip_distance=250_000.0),
        make_trip("2024-06-02 10:00:00", trip_distance=0.01, airport_fee=1.75),
        make_trip("2024-06-02 11:00:00", passenger_count=0),
        make_trip("2024-06-02 12:00:00", vendorid=5, total_amount=20.0),
    ]


def _make_code_edge_cases() -> list[Trip]:
    return [
        make_trip("2025-01-07 09:00:00", pulocationid=-1, dolocationid=9999),
        make_trip("2025-01-07 10:00:00", payment_type=9, trip_type=3),
        make_trip("2025-01-07 11:00:00", ratecodeid=99, store_and_fwd_flag=" ｙ"),
    ]


def _make_duplicate_trips() -> list[Trip]:
    original = make_trip("2025-03-03 07:00:00")
    return [
        *[original] * 50,
        {**original, "month": "2025-02", "passenger_count": 3},
        {**original, "passenger_count": None},
        {**original, "tip_amount": 1.0, "cbd_congestion_fee": 0.75},
        {**original, "payment_type": 0},
        {**original, "total_amount": 12.000000000000002},
        make_reversal(original),
        make_reversal(original, total_amount=-6.0),
        *[make_trip(f"2025-03-04 06:59:{second:02d}") for second in range(30, 60, 10)],
        *[
            make_trip(f"2025-03-04 07:00:{second}")
            for second in ("00", "10", "20.000001")
        ],
    ]


def _make_landed_edge_cases() -> list[Trip]:
    resent_trips = [
        {**trip, "month": "2025-03", "tip_amount": 3.0}
        for trip in _make_missing_value_trips() + _make_timestamp_edge_cases()
    ]
    new_trips = [
        {**trip, "month": "2025-04", "trip_distance": 2.5}
        for trip in make_edge_case_trips()
    ]
    return [*resent_trips, *new_trips, make_trip(None, month="2025-04", vendorid=7)]
