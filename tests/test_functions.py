"""Boundary value tests for column expressions."""

import hashlib
import random
from datetime import datetime
from decimal import Decimal

from pyspark.sql.functions import col, expr, lit

from flagfall.functions import arithmetic, clock, codes, fares, keys
from flagfall.functions.sql import register_sql_functions
from flagfall.sources.feeds import file_month_number
from tests.builders import make_df, values

DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


def make_single_column_df(spark, data_type, items):
    return make_df(spark, f"value {data_type}", [(item,) for item in items])


def test_time_slot_bounds_are_inclusive(spark):
    timestamps_df = make_single_column_df(
        spark,
        "timestamp_ntz",
        [*(datetime(2024, 1, 1, hour, 59) for hour in range(24)), None],
    )
    assert values(timestamps_df, clock.time_slot(col("value"))) == [
        *["overnight"] * 6,
        "off_peak",
        *["morning_rush"] * 3,
        *["off_peak"] * 7,
        *["evening_rush"] * 3,
        *["off_peak"] * 4,
        None,
    ]


def test_calendar_functions_ignore_session_time_zone(spark):
    timestamp = col("value")
    calendar_columns = (
        clock.truncate_to_hour(timestamp),
        clock.weekday_name(timestamp),
        clock.is_weekend(timestamp),
        clock.month_label(timestamp),
    )
    result_df = make_single_column_df(
        spark, "timestamp_ntz", [DST_GAP_TIMESTAMP, None]
    ).select(*calendar_columns)
    assert result_df.collect() == [
        (datetime(2024, 3, 10, 2), "Sunday", True, "2024-03"),
        (None, None, None, None),
    ]


def test_elapsed_minutes_are_wall_clock_and_truncated_toward_zero(spark):
    end_times = [
        "2024-03-10 01:30:59.999999",
        "2024-03-10 01:31:00",
        "2024-03-10 01:28:30",
        "2024-03-10 03:30:00",
    ]
    timestamps_df = make_single_column_df(
        spark, "timestamp_ntz", [*map(datetime.fromisoformat, end_times), None]
    )
    minutes = clock.elapsed_time(
        clock.timestamp_ntz_literal("2024-03-10 01:30:00"), col("value"), "minute"
    )
    assert values(timestamps_df, minutes) == [0, 1, -1, 120, None]


def test_unknown_and_null_codes_use_default_label(spark):
    codes_df = make_single_column_df(spark, "bigint", [0, 2, 99, None])
    code = col("value")
    assert values(codes_df, codes.payment_label(code)) == [
        "Flex Fare",
        "Cash",
        "Other",
        "Other",
    ]
    assert values(codes_df, codes.rate_label(code)) == [
        "Unknown",
        "JFK",
        "Unknown",
        "Unknown",
    ]
    assert values(codes_df, codes.trip_type_label(code)) == [
        "Unknown",
        "Dispatch",
        "Unknown",
        "Unknown",
    ]


def test_reconciliation_tolerates_one_cent_gap(spark):
    gaps_df = make_single_column_df(
        spark, "double", [0.01, -0.01, 0.0101, -0.0101, None]
    )
    assert values(gaps_df, fares.reconciliation_status(col("value"))) == [
        *[fares.RECONCILED] * 2,
        fares.UNDERREPORTED,
        *[fares.OVERCOUNTED] * 2,
    ]


def test_safe_ratio_returns_null_for_zero_divisor(spark):
    divisors_df = make_single_column_df(spark, "double", [4.0, 0.0, -0.0, None])
    assert values(divisors_df, arithmetic.safe_ratio(lit(1), "value")) == [
        0.25,
        None,
        None,
        None,
    ]


def test_decimal_amounts_round_half_away_from_zero_and_overflow_to_null(spark):
    amounts_df = make_single_column_df(
        spark, "double", [1.0000000005, -1.0000000005, -0.0, 1e30]
    )
    expected = [Decimal("1.000000001"), Decimal("-1.000000001"), Decimal(0), None]
    assert values(amounts_df, keys.to_decimal_amount(col("value"))) == expected


def test_amount_keys_map_one_to_one_to_decimal_amounts(spark):
    rng = random.Random(1)
    prices = [
        round(rng.uniform(-1, 1) * 10 ** rng.randint(0, 8), 2) for _ in range(300)
    ]
    amounts = [
        price + noise
        for price in [0.0, 1e30, *prices]
        for noise in (0, 1e-13, 4e-10, 5e-10, 1e-9)
    ]
    value = col("value")
    pairs = set(
        make_single_column_df(spark, "double", amounts)
        .select(keys.amount_key(value), keys.to_decimal_amount(value))
        .collect()
    )
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({decimal_amount for _, decimal_amount in pairs})
    )


def test_surrogate_key_hashes_canonical_string(spark):
    key_parts = datetime(2024, 3, 10, 2, 0, 0, 120000), -1, 1e-7, None
    df = make_df(
        spark, "at timestamp_ntz, id bigint, tiny double, gap string", [key_parts]
    )
    key = keys.surrogate_key(
        col("at"), col("id"), keys.to_decimal_amount(col("tiny")), col("gap")
    )
    assert values(df, key) == [
        hashlib.md5(b"2024-03-10 02:00:00.12--1-0.000000100-_null_").hexdigest()
    ]


def test_pseudonym_preserves_null(spark):
    ids_df = make_single_column_df(spark, "bigint", [-1, None])
    assert values(ids_df, keys.pseudonym(col("value"))) == [
        hashlib.sha256(b"-1").hexdigest(),
        None,
    ]


def test_file_month_is_parsed_from_file_name_suffix(spark):
    file_names = [
        "a_2023-05_2024-02.parquet",
        "a_2024-13.parquet",
        "a_2024-02.parquet.tmp",
        "2024-02.PARQUET",
        "",
    ]
    months = values(
        make_single_column_df(spark, "string", file_names),
        file_month_number(col("value")),
    )
    assert months == [2024 * 12 + 2, None, None, None, None]


def test_sql_functions_match_column_functions(spark):
    register_sql_functions(spark)
    timestamps_df = make_single_column_df(
        spark,
        "timestamp_ntz",
        [*(datetime(2024, 3, 10, hour) for hour in range(24)), None],
    )
    assert values(timestamps_df, expr("time_slot(value)")) == values(
        timestamps_df, clock.time_slot(col("value"))
    )
    assert values(timestamps_df, expr("pseudonym(value)")) == values(
        timestamps_df, keys.pseudonym(col("value"))
    )
    assert spark.sql(
        "SELECT itemized_total(10, NULL, airport_fee => 1.5), safe_ratio(1, 0)"
    ).head() == (11.5, None)
