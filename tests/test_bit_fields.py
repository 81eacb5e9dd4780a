"""Tests that bit packing is lossless, whether or not values fit their fields."""

import math
from datetime import datetime

import pytest

from flagfall.operators.bit_fields import (
    BitField,
    hundredths_field,
    pack_columns,
    timestamp_field,
    hundredths_sum_field,
    unpack_columns,
)
from tests.builders import make_df

EDGE_CASE_DOUBLES = [
    -0.0,
    -1.5,
    1.005,
    5e-324,
    655.36,
    1e17,
    1e308,
    math.nan,
    math.inf,
    -math.inf,
]
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1, 0, 0, 0, 1),
    datetime(9999, 1, 1),
]


@pytest.mark.parametrize(
    "data_type, field, usual, odd",
    [
        ("bigint", BitField(4), [0, 1, 14], [-1, 15, 16, 2**63 - 1, -(2**63)]),
        (
            "double",
            hundredths_field(16),
            [0.0, 0.07, 19.99, 655.34],
            [0.1 + 0.2, 655.35, *EDGE_CASE_DOUBLES],
        ),
        (
            "double",
            hundredths_sum_field(16),
            [0.0, 19.99, 10.1 + 0.2, 70.1 + 0.45 + 2.35],
            EDGE_CASE_DOUBLES,
        ),
        (
            "timestamp_ntz",
            timestamp_field(),
            [datetime(1970, 1, 1), DST_GAP_TIMESTAMP, datetime(2098, 9, 11)],
            EDGE_CASE_TIMESTAMPS,
        ),
    ],
)
def test_packs_typical_values_and_round_trips_all_values(
    spark, data_type, field, usual, odd
):
    values = [*usual, *odd, None]
    layout = [{"low": field, "high": field}]
    input_df = make_df(
        spark, f"low {data_type}, high {data_type}", list(zip(values, reversed(values)))
    )
    packed_df = pack_columns(input_df, layout).repartition(2)

    def collect_as_strings(df):
        return sorted(map(str, df.selectExpr("string(low)", "string(high)").collect()))

    assert packed_df.filter("low IS NOT NULL").count() == len(odd)
    assert unpack_columns(packed_df, layout).dtypes == input_df.dtypes
    assert collect_as_strings(unpack_columns(packed_df, layout)) == collect_as_strings(
        input_df
    )


def test_rejects_layout_wider_than_64_bits(spark):
    with pytest.raises(ValueError, match="65 bits"):
        pack_columns(
            spark.range(1).selectExpr("id", "id AS other"),
            [{"id": BitField(33), "other": BitField(32)}],
        )
