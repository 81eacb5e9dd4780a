"""Bit-pack small numeric values into a few columns to reduce shuffle size.

A shuffled row uses eight bytes per value. Most amounts, timestamps and ids can be encoded as small integers, so
they can share a column. A value that cannot be packed stays in its original column, which is null otherwise.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    rint,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from flagfall.functions.clock import elapsed_time, timestamp_ntz_literal

EPOCH_DATE = "1970-01-01"

# The floating-point error in a sum of amounts is a multiple of ERROR_STEP that nearly always fits in ERROR_BITS.
ERROR_STEP, ERROR_BITS = 2.0**-50, 9

# Spark config for jobs that use packing. Without it, codegen emits a method too large for the JVM to compile.
PACKING_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class BitField(NamedTuple):
    """A codec between a column's typical values and integers of a fixed bit width."""

    bits: int
    encode: Callable[[Column], Column] = lambda value: value
    decode: Callable[[Column], Column] = lambda encoded: encoded


# One mapping of source column name to field per packed column. Each mapping may use at most 64 bits.
BitLayout = Sequence[Mapping[str, BitField]]


def timestamp_field() -> BitField:
    """Return a field for wall-clock timestamps in whole seconds, from 1970 to 2105."""
    return BitField(
        32,
        lambda timestamp: elapsed_time(
            timestamp_ntz_literal(EPOCH_DATE), timestamp, "second"
        ),
        lambda seconds: timestamp_ntz_literal(EPOCH_DATE)
        + expr("INTERVAL 1 second") * seconds,
    )


def hundredths_field(bits: int) -> BitField:
    """Return a field for doubles with two decimal places."""
    return BitField(bits, _encode_hundredths, lambda encoded: encoded / 100)


def hundredths_sum_field(bits: int) -> BitField:
    """Return a field for sums of two-decimal doubles that preserves their floating-point error."""
    error_steps = 2**ERROR_BITS

    def encode(value: Column) -> Column:
        hundredths = _encode_hundredths(value).cast("double")
        return (
            hundredths * error_steps
            + (value - hundredths / 100) / ERROR_STEP
            + error_steps // 2
        ).try_cast("bigint")

    def decode(encoded: Column) -> Column:
        return (
            shiftright(encoded, ERROR_BITS) / 100
            + (encoded % error_steps - error_steps // 2) * ERROR_STEP
        )

    return BitField(bits + ERROR_BITS, encode, decode)


def pack_columns(df: DataFrame, layout: BitLayout) -> DataFrame:
    """Pack each value into its bit field, provided it round-trips losslessly."""
    encoded_values = {}
    codes = {}
    fallbacks = {}
    words = {}
    for word, shift, name, field in _iter_fields(layout):
        code = col(code_name := f"_code_of_{name}")
        encoded_values[code_name] = field.encode(col(name)).cast("bigint")
        # Code 0 is reserved for values that stay in their original column.
        is_lossless = when(
            code.between(0, 2**field.bits - 2), field.decode(code) == col(name)
        )
        codes[code_name] = when(is_lossless, code + 1).otherwise(0)
        fallbacks[name] = when(code == 0, col(name))
        words[word] = shiftleft(code, shift).bitwiseOR(words.get(word, 0))
    return (
        df.withColumns(encoded_values)
        .withColumns(codes)
        .withColumns({**fallbacks, **words})
        .drop(*codes)
    )


def unpack_columns(df: DataFrame, layout: BitLayout) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns`."""
    values, words = {}, set()
    for word, shift, name, field in _iter_fields(layout):
        code = shiftrightunsigned(word, shift).bitwiseAND(2**field.bits - 1)
        values[name] = when(code > 0, field.decode(code - 1)).otherwise(col(name))
        words.add(word)
    return df.withColumns(values).drop(*words)


def _iter_fields(layout: BitLayout) -> Iterator[tuple[str, int, str, BitField]]:
    """Yield (packed column name, bit offset, source column name, field) for each field."""
    for index, fields in enumerate(layout):
        shift = 0
        for name, field in fields.items():
            yield f"_packed_{index}", shift, name, field
            shift += field.bits
        if shift > 64:
            raise ValueError(f"{list(fields)} need {shift} bits, but a column has 64")


def _encode_hundredths(value: Column) -> Column:
    # Check the reciprocal to exclude -0.0, which compares equal to 0.0 but would lose its sign.
    return when(F.pow(value, -1) > 0, rint(value * 100).try_cast("bigint"))
