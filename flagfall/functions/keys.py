"""Keys and hashes that are independent of engine-specific floating-point formatting and arithmetic."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    isnull,
    lit,
    md5,
    rint,
    sha2,
    struct,
    when,
    xxhash64,
)

AMOUNT_TYPE = "decimal(38,9)"
NULL_PLACEHOLDER = "_null_"


def to_decimal_amount(amount: Column) -> Column:
    """Cast an amount to a decimal with scale 9, returning null on overflow."""
    return amount.try_cast(AMOUNT_TYPE)


def amount_key(amount: Column) -> Column:
    """Return a double key that is equal for two amounts if and only if their :func:`to_decimal_amount` values are.

    High-precision decimals are slow to create, hash and sort. Nearly every amount is already the nearest
    double to a scale-9 decimal, which a cheap arithmetic check detects; only the rest are cast through decimal.
    """
    is_normalized = (F.abs(amount) < 1e6) & (rint(amount * 1e9) / 1e9 == amount)
    return when(is_normalized, amount).otherwise(
        to_decimal_amount(amount).cast("double")
    )


def to_canonical_string(value: Column) -> Column:
    """Cast a value to string. Unlike ``cast``, ``try_cast`` never formats decimals in scientific notation."""
    return value.try_cast("string")


def surrogate_key(*parts: Column) -> Column:
    """Return the MD5 hex digest of the parts as strings joined by ``-``. Pass amounts as :func:`to_decimal_amount`."""
    return md5(
        concat_ws(
            "-",
            *[
                coalesce(to_canonical_string(part), lit(NULL_PLACEHOLDER))
                for part in parts
            ]
        )
    )


def pseudonym(value: Column) -> Column:
    """Return the SHA-256 hex digest of the value as a string, preserving nulls."""
    return sha2(to_canonical_string(value), 256)


def row_fingerprint(columns: Sequence[str]) -> Column:
    """Compute a 128-bit fingerprint for comparing rows without shuffling their full contents."""
    # xxhash64 skips nulls, so null flags are needed to detect a value that moved to an adjacent column.
    hash_inputs = [*columns, *map(isnull, columns)]
    return struct(xxhash64(*hash_inputs), xxhash64(*reversed(hash_inputs)))


def row_hash(columns: Sequence[str]) -> Column:
    """Compute the first 64 bits of :func:`row_fingerprint`: enough for change detection, but not for a unique key."""
    return xxhash64(*columns, *map(isnull, columns))
