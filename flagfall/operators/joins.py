"""Joins that broadcast a side only after checking its size.

A side that is too large is shuffled instead, and adaptive query execution (AQE) splits any skewed key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from flagfall.sources.scratch import Materializer, materialize

MAX_BROADCAST_BYTES = 16 * 2**20
MAX_BROADCAST_ROWS = 250_000


def is_small(df: DataFrame) -> bool:
    """Return whether Spark's size estimate, based on the table's files, is within the broadcast limit."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= MAX_BROADCAST_BYTES
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame passes :func:`is_small`."""
    return broadcast(df) if is_small(df) else df


def can_broadcast_rows(row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast limit. Assumes narrow rows."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_by_row_count(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count``, the caller's upper bound, is within the limit. Assumes narrow rows."""
    return broadcast(df) if can_broadcast_rows(row_count) else df


def join_dimension(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    key: str,
    aliases: Mapping[str, str],
) -> DataFrame:
    """Left join the dimension columns in ``aliases`` under their new names. Unmatched rows get nulls."""
    lookup = dimension.select(key, *aliases).toDF(foreign_key, *aliases.values())
    return df.join(broadcast_if_small(lookup), foreign_key, "left")


def prefilter_by_keys(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Drop rows with no null-safe key match in ``other`` to reduce a later shuffle.

    Matching rows are always kept. Some unmatched rows may remain; all do if the key set is too large to broadcast.
    """
    key_hash = xxhash64(*keys)
    other_hashes = materializer(other.select(key_hash.alias("_wanted")).distinct())
    return (
        df.join(broadcast(other_hashes), key_hash == col("_wanted"), "left_semi")
        if is_small(other_hashes)
        else df
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
