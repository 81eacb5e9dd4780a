"""Window helpers for share of total, ranking and top-N per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, try_divide, when


def top_n_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with a 1-based row number in ``place``. Null keys group together.

    Spark also applies the limit map-side, so each task shuffles at most ``n`` rows per group,
    regardless of the group's size.
    """
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col("place") <= n)


def share_of_total(column: str, within: Sequence[str] = ()) -> Column:
    """Return each row's share of its group total. Use on aggregated data: each group runs in a single task."""
    return try_divide(column, F.sum(column).over(Window.partitionBy(*within)))


def rank_descending(value: Column, within: Sequence[str] = ()) -> Column:
    """Rank by descending value, with gaps after ties and a null rank for null values. Use on aggregated data."""
    rank = F.rank().over(Window.partitionBy(*within).orderBy(value.desc_nulls_last()))
    return when(value.isNotNull(), rank.cast("bigint"))
