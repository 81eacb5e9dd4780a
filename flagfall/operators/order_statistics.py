"""Exact medians and exact stratified samples that never sort a whole group in one task.

Both first count rows per range bucket (the ``band`` column). The counts identify the bucket containing
the target rank, and only that bucket is sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    floor,
    isnotnull,
    log1p,
    row_number,
    signum,
    substring,
    when,
)

from flagfall.functions.arithmetic import integer_divide
from flagfall.operators.joins import broadcast_if_small, null_safe_join
from flagfall.sources.scratch import materialize


def discrete_medians(
    counts: DataFrame, keys: Sequence[str], value: str, *aggregates: Column
) -> DataFrame:
    """Compute per-group medians of a low-cardinality column, such as whole minutes.

    ``counts`` has one row per group and value, with its frequency in ``count``. The result has
    one row per group: ``size`` (the non-null count), ``lower_median`` (the value at rank
    ceil(size / 2)), ``median`` (the mean of the middle two) and any extra ``aggregates`` over ``counts``.
    """
    weight = when(isnotnull(value), col("count")).otherwise(0)
    return (
        _with_cumulative_counts(counts, keys, value, weight)
        .groupBy(*keys)
        .agg(*_median_aggs(value), *aggregates)
    )


def continuous_medians(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute medians like :func:`discrete_medians` for a high-cardinality column. All-null groups are omitted."""
    bucketed = counts.filter(isnotnull(value)).withColumn(
        "band", _log_bucket(col(value), 1024)
    )
    buckets = _compute_bucket_offsets(bucketed, keys, F.sum("count"))
    median_buckets = buckets.filter(
        (2 * col("through") >= col("size")) & (2 * col("before") <= col("size"))
    )
    candidates = null_safe_join(
        bucketed,
        median_buckets.select(*keys, "band", "before", "size"),
        [*keys, "band"],
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(value)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = candidates.withColumn(
        "through",
        F.min("before").over(running_window) + F.sum("count").over(running_window),
    )
    return ranked.groupBy(*keys).agg(*_median_aggs(value))


def stratified_hash_sample(
    df: DataFrame, keys: Sequence[str], digest: str, one_in: int
) -> DataFrame:
    """Sample the ceil(n / one_in) rows with the lowest digests from each group of n rows, adding ``sample_weight``.

    ``digest`` is a column of unique lowercase hexadecimal hashes. The cutoff approaches 1 / ``one_in`` of the
    hash range as the group grows, so buckets narrow toward that point. Scans ``df`` twice.
    """
    hash_fraction = conv(substring(digest, 1, 12), 16, 10).cast("bigint") / float(
        16**12
    )
    bucketed = df.withColumn(
        "band", _log_bucket((hash_fraction - 1 / one_in) * 1e9, 16)
    )
    buckets = _compute_bucket_offsets(bucketed, keys, count("*"))
    buckets = buckets.withColumn(
        "quota", integer_divide(col("size") + (one_in - 1), one_in)
    )
    cutoffs = buckets.filter(
        (col("before") < col("quota")) & (col("quota") <= col("through"))
    ).select(
        *keys,
        col("band").alias("last_band"),
        (col("quota") - col("before")).alias("places_left"),
        (col("size") / col("quota")).alias("sample_weight"),
    )
    with_cutoffs = null_safe_join(
        bucketed, broadcast_if_small(materialize(cutoffs)), keys
    )
    # Rows below the cutoff bucket are always sampled, so each gets its own window partition.
    rank_window = Window.partitionBy(
        *keys, when(col("band") < col("last_band"), col(digest))
    ).orderBy(digest)
    ranked = with_cutoffs.filter(col("band") <= col("last_band")).withColumn(
        "place", row_number().over(rank_window)
    )
    return ranked.filter(col("place") <= col("places_left")).select(
        *df.columns, "sample_weight"
    )


def _log_bucket(value: Column, resolution: int) -> Column:
    """Return a non-decreasing, log-scale bucket index. A bucket's relative width is about 1 / ``resolution``."""
    return floor(signum(value) * log1p(F.abs(value)) * resolution)


def _compute_bucket_offsets(
    bucketed: DataFrame, keys: Sequence[str], count_agg: Column
) -> DataFrame:
    buckets = bucketed.groupBy(*keys, "band").agg(count_agg.alias("count"))
    return _with_cumulative_counts(buckets, keys, "band", col("count")).withColumn(
        "before", col("through") - col("count")
    )


def _with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], order_by: str, weight: Column
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return counts.withColumns(
        {
            "through": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "size": F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _median_aggs(value: str) -> list[Column]:
    lower = F.min(when(2 * col("through") >= col("size"), col(value)))
    upper = F.min(when(2 * col("through") > col("size"), col(value)))
    return [
        F.max("size").alias("size"),
        lower.alias("lower_median"),
        ((lower + upper) / 2).alias("median"),
    ]
