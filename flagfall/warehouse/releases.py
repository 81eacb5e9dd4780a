"""Compare a candidate warehouse with production before release."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from flagfall.datasets import (
    FACT_TABLE,
    HOUR_TABLE,
    REVENUE_MART,
    ZONE_TABLE,
    Warehouse,
)
from flagfall.functions.arithmetic import or_zero
from flagfall.functions.keys import row_hash
from flagfall.operators.changes import compare_key_hashes
from flagfall.operators.joins import broadcast_by_row_count, is_small, null_safe_join
from flagfall.operators.sieves import build_membership_filter, split_by_membership
from flagfall.session import estimate_task_count_from_files
from flagfall.sources.scratch import materialize

# Unique key columns of each stored model.
MODEL_KEYS = {
    ZONE_TABLE: ("location_id",),
    HOUR_TABLE: ("hour_timestamp",),
    FACT_TABLE: ("trip_id",),
    REVENUE_MART: ("pu_borough", "rate_code_desc", "year", "month", "taxi_type"),
    "mart_zone_demand": (
        "pu_zone",
        "pu_borough",
        "time_slot",
        "day_of_week_name",
        "taxi_type",
    ),
    "mart_driver_performance": (
        "pu_zone",
        "pu_borough",
        "hour_of_day",
        "is_weekend",
        "taxi_type",
    ),
    "mart_demand_patterns": ("day_of_week_name", "hour_of_day", "taxi_type"),
    "mart_customer_behavior": ("payment_type", "vendor_id", "taxi_type"),
}

# Floating-point sums depend on summation order, so relative differences within this tolerance are ignored.
TOLERANCE = 1e-9


def count_column_changes(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    num_tasks: int | None = None,
) -> DataFrame:
    """For each non-key column, count added, removed and matched rows, and matched rows whose value changed.

    If ``num_tasks`` is omitted, large inputs are counted first to determine the parallelism.
    """
    added = removed = unchanged = 0
    if old_df.dtypes == new_df.dtypes and not (is_small(old_df) and is_small(new_df)):
        old_df, new_df, (added, removed, unchanged) = _find_change_candidates(
            old_df, new_df, keys, num_tasks
        )
    non_key_df = old_df.drop(*keys)
    value_struct = struct(*non_key_df.columns)
    join_inputs = old_df.select(*keys, value_struct.alias("old")), new_df.select(
        *keys, value_struct.alias("new")
    )
    old, new = col("old"), col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            (count_if(old.isNull()) + added).alias("added_rows"),
            (count_if(new.isNull()) + removed).alias("removed_rows"),
            (count_if(is_matched) + unchanged).alias("matched_rows"),
            count_if(
                is_matched & _values_differ(old[name], new[name], data_type)
            ).alias("changed_rows"),
        )
        for name, data_type in non_key_df.dtypes
    ]
    joined_df = null_safe_join(*join_inputs, keys, "full")
    return joined_df.agg(array(*column_stats).alias("columns")).select(
        inline("columns")
    )


def diff_releases(production: Warehouse, candidate: Warehouse) -> DataFrame:
    """Run :func:`count_column_changes` on all eight stored models without modifying either warehouse."""
    diff_dfs = []
    for name, keys in MODEL_KEYS.items():
        old_df = production.table(name)
        new_df = candidate.table(name)
        num_tasks = estimate_task_count_from_files(production.spark, old_df, new_df)
        diff_dfs.append(
            count_column_changes(old_df, new_df, keys, num_tasks).select(
                lit(name).alias("model"), "*"
            )
        )
    return reduce(DataFrame.union, diff_dfs)


def _find_change_candidates(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str], num_tasks: int | None
) -> tuple[DataFrame, DataFrame, Sequence[int]]:
    """Return the rows that need a column-level comparison, plus added, removed and unchanged counts for the rest."""
    old_count = col("old_rows")
    new_count = col("new_rows")
    key_hash = col("key_hash")
    is_candidate = (old_count > 0) & (new_count > 0) & ~col("is_unchanged")
    count_exprs = {
        "added": F.sum(when(old_count == 0, new_count)),
        "removed": F.sum(when(new_count == 0, old_count)),
        "unchanged": count_if("is_unchanged"),
    }
    grouped = compare_key_hashes(old_df, new_df, keys, num_tasks).groupBy(
        when(is_candidate, key_hash).alias("key_hash")
    )
    counts_df = materialize(
        grouped.agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    candidate_keys_df = counts_df.select(key_hash.alias("_doubt")).dropna()
    num_candidates, *pruned_counts = counts_df.agg(
        count(key_hash), *(or_zero(F.sum(name)) for name in count_exprs)
    ).head()
    membership_filter = materialize(
        build_membership_filter(candidate_keys_df, col("_doubt"))
    )

    def filter_to_candidates(df: DataFrame) -> DataFrame:
        prefiltered_df, _ = split_by_membership(df, row_hash(keys), membership_filter)
        return prefiltered_df.join(
            broadcast_by_row_count(candidate_keys_df, num_candidates),
            row_hash(keys) == col("_doubt"),
            "left_semi",
        )

    return filter_to_candidates(old_df), filter_to_candidates(new_df), pruned_counts


def _values_differ(old: Column, new: Column, data_type: str) -> Column:
    if data_type != "double":
        return ~old.eqNullSafe(new)
    exceeds_tolerance = F.abs(old - new) > TOLERANCE * greatest(
        lit(1.0), F.abs(old), F.abs(new)
    )
    return coalesce(exceeds_tolerance, ~old.eqNullSafe(new))
