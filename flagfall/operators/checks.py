"""Declarative data quality checks. A table's checks share one scan; uniqueness checks hash their column first."""

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat_ws,
    elt,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftright,
    size,
    when,
    xxhash64,
)

from flagfall.operators.joins import join_dimension
from flagfall.operators.sieves import build_membership_filter, split_by_membership

ERROR, WARN = "error", "warn"
CHECK_ID_COLUMNS = ("check_name", "column_name", "severity")
CHECK_INDEX_COLUMN = "_check"

# The uniqueness check shuffles 32 bits of each hash, using other bits to group them into this many buckets.
NUM_HASH_BUCKETS = 2**14


@dataclass(frozen=True, eq=False)
class Check:
    """A data quality rule for one column. A failed ``warn`` check is reported but does not fail a run."""

    name: str
    column: str
    severity: str


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """A check evaluated on each row independently, after an optional lookup in ``parent_keys``."""

    fails: Column
    counts_values: bool = False
    parent_keys: DataFrame | None = None


class UniqueCheck(Check):
    """A check that a column has no duplicate values."""


def assertion(name: str, column: str, fails: Column, severity: str = ERROR) -> RowCheck:
    """Build a check that counts one failure per row where ``fails`` is true."""
    return RowCheck(name, column, severity, fails)


def not_null(column: str, severity: str = ERROR) -> RowCheck:
    """Build a check that counts one failure per row where ``column`` is null."""
    return assertion("not_null", column, isnull(column), severity)


def accepted_values(
    column: str, values: Collection[int | str], severity: str = ERROR
) -> RowCheck:
    """Build a check that counts one failure per distinct value not in ``values``. Nulls pass."""
    return RowCheck(
        "accepted_values",
        column,
        severity,
        ~col(column).isin(*values),
        counts_values=True,
    )


def relationships(
    column: str, parent: DataFrame, key: str, severity: str = ERROR
) -> RowCheck:
    """Build a foreign key check that counts one failure per row with no matching ``key`` in ``parent``. Nulls pass."""
    is_orphan = isnotnull(column) & isnull(_parent_flag_name(column))
    parent_keys = (
        parent.select(col(key).alias("key")).distinct().withColumn("found", lit(True))
    )
    return RowCheck(
        "relationships", column, severity, is_orphan, parent_keys=parent_keys
    )


def unique(column: str, severity: str = ERROR) -> UniqueCheck:
    """Build a check that counts one failure per duplicated value. Nulls are ignored."""
    return UniqueCheck("unique", column, severity)


def with_parent_lookups(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Add the parent key lookup flags that the checks' ``fails`` conditions depend on."""
    for check in checks:
        if check.parent_keys is not None:
            df = join_dimension(
                df,
                check.column,
                check.parent_keys,
                "key",
                {"found": _parent_flag_name(check.column)},
            )
    return df


def fails_any(checks: Sequence[RowCheck]) -> Column:
    """Return whether a row from :func:`with_parent_lookups` fails any check; never null."""
    return coalesce(
        reduce(operator.or_, [check.fails for check in checks], lit(False)), lit(False)
    )


def failed_check_names(checks: Sequence[RowCheck]) -> Column:
    """Return the checks that a row from :func:`with_parent_lookups` fails, as comma-separated ``name:column`` pairs."""
    return concat_ws(
        ",", *[when(check.fails, f"{check.name}:{check.column}") for check in checks]
    )


def find_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with the check's ID columns and the offending ``value`` as a string."""
    return _find_row_failures(df, checks).select(
        *_check_id_columns(checks), "value", *df.columns
    )


def run_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, including passing checks, with its ``failures`` count and ``status``."""
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    unique_checks = [check for check in checks if isinstance(check, UniqueCheck)]
    check_indexes = df.sparkSession.range(len(checks), numPartitions=1)
    failure_counts = [
        check_indexes.select(
            col("id").cast("int").alias(CHECK_INDEX_COLUMN), lit(0).alias("failures")
        )
    ]
    if checks:
        failure_counts.append(_count_row_failures(df, row_checks, unique_checks))

    totals = (
        reduce(DataFrame.union, failure_counts)
        .groupBy(CHECK_INDEX_COLUMN)
        .agg(F.sum("failures").alias("failures"))
    )
    status = (
        when(col("failures") == 0, "pass")
        .when(col("severity") == WARN, "warn")
        .otherwise("fail")
    )
    return totals.select(
        *_check_id_columns(row_checks + unique_checks), "failures"
    ).withColumn("status", status)


def _find_row_failures(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    failed_rows = with_parent_lookups(df, checks).filter(fails_any(checks))
    outcomes = posexplode(array(*[check.fails for check in checks])).alias(
        CHECK_INDEX_COLUMN, "_fails"
    )
    value = elt(
        col(CHECK_INDEX_COLUMN) + 1,
        *[col(check.column).cast("string") for check in checks],
    )
    return failed_rows.select("*", outcomes).filter("_fails").withColumn("value", value)


def _flag_duplicate_candidates(
    df: DataFrame, column: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column`` to mark rows whose value may be duplicated. Only hashes are shuffled."""
    values = df.select(column).filter(isnotnull(column))
    value_hash = xxhash64(column)
    bucket = pmod(value_hash, lit(NUM_HASH_BUCKETS))
    fingerprint = shiftright(value_hash, 32).cast("int")
    buckets = (
        values.select(bucket, fingerprint)
        .toDF("head", "tail")
        .groupBy("head")
        .agg(collect_list("tail").alias("tails"))
    )
    buckets_with_duplicates = buckets.filter(
        size(array_distinct("tails")) < size("tails")
    )
    hash_counts = (
        buckets_with_duplicates.select("head", explode("tails").alias("tail"))
        .groupBy("head", "tail")
        .count()
    )
    duplicate_filter = build_membership_filter(
        hash_counts.filter(col("count") > 1), xxhash64("head", "tail")
    )
    flagged, _ = split_by_membership(
        df, xxhash64(bucket, fingerprint), duplicate_filter, flag_column
    )
    return flagged


def _count_row_failures(
    df: DataFrame, row_checks: Sequence[RowCheck], unique_checks: Sequence[UniqueCheck]
) -> DataFrame:
    """Count failures by check index. The scan that finds failing rows also counts duplicate candidates."""
    checks, candidate_values = list(row_checks), []
    for index, check in enumerate(unique_checks, start=len(row_checks)):
        df = _flag_duplicate_candidates(
            df, check.column, flag_column := f"_may_repeat_{index}"
        )
        may_be_duplicate = col(flag_column) & isnotnull(check.column)
        checks.append(
            RowCheck(check.name, check.column, check.severity, may_be_duplicate)
        )
        candidate_values.append(
            when(col(CHECK_INDEX_COLUMN) == index, col(check.column))
        )
    is_candidate = col(CHECK_INDEX_COLUMN) >= len(row_checks)
    count = col("count")
    by_value = col(CHECK_INDEX_COLUMN).isin(
        [index for index, check in enumerate(checks) if check.counts_values]
    )
    groups = (
        _find_row_failures(df, checks)
        .groupBy(CHECK_INDEX_COLUMN, when(by_value, col("value")), *candidate_values)
        .count()
    )
    return groups.filter(~is_candidate | (count > 1)).select(
        CHECK_INDEX_COLUMN, when(by_value | is_candidate, 1).otherwise(count)
    )


def _check_id_columns(checks: Sequence[Check]) -> list[Column]:
    """Return the columns that identify a check in a result, looked up by check index."""
    id_values = zip(*[(check.name, check.column, check.severity) for check in checks])
    return [
        get(lit(list(values)), col(CHECK_INDEX_COLUMN)).alias(name)
        for name, values in zip(CHECK_ID_COLUMNS, id_values)
    ]


def _parent_flag_name(column: str) -> str:
    return f"_{column}_has_parent"
