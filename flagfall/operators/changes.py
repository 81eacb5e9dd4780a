"""Change sets: the inserts, updates and deletes between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, struct, when

from flagfall.functions.keys import row_hash
from flagfall.operators.sieves import build_membership_filter, split_by_membership
from flagfall.session import estimate_task_count
from flagfall.sources.scratch import Materializer

CHANGE_TYPE_COLUMN = "change_type"
INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def diff_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the new row for each changed key, or the old row for a delete. Row comparison is null-safe."""
    row = struct(*after.columns)
    joined = before.select(key, row.alias("old")).join(
        after.select(key, row.alias("new")), key, "full"
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), INSERT).when(new.isNull(), DELETE).otherwise(UPDATE)
    )
    changed = joined.filter(~old.eqNullSafe(new)).select(
        coalesce(new, old).alias("row"), change_type.alias(CHANGE_TYPE_COLUMN)
    )
    return changed.select("row.*", CHANGE_TYPE_COLUMN)


def compare_key_hashes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Count ``old_rows`` and ``new_rows`` per ``key_hash``, flagging identical one-to-one matches as ``is_unchanged``.

    Both sides must have the same columns and types. Only two hashes per row are shuffled.
    If ``num_partitions`` is omitted, the rows are counted first to size the shuffle.
    """
    hashes = (
        row_hash(keys).alias("key_hash"),
        row_hash(after.columns).alias("version"),
    )
    is_new = col("is_new")
    hashed = before.select(*hashes, lit(False).alias("is_new")).union(
        after.select(*hashes, lit(True))
    )
    old_count = count_if(~is_new)
    new_count = count_if(is_new)
    is_unchanged = (
        (old_count == 1) & (new_count == 1) & (F.min("version") == F.max("version"))
    )
    groups = hashed.repartition(
        num_partitions or estimate_task_count(hashed.sparkSession, hashed.count()),
        "key_hash",
    ).groupBy("key_hash")
    return groups.agg(
        old_count.alias("old_rows"),
        new_count.alias("new_rows"),
        is_unchanged.alias("is_unchanged"),
    )


def prune_unchanged_rows(
    before: DataFrame, after: DataFrame, key: str, materializer: Materializer
) -> list[DataFrame]:
    """Drop most unchanged rows from both sides, as they do not affect the result of :func:`diff_rows`."""
    changed_keys = compare_key_hashes(before, after, [key]).filter(~col("is_unchanged"))
    membership_filter = materializer(
        build_membership_filter(changed_keys, col("key_hash"))
    )
    return [
        split_by_membership(df, row_hash([key]), membership_filter)[0]
        for df in (before, after)
    ]
