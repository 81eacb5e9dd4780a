"""K-d tree sharding: shards of near-equal byte size that each cover a compact region of the metadata space.

All nodes of a level are split at once. Rows are sorted by node and by the node's widest dimension, a
distributed prefix sum computes each row's byte offset, and the node is split at its weighted median.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    element_at,
    greatest,
    lit,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from flagfall.operators.joins import broadcast_by_row_count
from flagfall.session import get_parallelism
from flagfall.sources.scratch import Materializer, materialize, work_tables

# Rows at the same point are co-located unless their total size exceeds both the largest row and this shard fraction.
MAX_GROUP_SHARE = 0.02


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    shards: int | None = None,
    size: str = "size",
    key: str = "doc_id",
) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's index in its shard ordered by ``key``. Both are 0-based.

    Specify either ``target_bytes`` per shard or the number of ``shards``. A node with an odd number of leaves
    is split proportionally, so each shard's size is within one row, or one group of rows at the same point,
    of the mean. Pass metadata rather than full texts, because all columns are carried through the shuffles.

    Dimension ranges are normalized by their range over the whole table, and non-numeric dimensions are hashed.
    Null and non-finite coordinates sort first, and null or negative sizes are treated as 0. Duplicate rows
    each get a slot. With fewer rows than shards some shards are empty, and empty input produces empty output.
    """
    if (
        (shards is None) == (target_bytes is None)
        or (shards or target_bytes or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and a positive value for either shards or target_bytes"
        )
    with work_tables(df.sparkSession) as checkpoint:
        point = array(*(_coordinate(df, col_name) for col_name in dimensions))
        weight = greatest(col(size).cast("long"), lit(0))
        records = checkpoint(
            df.select(struct("*"), key, weight, point).toDF(
                "row", "key", "weight", "point"
            )
        )
        total_bytes, max_row_bytes, *ranges = records.agg(
            F.sum("weight"), F.max("weight"), *_axis_ranges(len(dimensions))
        ).first()
        total_bytes = total_bytes or 0
        shards = shards or max(1, math.ceil(total_bytes / target_bytes))

        records = _with_units(
            records,
            max(max_row_bytes or 0, MAX_GROUP_SHARE * total_bytes / shards),
            shards,
            checkpoint,
        )
        units = records.groupBy("unit").agg(
            F.min("point").alias("point"), F.sum("weight").alias("weight")
        )
        units = checkpoint(units.withColumns({"shard": lit(0), "leaves": lit(shards)}))
        for _ in range((shards - 1).bit_length()):
            units = checkpoint(
                _split_nodes(units, ranges, total_bytes, shards, checkpoint)
            )

        sharded = checkpoint(
            records.join(units.select("unit", "shard"), "unit").select(
                "row", "key", "shard"
            )
        )
        numbered = _with_prefix_sum(
            sharded, lit(1), ["shard"], ["key"], shards, checkpoint
        )
        passthrough_cols = [
            col("row")[col_name].alias(col_name)
            for col_name in df.drop("shard", "slot").columns
        ]
        return materialize(
            numbered.select(*passthrough_cols, "shard", col("before").alias("slot"))
        )


def _coordinate(df: DataFrame, col_name: str) -> Column:
    if not isinstance(df.schema[col_name].dataType, NumericType):
        return when(col(col_name).isNotNull(), xxhash64(col_name).cast("double"))
    value = col(col_name).cast("double")
    return when(F.abs(value) < math.inf, value)


def _axis_ranges(n_dimensions: int) -> list[Column]:
    return [
        F.max(col("point")[axis]) - F.min(col("point")[axis])
        for axis in range(n_dimensions)
    ]


def _with_units(
    records: DataFrame, max_group_bytes: float, shards: int, checkpoint: Materializer
) -> DataFrame:
    """Add ``unit``, the co-location key: a hash of the row's point, salted with its key if the point is skewed."""
    records = records.withColumn("place", xxhash64(col("point").cast("string")))
    skewed_points = (
        records.groupBy("place")
        .agg((F.sum("weight") > max_group_bytes).alias("crowded"))
        .filter("crowded")
    )
    records = records.join(
        broadcast_by_row_count(
            checkpoint(skewed_points), math.ceil(shards / MAX_GROUP_SHARE)
        ),
        "place",
        "left",
    )
    return records.withColumn(
        "unit", xxhash64("place", when(col("crowded"), col("key")))
    )


def _split_nodes(
    units: DataFrame,
    scales: Sequence[float | None],
    total_bytes: int,
    shards: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Assign each unit to a child node. A node is identified by its first ``shard`` and its number of ``leaves``."""
    ranges = array(
        *(
            axis_range / (scale or 1)
            for axis_range, scale in zip(_axis_ranges(len(scales)), scales)
        )
    )
    split_axes = units.groupBy("shard").agg(
        array_position(ranges, array_max(ranges)).cast("int").alias("axis")
    )
    units = units.join(broadcast_by_row_count(split_axes, shards), "shard")
    units = units.withColumn("along", element_at("point", col("axis")))
    units = _with_prefix_sum(
        units, col("weight"), [], ["shard", "along", "point", "unit"], 1, checkpoint
    )

    n_left_leaves = (col("leaves") / 2).cast("int")
    split_shard = col("shard") + n_left_leaves
    is_left = (n_left_leaves > 0) & (
        col("before") + col("weight") / 2 < split_shard * (total_bytes / shards)
    )
    return units.select(
        "unit",
        "point",
        "weight",
        when(is_left, col("shard")).otherwise(split_shard).alias("shard"),
        when(is_left, n_left_leaves)
        .otherwise(col("leaves") - n_left_leaves)
        .alias("leaves"),
    )


def _with_prefix_sum(
    df: DataFrame,
    amount: Column,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    n_groups: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``amount`` per group, without forcing a group into one task.

    Rows are range-partitioned and then materialized, since resampling would produce different partition bounds.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "band", spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "band"]

    def exclusive_sum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    totals = partitioned.groupBy(*partition_cols).agg(F.sum(amount).alias("total"))
    offsets = totals.select(
        *partition_cols,
        exclusive_sum(col("total"), group_cols, ["band"]).alias("start"),
    )
    offsets = broadcast_by_row_count(
        offsets, n_groups + get_parallelism(df.sparkSession)
    )
    local_sums = partitioned.withColumn(
        "before", exclusive_sum(amount, partition_cols, order_cols)
    ).join(offsets, partition_cols)
    return local_sums.withColumn("before", col("start") + col("before")).drop(
        "band", "start"
    )
