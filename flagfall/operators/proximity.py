"""Grid-based proximity clustering that avoids pairwise comparisons.

A point has non-negative integer columns ``x`` and ``y``. Two points are *neighbours* if their keys
are equal and they are at most ``radius`` apart on both axes (Chebyshev distance).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    lag,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from flagfall.functions.arithmetic import integer_divide
from flagfall.operators.components import connected_components
from flagfall.operators.joins import broadcast_if_small, null_safe_join
from flagfall.sources.scratch import materialize

AXES = ("x", "y")
CELL = ("cell_x", "cell_y")

# Offsets to adjacent grid cells; the other four directions are covered by symmetry.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Run detection is partitioned into square tiles with this many cells per side.
SQUARE_CELLS = 1000


def prune_isolated_points(
    points: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Drop most points that have no neighbours other than their own duplicates. Scans ``points`` twice.

    Neighbours fall in the same or adjacent ``x`` buckets, so finding candidate buckets only requires
    shuffling a few values per bucket pair.
    """
    bucket = shiftright(xxhash64(*keys), 2) + integer_divide("x", radius)
    width = 2 * radius
    position = (col("x") % width * width + col("y") % width).alias("spot")
    bucket_pairs = points.select(
        position, explode(array(bucket, bucket + 1)).alias("upper")
    ).groupBy("upper")
    candidate_pairs = bucket_pairs.agg(
        (F.min("spot") != F.max("spot")).alias("is_shared")
    ).filter("is_shared")
    candidate_buckets = materialize(
        candidate_pairs.select(explode(array(col("upper") - 1, "upper")).alias("_slot"))
    )
    return points.join(
        broadcast_if_small(candidate_buckets), bucket == col("_slot"), "left_semi"
    )


def cluster_by_proximity(
    points: DataFrame, keys: Sequence[str], radius: int, label: Column
) -> DataFrame:
    """Cluster points that are transitively connected through neighbours.

    Returns the points in clusters of two or more with their ``label``, ``cluster_size`` and
    ``cluster_label``, which is the label of the first member ordered by ``x``, then ``y``.

    Grid cells are ``radius`` wide, so all points in a cell are neighbours and can be treated as one node,
    however many there are. Consecutive cells that are trivially connected form *runs*. Connected components
    then merges runs that are linked across any other cell border.
    """
    cell_keys = [*keys, *CELL]
    cell_columns = {f"cell_{axis}": integer_divide(axis, radius) for axis in AXES}
    grid_points = materialize(points.withColumns({"label": label, **cell_columns}))
    cells = materialize(_group_cells_into_runs(grid_points, keys, radius))

    runs = broadcast_if_small(cells.select(*cell_keys, "run"))
    sources = null_safe_join(
        _find_cross_cell_edges(grid_points, keys, radius),
        runs.withColumnRenamed("run", "node"),
        cell_keys,
    )
    targets = sources.withColumns(
        {f"cell_{axis}": col(f"cell_{axis}") + col(f"d{axis}") for axis in AXES}
    )
    edges = null_safe_join(
        targets, runs.withColumnRenamed("run", "peer"), cell_keys
    ).select("node", "peer")

    joined = cells.join(
        connected_components(edges).withColumnRenamed("node", "run"), "run", "left"
    )
    clustered_cells = joined.withColumn("cluster", coalesce("component", "run"))
    clusters = clustered_cells.groupBy("cluster").agg(
        F.min("first")["label"].alias("cluster_label"),
        F.sum("count").alias("cluster_size"),
    )
    clusters = broadcast_if_small(materialize(clusters.filter(col("cluster_size") > 1)))
    members = null_safe_join(
        grid_points, clustered_cells.select(*cell_keys, "cluster"), cell_keys
    ).join(clusters, "cluster")
    return members.select(*points.columns, "label", "cluster_label", "cluster_size")


def _group_cells_into_runs(
    grid_points: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Return each cell's point ``count``, ``first`` point and ``run``, which is identified by its starting cell."""
    cells = grid_points.groupBy(*CELL, *keys).agg(
        count("*").alias("count"),
        F.min(struct(*AXES, "label")).alias("first"),
        F.max(struct(*AXES)).alias("last"),
    )
    tile_window = Window.partitionBy(
        *[integer_divide(index, SQUARE_CELLS) for index in CELL], *keys
    ).orderBy(*CELL)
    gap = greatest(
        *[
            F.abs(col(f"first.{axis}") - lag(f"last.{axis}").over(tile_window))
            for axis in AXES
        ]
    )
    with_starts = cells.withColumn(
        "start", when(gap <= radius, None).otherwise(struct(*CELL))
    )
    run_start = F.max("start").over(
        tile_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_starts.select(
        *keys,
        *CELL,
        "count",
        "first",
        struct(run_start.alias("start"), *keys).alias("run"),
    )


def _find_cross_cell_edges(
    grid_points: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Return each cell and direction (``dx``, ``dy``) in which a point has a neighbour in the adjacent cell.

    Each point's offsets within its cell are signed by the direction. A point in the near cell is a neighbour
    of one in the far cell if and only if neither of its offsets is smaller. A running minimum evaluates
    this for the whole border, using one row per offset instead of one per point.
    """
    border_sides = [
        struct(lit(dx).alias("dx"), lit(dy).alias("dy"), lit(far).alias("far"))
        for dx, dy in NEIGHBOUR_OFFSETS
        for far in (0, 1)
    ]
    exploded = grid_points.select(*keys, *AXES, *CELL, inline(array(*border_sides)))
    for axis in AXES:
        step = col(f"d{axis}")
        near_cell = col(f"cell_{axis}") - step * col("far")
        exploded = exploded.withColumns(
            {f"cell_{axis}": near_cell, f"offset_{axis}": step * (col(axis) % radius)}
        )

    border_keys = [*CELL, "dx", "dy", *keys]
    is_far = col("far") == 1
    offsets = exploded.groupBy(*border_keys, "offset_x").agg(
        F.max(when(~is_far, col("offset_y"))).alias("near_y"),
        F.min(when(is_far, col("offset_y"))).alias("far_y"),
    )
    crosses_border = F.min("far_y").over(
        Window.partitionBy(*border_keys).orderBy("offset_x")
    ) <= col("near_y")
    return (
        offsets.withColumn("crosses", crosses_border)
        .filter("crosses")
        .select(*border_keys)
        .distinct()
    )
