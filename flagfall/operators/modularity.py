"""Louvain community detection on a weighted, undirected graph.

The algorithm is from Blondel et al., "Fast unfolding of communities in large networks" (2008), with
node moves evaluated in parallel instead of sequentially. The input is an edge list (``node``,
``peer``, ``weight``) with each edge listed in both directions. The result is deterministic.
"""

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when, xxhash64

from flagfall.operators.joins import broadcast_by_row_count
from flagfall.sources.scratch import checkpoint, materialize

# Number of sweeps planned as a single query between checkpoints.
SWEEPS_PER_PASS = 3

# Each sweep skips one in this many nodes, so that two neighbours do not keep swapping communities.
SKIP_MOVE_ONE_IN = 4


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` a ``community`` such that no node move or community merge improves modularity."""
    nodes = _init_singleton_communities(edges)
    node_count, total_weight = nodes.agg(F.count("*"), F.sum("degree")).head()
    labels = _run_local_moving(edges, nodes, node_count, total_weight)
    while True:
        community_edges = (
            with_communities(edges, labels)
            .groupBy("community", "peer_community")
            .agg(F.sum("weight"))
        )
        community_edges = materialize(community_edges.toDF("node", "peer", "weight"))
        merges = _run_local_moving(
            community_edges,
            _init_singleton_communities(community_edges),
            node_count,
            total_weight,
        )
        if merges.filter(col("node") != col("community")).isEmpty():
            return labels.select("node", "community")
        label_mapping = broadcast_by_row_count(
            merges.select("node", "community").toDF("community", "merged"), node_count
        )
        merged = labels.join(label_mapping, "community").select(
            "node", "degree", col("merged").alias("community")
        )
        labels = _run_local_moving(edges, materialize(merged), node_count, total_weight)


def with_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add the ``community`` and ``peer_community`` of each edge's endpoints."""
    labels = broadcast_by_row_count(labels.select("node", "community"), labels.count())
    return edges.join(labels, "node").join(
        labels.toDF("peer", "peer_community"), "peer"
    )


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    """Compute each node's weighted ``degree`` and assign the node to its own community."""
    return checkpoint(
        edges.groupBy("node")
        .agg(F.sum("weight").alias("degree"))
        .withColumn("community", col("node"))
    )


def _run_local_moving(
    edges: DataFrame, nodes: DataFrame, node_count: int, total_weight: int | None
) -> DataFrame:
    """Move nodes to the neighbouring community with the highest modularity gain until convergence.

    Simultaneous moves can cancel out. If a pass does not improve modularity, the search reverts to its
    best labels and makes a single move, which always does. It therefore terminates without an iteration limit.
    """
    # A zero-weight self-loop makes each node's current community one of its candidates.
    non_loop_edges = edges.filter(col("node") != col("peer"))
    adjacency = non_loop_edges.union(nodes.select("node", "node", lit(0)))
    adjacency = adjacency.join(
        broadcast_by_row_count(nodes.select("node", "degree"), node_count), "node"
    ).repartition("node")

    community = col("community")
    degree = col("degree")
    is_current = col("is_home")
    peer_columns = (
        col("node").alias("peer"),
        community,
        F.sum(degree).over(Window.partitionBy(community)).alias("volume"),
    )
    candidate_aggs = F.sum("weight").alias("ties"), F.max(
        col("node") == col("peer")
    ).alias("is_home")
    expected_weight = degree * (
        (col("volume") - when(is_current, degree).otherwise(0)) / lit(total_weight)
    )
    gain = col("ties") - expected_weight
    best_move_aggs = (
        max_by(community, struct(gain, is_current, community)).alias("wanted"),
        F.max(when(is_current, community)).alias("home"),
        # Summed over all nodes, this is the current assignment's modularity up to an offset and a scale factor.
        F.max(when(is_current, gain)).alias("surplus"),
    )
    sweep_counter = count(1)
    best_nodes = nodes
    best_quality = -math.inf
    single_move = False
    while True:
        for _ in range(1 if single_move else SWEEPS_PER_PASS):
            candidates = adjacency.join(
                broadcast_by_row_count(nodes.select(*peer_columns), node_count), "peer"
            )
            candidates = candidates.groupBy("node", degree, community, "volume").agg(
                *candidate_aggs
            )
            skip_move = (
                xxhash64("node", lit(str(next(sweep_counter)))) % SKIP_MOVE_ONE_IN == 0
            )
            new_community = when(skip_move, col("home")).otherwise(col("wanted"))
            nodes = (
                candidates.groupBy("node", degree)
                .agg(*best_move_aggs)
                .withColumn("community", new_community)
            )
        nodes = checkpoint(nodes)
        min_movable_node = F.min(when(col("wanted") != col("home"), col("node")))
        quality, movable_node = nodes.agg(
            F.sum(col("surplus").cast("decimal(28, 12)")), min_movable_node
        ).head()
        if movable_node is None:
            return nodes
        if quality > best_quality or single_move:
            best_nodes = nodes
            best_quality = quality
            fallback_node = movable_node
            single_move = False
        else:
            new_community = when(col("node") == fallback_node, col("wanted")).otherwise(
                col("home")
            )
            nodes = best_nodes.withColumn("community", new_community)
            single_move = True
