"""Exact top-k maximum inner product search, using one k-d tree per vector shard.

Vectors are hash-partitioned by id into shards, and queries into blocks, so each task's input is bounded
even when many vectors are similar. Each query first searches a single shard. Its kth score becomes the
initial pruning threshold for all other shards, which return only matches that outrank it.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from flagfall.llm.kd_tree import HIGHEST, LOWEST, BlockSearch, build_tree
from flagfall.llm.tasks import Columns, make_batch_builder
from flagfall.sources.scratch import materialize, work_tables

STEPS_PER_UNIT = 256
SHARD_VECTORS = 8192
BLOCK_QUERIES = 8192
LEAF_VECTORS = 128

_MATCH_SCHEMA = "query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = STEPS_PER_UNIT) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, mapping each ``embedding`` component x to floor(scale * x).

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_vectors: int = SHARD_VECTORS,
    block_queries: int = BLOCK_QUERIES,
    leaf_vectors: int = LEAF_VECTORS,
) -> DataFrame:
    """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties are
    broken by lowest id. Missing and null components are treated as 0, and scores saturate at the 64-bit
    limits. Rows with a null id or vector are dropped, and duplicate ids keep their maximum vector.
    """
    if min(k, shard_vectors, block_queries, leaf_vectors) < 1:
        raise ValueError("k and all sizes must be positive")
    build_batch = make_batch_builder(queries.sparkSession, _MATCH_SCHEMA)

    def search_cogroup(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(_search_shard(query_table, candidate_table, k, leaf_vectors))
        )

    with work_tables(queries.sparkSession) as checkpoint:
        queries, candidates = checkpoint(_deduplicate_by_id(queries)), checkpoint(
            _deduplicate_by_id(candidates)
        )
        n_shards = max(1, math.ceil(candidates.count() / shard_vectors))
        n_blocks = max(1, math.ceil(queries.count() / block_queries))

        def search_shards(shard_queries: DataFrame, n_blocks: int) -> DataFrame:
            shard_queries = shard_queries.withColumn(
                "block", _hash_bucket("block", n_blocks)
            ).groupBy("shard", "block")
            shard_candidates = candidates.select(
                "*",
                _hash_bucket("shard", n_shards),
                _explode_buckets("block", n_blocks),
            ).groupBy("shard", "block")
            return shard_queries.cogroup(shard_candidates).applyInArrow(
                search_cogroup, _MATCH_SCHEMA
            )

        null_long = lit(None).cast("long")
        initial_queries = queries.select(
            "*",
            null_long.alias("floor"),
            null_long.alias("floor_id"),
            _hash_bucket("shard", n_shards),
        )
        initial_matches = checkpoint(
            _keep_top_k(
                search_shards(initial_queries, math.ceil(n_blocks / n_shards)), k
            )
        )
        thresholds = initial_matches.filter(col("rank") == k).select(
            "query_id", "score", "vec_id"
        )
        fanout_queries = queries.join(
            thresholds.toDF("vec_id", "floor", "floor_id"), "vec_id", "left"
        )
        fanout_queries = fanout_queries.select(
            "*", _explode_buckets("shard", n_shards)
        ).filter(col("shard") != _hash_bucket("shard", n_shards))
        return materialize(
            _keep_top_k(
                search_shards(fanout_queries, n_blocks).unionByName(
                    initial_matches.drop("rank")
                ),
                k,
            )
        )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    return df.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _hash_bucket(name: str, n_buckets: int) -> Column:
    return pmod(xxhash64("vec_id", lit(name)), lit(n_buckets)).cast("int").alias(name)


def _explode_buckets(name: str, n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1))).alias(name)


def _keep_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _search_shard(
    query_table: pa.Table, candidate_table: pa.Table, k: int, leaf_vectors: int
) -> Columns:
    if not len(query_table) or not len(candidate_table):
        return [], [], []
    all_vectors = _to_matrix(
        pa.chunked_array(
            query_table["vector"].chunks + candidate_table["vector"].chunks
        )
    )
    queries = all_vectors[: len(query_table)]
    candidates = all_vectors[len(query_table) :]
    thresholds = (
        query_table["floor"].fill_null(LOWEST).to_numpy(),
        query_table["floor_id"].fill_null(HIGHEST).to_numpy(),
    )
    block_search = BlockSearch(
        query_table["vec_id"].to_numpy(),
        queries,
        *thresholds,
        k,
        np.abs(all_vectors).max()
    )
    block_search.search(
        build_tree(candidate_table["vec_id"].to_numpy(), candidates, leaf_vectors)
    )
    return block_search.found()


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(1, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return matrix
