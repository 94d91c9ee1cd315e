"""Nearest neighbour search by inner product, for vector and query tables of any size.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard (see ``collision_index``) and runs one query block against it, and the top results
are merged across shards. Sharding by id avoids skew from duplicate vectors.
"""

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidestar.llm.collision_index import CollisionIndex, ExactIndex, LshConfig
from tidestar.llm.columns import get_shuffle_partitions
from tidestar.tables.scratch import Copy, write_copy

VECTORS_PER_PART = 16_000
COMPONENTS_PER_PARTITION = 4_000_000

_QUERIES_WORTH_AN_INDEX = 500


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    hashing: LshConfig = LshConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` neighbours of each query.

    Returns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. Scores are exact inner products in double
    precision, ties go to the smaller id, and a query never matches its own id. A query returns
    fewer than ``k`` rows only if there are too few vectors of the same dimension.

    Rows are skipped if their id is null, or their vector is null, empty, zero or has a null or
    non-finite component. Rows are deduplicated by id, keeping the vector that sorts first. If
    either input is empty, so is the result. Other columns are ignored.
    """
    return _search_top_k(vectors, queries, k, partial(CollisionIndex, hashing=hashing))


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Run a brute-force version of ``nearest_neighbours`` to get ground truth for ``recall``."""
    return _search_top_k(vectors, queries, k, ExactIndex)


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are none."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
    ).first()[0]


def _search_top_k(
    vectors: DataFrame, queries: DataFrame, k: int, make_index: Callable
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be at least 1")
    valid_vectors = _materialize_valid_vectors(vectors)
    valid_queries = _materialize_valid_vectors(queries)
    n_shards = _parts(valid_vectors)
    tasks_per_shard = math.ceil(get_shuffle_partitions(vectors) / n_shards)
    n_blocks = max(
        _parts(valid_queries),
        min(tasks_per_shard, valid_queries.row_count // _QUERIES_WORTH_AN_INDEX),
    )

    def assign_partition(n_partitions: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")

    def explode_partitions(n_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))

    group_keys = ["dimensions", "shard", "block"]
    query_blocks = valid_queries.rows.withColumn(
        "shard", explode_partitions(n_shards)
    ).withColumn("block", assign_partition(n_blocks))
    vector_shards = valid_vectors.rows.withColumn(
        "shard", assign_partition(n_shards)
    ).withColumn("block", explode_partitions(n_blocks))
    candidates = (
        query_blocks.groupBy(*group_keys)
        .cogroup(vector_shards.groupBy(*group_keys))
        .applyInArrow(
            lambda query_block, shard: _search_shard(query_block, shard, k, make_index),
            "query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _materialize_valid_vectors(rows: DataFrame) -> Copy:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_vectors = (
        rows.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )
    return write_copy(valid_vectors, components=F.sum("dimensions"))


def _parts(vectors: Copy) -> int:
    by_rows = vectors.row_count / VECTORS_PER_PART
    by_components = (vectors.metrics["components"] or 0) / COMPONENTS_PER_PARTITION
    return max(1, math.ceil(by_rows), math.ceil(by_components))


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, make_index: Callable
) -> pa.Table:
    query_ids = [np.empty(0, np.int64)]
    vec_ids = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if len(query_block) and len(shard):
        index = make_index(*_ids_and_matrix(shard.sort_by("vec_id")), k)
        for query_id, query in zip(*_ids_and_matrix(query_block)):
            neighbour_ids, neighbour_scores = index.search(query_id, query)
            query_ids.append(np.full(len(neighbour_ids), query_id))
            vec_ids.append(neighbour_ids)
            scores.append(neighbour_scores)
    columns = {"query_id": query_ids, "vec_id": vec_ids, "score": scores}
    return pa.table({name: np.concatenate(chunks) for name, chunks in columns.items()})


def _ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = (
        rows["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    )
    return rows["vec_id"].to_numpy(), components.reshape(len(rows), -1)
