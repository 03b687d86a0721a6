"""Search of many query vectors against a whole table of vectors, in blocks.

Candidates are dealt into shards and queries into blocks, both of bounded
size.  Every block meets every shard in a task of its own, which returns the
best few candidates of each query; those are merged.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.text import longs

SHARD_ROWS, BLOCK_ROWS, LEAST_SHARDS = 32_768, 32_768, 24

#: (query ids, queries, candidate ids, candidates, k) -> (query number, candidate id, score) of the best k.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: str) -> Column:
    """Neither null nor empty, and all components are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def search_all(vectors: DataFrame, is_query: Column, k: int, search: Search, score_type: str, largest: bool,
               id_col: str, vector_col: str) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` of each query's best ``k``, ties to the smaller id.

    Only vectors of the same length are compared, and a query never meets rows
    with its own id.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("query"))
    found, queries = rows.agg(F.count("*"), F.count_if("query")).first()
    shards, blocks = max(LEAST_SHARDS, -(-found // SHARD_ROWS)), max(1, -(-queries // BLOCK_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    asked = rows.where("query").select(size, every(shards).alias("shard"), dealt(blocks).alias("block"), "id", "vector")
    held = rows.select(size, dealt(shards).alias("shard"), every(blocks).alias("block"), "id", "vector")

    def work(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = longs(left["id"])
        number, best, score = search(ids, matrix(left["vector"]), longs(right["id"]), matrix(right["vector"]), k)
        return pa.table({"query_id": ids[number], "vec_id": best, "score": score})

    keys = ("size", "shard", "block")
    best = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        work, f"query_id long, vec_id long, score {score_type}")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc() if largest else F.col("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_of(k: int, number: np.ndarray, ids: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Rows of the ``k`` lowest costs of each query number, ties to the smaller id."""
    order = np.lexsort((ids, cost, number))
    number = number[order]
    start = np.maximum.accumulate(np.where(np.r_[True, number[1:] != number[:-1]][: len(number)], np.arange(len(number)), 0))
    return order[np.arange(len(number)) - start < k]
