"""Approximate nearest neighbours by counting collisions.

A shard's vectors are projected on random lines, and the positions on each
line are sorted.  A query opens a window around its own position on every
line.  Vectors that fall into enough windows are verified by their distance;
then the windows grow (virtual rehashing: the sorted lines serve all sizes)
until they are as wide as the k-th best distance found needs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.vectors import best_of, search_all, usable

#: Lines, the share of them that a candidate must collide on, half a window per unit of radius, growth of the radius.
LINES, COLLISIONS, HALF_WIDTH, GROWTH = 64, 0.7, 1.36, 1.3
#: Vectors whose distances to the queries give the first radius.
SAMPLE = 64


def distances(query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.sqrt(((candidates - query) ** 2).sum(axis=1))


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
            k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query number, candidate id, distance)`` of the ``k`` nearest found for each query."""
    count = len(ids)
    if not count or not len(queries):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    lines = np.random.default_rng(5).standard_normal((candidates.shape[1], LINES))
    spots = (candidates @ lines).T
    order = np.argsort(spots, axis=1)
    spots = np.take_along_axis(spots, order, axis=1)
    asked = queries @ lines
    needed = int(np.ceil(COLLISIONS * LINES))
    found = []
    for number, (own, query, at) in enumerate(zip(query_ids, queries, asked, strict=True)):
        radius = max(distances(query, candidates[:SAMPLE]).min() / 2, 1e-9)
        left = right = np.array([np.searchsorted(line, x) for line, x in zip(spots, at, strict=True)])
        hits, seen = np.zeros(count, np.int64), ids == own
        near, far = np.zeros(0, np.int64), np.zeros(0)
        while True:
            reach = HALF_WIDTH * radius
            low = np.array([np.searchsorted(line, x - reach) for line, x in zip(spots, at, strict=True)])
            high = np.array([np.searchsorted(line, x + reach, side="right") for line, x in zip(spots, at, strict=True)])
            new = [order[i, a:b] for i in range(LINES) for a, b in ((low[i], left[i]), (right[i], high[i])) if a < b]
            if new:
                hits += np.bincount(np.concatenate(new), minlength=count)
            left, right = np.minimum(low, left), np.maximum(high, right)
            fresh = np.flatnonzero((hits >= needed) & ~seen)
            if len(fresh):
                seen[fresh] = True
                near, far = np.r_[near, fresh], np.r_[far, distances(query, candidates[fresh])]
                best = best_of(k, np.zeros(len(near)), ids[near], far)
                near, far = near[best], far[best]
            if (len(near) == k and far.max() <= radius) or (right - left == count).all():
                break
            radius *= GROWTH
        found.append((np.full(len(near), number), ids[near], far))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query row.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id.  Candidates are all rows but those with the query's id.
    Vectors that are null, empty or zero or hold nulls or non-finite
    components take no part, and only vectors of the same length are compared.
    A query with fewer than ``k`` candidates gets them all.  Rows that repeat
    are candidates each.  Other columns are not read.
    """
    some = vectors.where(usable(vector_col) & F.exists(vector_col, lambda x: x != 0))
    return search_all(some, is_query, k, nearest, "double", False, id_col, vector_col)
