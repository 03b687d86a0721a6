"""Exact search for the largest inner products, by norm buckets.

Within a shard, candidates are grouped by length, longest first, in buckets
of growing size.  The best products found so far and a bucket's greatest
length say what cosine a candidate still needs.  Above one, the bucket and all
later ones are out.  If it is high, candidates are pruned by the range of a
few coordinates that such a cosine allows; otherwise by their length alone.
What is left is verified with exact products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.vectors import best_of, search_all, usable

#: From this cosine on coordinates prune more than length; and how many are looked at.
HIGH_COSINE, FOCUS = 0.8, 3
FIRST_BUCKET, BUCKET, QUERY_ROWS = 32, 1024, 1024
#: Bounds are relaxed by this share, far above rounding errors.
SLACK = 1e-9


def products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer products; floats hold them while they stay below 2**53."""
    reach = np.abs(queries).max(initial=0) * np.abs(candidates).max(initial=0) * queries.shape[1]
    if reach < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def within_range(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Unit candidates whose focus coordinates allow the cosine with a unit query."""
    keep = np.ones(len(units), bool)
    for f in np.argsort(-np.abs(query))[:FOCUS]:
        middle, reach = query[f] * cosine, np.sqrt(max(0.0, (1 - cosine**2) * (1 - query[f] ** 2))) + SLACK
        # beyond the query's own coordinate a larger cosine may need less than the range says
        low = -1.0 if query[f] < -cosine else middle - reach
        high = 1.0 if query[f] > cosine else middle + reach
        keep &= (units[:, f] >= low) & (units[:, f] <= high)
    return keep


def largest_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray,
                     k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query number, candidate id, product)`` of each query's ``k`` largest products."""
    lengths = np.sqrt((candidates**2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    ids, candidates, lengths = ids[order], candidates[order], lengths[order]
    units = candidates / np.maximum(lengths, 1e-300)[:, None]
    found = []
    for first in range(0, len(queries), QUERY_ROWS):
        block, own = queries[first: first + QUERY_ROWS], query_ids[first: first + QUERY_ROWS]
        size = np.sqrt((block**2).sum(axis=1))
        least = np.full(len(block), -np.inf)  # the k-th best product so far
        best = np.zeros((3, 0), np.int64)
        start, rows = 0, max(FIRST_BUCKET, 2 * k)
        while start < len(ids):
            end = min(len(ids), start + rows)
            with np.errstate(divide="ignore", invalid="ignore"):
                cosine = np.nan_to_num(least / (size * lengths[start]), nan=-1.0, posinf=2.0, neginf=-1.0)
            open_ = np.flatnonzero((cosine <= 1 + SLACK) | (least <= 0))
            if not len(open_):
                break
            steep = cosine[open_] >= HIGH_COSINE
            hits = []
            if len(flat := open_[~steep]):
                shortest = (least[flat] / np.maximum(size[flat], 1e-300)).min() * (1 - SLACK)
                stop = end if shortest <= 0 else start + int(np.searchsorted(-lengths[start:end], -shortest, side="right"))
                score = products(block[flat], candidates[start:stop])
                i, j = np.nonzero(score >= least[flat, None])
                hits.append((flat[i], start + j, score[i, j]))
            for i in open_[steep]:
                j = start + np.flatnonzero(within_range(block[i] / size[i], units[start:end], min(1.0, cosine[i] * (1 - SLACK))))
                hits.append((np.full(len(j), i), j, products(block[i: i + 1], candidates[j])[0]))
            i, j, score = (np.concatenate(x) for x in zip(*hits))
            other = ids[j] != own[i]
            best = np.concatenate([best, np.stack([i, ids[j], score])[:, other]], axis=1)
            best = best[:, best_of(k, best[0], best[1], -best[2])]
            full = np.bincount(best[0], minlength=len(block)) == k
            worst = np.full(len(block), np.inf)
            np.minimum.at(worst, best[0], best[2])
            least = np.where(full, worst, -np.inf)
            start, rows = end, min(BUCKET, 2 * rows)
        found.append(best + np.array([[first], [0], [0]]))
    return tuple(np.concatenate(found, axis=1)) if found else (np.zeros(0, np.int64),) * 3


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest integer inner products of each query row.

    Components count as ``floor(scale * x)``.  Candidates are all rows but
    those with the query's id; ties go to the smaller id.  Vectors that are
    null or empty or hold nulls or non-finite components take no part, and
    only vectors of the same length are compared.  A query without
    candidates has no row; with fewer than ``k`` it has them all.  Rows that
    repeat are candidates each.  Other columns are not read.
    """
    whole = vectors.where(usable(vector_col)).select(id_col, F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * scale)).alias(vector_col), is_query.alias("query"))
    return search_all(whole, F.col("query"), k, largest_products, "long", True, id_col, vector_col)
