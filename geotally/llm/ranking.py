"""Exact ranked search of texts for many queries, by ball trees over sparse vectors.

A text's vector holds what each term adds to the score of a query that asks
for it, so a score is an inner product with a vector of zeros and ones.  Texts
are put into trees whose nodes know their centroid and the radius around it.
No text of a node can score more than the centroid does, plus the radius times
the query's length.  A query visits nodes in the order of these bounds and
stops when the best one left can't reach its current results; at the leaves
scores are exact integers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.llm.text import longs, utf8

#: ASCII letters and digits and all other characters make up terms; A-Z count as a-z.
TERM_BYTES = bytes(range(256)).lower().translate(bytes(x if x > 127 or chr(x).isalnum() else 32 for x in range(256)))
#: A term's saturation and how much a text's length matters, in percent.
LENGTH_SHARE = 90
#: Texts of queries that are searched for in one pass over the documents.
BLOCK_BYTES = 128 << 10
#: Texts in a leaf and in a tree, and numbers in all centroids of a tree.
LEAF, TREE, CELLS = 64, 8192, 8 << 20
#: Bounds are raised by this share of the numbers they come from, far above rounding errors.
SLACK = 1e-9


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


@dataclass
class Rows:
    """Sparse rows: columns and values of all rows, and where each row begins; no row is empty."""

    columns: np.ndarray
    values: np.ndarray
    starts: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def sizes(self) -> np.ndarray:
        return np.diff(np.r_[self.starts, len(self.columns)])

    def take(self, rows: np.ndarray) -> Rows:
        sizes = self.sizes()[rows]
        starts = np.r_[0, np.cumsum(sizes)[:-1]]
        at = np.arange(sizes.sum()) + np.repeat(self.starts[rows] - starts, sizes)
        return Rows(self.columns[at], self.values[at], starts)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Product of each row with a vector, exact if that holds integers."""
        return np.add.reduceat(self.values * vector[self.columns], self.starts)


@dataclass
class Node:
    """A ball of texts; ``number`` is its row among the centroids, and leaves hold the texts."""

    number: int
    children: tuple[Node, ...] = ()
    ids: np.ndarray | None = None
    rows: Rows | None = None


@dataclass
class BallTree:
    """All nodes below ``root``, with their centroids and radii."""

    width: int
    centroids: list[np.ndarray] = field(default_factory=list)
    radii: list[float] = field(default_factory=list)

    def grow(self, ids: np.ndarray, rows: Rows) -> Node:
        """Add a node for these texts, halved between two of them that lie far apart until they fit a leaf."""
        center = np.bincount(rows.columns, rows.values, self.width) / len(rows)
        squares = np.add.reduceat(rows.values.astype(float) ** 2, rows.starts)
        apart = lambda point: squares - 2 * rows.dot(point) + point @ point
        distance = apart(center)
        node = Node(len(self.radii))
        self.centroids.append(center)
        self.radii.append(math.sqrt(max(0.0, distance.max()) + SLACK * (squares.max() + center @ center)))
        if len(rows) <= LEAF:
            node.ids, node.rows = ids, rows
            return node

        def point(row: int) -> np.ndarray:
            one = rows.take(np.array([row]))
            return np.bincount(one.columns, one.values, self.width)

        one = point(int(distance.argmax()))
        other = point(int(apart(one).argmax()))
        order = np.argsort(rows.dot(one - other), kind="stable")
        halves = np.sort(order[: len(order) // 2]), np.sort(order[len(order) // 2:])
        node.children = tuple(self.grow(ids[half], rows.take(half)) for half in halves)
        return node


class Searcher:
    """Keeps the best ``k`` texts of every query while trees of texts go by."""

    def __init__(self, queries: list[np.ndarray], width: int, k: int):
        self.k, self.best = k, [[] for _ in queries]
        self.queries = np.zeros((len(queries), width), np.int64)
        for row, columns in zip(self.queries, queries, strict=True):
            row[columns] = 1

    def search(self, ids: np.ndarray, rows: Rows) -> None:
        tree = BallTree(self.queries.shape[1])
        root = tree.grow(ids, rows)
        products = self.queries.astype(float) @ np.array(tree.centroids).T
        reach = np.sqrt(self.queries.sum(axis=1))[:, None] * np.array(tree.radii)
        bounds = (products + reach) * (1 + SLACK) + 1
        for number, query in enumerate(self.queries):
            self.best[number] = self.visit(root, query, bounds[number].tolist(), self.best[number])

    def visit(self, root: Node, query: np.ndarray, bounds: list[float], best: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """``(-score, id)`` of the best texts, those known before included."""
        least = -best[-1][0] if len(best) == self.k else 1
        waiting = [(-bounds[root.number], root.number, root)]
        while waiting and -waiting[0][0] >= least:
            node = heapq.heappop(waiting)[2]
            for child in node.children:
                heapq.heappush(waiting, (-bounds[child.number], child.number, child))
            if node.rows is not None:
                scores = node.rows.dot(query)
                if len(good := np.flatnonzero(scores >= least)):
                    best = heapq.nsmallest(self.k, [*best, *zip((-scores[good]).tolist(), node.ids[good].tolist(), strict=True)])
                    least = -best[-1][0] if len(best) == self.k else 1
        return best


def term_counts(docs: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Texts with a term, terms in all texts, and how many texts hold each of the ``wanted`` terms."""
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, total = Counter(), 0, 0
        for batch in batches:
            for text in utf8(batch["text"]):
                found = terms(text)
                texts, total = texts + bool(found), total + len(found)
                held.update(shared.value.intersection(found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(["texts", "terms", *["holding"] * len(held)]), pa.array([b"", b"", *held], pa.binary()),
             pa.array([texts, total, *held.values()], pa.int64())], ["what", "term", "n"])

    # one row for each term of the queries, which are bounded
    found = {(r[0], bytes(r[1])): r[2] for r in docs.mapInArrow(work, "what string, term binary, n long")
             .groupBy("what", "term").agg(F.sum("n")).collect()}
    return found.pop(("texts", b""), 0), found.pop(("terms", b""), 0), {term: n for (_, term), n in found.items()}


def search_block(docs: DataFrame, items: dict[object, set[bytes]], k: int) -> DataFrame:
    """``(item, doc_id, score)``: at least the best ``k`` texts for each of a bounded number of queries."""
    texts, total, holding = term_counts(docs, set().union(*items.values()))
    index = {term: i for i, term in enumerate(sorted(holding))}
    weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * holding[x] + 1))) for x in index], np.int64)
    queries = [np.array([index[x] for x in own if x in index], np.int64) for own in items.values()]
    shared = docs.sparkSession.sparkContext.broadcast((index, weights, queries))
    most = max(LEAF, min(TREE, CELLS * LEAF // (4 * max(1, len(index)))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights, queries = shared.value
        width = len(index)
        searcher = Searcher(queries, width, k)

        def search(held: list[tuple[int, int, np.ndarray]]) -> None:
            size = np.array([len(x) for *_, x in held])
            # every text's terms apart, and how often each occurs
            keys, often = np.unique(np.repeat(np.arange(len(held)), size) * width + np.concatenate([x for *_, x in held]), return_counts=True)
            row, column = np.divmod(keys, width)
            length = np.array([n for _, n, _ in held])
            damping = 100 - LENGTH_SHARE + LENGTH_SHARE * length * texts // total
            values = weights[column] * (1_000_000_000 * often // (1000 * often + 8 * damping[row]))
            searcher.search(np.array([i for i, *_ in held]), Rows(column, values, np.flatnonzero(np.r_[True, row[1:] != row[:-1]])))

        held = []
        for batch in batches:
            for doc, text in zip(longs(batch["id"]).tolist(), utf8(batch["text"]), strict=True):
                words = terms(text)
                found = np.array([x for x in map(index.get, words) if x is not None], np.int64)
                if len(found):
                    held.append((doc, len(words), found))
                if len(held) >= most:
                    search(held)
                    held = []
        if held:
            search(held)
        rows = [(number, doc, -score) for number, best in enumerate(searcher.best) for score, doc in best]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))], ["item", "doc_id", "score"])

    return docs.mapInArrow(work, "item long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", query_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` texts that score highest for each query, ties to the smaller id.

    A query's score is the sum over its different terms of a weight, greater
    for rare terms, times how often the text holds the term, damped for
    repeats and long texts; all in integers.  Texts without a common term have
    no row, nor have null or empty queries.  Query rows with the same id are
    one query.  Repeated texts rank each; other columns are not read.  Queries
    are taken in blocks of bounded size, each in two passes over the texts.
    """
    narrow = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item_id"), F.col(query_col).alias("text")).where("text IS NOT NULL")
    blocks = 1 + (asked.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // BLOCK_BYTES
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    parts = []
    for number in range(blocks):
        queries: dict[object, set[bytes]] = {}
        for item, text in asked.where(block == number).collect():  # bounded by BLOCK_BYTES on average
            queries.setdefault(item, set()).update(terms(text.encode()))
        names = docs.sparkSession.createDataFrame(list(enumerate(queries)), f"item long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        best = search_block(narrow, queries, k) if queries else narrow.sparkSession.createDataFrame([], "item long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id")
        parts.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(names, "item")
                     .select("item_id", "rank", "doc_id", "score"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
