"""Helpers that the text operators share: memo tables, Arrow columns and batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALLEST = -(2**63)


class Memo(dict):
    """Word -> value, worked out once per word and Python worker.

    Words repeat so often in prose that a lookup replaces nearly all of the
    work.  Long words are worked out but not kept, and a full table starts
    afresh, so memory stays bounded whatever the input.
    """

    def __init__(self, compute: Callable, most: int = 300_000, longest: int = 48):
        super().__init__()
        self.compute, self.most, self.longest = compute, most, longest

    def __missing__(self, word):
        value = self.compute(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


class WordTable(dict):
    """Word -> value, worked out for many words together.

    Long words are held until the next call only, and a full table starts
    afresh, so memory stays bounded whatever counts as a word in the input.
    """

    def __init__(self, compute: Callable[[set], dict], most: int = 600_000, longest: int = 48):
        super().__init__()
        self.compute, self.most, self.longest, self.passing = compute, most, longest, []

    def learn(self, words: set) -> None:
        """Hold a value for all ``words``."""
        for word in self.passing:
            del self[word]
        new = words.difference(self)
        if len(self) + len(new) > self.most:
            self.clear()
            new = words
        self.update(self.compute(new))
        self.passing = [x for x in new if len(x) > self.longest]


def utf8(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """Texts as UTF-8 bytes; a null text counts as empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def longs(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Ids as int64; a null id counts as the smallest one."""
    return column.cast(pa.int64()).fill_null(SMALLEST).to_numpy(zero_copy_only=False)


def chunked(texts: Iterable[bytes], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts that hold about ``most`` bytes, one text at least."""
    return ranges(map(len, texts), most)


def ranges(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbours whose sizes add up to about ``most``, one at least."""
    start, held, end = 0, 0, 0
    for end, size in enumerate(sizes, 1):
        held += size
        if held >= most:
            yield start, end
            start, held = end, 0
    if start < end:
        yield start, end


def packets(keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """``(key, bytes of each column)`` for every key, in the order of the rows.

    Numbers travel between tasks as a few packed rows instead of one row each.
    """
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    edges = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1], True])
    columns = [x[order] for x in columns]
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        yield int(keys[a]), *(x[a:b].tobytes() for x in columns)


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """All packets of a column joined into one array."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def join_spread(rows: DataFrame, keyed: DataFrame, key: str) -> DataFrame:
    """``rows.join(keyed, key)`` for a ``keyed`` with one row per key, however many rows share a key.

    Keys of more than a thousandth of all rows, a thousand at most, are
    broadcast, so that their rows stay where they are.  ``rows`` is read three
    times and should be stored.
    """
    counts = rows.groupBy(key).agg(F.count("*").alias("_rows"))
    hot = [r[0] for r in counts.where(F.col("_rows") > rows.count() / 1000).select(key).collect()]
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False)) if hot else F.lit(False)
    return rows.where(~is_hot).join(keyed.where(~is_hot), key).unionByName(rows.where(is_hot).join(F.broadcast(keyed.where(is_hot)), key))


def text_bytes(docs: DataFrame, text: str) -> int:
    """UTF-8 bytes of a text column, from which jobs size their partitions."""
    return docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
