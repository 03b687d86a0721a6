"""Shards of nearly equal bytes by histogram sort.

Rows are ordered by a key that keeps equal texts together.  Candidate
boundaries are probed by counting the exact bytes and rows below each of them
in all partitions; probes close in on each boundary until its error is within
tolerance.  Only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import checkpoint

#: Bits of the key that tell copies of one text apart, so that a very common text can be split.
COPY_BITS = 24
#: Most text bytes that one task sorts; a larger shard is put in order by several.
TASK_BYTES = 64 << 20
PROBES, LOW, HIGH = 63, -(2**63), 2**63 - 1
ROW_BYTES = 16


def below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows whose key is below each probe; probes are sorted."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(probes) + 1), np.int64)
        for batch in batches:
            spot = np.searchsorted(probes, batch["key"].to_numpy(), side="right")
            np.add.at(total[0], spot, batch["size"].to_numpy())
            total[1] += np.bincount(spot, minlength=len(probes) + 1)
        held = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(held), *(pa.array(x[held]) for x in total)], ["spot", "size", "rows"])

    counts = keys.mapInArrow(work, "spot long, size long, rows long").groupBy("spot").agg(F.sum("size"), F.sum("rows"))
    total = np.zeros((2, len(probes) + 1), np.int64)
    for spot, size, rows in counts.collect():
        total[:, spot] = size, rows
    return tuple(np.cumsum(total, axis=1)[:, :-1])


def splitters(keys: DataFrame, parts: int, tolerance: int) -> tuple[np.ndarray, np.ndarray]:
    """``parts - 1`` keys that cut the rows into nearly equal bytes, and the rows below each.

    The bytes below a splitter miss its target by ``tolerance`` at most, or by
    less than the one row that crosses it.
    """
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    targets = np.arange(1, parts) * total // parts
    # for each splitter the closest probes so far, with the bytes and rows below them
    low = np.tile(np.array([LOW, 0, 0], object), (parts - 1, 1))
    high = np.tile(np.array([HIGH, total, rows], object), (parts - 1, 1))
    while True:
        near = np.where((targets - low[:, 1] <= high[:, 1] - targets)[:, None], low, high)
        wide = (np.abs(near[:, 1] - targets) > tolerance) & (high[:, 2] - low[:, 2] > 1) & (high[:, 0] - low[:, 0] > 1)
        if not wide.any():
            near = near[np.argsort(near[:, 0].astype(np.int64), kind="stable")]
            return near[:, 0].astype(np.int64), near[:, 2].astype(np.int64)
        probes = np.unique(np.array([a + (b - a) * i // (PROBES + 1) for a, b in {*zip(low[wide, 0], high[wide, 0])}
                                     for i in range(1, PROBES + 1)], np.int64))
        size, count = below(keys, probes)
        for i in np.flatnonzero(wide):
            at = int(np.searchsorted(size, targets[i], side="right"))
            if at and int(probes[at - 1]) > low[i, 0]:
                low[i] = int(probes[at - 1]), int(size[at - 1]), int(count[at - 1])
            if at < len(probes) and int(probes[at]) < high[i, 0]:
                high[i] = int(probes[at]), int(size[at]), int(count[at])


def shard_by_bytes(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text",
                   tolerance: float = 0.001) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot``, the row's place in its shard, gapless from 0.

    A row weighs the UTF-8 bytes of its text, none if null, plus 16.  Shards
    differ from equal weight by ``tolerance`` or by single rows.  Equal texts
    are neighbours, so only copies that a boundary falls between are parted.
    The result depends on the rows alone.  Rows that repeat are kept, in any
    order among themselves; with fewer rows than shards some shards are empty.
    Columns named ``shard`` or ``slot`` are replaced, all others pass through.
    """
    copies = (1 << COPY_BITS) - 1
    text = F.coalesce(text_col, F.lit(""))
    key = F.xxhash64(text).bitwiseAND(F.lit(~copies)).bitwiseOR(F.xxhash64(id_col).bitwiseAND(F.lit(copies)))
    size = F.octet_length(text).cast("long") + ROW_BYTES
    keys = docs.select(key.alias("key"), size.alias("size")).transform(checkpoint)
    total = keys.agg(F.sum("size")).first()[0] or 0
    pieces = 1 + total // (shards * TASK_BYTES)
    bounds, rows = splitters(keys, shards * pieces, int(total / shards * tolerance))
    first = np.r_[0, rows]
    skipped = first - np.repeat(first[::pieces], pieces)
    shared = docs.sparkSession.sparkContext.broadcast((bounds, skipped))

    @F.pandas_udf("part int, skipped long")
    def place(keys: pd.Series) -> pd.DataFrame:
        bounds, skipped = shared.value
        part = np.searchsorted(bounds, keys.to_numpy(), side="right")
        return pd.DataFrame({"part": part.astype(np.int32), "skipped": skipped[part]})

    kept = [c for c in docs.columns if c not in ("shard", "slot")]
    row = docs.select(F.struct(*kept).alias("row"), key.alias("key"), F.col(id_col).alias("id")).withColumn("at", place("key"))
    row = row.select("row", "key", "id", "at.part", "at.skipped")
    order = Window.partitionBy("part").orderBy("key", "id")
    return row.withColumn("slot", F.row_number().over(order) - 1 + F.col("skipped")).select(
        "row.*", F.floor(F.col("part") / pieces).cast("int").alias("shard"), "slot")
