"""SimHash near-duplicates: fingerprints, a vantage-point search and groups.

Documents whose fingerprints differ in few bits are near copies.  Equal
fingerprints are collapsed first.  The different ones are partitioned by
their Hamming distance from vantage points, and a fingerprint is looked up
in every shard that the triangle inequality cannot rule out, so no pair
within the distance is missed and most others are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.components import components, smallest_reachable
from geotally.llm.text import join_spread, packets, utf8
from geotally.session import checkpoint

SEED = 42
#: Set bits of each byte value, lowest bit first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)

# A fingerprint has eight slices of eight bits.  A vantage point measures one
# slice, so bounds from several vantage points add up along a branch.  Of two
# halves that differ in r bits together, one differs in r // 2 at most: each
# half has a tree whose shards are cut by the first LEVELS of its slices.
SLICES, LEVELS = 8, 3
#: Step number of the fingerprints that live in a shard.
OWN = -1
VANTAGE = np.uint64(0x9E3779B97F4A7C15)
#: Pairs compared in one step; smaller branches are not split further.
STEP = 1 << 16
#: Of all fingerprints this share meets in the fullest shard, as distances are binomial; shards with more rows are split.
FULLEST, SHARD_ROWS = 0.2, 16 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, as an unsigned number."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(words), SEED)], np.uint64)
    else:
        line = b" ".join(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes) + np.arange(len(words))
        starts, ends = (ends - sizes)[: 1 - shingle_words or None], ends[shingle_words - 1:]
        shingles = map(line.__getitem__, map(slice, starts.tolist(), ends.tolist()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(ends))
    spots = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = (np.bincount(spots.ravel(), minlength=2048).reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)``, the 64 bits held in a signed long."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(x, shingle_words) for x in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(work, "doc_id long, fingerprint long")


def distances(prints: np.ndarray) -> np.ndarray:
    """Distance of each fingerprint from the vantage point, slice by slice."""
    return np.bitwise_count((prints ^ VANTAGE)[:, None].view(np.uint8))


@lru_cache
def steps(budget: int) -> list[tuple[int, ...]]:
    """Neighbouring shards within ``budget``, one of each opposite pair, the own shard first."""
    found = (x for x in product(range(-budget, budget + 1), repeat=LEVELS) if sum(map(abs, x)) <= budget)
    return sorted((x for x in found if x >= (0,) * LEVELS), key=lambda x: sum(map(abs, x)))


def visits(prints: np.ndarray, most_bits: int) -> Iterator[tuple]:
    """``(shard, step, packed fingerprints)``: where each fingerprint lives and looks for others."""
    apart = distances(prints).astype(np.int64)
    for tree in (0, 1):
        own = apart[:, tree * 4: tree * 4 + LEVELS]
        for number, step in enumerate(steps(most_bits // 2)):
            there = own + np.array(step)
            inside = ((there >= 0) & (there <= 8)).all(axis=1)
            shard = tree * 9**LEVELS + there[inside] @ 9 ** np.arange(LEVELS)
            for key, packed in packets(shard, prints[inside]):
                yield key, number, packed


def linked(a: np.ndarray, b: np.ndarray, levels: list[int], budget: int, most_bits: int) -> Iterator[np.ndarray]:
    """Pairs of ``a`` and ``b`` within ``most_bits``, as columns of two fingerprints.

    ``budget`` is what the bounds of the branch so far leave of ``most_bits``.
    """
    if not len(a) or not len(b):
        return
    if levels and len(a) * len(b) > STEP:
        level, *rest = levels
        near, far = (np.bitwise_count((x ^ VANTAGE) >> np.uint64(8 * level) & np.uint64(255)) for x in (a, b))
        left, right = ({d: x[y == d] for d in range(9)} for x, y in ((a, near), (b, far)))
        for i, j in product(range(9), repeat=2):
            if abs(i - j) <= budget:
                yield from linked(left[i], right[j], rest, budget - abs(i - j), most_bits)
        return
    rows = max(1, STEP * 16 // len(b))
    for start in range(0, len(a), rows):
        part = a[start: start + rows]
        i, j = np.nonzero(np.bitwise_count(part[:, None] ^ b[None, :]) <= most_bits)
        keep = part[i] != b[j]
        yield np.stack([part[i[keep]], b[j[keep]]])


def thin(pairs: list[np.ndarray]) -> np.ndarray:
    """As few pairs that connect the same fingerprints: each with the smallest of its group."""
    ends = np.concatenate(pairs, axis=1)
    nodes, index = np.unique(ends, return_inverse=True)
    index = index.reshape(ends.shape)
    root = smallest_reachable(len(nodes), index[0], index[1])
    rest = root != np.arange(len(nodes))
    return np.stack([nodes[rest], nodes[root[rest]]])


def near_links(prints: DataFrame, most_bits: int, blocks: int = 1) -> DataFrame:
    """Links ``(a, b)`` that connect exactly what fingerprints within ``most_bits`` connect.

    ``prints`` holds different fingerprints in its only column.  A shard with
    thousands of near copies returns a spanning forest, not all their pairs.
    With more ``blocks`` a shard's own fingerprints and its visitors are each
    dealt into so many, and every two blocks meet in a task of their own.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every, rows = batch[0].to_numpy().view(np.uint64), []
            for block in range(blocks):
                for shard, step, packed in visits(every[every % np.uint64(blocks) == block], most_bits):
                    rows += [(shard, other, block, step, packed) for other in range(blocks)]
                    if not step:
                        rows += [(shard, block, other, OWN, packed) for other in range(blocks)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 5, (*[pa.int32()] * 4, pa.binary()), strict=True)],
                ["shard", "own", "visiting", "step", "prints"])

    def search(key: tuple, table: pa.Table) -> pa.Table:
        tree = key[0].as_py() // 9**LEVELS
        levels = [x for x in range(SLICES) if not tree * 4 <= x < tree * 4 + LEVELS]
        steps_here, packed = table["step"].to_numpy(), table["prints"].to_pylist()
        of_step = lambda number: np.frombuffer(b"".join(x for x, s in zip(packed, steps_here) if s == number), np.uint64)
        own, groups = of_step(OWN), map(of_step, range(len(steps(most_bits // 2))))
        found, held = [np.zeros((2, 0), np.uint64)], 0
        for step, visitors in zip(steps(most_bits // 2), groups):
            for pairs in linked(own, visitors, levels, most_bits - sum(map(abs, step)), most_bits):
                found.append(pairs)
                held += pairs.shape[1]
                if held > 1 << 20:
                    found = [thin(found)]
                    held = 0
        a, b = thin(found).view(np.int64)
        return pa.table({"a": a, "b": b})

    return (prints.mapInArrow(spread, "shard int, own int, visiting int, step int, prints binary")
            .groupBy("shard", "own", "visiting").applyInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents are linked if their fingerprints differ in ``most_bits`` at
    most; ``component_id`` is the smallest id that links reach.  ASCII letters
    are lower-cased and ASCII white space separates words.  A text with fewer
    words than a shingle is one shingle; an empty or null text has fingerprint
    zero and is linked like any other.  A null id gets the group of its text;
    a group of null ids only has a null ``component_id``.  Repeated rows are
    returned as often as they occur.  Other columns are not read.
    """
    prints = fingerprints(docs, id_col, text_col, shingle_words).transform(checkpoint)
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).transform(checkpoint)
    blocks = 1 + int(first.count() * FULLEST) // SHARD_ROWS
    groups = components(near_links(first.select("fingerprint"), most_bits, blocks))
    rooted = first.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")).transform(checkpoint)
    ids = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = join_spread(rooted, ids, "root").select("fingerprint", "component_id")
    return join_spread(prints, named, "fingerprint").select("doc_id", "fingerprint", "component_id")
