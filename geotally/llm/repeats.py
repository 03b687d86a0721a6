"""Removal of passages that repeat earlier ones, word for word.

Every text is indexed by fixed blocks that do not overlap, half as long as
the shortest passage that counts, so each such passage holds a whole block.
All rolling windows of a block's length probe that index.  Around the blocks
that were hit, passages are compared at full length with their earliest
identical occurrence, and overlapping ones merge into maximal repeats.

Hashes travel in packed rows that are dealt by hash, and answers come back in
packed rows that are dealt by document, so no task holds more than its share
and a passage that many documents contain is sent once per part of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geotally.llm.text import Memo, chunked, longs, packets, text_bytes, unpack, utf8

#: Odd multipliers of the two rolling hashes; together they make 128 bits.
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
#: Anchors are compared by this many bits within a bucket of hashes.
ANCHOR_BITS = 26
#: Text bytes behind one bucket or one part of the corpus, and in one step of a task.
PART_BYTES, STEP_BYTES = 16 << 20, 4 << 20


def word_hashes(memo: Memo, text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))


def new_memo() -> Memo:
    return Memo(xxhash.xxh64_intdigest)


def rolling(hashes: np.ndarray, length: int, factor: np.uint64) -> np.ndarray:
    """One hash for every run of ``length`` neighbouring words."""
    count = max(0, len(hashes) - length + 1)
    out = hashes[:count].copy()
    for i in range(1, length):
        out *= factor
        out += hashes[i: i + count]
    return out


def delta(values: np.ndarray) -> bytes:
    """Sorted numbers below 2**32 as gaps, of two bytes each where they fit."""
    gaps = np.diff(values, prepend=0)
    if len(gaps) > 1 and gaps[1:].max() < 1 << 16:
        return b"\2" + values[:1].astype(np.uint32).tobytes() + gaps[1:].astype(np.uint16).tobytes()
    return b"\4" + gaps.astype(np.uint32).tobytes()


def undelta(packed: bytes) -> np.ndarray:
    if packed[0] == 4:
        return np.cumsum(np.frombuffer(packed, np.uint32, offset=1), dtype=np.uint32)
    gaps = np.frombuffer(packed, np.uint16, offset=5)
    return np.cumsum(np.r_[np.frombuffer(packed, np.uint32, 1, 1), gaps], dtype=np.uint32)


def documents_and_places(hashes: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For the joined hashes of several texts: the text's number and the place in it."""
    sizes = np.array([len(x) for x in hashes])
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def anchors(dealt: DataFrame, block: int, buckets: int) -> DataFrame:
    """Packed rows ``(bucket, part, probes, hashes, ids, blocks)``.

    ``probes`` holds the hash of every rolling window of a step, twice if it
    occurs there more than once; the other columns hold the fixed blocks.  Those
    that repeat within their step are known to, so they need no comparison: they
    lack ``hashes`` and go by their part, which spreads very common ones.
    """
    names = ["bucket", "part", "probes", "hashes", "ids", "blocks"]
    kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
    mask = np.uint64((1 << ANCHOR_BITS) - 1)

    def rows(ids: np.ndarray, parts: np.ndarray, hashes: list[np.ndarray]) -> Iterator[tuple]:
        windows = [rolling(x, block, FACTORS[0]) for x in hashes]
        owner, place = documents_and_places(windows)
        every = np.concatenate(windows)
        bucket = ((every >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
        short = (every & mask).astype(np.int64)
        whole = bucket << ANCHOR_BITS | short
        probes = np.sort(whole)
        twice = np.unique(probes[1:][probes[1:] == probes[:-1]])
        probes = probes[~np.r_[[False] * 2, probes[2:] == probes[:-2]][: len(probes)]]
        for key, packed in packets(probes >> ANCHOR_BITS, probes & int(mask)):
            yield key, None, delta(np.frombuffer(packed, np.int64)), None, None, None
        fixed = place % block == 0
        known = fixed.copy()
        known[fixed] = np.isin(whole[fixed], twice)
        part = parts[owner[known]]
        for key, *packed in packets(part, ids[owner[known]], (place[known] // block).astype(np.uint32)):
            yield key, key, None, None, *packed
        fixed &= ~known
        where = bucket[fixed] << 32 | parts[owner[fixed]]
        for key, *packed in packets(where, short[fixed].astype(np.uint32), ids[owner[fixed]],
                                    (place[fixed] // block).astype(np.uint32)):
            yield key >> 32, key & 0xFFFFFFFF, None, *packed

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = new_memo()
        for batch in batches:
            ids, parts, texts = longs(batch["id"]), longs(batch["part"]), utf8(batch["text"])
            for a, b in chunked(texts, STEP_BYTES):
                found = list(rows(ids[a:b], parts[a:b], [word_hashes(memo, x) for x in texts[a:b]]))
                if found:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x, t) for x, t in zip(zip(*found), kinds, strict=True)], names)

    return dealt.select("part", "id", "text").mapInArrow(
        work, "bucket int, part int, probes binary, hashes binary, ids binary, blocks binary")


def hit_blocks(table: pa.Table) -> pa.Table:
    """Blocks of one bucket whose words also occur at another place."""
    probes = [undelta(x) for x in table["probes"].to_pylist() if x]
    probes = np.sort(np.concatenate(probes or [np.zeros(0, np.uint32)]))
    repeated = np.unique(probes[1:][probes[1:] == probes[:-1]])
    fixed, known = (table.filter(pc.and_(pc.is_valid(table["part"]), x)) for x in (pc.is_valid(table["hashes"]), pc.is_null(table["hashes"])))
    hashes, ids, blocks = (unpack(fixed[n], t) for n, t in (("hashes", np.uint32), ("ids", np.int64), ("blocks", np.uint32)))
    part = np.repeat(fixed["part"].to_numpy(), [len(x) // 4 for x in fixed["hashes"].to_pylist()])
    hit = np.zeros(len(hashes), bool)
    if len(repeated):
        hit = repeated[np.searchsorted(repeated, hashes).clip(max=len(repeated) - 1)] == hashes
    return with_known(answer(packets(part[hit], ids[hit], blocks[hit])), known.rename_columns({"blocks": "places"}))


def answer(rows: Iterator[tuple]) -> pa.Table:
    part, ids, places = zip(*rows) if (rows := list(rows)) else ((), (), ())
    return pa.table({"part": pa.array(part, pa.int32()), "ids": pa.array(ids, pa.binary()),
                     "places": pa.array(places, pa.binary())})


def with_known(found: pa.Table, known: pa.Table) -> pa.Table:
    """Answers that were worked out, and those that only pass through on the way to their part."""
    return pa.concat_tables([found, known.select(found.column_names).cast(found.schema)])


class Marks:
    """Places per document, from the packed answers for one part of the corpus."""

    def __init__(self, table: pa.Table):
        ids, places = unpack(table["ids"], np.int64), unpack(table["places"], np.uint32)
        order = np.argsort(ids, kind="stable")
        self.ids, self.places = ids[order], places[order].astype(np.int64)

    def of(self, doc: int) -> np.ndarray:
        a, b = np.searchsorted(self.ids, [doc, doc + 1]) if doc < 2**63 - 1 else (np.searchsorted(self.ids, doc), len(self.ids))
        return self.places[a:b]


def passages(docs: pa.Table, hits: pa.Table, length: int, buckets: int) -> pa.Table:
    """Full-length windows around hit blocks, packed by bucket of their hash.

    Of a window that a part of the corpus holds more than once, only the
    earliest is ``asked`` about; the later ones are known to repeat it and go by
    their part, not by their hash.
    """
    memo, marks, block = new_memo(), Marks(hits), length // 2
    found: list[list[np.ndarray]] = [[np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int64, np.int64)]
    for doc, text in zip(longs(docs["id"]).tolist(), utf8(docs["text"]), strict=True):
        blocks = marks.of(doc)
        if not len(blocks):
            continue
        hashes = word_hashes(memo, text)
        count = len(hashes) - length + 1
        if count < 1:
            continue
        hit = np.zeros(len(hashes) // block + 2, bool)
        hit[blocks] = True
        start = np.arange(count)
        first = -(-start // block)
        # a window that begins with a block may hold two whole ones
        inside = hit[first] & (hit[first + 1] | ((first + 2) * block > start + length))
        start = start[inside]
        if len(start):
            for column, values in zip(found, (rolling(hashes, length, FACTORS[0])[start],
                                              rolling(hashes, length, FACTORS[1])[start],
                                              np.full(len(start), doc), start), strict=True):
                column.append(values)
    one, two, ids, places = (np.concatenate(x) for x in found)
    later = repeats_earlier(one, two, ids, places)
    bucket = ((one >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    part = docs["part"][0].as_py() if len(docs) else 0
    rows = []
    for asked in (True, False):
        pick = later != asked
        for key, *packed in packets(bucket[pick] if asked else np.full(pick.sum(), part), one[pick], two[pick].astype(np.uint32), ids[pick],
                                    places[pick].astype(np.uint32)):
            rows.append((key, part, asked, *(packed if asked else (None, None, *packed[2:]))))
    names = ["bucket", "part", "asked", "one", "two", "ids", "places"]
    kinds = [pa.int32(), pa.int32(), pa.bool_(), *[pa.binary()] * 4]
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.table({n: pa.array(x, t) for n, x, t in zip(names, columns, kinds, strict=True)})


def repeats_earlier(one: np.ndarray, two: np.ndarray, ids: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether a window with the same two hashes starts earlier."""
    order = np.lexsort((places, ids, two, one))
    one, two, ids, places = one[order], two[order], ids[order], places[order]
    new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])][: len(one)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(one)), 0))
    out = np.zeros(len(one), bool)
    out[order] = (ids != ids[first]) | (places != places[first])
    return out


def later_passages(table: pa.Table) -> pa.Table:
    """Places of one bucket's windows that repeat an earlier one."""
    asked = table.filter(table["asked"])
    one, two, ids, places = (unpack(asked[n], t) for n, t in (
        ("one", np.uint64), ("two", np.uint32), ("ids", np.int64), ("places", np.uint32)))
    part = np.repeat(asked["part"].to_numpy(), [len(x) // 8 for x in asked["one"].to_pylist()])
    later = repeats_earlier(one, two, ids, places)
    return with_known(answer(packets(part[later], ids[later], places[later])), table.filter(pc.invert(table["asked"])))


def covered(n_words: int, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each word lies in a window that begins at one of ``starts``."""
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 20) -> DataFrame:
    """``docs`` without the passages that also start earlier, plus ``n_words`` and ``n_removed``.

    Words are runs of anything but ASCII white space.  A word goes if some run
    of ``min_words`` words around it also starts in a document with a smaller
    id or earlier in its own; runs are judged on the texts as they came in.  A
    text that loses words becomes its kept words joined by single spaces;
    other texts, null ones too, stay as they are.  Texts shorter than
    ``min_words`` never change.  Rows that share an id are taken for one
    document and don't repeat each other; a null id comes before all others.
    All other columns pass through; ones named ``n_words`` or ``n_removed``
    are replaced.
    """
    parts = 12 + text_bytes(docs, text_col) // PART_BYTES
    others = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    part: Column = F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int")
    dealt = docs.select(part.alias("part"), F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                        F.struct(*(c for c in others if c != text_col)).alias("rest"))
    hits = (anchors(dealt, min_words // 2, parts).groupBy("bucket")
            .applyInArrow(hit_blocks, "part int, ids binary, places binary"))
    asked = dealt.groupBy("part").cogroup(hits.groupBy("part")).applyInArrow(
        lambda texts, found: passages(texts, found, min_words, parts),
        "bucket int, part int, asked boolean, one binary, two binary, ids binary, places binary")
    later = asked.groupBy("bucket").applyInArrow(later_passages, "part int, ids binary, places binary")

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        marks, kept, sizes, removed = Marks(found), [], [], []
        for doc, text in zip(longs(texts["id"]).tolist(), texts["text"].cast(pa.binary()).to_pylist(), strict=True):
            words, starts = (text or b"").split(), marks.of(doc)
            gone = covered(len(words), starts, min_words) if len(starts) else np.zeros(0, bool)
            kept.append(b" ".join(x for x, y in zip(words, gone.tolist()) if not y) if len(starts) else text)
            sizes.append(len(words))
            removed.append(int(gone.sum()))
        return pa.table({"text": pa.array(kept, pa.binary()).cast(pa.string()), "rest": texts["rest"],
                         "n_words": pa.array(sizes, pa.int64()), "n_removed": pa.array(removed, pa.int64())})

    schema = (StructType().add("text", "string").add("rest", dealt.schema["rest"].dataType)
              .add("n_words", "long").add("n_removed", "long"))
    out = dealt.groupBy("part").cogroup(later.groupBy("part")).applyInArrow(cut, schema)
    return out.select(*(F.col("text").alias(c) if c == text_col else F.col("rest")[c].alias(c) for c in others),
                      "n_words", "n_removed")
