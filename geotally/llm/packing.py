"""Packing of tokenized documents into training sequences of one length.

A document longer than a sequence fills whole ones and leaves a remainder.
How remainders go together is worked out on their length histogram alone:
combinations of up to three lengths that fill a sequence are enumerated, a
non-negative least squares fit says how often to use each, and what rounding
leaves over is packed greedily.  Documents then take the places of their
length in parallel.
"""

from __future__ import annotations

import itertools
import os
import string
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geotally.llm.text import WordTable, ranges
from geotally.session import checkpoint

#: A length that many documents share is numbered in so many parts.
SPREAD = 1024
STEP_BYTES = 16 << 20
#: ASCII marks that never belong to a word; an apostrophe may.
PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
MARKS, LETTERS = PUNCTUATION.decode(), string.ascii_lowercase + string.digits


def combinations(window: int) -> np.ndarray:
    """Lengths of one to three pieces that fill a window, longest first; no piece is 0."""
    most = np.arange(1, window, dtype=np.int32)
    a, b = np.meshgrid(most, most, indexing="ij")
    c = window - a - b
    fits = (a >= b) & (b >= c) & (c >= 0)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative least squares: how often to use each combination to meet the histogram.

    Accelerated projected gradient; a combination touches three lengths, so
    products with the matrix are lookups and counts.
    """
    flat, usable = combos.ravel(), np.ones(len(histogram))
    usable[0] = 0
    # no combination holds a length more than thrice, and row and column sums bound the step
    rate = 1 / (3 * np.bincount(flat, minlength=len(histogram))[1:].max(initial=1))
    x = ahead = np.zeros(len(combos))
    pace = 1.0
    for _ in range(rounds):
        miss = (np.bincount(flat, np.repeat(ahead, 3), len(histogram)) - histogram) * usable
        new = np.maximum(0, ahead - rate * miss[combos].sum(axis=1))
        next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        ahead = new + (pace - 1) / next_pace * (new - x)
        x, pace = new, next_pace
    return x


def plan_packs(histogram: np.ndarray, window: int) -> list[tuple[int, list[int]]]:
    """``(times, lengths)`` of sequences that together use every piece of the histogram.

    ``histogram[n]`` counts the pieces of length ``n``, below ``window``.
    """
    left = histogram.astype(np.int64).copy()
    left[0] = 0
    packs: list[tuple[int, list[int]]] = []

    def use(lengths: list[int], times: int) -> None:
        if times > 0:
            packs.append((times, lengths))
            np.subtract.at(left, lengths, times)

    def room(lengths: list[int]) -> int:
        return min(left[n] // lengths.count(n) for n in lengths)

    present = combinations(window)
    present = present[((left[present] > 0) | (present == 0)).all(axis=1)]
    if len(present):
        wanted = repeat_counts(present, left.astype(float))
        order = np.argsort(-wanted, kind="stable")
        for i in order[wanted[order] >= 0.5].tolist():
            lengths = [n for n in present[i].tolist() if n]
            use(lengths, min(int(np.rint(wanted[i])), room(lengths)))
    while len(lengths := np.flatnonzero(left)):
        pack, free, spare = [], window, left.copy()
        while len(lengths) and lengths[0] <= free:
            pick = int(lengths[np.searchsorted(lengths, free, side="right") - 1])
            pack.append(pick)
            free -= pick
            spare[pick] -= 1
            if not spare[pick]:
                lengths = lengths[lengths != pick]
        use(pack, room(pack))
    return packs


def places(packs: list[tuple[int, list[int]]]) -> np.ndarray:
    """Sorted rows ``(length, first, sequence, offset)``.

    Piece number ``first + i`` of a length goes to ``offset`` of ``sequence + i``,
    up to the next row.
    """
    taken: dict[int, int] = {}
    rows, sequence = [], 0
    for times, lengths in packs:
        offset = 0
        for n in lengths:
            first = taken.get(n, 0)
            rows.append((n, first, sequence, offset))
            taken[n] = first + times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


class WordEncoder:
    """Ids of many words from one call: a special token between them shows where each ends.

    If the tokenizer parts punctuation from words and ignores case, forms of a
    word that differ in these alone are encoded once.  Words of ASCII letters
    then need no preparation and go to the tokenizer's model directly.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        special = {i: x.content.encode() for i, x in tokenizer.get_added_tokens_decoder().items()}
        self.special = [x.lower() for x in special.values()]
        self.mark, between = max(special.items(), default=(-1, b""))
        self.between = between.decode()
        self.known = WordTable(self.encode)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.splits = [*self.ids("Ab,.")] == [*self.ids("ab"), *self.ids(",.")]
        self.direct = self.splits and all([*self.ids(x)] == [t.id for t in tokenizer.model.tokenize(x)] for x in ("ab", "qzxj"))

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def core(self, word: bytes) -> bytes:
        """The word without punctuation around it, or all of it where that isn't encoded apart."""
        core = word.strip(PUNCTUATION)
        if not core.isalnum() and len(core) < len(word):
            # a letter may end in a mark once it is lower-cased, and marks join the punctuation after them
            text = self.normalize(core.decode("utf-8", "replace"))
            if not (text[:1].isalnum() and text[-1:].isalnum()):
                return word
        return core

    def encode(self, words: Iterable[bytes]) -> dict[bytes, bytes]:
        words, out = list(words), {}
        if self.direct:
            tokenize = self.tokenizer.model.tokenize
            out = {w: array("I", [t.id for t in tokenize(w.decode())]).tobytes() for w in words if w.isalpha() and w.islower()}
            words = [w for w in words if w not in out]
        for at in range(0, len(words), 1000):
            part = words[at: at + 1000]
            ids = self.ids("".join([x.decode("utf-8", "replace") + self.between for x in part]))
            ends, packed = (4 * np.flatnonzero(ids == self.mark)).tolist(), ids.tobytes()
            out |= {w: packed[a + 4: b] for w, a, b in zip(part, [-4, *ends], ends, strict=False)}
        return out

    def known_ids(self, words: pa.Array) -> pa.Array:
        coded = words.cast(pa.large_binary()).dictionary_encode()
        different = coded.dictionary.to_pylist()
        self.known.learn({*different})
        return pa.array(map(self.known.__getitem__, different), pa.large_binary()).take(coded.indices)

    def parted(self, words: list[bytes]) -> pa.Array:
        """Ids of words of any letters, with what :meth:`core` leaves encoded apart."""
        cores = list(map(self.core, words))
        around = [w.partition(x)[::2] if x else (w, x) for w, x in zip(words, cores, strict=True)]
        # some marks join small letters only
        cores = [x if b"\xcc" in x or b"\xcd" in x else x.lower() for x in cores]
        parts = [[a for a, _ in around], cores, [b for _, b in around]]
        return joined(*(self.known_ids(pa.array(x, pa.large_binary())) for x in parts))

    def each(self, words: pa.Array) -> pa.Array:
        """The packed ids of every word."""
        small = pc.ascii_lower(words)
        odd = np.full(len(words), not self.special)
        for x in self.special:
            odd |= pc.match_substring(small, x.decode()).to_numpy(zero_copy_only=False)
        core = pc.ascii_trim(small, MARKS)
        plain = pc.ascii_is_alnum(core).to_numpy(zero_copy_only=False) & ~odd & self.splits
        other = ~plain & ~odd
        small, core = small.filter(pa.array(plain)), core.filter(pa.array(plain))
        before, after = (pc.ascii_rtrim(pc.ascii_rtrim(small, MARKS), LETTERS), pc.ascii_ltrim(pc.ascii_ltrim(small, MARKS), LETTERS))
        rest, whole = (words.filter(pa.array(x)).cast(pa.large_binary()) for x in (other, odd))
        ids = pa.concat_arrays([
            joined(*map(self.known_ids, (before, core, after))),
            self.parted(rest.to_pylist()) if self.splits else self.known_ids(rest),
            pa.array([self.ids(w.decode("utf-8", "replace")).tobytes() for w in whole.to_pylist()], pa.large_binary())])
        return ids.take(pa.array(np.argsort(np.concatenate([np.flatnonzero(x) for x in (plain, other, odd)]))))

    def __call__(self, words: set[bytes]) -> dict[bytes, bytes]:
        words = list(words)
        return dict(zip(words, self.each(pa.array(words, pa.binary()).view(pa.string())).to_pylist(), strict=True))


def joined(*parts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(*parts, pa.scalar(b"", pa.large_binary()))


def document_ids(texts: pa.Array, encode: WordEncoder) -> Iterator[memoryview]:
    """The packed ids of each text.

    The tokenizer drops white space, so words are encoded one by one, each
    different one once, which gives the same ids as the whole text.
    """
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    taken = encode.each(coded.dictionary).take(coded.indices)
    _, ends, data = taken.buffers()
    sizes = pc.list_value_length(words).to_numpy()
    bounds = np.frombuffer(ends, np.int64, len(taken) + 1)[np.r_[0, np.cumsum(sizes)]].tolist()
    data = memoryview(data or b"")
    return (data[a:b] for a, b in itertools.pairwise(bounds))


def pieces(docs: DataFrame, tokenizer: str, end_id: int, window: int) -> DataFrame:
    """``(doc_id, start, length, ids_crc32, doc_tokens)``: whole windows of a document and what is left."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = WordEncoder(Tokenizer.from_file(tokenizer)), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows, docs, texts = [], batch["doc_id"].to_pylist(), batch["text"].fill_null("")
            sizes = pc.binary_length(texts).to_pylist()
            for a, b in ranges(sizes, STEP_BYTES):
                for doc, own in zip(docs[a:b], document_ids(texts.slice(a, b - a), encode), strict=True):
                    ids = b"".join((own, last))
                    for at in range(0, len(ids), 4 * window):
                        part = ids[at: at + 4 * window]
                        rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns],
                                             ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.mapInArrow(work, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None,
                   window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document, with the sequence and the offset it goes to.

    ``(doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset)``:
    a piece holds the ids ``start`` to ``start + length`` of its document,
    which ends with ``end_id``.  ``ids_crc32`` is over little-endian unsigned
    32-bit ids.  Offsets within a sequence leave no gap.  A null or empty text
    is the end id alone; repeated rows are packed as often as they occur; no
    rows give none.  Other columns are not read.  ``tokenizer`` is a file that
    every executor can open, of a kind that encodes words independently.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    narrow = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    cut = pieces(narrow, tokenizer, end_id, window).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(SPREAD)).cast("int")).transform(checkpoint)
    counts = cut.groupBy("length", "part").agg(F.count("*").alias("rows")).transform(checkpoint)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.select("length", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    numbered = (cut.withColumn("number", F.row_number().over(own) - 1).join(parts, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")))

    histogram = np.zeros(window, np.int64)
    whole = 0
    for length, rows in counts.groupBy("length").agg(F.sum("rows")).collect():
        if length == window:
            whole = rows
        else:
            histogram[length] = rows
    packs = plan_packs(histogram, window)
    shared = spark.sparkContext.broadcast(places([(whole, [window]), *packs] if whole else packs))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, number = (batch[x].to_numpy() for x in ("length", "number"))
            row = np.searchsorted(keys, length << 48 | number, side="right") - 1
            sequence = table[row, 2] + number - table[row, 1]
            yield pa.RecordBatch.from_arrays(
                [*(batch[x] for x in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")),
                 pa.array(sequence), pa.array(table[row, 3])],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return numbered.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "number").mapInArrow(
        place, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
