"""Encoding into the pieces of a SentencePiece model and back, by a Viterbi search in numpy.

A pre-token is cut into the pieces with the highest total score.  Different
pre-tokens of equal length advance together, one character at a time: hashes
of the substrings that end there are looked up among the sorted piece keys,
and the best total of each pre-token is kept with a pointer back.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.text import WordTable, chunked, utf8

#: Spaces belong to the word after them, carriage returns to the one before; no piece holds other white space in a word.
PRE_TOKEN = re.compile(r" *[\S\r]+| +|\s")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: What an unknown character costs more than the worst piece.
UNKNOWN = 10.0
#: Ranks are damped by this many when scores are made from them.
DAMPING = 100
STEP_BYTES = 4 << 20


@dataclass(frozen=True)
class Pieces:
    """Scores and ids by piece, with a space for the model's word mark; the ids of single bytes; the text of each id."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    texts: list[bytes]

    @property
    def longest(self) -> int:
        return max(map(len, self.scores))

    @property
    def unknown(self) -> float:
        return min(self.scores.values()) - UNKNOWN


def load_pieces(model_file: str | None = None) -> Pieces:
    """Read a model with byte pieces.

    A unigram model's scores are used as they are.  A BPE model scores its
    pieces by merge rank, 0, -1, -2 and so on; these become log-probabilities
    that fall with the rank as word frequencies do.  The result is then the
    likeliest cut, which isn't always the one that merges make.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    every = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in every]
    normal = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    by_rank = all(float(model.get_score(i)).is_integer() for i in normal)
    plain = {names[i].replace("▁", " "): i for i in normal}
    plain = {x: i for x, i in plain.items() if PRE_TOKEN.fullmatch(x)}
    ranks = {x: min(-model.get_score(i), len(names)) for x, i in plain.items()}
    scores = {x: -float(np.log(r + DAMPING)) if by_rank else -r for x, r in ranks.items()}
    bytes_ = {int(names[i][3:5], 16): i for i in every if model.is_byte(i)}
    texts = [b""] * len(names)
    for x, i in plain.items():
        texts[i] = x.encode()
    for value, i in bytes_.items():
        texts[i] = bytes([value])
    return Pieces(scores, plain, [bytes_[i] for i in range(256)], texts)


class Encoder:
    """Encodes batches of different pre-tokens."""

    def __init__(self, pieces: Pieces):
        self.pieces, self.longest = pieces, pieces.longest
        by_length = defaultdict(list)
        for piece in pieces.scores:
            by_length[len(piece)].append(piece)
        keys, names = [], []
        for same in by_length.values():
            keys.append(self.prefixes(self.codes(same))[:, -1])
            names += same
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.scores = np.array([pieces.scores[names[i]] for i in order])
        self.ids = np.array([pieces.ids[names[i]] for i in order])
        self.powers = np.array([pow(int(FACTOR), n, 2**64) for n in range(self.longest + 1)], np.uint64)

    @staticmethod
    def codes(words: list[str]) -> np.ndarray:
        """Characters of words of equal length, a row for each."""
        return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1)

    @staticmethod
    def prefixes(codes: np.ndarray) -> np.ndarray:
        """Hash of every prefix, the empty one first."""
        out = np.zeros((len(codes), codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * FACTOR + codes[:, i] + np.uint64(1)
        return out

    def cut(self, words: list[str]) -> Iterator[list[int]]:
        """Piece ids of words of equal length."""
        codes = self.codes(words)
        count, length = codes.shape
        prefix, rows = self.prefixes(codes), np.arange(count)
        best, step, piece = np.zeros((count, length + 1)), np.zeros((count, length + 1), int), np.zeros((count, length + 1), int)
        for end in range(1, length + 1):
            sizes = np.arange(min(end, self.longest), 0, -1)
            keys = prefix[:, end, None] - prefix[:, end - sizes] * self.powers[sizes]
            at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            known = self.keys[at] == keys
            total = np.where(known, self.scores[at], -np.inf)
            total[:, -1] = np.where(known[:, -1], total[:, -1], self.pieces.unknown)
            total += best[:, end - sizes]
            top = total.argmax(axis=1)
            best[:, end], step[:, end] = total[rows, top], sizes[top]
            piece[:, end] = np.where(known[rows, top], self.ids[at[rows, top]], -1)
        for word, steps, ids in zip(words, step.tolist(), piece.tolist(), strict=True):
            out, end = [], length
            while end:
                if ids[end] < 0:
                    out += [self.pieces.byte_ids[x] for x in reversed(word[end - 1].encode("utf-8", "surrogatepass"))]
                else:
                    out.append(ids[end])
                end -= steps[end]
            yield out[::-1]

    def encode(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of each word as packed 32-bit numbers."""
        by_length, out = defaultdict(list), {}
        for word in words:
            by_length[len(word)].append(word)
        for length, same in by_length.items():
            rows = max(1, (1 << 20) // (length * self.longest))
            for at in range(0, len(same), rows):
                part = same[at: at + rows]
                out |= {w: np.array(ids, np.int32).tobytes() for w, ids in zip(part, self.cut(part), strict=True)}
        return out


def pre_tokens(text: bytes) -> list[str]:
    """Words with the space before them; a text begins with a space of its own."""
    return PRE_TOKEN.findall(" " + text.decode("utf-8", "replace")) if text else []


def encode_texts(docs: DataFrame, pieces: Pieces, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with an array of piece ids for each text; a null or empty text has none.

    Characters that no piece holds become the ids of their bytes, so decoding
    gives the exact text back.  A column named ``ids_col`` is replaced, all
    others pass through.
    """
    docs = docs.drop(ids_col)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTable(Encoder(shared.value).encode)
        for batch in batches:
            texts = utf8(batch[text_col])
            for a, b in chunked(texts, STEP_BYTES):
                tokens = [pre_tokens(x) for x in texts[a:b]]
                known.learn({w for x in tokens for w in x})
                packed = [b"".join(map(known.__getitem__, x)) for x in tokens]
                ends = np.cumsum([0, *(len(x) // 4 for x in packed)])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield batch.slice(a, b - a).append_column(ids_col, ids)

    return docs.mapInArrow(work, docs.withColumn(ids_col, F.array().cast("array<int>")).schema)


def decode_texts(docs: DataFrame, pieces: Pieces, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that an array of piece ids stands for; null ids stand for an empty text."""
    docs = docs.drop(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(pieces.texts)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                yield part.append_column(text_col, joined(texts, part[ids_col]))

    return docs.mapInArrow(work, docs.withColumn(text_col, F.lit(None).cast("string")).schema)


def joined(texts: pa.Array, ids: pa.ListArray) -> pa.Array:
    """The texts of each list of ids put together, less the space in front.

    Taken one after another they already lie as they should; only the bounds of the lists are new.
    """
    taken = texts.take(ids.flatten())
    sizes = pc.list_value_length(ids).fill_null(0).to_numpy(zero_copy_only=False)
    _, ends, data = taken.buffers()
    bounds = np.frombuffer(ends, np.int64, len(taken) + 1)[np.r_[0, np.cumsum(sizes)].astype(np.int64)]
    filled = bounds[1:] > bounds[:-1]
    data = np.delete(np.frombuffer(data or b"", np.uint8)[: bounds[-1]], bounds[:-1][filled])
    bounds = bounds - np.r_[0, np.cumsum(filled)]
    whole = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    try:
        return whole.cast(pa.string())
    except pa.ArrowInvalid:  # ids that no text was encoded to
        return pa.array([x.decode("utf-8", "replace") for x in whole.to_pylist()], pa.string())
