"""Token counts without tokens: forward scores shared along a trie of pre-tokens.

How a prefix is best cut doesn't depend on what follows.  Walking the trie of
the different pre-tokens, each prefix is scored once, however many of them
begin with it, and the count at a pre-token's end is stored.  Sorted order is
that walk, with the scores of the current branch on a stack.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.pieces import STEP_BYTES, Pieces, pre_tokens
from geotally.llm.text import WordTable, chunked, utf8


def piece_counts(words: Iterable[str], pieces: Pieces) -> dict[str, int]:
    """Number of pieces in the best cut of each word."""
    scores, longest, unknown = pieces.scores, pieces.longest, pieces.unknown
    out: dict[str, int] = {}
    branch, before = [(0.0, 0)], ""
    for word in sorted(words):
        del branch[len(commonprefix((before, word))) + 1:]
        for end in range(len(branch), len(word) + 1):
            best, count = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and branch[start][0] + score > best:
                    best, count = branch[start][0] + score, branch[start][1] + 1
            if word[end - 1] not in scores and branch[-1][0] + unknown > best:
                best, count = branch[-1][0] + unknown, branch[-1][1] + len(word[end - 1].encode("utf-8", "surrogatepass"))
            branch.append((best, count))
        out[word], before = branch[-1][1], word
    return out


def count_tokens(docs: DataFrame, pieces: Pieces, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of pieces that each whole text is cut into; 0 if null or empty.

    Equals the length of what ``encode_texts`` returns.  A column named
    ``count_col`` is replaced, all others pass through.
    """
    docs = docs.drop(count_col)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordTable(lambda new: piece_counts(new, shared.value))
        for batch in batches:
            texts, counts = utf8(batch[text_col]), []
            for a, b in chunked(texts, STEP_BYTES):
                tokens = [pre_tokens(x) for x in texts[a:b]]
                known.learn({w for x in tokens for w in x})
                counts += [sum(map(known.__getitem__, x)) for x in tokens]
            yield batch.append_column(count_col, pa.array(np.array(counts, np.int64)))

    return docs.mapInArrow(work, docs.withColumn(count_col, F.lit(0).cast("long")).schema)
