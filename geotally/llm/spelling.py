"""Spelling variants: words that differ by one letter, found by permuterm rotations.

A word gets an end mark, and all its rotations are sorted.  Turned so that the
edited letter comes last, a word and its neighbour begin alike: two words that
differ in one letter share all but the last letter of a rotation, and a word
without the letter is that common part itself.  Every group of rotations with
one such part holds a few words at most, one for each letter, so a single scan
of the sorted groups finds all neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotally.session import checkpoint

#: Ends a word; no letter, so it belongs to none.
END = "$"
MOST_WORDS = 400_000


def letters() -> bytes:
    """Table for Latin-1 bytes: A-Z become a-z, all but letters from A to z and from U+00C0 on a space."""
    letter = lambda x: x >= 0xC0 or chr(x).isascii() and chr(x).isalpha()
    return bytes(range(256)).lower().translate(bytes(x if letter(x) else 32 for x in range(256)))


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 5) -> DataFrame:
    """``(word, n)``: occurrences of every word of so many letters or more."""
    table = letters()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if len(w) >= least_letters}
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in kept], pa.string()),
                                               pa.array(kept.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"].to_pylist():
                # one byte for each character; those outside Latin-1 become a question mark
                counts.update((text or "").encode("latin-1", "replace").translate(table).split())
                if len(counts) >= MOST_WORDS:
                    yield counted()
        yield counted()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(work, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for words with neighbours in ``words(word, n)``.

    ``best`` holds ``(-n, word)`` of the most frequent neighbour, if that is more
    frequent than the word.
    """
    turned = words.select("n", F.explode(F.expr(
        f"transform(sequence(0, length(word)), i -> concat(substring(word, i + 1), '{END}', left(word, i)))")).alias("turn"))
    # a rotation as it is, and without its last letter, which is the one that may differ
    parts = turned.select("n", F.explode(F.expr(
        f"""if(endswith(turn, '{END}'), array(struct(turn AS part, '' AS letter)),
               array(struct(turn AS part, '' AS letter), struct(left(turn, length(turn) - 1) AS part, right(turn, 1) AS letter)))"""
    )).alias("x")).select("n", "x.part", "x.letter")
    shared = Window.partitionBy("part")
    whole = F.col("letter") == ""
    # of equal letters in a row only the first counts as the missing one
    shorter = ~whole & ~F.endswith("part", "letter")
    word = F.concat(F.substring_index("part", END, -1), "letter", F.substring_index("part", END, 1))
    members = parts.select("part", "n", whole.alias("whole"), shorter.alias("shorter"), word.alias("word"))
    members = members.select(
        "word", "whole", "shorter", F.count("*").over(shared).alias("all"), F.count_if("whole").over(shared).alias("wholes"),
        F.count_if("shorter").over(shared).alias("shorters"), F.min(F.struct((-F.col("n")).alias("n"), "word")).over(shared).alias("best"))
    near = F.when(F.col("whole"), F.col("shorters")).otherwise(
        F.col("all") - F.col("wholes") - 1 + F.when(F.col("shorter"), F.col("wholes")).otherwise(0))
    return members.where("all > 1").groupBy("word").agg(
        F.sum(near).alias("n_near"), F.min(F.when(F.col("best.word") != F.col("word"), F.col("best"))).alias("best"))


def last_of_chains(links: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``links(word, root)`` ends, in a round for each doubling of the longest chain."""
    links = links.transform(checkpoint)
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.select("word", "root").join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).transform(checkpoint)
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(docs: DataFrame, text_col: str = "text", least_letters: int = 5, least_rows: int = 3,
                      ratio: int = 2) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of the texts.

    Words are runs of letters of the Latin-1 character set, A-Z in lower case,
    with ``least_letters`` letters and ``least_rows`` occurrences at least.
    ``n_near`` words differ from one by a single inserted, deleted or replaced
    letter.  The most frequent of these is its ``form`` if it occurs ``ratio``
    times as often, ties going to the smaller word; otherwise there is none.
    ``root`` is the last word that forms lead to, or the word itself.  Null and
    empty texts hold no word; repeated rows count each; other columns are not read.
    """
    words = count_words(docs, text_col, least_letters).where(F.col("n") >= least_rows).transform(checkpoint)
    clear = -F.col("best.n") >= ratio * F.col("n")
    forms = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.word")).alias("form"),
        F.when(clear, -F.col("best.n")).alias("form_n")).transform(checkpoint)
    roots = last_of_chains(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
