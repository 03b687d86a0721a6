"""Toxic passages: maximum-scoring segments of token log-odds.

Each word, and each stem that words begin with, gets the log-odds of occurring
in toxic rather than clean documents, under a Dirichlet prior, less its
standard error; stems tell new forms of a toxic word.  Only clear and strong
differences count: with many labels even a faint lean is significant, and
would make clean text look toxic.  A linear scan finds every maximal segment of
a text whose words add up to a high score.  Chance alone produces such segments
too, the more the longer a text is; extreme-value statistics say how far a
segment exceeds that, and a logistic curve turns the sum of these excesses into
a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.text import Memo, utf8
from geotally.session import checkpoint

WORD = re.compile(r"[^\W\d_]+")
#: Score of a word without clear log-odds: segments end where toxic words do.
PLAIN = -0.3
#: Letters of the stems that count beside the whole word.
STEMS = (4, 6)
#: Pseudo-documents of the prior, and the log-odds a word needs: in standard errors and at all.
PRIOR, MARGIN, EFFECT = 0.5, 3.0, 2.0
#: Steps of the evidence's logarithm that the logistic curve is fitted on.
EVIDENCE_BINS = 20
#: Share of clean text that is taken as plain at least.
LEAST_PLAIN = 0.05


def words(text: bytes) -> list[str]:
    return WORD.findall(text.decode("utf-8", "replace").lower())


def forms(word: str) -> tuple[str, ...]:
    """The word and its stems; stems end in a hyphen."""
    return word, *(f"{word[:n]}-" for n in STEMS if len(word) >= n)


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a text, in linear time."""
    kept: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, nearest lower one
    total = 0.0
    for i, score in enumerate(scores):
        if score <= 0:
            total += score
            continue
        before, total, start = total, total + score, i
        lower = len(kept) - 1
        while True:
            while lower >= 0 and kept[lower][0] >= before:
                lower = kept[lower][4]
            if lower < 0 or kept[lower][1] >= total:
                break
            before, _, start, _, further = kept[lower]
            del kept[lower:]
            lower = further
        kept.append((before, total, start, i + 1, lower))
    return [(start, end, after - before) for before, after, start, end, _ in kept]


@dataclass(frozen=True)
class ToxicityModel:
    """Word scores, the two extreme-value parameters and the logistic curve."""

    words: dict[str, float] = field(default_factory=dict)
    decay: float = 1.0
    chance: float = 0.0
    slope: float = 0.0
    offset: float = -1.0
    plain: float = PLAIN

    def token_score(self, token: bytes) -> float:
        """Score of a run between white space; its words add up, each with its most telling form."""
        return sum(max((self.words[x] for x in forms(word) if x in self.words), default=self.plain)
                   for word in words(token)) or self.plain

    def memo(self) -> Memo:
        return Memo(self.token_score)

    def segments(self, text: bytes, memo: Memo) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and all maximal segments ``(first word, end, score)``."""
        tokens = text.split()
        scores = np.fromiter(map(memo.__getitem__, tokens), np.float64, len(tokens))
        return len(tokens), segments(scores.tolist()) if len(scores) and scores.max() > 0 else []

    def passages(self, text: bytes, memo: Memo) -> list[tuple[int, int, float]]:
        """Significant passages ``(first word, end, evidence)``: what exceeds chance in a text so long."""
        size, found = self.segments(text, memo)
        by_chance = self.chance + math.log(max(1, size))
        return [(a, b, self.decay * s - by_chance) for a, b, s in found if self.decay * s > by_chance]

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log1p(evidence))))


def word_counts(labelled: DataFrame) -> DataFrame:
    """``(word, toxic, clean)``: documents of either kind that hold a word; an empty word counts all."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kinds = (Counter(), Counter())
            for text, toxic in zip(utf8(batch["text"]), batch["toxic"].to_pylist(), strict=True):
                kinds[toxic].update({"", *(form for word in set(words(text)) for form in forms(word))})
            found = list(kinds[0] | kinds[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.string()), *(pa.array([k[w] for w in found], pa.int64()) for k in kinds[::-1])],
                ["word", "toxic", "clean"])

    counts = labelled.select("text", "toxic").mapInArrow(work, "word string, toxic long, clean long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def chance_decay(scores: np.ndarray, shares: np.ndarray, plain: float) -> float:
    """The positive root of ``sum(share * exp(root * score)) = 1``: how fast high scores get rare in clean text.

    There is one only if clean text scores below zero on average.
    """
    rest = max(LEAST_PLAIN, 1 - shares.sum())
    if float(shares @ scores) + rest * plain >= 0:
        raise ValueError("clean text scores above zero, so no passage could stand out")
    low, high = 0.0, 1.0
    excess = lambda x: float(shares @ np.exp(np.minimum(x * scores, 700)) + rest * math.exp(x * plain) - shares.sum() - rest)
    while excess(high) < 0 and high < 1e4:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def logistic(evidence: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and offset that fit counts of toxic and clean documents by evidence, lightly damped."""
    x, weights = np.stack([evidence, np.ones_like(evidence)]), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-(weights @ x)))
        slack = np.array([0.01, 0.01])
        step = np.linalg.solve((x * ((toxic + clean) * p * (1 - p))) @ x.T + np.diag(slack),
                               x @ (toxic - (toxic + clean) * p) - slack * weights)
        weights = weights + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return max(0.0, float(weights[0])), float(weights[1])


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``labelled(text, toxic)``; rows with a null label are left out.

    The model holds every word with clear and strong log-odds, at most some
    thousands for the labels of tens of thousands of documents, and goes to
    every executor.  Without labels of both kinds nothing tells toxic texts
    apart, and every text gets the same low score.
    """
    labelled = labelled.where("toxic is not null").select("text", (F.col("toxic") != 0).alias("toxic"))
    counts = word_counts(labelled).transform(checkpoint)
    total = counts.where("word = ''").first()
    if total is None or not total["clean"] or not total["toxic"]:
        return ToxicityModel()
    toxic, clean = total["toxic"], total["clean"]
    have, lack = (lambda c: F.col(c) + F.lit(PRIOR)), (lambda c, n: F.lit(n + PRIOR) - F.col(c))
    odds = F.log(have("toxic") / lack("toxic", toxic)) - F.log(have("clean") / lack("clean", clean))
    error = F.sqrt(1 / have("toxic") + 1 / have("clean"))
    clear = (counts.where("word != ''").withColumn("score", F.signum(odds) * (F.abs(odds) - error))
             .where((F.abs(odds) > MARGIN * error) & (F.abs(odds) >= EFFECT)).collect())
    scores = np.array([r["score"] for r in clear])
    shares = np.array([r["clean"] + PRIOR for r in clear]) / max(1, counts.agg(F.sum("clean")).first()[0])
    # few labels may leave so many strong words that plain ones must weigh more
    plain = min(PLAIN, -2 * float(scores @ shares) / max(LEAST_PLAIN, 1 - shares.sum()))
    model = ToxicityModel({r["word"]: r["score"] for r in clear}, chance_decay(scores, shares, plain), plain=plain)

    found = segment_scores(labelled, model).transform(checkpoint)
    model = replace(model, chance=chance_level(found.where("NOT toxic"), model.decay))
    beyond = F.aggregate("scores", F.lit(0.0), lambda total, score: total + F.greatest(
        F.lit(0.0), score * model.decay - model.chance - F.log(F.greatest("size", F.lit(1)))))
    bins = (found.groupBy(F.round(F.log1p(beyond) * EVIDENCE_BINS).alias("bin"))
            .agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).collect())
    evidence, toxic, clean = (np.array([r[i] for r in bins], float) for i in range(3))
    slope, offset = logistic(evidence / EVIDENCE_BINS, toxic, clean)
    return replace(model, slope=slope, offset=offset)


def segment_scores(labelled: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(toxic, size, scores)``: words of each text and the scores of its maximal segments."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = shared.value.memo()
        for batch in batches:
            found = [shared.value.segments(x, memo) for x in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[x[2] for x in own] for _, own in found], pa.list_(pa.float64()))], ["toxic", "size", "scores"])

    return labelled.select("text", "toxic").mapInArrow(work, "toxic boolean, size long, scores array<double>")


def chance_level(clean: DataFrame, decay: float) -> float:
    """Logarithm of how often a word of clean text starts a segment, judged by the higher half of their scores."""
    scores = clean.select(F.explode("scores").alias("score"))
    middle = scores.agg(F.percentile("score", F.lit(0.5))).first()[0] or 0.0
    higher = scores.where(F.col("score") >= middle).count()
    return math.log((higher + PRIOR) / max(1, clean.agg(F.sum("size")).first()[0] or 0)) + decay * middle


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, from its whole text.

    A null or empty text has no toxic passage and gets the lowest score.
    A column named ``score`` is replaced, all others pass through.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = shared.value.memo()
        for batch in batches:
            evidence = [sum(x[2] for x in shared.value.passages(text, memo)) for text in utf8(batch[text_col])]
            yield batch.append_column("score", pa.array(shared.value.probability(np.array(evidence, float))))

    return docs.mapInArrow(work, docs.withColumn("score", F.lit(0.0)).schema)
