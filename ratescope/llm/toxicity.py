"""Toxic passages by maximum-scoring segments.

A word, or a beginning that inflected words share, has log-odds of standing in a toxic rather than another
labelled text, with a Dirichlet prior from the frequencies of all labelled words (Monroe, Colaresi and Quinn,
2008), less their uncertainty. Each word scores the strongest of these, less a toll that makes ordinary text
lose. A linear-time scan finds all maximal segments of positive score (Ruzzo and Tompa,
1999). How high the segments of harmless texts reach by chance follows an extreme-value law, which grows with
the logarithm of the text's length (Karlin and Altschul, 1990). Only segments that beat it count, and
what they add up to is turned into a probability on the labelled rows.

Defined results: null and empty texts have no segment and score as such; equal texts score alike; an empty table
gives an empty result. Without labelled rows of both kinds nothing is toxic. Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.words import MARKS, Words, hash_words, mix, slices

BEGINNINGS = (4, 5, 6)  # bytes


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, end, score) of all maximal scoring segments, in order; linear in the number of scores."""
    total = np.concatenate(([0.0], np.cumsum(scores)))
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, last one that starts lower
    for k in np.flatnonzero(scores > 0).tolist():
        first, low, high = k, float(total[k]), float(total[k + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((first, k + 1, low, high, j))
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
    return [(first, end, high - low) for first, end, low, high, _ in found]


def _tokens(texts: list[str]) -> tuple[Words, np.ndarray]:
    """The texts' words, and a row for each with the hashes of the whole word and of its beginnings; 0: too short."""
    words = hash_words([t.lower() for t in texts], MARKS)
    columns, start, length = [words.hashes], np.zeros(len(words.hashes), np.uint64), words.ends - words.starts
    for k in range(max(BEGINNINGS)):
        letter = words.blob[np.minimum(words.starts + k, len(words.blob) - 1)]
        start = mix(start * np.uint64(257) + letter + np.uint64(1))
        if k + 1 in BEGINNINGS:
            columns.append(np.where(length > k + 1, start, np.uint64(0)))
    return words, np.column_stack(columns)


@dataclass
class SegmentScorer:
    """words, scores: hashes, in order, and what each adds to ``toll``, the score of any word; decay: the
    extreme-value law's rate; offset, slope: from evidence to the logit of the probability."""

    words: np.ndarray
    scores: np.ndarray
    toll: float
    decay: float
    offset: float = -20.0
    slope: float = 0.0

    @classmethod
    def learn(cls, counts: pd.DataFrame, *, toll: float = 0.05, certainty: float = 2.0, prior_share: float = 0.5) -> SegmentScorer:
        """counts: word, toxic and harmless, a row per hash with how many labelled texts of each kind use it.
        prior_share: the prior's weight, as a share of the smaller kind's words."""
        counts = counts[counts["word"] != 0].sort_values("word", key=lambda c: c.to_numpy(np.int64).view(np.uint64))
        kinds = counts[["toxic", "harmless"]].to_numpy(float)
        total = kinds.sum(axis=0)
        if not total.all():
            return cls(np.zeros(0, np.uint64), np.zeros(0), toll, 1.0)
        prior = kinds.sum(axis=1) / total.sum() * total.min() * prior_share
        a, b = (kinds + prior[:, None]).T
        odds = np.log(a / (total[0] + prior.sum() - a)) - np.log(b / (total[1] + prior.sum() - b))
        sure = np.sign(odds) * np.maximum(0, np.abs(odds) - certainty * np.sqrt(1 / a + 1 / b))
        # The rate at which a harmless text's chance of a segment falls with its score: the positive root of
        # sum(p * exp(rate * score)) = 1, where p is how often harmless texts use a word.
        share, score, low, high = b / b.sum(), sure - toll, 0.0, 50.0
        for _ in range(60):
            rate = (low + high) / 2
            low, high = (rate, high) if np.log(share @ np.exp(np.minimum(rate * score, 600))) < 0 else (low, rate)
        keep = sure != 0
        return cls(counts["word"].to_numpy(np.int64).view(np.uint64)[keep], sure[keep], toll, max(low, 1e-3))

    def passages(self, texts: list[str]) -> list[list[tuple[int, int, float]]]:
        """(first byte, end, evidence) of every significant passage of each text, in lower case and UTF-8."""
        (words, tokens), out = _tokens(texts), []
        strongest = np.zeros(len(tokens))
        for token in tokens.T if len(self.words) else ():
            at = np.minimum(np.searchsorted(self.words, token), len(self.words) - 1)
            score = np.where(self.words[at] == token, self.scores[at], 0.0)
            strongest = np.where(np.abs(score) > np.abs(strongest), score, strongest)
        scores = strongest - self.toll
        for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
            found = []
            if (strongest[a:b] > 0).any():
                chance = np.log(b - a)
                for first, end, score in maximal_segments(scores[a:b]):
                    if (evidence := self.decay * score - chance) > 0:
                        start = words.text_at[k]
                        found.append((int(words.starts[a + first] - start), int(words.ends[a + end - 1] - start), float(evidence)))
            out.append(found)
        return out

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fit the logit by Newton's method, with a slight pull to zero."""
        if not 0 < toxic.mean() < 1:
            return
        x, w = np.column_stack((np.ones(len(evidence)), np.log1p(evidence))), np.zeros(2)
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (toxic - p) - 1e-2 * w
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
        self.offset, self.slope = map(float, w)

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log1p(evidence))))


def _count_words(texts: DataFrame) -> pd.DataFrame:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            words, tokens = _tokens(frame["text"].tolist())
            each = [np.unique(tokens[a:b]) for a, b in zip(words.first[:-1], words.first[1:])]  # a text counts once
            kind = np.repeat(frame["toxic"].to_numpy(), [len(x) for x in each])
            word, at = np.unique(np.concatenate(each), return_inverse=True)
            toxic = np.bincount(at, kind, len(word)).astype(np.int64)
            yield pd.DataFrame({"word": word.view(np.int64), "toxic": toxic, "harmless": np.bincount(at, minlength=len(word)) - toxic})

    counts = texts.select("text", "toxic").mapInPandas(run, "word long, toxic long, harmless long")
    return counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless")).toPandas()


def find_passages(docs: DataFrame, scorer: SegmentScorer, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns named in ``keep``, passages (array of first, end and evidence) and score of every document."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            found = scorer.passages(frame["text"].tolist())
            score = scorer.probability(np.array([sum(e for *_, e in x) for x in found]))
            passages = [[{"first": a, "end": b, "evidence": e} for a, b, e in x] for x in found]
            yield frame[[*keep]].assign(passages=passages, score=score)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, "text").mapInPandas(
        run, f"{kinds}, passages array<struct<first: int, end: int, evidence: double>>, score double"
    )


def fit_scorer(docs: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000) -> SegmentScorer:
    """Learn from at most ``sample_rows`` labelled rows, chosen by a hash of their ids.

    Three quarters teach the words' scores and the rest, which the words haven't seen, the probability.
    """
    chosen = (
        labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"])  # copies are no evidence
    rows = rows.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(4)))
    scorer = SegmentScorer.learn(_count_words(rows.filter("fold > 0")))
    rest = find_passages(rows.filter("fold = 0"), scorer, ("toxic",)).selectExpr(
        "toxic", "aggregate(passages, 0D, (total, p) -> total + p.evidence) AS evidence"
    ).toPandas()
    if len(rest):
        scorer.calibrate(rest["evidence"].to_numpy(), rest["toxic"].to_numpy(float))
    return scorer


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every fifth id, by its checksum, is held out from learning."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = find_passages(docs, fit_scorer(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )
