"""Quality rules: an isolation forest over the statistics that common text rules use.

The forest learns what good texts look like: random splits, drawn over the usual range of each statistic and twice as far on
both sides, part the labelled good texts. A text that few splits set apart from all of these is an anomaly (Liu, Ting and
Zhou, 2008). The score above which a text is rejected is read off the labelled rows.

Defined results: a null or empty text has zero statistics and fails the base rules; texts with
equal content get equal verdicts; an empty table gives an empty result. Without good labelled rows
the base rules alone decide; with labels of one kind only, no score rejects. Other columns are kept
as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.staging import stage
from ratescope.llm.words import SPACES, hash_words, slices

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shares that the forest splits on; none of them follows the length of a text.
SHARES = ("symbols", "capitals", "digits", "marks", "dup_lines", "repeat_words", "word_length", "distinct_words")
MEASURES = ", ".join([*(f"{c} long" for c in COUNTS), *(f"{s} double" for s in SHARES)])

_CLASSES = np.zeros((3, 256), bool)
_CLASSES[0, ord("A") : ord("Z") + 1] = True
_CLASSES[1, ord("0") : ord("9") + 1] = True
_CLASSES[2, list(b"!?:;\"'()[]{}/\\=+_~^@")] = True


def measure_texts(texts: list[str]) -> pd.DataFrame:
    """The columns of MEASURES, one row per text."""
    words, space = hash_words(texts), SPACES.decode()
    n, owner = words.counts, words.owner()
    key, whole = words.shingles(3)
    at = np.flatnonzero(whole)
    own = key[at] ^ (owner[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))  # windows repeat within one text only
    order = np.argsort(own, kind="stable")
    same = own[order][1:] == own[order][:-1]
    seen = np.zeros(len(own), bool)
    seen[order[1:][same]] = seen[order[:-1][same]] = True
    covered = np.zeros(len(owner) + 2, bool)
    for k in range(3):
        covered[at[seen] + k] = True
    word = words.hashes ^ (owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    distinct = np.bincount(owner[np.unique(word, return_index=True)[1]], minlength=len(texts))

    lines = [[line for line in t.split("\n") if line.strip(space)] for t in texts]
    out = pd.DataFrame(
        {
            "n_words": n,
            "word_chars": [len(t) - sum(map(t.count, space)) for t in texts],
            "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": np.bincount(owner[covered[: len(owner)]], minlength=len(texts)),
        }
    )
    chars, some = np.maximum(out["word_chars"], 1), np.maximum(n, 1)
    out["symbols"] = out["n_symbols"] / chars
    for name, letters in zip(("capitals", "digits", "marks"), _CLASSES, strict=True):
        out[name] = (np.add.reduceat(letters[words.blob], words.text_at[:-1], dtype=np.int64) if texts else 0) / chars
    out["dup_lines"] = out["n_dup_lines"] / np.maximum([len(x) for x in lines], 1)
    out["repeat_words"] = out["n_repeat_words"] / some
    out["word_length"] = out["word_chars"] / some
    out["distinct_words"] = distinct / some ** 0.8  # the share of new words falls as a text goes on
    return out


def measures(text: str) -> F.Column:
    """The statistics of every text, as one struct."""

    @F.pandas_udf(MEASURES)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = [measure_texts(part["text"].tolist()) for part in slices(iter([batch.to_frame("text")]), "text")]
            yield pd.concat(parts, ignore_index=True) if parts else measure_texts([])

    return of(text)


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every text."""
    return docs.select("doc_id", measures("text").alias("of")).select("doc_id", "of.*")


def _usual_path(n: np.ndarray | float) -> np.ndarray:
    """Mean path length of a failed search among n rows."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), n == 2)


@dataclass
class IsolationForest:
    """low, width: the usual range of each statistic. Trees are complete binary heaps: the feature and
    value each node splits on, and a leaf's path."""

    low: np.ndarray
    width: np.ndarray
    features: np.ndarray
    values: np.ndarray
    paths: np.ndarray
    rows: int

    @classmethod
    def fit(cls, good: np.ndarray, trees: int = 200, rows: int = 256, seed: int = 7) -> IsolationForest:
        """good: one row of statistics per good text."""
        rng, rows = np.random.default_rng(seed), min(rows, len(good))
        low, high = np.quantile(good, (0.001, 0.999), axis=0)
        width = np.maximum(high - low, 0.01)
        good = (good - low) / width
        depth = math.ceil(math.log2(max(rows, 2))) + 2  # some splits fall where no good text is
        features = np.zeros((trees, 2 ** (depth + 1) - 1), np.int32)
        values = np.full(features.shape, np.inf)  # a leaf sends every row on to its left, down to the last level
        paths = np.zeros(features.shape)
        for t in range(trees):
            space = np.tile([[-2.0], [3.0]], good.shape[1])
            todo = [(0, 0, good[rng.choice(len(good), rows, replace=False)], space)]
            while todo:
                node, level, x, space = todo.pop()
                if level == depth or len(x) < 2:
                    last = node
                    for _ in range(depth - level):
                        last = 2 * last + 1
                    paths[t, last] = level + _usual_path(len(x))
                    continue
                f = rng.integers(good.shape[1])
                value = rng.uniform(*space[:, f])
                features[t, node], values[t, node] = f, value
                below, above, right = space.copy(), space.copy(), x[:, f] > value
                below[1, f] = above[0, f] = value
                todo += [(2 * node + 1, level + 1, x[~right], below), (2 * node + 2, level + 1, x[right], above)]
        return cls(low, width, features, values, paths, rows)

    def score(self, x: np.ndarray) -> np.ndarray:
        """0 to 1; the higher, the fewer splits set a row apart."""
        x = (x - self.low) / self.width
        total, depth = np.zeros(len(x)), int(math.log2(self.features.shape[1] + 1)) - 1
        for features, values, paths in zip(self.features, self.values, self.paths, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[np.arange(len(x)), features[node]] > values[node])
            total += paths[node]
        return 2.0 ** (-total / len(self.features) / max(float(_usual_path(self.rows)), 1.0))


def base_failed() -> F.Column:
    """Too few words, or over half of them in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _with_score(measured: DataFrame, forest: IsolationForest | None) -> DataFrame:
    if forest is None:
        return measured.withColumn("anomaly", F.lit(0.0))

    @F.pandas_udf("double")
    def score(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.score(np.column_stack(columns)))

    return measured.withColumn("anomaly", score(*SHARES))


def _threshold(scored: DataFrame, false_share: float) -> float:
    """The score that best separates bad from good labelled rows while it rejects at most ``false_share`` of
    the good ones. Counts over all labelled rows reach the driver in a thousand bins."""
    bins = scored.groupBy(F.floor(F.col("anomaly") * 1000).alias("bin")).agg(
        F.sum(F.col("quality")).alias("good"), F.sum(1 - F.col("quality")).alias("bad")
    )
    table = bins.toPandas().astype("int64").set_index("bin").reindex(range(1002), fill_value=0)[::-1].cumsum()[::-1]
    good, bad = (table[c] / max(table[c].max(), 1) for c in ("good", "bad"))
    gain = (bad - good).where(good <= false_share, -1.0)
    return float(gain.idxmax()) / 1000 if table["bad"].max() and table["good"].max() and gain.max() > 0 else 1.01


@dataclass
class QualityJudge:
    """forest: None if there were no good labelled rows; most: the anomaly from which on a text is rejected."""

    forest: IsolationForest | None
    most: float

    @classmethod
    def fit(
        cls, measured: DataFrame, labels: DataFrame, *, sample_rows: int = 20_000, trees: int = 200, false_share: float = 0.002
    ) -> QualityJudge:
        """measured: doc_id and the statistics; labels: doc_id and quality (1 good, 0 bad).

        The forest is fitted on at most ``sample_rows`` labelled rows, chosen by a hash of their ids; the
        threshold covers all of them.
        """
        known = (
            labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("long").alias("quality"))
            .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        )
        known = measured.join(known, "doc_id").filter(~base_failed())
        sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows).select("quality", *SHARES).toPandas()
        good = sample["quality"].to_numpy() == 1
        forest = IsolationForest.fit(sample.loc[good, [*SHARES]].to_numpy(float), trees) if good.any() else None
        return cls(forest, _threshold(_with_score(known, forest), false_share))

    def judge(self, measured: DataFrame) -> DataFrame:
        """Adds anomaly, base_failed and kept to rows with the statistics."""
        return _with_score(measured, self.forest).withColumns(
            {"base_failed": base_failed(), "kept": ~base_failed() & (F.col("anomaly") < self.most)}
        )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their columns; the texts themselves are never shuffled."""
    # Stored beside their statistics, so that texts are measured once and only texts go through Python.
    held = stage(docs.select(F.struct(*docs.columns).alias("row"), measures("text").alias("of")), "quality-documents")
    judge = QualityJudge.fit(held.select("row.doc_id", "of.*"), labels)
    return judge.judge(held.select("row", "of.*")).filter("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: base rules first, then the anomaly of their statistics."""
    measured = stage(measure(spark.read.parquet(f"{folder}/documents.parquet")), "quality-measures")
    judged = QualityJudge.fit(measured, spark.read.parquet(f"{folder}/labels.parquet")).judge(measured)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "anomaly")
