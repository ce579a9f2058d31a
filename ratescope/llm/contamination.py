"""Benchmark items in training texts, copied or edited.

Seeds are all runs of three words of the items, common ones too: an edit may have spared just those. Where a document
has a seed and enough of the item's words around it, Smith-Waterman alignment (1981) of the item with the text there
tells how much of the item the text holds, words changed, added or left out included. A copy without three words in a
row as in the item isn't found.

Items are sought in every document, in blocks of a documented size, so that what each task is given stays bounded.
Their words are compared in lower case without punctuation.

Defined results: null and empty texts hold no item; items of fewer than three words are left out, since they
occur by chance; repeated items are each reported; empty tables give an empty result. Other columns play no part.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.words import MARKS, Words, hash_words, slices

SEED = 3
FOUND = "doc_id long, item_id long, score double, first_word long, end_word long"


def _words(texts: list[str]) -> Words:
    return hash_words([t.lower() for t in texts], MARKS)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: its score (1: the whole item, unchanged) and its end in the text.
    A match adds 2; a changed, added or missing word takes 1."""
    best, end, place = 0.0, 0, np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1)
    for word in item:
        new = np.maximum(row - 1, 0)
        new[1:] = np.maximum(new[1:], row[:-1] + np.where(text == word, 2, -1))
        row = np.maximum.accumulate(new + place) - place  # words added in the text
        if row.max() > best:
            best, end = float(row.max()), int(row.argmax())
    return best / (2 * len(item)), end


class Items:
    """A block of benchmark items and where their seeds stand."""

    def __init__(self, ids: list[int], texts: list[str]):
        words = _words(texts)
        self.ids = ids
        self.words = [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
        keys, whole = words.shingles(SEED)
        at = np.flatnonzero(whole)
        order = at[np.argsort(keys[at], kind="stable")]
        self.seeds, self.item, self.place = keys[order], words.owner()[order], order - words.first[words.owner()[order]]

    def hits(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The words at which a seed begins, and its first row among the seeds."""
        if not len(self.seeds):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        keys, whole = words.shingles(SEED)
        row = np.minimum(np.searchsorted(self.seeds, keys), len(self.seeds) - 1)
        at = np.flatnonzero((self.seeds[row] == keys) & whole)
        return at, row[at]

    def search(self, words: Words, least: float) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, item, score, first word, end) of the best alignment of each item with each text that holds at least
        ``least`` of it."""
        starts, at, row = defaultdict(set), *self.hits(words)
        shared = np.searchsorted(self.seeds, self.seeds[row], "right") - row  # items may share a seed
        rows = np.repeat(row, shared) + np.arange(shared.sum()) - np.repeat(np.cumsum(shared) - shared, shared)
        owner = np.repeat(np.searchsorted(words.first, at, "right") - 1, shared)
        for text, item, start in zip(owner.tolist(), self.item[rows].tolist(), (np.repeat(at, shared) - self.place[rows]).tolist()):
            starts[text, item].add(start)
        for (text, item), found in starts.items():
            low, high, sought = int(words.first[text]), int(words.first[text + 1]), self.words[item]
            room, best, searched = len(sought) // 2 + 2, (0.0, 0, 0), -np.inf
            for start in sorted(found):
                if start <= searched:
                    continue
                searched = start + room // 2  # seeds of one copy, shifted by added or missing words
                a, b = max(low, start - room), min(high, start + len(sought) + 2 * room)
                if np.isin(sought, words.hashes[a:b]).mean() < least:  # no alignment scores higher than this share
                    continue
                score, end = align(sought, words.hashes[a:b])
                if score > best[0]:
                    back = align(sought[::-1], words.hashes[a : a + end][::-1])[1]
                    best = (score, a + end - back - low, a + end - low)
            if best[0] >= least:
                yield text, item, *best


def item_blocks(benchmark: DataFrame, block: int = 20_000) -> Iterator[Items]:
    """The benchmark in blocks of about ``block`` items."""
    known = benchmark.filter("text IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), "text")
    blocks = -(-known.count() // block)
    for k in range(blocks):
        part = known.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toPandas()
        yield Items(part["item_id"].tolist(), part["text"].tolist())


def find_contamination(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.5, block: int = 20_000) -> DataFrame:
    """doc_id, item_id, score, first_word and end_word of every item that a document holds at least ``least`` of.

    ``block``: how many items are sought in one pass over the documents.
    """

    def search(items: Items) -> DataFrame:
        def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in slices(frames, "text"):
                ids = frame["doc_id"].tolist()
                found = items.search(_words(frame["text"].tolist()), least)
                rows = [(ids[text], items.ids[item], *rest) for text, item, *rest in found]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "first_word", "end_word"])

        return docs.select("doc_id", "text").mapInPandas(run, FOUND)

    none = docs.sparkSession.createDataFrame([], FOUND)
    return reduce(DataFrame.unionByName, map(search, item_blocks(benchmark, block)), none)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, least: float = 0.5) -> DataFrame:
    """The documents that hold no benchmark item, with their columns."""

    def holder(items: Items):
        @F.pandas_udf("boolean")
        def holds(texts: pd.Series) -> pd.Series:
            out = np.zeros(len(texts), bool)
            frame = pd.DataFrame({"text": texts, "row": np.arange(len(texts))})
            for part in slices(iter([frame]), "text"):
                rows = part["row"].to_numpy()
                out[[rows[text] for text, *_ in items.search(_words(part["text"].tolist()), least)]] = True
            return pd.Series(out)

        return holds

    clean = docs
    for items in item_blocks(benchmark):
        clean = clean.filter(~holder(items)("text"))
    return clean


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, whole or edited, and where."""
    return find_contamination(*(spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark")))
