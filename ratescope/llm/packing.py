"""Best-two-fit packing of token ids into training sequences of a fixed length.

A sequence is filled greedily with the longest pieces that fit. Then, while it has a gap, its smallest
piece gives way to the two unpacked pieces that fit the widened gap most tightly (Friesen and Langston,
1991). Which pieces share a sequence depends on their lengths alone, and there are at most as many
lengths as a sequence has places. The plan is therefore made from the count of each length: a filling is
used as often as its lengths last, so planning takes the same small effort however many documents there
are. Each piece then finds its place by its rank among the pieces of its length.

Defined results: a null or empty text is one piece with the end id; equal rows are packed as separate
documents; an empty table gives an empty result. Other columns of the documents play no part.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.staging import stage
from ratescope.llm.tokens import END, encoder, vocabulary_file
from ratescope.llm.words import slices

_PIECES = "doc_id long, piece int, start long, length int, part int, local_rank long, ids binary"


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: only the first may be shorter than the capacity."""
    first = length if length <= capacity else (length - 1) % capacity + 1
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def token_pieces(docs: DataFrame, capacity: int, vocabulary: str) -> DataFrame:
    """Pieces with their ids; part and local_rank number the pieces of equal length within a task."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for frame in slices(frames, "text", 1_000_000):
            rows = []
            for doc, ids in zip(frame["doc_id"], encoder(vocabulary).encode(frame["text"].tolist())):
                ids += END
                for k, (start, n) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc, k, start, n, part, seen[n], ids[4 * start : 4 * (start + n)]))
                    seen[n] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in _PIECES.split(", ")])

    return docs.select("doc_id", "text").mapInPandas(run, _PIECES)


def _tightest(counts: np.ndarray, gap: int, most: int) -> int:
    """The longest length up to ``gap`` and ``most`` that is left, or 0."""
    left = np.flatnonzero(counts[: min(gap, most) + 1])
    return int(left[-1]) if len(left) else 0


def _tightest_two(counts: np.ndarray, gap: int) -> tuple[int, int] | None:
    """The two lengths left that fill ``gap`` most tightly."""
    left = np.flatnonzero(counts[: max(gap, 0)])
    if not len(left):
        return None
    other = np.searchsorted(left, gap - left, "right") - 1  # the longest partner of each length
    twin = (other >= 0) & (left[other] == left) & (counts[left] < 2)
    other = np.where(twin, other - 1, other)
    total = np.where(other >= 0, left + left[other], 0)
    best = int(total.argmax())
    return (int(left[best]), int(left[other[best]])) if total[best] else None


def plan_sequences(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """One row per run of pieces: those of ``length`` with ranks from ``first_rank`` on, ``n`` of them, go to the
    ``n`` sequences from ``sequence`` on, at ``offset``."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    ranks, sequence, runs = np.zeros_like(left), 0, []
    while left.any():
        now, filling, gap = left.copy(), [], capacity
        while length := _tightest(now, gap, capacity):
            filling.append(length)
            now[length] -= 1
            gap -= length
        if gap and len(filling) > 1 and (two := _tightest_two(now, gap + filling[-1])) and sum(two) > filling[-1]:
            filling[-1:] = two
        need = Counter(filling)
        n = min(int(left[length]) // k for length, k in need.items())
        offset = 0
        for length in filling:
            runs.append((length, int(ranks[length]), n, sequence, offset))
            ranks[length] += n
            left[length] -= n
            offset += length
        sequence += n
    return pd.DataFrame(runs, columns=["length", "first_rank", "n", "sequence", "offset"]).astype("int64")


def pack(docs: DataFrame, *, capacity: int = 2048, vocabulary: str | None = None) -> DataFrame:
    """doc_id, piece, start, length, ids (little-endian unsigned 32-bit), sequence_id and offset of every piece."""
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = stage(token_pieces(docs, capacity, vocabulary or vocabulary_file()), "packing-pieces")
    by_task = stage(pieces.groupBy("length", "part").count(), "packing-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = plan_sequences(counts, capacity)  # at most a few runs per length

    # The rank of a task's first piece of each length, among the tasks.
    first = by_task.selectExpr(
        "length", "part", "sum(count) OVER (PARTITION BY length ORDER BY part) - count AS first_rank"
    )
    key = np.sort(runs["length"].to_numpy() << 44 | runs["first_rank"].to_numpy())
    order = np.argsort(runs["length"].to_numpy() << 44 | runs["first_rank"].to_numpy())
    table = runs.iloc[order][["first_rank", "sequence", "offset"]].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = table[np.searchsorted(key, length.to_numpy(np.int64) << 44 | rank.to_numpy(np.int64), "right") - 1]
        return pd.DataFrame({"sequence_id": row[:, 1] + rank.to_numpy() - row[:, 0], "offset": row[:, 2]})

    return (
        pieces.join(first, ["length", "part"])
        .withColumn("place", place("length", F.col("first_rank") + F.col("local_rank")))
        .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "place.*")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its ids."""
    packed = pack(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
