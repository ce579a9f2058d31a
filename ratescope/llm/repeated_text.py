"""Passages that an earlier document already has, by longest-previous-factor arrays.

In a suffix array, the earlier text that shares most with a suffix stands at its previous or next entry from an earlier
document (Crochemore and Ilie, 2008). Where the longer of the two matches reaches ``length`` bytes, the bytes are a later
copy and go; the first document with a passage keeps it.

One suffix array over a whole corpus fits no machine. But every string of ``length`` bytes has a smallest hash among its
16-byte grams, its anchor, and equal strings have equal anchors. Runs of strings with the same anchor are cut out as
pieces; pieces whose anchor occurs in one document only can't match and are left out; equal pieces are
merged under their first document; and the pieces of an anchor meet in one block, which gets its own suffix array.

Defined results: texts are compared as UTF-8 bytes, within and across lines; null and empty texts have nothing to remove;
repeats within one document stay; rows with equal doc_id are one document; an empty table gives an empty result.
Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.staging import stage
from ratescope.llm.words import mix, slices

GRAM = 16
_BLOCK = 2_000_000  # bytes of pieces per suffix array
#: Pieces are matched in so many turns, each of which shuffles its share of the anchors; the result is the same for any number.
TURNS = 4


def _join(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, and where each starts."""
    return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])


def anchored_pieces(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """text, anchor, first byte and end of each piece: a run of strings of ``length`` bytes with the same anchor."""
    blob, at = _join(texts)
    n = len(blob) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(2)))
    word = blob.astype(np.uint64)
    for k in (1, 2, 4):
        word = word[:-k] | word[k:] << np.uint64(8 * k)
    least = mix(mix(word[: -GRAM + 8]) + word[GRAM - 8 :])
    span, width = length - GRAM + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: width - span], least[span - width :])
    owner = np.repeat(np.arange(len(texts)), np.diff(at))[:n]
    whole = np.arange(n) + length <= at[owner + 1]
    new = np.concatenate(([True], (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])))
    first = np.flatnonzero(new & whole)
    stop = np.flatnonzero(np.concatenate((new[1:] | ~whole[1:], [True])) & whole)
    return owner[first], least[first], first - at[owner[first]], stop - at[owner[first]] + length


def _names(anchor: np.ndarray) -> np.ndarray:
    """44 bits of each anchor's hash. The upper 12 are its part; a task compares one part at a time. Two anchors with one name only cost a comparison."""
    return (mix(anchor) >> np.uint64(20)).view(np.int64)


def _packed_anchors(length: int):
    """The anchors of many documents, packed into one row for each part."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            text, anchor, _, _ = anchored_pieces([t.encode() for t in frame["text"]], length)
            names = _names(anchor)
            order = np.argsort(names >> 32, kind="stable")
            names, docs = names[order], frame["doc_id"].to_numpy(np.int64)[text[order]]
            part, first = np.unique(names >> 32, return_index=True)
            ends = [*first[1:].tolist(), len(names)]
            low = names.astype("<u4")
            yield pd.DataFrame({
                "part": part,
                "names": [low[a:b].tobytes() for a, b in zip(first.tolist(), ends)],
                "docs": [docs[a:b].tobytes() for a, b in zip(first.tolist(), ends)],
            })

    return run


def _shared_anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For rows sorted by part: doc_id and the name of each of its anchors that another document has too."""

    def solve(rows: list[pd.DataFrame]) -> pd.DataFrame:
        frame = pd.concat(rows)
        low = np.frombuffer(b"".join(frame["names"]), "<u4").astype(np.int64)
        names = np.repeat(frame["part"].to_numpy(np.int64), frame["names"].str.len() // 4) << 32 | low
        docs = np.frombuffer(b"".join(frame["docs"]), np.int64)
        order = np.argsort(names, kind="stable")
        names, docs = names[order], docs[order]
        first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        several = np.minimum.reduceat(docs, first) < np.maximum.reduceat(docs, first)
        keep = np.repeat(several, np.diff([*first, len(names)]))
        return pd.DataFrame({"doc_id": docs[keep], "anchor": names[keep]})

    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        last = frame["part"] == frame["part"].iloc[-1]
        if held and held[-1]["part"].iloc[-1] == frame["part"].iloc[-1]:
            held.append(frame)
            continue
        if held or not last.all():
            yield solve([*held, frame[~last]])
        held = [frame[last]]
    if held:
        yield solve(held)


def suffix_order(texts: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of the suffixes at ``starts``, as far as ``length`` needs, and each one's rank by its first ``length`` bytes."""
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.lib.stride_tricks.sliding_window_view(texts, length)[starts].view(f"S{length}").ravel()
    order = np.argsort(begin, kind="stable")
    begin = begin[order]
    rank = np.empty_like(order)
    rank[order] = np.cumsum(np.concatenate(([True], begin[1:] != begin[:-1])))
    return order, rank


def has_earlier_match(texts: np.ndarray, starts: np.ndarray, document: np.ndarray, length: int) -> np.ndarray:
    """For each suffix at ``starts``, whether its longest previous factor from an earlier document reaches ``length`` bytes.

    Matches that reach it stand next to each other in suffix order. So the nearest earlier document before or after
    an entry, found by jumping over later ones, decides.
    """
    order, rank = suffix_order(texts, starts, length)
    document, rank, found = document[order], rank[order], np.zeros(len(order), bool)
    n = len(order)
    for step in (-1, 1):
        near = np.arange(n) + step
        while True:
            inside = (near >= 0) & (near < n)
            to = np.where(inside, near, 0)
            same = inside & (rank[to] == rank)
            go_on = same & (document[to] >= document)
            if not go_on.any():
                break
            near = np.where(go_on, near[to], near)
        found |= same
    out = np.empty(n, bool)
    out[order] = found
    return out


def _match_blocks(length: int):
    """For pieces sorted by anchor, the strings of each that an earlier document has, as a bitmap."""

    def solve(frame: pd.DataFrame) -> pd.DataFrame:
        blob, at = _join(frame["piece"].tolist())
        document = np.repeat(frame["first"].to_numpy(), np.diff(at))
        # A string that would run into the next piece is none of its document's, so it is not sorted.
        whole = np.flatnonzero(np.arange(len(blob)) + length <= np.repeat(at[1:], np.diff(at)))
        found = np.zeros(len(blob), bool)
        found[whole] = has_earlier_match(blob, whole, document[whole], length)
        return frame[["anchor", "name", "first"]].assign(found=[np.packbits(found[a:b]).tobytes() for a, b in zip(at, at[1:])])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for frame in frames:
            held = pd.concat([held, frame], ignore_index=True)
            while held["piece"].str.len().sum() > _BLOCK and held["anchor"].iloc[0] != held["anchor"].iloc[-1]:
                size = held["piece"].str.len().cumsum()
                ends = np.flatnonzero(held["anchor"].to_numpy()[1:] != held["anchor"].to_numpy()[:-1]) + 1
                cut = int(ends[min(np.searchsorted(size.to_numpy()[ends - 1], _BLOCK), len(ends) - 1)])
                yield solve(held.iloc[:cut])
                held = held.iloc[cut:].reset_index(drop=True)
        if len(held):
            yield solve(held)

    return run


def remove_repeats(docs: DataFrame, *, length: int = 50) -> DataFrame:
    """doc_id, n_bytes, spans (start and end of each removed run of bytes) and kept (the bytes left) of every document."""
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    texts = docs.groupBy("doc_id").agg(F.min(F.coalesce("text", F.lit(""))).alias("text"))

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text", 1_000_000):
            encoded = [t.encode() for t in frame["text"]]
            text, anchor, start, end = anchored_pieces(encoded, length)
            known, names = [set(a) for a in frame["anchors"]], _names(anchor)
            keep = [a in known[t] for t, a in zip(text.tolist(), names.tolist())]
            text, names, start, end = text[keep], names[keep], start[keep], end[keep]
            piece = [encoded[t][a:b] for t, a, b in zip(text.tolist(), start.tolist(), end.tolist())]
            yield pd.DataFrame({"doc_id": frame["doc_id"].to_numpy()[text], "anchor": names, "start": start, "piece": piece})

    packed = docs.filter("doc_id is not null").select("doc_id", "text").mapInPandas(_packed_anchors(length), "part long, names binary, docs binary")
    shared = packed.repartition("part").sortWithinPartitions("part").mapInPandas(_shared_anchors, "doc_id long, anchor long")
    # Staged, so that what was shuffled for it is gone before the texts are shuffled.
    own = stage(shared.groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "repeats-anchors")
    cut = stage(texts.join(own, "doc_id").mapInPandas(pieces, "doc_id long, anchor long, start long, piece binary"), "repeats-pieces")

    def matched_runs(cut: DataFrame) -> DataFrame:
        named = cut.withColumn("name", F.xxhash64("piece"))
        merged = named.groupBy("anchor", "name", "piece").agg(F.min("doc_id").alias("first"))
        matched = merged.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
            _match_blocks(length), "anchor long, name long, first long, found binary"
        )
        # The first document with a piece has lost what the piece's suffixes found; the later ones lose all of it.
        met = named.select("doc_id", "anchor", "name", "start", F.length("piece").alias("size")).join(matched, ["anchor", "name"])
        return met.select("doc_id", "start", "size", F.when(F.col("first") == F.col("doc_id"), F.col("found")).alias("found"))

    runs = [stage(matched_runs(cut.filter(F.col("anchor") % TURNS == turn)), "repeats-runs") for turn in range(TURNS)]
    removed = stage(
        reduce(DataFrame.unionByName, runs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "size", "found")).alias("runs")),
        "repeats-removed",
    )

    def cut_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            rows = []
            for doc, text, runs in zip(frame["doc_id"], frame["text"], frame["runs"]):
                data = np.frombuffer(text.encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for run in runs if runs is not None else ():
                    start, size = run["start"], run["size"]
                    if run["found"] is None:
                        change[start] += 1
                        change[start + size] -= 1
                    else:
                        at = start + np.flatnonzero(np.unpackbits(np.frombuffer(run["found"], np.uint8))[:size])
                        change[at] += 1
                        change[at + length] -= 1
                gone = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
                edge = np.flatnonzero(gone[1:] != gone[:-1])
                spans = [{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()]
                rows.append((doc, len(data), spans, data[~gone[1:-1]].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "spans", "kept"])

    return texts.join(removed, "doc_id", "left").mapInPandas(
        cut_out, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )


def repeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one already has, and the checksum of what is left."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return left.select(
        "doc_id", "n_bytes", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
