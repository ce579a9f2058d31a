"""Which tokens of one vocabulary stand for the same text as which tokens of another.

A text encoded with two vocabularies falls into groups: the shortest stretches after which tokens of both end at the same byte.
Two tokens are linked if they share a group. A pair of ids that is linked in many documents is a good guess when a model's
embeddings or outputs are carried over from one vocabulary to the other.

Tokens, groups, words and texts are rows and columns of sparse matrices. Their products give the tokens that overlap, those that
share a group, and each text's id pairs, for all texts of a batch at once.

Counts of id pairs are needed for every document. The most frequent pairs, up to a fixed number, are sent to all tasks; rarer
ones, which few documents have, are joined.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.staging import stage
from ratescope.llm.tokens import byte_values, encoder, split_words, vocabulary_file
from ratescope.llm.words import slices

PIECES = "piece_bpe_32k.model"
_PAIR = 1 << 16  # an id pair is one number: A id * _PAIR + B id
_SLICE = 100_000  # characters encoded at a time; larger arrays fall out of the processor's caches
_COUNTED = 2_000_000  # distinct pairs after which a task hands on its counts


@dataclass
class Sparse:
    """A matrix of counts by rows, a column standing as often as it counts: the columns of row r are columns[starts[r]:starts[r + 1]]."""

    starts: np.ndarray
    columns: np.ndarray

    def transposed(self, width: int) -> Sparse:
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        order = np.argsort(self.columns, kind="stable")
        return Sparse(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=width))], rows[order])

    def product(self, right: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """Rows and columns of the product's entries: each row takes all columns of the right matrix's rows that it names.
        An entry stands there once for each row that leads to it."""
        lengths = np.diff(right.starts)[self.columns]
        ends = np.cumsum(lengths)
        rows = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(right.starts[self.columns] - (ends - lengths), lengths)
        return rows, right.columns[at]


def groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, from the bytes where the tokens of both vocabularies end."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    return np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """The A token of each overlapping pair. Bytes that no token's end parts share a column."""
    cuts = np.union1d(a_ends, b_ends)
    parts = np.arange(len(cuts))
    a = Sparse(np.r_[0, np.searchsorted(cuts, a_ends) + 1], parts)
    b = Sparse(np.r_[0, np.searchsorted(cuts, b_ends) + 1], parts)
    return a.product(b.transposed(len(cuts)))[0]


def shared_groups(a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The A and the B token of each pair in one group."""
    a = Sparse(np.arange(len(a_group) + 1), a_group)
    b = Sparse(np.arange(len(b_group) + 1), b_group)
    return a.product(b.transposed(int(a_group[-1]) + 1 if len(a_group) else 0))


class Vocabularies:
    """Both encoders, the bytes of their tokens, and the texts that stand for ids in a list of groups."""

    def __init__(self, folder: str):
        from sentencepiece import SentencePieceProcessor

        self._a = encoder(vocabulary_file(folder), names_are_text=True)
        self._b = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
        self.a_bytes = np.array([*byte_values(vocabulary_file(folder)), None], object)[:-1]
        pieces = [self._b.id_to_piece(k) for k in range(self._b.get_piece_size())]
        self.b_bytes = np.array(
            [bytes([int(p[3:-1], 16)]) if self._b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)] + [None], object
        )[:-1]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in table]) for table in (self.a_bytes, self.b_bytes))
        numbers = [str(k) for k in range(max(len(self.a_bytes), len(self.b_bytes)))]
        self.names = np.array([[(mark + n).encode() for n in numbers] for mark in ("", ";", ",", "|")], object)

    def encode(self, words: list[str]) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
        """Ids of each word, and whether they give back its bytes. A word begins with a space, or follows a line feed or is one."""
        a = [np.frombuffer(x, "<u4") for x in self._a.encode(words)]
        # The second vocabulary puts a space before each text. A line feed is a token of its own, so what follows it has none.
        found = self._b.encode([w[1:] if w[0] == " " else "\n" + w for w in words], num_threads=1)
        b = [np.array(ids if w[0] == " " else ids[2:], np.int64) for w, ids in zip(words, found)]
        whole = [
            b"".join(self.a_bytes[x].tolist()) == b"".join(self.b_bytes[y].tolist()) == w.encode("utf-8", "replace") for x, y, w in zip(a, b, words)
        ]
        return a, b, np.array(whole, bool)


@lru_cache(maxsize=1)
def _vocabularies(folder: str) -> Vocabularies:
    """Kept from task to task in each worker process."""
    return Vocabularies(folder)


LINKS = "row long, n_a long, n_b long, n_groups long, n_links long, n_overlaps long, groups_sha256 string, pairs binary, times binary"


def link_words(words: list[str], known: Vocabularies) -> tuple[pd.DataFrame, Sparse]:
    """For each word its numbers of tokens, groups, links and overlaps, its groups as text, and whether both vocabularies can write it;
    then the words' linked id pairs. No token or group reaches from one word into the next."""
    a_ids, b_ids, whole = known.encode(words)
    n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in (a_ids, b_ids))
    n_a, n_b = n_a * whole, n_b * whole
    a, b = (np.concatenate([np.zeros(0, np.int64), *[x for x, good in zip(ids, whole) if good]]).astype(np.int64) for ids in (a_ids, b_ids))
    a_ends, b_ends = np.cumsum(known.a_lengths[a]), np.cumsum(known.b_lengths[b])
    a_group, b_group = groups(a_ends, b_ends)
    word_of = np.repeat(np.arange(len(words)), n_a)
    per_word = lambda tokens: np.bincount(word_of[tokens], minlength=len(words))

    first_a, first_b = (np.r_[True, g[1:] != g[:-1]][: len(g)] for g in (a_group, b_group))
    opens = np.zeros(len(a), bool)
    opens[(np.cumsum(n_a) - n_a)[n_a > 0]] = True
    names = np.empty(len(a) + len(b), object)
    names[np.arange(len(a)) + np.flatnonzero(first_b)[a_group]] = known.names[np.where(opens, 0, np.where(first_a, 1, 2)), a]
    names[np.arange(len(b)) + np.r_[np.flatnonzero(first_a)[1:], len(a)][b_group]] = known.names[np.where(first_b, 3, 2), b]
    names, ends = names.tolist(), np.cumsum(n_a + n_b).tolist()

    of_a, of_b = shared_groups(a_group, b_group)
    n_links = per_word(of_a)
    return pd.DataFrame({
        "n_a": n_a, "n_b": n_b, "n_groups": per_word(first_a), "n_links": n_links, "n_overlaps": per_word(overlaps(a_ends, b_ends)),
        "groups": [b"".join(names[s:e]) for s, e in zip([0, *ends], ends)], "whole": whole,
    }), Sparse(np.r_[0, np.cumsum(n_links)], a[of_a] * _PAIR + b[of_b])


def link_texts(texts: list[str], known: Vocabularies) -> pd.DataFrame:
    """The columns of LINKS but the first. pairs: the text's distinct linked id pairs in order, as unsigned 32-bit numbers; times: how
    often each is linked."""
    numbers: dict[str, int] = {}
    rows = [[numbers.setdefault(w, len(numbers)) for w in split_words(" " + t)] if t else [] for t in texts]
    words, pairs_of = link_words([*numbers], known)
    whole, names = words["whole"].tolist(), words["groups"].tolist()
    rows = [row if all(map(whole.__getitem__, row)) else [] for row in rows]
    lengths = [len(row) for row in rows]
    in_texts = Sparse(np.r_[0, np.cumsum(lengths)].astype(np.int64), np.fromiter(chain.from_iterable(rows), np.int64, sum(lengths)))
    text_of = np.repeat(np.arange(len(texts)), lengths)
    counts = {c: np.bincount(text_of, words[c].to_numpy()[in_texts.columns], len(texts)).astype(np.int64) for c in ("n_a", "n_b", "n_groups", "n_links", "n_overlaps")}

    of_text, pair = in_texts.product(pairs_of)
    linked = np.sort((of_text << 32) + pair)
    new = np.flatnonzero(np.r_[True, linked[1:] != linked[:-1]][: len(linked)])
    times = np.diff(np.r_[new, len(linked)]).astype("<u4")
    cuts = np.searchsorted(linked[new], np.arange(len(texts) + 1) << 32)
    pairs = (linked[new] & 0xFFFFFFFF).astype("<u4")
    return pd.DataFrame(counts | {
        "groups_sha256": [hashlib.sha256(b";".join(map(names.__getitem__, row))).hexdigest() if row else "" for row in rows],
        "pairs": [pairs[s:e].tobytes() for s, e in zip(cuts, cuts[1:])], "times": [times[s:e].tobytes() for s, e in zip(cuts, cuts[1:])],
    })


def _count_pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many of a task's documents hold each pair. A task that meets very many pairs hands on its counts in parts."""
    pairs, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for frame in frames:
        for start in range(0, len(frame), 500):
            met, n = np.unique(np.frombuffer(b"".join(frame["pairs"][start : start + 500]), "<u4"), return_counts=True)
            both, place = np.unique(np.concatenate((pairs, met)), return_inverse=True)
            counts = np.bincount(place, np.concatenate((counts, n)), len(both)).astype(np.int64)
            pairs = both
            if len(pairs) > _COUNTED:
                yield pd.DataFrame({"pair": pairs.astype(np.int64), "n_docs": counts})
                pairs, counts = pairs[:0], counts[:0]
    yield pd.DataFrame({"pair": pairs.astype(np.int64), "n_docs": counts})


def pair_counts(links: DataFrame) -> DataFrame:
    """pair, n_docs: documents in which the pair is linked, and best: whether no pair with the same A id has more."""
    counts = stage(links.select("pairs").mapInPandas(_count_pairs, "pair long, n_docs long").groupBy("pair").agg(F.sum("n_docs").alias("n_docs")), "token-pairs")
    a = F.shiftright("pair", 16)
    most = counts.groupBy(a.alias("a")).agg(F.max("n_docs").alias("most"))  # a row per id of the vocabulary at most
    return counts.join(F.broadcast(most), a == F.col("a")).select("pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def _frequent(counts: DataFrame, limit: int) -> tuple[int, pd.DataFrame]:
    """The least count from which on there are at most ``limit`` pairs, and these pairs. Steps between possible least counts grow with them."""
    step = F.floor(F.log2("n_docs") * 8)
    least, total = 1 << 62, 0
    for row in counts.groupBy(step.alias("step")).agg(F.min("n_docs").alias("least"), F.count(F.lit(1)).alias("n")).orderBy(F.desc("step")).collect():
        total += row["n"]
        if total > limit:
            break
        least = row["least"]
    return least, counts.where(F.col("n_docs") >= least).toPandas().sort_values("pair")


def linked_tokens(docs: DataFrame, folder: str, sent: int = 1_000_000) -> DataFrame:
    """How the tokens of each document's two encodings match.

    ``folder`` holds the vocabulary files. Special tokens' strings count as plain text. A text that is null or empty, or that the second
    vocabulary cannot give back byte for byte, has no tokens: zeros, and an empty digest. A repeated row counts as a further document.
    Without documents there are no rows. Columns other than doc_id and text are ignored.

    ``sent``: id pairs whose counts are sent to all tasks, at most. Columns: doc_id; n_a, n_b, tokens; n_groups; n_links, pairs of tokens
    in one group; n_best, links whose id pair has the highest count of its A id; count_sum, over links, a pair's count being the number of
    documents that hold it; groups_sha256, a digest of all groups; n_overlaps, pairs of tokens that share a byte.
    """
    def encode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _vocabularies(folder)
        for frame in slices(frames, "text", _SLICE):
            yield pd.concat([frame[["doc_id", "row"]].reset_index(drop=True), link_texts(frame["text"].tolist(), known)], axis=1)

    # Row numbers are those of one run; they are written before they are used.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    links = stage(rows.mapInPandas(encode, f"doc_id long, {LINKS}"), "token-links")
    counts = stage(pair_counts(links), "token-pair-counts")
    least, frequent = _frequent(counts, sent)
    table = docs.sparkSession.sparkContext.broadcast((frequent["pair"].to_numpy(np.uint32), frequent["n_docs"].to_numpy(np.int64), frequent["best"].to_numpy(bool)))

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n_docs, best = table.value
        for frame in frames:
            for start in range(0, len(frame), 500):
                part = frame[start : start + 500]
                pairs, times = (np.frombuffer(b"".join(part[c]), "<u4") for c in ("pairs", "times"))
                ends = np.cumsum(part["pairs"].str.len().to_numpy() // 4)
                at = np.minimum(np.searchsorted(known, pairs), max(0, len(known) - 1))
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
                sums = {}
                for name, value in (("n_best", best), ("count_sum", n_docs)):
                    each = np.zeros(len(pairs), np.int64)
                    each[found] = value[at[found]] * times[found].astype(np.int64)
                    sums[name] = np.diff(np.r_[0, np.r_[0, np.cumsum(each)][ends]])
                rare = np.flatnonzero(~found)
                cuts = np.searchsorted(rare, np.r_[0, ends])
                packed = (pairs[rare].astype(np.int64) << 24) + np.minimum(times[rare], (1 << 24) - 1)
                yield part[["row"]].assign(**sums, rare=[packed[s:e] for s, e in zip(cuts, cuts[1:])])

    sums = stage(links.select("row", "pairs", "times").mapInPandas(look_up, "row long, n_best long, count_sum long, rare array<long>"), "token-link-sums")
    times = F.col("rare") % (1 << 24)
    rare = (
        sums.select("row", F.explode("rare").alias("rare"))
        .select("row", F.shiftright("rare", 24).alias("pair"), times.alias("times"))
        .join(counts.where(F.col("n_docs") < least), "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("n_docs") * F.col("times")).alias("rare_sum"))
    )
    add = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return links.drop("pairs", "times").join(sums.drop("rare"), "row").join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", add("n_best", "rare_best"), add("count_sum", "rare_sum"), "groups_sha256", "n_overlaps"
    )


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Token links of every document, with the vocabularies in the folder that TOKENIZER_DIR names."""
    return linked_tokens(spark.read.parquet(f"{folder}/documents.parquet"), os.environ["TOKENIZER_DIR"])
