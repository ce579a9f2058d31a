"""Near-duplicate documents by order min-hash.

A text is its runs of five words, each labelled with how often it occurred before. Under each of several hash
functions a document keeps its few smallest runs, in the order in which the text has them (Marçais, DeBlasio,
Pandey and Kingsford, 2019). Texts that differ by few edits agree on some of these sketches; texts with the same
runs in another order don't. A banded alignment of the words then decides: copies are texts of which at least 0.8 of
the longer one's words stand in the other, in the same order.

Large groups: exact copies are merged first, by a hash of their words. Documents that agree on a sketch are compared
with the smallest id among them, which links most of a group with few comparisons. What is then still in different
classes is compared with each other if it has one of its rarest words in common, as alike texts must: a template that
many texts share makes no pairs of them. No pair is left out for the size of its group.

Defined results: words are compared in lower case without punctuation; texts without words are copies of each other;
texts of fewer than five words are copies only if their words are equal; an empty table gives an empty result. A
document without an id has no class and is kept by ``keep_first_copies``; of rows with one id, one is kept. Other columns
play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.staging import stage
from ratescope.llm.words import MARKS, hash_words, mix, occurrences, slices

RUN, SKETCHES, SMALLEST, ALIKE = 5, 20, 2, 0.8
#: Words are counted in this many bins, whatever the number of different words.
BINS = 1 << 18
#: How often buckets are searched by a leader before their remaining pairs are; it changes the work, not the result.
TURNS = 3
_HASHES = mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)


def labelled_runs(texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Each text's hashed words, and its hashed runs of five words, labelled with their occurrence."""
    words = hash_words([t.lower() for t in texts], MARKS)
    keys, whole = words.shingles(RUN)
    owner = words.owner()
    again = occurrences(mix(keys + owner.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    runs = mix(keys + again.astype(np.uint64))
    spans = list(zip(words.first[:-1], words.first[1:]))
    return [words.hashes[a:b] for a, b in spans], [runs[a:b][whole[a:b]] for a, b in spans]


def sketch(runs: np.ndarray) -> list[int]:
    """For each hash function, one value for the smallest runs in text order; none for a text without runs."""
    out: list[int] = []
    size = min(SMALLEST, len(runs))
    for hashes in np.array_split(_HASHES, min(SKETCHES, 1 + len(runs) * SKETCHES // 2_000_000)) if size else ():
        table = runs * hashes[:, None]
        places = np.sort(np.argpartition(table, size - 1, axis=1)[:, :size], axis=1)
        value = np.zeros(len(hashes), np.uint64)
        for k in range(size):
            value = mix(value * np.uint64(3) + runs[places[:, k]])
        out += value.view(np.int64).tolist()
    return out


def words_in_order(a: list[int], b: list[int], band: int) -> int:
    """How many words an alignment pairs in order, if partners lie at most ``band`` places apart.

    The row of the alignment's table is one integer, in which a cleared bit is a word of ``a`` that makes the longest
    common sequence longer (Hyyrö, 2004). Only the part of ``a`` within reach of the next words of ``b`` is held.
    """
    step = max(band, 64)
    low = high = found = row = 0
    for at in range(0, len(b), step):
        start, stop = min(max(at - band, 0), len(a)), min(at + step + band, len(a))
        row |= ((1 << (stop - high)) - 1) << (high - low)
        left = start - low
        found += left - (row & ((1 << left) - 1)).bit_count()
        row, low, high = row >> left, start, stop
        places: dict[int, int] = {}
        for k, word in enumerate(a[low:high]):
            places[word] = places.get(word, 0) | 1 << k
        whole = (1 << (high - low)) - 1
        for word in b[at : at + step]:
            if met := row & places.get(word, 0):
                row = ((row + met) | (row - met)) & whole
    return found + high - low - row.bit_count()


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether enough of the longer text's words stand in the other in the same order."""
    longer = max(len(a), len(b))
    need = math.ceil(ALIKE * longer - 1e-9)
    if min(len(a), len(b)) < need:
        return False
    a, b = a.tolist(), b.tolist()
    if len(a) - len(set(a).difference(b)) < need:
        return False
    # At most longer - need words of either text have no partner, so partners are no further apart.
    return words_in_order(a, b, longer - need) >= need


def sketch_documents(docs: DataFrame) -> DataFrame:
    """key: a hash of all words; n: their number; words: four bytes of each one's hash."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text"):
            words, runs = labelled_runs(frame["text"].tolist())
            keys = [blake2b(w.tobytes(), digest_size=16).digest() for w in words]
            short = [w.astype("<u4").tobytes() for w in words]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "key": keys, "n": [len(w) for w in words], "sketches": [sketch(r) for r in runs], "words": short})

    known = docs.filter("doc_id is not null").select("doc_id", "text")
    return known.mapInPandas(run, "doc_id long, key binary, n long, sketches array<long>, words binary")


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs of leader and doc_id whose texts are alike."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            same = [alike(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")) for a, b in zip(frame["a"], frame["b"])]
            yield frame.loc[np.array(same, bool), ["leader", "doc_id"]]

    a = texts.select(F.col("doc_id").alias("leader"), F.col("n").alias("a_n"), F.col("words").alias("a"))
    b = texts.select("doc_id", "n", F.col("words").alias("b"))
    # Joined by doc_id last, so that the many documents of one leader are compared in many tasks.
    met = pairs.join(a, "leader").join(b, "doc_id").filter(_near_length("n", "a_n"))
    return met.select("leader", "doc_id", "a", "b").mapInPandas(run, "leader long, doc_id long")


def _near_length(a: str, b: str) -> F.Column:
    return F.least(a, b) >= ALIKE * F.greatest(a, b) - 1e-9


def similar_pairs(texts: DataFrame) -> DataFrame:
    """leader and doc_id of documents that are alike, enough of them to link all that are; texts: one sketched row for
    each different text."""
    entries = texts.select("doc_id", "n", F.posexplode("sketches").alias("band", "value"))
    entries = entries.select("doc_id", "n", F.xxhash64("band", "value").alias("bucket"))
    shared = entries.groupBy("bucket").count().filter("count > 1")
    entries = stage(entries.join(shared.select("bucket"), "bucket"), "copies-entries")
    # Most texts share no sketch; only the others are shuffled for each comparison.
    texts = stage(texts.select("doc_id", "n", "words").join(entries.select("doc_id").distinct(), "doc_id", "left_semi"), "copies-candidates")
    led = _led(entries, F.col("doc_id"))
    # Most copies are linked by one comparison each, with the smallest of their leaders.
    links = stage(_alike(led.groupBy("doc_id").agg(F.min("leader").alias("leader")), texts), "copies-links")
    for turn in range(1, TURNS + 1):
        links = links.unionByName(stage(_alike(_apart(led, connected_classes(links)), texts), "copies-links"))
        # Another leader for each bucket reaches copies that are too far from the last one.
        led = _led(entries, F.xxhash64("doc_id", F.lit(turn)))
    return links.unionByName(stage(_alike(_open_pairs(entries, texts, connected_classes(links)), texts), "copies-links"))


def _led(entries: DataFrame, rank: F.Column) -> DataFrame:
    """Every document with the first of each of its buckets by ``rank``, once."""
    leaders = entries.groupBy("bucket").agg(F.min_by("doc_id", rank).alias("leader"))
    return entries.join(leaders, "bucket").filter("leader <> doc_id").select("leader", "doc_id").distinct()


def _apart(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs of leader and doc_id that are in different classes."""
    of = lambda name: classes.select(F.col("doc_id").alias(name), F.col("class_id").alias(f"{name}_class"))
    named = pairs.join(of("doc_id"), "doc_id", "left").join(of("leader"), "leader", "left")
    return named.filter(F.coalesce("doc_id_class", "doc_id") != F.coalesce("leader_class", "leader")).select("leader", "doc_id")


def _open_pairs(entries: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """leader and doc_id of the pairs in different classes that share one of their rarest words, among the documents of
    buckets with several classes."""
    members = entries.join(classes, "doc_id", "left").select("bucket", "doc_id", "n", F.coalesce("class_id", "doc_id").alias("class"))
    open_ = members.groupBy("bucket").agg(F.min("class").alias("least"), F.max("class").alias("most")).filter("least < most")
    members = stage(members.join(open_.select("bucket"), "bucket"), "copies-open")
    rare = stage(rarest_words(texts.join(members.select("doc_id").distinct(), "doc_id")), "copies-rare")
    # A document is in many buckets of one group, so its words are keyed once, without the bucket.
    keyed = members.select("doc_id", "n", "class").distinct().join(rare, "doc_id").select("doc_id", "n", "class", F.explode("rare").alias("word"))
    a = keyed.select("word", *(F.col(c).alias(f"a_{c}") for c in ("doc_id", "n", "class")))
    met = a.join(keyed, "word").filter((F.col("a_class") < F.col("class")) & _near_length("n", "a_n"))
    return met.select(F.col("a_doc_id").alias("leader"), "doc_id").distinct()


def _labelled_words(words: bytes) -> np.ndarray:
    """Each word's hash, labelled with its occurrence: no two are equal."""
    hashes = np.frombuffer(words, "<u4").astype(np.uint64)
    return mix(hashes + (occurrences(hashes).astype(np.uint64) << np.uint64(32)))


def rarest_words(texts: DataFrame) -> DataFrame:
    """doc_id and rare: so many of a text's rarest words that any text alike has one of them among its own.

    Words are ranked by the count of their bin and then by their hash, which is the same order for all texts.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BINS, np.int64)
        for frame in frames:
            bins = np.concatenate([_labelled_words(w) % np.uint64(BINS) for w in frame["words"]] or [np.zeros(0, np.uint64)])
            total += np.bincount(bins.astype(np.int64), minlength=BINS)
        yield pd.DataFrame({"bin": np.flatnonzero(total), "n": total[total > 0]})

    table = texts.select("words").mapInPandas(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(BINS, np.int64)
    counts[table["bin"].to_numpy(np.int64)] = table["n"]

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rare = []
            for words in map(_labelled_words, frame["words"]):
                order = np.lexsort((words, counts[words % np.uint64(BINS)]))
                rare.append(words[order[: len(words) - math.ceil(ALIKE * len(words) - 1e-9) + 1]].view(np.int64))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "rare": rare})

    return texts.select("doc_id", "words").mapInPandas(pick, "doc_id long, rare array<long>")


def connected_classes(links: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest id that a document is linked with, directly or not."""
    both = links.select(F.col("leader").alias("a"), F.col("doc_id").alias("b"))
    both = stage(both.union(both.select("b", "a")), "classes-links")
    classes = stage(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.col("doc_id")).alias("class_id")), "classes")
    while True:
        near = both.join(classes, both["b"] == classes["doc_id"]).groupBy(F.col("a").alias("doc_id")).agg(F.min("class_id").alias("near"))
        lower = classes.join(near, "doc_id").select("doc_id", F.col("class_id").alias("old"), F.least("class_id", "near").alias("class_id"))
        # A class's own smallest id may have moved on in the meantime.
        heads = lower.select(F.col("doc_id").alias("class_id"), F.col("class_id").alias("head"))
        new = stage(lower.join(heads, "class_id").select("doc_id", "old", F.least("class_id", "head").alias("class_id")), "classes")
        classes = new.select("doc_id", "class_id")
        if new.filter("old <> class_id").isEmpty():
            return classes


def copy_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id of every document; a class is named after its smallest doc_id."""
    sketched = stage(sketch_documents(docs), "copies-sketches")
    first = stage(sketched.groupBy("key").agg(F.min("doc_id").alias("first"), F.max(F.size("sketches")).alias("size")), "copies-first")
    # An id may stand for several texts; one is chosen by its key, so that words are shuffled once.
    chosen = first.filter("size > 0").groupBy(F.col("first").alias("doc_id")).agg(F.min("key").alias("key"))
    different = stage(sketched.join(chosen, ["doc_id", "key"]).dropDuplicates(["doc_id", "key"]).drop("key"), "copies-texts")
    classes = connected_classes(similar_pairs(different)).select(F.col("doc_id").alias("first"), "class_id")
    return (
        sketched.select("doc_id", "key").join(first, "key").join(classes, "first", "left")
        .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "first")).alias("class_id"))
    )


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id, with its columns."""
    first = copy_classes(docs).filter("doc_id = class_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return copy_classes(spark.read.parquet(f"{folder}/documents.parquet"))
