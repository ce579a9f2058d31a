"""Token files: ids ranked by frequency, in a byte-aligned variable-length code.

The more frequent an id is over the whole corpus, the smaller its rank, and most ranks then take one
byte. As in Stream VByte (Lemire, Kurz and Rupp, 2018), the lengths stand apart from the values: one
control byte holds the lengths, 1 to 4 bytes each, of four values. A control byte therefore tells where
all bytes of its four values lie, and decoding is a lookup in a table of 256 rows.

Layout of a folder of token files, written through Spark's committer, so that tasks that run again leave
no half-written files:

* ``ids``: one row per document in ascending doc_id order, file after file (``shard`` is the file's place);
  ``n_tokens``, ``control`` and ``data`` hold its coded ranks;
* ``ranks``: the id of every rank.

Defined results: a null or empty text has the end id alone; rows with equal doc_id stay next to each other;
an empty table gives files without rows. Other columns of the documents play no part.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratescope.llm.staging import stage
from ratescope.llm.tokens import END, encoder, id_type, vocabulary_file
from ratescope.llm.words import slices
from ratescope.runtime import work_dir

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_STARTS = np.cumsum(_LENGTHS, axis=1) - _LENGTHS
_BYTE = np.arange(4)
#: For each control byte, where the 16 bytes of its four 32-bit values come from, and which of them exist.
_SOURCE = np.where(_BYTE < _LENGTHS[:, :, None], _STARTS[:, :, None] + _BYTE, 0).reshape(256, 16)
_EXISTS = (_BYTE < _LENGTHS[:, :, None]).reshape(256, 16)
_TOTAL = _LENGTHS.sum(axis=1)


def encode_values(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and value bytes of unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    size = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    code = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    code[: len(values)] = size
    control = code[::4] | code[1::4] << 2 | code[2::4] << 4 | code[3::4] << 6
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[_BYTE <= size[:, None]].tobytes()


def decode_values(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The n values that encode_values was given."""
    control = np.frombuffer(control, np.uint8)
    raw = np.frombuffer(data + bytes(16), np.uint8)  # the last group may lack values
    at = np.cumsum(_TOTAL[control]) - _TOTAL[control]
    return (raw[at[:, None] + _SOURCE[control]] * _EXISTS[control]).astype(np.uint8).view("<u4").ravel()[:n]


def token_ids(docs: DataFrame, vocabulary: str, kind: str) -> DataFrame:
    """doc_id and ids of every document, the end id included, as integers of this type."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in slices(frames, "text", 1_000_000):
            ids = encoder(vocabulary).encode(frame["text"].tolist())
            ids = [np.frombuffer(x + END, "<u4").astype(kind).tobytes() for x in ids]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "ids": ids})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, ids binary")


def rank_ids(tokens: DataFrame, kind: str) -> pd.DataFrame:
    """token and rank of every id in use, the most frequent first; no longer than the vocabulary."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for frame in frames:
            part = frame["ids"].str.len().cumsum() // 2_000_000
            for _, ids in frame["ids"].groupby(part):
                n = np.bincount(np.frombuffer(b"".join(ids), kind))
                total = np.pad(total, (0, max(0, len(n) - len(total))))
                total[: len(n)] += n
        token = np.flatnonzero(total)
        yield pd.DataFrame({"token": token, "n": total[token]})

    counts = tokens.select("ids").mapInPandas(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    ranks = counts.toPandas().astype("int64").sort_values(["n", "token"], ascending=[False, True])
    return ranks.assign(rank=np.arange(len(ranks)))[["token", "rank"]]


def write_token_files(docs: DataFrame, path: str, *, vocabulary: str | None = None) -> None:
    spark = docs.sparkSession
    vocabulary = vocabulary or vocabulary_file()
    kind = id_type(vocabulary)
    tokens = stage(token_ids(docs, vocabulary, kind), "token-ids")
    ranks = rank_ids(tokens, kind)
    rank_of = np.zeros(int(ranks["token"].max()) + 1 if len(ranks) else 1, np.uint32)
    rank_of[ranks["token"]] = ranks["rank"]

    def code(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            coded = [encode_values(rank_of[np.frombuffer(ids, kind)]) for ids in frame["ids"]]
            yield pd.DataFrame(
                {
                    "doc_id": frame["doc_id"],
                    "n_tokens": frame["ids"].str.len() // np.dtype(kind).itemsize,
                    "control": [c for c, _ in coded],
                    "data": [d for _, d in coded],
                }
            )

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    coded = ordered.mapInPandas(code, "doc_id long, n_tokens long, control binary, data binary")
    coded.withColumn("shard", F.spark_partition_id()).write.option("compression", "zstd").parquet(os.path.join(path, "ids"))
    spark.createDataFrame(ranks, "token long, rank long").coalesce(1).write.parquet(os.path.join(path, "ranks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """shard, doc_id, n_tokens and ids (little-endian unsigned 32-bit integers) of every document."""
    ranks = spark.read.parquet(os.path.join(path, "ranks")).orderBy("rank").toPandas()
    token_of = ranks["token"].to_numpy("<u4")

    def decode(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = (decode_values(*row) for row in zip(frame["control"], frame["data"], frame["n_tokens"]))
            yield frame[["shard", "doc_id", "n_tokens"]].assign(ids=[token_of[v].tobytes() for v in values])

    return spark.read.parquet(os.path.join(path, "ids")).mapInPandas(
        decode, "shard int, doc_id long, n_tokens long, ids binary"
    )


def token_file_index(tokens: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32, from the rows of read_token_files."""
    rows = stage(tokens.select("shard", "doc_id", "n_tokens", F.crc32("ids").alias("ids_crc32")), "token-index")
    totals = rows.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row per file
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    order = Window.partitionBy("shard").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("within", F.sum("n_tokens").over(order) - F.col("n_tokens"))
    return within.join(before, "shard").select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token files, read them back, and tell where each document's ids lie."""
    path = work_dir(spark, "token-files")
    write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return token_file_index(read_token_files(spark, path))
