"""Licence scans by canonical digest.

A licence text is the same text whatever its case, punctuation, line breaks, copyright lines and spelling
variants. With these taken out, a text that is a licence as a whole has the digest of a known one, and a hash
join finds it; so does a line that as a whole is a licence notice.

Everything is built from DataFrame functions. The known digests are as many as the catalogue has entries, so
they are broadcast; no row of the documents is.

Defined results: null and empty texts match nothing; rows with equal doc_id are one document and appear once;
an empty table gives an empty result. Other columns of the documents play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.licence_texts import NOTICES, SPELLINGS, licence_entries

#: A line that says who holds the rights. The word alone may as well start a line of the licence.
_COPYRIGHT_LINE = (
    r"(?m)^[ \t/*#;-]*(?:copyright[ \t:]*(?:\(c\)|©|by\b|\d{4})|\(c\)[ \t]*(?:copyright|\d{4})|©|all rights reserved\.?[ \t]*$)[^\n]*$"
)


def canonical_lines(text: Column) -> Column:
    """The text in lower case with single spaces for punctuation, its line breaks kept and copyright lines emptied."""
    bare = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    return F.regexp_replace(bare, r"[^\p{L}\p{N}\n]+", " ")


def _digest(canonical: Column) -> Column:
    """Digest of canonical text with line breaks and spelling variants evened out."""
    even = F.concat(F.lit(" "), F.trim(F.regexp_replace(canonical, r"\s+", " ")), F.lit(" "))
    for variant, usual in SPELLINGS:
        even = F.replace(even, F.lit(f" {variant} "), F.lit(f" {usual} "))
    return F.sha2(F.trim(even), 256)


def known_licences(spark: SparkSession, entries: list[tuple[str, str]] | None = None) -> DataFrame:
    """digest and licence of every catalogue entry; ``entries`` adds (licence, text) pairs of the caller's own."""
    known = spark.createDataFrame([*licence_entries(), *NOTICES, *(entries or [])], "licence string, text string")
    return known.groupBy(_digest(canonical_lines(F.col("text"))).alias("digest")).agg(F.min("licence").alias("licence"))


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """doc_id, licence (of the text as a whole, or null) and notices (licences its lines state, sorted)."""
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    digests = lines.select(
        "doc_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit(True).alias("whole"), _digest(F.col("lines")).alias("digest"))),
                F.transform(
                    F.coalesce(F.split("lines", "\n"), F.array().cast("array<string>")),
                    lambda line: F.struct(F.lit(False).alias("whole"), _digest(line).alias("digest")),
                ),
            )
        ).alias("part"),
    ).select("doc_id", "part.*")
    found = (
        digests.join(F.broadcast(known), "digest")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
        )
    )
    return (
        docs.select("doc_id").distinct().join(found, "doc_id", "left")
        .withColumn("notices", F.coalesce("notices", F.array().cast("array<string>")))
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are a known licence text, and which state a licence in a line of their own."""
    return scan_licences(spark.read.parquet(f"{folder}/documents.parquet"), known_licences(spark))
