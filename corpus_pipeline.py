"""From raw documents to packed training sequences, in stages.

Each stage takes what its predecessor kept, is written as Parquet under the session's shared checkpoint folder and
read again, so that a lost executor costs no more than the tasks it ran. ``sf_dir`` holds the tables ``labels``, from
which the quality rules learn, and ``benchmark``, whose items must not be trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratescope.llm.contamination import drop_contaminated
from ratescope.llm.near_copies import keep_first_copies
from ratescope.llm.packing import pack
from ratescope.llm.pseudonyms import pseudonymise
from ratescope.llm.quality import keep_good
from ratescope.llm.staging import stage


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return keep_first_copies(docs)


def contamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data."""
    new = docs.withColumn("text", pseudonymise(F.col("text"))["text"])
    return new.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else new


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, and their places in the training sequences."""
    return pack(docs)


STAGES = [
    ("quality", quality),
    ("near_copies", near_copies),
    ("contamination", contamination),
    ("private_data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
