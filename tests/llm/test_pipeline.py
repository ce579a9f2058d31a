"""The whole corpus pipeline on odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from ratescope.llm import tokens
from tests.llm.conftest import SCHEMA, made_up_text


def test_stages_keep_clean_documents_and_their_columns(spark, odd_docs, tmp_path):
    """Made-up texts: one holds a benchmark item, one an e-mail address; others are copies, too short, or null."""
    private = made_up_text(20) + " ann.lee7@mail.example.com"
    docs = odd_docs.unionByName(spark.createDataFrame([(20, private, None, "x", "y", "z")], SCHEMA))
    docs.withColumn("n_chars", F.char_length("text")).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    item = " ".join(made_up_text(3).split()[:20])
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, step in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, step(spark, kept, str(tmp_path))
        assert kept.dtypes == before.dtypes, name
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert rows.keys() == {0, 4, 5, 20}
    assert rows[20]["text"] != private and rows[20]["n_chars"] == len(rows[20]["text"])

    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas().sort_values(["doc_id", "start"])
    assert {*packed["doc_id"]} == {0, 4, 5, 20}
    ids = np.frombuffer(b"".join(packed.loc[packed["doc_id"] == 0, "ids"]), "<u4")
    assert ids.tobytes() == tokens.Encoder(tokens.vocabulary_file()).encode([rows[0]["text"]])[0] + tokens.END
