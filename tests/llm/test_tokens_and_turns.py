"""Languages, token links and the conversation tree, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
from bisect import bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratescope.llm.conversation_trie import conversation_nodes, node_slots
from ratescope.llm.language import document_languages, language, language_samples
from ratescope.llm.token_links import PIECES, Vocabularies, linked_tokens
from tests.conftest import data_root

# Made-up sentences; only their letters matter.
ENGLISH = "the weather was bright and the children went down to the river with their father"
GERMAN = "das wetter war schön und die kinder gingen mit ihrem vater hinunter zum fluss"


@pytest.fixture(scope="module")
def tokenizers():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_languages_of_odd_texts(spark):
    learned = spark.createDataFrame([(ENGLISH, "en"), (GERMAN, "de"), (None, "fr"), ("", "fr"), ("les enfants", None)], "text string, lang string")
    samples = language_samples(learned)
    assert samples.keys() == {"en", "de"}
    texts = [None, "", "12 + 3 = ½!", "THE CHILDREN, AND THE RIVER", "die kinder und das wetter " * 4000, "qqq"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    found = [r["found"] for r in docs.withColumn("found", language(F.col("text"), samples)).orderBy("doc_id").collect()]
    assert [r["lang_pred"] for r in found] == ["und", "und", "und", "en", "de", "de"]
    assert [r["accepted"] for r in found] == [False, False, False, True, True, False]  # the last fits both equally badly
    assert all(0 <= r["score"] <= 1 for r in found)
    assert {r["found"]["lang_pred"] for r in docs.withColumn("found", language(F.col("text"), {})).collect()} == {"und"}


def test_language_of_held_out_documents(spark):
    root = os.path.join(data_root(), "sf0.01")
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    row = document_languages(spark, root).where("held_out").join(known, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()
    assert row[0] > 0.97


def _links_by_hand(docs: list[tuple], folder: str) -> list[tuple]:
    """The same from the libraries' encodings of whole texts, token by token."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    known = Vocabularies(folder)
    first, second = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/{PIECES}")
    first.encode_special_tokens = True
    found, held = [], Counter()
    for doc_id, text in docs:
        a, b = (first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        parts = [known.a_bytes[k] for k in a], [known.b_bytes[k] for k in b]
        if not text or any(b"".join(p) != b" " + text.encode() for p in parts):
            a, b, parts = [], [], ([], [])
        ends = [np.cumsum([len(x) for x in p]).tolist() for p in parts]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([ids[bisect_right(at, start) : bisect_right(at, end)] for ids, at in zip((a, b), ends)])
            start = end
        links = [(x, y) for xs, ys in groups for x in xs for y in ys]
        held.update(set(links))
        digest = hashlib.sha256(";".join("|".join(",".join(map(str, side)) for side in g) for g in groups).encode()).hexdigest() if groups else ""
        found.append((doc_id, len(a), len(b), len(groups), links, digest))
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return sorted((d, a, b, g, len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links), digest) for d, a, b, g, links, digest in found)


@pytest.mark.parametrize("sent", [1_000_000, 20, 0])
def test_token_links_equal_those_by_hand(spark, odd_docs, tokenizers, sent):
    """However few pair counts are sent to all tasks."""
    more = ["naïve café, 東京 and 🙂", "two  spaces\tand a tab ", "\nfirst line empty\n\nlast", "a ▁ mark", "<|endoftext|> in a text </s>", " odd space"]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + k, t) for k, t in enumerate(more)], "doc_id long, text string"), allowMissingColumns=True)
    got = sorted(tuple(r)[:8] for r in linked_tokens(docs, tokenizers, sent).collect())
    assert got == _links_by_hand([tuple(r) for r in docs.select("doc_id", "text").collect()], tokenizers)


def test_token_links_without_documents(no_docs, tokenizers):
    assert linked_tokens(no_docs, tokenizers).count() == 0


def test_slots_are_gapless_and_never_shared():
    pick = np.random.default_rng(1)
    high, low = pick.integers(-3, 3, 5000), pick.integers(-50, 50, 5000)
    slots, used = node_slots(high, low)
    assert len({*zip(high, low)}) == used == len({*zip(high, low, slots)})
    assert {*slots.tolist()} == {*range(used)}


def _tree_by_hand(turns: list[tuple], ids: set[int]) -> list[tuple]:
    said: dict[int, list] = {c: [] for c in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        said[conv_id].append((role or "", text or ""))
    members: dict[tuple, list[int]] = {}
    for conv_id, path in said.items():
        for depth in range(len(path) + 1):
            members.setdefault(tuple(path[:depth]), []).append(conv_id)
    rows = []
    for node, found in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = [n for n in below if not any(m[:-1] == n for m in members if m)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = ",".join(map(str, sorted(c for c in found if len(said[c]) == len(node))))
        rows.append((min(found), len(node), min(members[node[:-1]]) if node else None, len(found), sum(m[:-1] == node for m in members if m), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_conversation_tree_equals_one_by_hand(spark, monkeypatch):
    """Made-up turns: a common beginning, equal conversations, nulls, one without turns and a long one; tables of a few rows."""
    monkeypatch.setattr("ratescope.llm.conversation_trie._TABLE_ROWS", 10)
    turns = [(c, k, "user", f"é{min(k, 2)}" if k < 3 else f"{c % 4} {k}") for c in range(40) for k in range(c % 6)]
    turns += [(50, None, None, None), (50, 1, "user", None), (51, 0, "", ""), *((52, k, "user", "again") for k in range(300))]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, depth string")
    ids = {c for c, *_ in turns} | {0, 60}
    got = conversation_nodes(rows, spark.createDataFrame([(c,) for c in [*ids, 60, None]], "conv_id long"))
    assert sorted(map(tuple, got.collect()), key=str) == _tree_by_hand(turns, ids)
    assert conversation_nodes(rows.where("depth = 'y'")).count() == 0
    assert conversation_nodes(rows).where("depth = 0").first()["n_convs"] == len({c for c, *_ in turns})  # those without turns are unknown
