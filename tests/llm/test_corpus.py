"""Tokens, packing, repeated passages, near copies and benchmark items."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from ratescope.llm import contamination, near_copies, packing, repeated_text, token_files, tokens
from tests.llm.conftest import made_up_text


@pytest.mark.parametrize("names_are_text", [False, True])
def test_encoder_equals_the_library(names_are_text):
    from tokenizers import Tokenizer

    library, one = Tokenizer.from_file(tokens.vocabulary_file()), tokens.Encoder(tokens.vocabulary_file(), names_are_text)
    if names_are_text:
        library.encode_special_tokens = True
    texts = ["", " ", "\n", "a ", " a", "a  b", "a\n b", "a \nb", "a\tb", "x y", "\n\nA", "it's I'll", "a\r\nb", "<|endoftext|> z", "a b\n\n", "ab\n", made_up_text(1)]
    texts += ["a<|endoftext|>b c", "x <|endoftext|>\ny", "a\n<|endoftext|>, <|endoftext|><|endoftext|>", "a  <|endoftext|> ", "<|endoftext |>"]
    want = [np.array(library.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert one.encode(texts) == want and one.encode(texts[::-1]) == want[::-1]


def test_encoder_equals_the_library_for_every_plain_letter():
    from tokenizers import Tokenizer

    file = tokens.vocabulary_file()
    letters = [c for c in map(chr, range(0x41, 0x500)) if c.isprintable()]
    texts = [f"b{c}b, q{c} {c}! {c}'s" for c in letters]  # made-up words
    expected = [e.ids for e in Tokenizer.from_file(file).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens.Encoder(file).encode(texts)] == expected


def test_encoder_forgets_words_without_changing_ids(monkeypatch):
    texts = [" ".join(f"w{k}x{n} ab{chr(97 + n)}" for n in range(20)) for k in (1, 2, 1, 3, 1)]  # made-up words
    whole = tokens.Encoder(tokens.vocabulary_file()).encode(texts)
    monkeypatch.setattr(tokens, "_REMEMBERED", 5)
    forgetful = tokens.Encoder(tokens.vocabulary_file())
    assert [forgetful.encode([text])[0] for text in texts] == whole


def test_encoder_merges_letters_once_whatever_marks_follow():
    one, merged = tokens.Encoder(tokens.vocabulary_file()), []
    merge = one._merges
    one._merges = lambda text: merged.append(text) or merge(text)
    one.encode(["zorb, zorb. zorb!! zorb&&& (zorb) Zorb\nzorb", "zorb?"])  # made-up words
    assert sorted(merged) == ["zorb", "Ġ" + "Zorb", "Ġzorb"]


def test_coded_values_round_trip():
    pick = np.random.default_rng(1)
    for n in (0, 1, 3, 4, 5, 1000):
        values = (pick.integers(0, 2**32, n) >> pick.integers(0, 32, n)).astype("<u4")
        assert (token_files.decode_values(*token_files.encode_values(values), n) == values).all()


def test_token_files_round_trip(spark, odd_docs, no_docs, tmp_path):
    docs = odd_docs.dropDuplicates(["doc_id"])
    token_files.write_token_files(docs, str(tmp_path / "a"))
    got = {r["doc_id"]: r for r in token_files.token_file_index(token_files.read_token_files(spark, str(tmp_path / "a"))).collect()}
    start, encoder = 0, tokens.Encoder(tokens.vocabulary_file())
    for row in docs.orderBy("doc_id").collect():
        ids = encoder.encode([row["text"] or ""])[0] + tokens.END
        assert tuple(got[row["doc_id"]])[1:] == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    token_files.write_token_files(no_docs, str(tmp_path / "b"))
    assert token_files.token_file_index(token_files.read_token_files(spark, str(tmp_path / "b"))).count() == 0


def test_packing_is_tight_and_gapless(odd_docs, no_docs):
    pieces = packing.pack(odd_docs, capacity=64).toPandas()
    filled = pieces.sort_values("offset").groupby("sequence_id")
    assert ((pieces["offset"] + pieces["length"]).groupby(pieces["sequence_id"]).max() == filled["length"].sum()).all()
    assert filled["length"].sum().max() <= 64
    assert len(filled) <= -(-pieces["length"].sum() // 64) + 2
    assert (pieces["ids"].str.len() == 4 * pieces["length"]).all()
    assert packing.pack(no_docs).count() == 0


def test_repeated_passages_equal_brute_force(spark, odd_docs, no_docs):
    shared = made_up_text(7, 20)
    rows = [(k, made_up_text(k, 30) + shared[k : 70 + k] + made_up_text(-k, 30) + ("ab" * 60 if k % 2 else "é" * 40)) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").unionByName(odd_docs.filter("doc_id <> 4").selectExpr("doc_id + 100", "text").toDF("doc_id", "text"))
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["spans"])) for r in repeated_text.remove_repeats(docs).collect()}
    seen: set[bytes] = set()
    for doc, text in sorted({(r["doc_id"], r["text"] or "") for r in docs.collect()}):
        data = text.encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = bytearray(len(data))
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(strings)
        assert got[doc] == (bytes(c for c, g in zip(data, gone) if not g), len(bytes(gone).replace(b"\0", b" ").split())), doc
    assert repeated_text.remove_repeats(no_docs).count() == 0


def test_shared_anchors_are_compared_packed():
    """An anchor takes twelve bytes on its way, and a part may reach its task in several frames."""
    texts = [made_up_text(k % 30, 60) for k in range(50)]
    packed = pd.concat(repeated_text._packed_anchors(50)(iter([pd.DataFrame({"doc_id": range(50), "text": texts})]))).sort_values("part")
    text, anchor, _, _ = repeated_text.anchored_pieces([t.encode() for t in texts], 50)
    assert packed["names"].str.len().sum() + packed["docs"].str.len().sum() == 12 * len(anchor)
    pairs = set(zip(text.tolist(), repeated_text._names(anchor).tolist()))
    count = Counter(name for _, name in pairs)
    for size in (1, 7, len(packed)):
        frames = [packed[k : k + size] for k in range(0, len(packed), size)]
        got = pd.concat(repeated_text._shared_anchors(iter(frames)))
        assert set(zip(got["doc_id"], got["anchor"])) == {(doc, name) for doc, name in pairs if count[name] > 1}


def test_near_copies_are_found_and_others_left_alone(spark, odd_docs, no_docs):
    line = made_up_text(99, 30)  # many texts share it
    rows = []
    for k in range(40):
        words = (line + " " + made_up_text(k, 200)).split()
        for copy in range(3):
            rows.append((3 * k + copy, " ".join(words[: 20 * (k + 1) // 4] + ["changed"] * (copy == 1) + words[20 * (k + 1) // 4 :]).replace(" ", "  " if copy == 2 else " ")))
    classes = near_copies.copy_classes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in classes.collect()} == {k: k - k % 3 for k in range(120)}
    odd = {r["doc_id"]: r["class_id"] for r in near_copies.copy_classes(odd_docs).collect()}
    assert odd == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6, 7: 6, 8: 2, 9: 9}
    assert near_copies.keep_first_copies(odd_docs).columns == odd_docs.columns
    assert near_copies.copy_classes(no_docs).count() == 0


def test_near_copies_in_a_template_equal_brute_force(spark):
    # Made-up forms: one long template, filled in differently, each with a copy that is just alike enough.
    template, texts = made_up_text(5, 70), []
    for k in range(150):
        fill = made_up_text(k + 50, 45).split()
        texts += [f"{template} {' '.join(fill)}", f"{template} {' '.join(fill[:26])} {made_up_text(-k - 1, 19)}"]
    words, n = near_copies.labelled_runs(texts)[0], len(texts)
    want = list(range(n))
    for a in range(n):
        for b in range(a + 1, n):
            if want[a] != want[b] and near_copies.alike(words[a], words[b]):
                low, high = sorted((want[a], want[b]))
                want = [low if c == high else c for c in want]
    assert len(set(want)) == n // 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_copies.copy_classes(docs).collect()} == dict(enumerate(want))


def test_edited_copies_in_a_large_group_are_linked(spark):
    # Made-up copies of one text, each with every twelfth word changed, from another place on.
    words, texts = made_up_text(7, 150).split(), []
    for k in range(400):
        changed = made_up_text(k + 1000, 150).split()
        texts.append(" ".join(c if j % 12 == k % 12 else w for j, (w, c) in enumerate(zip(words, changed))))
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[0])], "doc_id long, text string")
    assert [r["class_id"] for r in near_copies.copy_classes(docs).collect()] == [0] * 400
    assert sorted(r["doc_id"] or -1 for r in near_copies.keep_first_copies(docs).collect()) == [-1, -1]


def test_banded_alignment_equals_the_full_table():
    pick = random.Random(3)
    for _ in range(100):
        a = [pick.randint(0, 40) for _ in range(pick.randint(1, 300))]
        b = [w for word in a for w in ([word], [], [word, 7])[pick.choices((0, 1, 2), (18, 1, 1))[0]]]
        table = [0] * (len(b) + 1)
        for x in a:
            new = [0]
            for j, y in enumerate(b):
                new.append(max(table[j] + (x == y), table[j + 1], new[j]))
            table = new
        longer = max(len(a), len(b))
        assert near_copies.words_in_order(a, b, longer) == table[-1]
        assert near_copies.alike(np.array(a), np.array(b)) == (table[-1] >= 0.8 * longer)


def test_likeness_minds_the_order():
    words = np.arange(100, dtype=np.uint64)
    assert near_copies.alike(words, words)
    assert not near_copies.alike(words, np.concatenate((words[50:], words[:50])))


@pytest.mark.parametrize("edit", [lambda w: w, lambda w: w[:9] + ["new"] + w[9:], lambda w: w[:6] + w[8:], lambda w: [x if k % 9 else "other" for k, x in enumerate(w)]])
def test_edited_benchmark_items_are_found(spark, edit):
    items = [made_up_text(1000 + k, 40) for k in range(5)]
    rows = [(k, made_up_text(k, 90) + (" " + " ".join(edit(items[k].split())).upper() + ". " if k < 5 else " ") + made_up_text(-k, 50)) for k in range(15)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "too short")], "item_id long, text string")
    found = contamination.find_contamination(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(k, k) for k in range(5)]
    assert all(88 <= r["first_word"] <= 92 for r in found)
    assert {r["doc_id"] for r in contamination.drop_contaminated(docs, benchmark).collect()} == set(range(5, 15))


@pytest.mark.parametrize("every", [4, 5])
@pytest.mark.parametrize("others", ["none", "a whole copy", "many edited copies"])
def test_heavily_edited_items_are_found_whatever_other_documents_hold(spark, every, others):
    item = made_up_text(1000, 40)
    edited = " ".join(x if k % every else "other" for k, x in enumerate(item.split()))
    leaks = [edited] * (12 if others == "many edited copies" else 1) + [item] * (others != "none")
    rows = [(k, f"{made_up_text(k, 90)} {leak} {made_up_text(-k - 1, 50)}") for k, leak in enumerate([*leaks, ""])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert sorted(r["doc_id"] for r in contamination.find_contamination(docs, benchmark).collect()) == list(range(len(leaks)))
    assert [r["doc_id"] for r in contamination.drop_contaminated(docs, benchmark).collect()] == [len(leaks)]


def test_a_lone_text_that_lacks_the_first_word_of_an_item_holds_it(spark):
    item = made_up_text(1000, 40)
    docs = spark.createDataFrame([(1, item.split(" ", 1)[1])], "doc_id long, text string")
    found = contamination.find_contamination(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert [(r["first_word"], r["end_word"]) for r in found] == [(0, 39)]


def test_decontamination_of_odd_rows(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, made_up_text(3))], "item_id long, text string")
    assert [r["doc_id"] for r in contamination.find_contamination(odd_docs, benchmark).collect()] == [9]
    assert contamination.drop_contaminated(odd_docs, benchmark).count() == 10
    assert contamination.find_contamination(odd_docs, benchmark.limit(0)).count() == 0
    assert contamination.find_contamination(no_docs, benchmark).count() == 0
