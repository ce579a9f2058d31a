"""Quality, toxicity, personal data, licences and page text."""

from __future__ import annotations

import re
from importlib.resources import files

import numpy as np
import pytest

from ratescope.llm import html_text, licences, pseudonyms, quality, toxicity
from ratescope.llm.licence_texts import TEXTS
from tests.llm.conftest import made_up_text


def test_measures_equal_a_plain_count():
    texts = ["a b c a b c\na b c", "", "x # $ y\nx # $ y\n\nend", made_up_text(5)]
    got = quality.measure_texts(texts)
    for text, row in zip(texts, got.itertuples()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, t in enumerate(threes) if threes.count(t) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want


def test_quality_rejects_junk_and_keeps_clean_texts(spark):
    rows = [(k, made_up_text(k) if k % 5 else made_up_text(k).replace(" ", "## $$ ")) for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(0, 300, 2)], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.keep_good(docs, labels).collect()}
    assert len(kept - {k for k in range(300) if k % 5}) == 0 and len(kept) >= 235


def test_forest_tells_ordinary_texts_apart_and_unusual_ones_from_them():
    statistics = lambda texts: quality.measure_texts(texts)[[*quality.SHARES]].to_numpy(float)
    sentences = lambda k: ". ".join(made_up_text(k + j, 5 + k % 11).capitalize() for j in range(12)) + f" ({k}; {'9' * (k % 7)})"
    good = statistics([sentences(1000 * k) for k in range(400)])
    forest = quality.IsolationForest.fit(good[:300])
    new, odd = forest.score(good[300:]), forest.score(statistics([sentences(k).replace(" ", "## $$ ") for k in range(50)]))
    assert len(np.unique(new)) > 50 and odd.min() > new.max()


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(odd_docs, none).columns == odd_docs.columns
    assert {r["doc_id"] for r in quality.keep_good(odd_docs, none).collect()} == {0, 1, 4, 5, 9}
    assert quality.keep_good(no_docs, none).count() == 0


def test_segments_equal_brute_force():
    pick = np.random.default_rng(3)
    for _ in range(200):
        scores = pick.integers(-4, 5, pick.integers(0, 14)).astype(float)

        def split(a: int, b: int) -> list[tuple[int, int, float]]:
            """The best segment, the shortest of equals, and then those on both sides."""
            best = max(((scores[i:j].sum(), i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
            if best[0] <= 0:
                return []
            i, j = -best[2], -best[2] - best[1]
            return [*split(a, i), (i, j, best[0]), *split(j, b)]

        assert sum(s for *_, s in toxicity.maximal_segments(scores)) == pytest.approx(sum(s for *_, s in split(0, len(scores))))


def test_toxic_words_are_learned(spark, odd_docs, no_docs):
    # "grobnik" stands for an insult; all texts are made up.
    rows = [(k, made_up_text(k, 60) + (" grobnik " + made_up_text(-k, 9) + " grobnike" if k % 4 == 0 else "")) for k in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(800)], "doc_id long, toxic int")
    scorer = toxicity.fit_scorer(docs, labels)
    held_out = toxicity.find_passages(docs.filter("doc_id >= 800"), scorer).collect()
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in held_out]) > 0.98
    assert toxicity.find_passages(odd_docs, scorer).filter("score < 0.5").count() == 11
    assert toxicity.find_passages(no_docs, toxicity.fit_scorer(no_docs, labels.limit(0))).count() == 0


# Made-up personal data.
@pytest.mark.parametrize(
    "value", ["4111 1111 1111 1111", "ann.lee7@mail.example.com", "+1 (988) 555-2485", "70.123.182.155", "GB82 WEST 1234 5698 7654 32",
              "1980-02-03", "23/03/1980", "123-45-6789", "password=a1b2c3d4e5f6"],
)
def test_pseudonyms_keep_format_and_links(value):
    key = b"k" * 32
    text, kinds = pseudonyms.replace_private(f"before {value} after, {value}.", key)
    new = text.removeprefix("before ").split(" after")[0]
    assert new != value and text == f"before {new} after, {new}." and len(kinds) == 2
    if "." not in value or "@" in value:
        assert re.sub(r"[a-z]", "a", re.sub(r"\d", "0", new.lower())) == re.sub(r"[a-z]", "a", re.sub(r"\d", "0", value.lower())) or "password" in value
    assert pseudonyms.replace_private(new, key)[1] == [kinds[0]]  # still valid
    assert pseudonyms.replace_private(value, b"other" * 6)[0] != new


def test_permutation_is_one_to_one():
    for n in (1, 2, 3):
        assert len({pseudonyms.permute(f"{k:0{n}}", "0123456789", b"k", "t") for k in range(10**n)}) == 10**n


def test_texts_without_personal_data_stay(spark, odd_docs, no_docs):
    plain = "In 2024, 3.14 of 1,200 items (5-7) cost 12.50; see 1234567890123."
    assert pseudonyms.replace_private(plain, b"k") == (plain, [])
    got = odd_docs.withColumn("new", pseudonyms.pseudonymise(odd_docs["text"])["text"])
    assert got.filter("new IS DISTINCT FROM text").count() == 0
    assert no_docs.withColumn("new", pseudonyms.pseudonymise(no_docs["text"])).count() == 0


def test_licence_texts_match_whatever_their_form(spark, odd_docs, no_docs):
    known = licences.known_licences(spark)
    rows = [(k, f"{title.upper()}\n\nCopyright (c) 2021 Some One\n\n{text.replace(' ', chr(10)).replace('license', 'licence')}") for k, (_, title, text) in enumerate(TEXTS)]
    rows += [(90, TEXTS[0][2] + " But not on Sundays."), (91, "Words.\n/* licensed under the apache licence, version 2.0 */\nWords.")]
    got = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert got == {**{k: (name, []) for k, (name, *_) in enumerate(TEXTS)}, 90: (None, []), 91: (None, ["Apache-2.0"])}
    assert licences.scan_licences(odd_docs, known).filter("licence IS NULL AND size(notices) = 0").count() == 10
    assert licences.scan_licences(no_docs, known).count() == 0


def test_full_licence_texts_match_in_their_usual_forms(spark):
    full = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files("ratescope.llm").joinpath("full_licences").iterdir()}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= full.keys()
    apache, gpl = full["Apache-2.0"], full["GPL-2.0-only"]
    rows = [
        *((name, text.upper()) for name, text in full.items()),
        ("Apache-2.0", apache.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2021 Some One")),
        ("Apache-2.0", apache[: apache.index("APPENDIX")]),
        ("GPL-2.0-only", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA  02111-1307  USA")),
        ("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2021 Some One\n\n{TEXTS[0][2]}"),
        (None, gpl[:9000]),
    ]
    docs = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["licence"] for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert got == {k: name for k, (name, _) in enumerate(rows)}


@pytest.mark.parametrize(
    "wrapper", ['div class="content overflow-hidden"', 'div style="overflow:hidden"', 'div class="site has-sidebar"', "div data-x=hidden", "div class=post id='no-comments'"]
)
def test_wrappers_with_telling_words_keep_their_article(wrapper):
    body = "<h1>Title of it</h1><p>The first line of the article goes here.</p>"
    page = f'<{wrapper}>{body}<div class="widget site-footer">Made by us</div><div hidden>Not shown</div></div>'
    assert html_text.main_text(page) == "Title of it\nThe first line of the article goes here."


@pytest.mark.parametrize("wrapper", ["form", "div class=sidebar", 'div style="display: none"'])
@pytest.mark.parametrize("element", ["article", "main"])
def test_no_wrapper_hides_the_article_element(wrapper, element):
    comment = "<div id=comments><article><p>Nice words from a reader</p></article></div>"
    page = f"<{wrapper}><p>Sign in here</p><{element}><article><p>The first line of the article.</p></article>{comment}</{element}></{wrapper.split()[0]}>"
    assert html_text.main_text(page) == "The first line of the article."


def test_neighbours_decide_on_pages_without_an_article_element():
    long, other = made_up_text(1, 50), made_up_text(2, 45)
    menu = "<ul><li><a href=/a>Home</a></li><li><a href=/b>News of today</a></li></ul>"
    page = f"{menu}<div>Prices are shown with tax</div>{menu}<h1>A title</h1><p>{long}</p><p>See <a href=/c>the whole of the report</a></p><p>{other}</p><p>That is all.</p>{menu}"
    assert html_text.main_text(page) == f"A title\n{long}\nSee the whole of the report\n{other}\nThat is all."


def test_the_article_keeps_its_links_and_what_stands_beside_it_goes():
    page = """<div class="legal-info">All rights are ours</div><article><h1>A title</h1><ul><li><a href=/a>First source</a></li><li><a href=/b>Second
    source</a></li></ul><p>One line.</p></article><div class="top-stories"><p>Something else happened today</p></div>"""
    assert html_text.main_text(page) == "A title\nFirst source\nSecond source\nOne line."


def test_the_tree_weighs_words_and_neighbours():
    def used(tree) -> set[str]:
        return {html_text.FEATURES[tree[0]]} | used(tree[2]) | used(tree[3]) if isinstance(tree, tuple) else set()

    assert {"apart", "place", "words", "links"} < used(html_text.block_tree()) and used(html_text.block_tree()) & {"links_before", "links_after", "words_before", "words_after"}


def test_main_text_leaves_out_what_is_no_article(spark):
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/a>Home</a></nav><div class="cookie-notice">We use
    them</div><article><h1>A &amp; B</h1><p>First <b>bold</b>   line<br>goes on &lt;here&gt;<p>Second &eacute;<script>x("</p>")</script></article>
    <aside>More</aside><div id="comments"><p>Nice words from a reader</p></div><form><input>Name</form><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst bold line goes on <here>\nSecond é"
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "<p>cut <a hre", "x")], "page_id long, url string, html string, text string")
    assert [(r["page_id"], r["n_chars"]) for r in html_text.extract_text(pages).orderBy("page_id").collect()] == [(1, 45), (2, 0), (3, 0), (4, 3)]
    assert html_text.extract_text(pages.limit(0)).count() == 0
