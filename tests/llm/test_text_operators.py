"""Operators on texts and pages, against brute force on small rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plantpanel.llm import ppm, warc
from plantpanel.llm.decontaminate import _Seeds, align, find_contaminated
from plantpanel.llm.filters import drop_contaminated, drop_near_duplicates
from plantpanel.llm.license_scan import scan_licenses
from plantpanel.llm.lm_score import score_texts
from plantpanel.llm.main_text import Weights, extract_main_text, main_text
from plantpanel.llm.near_duplicates import near_duplicates
from plantpanel.llm.quality import fit, score_quality
from plantpanel.llm.words import ALPHANUMERIC, word_hashes

DOCS = "doc_id long, text string, source string, score double"


def _words(n: int, seed: int) -> list[str]:
    return [f"w{x}" for x in np.random.default_rng(seed).integers(0, 5_000, n)]


@pytest.mark.parametrize("letters, pattern", [(None, rb"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_word_hashes_tell_words_apart(letters, pattern):
    texts = ["Hello  wörld foo", "", None, "hello", "a\tb\x0bC\x00d é", "z" * 600_000 + " foo"]
    hashes, bounds = word_hashes(pa.array(texts), *([letters] if letters is not None else []))
    words = [re.findall(pattern, (t or "").encode().lower()) for t in texts]
    assert np.diff(bounds).tolist() == [len(w) for w in words]
    named = dict(zip(hashes.tolist(), [w for ws in words for w in ws]))
    assert [named[h] for h in hashes.tolist()] == [w for ws in words for w in ws]


def test_main_text_leaves_out_page_furniture():
    page = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <div id="cookie-notice">We use cookies here</div><nav><a>Home</a></nav><div class="content"><h1>Head
    line</h1><p>Some <b>te</b>xt <a href=x>with link</a> &amp; more.<div class="ad-slot">Buy our things now</div>
    <script>var t="</p>";</script><form>Mail <input></form><ul><li>one point<li>two</ul><p>End.</p></div>
    <section id="comments"><p>I liked this a lot really.</p></section><footer>(c)</footer>"""
    assert main_text(page, Weights()) == "Head line Some text with link & more. one point two End."
    assert [main_text(p, Weights()) for p in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


@pytest.mark.parametrize(
    "page, text",
    [
        ('<p>One <svg class="i"/> two</p><p>three</p>', "One two three"),
        ("<p>One <math/>two</p><svg a='x > y' /><p>three</p>", "One two three"),
        ("<p>One</p><svg viewBox='0'><path d='M0'/><title>icon</title></svg><p>two</p>", "One two"),
        ("<button-group><p>One</p></button-group><template-part>two</template-part><button>Go</button><p>three</p>", "One two three"),
    ],
)
def test_text_after_empty_and_custom_elements_stays(page, text):
    assert main_text(page, Weights()) == text


_STORY = "<h1>A head line</h1><p>This is the text of an article that goes on for some words.</p><p>It ends in a second paragraph.</p>"
_TOLD = "A head line This is the text of an article that goes on for some words. It ends in a second paragraph."


@pytest.mark.parametrize(
    "page",
    [
        '<nav><a>Home</a></nav><form id="aspnetForm"><div>{}</div><p class="notice">Mind this</p></form><footer>(c)</footer>',
        '<header><h1>Site</h1></header><form><nav><a>Home</a></nav><div>{}</div></form>',
        '<div class="layout sidebar-right"><article>{}</article><div class="sidebar">Words at the side</div></div>',
        '<div class="header-fixed"><div>{}</div></div>',
        '<div class="site menu-closed"><ul class="menu"><li><a>One</a></li></ul><main>{}</main></div>',
        '<div class="search-result-content">{}</div>',
        '<div>{}</div><form><p>Leave your name and address here so that we can write to you some day.</p></form>',
        '<div class="post">{}</div><div class="sidebar"><p>' + "Many words at the side. " * 30 + "</p></div>",
        '<article>{}</article><section id="comments">' + "<article><p>I read this text with joy and will come back.</p></article>" * 9 + "</section>",
    ],
)
def test_wrappers_keep_the_article_and_furniture_goes(page):
    assert main_text(f"<body class='has-sidebar'>{page.format(_STORY)}</body>", Weights()) == _TOLD


@pytest.mark.parametrize(
    "inner, text",
    [
        ("<div class=notice>A notice stands here for all to read</div><p>End.</p>", "End."),
        ("<ul><li><a href=a>First source of the text</a><li><a href=b>Second source of the text</a></ul>", "First source of the text Second source of the text"),
        ("<p class='social-policy'>New social policy.</p><aside>Buy this</aside>", "New social policy."),
        ("<div class=head><h2>Part two</h2></div><p>More.</p>", "Part two More."),
    ],
)
def test_small_parts_of_an_article_stay(inner, text):
    assert main_text(f"<nav><a>Home</a></nav><article>{_STORY}{inner}</article><footer>(c)</footer>", Weights()) == f"{_TOLD} {text}"


def test_main_text_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a b</p>"), (1, "u", "<p>a b</p>"), (2, None, None)], "page_id long, url string, html string")
    rows = extract_main_text(pages).collect()
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in rows) == [(1, "a b", 3), (1, "a b", 3), (2, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_furniture_inside_many_articles_is_left_out(spark):
    page = "<nav>Home</nav><article><p>{}</p><aside>Buy our things</aside><div class='comments'><p>{}</p></div><p>The story ends with these words.</p></article>"
    texts = [(" ".join(_words(60, i)), " ".join(_words(50, 100 + i))) for i in range(60)]
    pages = spark.createDataFrame([(i, "u", page.format(*t)) for i, t in enumerate(texts)], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()} == {i: f"{t} The story ends with these words." for i, (t, _) in enumerate(texts)}


def test_archives_round_trip_with_revisits(spark, tmp_path):
    long = "<p>é</p>" * 200
    rows = [(1, "http://a/\n", long), (5, None, long), (3, "http://b", long), (4, "c", "short"), (6, "d", "short"), (7, "e", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/archives")
    got = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 4: ("response", None), 6: ("response", None), 7: ("response", None)
    }
    assert got[5]["payload"].decode() == long and got[1]["payload_bytes"] == len(long.encode()) and got[7]["payload_bytes"] == 0
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{tmp_path}/none")).count() == 0


def test_damaged_records_are_errors():
    good = warc.record(1, "http://a", b"payload", None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == b"payload"
    for bad in (good.replace(b"payload\r\n", b"pavload\r\n"), good[:-1], good.replace(b"WARC-Date", b"X-Date"), b"text"):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    with pytest.raises(ValueError):
        list(warc.read_frames(io.BytesIO(warc.zstandard.ZstdCompressor().compress(good)[:-5])))


def test_byte_model_is_a_distribution():
    keys, _ = ppm.symbol_keys([b"the cat sat on the mat", b"the dog", b"", None])
    levels = [ppm.count_keys(keys & np.uint64((1 << 8 * (k + 1)) - 1)) for k in range(ppm.ORDER + 1)]
    model = ppm.Model(levels)
    for key in np.concatenate([keys[::5], ppm.symbol_keys([b"qq cat"])[0]]):
        every = (key >> np.uint64(8) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        # A 257th symbol shares what never occurred.
        assert 0.98 < (10.0 ** model.code(every).astype(float)).sum() <= 1.0001


@pytest.mark.parametrize("frequent", [500_000, 3])
def test_word_baseline_is_exact(spark, frequent):
    texts = ["a b a", "a C c", None, "", "b zz a q", "a b a"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = score_texts(docs, docs["doc_id"] < 4, frequent=frequent).collect()
    tokens = [(t or "").lower().split() + ["."] for t in texts]
    seen = Counter(w for t in tokens[:4] for w in t)
    total = sum(seen.values())
    assert len(rows) == 6
    for r in rows:
        own = tokens[r["doc_id"]]
        base = sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in seen for w in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0


@pytest.mark.parametrize("grams", [0, 40])
def test_byte_scores_do_not_depend_on_what_is_broadcast(spark, grams):
    texts = [" ".join(_words(40, i)) for i in range(8)] + ["wörd w12 new", "w1 " * 30, "", None, "zz~"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole, joined = ({r["doc_id"]: r["score"] for r in score_texts(docs, docs["doc_id"] % 3 > 0, grams=g).collect()} for g in (2_000_000, grams))
    assert joined == pytest.approx(whole, rel=1e-5) and len(whole) == len(texts)


def test_licenses_at_every_place(spark):
    texts = ["The MIT license. mit-LICENSE, gnu general public", "Licensed under CC BY-NC 4.0", None, "mit"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(0, texts[0])], "doc_id long, text string")
    rows = sorted(tuple(r) for r in scan_licenses(docs).collect())
    assert rows[0] == rows[1] == (0, 8, 2, 1, 3, "mit", "mit", 1.0)
    assert rows[2][:6] == (1, 7, 1, 2, 2, "cc-by") and rows[2][6] == "cc-by,cc-by-nc"
    assert rows[3] == (2, 0, 0, None, None, "", "", 0.0) and rows[4][1:3] == (1, 0)


def test_notices_are_checked_in_order(spark):
    bsd = "Redistribution and use in source and binary forms, with or without {}modification, are permitted"
    texts = {"public license public license": "", bsd.format(""): "bsd", bsd.format("any "): "bsd", "Mozilla Public License": "mpl", "Mozilla Public": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: (r["labels"], r["score"]) for r in scan_licenses(docs).collect()}
    assert [rows[i][0] for i in range(5)] == list(texts.values())
    assert rows[1][1] == 1 and rows[2][1] == pytest.approx(12 / 13)


def test_quality_learns_pairs_and_scores_every_row(spark):
    x = np.random.default_rng(0).normal(size=(4_000, 3))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)  # neither measure says anything alone
    model = fit(x[:3_000], y[:3_000])
    assert ((model.score(x[3_000:]) > 0.5) == y[3_000:]).mean() > 0.9
    docs = spark.createDataFrame([(i, " ".join(_words(50, i)) if i % 2 else "### $$$ " * 20) for i in range(60)] + [(60, None), (None, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)] + [(41, None)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, labels).collect()}
    assert len(scores) == 62 and all((scores[i] > 0.5) == bool(i % 2) for i in range(40, 60))
    assert len({r["score"] for r in score_quality(docs, labels.limit(0)).collect()}) == 1


def test_contaminated_documents_are_found_when_edited(spark):
    item, other = _words(40, 1), _words(40, 2)
    edited = [w for i, w in enumerate(item) if i % 9] + ["new"]
    texts = {1: _words(300, 3), 2: _words(99, 4) + item + _words(50, 5), 3: edited, 4: item[:8] + _words(90, 6), 5: []}
    docs = spark.createDataFrame([(i, ", ".join(t).upper(), "s", 1.0) for i, t in texts.items()] + [(6, None, None, None)], DOCS)
    items = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(other)), (9, "a"), (10, None)], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in find_contaminated(docs, items).collect()) == [(2, 7), (3, 7)]
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [1, 4, 5, 6]
    assert find_contaminated(docs, items.limit(0)).count() == 0


def test_edited_items_are_found_however_many_documents_hold_them(spark):
    changed, cut = _words(40, 1), _words(40, 2)
    copies = [[f"x{i}" if i % 5 == 4 else w for i, w in enumerate(changed)], cut[:20]]
    texts = [" ".join(_words(30, 100 + i) + copies[i % 2] + _words(30, 200 + i)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(0, " ".join(changed)), (1, " ".join(cut))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_contaminated(docs, items).collect()}
    assert found.keys() == {(i, i % 2) for i in range(60)}
    assert min(found.values()) >= 0.5 and found[0, 0] == pytest.approx(0.7, abs=0.02)


def test_edited_items_match_alignment_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    items = [[f"w{x}" for x in rng.integers(0, 300, n)] for n in (3, 5, 9, 14, 25, 40, 60)]
    texts = [[f"x{i}" if i % 3 == 2 else w for i, w in enumerate(items[5])]]
    for own in items[2:] * 12:  # a share of the words is changed, left out or followed by a new one
        edit, share, copy = rng.integers(0, 3), rng.uniform(0, 0.5), []
        for word in own:
            hit = rng.random() < share
            if edit == 2 or not hit:
                copy.append(word)
            if edit != 1 and hit:
                copy.append(f"w{rng.integers(0, 300)}")
        texts.append([f"w{x}" for x in rng.integers(0, 300, 50)] + copy + [f"w{x}" for x in rng.integers(0, 300, 50)])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in find_contaminated(docs, rows).collect()}
    scores = {(d, i): align(np.array(own), np.array(text))[0] / len(own) for d, text in enumerate(texts) for i, own in enumerate(items)}
    wanted = {pair for pair, score in scores.items() if score >= 0.5 and len(items[pair[1]]) > 8}
    assert (0, 5) in found and found.keys() <= {pair for pair, score in scores.items() if score >= 0.5}
    assert len(wanted & found.keys()) >= 0.98 * len(wanted) > 30


def test_matches_in_parts_are_all_matches():
    seeds = _Seeds([(i, f"same words here and {i} more") for i in range(9)])
    grams = np.concatenate([seeds.gram, seeds.gram[::-1], np.arange(5, dtype=np.uint64)])
    whole, parts = (sorted((int(a), int(s)) for at, seed in seeds.hits(grams, most) for a, s in zip(at, seed)) for most in (1 << 21, 10))
    assert whole == parts and len(whole) == 2 * len(seeds.item)


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base, texts = _words(120, 9), []
    for _ in range(40):  # a group in which many copies link only through others
        copy = list(base)
        for at in rng.integers(0, len(copy), rng.integers(0, 6)):
            copy[at] = f"x{rng.integers(1e6)}"
        texts.append(" ".join(copy))
    texts += [texts[0].upper(), " ".join(_words(80, 10)), "one two", "One  two", "", None, None]
    docs = spark.createDataFrame([(i + 10, t) for i, t in enumerate(texts)] + [(None, "one two")], "doc_id long, text string")

    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates(docs, shingle=3, percent=85).collect()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows}
    assert got.pop(None) == (1, None, True) and len(rows) == len(texts) + 1
    assert got == {i + 10: (len(sets[i]), g + 10, g == i) for i, g in enumerate(group)}


def test_documents_that_share_passages_are_linked_only_if_alike(spark):
    rng = np.random.default_rng(8)
    shared, texts = _words(60, 11), []
    for i in range(150):  # half of every text is the same; each text has copies with more and more changes
        own = _words(60, 100 + i)
        for changes in range(0, 8, 2 + i % 5):
            copy = shared + own
            for at in rng.integers(0, len(copy), changes):
                copy[at] = f"x{rng.integers(1e6)}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), shingle=3, percent=85)
    assert 150 < len(set(group)) < len(texts)
    assert [r["component_id"] for r in rows.orderBy("doc_id").collect()] == group


def test_one_row_of_each_copy_stays(spark):
    text = " ".join(_words(60, 1))
    rows = [(1, text, "a", 0.1), (1, text, "a", 0.1), (2, text + " end", "b", None), (3, None, None, None), (1, "quite another text", "a", 0.2)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert kept.columns == ["doc_id", "text", "source", "score"]
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 3 and None in texts and "quite another text" in texts


@pytest.mark.parametrize("broadcast_rows", [1_000_000, 0])
def test_archived_copies_equal_a_plain_search(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(warc, "_BROADCAST_ROWS", broadcast_rows)
    # Made-up pages: one page with many copies, one repeated row, page ids missing or used twice, short copies.
    common, rare = "<p>common</p>" * 100, "<p>rare</p>" * 100
    pages = [(i, None, common) for i in range(40)] + [(50, "http://a.example/", rare), (51, None, rare), (51, None, rare)]
    pages += [(None, None, rare), (39, None, "once" * 300), (60, None, "short"), (61, None, "short"), (62, None, None)]
    pages += [(None, None, "nameless" * 200)] * 2
    largest = {}
    for page_id, _, html in pages:
        if page_id is not None and len(html or "") >= 1_000:
            largest[html] = max(page_id, largest.get(html, page_id))
    expected = []
    for page_id, _, html in pages:
        first = largest.get(html)
        refers_to = None if first == page_id else first
        payload = (html or "").encode()
        expected.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "response" if refers_to is None else "revisit", refers_to))
    archives = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), warc.archive_folder(spark))
    found = [tuple(r) for r in warc.read_archives(archives, payloads=False).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
