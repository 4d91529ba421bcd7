"""Page, archive, token file and vector operators over small rows, odd ones included."""

import base64
import gzip
import hashlib
import os

import numpy as np
import pytest

from weaklabel.llm import main_text, token_files, url_rules, vectors, warc

PAGES = [
    (1, "https://a.example.org/es/1", "<body><nav>Menu</nav><article><h1>T &amp; t</h1><p>One\n two<br>three<p>Four</article><footer>F</footer>"),
    (2, "http://B.com/fr/x?q=/de/", "<div class='sidebar'>S</div><div id=content><p>Text&nbsp;here</p></div><div class=cookie-notice>C</div>"),
    (3, None, None), (4, "no scheme", ""), (5, "x://spam-farm.net#f", "<script>var a='</p>';</script>plain <b>bold</b>"),
    (6, "http://org/en", "x" * 1500), (7, "http://c.org", "x" * 1500), (8, "http://sub.example.org/en/12", "short"), (9, "http://com/de/", "short"),
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(2)


def test_main_text(pages):
    text = {r.page_id: r.text for r in main_text.with_main_text(pages).collect()}
    assert text == {1: "T & t\nOne two three\nFour", 2: "Text here", 3: "", 4: "", 5: "plain bold", 6: "x" * 1500, 7: "x" * 1500, 8: "short", 9: "short"}


def test_branches_that_repeat_on_a_site_are_cut(spark):
    html = "<div class=k1>Read our terms</div><div class=k2><p>Story {0} of {0}</p><p>The end</p></div>"
    rows = [(i, "http://one.net/", html.format(i)) for i in range(20)]
    text = {r.text for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text == {f"Story {i} of {i}\nThe end" for i in range(20)}


@pytest.mark.parametrize("html", [
    "<div class=k0><a>{1}</a></div><div class=k1>Date {0}</div><article class=k2><h1>Our story</h1><div class=k3><p>It was long.</div></article><footer>F</footer>",
    "<div class=k0><a>{1}</a></div><div class=k1>Date {0}</div><div class=k2><h1>Our story</h1><section><p>It was long.</section></div><footer>F</footer>",
])
def test_an_article_shown_on_many_pages_of_a_site_stays(spark, html):
    rows = [(i, "http://one.net/", html.format(i, "menu " * i)) for i in range(20)]
    text = [r.text for r in main_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert len(text) == 20 and all(t.endswith("Our story\nIt was long.") for t in text)


@pytest.mark.parametrize("html, text", [
    ("<body><form id=f><nav>Menu</nav><main><p>Story</main><div class=footer>All rights reserved</div></form>", "Story"),
    ("<form><ul class=menu><li><a>Home</a><li><a>All our news</a></ul><div><p>A story without an article</div></form>", "A story without an article"),
    ("<div class='wrap has-sidebar'><article><p>Story</article><aside><article>More</article></aside></div><footer>All rights reserved</footer>", "Story"),
    ("<div class=with-navbar><div class=navbar><a>Home</a></div><p>A story</p></div>", "A story"),
    ("<article class='post category-social'>Story</article><div id=comments><article>Nice</article></div>", "Story"),
    ("<div><p>The story itself</div><div class=sidebar><article>Teaser</article></div>", "The story itself"),
    ("<p>Call us</p><div class=navbar><a>Home</a> <a>All our products</a></div><footer>All rights reserved</footer>", "Call us"),
])
def test_names_do_not_cut_what_holds_the_text(html, text):
    assert main_text._main_text(html, frozenset()) == text


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>T</title><meta charset=utf-8><body><p>Story</p></body></html>", "Story"),
    ("<head><title>T</title>\n<script>var a</script><p>Story", "Story"),
    ("<head><title>T</title>\nStory", "Story"),
    ("<head><noscript><img src=x>pixel</noscript><style>p {}</style></head><p>Story", "Story"),
    ("<p>One</p>\n<iframe src=x></iframe><iframe src=y>\n<p>Two</p><object data=z><p>Three</p>", "One\nTwo\nThree"),
    ("<head><noscript><link href=x><body><p>Story</p>", "Story"),
])
def test_elements_left_open_do_not_hide_the_page(html, text):
    assert main_text._main_text(html, frozenset()) == text


def test_url_rules(pages):
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages).collect()}
    assert got == {1: ("example.org/es/", "block"), 2: ("com/fr/", "allow"), 3: (None, "allow"), 4: (None, "allow"), 5: (None, "block"),
                   6: ("org/", "allow"), 7: (None, "allow"), 8: ("example.org/en/1", "block"), 9: ("com/de/", "block")}


def test_archives_round_trip_and_salvage(spark, pages, tmp_path):
    paths = warc.write_archives(pages, f"file://{tmp_path}/whole")
    records = [r for r in warc.read_archives(spark, paths, block_bytes=300).collect()]
    assert len(records) == len(PAGES) and all(r.headers for r in records)
    body = {r.headers["warc-record-id"]: bytes(r.block).split(b"\r\n\r\n", 1)[1] for r in records}
    kind = {r.headers["warc-record-id"]: (r.headers["warc-type"], r.headers.get("warc-refers-to")) for r in records}
    assert kind["<urn:page:6>"] == ("revisit", "<urn:page:7>") and body["<urn:page:6>"] == b""
    assert all(body[f"<urn:page:{i}>"] == (html or "").encode() for i, _, html in PAGES if i != 6)
    digest = {r.headers["warc-record-id"]: r.headers["warc-payload-digest"] for r in records}
    assert digest["<urn:page:6>"] == "sha1:" + hashlib.sha1(b"x" * 1500).hexdigest()
    # Made-up damage: bytes of one record are overwritten, and noise stands before the next.
    members = [warc._record("response", str(i), None, None, b"page %d" % i, 6, "0" * 40) for i in range(6)]
    broken = members[2][:40] + b"\0" * 20 + members[2][60:]
    (tmp_path / "broken.warc.gz").write_bytes(b"".join([*members[:2], broken, b"noise", *members[3:], members[0][:50]]))
    size = sum(map(len, members)) + 55
    for block in (60, 1 << 20):
        rows = warc.read_archives(spark, [f"file://{tmp_path}/broken.warc.gz"], block_bytes=block).collect()
        assert sorted(r.headers["warc-record-id"][10:-1] for r in rows if r.headers) == ["0", "1", "3", "4", "5"]
        start = len(members[0]) + len(members[1])
        assert sorted((r.start, r.end) for r in rows if not r.headers) == [(start, start + len(members[2]) + 5), (size - 50, size)]


def test_archives_compressed_as_a_whole_and_base32_digests(tmp_path):
    def record(i, block, stated):
        digest = base64.b32encode(hashlib.sha1(stated).digest()).decode()
        return f"WARC/1.0\r\nWARC-Record-ID: {i}\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    # Made-up damage: the second block is not the one that its digest was taken of.
    text = record(0, b"zero", b"zero") + record(1, b"0ne", b"one") + record(2, b"two", b"two")
    for name, data in (("a.warc", text), ("a.warc.gz", gzip.compress(text))):
        (tmp_path / name).write_bytes(data)
        rows = list(warc.salvage(f"file://{tmp_path}/{name}", 0, len(data), len(data)))
        assert [(h and h["warc-record-id"], b) for *_, h, b in rows] == [("0", b"zero"), (None, None), ("2", b"two")]


def test_archived_pages_without_id(spark, tmp_path):
    rows = [(1, "http://a.org", "one"), (None, "http://b.org", "three"), (None, None, "x" * 1500), (7, None, "x" * 1500)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = [(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, str(tmp_path)).collect()]
    assert sorted(got, key=repr) == [(1, 3, "response", None), (7, 1500, "response", None), (None, 1500, "revisit", 7), (None, 5, "response", None)]


def test_token_counts_across_blocks(spark, tmp_path):
    lengths = [5, 0, 0, 700, 3, 41, 0]
    tokens = np.concatenate([np.append(np.ones(n, "<u2"), 9) for n in lengths] + [np.ones(4)]).astype("<u2")
    (tmp_path / "a.tokens").write_bytes(tokens.tobytes() + b"\1")
    (tmp_path / "b.tokens").write_bytes(np.array([9], "<u2").tobytes())
    (tmp_path / "c.tokens").write_bytes(b"")
    for block in (16, 1 << 20):
        rows = token_files.document_token_counts(spark, [f"file://{tmp_path}"], 9, block_bytes=block).collect()
        got = sorted((os.path.basename(r.path), r.position, r.n_tokens) for r in rows)
        assert got == [("a.tokens", i, n) for i, n in enumerate([*lengths, 4])] + [("b.tokens", 0, 0)]


def test_similar_vectors(spark):
    random = np.random.default_rng(5)
    base = random.standard_normal((40, 16))
    near = base[:10] + 0.05 * random.standard_normal((10, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(np.vstack([base, near, base[:1], 2 * base[:1]]))]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] * 16), (104, [None, 1.0]), (105, [1.0, 0.0]), (106, [2.0, 0.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    link = unit @ unit.T >= 0.9
    assert all(got[i] == (link[i].sum() - 1, np.flatnonzero(link[i])[0]) for i, _ in rows)
    assert all(got[i] == (0, i) for i in range(100, 105)) and got[105] == got[106] == (1, 105)
