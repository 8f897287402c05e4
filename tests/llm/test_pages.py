"""Page texts from made-up markup, and exact round trips of web archives."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sparkmart.llm import extraction, warc
from sparkmart.session import new_work_folder


def page(body, n=1):
    """A made-up page of one site, with all that surrounds its article."""
    return f"""<!DOCTYPE html><html><head><title>T{n}</title><style>p {{}}</style></head><body class="has-sidebar">
<header><a href="/">Site</a></header><div class="cookie-notice">We use cookies</div>
<nav><ul><li>Home<li>About {n}</ul></nav><div class="layout sidebar-left"><aside>Related {n}</aside>
<article><header><h1>Title {n}</h1></header>{body}<div class="share">Share this</div>
<form><input name=q><button>Subscribe</button></form></article></div>
<section id="comments"><p>Reader: nice {n}</p></section><script>document.write("<p>no</p>")</script>
<div class="adSlot">Buy {n}</div><footer>&copy; Site</footer></body></html>"""


BODIES = {
    "<p>One&amp;two&nbsp;three</p><p>a <b>b</b><i>c</i>\n d": "One&two three\na bc d",
    "<p>x<br>y<ul><li>l1<li>l2</ul><blockquote title='a>b'>q</blockquote>": "x y\nl1\nl2\nq",
    "<p>5 &lt; 6 &#233;&#x1F600;</p><!-- <p>no</p> --><p></p>": "5 < 6 é😀",
}


def test_articles_without_their_surroundings(spark):
    rows = [(i, f"http://a.example/{i}", page(body, i), "clash") for i, body in enumerate(BODIES)]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string"),
                                    "page_id", "url", "html").collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\n{t}" for i, t in enumerate(BODIES.values())}
    assert all(r.n_chars == len(r.text) for r in found)


def test_pages_without_an_article_element(spark):
    html = "<div id=menu>Home</div><div><div>Read more</div><div><p>Long text number {0} here.</p><p>And {0} more.</p></div></div>"
    rows = [(i, f"http://b.example/{i}", html.format(i)) for i in range(4)]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"),
                                    "page_id", "url", "html").collect()
    assert {r.page_id: r.text for r in found} == {i: f"Long text number {i} here.\nAnd {i} more." for i in range(4)}


def texts_of(spark, pages):
    rows = [(i, f"http://e.example/{i}", html) for i, html in enumerate(pages)]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"),
                                    "page_id", "url", "html").collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_title_and_lead_beside_a_nested_body(spark):
    html = "<div><h1>Title {0}</h1><p>Lead {0}</p><div><p>Long body {0}" + " and more" * 40 + "</p></div></div>"
    assert texts_of(spark, [html.format(i) for i in range(4)]) == [
        f"Title {i}\nLead {i}\nLong body {i}" + " and more" * 40 for i in range(4)]


def test_copies_of_an_article_keep_their_text(spark):
    copy = "<nav>Page {0}</nav><article><p>Start</p><section>Only here</section></article>"
    other = "<article><p>Other {0}</p><div>Print this</div></article>"
    assert texts_of(spark, [copy.format(i) for i in range(6)] + [other.format(i) for i in range(4)]) == [
        "Start\nOnly here"] * 6 + [f"Other {i}" for i in range(4)]


def test_template_beside_an_article_in_equal_elements(spark):
    html = "<div><p>Welcome</p></div><div><h2>Notes</h2><p>Article {0}</p><p>goes on {0}</p></div>"
    assert texts_of(spark, [html.format(i) for i in range(4)]) == [f"Notes\nArticle {i}\ngoes on {i}" for i in range(4)]


def test_names_take_nothing_out_of_articles(spark):
    html = """<title>Tab {0}</title><article><h2 id="related-work">Related {0}</h2><p id="notice-period">Notice {0}</p>
    <table class="share-prices"><tr><td>Price {0}</table>{1}</article>"""
    # Only one page has it, so it is no furniture of the site.
    once = '<div class="comment">Said once</div>'
    assert texts_of(spark, [html.format(i, "" if i else once) for i in range(5)]) == [
        f"Related {i}\nNotice {i}\nPrice {i}" + ("" if i else "\nSaid once") for i in range(5)]


def test_surroundings_below_many_elements(spark):
    html = "<div>" * 70 + "<nav>MENU</nav><p>Text {0}</p><footer>FOOT</footer>"
    assert texts_of(spark, [html.format(i) for i in range(4)]) == [f"Text {i}" for i in range(4)]


def shape(parts, pages):
    """A wrapper as text: tags by letter, # for a slot, (...)+ for what repeats and (...)? for what is optional."""
    found = ""
    for part in parts:
        inner = ("#" if part.value is None else "=") if part.kind == extraction._TEXT else f"<{shape(part.inner, part.pages)}>"
        found += inner + "+" * part.repeats + "?" * (part.pages != pages)
    return found


@pytest.mark.parametrize("pages, expected", [
    (["<p>a</p>", "<p>a</p>"], "<=>"),
    (["<p>a</p>", "<p>b</p>"], "<#>"),
    (["<p>a</p>", "<h1>t</h1><p>a</p>"], "<=>?<=>"),
    (["<ul><li>a</ul>", "<ul><li>a<li>b<li>c</ul>"], "<<#>+>"),
    (["<dl><dt>a<dd>b</dl>", "<dl><dt>a<dd>b<dt>c<dd>d</dl>", "<dl><dt>a<dd>b</dl>"], "<<#>+<#>+>"),
    (["<div><p>a</div><h2>x</h2>", "<div>t<p>b</div>"], "<=?<#>><=>?"),
])
def test_aligned_pages(pages, expected):
    parts = []
    for n, html in enumerate(pages):
        parts = extraction.align(parts, extraction.read_stream(extraction.parse(html)[1], n))
    assert shape(parts, (1 << len(pages)) - 1) == expected


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "", ""), (3, "no host", "plain text"), (4, "http://c.example", "<p>cut off <b"),
            (5, "http://c.example", "<div>" * 50_000 + "deep"), (5, "http://c.example", "<p>again"), (6, "http://d.example", "<nav>x</nav>")]
    found = extraction.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string"),
                                    "page_id", "url", "html").collect()
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, ""), (2, ""), (3, "plain text"), (4, "cut off"), (5, "again"), (5, "deep"), (6, "")]
    empty = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert extraction.extract_text(empty, "page_id", "url", "html").count() == 0


@pytest.fixture(scope="module")
def captures(spark):
    long = "<p>ü" + "x" * 200
    rows = [(i, f"https://www.{'ab'[i % 2]}.example/{i % 5}", long if i % 3 == 0 else f"{long}{i}") for i in range(40)]
    rows += [(-7, "http://c.example/negative", "short"), (100, None, None), (101, "http://c.example/a b\r\nX: y", "short"), (102, "http://c.example", "short"),
             (103, "http://c.example", "ends with breaks\r\n\r\nWARC/1.1\r\n\r\n")]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def test_archives_come_back_exactly(spark, captures, monkeypatch):
    # Small ranges, so that several are merged.
    monkeypatch.setattr(warc, "CAPTURES_PER_RANGE", 10)
    folder = f"{new_work_folder(spark, 'test')}/warc"
    warc.write_archives(captures.repartition(5), folder, "page_id", "url", "html", F.lit("2026-01-01 00:00:00").cast("timestamp"))
    found = warc.merged_index(spark, folder).orderBy("range", "place").collect()
    rows = {r.page_id: (r.html or "").encode() for r in captures.collect()}
    assert sorted(r.page_id for r in found) == sorted(rows)
    for r in found:
        payload = rows[r.page_id]
        first = min(i for i, other in rows.items() if other == payload)
        original = first if len(payload) >= 100 and first != r.page_id else None
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == ("revisit" if original is not None else "response", original)
    order = [(r.url_key, r.captured, r.page_id) for r in found]
    assert order == sorted(order) and len({r.range for r in found}) > 1


def test_loser_tree_merges_any_runs():
    for runs in ([], [[]], [["b"]], [["a", "c"], [], ["a", "b"], ["d"], ["0"]], [[str(i)] * 3 for i in range(9)]):
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_damaged_archives_are_refused():
    with pytest.raises(ValueError, match="no WARC record"):
        list(warc.read_records(b"WARC/1.1\r\nContent-Length: 1"))
