"""Text extraction, white space, truncation and timestamp parsing on hand-built rows."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from fedtox.functions.html import plain_text
from fedtox.functions.text import collapse_ws, html_to_text, is_blank, strip_ws, token_set
from fedtox.functions.timeparse import parse_iso_utc
from fedtox.operators.filters import drop_blank_text
from fedtox.operators.text import extract_plaintext, truncate_for_request

HTML_CASES = [
    ("<p>one</p><p>two<br>three</p>", "one two three"),
    ('<p>hi <a href="/u">@<span>sam</span></a></p>', "hi @sam"),
    ("<p>a &amp;lt; b &lt;i&gt; it&#39;s</p>", "a &lt; b <i> it's"),
    ('<script>var t="</p>";</script><nav>menu</nav><article><p>body</article><footer>f</footer>', "body"),
    ("plain text", "plain text"),
    ("plain  \t text here ", "plain text here"),
    ('<img alt="cat">', ""),
    ("<p>&nbsp;</p>", ""),
    ("", ""),
    ("<!-- hidden --><p>shown</p>", "shown"),
    ('<div class="x ad y">buy</div><aside>side</aside><p>kept</p>', "kept"),
    ("<html><head><title>t</title><style>p{}</style></head><body><p>b<b>o</b>ld</p>", "bold"),
    ("<p>日本語のテキスト🙂</p>", "日本語のテキスト🙂"),
    (None, None),
]


def test_html_to_text(spark):
    df = spark.createDataFrame([(i, c) for i, (c, _) in enumerate(HTML_CASES)], "i int, c string")
    got = {r.i: r.p for r in df.select("i", html_to_text(F.col("c")).alias("p")).collect()}
    for i, (_, want) in enumerate(HTML_CASES):
        assert got[i] == want, HTML_CASES[i]


def test_blank_strip_and_tokens(spark):
    df = spark.createDataFrame([(" \t　x  ",), ("   ",), ("",), (None,), ("a b a\tc",)], "s string")
    rows = df.select(strip_ws(F.col("s")).alias("s"), is_blank(F.col("s")).alias("b"), collapse_ws(F.col("s")).alias("c"), token_set(F.col("s")).alias("t")).collect()
    assert [r.s for r in rows] == ["x", "", "", None, "a b a\tc"]
    assert [r.b for r in rows] == [False, True, True, True, False]
    assert rows[4].c == "a b a c"
    assert sorted(rows[4].t) == ["a", "b", "c"]


@pytest.mark.parametrize(
    "text,kept",
    [("a" * 20400, 20400), ("a" * 20401, 20391), ("é" * 10205, 10195), ("€" * 7000, 6800), ("ab", 2)],
)
def test_truncation(spark, text, kept):
    row = truncate_for_request(spark.createDataFrame([(text,)], "plaintext string")).first()
    assert row.chars_kept == kept
    assert row.request_text == text[:kept]
    assert row.bytes_kept == len(text[:kept].encode("utf-8")) <= 20400
    assert row.truncated == (kept < len(text))


def test_truncation_brute_force(spark):
    # Mixed-width texts near the budget, checked against a direct character loop.
    texts = [("x€é🙂" * 3000)[:n] for n in (5000, 6000, 7000, 9000, 12000)]
    rows = truncate_for_request(spark.createDataFrame([(t,) for t in texts], "plaintext string"), max_bytes=20400).collect()
    for t, r in zip(texts, rows):
        cut = t
        while len(cut.encode("utf-8")) > 20400:
            cut = cut[:-10]
        assert r.chars_kept == len(cut)


def test_parse_iso_utc(spark):
    cases = [
        ("2024-01-01T00:00:00Z", dt.datetime(2024, 1, 1)),
        ("2024-12-31T23:59:59.500Z", dt.datetime(2024, 12, 31, 23, 59, 59, 500000)),
        ("2024-01-01T00:30:00+01:00", dt.datetime(2023, 12, 31, 23, 30)),
        ("2024-01-02T10:02:51-03:00", dt.datetime(2024, 1, 2, 13, 2, 51)),
        ("2024-05-01T12:00:00", dt.datetime(2024, 5, 1, 12)),
        ("not a date", None),
        ("1718200000", None),
        ("2024-13-01T00:00:00Z", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(cases)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", parse_iso_utc(F.col("s")).alias("t")).collect()}
    for i, (_, want) in enumerate(cases):
        assert got[i] == want, cases[i]


HTML_TEXTS = [
    # Elements that end where the next one begins, or with the one around them.
    ('<p class="ad">buy<p>kept</p> more', "kept more"),
    ('<ul><li class="ad">buy<li>kept</ul>after', "kept after"),
    ('<ul><li>a<ul><li class="ad">b</ul>c<li>d</ul>', "a c d"),
    ('<table><tr><td class="ad">x<td>y<tr><td>z</table>t', "y z t"),
    ("<dl><dt class=ad>a<dd>b</dl>c", "b c"),
    ('<div><span class="ad">x</div>y', "y"),
    ('<span class="ad"><div>x</span>y</div>z</span>w', "w"),
    ("<head><title>t</title><p>hi", "hi"),
    ("<p>x<b>y</p>z</b>w", "xy zw"),
    # Signs that open nothing, and what takes the rest of the page.
    ("a < b &amp;lt; 3<4", "a < b &lt; 3<4"),
    ("a<!-- b -->c<!--d", "a c"),
    ('<a title="x>y">l</a>m <a href="', "lm"),
    ("<SCRIPT>'</p>' </scripts></Script >ok", "ok"),
]


@pytest.mark.parametrize(("html", "text"), HTML_TEXTS)
def test_html_elements_end_where_html_says(html, text):
    assert plain_text(html) == text


@pytest.mark.parametrize("part", ["<!--", "<a ", "<div>", "<b>", "<p><b>", "</i>", "<a b='", "<script>", "<", "<table><td>", "&#", "<i><div><b></i>"])
def test_broken_pages_are_read_in_linear_time(part):
    def seconds(size):
        began = time.process_time()
        plain_text(part * (size // len(part)))
        return time.process_time() - began

    assert seconds(200_000) < 5


def test_text_is_extracted_once_before_a_filter(spark):
    posts = spark.createDataFrame([("1", "<p>some words</p>"), ("2", "<p> </p>")], "_id string, content string")
    kept = drop_blank_text(extract_plaintext(posts))
    assert kept._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in kept.collect()] == [("1", "some words")]
