"""Anchor extraction, keyword filter and resolution; the page is made up."""

from statpanel.operators import links as L
from statpanel.sources.links import extract_links

HTML = (
    '<html><head><script>var s=\'<a href="/js">data</a>\';</script></head><body>'
    '<a href="/x">Census <b>2016</b></a>'
    '<!-- <a href="/hidden">data</a> -->'
    '<a href="https://e.org/A.PDF">f</a>'
    '<a href="/about">About</a>'
    '<a name="data">data</a>'
    "<A HREF=/t.csv class=x>Table &amp; more</A>"
    "<a class='dl' href='HTTP://m.org/s.xlsx'> <i>Survey</i> 2001 </a>"
    '<a href="/q?a=1&amp;b=2" title="t">x</a>'
    "</body></html>"
)


def _links(spark):
    pages = spark.createDataFrame([(1, HTML)], "page_id long, html string")
    return extract_links(pages)


def test_extract_in_document_order(spark):
    got = [(r.pos, r.href, r.text) for r in _links(spark).orderBy("pos").collect()]
    assert got == [
        (0, "/x", "Census2016"),
        (1, "https://e.org/A.PDF", "f"),
        (2, "/about", "About"),
        (3, "/t.csv", "Table & more"),
        (4, "HTTP://m.org/s.xlsx", "Survey2001"),
        (5, "/q?a=1&b=2", "x"),
    ]


def test_filter_and_resolve(spark):
    kept = L.filter_links(_links(spark))
    out = L.resolve_links(kept, __import__("pyspark.sql.functions", fromlist=["lit"]).lit("https://s.org"))
    got = sorted((r.pos, r.url) for r in out.collect())
    assert got == [
        (0, "https://s.org/x"),
        (1, "https://e.org/A.PDF"),
        (3, "https://s.org/t.csv"),
        (4, "https://s.orgHTTP://m.org/s.xlsx"),
    ]


def test_numeric_references_are_decoded(spark):
    html = '<a href="/a?x=1&#38;y=2">caf&#233; &#x2014; &#128512; &amp;#233; &#0;</a>'
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    r = extract_links(pages).first()
    assert r.href == "/a?x=1&y=2"
    assert r.text == "caf\u00e9 \u2014 \U0001F600 &#233; &#0;"


def test_quoted_brackets_missing_blanks_and_open_anchors(spark):
    html = (
        '<a title="a > b" href="/1">one</a><a title="q"href=/2>two</a><a href="/3">open <i>three</i>'
        '<a title="x href=/no" class=c>none</a><a HREF=\'/4\'>caf&eacute; &#38;lt; &#0000233; &bogus;</a><abbr href="/no">x</abbr>'
        '<a href="/5">last'
    )
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = [(r.href, r.text) for r in extract_links(pages).orderBy("pos").collect()]
    assert got == [
        ("/1", "one"), ("/2", "two"), ("/3", "openthree"), ("/4", "caf\u00e9 &lt; \u00e9 &bogus;"), ("/5", "last"),
    ]


def test_text_nodes_end_at_real_tags_and_comments(spark):
    html = (
        '<a href="/1"><img alt="a > b">data</a><a href="/2">Census <!-- x --> 2016</a>'
        '<a href="/3">1 < 2 <b>three</b></a><a href>none</a><a title="t" href >blank</a>'
        '<a hreflang="en">other</a><a class=href>class</a><a href= "/4" >five</a>'
    )
    pages = spark.createDataFrame([(1, html)], "page_id long, html string")
    got = [(r.href, r.text) for r in extract_links(pages).orderBy("pos").collect()]
    assert got == [
        ("/1", "data"), ("/2", "Census2016"), ("/3", "1 < 2three"), ("", "none"), ("", "blank"), ("/4", "five"),
    ]
