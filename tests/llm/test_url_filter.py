"""Addresses that pages name for themselves, in every spelling that browsers follow."""

from __future__ import annotations

import time

import pytest

from hoursync.llm import url_filter

PAGE = "http://Site.com/a/b/page?x=1"
REFRESH = '<meta http-equiv="refresh" content="0; url={}">'
CANONICAL = '<link rel="canonical" href="{}">'


@pytest.mark.parametrize(
    ("html", "alias"),
    [
        (CANONICAL.format("//Other.net/p"), "http://other.net/p"),
        (CANONICAL.format("/p"), "http://site.com/p"),
        (CANONICAL.format("p"), "http://site.com/a/b/p"),
        (CANONICAL.format("../p?q=../r"), "http://site.com/a/p?q=../r"),
        (CANONICAL.format("./../../../.."), "http://site.com/"),
        (CANONICAL.format("?y=2&amp;z=3"), "http://site.com/a/b/page?y=2&z=3"),
        (CANONICAL.format("HTTPS://Other.NET/P"), "https://other.net/P"),
        (REFRESH.format("'http://other.net/p'"), "http://other.net/p"),
        (CANONICAL.format("mailto:someone"), None),
        (CANONICAL.format("#top"), None),
    ],
)
def test_aliases_are_resolved(spark, html, alias):
    pages = spark.createDataFrame([(PAGE, html)], "url string, html string")
    found = {r.alias for r in url_filter.alias_links(pages).collect()}
    assert found == {"http://site.com/a/b/page?x=1"} | ({alias} if alias else set())


def test_aliases_of_blocked_pages_are_blocked(spark):
    rows = [(1, "http://Bad.net/p?a=1&b=2", None), (2, "http://site.com/", CANONICAL.format("//BAD.net/p?a=1&amp;b=2"))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.verdict for r in url_filter.judged_pages(pages).collect()} == {1: "block", 2: "block"}


def test_pages_of_unclosed_tags_are_read_once(spark):
    unclosed = [opening * 100_000 for opening in ("<link ", "<meta ", "<meta http-equiv=refresh ", "<link rel=canonical ")]
    unclosed.append("<meta http-equiv=refresh " + "content=" * 100_000)
    pages = spark.createDataFrame([(n, "http://a.b/", html) for n, html in enumerate(unclosed)], "page_id long, url string, html string")
    started = time.monotonic()
    assert {r.verdict for r in url_filter.judged_pages(pages).collect()} == {"allow"}
    assert time.monotonic() - started < 60
