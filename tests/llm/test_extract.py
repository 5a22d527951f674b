"""Main text of web pages: unusual markup, and articles that recur across a host.  All pages are made up for the tests."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from tidemark.llm.extract import Page, main_text, text_of

STORY = "The whole story goes on. " * 9


@pytest.mark.parametrize("html, text", [
    ("<html><head><title>x</title><body><p>One</p><p>two</p>", "One two"),  # no end of head
    ("<head><title>x</title><p>One", "One"),
    ("<head><meta charset=utf-8>One", "One"),
    ("<body><form id=aspnet><p>Text of the page</p><input></form>", "Text of the page"),
    ("<p>A text that is longer</p><form><p>Search</p></form>", "A text that is longer"),
    ("<article><p>Story</p></article><form><p>A form that has far more text</p></form>", "Story"),
    ("<div class='x'>" + "<center>" * 30_000 + "deep", "deep"),
    ("<p>a<i>b</i>c<br>d", "abc d"),
    ("", ""),
])
def test_markup(html, text):
    started = time.monotonic()
    assert text_of(Page(html), set()) == text
    assert time.monotonic() - started < 5


def _on_host(spark, pages):
    rows = spark.createDataFrame([(i, "https://news.example/a", html, "kept", "kept") for i, html in enumerate(pages)], "page_id long, url string, html string, _page string, template string")
    found = main_text(rows).orderBy("page_id")
    assert found.columns == ["page_id", "url", "_page", "template", "text"]
    assert found.where("_page = 'kept' AND template = 'kept'").count() == len(pages)
    return [r["text"] for r in found.collect()]


def test_articles_published_on_several_pages_stay(spark):
    menu = "<div><a href=/>Home</a> <a href=/b>News</a></div>"
    inside = [f"<body>{menu}<article><h1>Title</h1><div>{STORY}</div><time>{i} May</time></article>" for i in range(6)]
    plain = [f"<body>{menu}<div>{STORY * 3}</div><div>{i} May</div>" for i in range(6)]
    assert _on_host(spark, inside) == [f"Title {STORY}{i} May" for i in range(6)]
    assert _on_host(spark, plain) == [f"{STORY * 3}{i} May" for i in range(6)]


def test_short_recurring_lines_stay_between_a_pages_own_passages(spark):
    pages = [f"<body><div>Site name</div><p>Is it number {i}?</p><div>Yes, it does.</div><p>More of {i * 3}.</p><div>Imprint</div>" for i in range(6)]
    assert _on_host(spark, pages) == [f"Is it number {i}? Yes, it does. More of {i * 3}." for i in range(6)]


def test_empty_tables_and_null_pages(spark):
    rows = spark.createDataFrame([(1, None, None), (1, None, None), (None, "x", " ")], "page_id long, url string, html string")
    assert [r["text"] for r in main_text(rows).collect()] == ["", "", ""]
    assert main_text(rows.where(F.lit(False))).collect() == []
