"""Pages as they are found: odd class names, hidden parts, deep trees and long lists. All are made up for the tests."""

from __future__ import annotations

import time

import pytest

from adtrail.llm.main_text import align, extract_main_text, parse, texts

PAGE = "page_id long, url string, html string"


def text_of(html):
    return " ".join(node.text for node in texts(parse(html)))


@pytest.mark.parametrize("opening", [
    '<div style="overflow:hidden">', '<div aria-hidden="false">', '<div class="content-sidebar-wrap">', '<div class="no-sidebar">',
    '<p class="share-price">', '<div data-role="banner">', '<div title="hidden menu">', "<div data-id='ad'>",
])
def test_text_stays(opening):
    assert text_of(f"<p>one</p>{opening}two</div><p>three") == "one two three"


@pytest.mark.parametrize("opening", [
    '<div class="ad">', '<div class="left site-footer">', '<div id=sidebar-2>', "<div hidden>", '<div role="banner">', '<div class="cookie_notice">',
    "<nav>", '<div class="share-buttons">',
])
def test_surroundings_go(opening):
    name = opening[1:].split()[0].strip(">")
    assert text_of(f"<p>one</p>{opening}two</{name}><p>three") == "one three"


def test_deep_pages(spark):
    deep = "<div>" * 1200
    pages = [(i, "http://deep.example/a", f"{deep}<p>Site title</p><p>story {'abcde'[i]} is told here at length</p>") for i in range(5)]
    found = extract_main_text(spark.createDataFrame([*pages, pages[0]], PAGE)).collect()
    assert sorted((r["page_id"], r["text"]) for r in found) == sorted(
        (i, f"story {'abcde'[i]} is told here at length") for i in (0, 0, 1, 2, 3, 4)
    )


def test_long_pages_align_quickly():
    a, b = (parse("".join(f"<p>{word} {i}</p>" for i in range(5000))) for word in ("first", "other"))
    began = time.monotonic()
    assert len(align(a, b)) == 5000
    assert time.monotonic() - began < 30


def test_no_pages_and_extra_columns(spark):
    pages = spark.createDataFrame([(1, None, None, "x", 3), (2, "", "<p>a</p>", None, None)], PAGE + ", host string, key int")
    assert sorted(map(tuple, extract_main_text(pages).collect())) == [(1, None, ""), (2, "", "a")]
    assert extract_main_text(pages.limit(0)).count() == 0
