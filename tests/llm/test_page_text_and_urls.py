"""Main text of pages and verdicts on addresses. All pages and addresses are made up for the tests."""

from __future__ import annotations

import pytest

from cnvwatch.llm.page_text import extract_page_text, main_text
from cnvwatch.llm.url_filter import judge_urls, train_url_model

PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><nav><a href=/>Home</a> <a href=/x>More</a></nav>
<div class="ad">Buy now, buy cheap, buy all that you can carry home today.</div>
<article><h1>A  day</h1><p>The ferry left at nine &amp; came back after dark, with all aboard.<p>Short.</p></article>
<div id="comments">I like this story, it is the best story that I have read.</div><footer>&copy; 2024</footer></body></html>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "A day The ferry left at nine & came back after dark, with all aboard. Short."


@pytest.mark.parametrize("html", [None, "", "<p>", "<", "<![x]>", "<script>only()</script>"])
def test_pages_without_text(html):
    assert main_text(html) in ("", "<")


def test_ratio_finds_the_text_of_a_page_without_an_article():
    text = "<p>The ferry is long enough to carry all of its passengers at once.</p><ul><li>One</li><li>Two</li></ul><table><tr><td>3</td><td>Four</td></tr></table>"
    html = f"<body><div><a href=/>Home</a> | <a href=/n>News</a></div><div><h1>Ferries</h1></div><div>{text}</div><div><a href=/i>Imprint</a></div></body>"
    assert main_text(html) == "Ferries The ferry is long enough to carry all of its passengers at once. One Two 3 Four"
    menu_inside = f"<body><ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/o>Old</a><li><a href=/p>Press</a></ul>{text}</body>"
    assert main_text(menu_inside) == "The ferry is long enough to carry all of its passengers at once. One Two 3 Four"


def test_names_that_only_share_a_word_with_asides_stay():
    html = """<article><h1>T</h1><section id="related-work"><p>Earlier ferries were slower.</p></section>
    <p class="lead social-history">They carried mail.</p><div class="related-posts"><p>Read this as well.</p></div><div class="x comments">Nice.</div></article>"""
    assert main_text(html) == "T Earlier ferries were slower. They carried mail."


def test_extraction_keeps_every_row(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, 5), (1, "u", PAGE, 5), (None, None, None, None)], "page_id int, url string, html string, text int")
    assert sorted(r["n_chars"] for r in extract_page_text(pages).collect()) == [0, len(main_text(PAGE)), len(main_text(PAGE))]
    assert extract_page_text(pages.limit(0)).count() == 0


def test_rules_come_first_and_the_model_judges_the_rest(spark):
    words = "<p>green tea house garden river casino winner " * 3
    urls = [
        "https://a.example.net/en/1", "http://EXAMPLE.net/x", "https://example.com/de/", "https://b.org/fr/2?x", "https://notexample.org/fr", None, "no address",
        "https://casinowinner.example.com/a", "https://casinowinner.example.com/b", "https://greentea.example.com/a", "https://riverhouse.example.com/b#c",
    ]
    pages = spark.createDataFrame([(i, u, words) for i, u in enumerate(urls)], "page_id int, url string, html string")
    found = {r["page_id"]: r for r in judge_urls(pages, train_url_model(pages)).collect()}
    assert [found[i]["rule"] for i in range(7)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None]
    assert [found[i]["verdict"] for i in (0, 1, 2, 3, 7, 8, 9, 10)] == ["allow", "block", "block", "allow", "block", "block", "allow", "allow"]
    assert (found[5]["host"], found[6]["path"], found[10]["path"]) == ("", "", "/b")
