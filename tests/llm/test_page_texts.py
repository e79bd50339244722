"""Main text of pages: what belongs to an article stays, what belongs to the site goes."""

from __future__ import annotations

import os
import time

import pytest

from rowgate.llm import html_text

SCHEMA = "page_id long, url string, html string, host string, share int, template string"


@pytest.fixture(scope="module", autouse=True)
def library_on_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def texts(spark, pages: list[str | None], url: str | None = "https://site.example/a") -> list[str]:
    rows = spark.createDataFrame([(i, url, page, "h", 1, "t") for i, page in enumerate(pages)], SCHEMA)
    found = html_text.main_texts(rows).orderBy("page_id").collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return [r.text for r in found]


def test_article_parts_stay_and_site_parts_go(spark):
    # Made-up recipes of one site: all share a list item, a table cell, a paragraph and a box of links.
    pages = [
        f"""<body><div><p>Site of recipes</p></div><article><h2 id="related-work">Dish {i}</h2><p class="notice-period">Step {i}</p>
        <ul><li>Serves four people</li></ul><table><tr><td>Price</td><td>{i}</td></tr></table><h3 class="comments-on-the-plan">Plan</h3>
        <div><a href="/x">More</a> dishes</div><div class="site-footer">Foot {i}</div><div class="ad-slot top">Buy {i}</div></article></body>"""
        for i in range(6)
    ]
    assert texts(spark, pages) == [f"Dish {i}\nStep {i}\nServes four people\nPrice\n{i}\nPlan" for i in range(6)]


def test_odd_pages(spark):
    pages = [None, "", "no markup &amp; more", "<p>a  b<br>c<p>d", "<article>x<script>1 < 2</script></article>", '<a title="x>y">z</a>', "<p hidden>a</p>b", "<!-- a"]
    expected = ["", "", "no markup & more", "a b c\nd", "x", "z", "b", ""]
    assert texts(spark, pages) == expected == texts(spark, pages, None)
    assert texts(spark, []) == []


@pytest.mark.parametrize("part", ["<a ", "<b>", "<b><p>x</p>", "<li>x<td>", "<!-- ", "<i></u>", '<a "\'>', "<"])
def test_malformed_pages_take_linear_time(part):
    started = time.time()
    page = html_text.Page(part * (1_000_000 // len(part)))
    page.text(set())
    assert time.time() - started < 20
