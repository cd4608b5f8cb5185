"""Extracted text against the article of each page, and against pages composed of known parts."""

from __future__ import annotations

import random
import re
import time
from html import unescape

import numpy as np
import pytest

from fleetpulse.llm.boosting import train
from fleetpulse.llm.extraction import (MAX_SAMPLE_CHARS, compose_page, extract_pages, fit, main_texts, page_texts, read_page,
                                       sample_pages)


def article(html: str) -> str:
    blocks = re.split(r"</?(?:p|h1)>", html[html.index("<article>") + 9:html.index("</article>")])
    return "\n".join(t for b in blocks if (t := " ".join(unescape(re.sub("<[^>]*>", " ", b)).split())))


def test_corpus(spark, small_dir):
    pages = {r.page_id: r for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()}
    rows = page_texts(spark, small_dir).collect()
    assert sorted(r.page_id for r in rows) == sorted(pages)
    for r in rows:
        assert (r.url, r.text, r.n_chars) == (pages[r.page_id].url, article(pages[r.page_id].html), len(r.text))


def test_composed_pages():
    rng = random.Random(9)
    paragraphs = [" ".join("w" * rng.randrange(1, 9) for _ in range(rng.randrange(3, 90))) for _ in range(300)]
    trees = fit([f"<p>{p}</p>" for p in paragraphs[:150]])
    pages = [compose_page(rng, paragraphs[150:]) for _ in range(200)]
    got = main_texts([html for html, _ in pages], trees)
    assert sum(g == "\n".join(main) for g, (_, main) in zip(got, pages)) >= 190


@pytest.mark.parametrize("html, blocks", [
    ("", []), ("plain &amp; text", ["plain & text"]), ("<p>a<b>b<p>c</b>d", ["ab", "cd"]), ("<ul><li>a<li>b<ul><li>c</ul></ul>", ["a", "b", "c"]),
    ("<script>if (a<b) {</script>x<!-- <p>no</p> -->y", ["xy"]), ("<div title='a>b'>c<br>d</div>", ["c d"]), ("a < b", ["a < b"]),
    ("<style>p{", []), ("</div></p>a", ["a"]), ("<td>a<td>b", ["a", "b"])])
def test_reading(html, blocks):
    assert read_page(html)[1] == blocks


@pytest.mark.parametrize("html, blocks", [
    ("<html><head><title>t</title><meta charset=utf-8><body><p>a</p>", ["a"]), ("<head><style>p{}</style><p>a<p>b", ["a", "b"]),
    ("<head><title>t</title>a", ["a"]), ("<head><noscript><img src=x></noscript><link></head><p>a", ["a"]),
    ("<div><button>no</div><p>a</p>", ["a"]), ("<div><select><option>no<option>no</div>a", ["a"]), ("<p>a<svg class=x />b</p>c", ["ab", "c"]),
    ("<p><svg><title/><path d='M0'/><g></svg>a</p>", ["a"]), ("<ul><li>a<button>no<li>b</ul>c", ["a", "b", "c"]),
    ("<button><div>no</div>no</button>a", ["a"]), ("<ul><li><template><li>no</li></template>a</ul>", ["a"]), ("a<textarea><p>no", ["a"])])
def test_skipped_elements_end_with_their_parent(html, blocks):
    assert read_page(html)[1] == blocks


def test_odd_rows(spark):
    pages = spark.createDataFrame([(1, "u", None, 0), (1, None, "", 0), (None, "v", "<p>" * 3000 + "x", 0)], "page_id long, url string, html string, text int")
    assert [(r.page_id, r.url, r.n_chars) for r in extract_pages(pages.limit(2)).collect()] == [(1, "u", 0), (1, None, 0)]
    assert extract_pages(pages).count() == 3
    assert extract_pages(pages.limit(0)).collect() == []


def test_boosted_trees():
    x = np.random.default_rng(0).normal(size=(4000, 4))
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    assert ((train(x[:3000], y[:3000]).log_odds(x[3000:]) > 0) == y[3000:]).mean() > 0.95


def test_broken_pages_are_read_once():
    """Made-up pages of markup that never closes; reading each tag to the end again would take minutes."""
    begun = time.process_time()
    for html in ("<a " * 100_000, '<a "<a" ' * 50_000 + "<b", "<!" * 100_000, "<b>" * 20_000 + "</i>" * 20_000 + "<div></div>" * 20_000,
                 "<button>" + "<b>" * 20_000):
        assert read_page(html)[1] == []
    assert time.process_time() - begun < 30
    assert read_page("<p>one<b two</p><p>three")[1] == ["one", "three"]


def test_the_sample_leaves_out_very_long_pages(spark):
    rows = [(1, "<p>a</p>"), (1, "<p>b</p>"), (2, "<p>" + "x" * MAX_SAMPLE_CHARS), (3, None), (None, "<p>c</p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    assert sample_pages(pages) == ["<p>a</p>"]
    assert sample_pages(pages.limit(0)) == []
