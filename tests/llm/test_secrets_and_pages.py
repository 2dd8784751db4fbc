"""Secrets in texts with very many matches, and articles on pages with awkward markup."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from lossweave.llm import page_text, secrets

ARTICLE = "<article><h1>Title</h1><p>The text of the article.</p>{}</article>"
WHOLE = "Title\nThe text of the article."
FORMS = [("assign", secrets.ASSIGNMENT), ("access", secrets.ACCESS_KEY), ("hex", secrets.HEXADECIMAL)]


def test_digests_and_counts_match_a_scan_with_python(spark, tmp_path):
    """All credentials here are made up for the test."""
    rng = random.Random(6)
    pieces = ["password=hunter22", "token: 'abc'", "AKIA" + "Q7" * 9, "é", "deadbeef" * 4, "plain words",
              "secret = " + "ab" * 20, "日本", "0123456789abcdef" * 2 + "xyz"]
    texts = [None, "", *[" ".join(rng.choices(pieces, k=k)) for k in (1, 7, 255, 256, 257, 900)]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    for row in secrets.secrets_in_corpus(spark, str(tmp_path)).collect():
        found = [(m.start(), kind, m.end(), name) for kind, (name, pattern) in enumerate(FORMS)
                 for m in re.finditer(pattern, texts[row.doc_id] or "")
                 if kind or len(m[2]) >= secrets.LEAST_VALUE]
        base = [f"{name}:{start}:{end}" for start, _, end, name in sorted(found)]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == base
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(
            sum(kind == k for _, kind, *_ in found) for k in range(3))


def test_strings_that_a_known_form_overlaps_are_not_candidates(spark):
    spans = [(0, 10, 0), (5, 30, 3), (40, 70, 3), (60, 65, 1), (80, 110, 3), (110, 120, 2), (120, 150, 3),
             (200, 230, 2), (200, 230, 3)]
    rows = spark.createDataFrame([(1, (a, kind, b, "x")) for a, b, kind in spans] + [(2, (5, 3, 30, "y"))],
                                 "row_no long, span struct<start: int, kind: int, end: int, found: string>")
    free = {(r.row_no, r.span.start) for r in secrets.strings_elsewhere(rows).collect()}
    assert free == {(1, 80), (1, 120), (2, 5)}


@pytest.mark.parametrize(("page", "expected"), [
    ('<div class="content-sidebar-wrap">' + ARTICLE + '<div class="sidebar">More</div></div>', WHOLE),
    ('<div class="page has-header"><nav>Menu</nav>' + ARTICLE + "</div>", WHOLE),
    ('<p class="ad">Buy now' + ARTICLE, WHOLE),
    ('<ul><li class="menu">Home</ul>' + ARTICLE, WHOLE),
    ('<li class="menu">Home' + ARTICLE, WHOLE),
    (ARTICLE.format('<p class="notice-period">Notice</p><table class="share-prices"><tr><td>9</table>'
                    '<div class="share-buttons">Share</div>'), WHOLE + "\nNotice\n9"),
    ("<div>" + "A long text without a tag of its own. " * 20 + "</div><article>Teaser</article>",
     ("A long text without a tag of its own. " * 20).strip()),
    ('<div class="comments"><article>' + "A long comment. " * 30 + "</article></div>" + ARTICLE, WHOLE),
    ('<div class="page has-header"><div><p>No article tag, but most of the page</div></div>'
     "<footer>End</footer>", "No article tag, but most of the page"),
])
def test_an_article_is_found_whatever_surrounds_it(page, expected):
    assert page_text.main_text(page.replace("{}", ""), frozenset()) == expected


def test_the_template_separates_text_on_pages_without_article_tags(spark):
    """The host's recurring texts go, whatever their names; the rest of each page stays."""
    page = ('<div class="x1">Site name</div><div class="x2">Latest offers</div><div class="x3"><p>Story {0}'
            '</p><p>More of {0}</p></div><div class="x4">Terms of use</div>')
    rows = [(k, "http://host/a", page.format(k)) for k in range(12)]
    found = page_text.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Story {k}\nMore of {k}" for k in range(12)}


def test_a_text_is_template_only_in_its_role(spark):
    """The same words in a menu and in the story: only the menu's are the host's."""
    page = ('<div><b>Site name</b></div><ul><li>Weather</li></ul><div><h2>Story {0}</h2><p>{1}</p></div>'
            '<div><i>Terms of use</i></div>')
    rows = [(k, "http://host/a", page.format(k, "Weather" if k == 5 else f"Rain {k}")) for k in range(12)]
    found = page_text.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {
        k: f"Story {k}\nWeather" if k == 5 else f"Story {k}\nRain {k}" for k in range(12)}


def test_classes_must_keep_their_order_and_nest():
    classes = {"a": (0, 2), "b": (0, 2), "c": (1, 2), "d": (1, 2)}
    nested = list(page_text.follow_classes("a-cd-cd-b", classes))
    assert nested == [("a", "b", True), ("b", "a", True), ("c", "d", True), ("d", "c", True),
                      ("c", "d", True), ("d", "c", True)]
    crossed = {token: nests for token, _, nests in page_text.follow_classes("acbd", classes)}
    assert crossed == {"a": True, "b": True, "c": False, "d": False}


def test_texts_that_change_places_are_not_template(spark):
    """Each page has the same five texts; three of them come in any order and are its content."""
    orders = [("Red", "Green", "Blue"), ("Blue", "Green", "Red"), ("Green", "Red", "Blue"),
              ("Blue", "Red", "Green")]
    page = "<h1>Site name</h1><p>{}</p><p>{}</p><p>{}</p><h6>Terms of use</h6>"
    rows = [(k, "http://host/a", page.format(*orders[k % 4])) for k in range(12)]
    found = page_text.extract_text(spark.createDataFrame(
        rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: "\n".join(orders[k % 4]) for k in range(12)}
