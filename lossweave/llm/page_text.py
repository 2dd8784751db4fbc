"""Main text of web pages, by deducing the template that the pages of a host share.

*Template.*  A page is a row of tokens: tags with their class and id, and the texts between
them.  The elements around a token tell its roles apart: a word in a menu is another token than the
same word in a paragraph.  Tokens that occur equally often on every page of a host have the same
occurrence vector; they form an equivalence class.  Only a digest of each vector is kept, so
classes are found by grouping and no host is ever gathered in one place.  Classes that cover most
pages of their host and have several tokens are then followed through all pages.  They are valid
where their tokens keep their order, and where they nest: what begins between two tokens of a class
ends before the next one.  Valid classes make up the host's template.

*Slots.*  What a page has between its template's tokens are slots.  The article is the largest one:
the text inside <article> or <main>, or, where these hold a teaser at most, all else that is
neither template nor in an element for menus, adverts, comments and the like.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lossweave.llm.words import slices
from lossweave.sources.sinks import write_once
from lossweave.sources.tables import read_table

T = TypeVar("T")

LEAST_PAGES = 3
LEAST_SHARE = 0.5    # of a host's pages that a valid class covers
LEAST_TOKENS = 3
LEAST_VALID = 0.9    # of a token's occurrences that are in order and nested; some pages are damaged
HELD_TOKENS = 200_000

# Elements whose content is never text of the page.
CODE = "script|style|noscript|template|textarea|select|button|iframe|object|svg|math|head|title"
TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({CODE})\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*+>.*?(?:</\1\s*>|\Z)|"
    r"<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>|<[/!?a-z][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
ARTICLES = frozenset(["article", "main"])
# Elements, and words in class, id and role, that mark what is not the article.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies disqus footer form header masthead "
    "menu modal nav navbar navigation newsletter notice notices notification pagination popup "
    "promo promotion recommended related replies respond search share sharing sidebar signup "
    "social sponsor sponsored subscribe toolbar widget widgets".split())
COMMENT_WORDS = frozenset("comment comments disqus replies respond".split())
TITLE_PARTS = frozenset(["header", "masthead"])
# Elements that hold an article's own text.
PROSE = frozenset("p table tbody thead tfoot tr td th caption h1 h2 h3 h4 h5 h6 pre blockquote "
                  "figure figcaption".split())
# Elements that a tag ends where their own end tag was left out, and what keeps them open.
LISTS = frozenset(["ul", "ol", "menu"])
TABLES = frozenset(["table"])
ENDED_BY = {
    "li": (frozenset(["li"]), LISTS),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "td": (frozenset(["td", "th"]), TABLES),
    "th": (frozenset(["td", "th"]), TABLES),
    "tr": (frozenset(["tr"]), TABLES),
    "tbody": (frozenset(["thead", "tbody"]), TABLES),
    "tfoot": (frozenset(["thead", "tbody"]), TABLES),
}


def page_tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """Tags as (slash, name, names in class, id and role) and texts as ("", "", text)."""
    at = 0
    for match in TAG.finditer(page):
        if match.start() > at:
            yield "", "", page[at:match.start()]
        if match[3]:
            yield match[2], match[3].lower(), " ".join(
                a or b or c for a, b, c in NAMES.findall(match[4])).lower()
        at = match.end()
    if at < len(page):
        yield "", "", page[at:]


def clean(text: str) -> str:
    return " ".join(html.unescape(text).split())


def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``host, token, pages, vector``: the digest of a token's occurrences over these pages."""
    task, number, held = TaskContext.get().partitionId(), 0, {}

    def flush() -> pa.RecordBatch:
        rows = [(host, token, pages, vector) for (host, token), (pages, vector)
                in held.items()]
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (
                pa.string(), pa.string(), pa.int64(), pa.int64()), strict=True)],
            ["host", "token", "pages", "vector"])

    for batch in batches:
        for part in slices(batch, "html"):
            for host, page in zip(part.column("host").to_pylist(), part.column("html").to_pylist(),
                                  strict=True):
                number += 1
                counts: dict[str, int] = {"": 1}  # the page itself
                for token in page_roles(*page_elements(page or "")):
                    counts[token] = counts.get(token, 0) + 1
                for token, n in counts.items():
                    pages, vector = held.get((host, token), (0, 0))
                    mark = xxhash.xxh3_64_intdigest(f"{task}:{number}:{n}") >> 1
                    held[host, token] = pages + 1, vector ^ mark
            if len(held) > HELD_TOKENS:
                yield flush()
    if held:
        yield flush()


def follow_classes(roles: Iterable[str], classes: dict[str, tuple[int, int]]
                   ) -> Iterator[tuple[str, str, bool]]:
    """Each occurrence of a class's token on a page, the one before it, and whether the class nests.

    ``classes`` gives the number and size of each token's class.  A class may repeat, so the first
    token follows the last.
    """
    found: dict[int, list[str]] = {}
    opened: list[int] = []
    crossed: set[int] = set()
    for role in roles:
        if role not in classes:
            continue
        number, size = classes[role]
        own = found.setdefault(number, [])
        if number not in crossed:
            if len(own) % size == 0:
                opened.append(number)
            while opened[-1] != number:  # began within this class and has not ended
                crossed.add(opened.pop())
            if len(own) % size == size - 1:
                opened.pop()
        own.append(role)
    for number, own in found.items():
        for at, role in enumerate(own):
            yield role, own[at - 1], number not in crossed


def by_host(part: pa.RecordBatch, name: str, read: Callable[[list], T]) -> list[T]:
    """A column that is the same for all pages of a host, read once for each host."""
    known: dict[str, T] = {}
    for at, host in enumerate(hosts := part.column("host").to_pylist()):
        if host not in known:
            known[host] = read(part.column(name)[at].as_py() or [])
    return [known[host] for host in hosts]


def check_classes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``host, token, before, n, nested``: how often a token follows another one of its class."""
    held: dict[tuple[str, str, str], list[int]] = {}

    def flush() -> pa.RecordBatch:
        rows = [(*key, *counts) for key, counts in held.items()]
        held.clear()
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in zip(*rows, strict=True)], ["host", "token", "before", "n", "nested"])

    for batch in batches:
        for part in slices(batch, "html"):
            classes = by_host(part, "classes", lambda found: {
                token: (number, len(tokens)) for number, tokens in enumerate(found) for token in tokens})
            for host, page, known in zip(part.column("host").to_pylist(), part.column("html").to_pylist(),
                                         classes, strict=True):
                roles = page_roles(*page_elements(page or ""))
                for token, before, nested in follow_classes(roles, known):
                    counts = held.setdefault((host, token, before), [0, 0])
                    counts[0] += 1
                    counts[1] += nested
            if len(held) > HELD_TOKENS:
                yield flush()
    if held:
        yield flush()


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: the tokens of all valid equivalence classes of a host."""
    tokens = pages.mapInArrow(count_tokens, "host string, token string, pages long, vector long")
    merged = write_once(tokens.groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector")).where(
        F.col("pages") >= LEAST_PAGES), "page_tokens")
    # Only tokens on most of a host's pages are gathered: no more than one page has, or two.
    hosts = merged.where("token = ''").select("host", F.col("pages").alias("all"))
    common = merged.join(hosts, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all"))
    found = common.groupBy("host", "vector", "pages").agg(F.collect_set("token").alias("tokens"))
    # An element's token stands for its start and its end.
    size = F.size("tokens") + F.size(F.filter("tokens", lambda token: token.startswith("<")))
    classes = write_once(found.where(size >= LEAST_TOKENS).groupBy("host").agg(
        F.collect_list(F.array_remove("tokens", "")).alias("classes")), "page_classes")
    followed = pages.join(classes, "host").select("host", "html", "classes").mapInArrow(
        check_classes, "host string, token string, before string, n long, nested long")
    pairs = followed.groupBy("host", "token", "before").agg(
        F.sum("n").alias("n"), F.sum("nested").alias("nested"))
    least = LEAST_VALID * F.sum("n")
    return pairs.groupBy("host", "token").agg(
        ((F.max("n") >= least) & (F.sum("nested") >= least)).alias("valid")).where("valid").groupBy(
        "host").agg(F.collect_list("token").alias("template"))


@dataclass
class Element:
    """An element of a page, by the numbers of its parent and of the article around it."""

    name: str
    parent: int
    article: int       # innermost <article> or <main>, itself included; -1 outside
    aside: int         # 0: text of the page, 1: an aside by a part of a name, 2: surely one
    role: str          # its tag and the names of all elements around it
    path: int          # a digest of these names and its own
    first: int         # number of texts before it
    size: int = 0      # characters of text in it, without asides
    whole: int = 0     # the same with all that it holds


def aside_rank(name: str, names: str, in_article: bool) -> int:
    """How surely an element holds something other than the article.

    A word of a longer name, as in "content-sidebar-wrap", says less than a name of its own, and
    nothing about a paragraph or table of an article.
    """
    own = set(names.split())
    parts = set(re.split(r"[^a-z]+", names))
    if name in ARTICLES:
        return 2 * bool(parts & COMMENT_WORDS)
    if name in ("html", "body"):
        return 0
    words = ASIDE_WORDS
    if in_article:
        if name in TITLE_PARTS or parts & TITLE_PARTS:
            words = ASIDE_WORDS - TITLE_PARTS
        if name in PROSE:
            return 2 * bool(own & words)
    if (name in ASIDE_TAGS and not (in_article and name in TITLE_PARTS)) or own & words:
        return 2
    return int(bool(parts & words))


def page_elements(page: str) -> tuple[list[Element], list[tuple[int, str]]]:
    """The elements of a page, and its texts with the element that holds each.

    End tags that HTML lets authors leave out are put in.  A block's edge is a text "\n".
    """
    elements, texts = [Element("", -1, -1, 0, "", 0, 0)], []
    opened = [0]
    for slash, name, rest in page_tokens(page):
        if not name:
            texts.append((opened[-1], rest))
            continue
        if name in BLOCKS:
            texts.append((opened[-1], "\n"))
        elif name == "br":
            texts.append((opened[-1], " "))
        if name in EMPTY:
            continue
        if slash:
            at = next((k for k in range(len(opened) - 1, 0, -1) if elements[opened[k]].name == name), 0)
            if at:
                del opened[at:]
            continue
        ended, within = ENDED_BY.get(name, (frozenset(), frozenset()))
        if name in BLOCKS and elements[opened[-1]].name == "p":
            opened.pop()
        for k in range(len(opened) - 1, 0, -1):
            if elements[opened[k]].name in within:
                break
            if elements[opened[k]].name in ended:
                del opened[k:]
                break
        parent = elements[opened[-1]]
        rank = aside_rank(name, rest, parent.article >= 0)
        elements.append(Element(
            name, opened[-1], len(elements) if name in ARTICLES else parent.article, rank,
            f"<{name} {rest}> {parent.path}", xxhash.xxh3_64_intdigest(f"{parent.path} {name}"), len(texts)))
        opened.append(len(elements) - 1)
    return elements, texts


def text_role(element: Element, text: str) -> str:
    return xxhash.xxh3_128_hexdigest(f"{element.path} {text}")


def page_roles(elements: list[Element], texts: list[tuple[int, str]]) -> Iterator[str]:
    """The tokens of a page in their order: elements and texts, each in its role."""
    begun = 1
    for number, (at, text) in enumerate(texts):
        while begun < len(elements) and elements[begun].first <= number:
            yield elements[begun].role
            begun += 1
        if text := clean(text):
            yield text_role(elements[at], text)
    for element in elements[begun:]:
        yield element.role


def measure(elements: list[Element], texts: list[tuple[int, str]]) -> None:
    """Fill in ``size`` and ``whole``; children come after their parents."""
    for at, text in texts:
        elements[at].whole += len(text.strip())
    for element in elements:
        element.size = element.whole
    for element in reversed(elements[1:]):
        parent = elements[element.parent]
        parent.whole += element.whole
        parent.size += 0 if element.aside else element.size


def main_text(page: str, template: frozenset[str]) -> str:
    """The text of the page's largest slot: its articles, or all else that is not template.

    An element that contains the article is never an aside, whatever its name.
    """
    elements, texts = page_elements(page)
    measure(elements, texts)
    hidden = [False] * len(elements)
    for at, element in enumerate(elements[1:], 1):
        hidden[at] = hidden[element.parent] or element.aside > 0
    articles = [at for at, e in enumerate(elements) if e.article == at and e.size and not e.aside]
    if articles and all(hidden[at] for at in articles):
        # All of them lie in asides: the largest outside comments and sure asides is the article.
        chosen = max(articles, key=lambda at: (_surest(elements, at) < 2, elements[at].size))
        while chosen > 0:
            elements[chosen].aside, chosen = 0, elements[chosen].parent
    for element in elements[1:]:
        if element.aside == 1 and 2 * element.whole > elements[0].whole:
            element.aside = 0  # no aside holds most of a page
    for at, element in enumerate(elements[1:], 1):
        hidden[at] = hidden[element.parent] or element.aside > 0
    marked: list[str] = []
    other: list[str] = []
    block: list[tuple[int, str]] = []
    held = -1

    def close() -> None:
        text = clean("".join(part for _, part in block))
        if text and held >= 0:
            marked.append(text)
        elif text and any(text_role(elements[at], own) not in template
                          for at, part in block if (own := clean(part))):
            other.append(text)
        block.clear()

    for at, text in texts:
        if text == "\n" or elements[at].article != held:
            close()
            held = elements[at].article
        if not hidden[at] and text != "\n":
            block.append((at, text))
    close()
    teaser = sum(map(len, marked)) * 2 < sum(map(len, other))
    return "\n".join(other if teaser else marked or other)


def _surest(elements: list[Element], at: int) -> int:
    """The highest rank of an aside around an element."""
    found = 0
    while at > 0:
        found, at = max(found, elements[at].aside), elements[at].parent
    return found


def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "html"):
            texts = [main_text(page or "", template) for page, template in zip(
                part.column("html").to_pylist(), by_host(part, "template", frozenset), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id, url, html``).

    Character references are decoded, white space inside a block becomes one space, and blocks
    are joined by line ends in page order.  A null or empty page has an empty text.  Pages
    without a readable host share one template.  Repeated rows are extracted as often as they
    occur.  Other columns are ignored.
    """
    rows = pages.select(
        pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"),
        pages["html"], F.coalesce(F.regexp_extract(pages["url"], r"^[a-zA-Z][\w+.-]*://([^/?#]*)",
                                                   1), F.lit("")).alias("host"))
    # Written first: then the join can spread the pages of a very large host.
    templates = write_once(deduce_templates(rows.select("host", "html")), "templates")
    return rows.join(templates, "host", "left").select(
        "page_id", "url", "host", "html", "template").mapInArrow(
        extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page of a folder."""
    found = extract_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.length("text").cast("long"))
