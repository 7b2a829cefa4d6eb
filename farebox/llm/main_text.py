"""The main text of web pages, found where most pages of their host have it.

Every page scores its containers: a paragraph counts in full for the container
around it and half for the next one out, links count nothing, and menus,
adverts and the like are passed over. Its best container votes with its
generalised path, the tags and classes from the outside in without numbers.
Spark counts the votes of each host, and each page's text is then taken from
the containers on the winning path. A page without that path uses its own best.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import pieces, staged
from farebox.llm.url_rules import url_host

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|noscript|template|iframe|textarea|svg|math|object)\b[^>]*+>.*?(?:</\1\s*+>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Tags inside a line of text, which part neither words nor blocks.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr input link meta param source track".split())
# Tags that hold text without being a place for an article of their own.
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd pre blockquote table thead tbody tfoot tr figure figcaption details summary address fieldset".split())
# An opening tag ends an earlier one of its row, up to the tag that holds them all.
SIBLINGS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
PASSED_TAGS = set("head nav header footer aside form menu dialog button select".split())
PASSED_ROLES = set("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar".split())
# Words in classes and ids that mark parts around the article.
PASSED_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr header login "
    "menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
# Words of containers that are named after a part they hold, such as content-with-sidebar.
HOLDER_WORDS = set("has with no without wrap wrapper container content layout page".split())
ARTICLE_TAGS = {"article", "main"}


@dataclass
class Page:
    """A page's containers, each with its path, the container around it and the article it is part of, and its texts in order."""

    paths: list[str] = field(default_factory=lambda: [""])
    outer: list[int] = field(default_factory=lambda: [-1])
    article: list[int] = field(default_factory=lambda: [-1])
    blocks: list[tuple[int, str, int]] = field(default_factory=list)  # container, text, characters outside links


def _passed_over(tag: str, attributes: dict[str, str]) -> bool:
    """Whether an element holds a menu, an advert or another part around the article."""
    if tag in PASSED_TAGS or attributes.get("role", "").lower() in PASSED_ROLES or "hidden" in attributes:
        return True
    if "display:none" in attributes.get("style", "").replace(" ", "").lower():
        return True
    if tag in ARTICLE_TAGS or tag in ("html", "body"):
        return False
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {w.lower() for w in WORD.findall(name)}
        if words & PASSED_WORDS and not words & HOLDER_WORDS:
            return True
    return False


def read_page(html: str) -> Page:
    """Containers and texts of a page. Unclosed and misplaced tags are borne as browsers bear them."""
    page = Page()
    stack: list[tuple[str, int, bool]] = []  # tag, container, whether it is passed over
    mains: set[int] = set()
    text: list[str] = []
    links, unlinked, end = 0, 0, 0

    def close_block() -> None:
        nonlocal unlinked
        joined = " ".join("".join(text).split())
        if joined:
            page.blocks.append((stack[-1][1] if stack else 0, joined, unlinked))
        text.clear()
        unlinked = 0

    def take(part: str) -> None:
        nonlocal unlinked
        if not (stack and stack[-1][2]):
            text.append(unescape(part) if "&" in part else part)
            unlinked += 0 if links else len(part)

    for token in TOKEN.finditer(html):
        if token.start() > end:
            take(html[end : token.start()])
        end = token.end()
        tag = (token.group(3) or "").lower()
        closing = bool(token.group(2))
        if tag == "a":
            links = 0 if closing else 1
        if not tag or tag in INLINE:
            continue
        if tag in EMPTY:
            take(" ")
            continue
        close_block()
        if closing:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                del stack[at:]
            continue
        if stack and stack[-1][0] == "p":
            stack.pop()
        if tag == "body":
            stack.clear()
        same, holders = SIBLINGS.get(tag, ((), ()))
        at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in same or stack[i][0] in holders), None) if same else None
        if at is not None and stack[at][0] in same:
            del stack[at:]
        around, passed = (stack[-1][1], stack[-1][2]) if stack else (0, False)
        attributes = {m[0].lower(): m[1] or m[2] or m[3] for m in ATTRIBUTE.findall(token.group(4))}
        passed = passed or _passed_over(tag, attributes)
        if not passed and tag not in TEXT_BLOCKS and tag not in ("html", "body"):
            classes = ".".join(sorted({re.sub(r"\d+", "#", c) for c in attributes.get("class", "").split()}))
            page.paths.append(f"{page.paths[around]}>{tag}{'.' if classes else ''}{classes}")
            page.outer.append(around)
            inside = page.article[around]
            starts = tag in ARTICLE_TAGS and (inside < 0 or (tag == "article" and inside in mains))
            page.article.append(len(page.paths) - 1 if starts else inside)
            if starts and tag == "main":
                mains.add(len(page.paths) - 1)
            around = len(page.paths) - 1
        stack.append((tag, around, passed))
    take(html[end:])
    close_block()
    return page


def best_path(page: Page) -> str | None:
    """The path of the containers that hold most of the page's text; None without text."""
    scores: dict[str, float] = defaultdict(float)
    roots: dict[str, int] = {}
    for container, text, unlinked in page.blocks:
        share = float(min(unlinked, len(text)))
        at = container
        for _ in range(2):
            if at < 0:
                break
            root = page.article[at] if page.article[at] >= 0 else at
            scores[page.paths[root]] += share
            roots.setdefault(page.paths[root], root)
            share /= 2
            at = page.outer[root]
    return max(scores, key=lambda p: (scores[p], p)) if scores else None


def text_at(page: Page, path: str) -> str:
    """The texts of all containers on ``path``, in page order, joined by one space."""
    within = [False] * len(page.paths)
    for i, outer in enumerate(page.outer):
        within[i] = page.paths[i] == path or (outer >= 0 and within[outer])
    return " ".join(text for container, text, _ in page.blocks if within[container])


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "html"):
        paths = [best_path(read_page(html or "")) for html in piece.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([piece.column("host"), pa.array(paths, pa.string())], names=["host", "path"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "html"):
        texts = []
        for html, path in zip(piece.column("html").to_pylist(), piece.column("path").to_pylist()):
            page = read_page(html or "")
            if path is None or path not in page.paths:
                path = best_path(page)
            texts.append("" if path is None else text_at(page, path))
        yield pa.RecordBatch.from_arrays([piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def main_texts(pages: DataFrame) -> DataFrame:
    """The article of each page without the parts around it: page_id, url, text and n_chars, one row per row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by one space. Pages without a host (a null url
    or one without ``://``) use their own best container. A null or empty page
    has an empty text. Other columns of ``pages`` are ignored.
    """
    host = url_host(F.col("url"))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    votes = pages.where("host IS NOT NULL").select("host", "html").mapInArrow(_votes, "host string, path string")
    counted = votes.where("path IS NOT NULL").groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes"))
    # One row per host; as a written table its size is known, so that Spark joins it without moving the pages while it is small.
    winners = staged(counted.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path")), "host-paths")
    found = pages.join(winners, "host", "left").select("page_id", "url", "html", "path")
    page_id = pages.schema["page_id"].dataType.simpleString()
    return found.mapInArrow(_texts, f"page_id {page_id}, url string, text string").withColumn("n_chars", F.length("text").cast("long"))
