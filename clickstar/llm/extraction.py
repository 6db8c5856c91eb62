"""Main text of web pages, found by the container that most pages of a host agree on.

Each page rates its containers by how much running text and how little
boilerplate they hold. The ratings are added up per host and generalised path
(tags and classes without numbers). The winning path then gives each page's text.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickstar.session import materialize, read_table

_TAG = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+)>)""", re.DOTALL
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)

RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr", "br"}
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var".split()
)
CONTAINERS = {"article", "body", "div", "main", "section", "td"}
BOILERPLATE_TAGS = set(
    "aside button canvas datalist dialog footer form head menu nav noscript object select svg template video audio".split()
)
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted "
    "recommended related share sharing sidebar signup skip social sponsor sponsored subscribe teaser toolbar widget".split()
)
# Boilerplate that never wraps a page's text.
NO_WRAPPERS = BOILERPLATE_TAGS - {"aside", "dialog", "footer", "form"}
# Boilerplate that is often longer than a short story beside it.
WORDY = {"aside", "comment", "comments", "consent", "cookie", "cookies", "dialog", "disqus", "footer", "header", "notice"}
# Share of the running text from which an element is a wrapper, whatever its names say; the second is for wordy ones.
MOST, NEARLY_ALL = 0.5, 0.9
# How much more a container is trusted when its tag says that it holds the text.
TAG_TRUST = {"article": 0.5, "main": 0.25}


@dataclass
class Element:
    """``doubt`` is that of the element itself, ``doubts`` includes those of all around it. ``running`` is text outside links."""

    tag: str
    path: str
    parent: Element | None = None
    doubt: float = 0
    doubts: float = 0
    first: int = 0
    last: int = 0
    running: int = 0
    text: int = 0
    noise: int = 0
    dropped: bool = False


@dataclass
class Page:
    """Text blocks in page order, and the containers that hold them."""

    blocks: list[str] = field(default_factory=list)
    containers: list[Element] = field(default_factory=list)

    def ratings(self) -> dict[str, float]:
        """The rating of each path, for the text of all containers there together."""
        total = sum(map(len, self.blocks)) or 1
        rated: dict[str, float] = {}
        for element in self.containers:
            score = (element.text - element.noise) / total + TAG_TRUST.get(element.tag, 0) * element.text / total
            rated[element.path] = rated.get(element.path, 0) + score
        return rated

    def text(self, path: str | None = None) -> str:
        """Text of all containers at ``path``; of those at the page's best path if it has none there with text."""
        with_text = {e.path for e in self.containers if e.text}
        if not with_text:
            return "\n".join(self.blocks)
        if path not in with_text:
            path = max((p for p in self.ratings().items() if p[0] in with_text), key=lambda p: round(p[1], 6))[0]
        # A path names all elements from the root, so containers at the same path never hold each other.
        return "\n".join(b for e in self.containers if e.path == path for b in self.blocks[e.first : e.last])


def _names(pattern: re.Pattern, attributes: str) -> list[str]:
    found = (a or b or c for a, b, c in pattern.findall(attributes))
    return [re.sub(r"\d+", "", word.lower()).strip("-_") for value in found for word in value.split()]


def _doubt(tag: str, attributes: str, stack: list[Element]) -> float:
    """0 for content, 1 for boilerplate that may be a wrapper, 2 if it is wordy or hidden, infinite if it cannot be one."""
    if tag in NO_WRAPPERS:
        return math.inf
    if tag in BOILERPLATE_TAGS or (tag == "header" and not any(e.tag in ("article", "main") for e in stack)):
        return 2 if tag in WORDY else 1
    if not attributes or tag in ("html", "body", "article", "main"):
        return 0
    parts = {part for name in _names(_NAMES, attributes) for part in re.split(r"[-_]+", name)} & BOILERPLATE_NAMES
    return 2 if parts & WORDY or _HIDDEN.search(attributes) else min(len(parts), 1)


def _clear_wrappers(elements: list[Element], own: list[int]) -> None:
    """Take the doubt from elements that hold the page's article or main, or most of its running text.

    Only the articles in the least doubtful places count. Several of them, or one
    in a very doubtful place, must outweigh the text in better places, or they are
    but comments or a list of other stories. ``own`` is each element's running
    text outside its children.
    """
    stories = [e for e in elements if e.tag in ("article", "main") and e.running]
    least = min((e.doubts for e in stories), default=0)
    stories = [e for e in stories if e.doubts == least]
    is_page = (len(stories) == 1 and least == 1) or any(e.tag == "main" for e in stories)
    if not is_page:
        better = sum(n for e, n in zip(elements, own, strict=True) if e.doubts < least)
        is_page = sum(e.running for e in stories) > better
    for story in stories if 0 < least < math.inf and is_page else ():
        around = story.parent
        while around:
            around.doubt, around = 0, around.parent
    for element in elements:
        if 0 < element.doubt < math.inf:
            share = MOST if element.doubt == 1 else NEARLY_ALL
            element.doubt *= element.running <= share * elements[0].running


def _weigh(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> Page:
    """The page without its boilerplate. ``blocks`` have the innermost element, the text and the length of its links."""
    for owner, block, links in blocks:
        owner.running += len(block) - links if owner.doubts < math.inf else 0
    own = [e.running for e in elements]
    for element in reversed(elements[1:]):
        element.parent.running += element.running
    if any(e.doubt for e in elements):
        _clear_wrappers(elements, own)
    for element in elements[1:]:
        element.dropped = element.parent.dropped or element.doubt > 0
    page, kept = Page(), [0]
    for owner, block, links in blocks:
        if owner.dropped:
            owner.noise += len(block)
        else:
            page.blocks.append(block)
            owner.text += len(block)
            owner.noise += links
        kept.append(len(page.blocks))
    for element in reversed(elements[1:]):
        element.parent.text += element.text
        element.parent.noise += element.noise
    for element in elements:
        element.first, element.last = kept[element.first], kept[element.last]
    page.containers = [e for e in elements if e.tag in CONTAINERS and not e.dropped]
    return page


def read_page(source: str) -> Page:
    """Split a page into text blocks outside boilerplate. Broken markup is read as far as it makes sense."""
    stack = [Element("", "")]
    elements = stack[:]
    blocks: list[tuple[Element, str, int]] = []
    parts: list[str] = []
    links = at = 0
    in_link = False

    def end_block() -> None:
        nonlocal links
        block = " ".join("".join(parts).split())
        parts.clear()
        if block:
            blocks.append((stack[-1], block, min(links, len(block))))
        links = 0

    def close(element: Element) -> None:
        element.last = len(blocks)

    while at < len(source):
        tag = _TAG.search(source, at)
        text = source[at : tag.start() if tag else len(source)]
        if text:
            parts.append(html.unescape(text))
            links += len(text) if in_link else 0
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing, attributes = tag[2].lower(), tag[1], tag[3]
        if name == "a":
            in_link = not closing
        if name in INLINE and not (attributes and not closing and _HIDDEN.search(attributes)):
            continue
        if name == "br":
            parts.append(" ")
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(source, at)
            at = end.end() if end else len(source)
            continue
        end_block()
        if name in VOID or name in INLINE or name == "p" or attributes.endswith("/"):
            continue
        if closing:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == name), 0)
            while depth and len(stack) > depth:
                close(stack.pop())
            continue
        classes = ".".join(["", *_names(_CLASS, attributes)]) if attributes else ""
        around, doubt = stack[-1], _doubt(name, attributes, stack)
        stack.append(Element(name, f"{around.path}/{name}{classes}", around, doubt, around.doubts + doubt, len(blocks)))
        elements.append(stack[-1])
    end_block()
    for element in stack:
        close(element)
    return _weigh(elements, blocks)


def host_paths(pages: DataFrame, url: str = "url", source: str = "html") -> DataFrame:
    """``host`` and the ``path`` with the largest sum of ratings over the host's pages."""

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = [
                (host, path, score)
                for host, text in zip(batch["host"], batch["html"], strict=True)
                for path, score in read_page(text).ratings().items()
            ]
            yield pd.DataFrame(votes, columns=["host", "path", "score"]).groupby(["host", "path"], as_index=False).sum()

    votes = _with_host(pages, url).select("host", F.coalesce(F.col(source), F.lit("")).alias("html"))
    votes = votes.mapInPandas(rate, "host string, path string, score double")
    votes = votes.groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("score"))
    return votes.groupBy("host").agg(F.max_by("path", F.struct("score", "path")).alias("path"))


def _with_host(pages: DataFrame, url: str) -> DataFrame:
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return pages.withColumn("host", F.lower(host))


def extract_text(
    pages: DataFrame, keep: list[str], url: str = "url", source: str = "html", text: str = "text"
) -> DataFrame:
    """The ``keep`` columns and the main text, blocks joined by line feeds.

    A null or empty page gives an empty text. Pages without a usable address
    form one host of their own.
    """
    winners = materialize(host_paths(pages, url, source), "host-paths")
    html_text = F.coalesce(F.col(source), F.lit("")).alias("_html")
    rows = _with_host(pages.select(*keep, html_text, F.col(url).alias("_url")), "_url").drop("_url")
    rows = rows.join(winners.withColumnRenamed("path", "_path"), "host", "left").select(*keep, "_html", "_path")

    @F.pandas_udf("string")
    def main_text(sources: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series([read_page(s).text(p) for s, p in zip(sources, paths, strict=True)], dtype=object)

    return rows.select(*keep, main_text("_html", "_path").alias(text))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = extract_text(read_table(spark, sf_dir, "pages"), ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))
