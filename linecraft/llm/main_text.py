"""The main text of web pages, found through tag-path ratios.

Text belongs to the path of tags that leads to it.  Paths that carry much text and
punctuation per node are content, as paragraphs are; paths with many short nodes
are menus and lists of links.  The two ratios are smoothed along the page, fused
and held against a threshold.  The article is the innermost element around the
content nodes, or the article element that they stand in, and all of its blocks are returned.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cached_property
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.columns import add_text_columns
from linecraft.sources.tables import table_path

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block of text.
_BLOCK = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements whose text is never part of an article.
_NOISE = frozenset(
    "aside button canvas datalist dialog embed footer form head iframe input label menu nav noscript object option script "
    "select style svg template textarea title".split()
)
#: Words in a class, id or role that mark such text in any element.
_NOISE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|subscribe|"
    r"comments?|replies|respond|disqus|sidebar|widget|related|recommend\w*|share|social|breadcrumbs?|navbar|nav|navigation|"
    r"menu|footer|masthead|toolbar|pagination|complementary|contentinfo|search|login)(?=$|[\s_-])",
    re.IGNORECASE,
)
#: Names of what readers wrote, which can be longer than the article itself.
_REPLIES_NAME = re.compile(r"(?:^|\s)(?:comments?|replies|respond|disqus)(?=$|[\s_-])", re.IGNORECASE)
#: Tags that a new tag of the given kind closes when they are still open.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = frozenset("article aside blockquote body div footer form header html main nav section table td th".split())
#: A tag that the page's end cuts off.
_CUT_TAG = re.compile(r"<[A-Za-z/!?][^<>]*$")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？؟।]")


class _Element:
    """An element of a page, linked to the one around it; the page itself has number 0.

    Elements are numbered as they begin, so those inside one have the numbers up to its ``last``.
    """

    def __init__(self, number: int, tag: str, around: _Element | None, names: str = "") -> None:
        self.number, self.tag, self.around, self.last = number, tag, around, number
        is_article = tag in ("article", "main")
        speaks_of_noise = tag not in ("", "html", "body") and bool(_NOISE_NAME.search(names))
        #: Whether its own name speaks of noise, and the innermost such element from here outwards, articles aside.
        self.named = speaks_of_noise
        self.suspect = self if speaks_of_noise and not is_article else around.suspect if around else None
        #: Whether it holds what readers wrote, or lies in such an element.
        self.own_reply = self.suspect is self and bool(_REPLIES_NAME.search(names))
        self.reply = self.own_reply or bool(around and around.reply)
        #: The innermost article and the innermost block around text that stands here.
        self.article = self if is_article and not speaks_of_noise else around.article if around else None
        self.block = self if tag in _BLOCK or not around else around.block
        #: Whether it, or one around it, is noise by its tag.
        self.noise = False
        #: A number for the tags that lead here.
        self.path = 0

    def holds(self, other: _Element) -> bool:
        return self.number <= other.number <= self.last


class _Block:
    """Text without a block border inside, and the element that it stands in."""

    def __init__(self, inside: _Element) -> None:
        self.inside, self.parts = inside, []

    @cached_property
    def text(self) -> str:
        """The whole text; to be read once the page has ended."""
        return " ".join("".join(self.parts).split())


class _Page(HTMLParser):
    """Splits a page into blocks, tolerating tags that are never closed, in time that grows with its length."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [_Element(0, "", None)]
        self.places: dict[str, list[int]] = defaultdict(list)  # where in ``open`` each tag stands
        self.paths: dict[tuple[int, str], int] = {}
        self.elements = [self.open[0]]
        self.blocks: list[_Block] = []
        self.current: _Block | None = None

    def _close(self, at: int) -> None:
        while len(self.open) > at:
            element = self.open.pop()
            element.last = len(self.elements) - 1
            self.places[element.tag].pop()
            if element.tag in _BLOCK or element.noise or element.named:
                self.current = None

    def _innermost(self, tags: Iterable[str], stop: Iterable[str]) -> int:
        """Where the innermost open element with one of the tags stands, if none of ``stop`` is inside it; else -1."""
        at, barrier = (max((self.places[t][-1] for t in group if self.places[t]), default=-1) for group in (tags, stop))
        return at if at > barrier else -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK and (at := self._innermost(("p",), _SCOPE)) >= 0:
            self._close(at)
        if tag in _CLOSES and (at := self._innermost(_CLOSES[tag], ("ul", "ol", "dl", "table", "select"))) >= 0:
            self._close(at)
        if tag in _BLOCK:
            self.current = None
        if tag == "br" and self.current:
            self.current.parts.append(" ")
        if tag in _VOID:
            return
        around = self.open[-1]
        element = _Element(len(self.elements), tag, around, " ".join(v for k, v in attrs if k in ("class", "id", "role") and v))
        element.noise = around.noise or tag in _NOISE or (tag == "header" and not self.places["article"] and not self.places["main"])
        element.path = self.paths.setdefault((around.path, tag), len(self.paths) + 1)
        if element.named or element.noise > around.noise:
            self.current = None
        self.places[tag].append(len(self.open))
        self.open.append(element)
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        at = self._innermost((tag,), () if tag in _BLOCK else ("table",))
        if at >= 0:
            self._close(at)
        elif tag in _BLOCK:
            self.current = None

    def handle_data(self, data: str) -> None:
        if self.current is None:
            if not data.strip():
                return
            self.current = _Block(self.open[-1])
            self.blocks.append(self.current)
        self.current.parts.append(data)

    def close(self) -> None:
        super().close()
        self._close(1)
        self.open[0].last = len(self.elements) - 1


def without_noise(page: _Page) -> list[_Block]:
    """The blocks outside menus, forms, sidebars and the like.

    A layout can be named after its sidebar.  So a name does not rule out an element with most of the page's
    punctuation that also holds most of its text or of what stands in articles.  Readers' comments, which can be
    longer than the article, count only where an article is around them, and where an article stands outside all
    such elements, text alone spares none.
    """
    blocks = [b for b in page.blocks if not b.inside.noise and b.text]
    if not any(b.inside.suspect for b in blocks):
        return blocks
    # What each suspect element holds: text, punctuation, and text in articles inside it; 0 stands for the page.
    length, marks, articles = Counter(), Counter(), Counter()
    free = False
    for block in blocks:
        text, inside = block.text, block.inside
        n_marks = len(_PUNCTUATION.findall(text))
        holder = inside.article.around.suspect if inside.article else None
        if inside.suspect:
            length[inside.suspect.number] += len(text)
            marks[inside.suspect.number] += n_marks
        if holder or not inside.reply:
            length[0] += len(text)
            marks[0] += n_marks
        if inside.article:
            articles[0] += len(text)
            free |= inside.suspect is None
            if holder:
                articles[holder.number] += len(text)
    suspects = [e for e in page.elements if e.suspect is e]
    for element in reversed(suspects):
        if outer := element.around.suspect:
            for counts in (length, marks, articles):
                counts[outer.number] += counts[element.number]

    def most(counts: Counter[int], element: _Element) -> bool:
        return 2 * counts[element.number] > counts[0]

    spared: set[int] = set()
    for element in suspects:
        enough = most(articles, element) or (not free and not element.own_reply and most(length, element))
        outer = element.around.suspect
        if enough and (most(marks, element) or not marks[0]) and (outer is None or outer.number in spared):
            spared.add(element.number)
    return [b for b in blocks if b.inside.suspect is None or b.inside.suspect.number in spared]


def _smooth(values: np.ndarray) -> np.ndarray:
    """Each value with its neighbours on the page, weighted 1, 2, 1."""
    padded = np.pad(values, 1, mode="edge")
    return (padded[:-2] + 2 * padded[1:-1] + padded[2:]) / 4


def content_blocks(blocks: list[_Block], threshold: float) -> list[_Block]:
    """The blocks of the article among all blocks that are not noise.

    These are all blocks in the innermost element around the content: lists, tables and code belong to the article as
    its paragraphs do.  Where an ``article`` or ``main`` element is around the content, it is that one.
    """
    paths: dict[int, list[int]] = {}
    for k, block in enumerate(blocks):
        paths.setdefault(block.inside.block.path, []).append(k)
    length, marks = np.zeros(len(blocks)), np.zeros(len(blocks))
    for members in paths.values():
        texts = [blocks[k].text for k in members]
        length[members] = sum(map(len, texts)) / len(texts)
        marks[members] = sum(len(_PUNCTUATION.findall(t)) for t in texts) / len(texts)
    fused = np.sqrt(_smooth(length) * (_smooth(marks) + 1))
    score = {path: fused[members].mean() for path, members in paths.items()}
    least = threshold * max(score.values())
    chosen = sorted((b.inside.block for b in blocks if score[b.inside.block.path] >= least), key=lambda e: e.number)
    around = chosen[0]
    while not around.holds(chosen[-1]):
        around = around.around
    around = around.article or around
    return [b for b in blocks if around.holds(b.inside)]


def main_text(html: str | None, threshold: float = 0.3) -> str:
    """The article in a page: blocks in page order, an empty line between them.

    White space inside a block becomes one space and character references are decoded.
    A page without text outside menus, forms and the like gives an empty string.
    """
    page = _Page()
    page.feed(_CUT_TAG.sub("", html or ""))
    page.close()
    blocks = without_noise(page)
    return "\n\n".join(b.text for b in content_blocks(blocks, threshold)) if blocks else ""


def extract_main_text(pages: DataFrame, html: str = "html", name: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add the main text of each page as column ``name`` (empty where there is none; null pages count as empty)."""

    def compute(texts: pa.Array) -> dict[str, object]:
        return {name: [main_text(t) for t in texts.to_pylist()]}

    return add_text_columns(pages, html, compute, f"`{name}` string", keep)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every landed web page."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    found = extract_main_text(pages, keep=["page_id", "url"])
    return found.withColumn("n_chars", F.char_length("text").cast("bigint"))
