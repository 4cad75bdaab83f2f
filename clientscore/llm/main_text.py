"""The main text of web pages: the article without the furniture around it.

The standard library's parser streams each page into lines, one for each block of text, and drops
what can't be article text by its element (menus, forms, scripts, adverts, comments and so on).
Each line has a ratio of text to tags; the ratios are smoothed with a Gaussian and split at a
threshold into content and the rest. The container that holds most of the content by length lies in
the content region: the article around it, or else the container with the content lines and headings
next to it. All lines of the region are returned, so that headings and short paragraphs stay.

Class and id words such as "sidebar" are only a hint. An element that has one is dropped unless it
holds the article, or stands in the article and reads like text by its ratio.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientscore.llm.tables import map_batches, read_corpus

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
DROPPED = frozenset(
    "head script style noscript template nav footer aside form button select textarea iframe object svg canvas "
    "dialog menu title".split()
)
CONTAINERS = frozenset("article main section div td body html".split())
CLOSES_P = BLOCKS - {"html", "body", "head"}
_WORD = r"(?:^|[\s_-])(?:{})(?:$|[\s_-])"
#: Elements with these words hold prose that isn't the article's, wherever they stand.
FOREIGN = re.compile(
    _WORD.format(
        r"ads?|advert\w*|comments?|cookies?|consent|disqus|modal|newsletter|notice|popup|promo|replies|share|sharing|sidebar|"
        r"social|sponsor\w*|subscribe"
    ),
    re.IGNORECASE,
)
#: Elements with these words are furniture unless they read like text.
FURNITURE = re.compile(
    _WORD.format(
        r"banner|breadcrumbs?|footer|header|masthead|menu|nav|navbar|navigation|pager|pagination|related|skip|toolbar|widget"
    ),
    re.IGNORECASE,
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLES = frozenset(["article", "main"])
#: Characters for each tag from which an element in the article reads like text.
TEXT_RATIO = 20
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())


class _Element:
    """An open or closed element: its tag, what it lies in, and the text and tags that it holds."""

    def __init__(self, tag: str, parent: "_Element | None", dropped: bool, hint: str | None):
        self.tag, self.parent, self.dropped, self.hint = tag, parent, dropped, hint
        self.article = tag in ARTICLES or parent is not None and parent.article
        self.holds_article = self.heads = False
        self.length = self.tags = 0

    def path(self) -> Iterator["_Element"]:
        """The element and all around it, from the inside out."""
        element = self
        while element is not None:
            yield element
            element = element.parent

    def is_furniture(self, total: int) -> bool:
        """Whether the class words of the element are right about it, on a page with `total` characters of text."""
        if self.hint is None or self.holds_article:
            return False
        if self.hint == "foreign":
            return not (self.heads and 2 * self.length > total)
        if self.article:
            return not (self.heads or self.length >= TEXT_RATIO * self.tags)
        return 2 * self.length <= total


class _Lines(HTMLParser):
    """Collects (text, tags in it, element) for each block of a page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, _Element | None]] = []
        self.stack: list[_Element] = []
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            element = self.stack[-1] if self.stack else None
            self.lines.append((text, self.tags, element))
            if element is not None:
                element.length += len(text)
            self.tags = 0
        self.text = []

    def pop_to(self, k: int) -> None:
        if any(e.tag in BLOCKS for e in self.stack[k:]):
            self.end_line()
        while len(self.stack) > k:
            element = self.stack.pop()
            if element.parent is not None:
                element.parent.length += element.length
                element.parent.tags += element.tags

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.count_tag()
        if tag == "br":
            self.text.append(" ")
        if tag in CLOSES_P:
            self.end_line()
            for k in range(len(self.stack) - 1, -1, -1):
                if self.stack[k].tag == "p":
                    # An unclosed paragraph ends here; what it left open inside (such as bold) ends with it.
                    self.pop_to(k)
                    break
                if self.stack[k].tag in CONTAINERS:
                    break
        if tag in VOID:
            return
        around = self.stack[-1] if self.stack else None
        dropped, hint = around is not None and around.dropped, None
        if not dropped:
            dropped, hint = self.judge(tag, dict(attrs), around)
        element = _Element(tag, around, dropped, hint)
        self.stack.append(element)
        if not dropped and (tag in ARTICLES or tag == "h1"):
            for outer in element.path():
                outer.heads = True
                outer.holds_article |= tag in ARTICLES

    def count_tag(self) -> None:
        self.tags += 1
        if self.stack:
            self.stack[-1].tags += 1

    @staticmethod
    def judge(tag: str, attrs: dict[str, str | None], around: _Element | None) -> tuple[bool, str | None]:
        """Whether an element can't hold article text, and what its class words say of it."""
        if tag in DROPPED:
            return True, None
        if tag == "header":
            return not (around is not None and around.article), None
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        foreign = "foreign" if FOREIGN.search(names) else None
        if tag in ("html", "body", "main"):
            return False, None
        if tag == "article":  # each comment of a page can be an article of its own
            return bool(foreign and around is not None and around.hint == "foreign"), None
        hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
        hidden |= "display:none" in (attrs.get("style") or "").replace(" ", "").lower()
        return hidden or attrs.get("role") in ROLES, foreign or ("furniture" if FURNITURE.search(names) else None)

    def handle_endtag(self, tag: str) -> None:
        self.count_tag()
        for k in range(len(self.stack) - 1, -1, -1):
            if self.stack[k].tag == tag:
                self.pop_to(k)
                return
            if self.stack[k].tag in CONTAINERS and tag not in CONTAINERS:
                return

    def handle_data(self, data: str) -> None:
        if not (self.stack and self.stack[-1].dropped):
            self.text.append(data)


def smoothed(values: np.ndarray, sigma: float) -> np.ndarray:
    """`values` under a Gaussian of width `sigma`; the ends repeat the outer values."""
    reach = max(1, round(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def main_text(html: str, sigma: float = 1.0) -> str:
    """The main text of one page: its blocks joined by an empty line; '' if it has none."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    parser.pop_to(0)
    total = sum(len(text) for text, _, _ in parser.lines)
    paths = [list(element.path()) if element else [] for _, _, element in parser.lines]
    furniture = {e for path in paths for e in path if e.is_furniture(total)}
    lines = [(text, tags, path) for (text, tags, _), path in zip(parser.lines, paths) if furniture.isdisjoint(path)]
    if not lines:
        return ""
    length = np.array([len(text) for text, _, _ in lines], float)
    ratio = smoothed(length / np.maximum([tags for _, tags, _ in lines], 1), sigma)
    content = ratio >= min(ratio.std(), ratio.max())
    # The innermost container that still holds nearly all text of the content lines.
    held: dict[_Element, float] = {}
    for n, (_, _, path), good in zip(length, lines, content):
        for element in path if good else ():
            held[element] = held.get(element, 0) + n
    enough = 0.9 * length[content].sum()
    region = min((e for e, n in held.items() if n >= enough and e.tag in CONTAINERS), key=lambda e: held[e] - len(list(e.path())) * 1e-6, default=None)
    if region is None:
        return "\n\n".join(text for text, _, _ in lines)
    article = [e for e in region.path() if e.tag == "article"] or [e for e in region.path() if e.tag == "main"]
    chosen = np.array([(article[-1] if article else region) in path for _, _, path in lines])
    if not article:
        dense = [len(text) >= TEXT_RATIO * tags or any(e.tag in HEADINGS for e in path) for text, tags, path in lines]
        beside = np.array(dense)
        first, last = np.flatnonzero(chosen)[[0, -1]]
        while first and beside[first - 1]:
            first -= 1
        while last + 1 < len(lines) and beside[last + 1]:
            last += 1
        chosen[first : last + 1] = True
    return "\n\n".join(text for (text, _, _), good in zip(lines, chosen) if good)


def extract_main_text(pages: DataFrame, sigma: float = 1.0) -> DataFrame:
    """The main text of the `html` of each row of `pages`, by page_id and url.

    Returns page_id, url, text ('' where html is NULL, empty or has no text) and n_chars, one row
    for each input row, repeated rows included.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py(), sigma) if h.is_valid else "" for h in batch["html"]]
            columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    return map_batches(rows, extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_corpus(spark, base_dir, "pages"))
