"""The main text of web pages by block rules in two passes.

First every block of text is judged by itself: by the part of the page it is in, its share of link text,
its length and its share of stop words.  Blocks that this leaves undecided are mostly short; they
then take the label of the nearest decided block, and headings that of the block they head.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.common import blocks
from gradewise.sources.tables import read_table

#: Frequent short words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they this to was we were which with you
au aux avec ce ces dans de des du elle en est et eux il je la le les leur lui mais ne nous on ou par pas pour qu que qui sa se son sur un une vous
aber als auch auf aus bei das dem den der die ein eine er es für hat ich im ist mit nicht sich sie sind so und von war wie wir zu
al como con del el ella era esta este ha lo los las más me no o para pero por se si sin su sus todo una y ya
""".split())
#: Elements whose content is never text of the page.
UNSEEN = {"script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button", "title", "head"}
HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
#: Elements that hold what surrounds an article.
ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu"}
#: Class names, ids and roles that always mean such a part when they stand alone.  All other marks may also be on what holds the whole page.
FIRM_NAMES = re.compile(r"ads?|advert\w*|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|nav|navbar|navigation|notice|popup|related|respond|sidebar", re.I)
#: Words in a class, an id or a role that mark such parts.
ASIDE_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|login|masthead|menu|nav|navbar|"
                         r"navigation|newsletter|notice|pager|pagination|popup|promo\w*|related|respond|search|share|sharing|sidebar|skip|social|sponsor\w*|subscribe|tags|toolbar|widget)(?:$|[\s_-])", re.I)
#: Elements that run on inside a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small",
          "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that readers of HTML close by themselves, so they never hold what follows.
LOOSE = INLINE | VOID | {"p", "li", "dt", "dd", "tr", "td", "th", "option", "html", "body"}
LINK_SHARE, LONG_CHARS, STOP_SHARE = 0.5, 70, 0.15
BAD, OPEN, GOOD = 0, 1, 2


class Block(NamedTuple):
    """A block of text, whether it is beside or in the article, and the number of the element around it."""

    text: str
    link_chars: int
    aside: bool
    article: bool
    heading: bool
    element: int


class Element(NamedTuple):
    """An element: ``aside`` if it surely is beside the article, ``marked`` if it may be; ``outer`` is the number of the one around it."""

    tag: str
    aside: bool
    article: bool
    heading: bool
    marked: bool
    number: int
    outer: int


HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements whose names say nothing about the part of the page: what holds all of it, and its headings and paragraphs.
UNNAMED = HEADINGS | {"html", "body", "article", "main", "p"}


class _Blocks(HTMLParser):
    """Collects a :class:`Block` for each block of text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.found: list[Block] = []
        self.elements = [Element("", False, False, False, False, 0, 0)]  # the page itself
        self.open: list[Element] = []
        self.text: list[str] = []
        self.unseen, self.links, self.link_chars = "", False, 0

    def around(self) -> Element:
        return self.open[-1] if self.open else self.elements[0]

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            around = self.around()
            self.found.append(Block(text, self.link_chars, around.aside, around.article, around.heading, around.number))
        self.text, self.link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if self.unseen == "head" and tag not in HEAD:
            self.unseen = ""  # the head's end tag may be left out
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.links = any(k == "href" for k, _ in attrs)
        elif tag == "br":
            self.text.append("\n")
        around = self.around()
        names = [x for k, v in attrs if k in ("class", "id", "role") and v for x in v.split()] if tag not in UNNAMED else []
        named = any((FIRM_NAMES.fullmatch if around.article else ASIDE_NAMES.search)(x) for x in names)
        if tag in INLINE and not (named and tag == "span"):
            return
        self.end_block()
        if tag in LOOSE and not named:
            return
        firm = any(FIRM_NAMES.fullmatch(x) for x in names) or tag in ASIDE and tag != "form" or tag == "header" and not around.article
        element = Element(tag, tag != "main" and (around.aside or firm), around.article or tag in ("article", "main"), around.heading or tag in HEADINGS,
                          not firm and (named or tag == "form"), len(self.elements), around.number)
        self.elements.append(element)
        self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        if tag != "svg":  # browsers heed the slash in drawings alone
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.unseen:
            if tag == self.unseen:
                self.unseen = ""
            return
        if tag == "a":
            self.links = False
        at = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i].tag == tag), None)
        if tag not in INLINE or at is not None:
            self.end_block()
        if at is not None:
            del self.open[at:]

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)
            if self.links:
                self.link_chars += len("".join(data.split()))


def text_blocks(page: str) -> tuple[list[Block], list[Element]]:
    """The blocks and the elements in page order.

    The mark of an element that holds most of the page's text is lifted: it is around the article, not beside it.
    """
    parser = _Blocks()
    parser.feed(page)
    parser.close()
    parser.end_block()
    found, elements = parser.found, parser.elements
    if not any(x.marked for x in elements):
        return found, elements
    open_text = [x for x in found if not x.aside]
    good = [x for x in open_text if judge(x.text, x.link_chars, False, x.article) == GOOD]
    held = [0] * len(elements)
    for x in good or open_text:
        held[x.element] += len(x.text) if good else max(len(x.text) - x.link_chars, 0)
    for x in reversed(elements[1:]):
        held[x.outer] += held[x.number]
    beside = [False] * len(elements)
    for x in elements[1:]:
        beside[x.number] = x.tag != "main" and (beside[x.outer] or x.marked and 2 * held[x.number] <= held[0])
    return [x._replace(aside=x.aside or beside[x.element]) for x in found], elements


def judge(text: str, link_chars: int, aside: bool, article: bool) -> int:
    """The label of a block by itself."""
    words = [w.strip(".,;:!?\"'()[]").lower() for w in text.split()]
    if aside or link_chars > LINK_SHARE * len("".join(words)) and not (article and len(text) >= LONG_CHARS):
        return BAD
    if len(text) >= LONG_CHARS and sum(w in STOP_WORDS for w in words) >= STOP_SHARE * len(words):
        return GOOD
    return OPEN


def by_length(found: list[Block], labels: list[int]) -> list[int]:
    """``labels`` with long undecided blocks as text where the stop words can't tell: in other scripts, and on pages where they fit no block."""
    fit = GOOD in labels
    return [GOOD if label == OPEN and len(x.text) >= LONG_CHARS and (not fit or 2 * sum(c > "\u024f" for c in x.text) > len(x.text)) else label
            for x, label in zip(found, labels)]


def common_element(a: int, b: int, elements: list[Element]) -> int:
    """The innermost element around both; of two around the same block, the one with the larger number is inside the other."""
    while a != b:
        a, b = (elements[a].outer, b) if a > b else (a, elements[b].outer)
    return a


def main_text(page: str) -> str:
    """The article of a page: its blocks joined by an empty line, or an empty string.

    Of two equally near decided blocks, the one that shares the inner element with an undecided block counts; if both do, both must be text.
    """
    found, elements = text_blocks(page)
    labels = by_length(found, [judge(x.text, x.link_chars, x.aside, x.article) for x in found])
    if any(x.article and not x.aside for x in found):  # a marked article bounds what can be text
        labels = [label if x.article else BAD for label, x in zip(labels, found)]
    n = len(found)
    before, last = [], -1  # what is before the page is not text
    for i, label in enumerate(labels):
        before.append(last)
        last = i if label != OPEN else last
    kept, after = [False] * (n + 1), None
    for i in range(n - 1, -1, -1):
        x, a = found[i], before[i]
        if labels[i] != OPEN:
            kept[i], after = labels[i] == GOOD, i
        elif x.article:
            kept[i] = True
        elif x.heading:
            kept[i] = kept[i + 1]
        elif after is None:
            kept[i] = a >= 0 and labels[a] == GOOD
        else:
            back, ahead = i - a, after - i
            if back == ahead:
                back, ahead = (-common_element(x.element, found[k].element if k >= 0 else 0, elements) for k in (a, after))
            kept[i] = (back > ahead or a >= 0 and labels[a] == GOOD) and (ahead > back or labels[after] == GOOD)
    return "\n\n".join(x.text for x, keep in zip(found, kept) if keep)


def extract(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` of every row of ``pages(page_id, url, html, ...)``.

    A null or empty page, or one without an article, has an empty text.  Rows may repeat, and other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "html"):
            texts = [main_text(x or "") for x in block.column("html").to_pylist()]
            yield pa.record_batch({"page_id": block.column("page_id"), "url": block.column("url"), "text": pa.array(texts, pa.string()),
                                   "n_chars": pa.array([len(x) for x in texts], pa.int64())})

    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, base_dir, "pages"))
