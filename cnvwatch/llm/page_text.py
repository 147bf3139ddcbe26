"""Main text of web pages by text-to-tag ratio.

The standard library's parser streams a page's events. Every block element
starts a new line; a line's ratio is its characters of text over its tags, and
lines inside menus, adverts, forms and the like count as having no text. The
ratios are smoothed with a Gaussian and lines at or above the page's mean form
the content cluster. Its lines name the content regions (an article, or else
the innermost enclosing section), whose short lines, such as list items, table
cells or a one-word paragraph, belong to the text as well. So do headings right
before them. Outside articles, lines of a ratio below the mean that are nothing
but links are menus, wherever they stand.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cnvwatch.llm.batches import map_columns

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of the main text.
SKIPPED = frozenset(
    "aside button canvas datalist dialog footer form header iframe menu nav noscript object script select style svg "
    "template textarea title".split()
)
#: Words for something beside the main text, in a class, id or role.
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe widget"
    .split()
)
#: Words that say nothing of what an element holds. A name of these and ASIDE_WORDS marks an element as beside the text.
NEUTRAL_WORDS = frozenset(
    "area articles bar block body bottom box button buttons container content form global group holder icons inner "
    "item items left links list main outer page panel posts primary right row secondary section signup site slot stories "
    "sticky thread top unit wrap wrapper".split()
)
#: Elements that hold regions of a page.
BOXES = frozenset("article body center div fieldset main section".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NEVER_ASIDE = HEADINGS | frozenset("article body html main".split())
SMOOTHING_RADIUS = 2
_KERNEL = [math.exp(-(d * d) / 2) for d in range(-SMOOTHING_RADIUS, SMOOTHING_RADIUS + 1)]


def names_aside(name: str) -> bool:
    """Whether a class, id or role says that its element is beside the text: `related-posts` does, `related-work` doesn't."""
    words = {word for word in re.split(r"[^a-z]+", name.lower()) if len(word) > 1}
    return not words.isdisjoint(ASIDE_WORDS) and words <= ASIDE_WORDS | NEUTRAL_WORDS


class Line(NamedTuple):
    """A line of a page; `article` is whether an article holds it, `links` whether all its text is links."""

    text: str
    tags: int
    region: int
    article: bool
    heading: bool
    links: bool


class PageLines(HTMLParser):
    """Collects the lines of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._text: list[str] = []
        self._tags = 0
        self._heading = self._in_link = self._unlinked = False
        self._boxes: list[tuple[str, int]] = []
        self._articles = 0
        self._region = 0
        self._regions = 0
        self._skipping = ""
        self._nested = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Read `<![...>` as browsers do, as a comment up to the next `>`."""
        return self.parse_bogus_comment(i, report)

    def end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text or self._tags:
            self.lines.append(Line(text, self._tags, self._region, self._articles > 0, self._heading, not self._unlinked))
        self._text, self._tags, self._unlinked = [], 0, False

    def _is_aside(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in SKIPPED:
            return True
        if tag in VOID or tag in NEVER_ASIDE:
            return False
        for name, value in attrs:
            if name == "hidden":
                return True
            if name in ("class", "id", "role") and value and any(map(names_aside, value.split())):
                return True
        return False

    def _enter(self, tag: str) -> None:
        if not self._articles:
            self._regions += 1
            self._region = self._regions
        self._articles += tag in ("article", "main")
        self._boxes.append((tag, self._region))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._skipping:
            # An element that was never closed ends where the main text begins.
            if tag not in ("article", "main", "body") and not (self._skipping == "p" and tag not in INLINE):
                self._nested += tag == self._skipping
                self._tags += 1
                return
            self._skipping = ""
        if tag not in INLINE:
            self.end_line()
            self._heading, self._in_link = tag in HEADINGS, self._in_link and tag not in BOXES
        elif tag == "a":
            self._in_link = True
        self._tags += 1
        if self._is_aside(tag, attrs):
            self._skipping, self._nested = tag, 1
        elif tag in BOXES:
            self._enter(tag)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # HTML ignores the slash of <div/>, so only void elements end at once.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._skipping:
            self._nested -= tag == self._skipping
            if self._nested <= 0:
                self._skipping = ""
                if tag not in INLINE:
                    self.end_line()
            return
        if tag not in INLINE:
            self.end_line()
            self._heading = False
        elif tag == "a":
            self._in_link = False
        if tag in BOXES and any(name == tag for name, _ in self._boxes):
            while True:
                name, _ = self._boxes.pop()
                self._articles -= name in ("article", "main")
                if name == tag:
                    break
            self._region = self._boxes[-1][1] if self._boxes else 0

    def handle_data(self, data: str) -> None:
        if not self._skipping:
            self._text.append(data)
            self._unlinked |= not self._in_link and any(map(str.isalnum, data))


def main_text(html: str | None) -> str:
    """The main text of one page, '' for null or a page without text."""
    if not html:
        return ""
    page = PageLines()
    page.feed(html)
    page.close()
    page.end_line()
    ratios = [len(line.text) / max(1, line.tags) for line in page.lines]
    padded = [0.0] * SMOOTHING_RADIUS + ratios + [0.0] * SMOOTHING_RADIUS
    smoothed = [sum(w * padded[i + d] for d, w in enumerate(_KERNEL)) / sum(_KERNEL) for i in range(len(ratios))]
    threshold = sum(smoothed) / max(1, len(smoothed))
    # A region counts only by a line that is rich in text itself, not by what smoothing lends it.
    content = {
        line.region
        for line, ratio, smooth in zip(page.lines, ratios, smoothed, strict=True)
        if line.text and smooth >= threshold and ratio >= threshold / 2
    } or {line.region for line in page.lines}

    texts: list[str] = []
    belongs = False
    for line, ratio in zip(reversed(page.lines), reversed(ratios), strict=True):
        if line.text:
            if line.region in content:
                belongs = line.article or ratio >= threshold or not line.links
            else:
                belongs = belongs and line.heading
            texts += [line.text] * belongs
    return " ".join(reversed(texts))


def extract_page_text(pages: DataFrame, html: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The `keep` columns of every page with its main text and that text's length in code points.

    Null, empty and text-free pages give '' and 0. Repeated rows are repeated
    in the result; other columns are left out, whatever their names.
    """

    def start():
        def apply(pages_html):
            texts = [main_text(h) for h in pages_html]
            return [(t, len(t)) for t in texts]

        return apply

    results = {"text": ("string", pa.string()), "n_chars": ("bigint", pa.int64())}
    return map_columns(pages, [html], list(keep), results, start)
