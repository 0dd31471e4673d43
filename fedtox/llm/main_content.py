"""The main text of web pages, by the ratio of text to tags.

Parser events are turned into lines, one for each block of the page. The ratio of text to tags of
each line is smoothed with a Gaussian, and the lines above a threshold mark the content. The
smallest article or section that holds most of the marked text is the content, with what stands
around it as long as that is mostly running text too; all its lines are kept, so short paragraphs
stay. Elements that say they are something else are left out, unless only their name says so and
nearly all of the page's text is in them.

A page is read in linear time, whatever it leaves open: a tag or comment that never ends takes the
rest of the page, as in browsers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ASIDE = frozenset("script style noscript template head title nav header footer aside form menu dialog button select option textarea iframe object svg canvas audio video".split())
# Words of a class or id that mark an element as something other than the article.
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent notice notices menu nav navbar navigation"
    " breadcrumb breadcrumbs header footer sidebar aside widget related recommended share sharing social comment comments respond replies reply discussion disqus"
    " subscribe subscription newsletter signup login popup modal overlay pagination pager toolbar skip hidden".split()
)
ABOUT_OTHERS = frozenset("has no with without".split())  # "has-sidebar" is not the sidebar
WRAPPER_SHARE = 0.9  # of the text, that makes an element a wrapper of the page, whatever its name
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu menubar toolbar form".split())
ARTICLE = frozenset(("article", "main"))
SECTIONS = frozenset("html body div section td center".split())  # what may hold an article on pages that do not name it
MAIN_SHARE = 0.7  # of the marked text, that an article must hold
DEPTH = 512  # of nested sections; deeper ones count as part of the last one, as browsers hold it
RUNNING = 10  # characters a tag that make a line running text, also beside a much longer one


def _is_aside(tag: str, attrs: dict[str, str | None]) -> bool:
    return tag in ASIDE or (attrs.get("role") or "").lower() in ASIDE_ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _is_named_aside(tag: str, attrs: dict[str, str | None]) -> bool:
    if tag in ("html", "body", *ARTICLE):
        return False
    for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split():
        for word in re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower()):
            if word in ABOUT_OTHERS:
                break
            if word in ASIDE_WORDS:
                return True
    return False


class _Lines(HTMLParser):
    """Collects (text, tags, enclosing elements, those named as something else) for each block of the page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Tag, whether it is left out, the named asides around it and the sections around it, itself included.
        self.open: list[tuple[str, bool, tuple[int, ...], tuple[tuple[bool, int], ...]]] = []
        self.n_open: Counter[str] = Counter()
        self.lines: list[tuple[str, int, tuple[tuple[bool, int], ...], tuple[int, ...]]] = []
        self.text: list[str] = []
        self.tags = self.elements = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, self.sections(), self.named()))
            self.tags = 0
        self.text = []

    def left_out(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def named(self) -> tuple[int, ...]:
        return self.open[-1][2] if self.open else ()

    def sections(self) -> tuple[tuple[bool, int], ...]:
        return self.open[-1][3] if self.open else ()

    def parse_starttag(self, i: int) -> int:
        end = super().parse_starttag(i)
        return len(self.rawdata) if end < 0 and self.rawdata.find(">", i) < 0 else end

    def parse_html_declaration(self, i: int) -> int:
        end = super().parse_html_declaration(i)
        return len(self.rawdata) if end < 0 and self.rawdata.find(">", i) < 0 else end

    def parse_comment(self, i: int, report: bool = True) -> int:
        end = super().parse_comment(i, report)
        return len(self.rawdata) if end < 0 else end

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        elif tag == "br":
            self.text.append(" ")
        if tag in VOID:
            return
        if tag in ARTICLE or tag == "body":  # what was left open before does not reach into it
            while self.left_out() or self.named():
                self.n_open[self.open.pop()[0]] -= 1
        if tag in ("p", "li") and any(t == tag for t, *_ in self.open[-3:]):
            self.close_element(tag)
        self.elements += 1
        given = dict(attrs)
        left_out, named, sections = self.left_out() or _is_aside(tag, given), self.named(), self.sections()
        if not left_out and _is_named_aside(tag, given):
            left_out, named = tag in INLINE, named if tag in INLINE or len(named) >= DEPTH else (*named, self.elements)
        if (tag in ARTICLE or tag in SECTIONS) and len(sections) < DEPTH:
            sections = (*sections, (tag in ARTICLE, self.elements))
        self.open.append((tag, left_out, named, sections))
        self.n_open[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.close_element(tag)

    def close_element(self, tag: str) -> None:
        closed = None if self.n_open[tag] else tag
        while closed != tag:
            closed = self.open.pop()[0]
            self.n_open[closed] -= 1

    def handle_data(self, data: str) -> None:
        if not self.left_out():
            self.text.append(data)


def _without_asides(lines: list) -> list[tuple[str, int, tuple[tuple[bool, int], ...]]]:
    """The lines outside of elements named as something else; their tags count for the next line."""
    held: dict[int, int] = {}
    for text, _, _, named in lines:
        for n in named:
            held[n] = held.get(n, 0) + len(text)
    outside, wrappers = sum(len(text) for text, _, _, named in lines if not named), set()
    for n in sorted(held, key=lambda n: (-held[n], n)):  # the largest first, and an element before those in it
        if held[n] >= WRAPPER_SHARE * (held[n] + outside):
            wrappers.add(n)
            outside = sum(len(text) for text, _, _, named in lines if wrappers.issuperset(named))
    out, skipped = [], 0
    for text, tags, inside, named in lines:
        if wrappers.issuperset(named):
            out.append((text, tags + skipped, inside))
            skipped = 0
        else:
            skipped += tags
    return out


def _with_surroundings(article: tuple[bool, int], lines: list, running: np.ndarray) -> set[tuple[bool, int]]:
    """The elements that make up the content: the article found, and what else holds running text.

    Other named articles are added beside a named one. Any other element gives way to one around it
    if at least half of the text that this adds is running text."""
    if article[0]:
        named = ([e for e in inside if e[0]] for (_, _, inside), runs in zip(lines, running, strict=True) if runs and article not in inside)
        return {article, *(elements[-1] for elements in named if elements)}
    around = next(inside for _, _, inside in lines if article in inside)
    sizes: dict[tuple[tuple[bool, int], ...], tuple[int, int]] = {}  # characters, and those of running text
    for (text, _, inside), runs in zip(lines, running.tolist(), strict=True):
        n, n_running = sizes.get(inside, (0, 0))
        sizes[inside] = n + len(text), n_running + len(text) * runs
    own = at = around.index(article)
    while at:
        at -= 1  # an element has the same place in the sections of all lines in it
        added = [size for inside, size in sizes.items() if inside[at : at + 1] == around[at : at + 1] and inside[own : own + 1] != around[own : own + 1]]
        if added and 2 * sum(runs for _, runs in added) >= sum(n for n, _ in added):
            article, own = around[at], at
    return {article}


def _smoothed(values: np.ndarray, width: float = 1.0) -> np.ndarray:
    reach = np.arange(-3, 4)
    kernel = np.exp(-0.5 * (reach / width) ** 2)
    return np.convolve(np.pad(values, 3, mode="edge"), kernel / kernel.sum(), "valid")


def main_text(html: str | None) -> str:
    """The article's blocks in page order, joined by line feeds; empty if there is none.

    White space in a block becomes one space. Unclosed tags are tolerated, and a null page is empty.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_line()
    lines = _without_asides(parser.lines)
    if not lines:
        return ""
    length = np.array([len(text) for text, *_ in lines], dtype=float)
    own = length / np.array([1 + tags for _, tags, _ in lines])
    ratio = _smoothed(own)
    marked = length * (ratio >= 0.5 * ratio.mean())
    within: dict[tuple[tuple[bool, int], ...], float] = {}
    for weight, (_, _, inside) in zip(marked.tolist(), lines, strict=True):
        within[inside] = within.get(inside, 0) + weight
    held: dict[tuple[bool, int], float] = {}
    for inside, weight in within.items():
        for element in inside:
            held[element] = held.get(element, 0) + weight
    # A named article comes first. Elements are numbered as they open, so the last one that holds enough is the smallest.
    article = max((e for e, weight in held.items() if weight >= MAIN_SHARE * marked.sum()), default=None)
    content = article and _with_surroundings(article, lines, own >= min(RUNNING, 0.5 * ratio.mean()))
    return "\n".join(text for text, _, inside in lines if content is None or not content.isdisjoint(inside))


@F.arrow_udf(StringType())
def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function: a page's HTML to its main text."""
    for pages in batches:
        yield pa.array([main_text(page.as_py()) for page in pages], pa.string())
