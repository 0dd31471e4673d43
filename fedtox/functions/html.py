"""Main-content text of HTML posts and pages, in Arrow batches.

A page is read once from start to end, whatever it leaves open: each construct either ends at a place
that lies behind it or takes the rest of the page. Elements close as HTML says. A list item ends where
the next one begins, a paragraph where a block begins, and an end tag closes whatever is still open in
its element. So a removed element that is never closed takes only its own text with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Elements removed together with their content, and those whose tags separate words.
DROPPED_ELEMENTS = frozenset("script style head nav footer aside".split())
BLOCK_ELEMENTS = frozenset(
    "p div br li ul ol h1 h2 h3 h4 h5 h6 article section blockquote tr td th table thead tbody pre hr header main body html title dl dt dd figure figcaption form address".split()
)
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW_TEXT = frozenset("script style title textarea xmp iframe noembed noframes".split())  # hold no tags but their own end
HEAD_ELEMENTS = frozenset("title meta link base script style noscript template".split())
TABLE_ELEMENTS = frozenset("table caption thead tbody tfoot tr td th".split())
# Elements that end tags of others cannot cross, unless these are structure as well.
STRUCTURE = TABLE_ELEMENTS | DROPPED_ELEMENTS | frozenset(
    "address article blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 header hgroup "
    "html li main menu object ol optgroup option p pre section select summary template ul".split()
)
END_PARAGRAPH = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup "
    "hr li main menu nav ol p pre section summary table ul".split()
)
# The start of an element ends these, if they are open within the same list, table or choice.
ENDED_BY = {
    "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "option": ("option",), "optgroup": ("optgroup", "option"),
    "td": ("td", "th"), "th": ("td", "th"), "tr": ("caption", "tr"), **dict.fromkeys(("thead", "tbody", "tfoot"), ("caption", "thead", "tbody", "tfoot", "tr")),
}
HIDES = {**dict.fromkeys(("ul", "ol", "menu", "dir"), {"li"}), "dl": {"dt", "dd"}, "select": {"option", "optgroup"}, "button": {"p"}}

_NAME = re.compile(r"[^\s/>]+")
_ATTRIBUTE = re.compile(r"[\s/]*(?:([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>\"'][^\s>]*)))?)?")
_OPEN_QUOTE = re.compile(r"\s*=\s*[\"']")


class _Frame:
    """An open structural element, the inline elements open in it, and the structure that end tags can reach."""

    __slots__ = ("inline", "open", "reach", "removed", "tag")

    def __init__(self, tag: str, removed: bool, reach: dict[str, int]):
        self.tag, self.removed, self.reach = tag, removed, reach
        self.inline: list[tuple[str, bool]] = []  # with what was removed before each
        self.open: dict[str, int] = {}


class _Text:
    def __init__(self) -> None:
        self.parts: list[str] = []
        self.frames = [_Frame("", False, {})]

    def close(self, tag: str) -> None:
        """Close the nearest open element of this name that the current place can reach, and all inside it."""
        frame = self.frames[-1]
        if tag in STRUCTURE:
            at = frame.reach.get(tag)
            if at is not None:
                del self.frames[at:]
        elif frame.open.get(tag):
            while True:
                name, frame.removed = frame.inline.pop()
                frame.open[name] -= 1
                if name == tag:
                    return

    def start(self, tag: str, ad: bool) -> None:
        if tag == "body" or (self.frames[-1].tag == "head" and tag not in HEAD_ELEMENTS):
            self.close("head")
        if tag in END_PARAGRAPH:
            self.close("p")
        for other in ENDED_BY.get(tag, ()):
            self.close(other)
        if tag in BLOCK_ELEMENTS or tag in DROPPED_ELEMENTS:
            self.parts.append(" ")
        if tag in VOID_ELEMENTS:
            return
        frame = self.frames[-1]
        removed = frame.removed or ad or tag in DROPPED_ELEMENTS
        if tag not in STRUCTURE:
            frame.inline.append((tag, frame.removed))
            frame.open[tag] = frame.open.get(tag, 0) + 1
            frame.removed = removed
            return
        hidden = HIDES.get(tag, ())
        if tag == "table":
            reach = {}
        elif tag in ("td", "th", "caption"):
            reach = {t: at for t, at in frame.reach.items() if t in TABLE_ELEMENTS}
        else:
            reach = {t: at for t, at in frame.reach.items() if t not in hidden}
        reach[tag] = len(self.frames)
        self.frames.append(_Frame(tag, removed, reach))

    def end(self, tag: str) -> None:
        if tag in BLOCK_ELEMENTS or tag in DROPPED_ELEMENTS:
            self.parts.append(" ")
        self.close(tag)

    def text(self, data: str, raw: bool = False) -> None:
        if self.frames[-1].tag == "head" and not raw and not data.isspace():  # text ends a head that was left open
            self.close("head")
        if not self.frames[-1].removed:
            self.parts.append(unescape(data))


def _tag_end(page: str, at: int) -> tuple[int, bool]:
    """Where the tag whose attributes begin at ``at`` ends, or -1, and whether its class list holds ``ad``."""
    ad = False
    while True:
        found = _ATTRIBUTE.match(page, at)
        name, at = found[1], found.end()
        if name and name.lower() == "class" and not ad:
            ad = "ad" in unescape(found[2] or found[3] or found[4] or "").lower().split()
        if at >= len(page) or (name and _OPEN_QUOTE.match(page, at)):  # a quote that never ends takes the rest
            return -1, ad
        if page[at] == ">":
            return at + 1, ad
        if found.end() == found.start():
            at += 1  # a sign that begins no attribute


def _read(page: str, out: _Text) -> None:
    at = 0
    while True:
        tag = page.find("<", at)
        if tag < 0:
            tag = len(page)
        if tag > at:
            out.text(page[at:tag])
        if tag >= len(page):
            return
        after = page[tag + 1 : tag + 3]
        if after[:1] == "!" or after[:1] == "?" or (after[:1] == "/" and not after[1:].isalpha()):
            comment = page.startswith("<!--", tag)
            if comment and page.startswith((">", "->"), tag + 4):
                end = page.find(">", tag) + 1
            else:
                end = page.find("-->", tag + 4) + 3 if comment else page.find(">", tag) + 1
            out.parts.append(" ")
            if end < 3:  # never closed: the rest belongs to it
                return
            at = end
            continue
        if not (after[:1].isascii() and after[:1].isalpha()) and after[:1] != "/":
            out.text("<")
            at = tag + 1
            continue
        closing = after[:1] == "/"
        found = _NAME.match(page, tag + 1 + closing)
        name = found[0].lower()
        at, ad = _tag_end(page, found.end())
        if at < 0:
            return
        if closing:
            out.end(name)
            continue
        out.start(name, ad)
        if name in RAW_TEXT:
            end = re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE).search(page, at)
            out.text(page[at : end.start() if end else len(page)], raw=True)
            if not end:
                return
            at = end.start()


def plain_text(html: str | None) -> str | None:
    """The text without removed elements and markup; white space of any kind is collapsed."""
    if html is None:
        return None
    if "<" not in html and "&" not in html:
        return " ".join(html.split())
    out = _Text()
    _read(html, out)
    return " ".join("".join(out.parts).split())


@F.arrow_udf(StringType())
def html_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([plain_text(page.as_py()) for page in pages], pa.string())
