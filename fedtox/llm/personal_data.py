"""Personal data in texts, also where it is disguised, as spans of the source text.

Plain identifiers are matched as they stand. A transducer then rewrites disguises (look-alike
letters, spelled digits, "at" and "dot" in words) and notes where each rewritten part came from, so
that what is found in the rewritten text can be marked in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]  # kind, first character, end character

EMAIL_FROM_AT = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

# Letters of other scripts that look like a Latin one.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏВЕКМНОРСТХАІЈЅαοινΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhlBEKMHOPCTXAIJSaoivABEZHIKMNOPTYX", strict=True))
DIGITS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789", strict=True))
_DIGIT = "|".join(DIGITS)
NOT_HOSTS = frozenset("the a an this that these those each every".split())  # "at the dot" is no address
REWRITE = re.compile(
    r"(?P<glyph>[Ͱ-ԯ！-～])"
    r"|(?P<sign>[(\[{<]\s*(?P<boxed>at|dot|punkt|punto|point|arroba)\s*[)\]}>]\s*)"
    rf"|\b(?P<digit>{_DIGIT})\b(?:[ -]+(?=(?:{_DIGIT})\b))?"
    r"|(?P<plus>\bplus[ -]+(?=(?:zero|one|two|three|four|five|six|seven|eight|nine|[0-9])))"
    r"|(?P<plain>(?<=[\w]) (?P<word>at|dot) (?=\w))",
    re.IGNORECASE,
)


def _luhn(digits: str) -> bool:
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return sum(double[int(d)] if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they stand, leftmost first and without overlap for each kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        match = EMAIL_FROM_AT.match(text, at) if start < at else None
        if match:
            free = match.end()
            found.append(("email", start, free))
        else:
            free = max(free, at)  # what stands before this sign cannot belong to a later address
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def undisguised(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text with disguises rewritten, and the rewritten parts: (start, end, source start, source end)."""
    out: list[str] = []
    parts: list[tuple[int, int, int, int]] = []
    done = size = 0
    for m in REWRITE.finditer(text):
        start = m.start()
        if m["glyph"]:
            new = LOOKALIKES.get(m["glyph"]) or unicodedata.normalize("NFKC", m["glyph"])
            if new == m["glyph"]:
                continue
        elif m["digit"]:
            new = DIGITS[m["digit"].lower()]
        elif m["plus"]:
            new = "+"
        else:
            new = "@" if (m["boxed"] or m["word"]).lower() in ("at", "arroba") else "."
            while m["sign"] and start > done and text[start - 1].isspace():
                start -= 1
        out += [text[done:start], new]
        size += start - done
        parts.append((size, size + len(new), start, m.end()))
        size += len(new)
        done = m.end()
    return "".join([*out, text[done:]]), parts


def _is_spoken_address(address: str) -> bool:
    """Whether an address that was written with a plain "at" is one, whatever its top-level domain."""
    host, *_, ending = address.partition("@")[2].split(".")
    new_sentence = ending[:1].isupper() and host[:1].islower()  # "at noon.Then" only lacks a space
    return host.lower() not in NOT_HOSTS and not new_sentence and (ending.isalpha() and len(ending) > 1 or ending.lower().startswith("xn--"))


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are rewritten, in places of the source text."""
    clear, parts = undisguised(text)
    if not parts:
        return []
    starts, found = [p[0] for p in parts], []

    def source(at: int, end: bool) -> int:
        k = bisect_right(starts, at - end) - 1
        if k < 0:
            return at
        a, b, source_a, source_b = parts[k]
        return (source_b if end else source_a) if at - end < b else source_b + at - b

    for kind, a, b in plain_spans(clear):
        k = bisect_right(starts, b - 1) - 1
        if k < 0 or parts[k][1] <= a:
            continue  # nothing in it was rewritten
        start, end = source(a, False), source(b, True)
        if kind == "email" and " at " in text[start:end].lower() and not _is_spoken_address(clear[a:b]):
            continue
        end = start + len(text[start:end].rstrip(" -"))
        if all(k != kind or end <= x or y <= start for k, x, y in plain):
            found.append((kind, start, end))
    return found


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())]))


@F.arrow_udf(StructType([StructField("plain", SPANS), StructField("disguised", SPANS)]))
def find_personal_data(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column function: text to its plain and its disguised identifiers, in characters; null has none."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for texts in batches:
        rows = []
        for value in texts:
            text = value.as_py() or ""
            plain = plain_spans(text)
            rows.append([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in (plain, disguised_spans(text, plain))])
        yield pa.StructArray.from_arrays([pa.array([r[k] for r in rows], span) for k in (0, 1)], names=["plain", "disguised"])
