"""Text column expressions: white space, tokens, HTML to text, byte-budget truncation.

The white space patterns are written in the subset shared by Java and RE2, so they also serve the
DuckDB reference queries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fedtox.functions.html import html_texts

# The 29 characters Python's str.isspace() accepts: tab to carriage return, the four
# information separators, NEL, and every Unicode space, line and paragraph separator.
WS_CLASS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
WS_RUN = WS_CLASS + "+"
EDGE_WS = "^" + WS_RUN + "|" + WS_RUN + "$"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (not only ASCII spaces)."""
    return F.regexp_replace(col, EDGE_WS, "")


def collapse_ws(col: Column) -> Column:
    """Turn every run of white space into one space and trim the ends."""
    return F.trim(F.regexp_replace(col, WS_RUN, " "))


def html_to_text(col: Column) -> Column:
    """Main-content plain text of an HTML fragment or page.

    Comments, scripts, styles, the head, navigation, footers, asides and elements with an ``ad``
    class are removed with their content; block tags become spaces and inline tags vanish, so
    ``@<span>sam</span>`` gives ``@sam``; attribute text never appears. Entities are decoded once,
    after the tags are gone, and white space is collapsed. Null stays null.
    """
    # Marked non-deterministic so that a filter on the text cannot plan the extraction twice.
    return html_texts.asNondeterministic()(col)


def is_blank(col: Column) -> Column:
    """True for null, empty and white-space-only text."""
    return col.isNull() | ~col.rlike("[^\t-\r\x1c-\x1f\x85\\p{Z}]")


def token_set(col: Column) -> Column:
    """Distinct white-space-separated tokens; case and punctuation count, empty tokens dropped."""
    return F.array_distinct(F.array_remove(F.split(col, WS_RUN), ""))


def token_set_key(tokens: Column) -> Column:
    """A digest naming a token set: equal exactly when the sets are equal.

    Tokens hold no white space, so joining the sorted tokens with a space is injective; SHA-256
    of that string keeps shuffle keys short.
    """
    return F.sha2(F.array_join(F.array_sort(tokens), " "), 256)


def truncate_utf8(col: Column, max_bytes: int = 20400, step: int = 10) -> tuple[Column, Column]:
    """Cut text to a UTF-8 byte budget, removing ``step`` characters at a time.

    With n characters of which the first m fit, ``max(0, n - step * ceil((n - m) / step))``
    characters are kept; characters are never split. Returns (cut text, characters kept).
    """
    n = F.char_length(col)
    # Largest prefix (in bytes) that fits and ends on a character boundary: step back over
    # UTF-8 continuation bytes, of which there are at most three.
    raw = F.substring(F.encode(col, "UTF-8"), 1, max_bytes)
    m = F.char_length(F.coalesce(*[F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string")) for k in range(4)]))
    fits = F.octet_length(col) <= max_bytes
    cut = F.greatest(F.lit(0), n - F.lit(step) * F.ceil((n - m) / F.lit(step)))
    kept = F.when(fits, n).otherwise(cut).cast("int")
    return F.when(fits, col).otherwise(F.substring(col, 1, kept)), kept
