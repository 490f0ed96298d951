"""White-space handling that matches the character set of Python's ``str.isspace``.

Spark's ``trim`` only removes ASCII spaces, and Java's ``\\s`` (even with Unicode
classes) leaves out the four information separators U+001C..U+001F.  The intake feed
carries tabs, newlines and no-break spaces, so every trim and split goes through the
explicit class below.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that Python's str.isspace() accepts: tab, line feed, vertical tab,
# form feed, carriage return, the four information separators U+001C-U+001F, space,
# next line, no-break space, ogham space mark, en quad .. hair space, line separator,
# paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
WHITESPACE_CODE_POINTS = (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009,
    0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
)

WHITESPACE = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)

# One regex character class usable by both Java regex and RE2.
WS_CLASS = "[" + "".join(f"\\x{{{cp:04x}}}" for cp in WHITESPACE_CODE_POINTS) + "]"
WS_RUN = f"{WS_CLASS}+"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (null stays null).  ``btrim`` with the
    explicit character set strips code point by code point, without a regex."""
    return F.btrim(_c(col), F.lit(WHITESPACE))


def blank_to_null(col: Column | str) -> Column:
    """Trimmed value, or null when nothing is left after trimming."""
    t = strip_ws(col)
    return F.when(t != "", t)


def nan_to_null(col: Column | str) -> Column:
    """Treat a floating-point NaN as a missing value."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
