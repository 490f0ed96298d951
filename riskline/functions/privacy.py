"""Pseudonymisation and masking of personal data as native Spark expressions.

* ``pseudonym``: salted SHA-256 of the trimmed identifier (UTF-8), lower-case hex.
* ``mask_name``: each word keeps its first and last character and its length.
* ``mask_email``: the local part is masked like one word; the domain stays readable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskline.functions.text import WS_RUN, strip_ws
from riskline.settings import INVALID_EMAIL_MARKER, UNKNOWN_NAME


def pseudonym(col: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of ``strip(value) + salt``; null or blank gives null."""
    if not salt:
        raise ValueError("a non-empty salt is required for pseudonymisation")
    t = strip_ws(col)
    return F.when(t != "", F.sha2(F.concat(t, F.lit(salt)), 256))


def mask_word(word: Column) -> Column:
    """First character plus '*' for 1-2 characters, else first, one '*' per inner
    character, and last.  Lengths are counted in code points."""
    n = F.char_length(word)
    first = F.substring(word, 1, 1)
    return F.when(n <= 2, F.concat(first, F.lit("*"))).otherwise(
        F.concat(first, F.repeat(F.lit("*"), n - 2), F.substring(word, -1, 1))
    )


def mask_name(col: Column | str) -> Column:
    """Mask a personal name word by word; null or blank becomes 'Unknown'."""
    t = strip_ws(col)
    masked = F.array_join(F.transform(F.split(t, WS_RUN), mask_word), " ")
    return F.when(t.isNull() | (t == ""), F.lit(UNKNOWN_NAME)).otherwise(masked)


# The local part is everything before the first '@'; the domain part runs from that
# '@' to the end of the first line.  (?d) makes '.' stop only at '\n'.  Without a
# match both groups are empty, so an empty domain marks an unusable address.
_EMAIL = r"(?d)\A([^@]+)(@.+)"


def mask_email(col: Column | str, placeholder: str) -> Column:
    """Mask an e-mail address.  Null or blank gives ``placeholder``; a value without a
    non-empty local part and at least one character after '@' gives the invalid marker."""
    t = strip_ws(col)
    local = F.regexp_extract(t, _EMAIL, 1)
    domain = F.regexp_extract(t, _EMAIL, 2)
    return (
        F.when(t.isNull() | (t == ""), F.lit(placeholder))
        .when(domain == "", F.lit(INVALID_EMAIL_MARKER))
        .otherwise(F.concat(mask_word(local), domain))
    )

