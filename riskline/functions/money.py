"""Casts to the warehouse's exact types.

A double goes to ``decimal(p, 2)`` through its shortest decimal form, rounded half away
from zero (1.005 gives 1.01), which is how Spark casts a double to a decimal.  Values
that overflow the type become null instead of failing the whole job; the load then
quarantines them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DecimalType

from riskline.functions.text import _c, nan_to_null

MONEY = DecimalType(15, 2)
RATE = DecimalType(5, 2)


def to_money(col: Column | str) -> Column:
    return nan_to_null(col).try_cast(MONEY)


def to_rate(col: Column | str) -> Column:
    return nan_to_null(col).try_cast(RATE)


def as_double(col: Column | str) -> Column:
    return _c(col).cast("double")
