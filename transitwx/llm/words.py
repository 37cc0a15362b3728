"""Column expressions over words, and a way to name a value inside an expression.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def word_array(text: Column) -> Column:
    """The words of a text in order; none for null."""
    words = F.split(F.coalesce(text, F.lit("")), BLANKS)
    return F.filter(words, lambda w: w != "")


def word_count(text: Column) -> Column:
    """The number of words (long); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")
