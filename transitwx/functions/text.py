"""Text normalisation for delay notices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitwx.functions.util import as_col

# Any Unicode white space, newlines and no-break spaces included.
_WHITESPACE_RUN = r"(?U)\s+"
_TAG = r"<[^>]*>"
_LETTER_RUN = r"(\p{L}+)"


def normalize_notice(text) -> Column:
    """Lower-cased, white space runs collapsed to one space, edges trimmed.

    Markup is kept, so two notices differing only in case or spacing agree.
    """
    return F.trim(F.lower(F.regexp_replace(as_col(text), _WHITESPACE_RUN, " ")))


def strip_markup(text) -> Column:
    """Removes every ``<...>`` tag."""
    return F.regexp_replace(as_col(text), _TAG, "")


def letter_terms(text) -> Column:
    """Lower-cased maximal runs of Unicode letters, in order, repeats kept."""
    return F.transform(F.regexp_extract_all(as_col(text), F.lit(_LETTER_RUN), 1), F.lower)
