"""Derived columns of an enriched line row: delay text, status and cause flags.

Each is a built-in expression; the flags are 0/1 integers, never null, so
they can be summed directly by the dashboard aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitwx.functions.util import as_col

# Statuses whose notice is not a disruption: their delay text is null.
QUIET_STATUSES = ("GOOD SERVICE", "PLANNED WORK")

# Statuses that count as a disruption, matched exactly.
DELAY_STATUS = "DELAYS"
SERVICE_CHANGE_STATUS = "SERVICE CHANGE"
GOOD_SERVICE_STATUS = "GOOD SERVICE"

# Keywords searched in a delay notice, case-insensitively, for each cause.
CAUSE_KEYWORDS = {
    "signal_problem": "signal",
    "nypd_related": "nypd",
    "sick_passenger": "sick",
}

# Keyword in the weather summary that marks rain; drizzle does not count.
RAIN_KEYWORD = "rain"


def delay_text(status, raw_text, quiet=QUIET_STATUSES) -> Column:
    """Null for quiet statuses, else the notice with edge U+0020 spaces removed.

    ``trim`` strips the space character only, so tabs, newlines and no-break
    spaces at the edges stay. A null or unknown status keeps its text.
    """
    s = as_col(status)
    return F.when(s.isin(*quiet), F.lit(None).cast("string")).otherwise(F.trim(as_col(raw_text)))


def status_is(status, value: str) -> Column:
    """1 when the status equals ``value`` exactly, else 0 (null included)."""
    return F.when(as_col(status) == F.lit(value), 1).otherwise(0)


def keyword_flag(text, keyword: str) -> Column:
    """1 when ``text`` contains ``keyword`` in any case, anywhere; null gives 0."""
    return F.when(F.lower(as_col(text)).contains(keyword.lower()), 1).otherwise(0)


def rain_flag(summary) -> Column:
    """1 when the weather summary mentions rain in any case, else 0."""
    return keyword_flag(summary, RAIN_KEYWORD)


def scale_percent(value) -> Column:
    """A 0..1 measure times 100 as a double; no rounding or clamping."""
    return as_col(value).cast("double") * F.lit(100.0)


def is_disrupted(status) -> Column:
    """True for the two disruption statuses, matched exactly; null is false."""
    return F.coalesce(as_col(status).isin(DELAY_STATUS, SERVICE_CHANGE_STATUS), F.lit(False))
