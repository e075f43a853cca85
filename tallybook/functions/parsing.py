"""Reading raw text cells into typed values, one row at a time.

Every rule here looks at a single value only, so a result never depends on
other rows or on their order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.schema import MONEY

# An optionally signed plain or scientific decimal number, ASCII digits only.
AMOUNT_PATTERN = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A calendar date, optionally followed by a space or 'T' and a time of day.
DATE_PATTERN = r"\A\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"
# Nothing but white space in the Unicode sense (tabs, line breaks, no-break spaces).
BLANK_PATTERN = r"(?U)\A\s*\z"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (Unicode sense), keep inner text as is."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(c, F.lit("")).rlike(BLANK_PATTERN)


def parse_amount(c: Column) -> Column:
    """Amount text to ``decimal(18,4)``, rounded half-up; null when unreadable.

    Accepts ``12``, ``-2.5``, ``1e3`` and padding; rejects currency signs,
    thousands separators, ``nan``, infinities and magnitudes of 10^14 or more
    (the cast overflows to null for those).

    Expanding a number takes time and memory in proportion to its exponent, so
    exponents that settle the result by themselves never reach the cast.
    """
    s = strip_space(c)
    power = F.regexp_extract(s, r"[eE]([+-]?\d+)\z", 1)
    # Null where the exponent itself is beyond all bounds; its sign then decides.
    size = F.coalesce(power.try_cast("int"), F.when(power.startswith("-"), -(1 << 30)).otherwise(1 << 30))
    digits = F.length(s)
    value = (
        F.when(~s.rlike(r"\A[^eE]*[1-9]"), F.lit(0).cast(MONEY))
        .when(power == "", s.try_cast(MONEY))
        .when(size < -digits - 5, F.lit(0).cast(MONEY))
        .when(size <= digits + 14, s.try_cast(MONEY))
    )
    return F.when(s.rlike(AMOUNT_PATTERN), value)


def parse_date(c: Column) -> Column:
    """Date text to ``timestamp_ntz``; null unless a real ISO date or date-time.

    ``yyyy-MM-dd`` reads as midnight. The cast validates the calendar, so
    2025-02-30 or month 13 give null. No time zone is involved.
    """
    s = strip_space(c)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("timestamp_ntz"))
