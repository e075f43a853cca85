"""Report periods and calendar fields.

Reports take one explicit ``as_of`` instant instead of reading the clock, so a
rerun gives the same answer. Three periods exist:

* ``all``   - every entry, dated or not;
* ``month`` - the calendar month of ``as_of``, later days of the month included;
* ``week``  - the ISO week number of ``as_of`` in *any* year, which is how the
  chat bot has always answered "this week". ``strict_week`` selects the one
  Monday-to-Sunday range instead.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIODS = ("all", "month", "week")
# Labels the chat replies use for the three periods.
PERIOD_LABELS = {"all": "all time", "month": "this month", "week": "this week"}


def _as_datetime(as_of: str | dt.datetime) -> dt.datetime:
    if isinstance(as_of, dt.datetime):
        return as_of
    return dt.datetime.fromisoformat(as_of)


@dataclass(frozen=True)
class Period:
    """Boundaries of the report periods around one ``as_of`` instant."""

    as_of: dt.datetime

    @classmethod
    def at(cls, as_of: str | dt.datetime) -> "Period":
        return cls(_as_datetime(as_of))

    @property
    def day(self) -> dt.date:
        return self.as_of.date()

    @property
    def month_start(self) -> dt.date:
        return self.day.replace(day=1)

    @property
    def next_month_start(self) -> dt.date:
        d = self.month_start
        return d.replace(year=d.year + 1, month=1) if d.month == 12 else d.replace(month=d.month + 1)

    @property
    def month_end(self) -> dt.date:
        return self.next_month_start - dt.timedelta(days=1)

    @property
    def week_start(self) -> dt.date:
        return self.day - dt.timedelta(days=self.day.weekday())

    @property
    def iso_week(self) -> int:
        return self.day.isocalendar()[1]

    # Predicates on a timestamp_ntz column. Literals are NTZ, so no zone applies.
    def in_month(self, ts: Column) -> Column:
        start = dt.datetime.combine(self.month_start, dt.time())
        end = dt.datetime.combine(self.next_month_start, dt.time())
        return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))

    def in_week(self, ts: Column) -> Column:
        """Same ISO week number as ``as_of``, in any year."""
        return F.weekofyear(ts) == F.lit(self.iso_week)

    def in_strict_week(self, ts: Column) -> Column:
        """The Monday-to-Sunday week that contains ``as_of``."""
        start = dt.datetime.combine(self.week_start, dt.time())
        end = start + dt.timedelta(days=7)
        return (ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz"))

    def member(self, period: str, ts: Column) -> Column:
        """Whether a row with timestamp ``ts`` belongs to ``period``."""
        if period == "all":
            return F.lit(True)
        if period == "month":
            return F.coalesce(self.in_month(ts), F.lit(False))
        if period == "week":
            return F.coalesce(self.in_week(ts), F.lit(False))
        raise ValueError(f"unknown period {period!r}")

    def timeline_days(self, period: str) -> tuple[dt.date, dt.date]:
        """First and last day of a month or week timeline (the week ends today)."""
        if period == "month":
            return self.month_start, self.month_end
        if period == "week":
            return self.week_start, self.day
        raise ValueError(f"period {period!r} has no fixed days")


def normalize_period(period: str | None) -> str:
    """Map the chat forms of a period to ``all``, ``month`` or ``week``.

    Case is ignored; anything unknown means all time, as in the chat bot.
    """
    p = (period or "").strip().lower()
    if p in ("month", "this month"):
        return "month"
    if p in ("week", "this week"):
        return "week"
    return "all"


def timestamp_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as stored: ``date_format`` would read the value in the session's zone."""
    return F.substring(ts.cast("string"), 1, 19)


def _clock_text(ts: Column) -> Column:
    """Time of day such as ``09:05 PM``."""
    hour = F.hour(ts)
    shown = F.lpad(((hour + 11) % 12 + 1).cast("string"), 2, "0")
    return F.concat(shown, F.lit(":"), F.lpad(F.minute(ts).cast("string"), 2, "0"), F.when(hour < 12, " AM").otherwise(" PM"))


def calendar_fields(ts: Column) -> dict[str, Column]:
    """The calendar columns reports derive from an entry's timestamp."""
    day = F.to_date(ts)
    return {
        "day": day,
        "month_start": F.trunc(day, "month"),
        "month_end": F.last_day(day),
        "iso_week": F.weekofyear(day),
        "week_start": F.trunc(day, "week"),
        "ts_text": timestamp_text(ts),
        "month_text": F.date_format(day, "yyyy-MM"),
        "day_text": F.date_format(day, "yyyy-MM-dd"),
        "short_text": F.date_format(day, "MM/dd"),
        "long_text": F.concat(F.date_format(day, "MMM dd, yyyy"), F.lit(" at "), _clock_text(ts)),
    }
