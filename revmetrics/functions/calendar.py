"""Report calendars.

A calendar is a short run of periods (days, Monday-to-Sunday weeks or
calendar months), each identified by its end date and by an integer index
``p`` from 0 to ``n - 1``. Ledger rows are mapped to the index of the first
period that ends on or after their day, so a balance at a period end is a
running sum over indexes. Rows before the first period fold into period 0
(the opening balance) and rows after the last period get the index ``n``.

Calendars are tiny (at most a few hundred periods) whatever the data size,
which is what lets the jobs broadcast per-period tables safely.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAINS = ("day", "week", "month")


def as_date(value) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """First day of the month ``months`` after the month of ``day``."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


@dataclass(frozen=True)
class Calendar:
    """``n`` consecutive periods of one grain; period 0 ends on ``first_end``."""

    grain: str
    first_end: dt.date
    n: int

    def __post_init__(self):
        if self.grain not in GRAINS:
            raise ValueError(f"grain must be one of {GRAINS}, not {self.grain!r}")
        if self.grain == "month":
            object.__setattr__(self, "first_end", self._month_end(self.first_end))
        if self.grain == "week" and self.first_end.isoweekday() != 7:
            raise ValueError("week calendars end on Sundays")
        if self.n < 0:
            raise ValueError("a calendar cannot have a negative length")

    @staticmethod
    def _month_end(day: dt.date) -> dt.date:
        return add_months(day, 1) - dt.timedelta(days=1)

    # ----- constructors -------------------------------------------------

    @classmethod
    def days(cls, first: dt.date, last: dt.date) -> "Calendar":
        first, last = as_date(first), as_date(last)
        return cls("day", first, max((last - first).days + 1, 0))

    @classmethod
    def weeks(cls, first: dt.date, last: dt.date) -> "Calendar":
        """Sundays ``W`` with ``first <= W <= last``."""
        first, last = as_date(first), as_date(last)
        sunday = first + dt.timedelta(days=(7 - first.isoweekday()) % 7)
        return cls("week", sunday, max((last - sunday).days // 7 + 1, 0))

    @classmethod
    def months(cls, first_end: dt.date, count: int) -> "Calendar":
        return cls("month", as_date(first_end), count)

    @classmethod
    def trailing_days(cls, as_of, months: int) -> "Calendar":
        """Every day from the first of the month ``months`` before ``as_of`` to ``as_of - 1``."""
        as_of = as_date(as_of)
        return cls.days(add_months(as_of, -months), as_of - dt.timedelta(days=1))

    @classmethod
    def trailing_weeks(cls, as_of, months: int) -> "Calendar":
        """Closed Monday-to-Sunday weeks whose Sunday lies in ``trailing_days``."""
        window = cls.trailing_days(as_of, months)
        return cls.weeks(window.first_end, window.last_end)

    @classmethod
    def closed_month_ends(cls, as_of, months: int) -> "Calendar":
        """``months + 1`` month ends, the newest being the last one before ``as_of``."""
        as_of = as_date(as_of)
        first_end = add_months(as_of, -months) - dt.timedelta(days=1)
        return cls.months(first_end, months + 1)

    # ----- python side --------------------------------------------------

    @property
    def last_end(self) -> dt.date:
        return self.end_date(self.n - 1)

    @property
    def first_start(self) -> dt.date:
        """First day of period 0."""
        if self.grain == "day":
            return self.first_end
        if self.grain == "week":
            return self.first_end - dt.timedelta(days=6)
        return month_start(self.first_end)

    def end_date(self, p: int) -> dt.date:
        if self.grain == "day":
            return self.first_end + dt.timedelta(days=p)
        if self.grain == "week":
            return self.first_end + dt.timedelta(days=7 * p)
        return self._month_end(add_months(self.first_end, p))

    def end_dates(self) -> list[dt.date]:
        return [self.end_date(p) for p in range(self.n)]

    # ----- column side --------------------------------------------------

    def raw_index(self, day: Column) -> Column:
        """Index of the first period ending on or after ``day``, unclamped."""
        if self.grain == "day":
            return F.datediff(day, F.lit(self.first_end))
        if self.grain == "week":
            return F.ceil(F.datediff(day, F.lit(self.first_end)) / F.lit(7)).cast("int")
        base = self.first_end.year * 12 + self.first_end.month
        return (F.year(day) * 12 + F.month(day) - F.lit(base)).cast("int")

    def index_of(self, day: Column) -> Column:
        """Period index of ``day``: 0 for earlier days, ``n`` for later days."""
        return F.least(F.greatest(self.raw_index(day), F.lit(0)), F.lit(self.n)).cast("int")

    def end_of(self, p: Column) -> Column:
        """End date of period ``p``."""
        if self.grain == "day":
            return F.date_add(F.lit(self.first_end), p.cast("int"))
        if self.grain == "week":
            return F.date_add(F.lit(self.first_end), (p * 7).cast("int"))
        return F.last_day(F.add_months(F.lit(month_start(self.first_end)), p.cast("int")))

    def frame(self, spark: SparkSession, end_col: str = "period_end") -> DataFrame:
        """The calendar as a DataFrame ``(p, <end_col>)``; ``n`` rows."""
        return spark.range(self.n).select(
            F.col("id").cast("int").alias("p"), self.end_of(F.col("id")).alias(end_col))

    def indexes(self, start: Column, stop: Column) -> Column:
        """Array of indexes ``start .. stop`` inclusive, empty when ``start > stop``.

        ``sequence`` counts down when its bounds are reversed, hence the guard.
        """
        return F.when(start <= stop, F.sequence(start, stop)).otherwise(
            F.array().cast("array<int>"))
