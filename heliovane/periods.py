"""Date ranges for job runs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from heliovane.functions.clock import timestamp

# An absolute date, or an offset in days from the run date.
Day = date | int


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar days from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"The period starts on {self.start}, after its end on {self.end}."
            )

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"

    @classmethod
    def resolve(cls, today: date, start: Day | None, end: Day | None) -> Period:
        """Build a period from dates or day offsets relative to ``today``."""
        start_date, end_date = (
            today + timedelta(days=day) if isinstance(day, int) else day
            for day in (start, end)
        )
        return cls(start_date, end_date)

    def widen(self, days_before: int = 0, days_after: int = 0) -> Period:
        """Return a period extended by the given numbers of days. Unbounded sides stay unbounded."""
        return Period(
            self.start and self.start - timedelta(days=days_before),
            self.end and self.end + timedelta(days=days_after),
        )

    def hull(self, other: Period) -> Period:
        """Return the shortest period that contains both this period and ``other``."""
        return Period(
            self.start and other.start and min(self.start, other.start),
            self.end and other.end and max(self.end, other.end),
        )

    def covers(self, column: str = "date_time") -> Column:
        """Return a filter for timestamps within the period, in a form that supports predicate pushdown."""
        condition = F.lit(True)
        if self.start:
            condition &= F.col(column) >= timestamp(
                datetime.combine(self.start, time.min)
            )
        if self.end:
            condition &= F.col(column) < timestamp(
                datetime.combine(self.end + timedelta(days=1), time.min)
            )
        return condition


ALL_TIME = Period()
