"""Typical-day profiles: long-range weather and power averaged by time of day."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions import calendar, clock
from heliovane.operators.joins import join_series
from heliovane.operators.series import BLOCK_COL, SeriesSpec
from heliovane.operators.sites import SITE_KEY
from heliovane.operators.weather import station_mean
from heliovane.periods import ALL_TIME, Period

# Sampling interval of the long-range feed.
EXTENDED_STEP = timedelta(hours=6)
PROFILE_KEY = ("task", *SITE_KEY, "version")


@dataclass(frozen=True)
class Horizon(ABC):
    """The time range that a long-term task forecasts, relative to the issue time."""

    task: str

    @abstractmethod
    def start(self) -> Column:
        """Return the inclusive start timestamp, derived from the row's ``version``."""

    @abstractmethod
    def end(self) -> Column:
        """Return the exclusive end timestamp."""

    @abstractmethod
    def reach(self) -> timedelta:
        """Return the maximum duration from the issue time to the end of the horizon."""

    def min_times(self) -> int:
        """Return the minimum number of valid times a city needs in the horizon to get a typical day."""
        return 0

    def accepts_lead(self) -> Column:
        """Check whether the row's stored lead time is allowed. The result is never null."""
        return F.lit(True)

    def days(self) -> tuple[Column, Column]:
        """Return the first and last dates of the horizon, both inclusive."""
        return F.to_date(self.start()), F.to_date(
            clock.add_duration(self.end(), -timedelta.resolution)
        )

    def covers(self) -> Column:
        """Check whether the row's ``date_time`` falls within its issue's horizon."""
        return (F.col("date_time") >= self.start()) & (F.col("date_time") < self.end())

    def overlaps(self, period: Period) -> Column:
        """Check whether the horizon's date range overlaps ``period``."""
        first_day, last_day = self.days()
        return (first_day <= str(period.end or date.max)) & (
            last_day >= str(period.start or date.min)
        )


@dataclass(frozen=True)
class IssueWindow(Horizon):
    """A window at a fixed offset from the issue time. It must be complete, or its mean is biased toward its start."""

    offset: timedelta
    length: timedelta
    leads: tuple[int, int] | None = None

    def start(self) -> Column:
        return clock.add_duration("version", self.offset)

    def end(self) -> Column:
        return clock.add_duration("version", self.reach())

    def reach(self) -> timedelta:
        return self.offset + self.length

    def min_times(self) -> int:
        return self.length // EXTENDED_STEP

    def accepts_lead(self) -> Column:
        return (
            F.coalesce(F.col("version_diff").between(*self.leads), F.lit(False))
            if self.leads
            else F.lit(True)
        )


@dataclass(frozen=True)
class DeliveryPeriod(Horizon):
    """The next traded calendar period after the issue time. Partial forecast coverage is allowed."""

    def days(self) -> tuple[Column, Column]:
        return calendar.delivery_period(self.task, "version")

    def start(self) -> Column:
        return self.days()[0].cast("timestamp_ntz")

    def end(self) -> Column:
        return F.date_add(self.days()[1], 1).cast("timestamp_ntz")

    def reach(self) -> timedelta:
        return timedelta(days=62 if self.task == "month" else 22)


TEN_DAYS = IssueWindow(
    "ten_days", timedelta(hours=160), timedelta(hours=240), leads=(5, 20)
)
MONTH = IssueWindow("month", timedelta(hours=232), timedelta(hours=720))
ISSUE_WINDOWS = {window.task: window for window in (TEN_DAYS, MONTH)}
DELIVERY_PERIODS = {task: DeliveryPeriod(task) for task in ISSUE_WINDOWS}


def build_typical_days(
    stations: DataFrame, measures: Sequence[str], horizons: Sequence[Horizon]
) -> DataFrame:
    """Average the measures by time of day per city, issue and horizon, dated on the horizon's first day.

    Stations are first averaged per city and timestamp. ``n_times`` is the number of timestamps aggregated into a row,
    and ``period_end`` is the horizon's last date.
    """
    horizon_structs = (
        F.struct(
            F.lit(horizon.task).alias("task"),
            *(
                day.alias(name)
                for day, name in zip(horizon.days(), ("_first_day", "period_end"))
            ),
            F.lit(horizon.min_times()).alias("_needed"),
            (horizon.covers() & horizon.accepts_lead()).alias("_applies"),
        )
        for horizon in horizons
    )
    keys = [*PROFILE_KEY, "_first_day", "period_end", "_needed"]
    in_horizon = stations.select("*", F.inline(F.array(*horizon_structs))).filter(
        "_applies"
    )
    city_means = in_horizon.groupBy(*keys, "date_time").agg(
        *(station_mean(name) for name in measures)
    )
    days = city_means.groupBy(
        *keys, clock.replace_date(F.col("_first_day"), "date_time").alias("date_time")
    ).agg(
        F.expr("count(*) AS n_times"), *(F.avg(name).alias(name) for name in measures)
    )
    if any(horizon.min_times() for horizon in horizons):
        days = days.withColumn(
            "_times", F.sum("n_times").over(Window.partitionBy(*PROFILE_KEY))
        ).filter("_times >= _needed")
    return days.select(*PROFILE_KEY, "date_time", "period_end", "n_times", *measures)


def profile_by_version(stations: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Apply :func:`build_typical_days` to each issue's complete ten-day and monthly windows."""
    return build_typical_days(stations, measures, list(ISSUE_WINDOWS.values())).drop(
        "period_end"
    )


def profile_by_period(stations: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Apply :func:`build_typical_days` to the ten-day and monthly delivery periods that follow each issue."""
    return build_typical_days(stations, measures, list(DELIVERY_PERIODS.values()))


def window_means(
    issues: DataFrame,
    labels: DataFrame,
    horizon: Horizon,
    known_period: Period = ALL_TIME,
) -> DataFrame:
    """Compute the observed typical day per issue and technology: ``actual`` power averaged over ``n_days`` days.

    ``known_actual`` and ``known_days`` are the same aggregates restricted to labels in ``known_period``. Each horizon
    is exploded into the one or two time blocks it overlaps. This turns the range join into an equi-join whose output
    is partially aggregated within each partition, regardless of the number of tasks.
    """
    series = SeriesSpec(("province",), block=horizon.reach())
    bounds = issues.withColumns(
        {
            "_start": horizon.start(),
            "_end": horizon.end(),
            "_first_day": horizon.days()[0],
        }
    )
    blocks = F.sequence(
        *(clock.step_index(bound, series.block) for bound in ("_start", "_end"))
    )
    joined = join_series(
        series.blocked(labels),
        bounds.withColumn(BLOCK_COL, F.explode(blocks)),
        ["province", BLOCK_COL],
    )
    in_horizon = joined.filter("date_time >= _start AND date_time < _end").withColumn(
        "_known", known_period.covers()
    )
    time_of_day = clock.replace_date(F.col("_first_day"), "date_time").alias(
        "date_time"
    )
    return in_horizon.groupBy("province", "technology", "version", time_of_day).agg(
        F.expr("avg(power) AS actual"),
        F.expr("count(power) AS n_days"),
        F.expr("avg(IF(_known, power, NULL)) AS known_actual"),
        F.expr("count(IF(_known, power, NULL)) AS known_days"),
    )
