"""Read a date range from a set of time series without changing interpolation results within that range."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.operators.joins import union_batches
from heliovane.periods import Period
from heliovane.session import RowCounter, run_concurrently, materialize

# Lags and differences read at most one day beyond a period, so boundary values must lie outside that range.
CONTEXT_DAYS = 1
MARGIN_DAYS = 3


def read_with_boundary_values(
    read: Callable[[Column, DataFrame | None], DataFrame],
    series_keys: DataFrame,
    measures: Sequence[str],
    period: Period,
) -> DataFrame:
    """Read enough of each series to give every measure a non-null value before and after the period, if one exists.

    ``read(condition, keys)`` returns one row per series and timestamp matching the condition, for all series or only
    those in ``keys``. ``series_keys`` holds the keys of all series. The period plus a margin is read first. The read is
    extended only for series still missing a boundary value, such as after a long outage, and only on the missing side.
    """
    initial_period, context_period = (
        period.widen(days, days) for days in (MARGIN_DAYS, CONTEXT_DAYS)
    )
    initial_df = materialize(read(initial_period.covers(), None))
    if not (side_conditions := _outside_period_conditions(context_period)):
        return initial_df
    boundary_flags = (
        F.array_min(
            F.array(*(F.bool_or(is_outside & F.isnotnull(name)) for name in measures))
        ).alias(side)
        for side, is_outside in side_conditions.items()
    )
    missing_conditions = {side: f"{side} IS NOT TRUE" for side in side_conditions}
    coverage = series_keys.join(
        initial_df.groupBy(*series_keys.columns).agg(*boundary_flags),
        series_keys.columns,
        "left",
    )
    counter = RowCounter(**missing_conditions)
    incomplete_series = materialize(
        counter.watch(coverage.filter(" OR ".join(missing_conditions.values())))
    )

    def read_beyond_margin(side: str) -> DataFrame:
        return materialize(
            read(
                _outside_period_conditions(initial_period)[side],
                incomplete_series.filter(missing_conditions[side]).select(
                    *series_keys.columns
                ),
            )
        )

    extra_reads = (
        partial(read_beyond_margin, side)
        for side, count in counter.counts().items()
        if count
    )
    return union_batches(
        [initial_df, *run_concurrently(series_keys.sparkSession, *extra_reads)]
    )


def _outside_period_conditions(period: Period) -> dict[str, Column]:
    """For each bounded side of a period, return a condition that matches timestamps beyond that bound."""
    one_sided_periods = {
        "earlier": Period(start=period.start),
        "later": Period(end=period.end),
    }
    return {
        side: ~one_sided.covers()
        for side, one_sided in one_sided_periods.items()
        if one_sided.start or one_sided.end
    }
