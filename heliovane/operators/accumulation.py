"""Convert totals accumulated since the start of a forecast run into per-step amounts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.functions.numbers import limit
from heliovane.operators.resample import resample_grid
from heliovane.operators.series import SeriesSpec, map_overlap
from heliovane.operators.sun import with_location, with_sun_times
from heliovane.sources.schemas import RADIATION, CUMULATIVE_MEASURES

# Divisor that converts hourly energy in J/m^2 to mean power in W/m^2.
SECONDS_PER_HOUR = 3600


def deaccumulate(
    df: DataFrame, series: SeriesSpec, delta_specs: Mapping[str, tuple[str, float]]
) -> DataFrame:
    """Add ``step_hours`` and, for each ``name: (cumulative_col, divisor)``, the scaled delta from the previous row.

    The first row of a run is differenced against 0. A delta is null if either total is null, and may be negative.
    """

    def add_deltas(block_df: DataFrame, window: WindowSpec) -> DataFrame:
        deltas = {
            name: (
                F.col(cumulative_col) - F.lag(cumulative_col, default=0.0).over(window)
            )
            / divisor
            for name, (cumulative_col, divisor) in delta_specs.items()
        }
        return block_df.withColumns(
            {
                "step_hours": clock.hours_between(
                    F.lag(series.time).over(window), series.time
                ),
                **deltas,
            }
        )

    return map_overlap(df, series, add_deltas, before=1)


def densify_weather(
    df: DataFrame, series: SeriesSpec, measures: Sequence[str]
) -> DataFrame:
    """Resample coarse forecast runs to an hourly grid and derive precipitation and radiation from cumulative totals.

    Radiation is 0 outside daylight hours at the run's ``coordinate``. A run's last hour is linearly extrapolated from
    the previous two. The input is read twice.
    """

    def add_hourly_amounts(block_df: DataFrame, window: WindowSpec) -> DataFrame:
        def diff(cumulative_col: str) -> Column:
            return F.col(cumulative_col) - F.coalesce(
                F.lag(cumulative_col).over(window), F.lit(0.0)
            )

        def extrapolate_last(name: str) -> Column:
            is_last = F.isnull(F.lead(series.time).over(window)) & F.isnotnull(
                F.lag(series.time, 2).over(window)
            )
            return F.when(
                is_last, 2 * F.lag(name).over(window) - F.lag(name, 2).over(window)
            ).otherwise(F.col(name))

        daylight_mask = F.expr(
            f"IF(`{series.time}` NOT BETWEEN sunrise AND sunset, 0, 1)"
        )
        radiation = (
            limit(diff("shortwave_radiation") / SECONDS_PER_HOUR) * daylight_mask
        )
        block_df = with_sun_times(with_location(block_df), F.to_date(series.time))
        block_df = block_df.withColumns(
            {"_rain": diff("total_precipitation"), "_light": radiation}
        )
        return block_df.withColumns(
            {
                "precipitation_instant": limit(extrapolate_last("_rain")),
                RADIATION: extrapolate_last("_light"),
            }
        ).drop("_rain", "_light", "lat", "lon", "sunrise", "sunset")

    hourly = resample_grid(
        df,
        series,
        clock.HOUR,
        [*measures, *CUMULATIVE_MEASURES],
        backfill=["coordinate"],
    )
    return map_overlap(
        hourly, series.on_grid(clock.HOUR), add_hourly_amounts, before=3, after=1
    )
