"""Smoothing filters applied to forecasts before publishing. Both use row-based rather than time-based windows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions.numbers import limit
from heliovane.operators.joins import salted_join
from heliovane.operators.series import SeriesSpec, map_overlap

# A smoothed value may exceed the series' maximum by no more than this factor.
MAX_OVERSHOOT_RATIO = 1.05


def _sql_double_array(numbers: Iterable[float]) -> str:
    return f"array({', '.join(f'{float(number)!r}D' for number in numbers)})"


def smooth_gaussian(
    df: DataFrame,
    series: SeriesSpec,
    input_col: str,
    output_col: str,
    sigma: float = 4.0,
) -> DataFrame:
    """Add a Gaussian-weighted moving average, clipped to between 0 and 1.05 times the series maximum.

    The kernel is truncated at four standard deviations. Edges use reflect padding (``c b a | a b c``), repeated
    as needed for short series. Nulls are preserved and excluded from neighbouring windows. The input is read twice.
    """
    radius = int(4 * sigma + 0.5)
    kernel = np.exp(-np.square(np.arange(-radius, radius + 1) / sigma) / 2)
    kernel /= kernel.sum()

    def add_weighted_mean(blocked_df: DataFrame, window: WindowSpec) -> DataFrame:
        blocked_df = blocked_df.withColumns(
            {
                "_near": F.collect_list(input_col).over(
                    window.rowsBetween(-radius, radius)
                ),
                "_centre": F.least(F.row_number().over(window) - 1, F.lit(radius)),
            }
        )
        wrapped_index = "pmod(_centre + k, 2 * size(_near))"
        reflected_index = (
            f"least({wrapped_index}, 2 * size(_near) - 1 - {wrapped_index})"
        )
        reflected_values = (
            f"transform(sequence({-radius}, {radius}), k -> _near[{reflected_index}])"
        )
        padded_values = f"CASE WHEN size(_near) = {len(kernel)} THEN _near WHEN size(_near) > 0 THEN {reflected_values} END"
        weighted_sum = " + ".join(
            f"{float(weight)!r}D * _near[{tap}]" for tap, weight in enumerate(kernel)
        )
        return blocked_df.withColumn("_near", F.expr(padded_values)).withColumn(
            output_col, F.expr(weighted_sum)
        )

    flagged_df = df.withColumn("_missing", F.isnull(input_col))
    smoothed_df = map_overlap(
        flagged_df,
        series.split_by("_missing"),
        add_weighted_mean,
        before=radius,
        after=radius,
    )
    # A mean never exceeds the maximum, so the upper bound only matters in the rare case of an all-negative series.
    upper_bounds = (
        df.groupBy(*series.keys)
        .agg((F.max(input_col) * MAX_OVERSHOOT_RATIO).alias("_ceiling"))
        .filter("_ceiling < 0")
    )
    return (
        salted_join(smoothed_df, upper_bounds, series.keys, spread_by=series.time)
        .withColumn(output_col, limit(F.col(output_col), upper=F.col("_ceiling")))
        .select(*dict.fromkeys([*df.columns, output_col]))
    )


def smooth_daytime(
    df: DataFrame,
    series: SeriesSpec,
    columns: Mapping[str, str],
    *,
    hours: tuple[int, int] = (9, 15),
    length: int = 11,
    degree: int = 2,
) -> DataFrame:
    """Apply a Savitzky-Golay filter to each day's non-null values from ``hours[0]`` to ``hours[1]`` (exclusive).

    ``columns`` maps output columns to input columns. Each value is replaced by a least-squares polynomial fit over
    the surrounding ``length`` values, floored at 0; edges use the first or last ``length`` values. All other values
    are unchanged, and rows outside the hour range are not shuffled. The input is read twice.
    """
    if length % 2 == 0 or not 0 <= degree < length:
        raise ValueError(
            "The filter length must be odd and greater than the polynomial's degree."
        )
    vandermonde = np.vander(np.arange(length) - length // 2, degree + 1).astype(float)
    projection = f"array({', '.join(_sql_double_array(row) for row in vandermonde @ np.linalg.pinv(vandermonde))})"

    is_daytime = F.expr(
        f"hour(`{series.time}`) >= {hours[0]} AND hour(`{series.time}`) < {hours[1]}"
    )
    day_keys = [*series.keys, "_day"]
    daytime_df = (
        df.filter(is_daytime)
        .withColumn("_day", F.to_date(series.time))
        .repartition(*day_keys)
    )
    for output_col, input_col in columns.items():
        window = Window.partitionBy(*day_keys, "_missing").orderBy(series.time)
        daytime_df = daytime_df.withColumn("_missing", F.isnull(input_col)).withColumns(
            {
                "_near": F.collect_list(input_col).over(
                    window.rowsBetween(1 - length, length - 1)
                ),
                "_centre": F.least(F.row_number().over(window), F.lit(length)) - 1,
            }
        )
        start_index = (
            f"least(greatest(_centre - {length // 2}, 0), size(_near) - {length})"
        )
        fitted_value = " + ".join(
            f"_weights[{tap}] * _near[_start + {tap}]" for tap in range(length)
        )
        daytime_df = (
            daytime_df.withColumn(
                "_start", F.expr(f"IF(size(_near) >= {length}, {start_index}, NULL)")
            )
            .withColumn("_weights", F.expr(f"get({projection}, _centre - _start)"))
            .withColumn(
                output_col,
                F.expr(
                    f"IF(_start IS NULL, `{input_col}`, greatest({fitted_value}, 0D))"
                ),
            )
        )
    passthrough_df = df.filter(~is_daytime).withColumns(
        {output_col: F.col(input_col) for output_col, input_col in columns.items()}
    )
    return daytime_df.select(*passthrough_df.columns).union(passthrough_df)
