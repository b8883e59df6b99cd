"""Normalization, counting and imputation of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.numbers import missing_to_null
from heliovane.operators.joins import salted_join
from heliovane.operators.series import PartitionLayout, SeriesSpec, with_nearest


def normalize_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN, infinities and the feeds' sentinel value with null, and cast decimals to double."""
    return df.withColumns({name: missing_to_null(name) for name in columns})


def linear_by_position(name: str, row_offset: int = 0) -> Column:
    """Interpolate ``name`` at the current row (0) or the next (1). Requires row distances from :func:`with_nearest`."""
    prev_value, next_value, prev_dist, next_dist = (
        f"`{name}__{suffix}`"
        for suffix in ("before", "after", "rows_before", "rows_after")
    )
    return F.expr(
        f"""CASE WHEN {next_dist} = {row_offset} THEN {next_value}
                 WHEN {next_value} IS NULL OR {prev_dist} + {row_offset} = 0 THEN {prev_value}
                 ELSE {prev_value} + ({next_value} - {prev_value}) * ({prev_dist} + {row_offset}) / ({prev_dist} + {next_dist}) END"""
    )


def interpolate_linear(
    df: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    *,
    fill_leading: Sequence[str] = (),
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Linearly interpolate nulls by row position, regardless of the time between rows.

    Trailing nulls are forward-filled. Leading nulls are kept, except in columns also listed in ``fill_leading``,
    where they are backfilled with the first value, or set to 0 if the series is entirely null.
    """
    filled = {name: linear_by_position(name) for name in columns}
    for name in fill_leading:
        filled[name] = F.coalesce(filled[name], f"`{name}__after`", F.lit(0.0))
    return (
        with_nearest(df, series, (), columns, layout)
        .withColumns(filled)
        .select(*df.columns)
    )


def fill_edges(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str], default: object = None
) -> DataFrame:
    """Forward-fill nulls, then backfill, then fall back to ``default``."""
    filled = {
        name: F.coalesce(f"`{name}__before`", f"`{name}__after`", F.lit(default))
        for name in columns
    }
    return with_nearest(df, series, columns).withColumns(filled).select(*df.columns)


def column_completeness(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Report ``n_rows``, ``n_missing`` and ``kept`` (true if there are no nulls) for each key and measure."""
    counts = df.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        *(F.expr(f"count_if(`{name}` IS NULL) AS `{name}`") for name in measures),
    )
    return counts.unpivot(
        [*keys, "n_rows"], list(measures), "measure", "n_missing"
    ).selectExpr(*keys, "measure", "n_rows", "n_missing", "n_missing = 0 AS kept")


def drop_incomplete_columns(
    df: DataFrame, series: SeriesSpec, measures: Sequence[str], report: DataFrame
) -> DataFrame:
    """Unpivot to ``measure`` and ``value``, keeping each series' complete measures per :func:`column_completeness`."""
    complete_measures = (
        report.filter("kept")
        .groupBy(*series.keys)
        .agg(F.collect_set("measure").alias("_kept"))
    )
    joined = salted_join(
        df, complete_measures, series.keys, "inner", spread_by=series.time
    )
    unpivoted = joined.unpivot(
        [*series.keys, series.time, "_kept"], list(measures), "measure", "value"
    )
    return unpivoted.filter("array_contains(_kept, measure)").drop("_kept")
