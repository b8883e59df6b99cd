"""Resample time series onto regular grids and detect their sampling interval."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.functions.columns import quoted, with_columns_no_pushdown
from heliovane.operators.gaps import linear_by_position
from heliovane.operators.joins import salted_join
from heliovane.operators.series import (
    BLOCK_COL,
    OWNED_COL,
    PartitionLayout,
    NearestValues,
    SeriesSpec,
    map_overlap,
)

# Gaps are expanded in chunks of this many points to keep array sizes bounded.
_POINTS_PER_CHUNK = 4096


def resample_grid(
    df: DataFrame,
    series: SeriesSpec,
    step: timedelta,
    linear_cols: Sequence[str],
    *,
    amounts: Sequence[str] = (),
    backfill: Sequence[str] = (),
    extend_by: timedelta = timedelta(),
    per_series: DataFrame | None = None,
    layout: PartitionLayout | None = None,
    margin: timedelta = timedelta(),
) -> DataFrame:
    """Resample each series to a gap-free, clock-aligned grid from its first timestamp to ``extend_by`` past its last.

    - ``linear_cols`` are linearly interpolated in time between their nearest non-null values. They are
      forward-filled after the last value and null before the first.
    - ``amounts`` are non-negative columns. Their source rows are first interpolated by row position, with negatives
      and remaining nulls set to 0; then they are treated like ``linear_cols``.
    - ``backfill`` columns take their next non-null value.
    - All other columns are forward-filled from the most recent source row.

    ``per_series`` has one row for each series to include, and its columns are joined onto the grid. With a ``layout``
    the output retains the block index. With a ``margin`` each block also has copies of the points within that distance
    of it, as with :func:`heliovane.operators.series.with_overlap`.

    Each point is generated in its own block's task, so the dense result is never shuffled. The input is scanned twice.
    """
    ffill = [
        name
        for name in df.columns
        if name not in (*series.keys, series.time, *linear_cols, *amounts, *backfill)
    ]
    lookup = NearestValues(
        series, "_at", ["_at", *backfill], amounts, linear_cols, ffill
    )
    framed = lookup.frame(
        df.withColumn("_at", clock.to_micros(series.time)), margin, extend_by
    )
    output_cols = df.columns
    if per_series is not None:
        framed = salted_join(
            framed, per_series, series.keys, "inner", spread_by=BLOCK_COL
        )
        output_cols += per_series.drop(*series.keys).columns
    segments = lookup.find(layout.deal(framed) if layout else framed).filter(
        "_side <= 0"
    )

    amount_exprs = {}
    for name in amounts:
        for side, row_offset in (("before", 0), ("after", 1)):
            amount_exprs[f"{name}__{side}"] = F.greatest(
                linear_by_position(name, row_offset), F.lit(0.0)
            )
            amount_exprs[f"{name}__at__{side}"] = F.col(f"_at__{side}")
    points = _expand_segments(
        segments.withColumns(amount_exprs), step, extend_by, series.block, margin
    )

    output_exprs = {}
    for name in (*linear_cols, *amounts):
        before, after, start, end = (
            f"`{name}__{suffix}`"
            for suffix in ("before", "after", "at__before", "at__after")
        )
        output_exprs[name] = F.expr(
            f"""IF(_point = {start} OR {end} IS NULL, {before},
                   {before} + ({after} - {before}) * ((_point - {start}) / ({end} - {start})))"""
        )
    for name in backfill:
        output_exprs[name] = F.expr(
            f"coalesce(IF(_point = _at, `{name}`, NULL), `{name}__after`)"
        )
    grid = with_columns_no_pushdown(points, {series.time: clock.from_micros("_point")})
    if layout or margin:
        output_cols.append(BLOCK_COL)
    if margin:
        output_exprs[OWNED_COL] = F.col(BLOCK_COL) == clock.step_index(
            series.time, series.block
        )
        output_cols.append(OWNED_COL)
    return grid.withColumns(output_exprs).selectExpr(*map(quoted, output_cols))


def _expand_segments(
    segments: DataFrame,
    step: timedelta,
    extend_by: timedelta,
    block: timedelta,
    margin: timedelta,
) -> DataFrame:
    """Explode each row into one ``_point`` per grid step in its block, from its time to the next row's (exclusive)."""
    step_us, block_us, margin_us = map(clock.micros, (step, block, margin))
    chunk_us = step_us * _POINTS_PER_CHUNK
    start = f"greatest(_at, {BLOCK_COL} * {block_us}L - {margin_us}L)"
    end = f"({BLOCK_COL} + 1) * {block_us}L + {margin_us}L - 1"
    return (
        segments.selectExpr(
            "*",
            f"{start} + pmod(-{start}, {step_us}L) AS _first",
            f"least(coalesce(_at__after - 1, _at + {clock.micros(extend_by)}L), {end}) AS _last",
        )
        .selectExpr(
            "*",
            f"explode(IF(_first <= _last, sequence(_first, _last, {chunk_us}L), NULL)) AS _piece",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_piece, least(_piece + {chunk_us - 1}L, _last), {step_us}L)) AS _point",
        )
    )


def expand_to_96_points(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str], *, add_last: bool = True
) -> DataFrame:
    """Upsample hourly or irregular series to the market's 15-minute grid.

    With ``add_last`` the last row is forward-filled for one more hour, so 24 hourly rows give 97 points.
    """
    return resample_grid(
        df,
        series,
        clock.QUARTER_HOUR,
        columns,
        extend_by=clock.HOUR if add_last else timedelta(),
    )


def resample_full_days(
    df: DataFrame, series: SeriesSpec, column: str, *, anchor_next_day: bool = True
) -> DataFrame:
    """Resample every date present in a series to exactly 96 bins, with each bin's reading count in ``n_values``.

    A 15-minute bin takes the mean of its readings. Empty bins are linearly interpolated between the previous non-empty
    bin on the same date and the next one on that date or, with ``anchor_next_day``, the following date. If only one
    exists, they take its value. Each window partition has at most two days of bins, regardless of input density.
    """
    slots = clock.SLOTS_PER_DAY
    bins = (
        df.groupBy(
            *series.keys,
            clock.step_index(series.time, clock.QUARTER_HOUR).alias("_bin"),
        )
        .agg(F.count(column).alias("n_values"), F.avg(column).alias("_mean"))
        .withColumn("_home", F.expr(f"_bin - pmod(_bin, {slots})"))
    )
    # Replicate non-empty bins to the previous day as interpolation endpoints for its trailing gap.
    target_days = f"IF(n_values > 0 AND {anchor_next_day}, array(_home, _home - {slots}), array(_home))"
    replicated = bins.selectExpr("*", f"explode({target_days}) AS _day")
    day_window = Window.partitionBy(*series.keys, "_day").orderBy("_bin")
    non_empty_bin = "IF(n_values > 0, named_struct('bin', _bin, 'mean', _mean), NULL)"
    segments = replicated.withColumns(
        {
            "_from": F.expr(f"last({non_empty_bin}, true)").over(day_window),
            "_to": F.expr(f"lead({non_empty_bin}) IGNORE NULLS").over(day_window),
            "_previous": F.lag("_bin").over(day_window),
            "_next": F.lead("_bin").over(day_window),
        }
    ).filter("_day = _home")
    points = segments.selectExpr(
        "*",
        f"explode(sequence(IF(_previous IS NULL, _day, _bin), least(_next, _day + {slots}) - 1)) AS _point",
    )
    value = f"""CASE WHEN _from IS NULL THEN IF(_to.bin < _day + {slots}, _to.mean, NULL)
                     WHEN _to IS NULL OR _point <= _from.bin THEN _from.mean
                     ELSE _from.mean + (_to.mean - _from.mean) * (_point - _from.bin) / (_to.bin - _from.bin) END"""
    return points.select(
        *series.keys,
        clock.from_micros(F.col("_point") * clock.micros(clock.QUARTER_HOUR)).alias(
            series.time
        ),
        F.expr("IF(_point = _bin, n_values, 0) AS n_values"),
        F.expr(value).alias(column),
    )


def detect_cadence(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Return each series' distinct timestamp count, most common and longest gap in seconds, and an hourly flag."""

    def add_gap(block_df: DataFrame, window: WindowSpec) -> DataFrame:
        return block_df.withColumn(
            "gap",
            clock.steps_between(
                F.lag(series.time).over(window), series.time, clock.SECOND
            ),
        )

    timestamps = df.select(*series.keys, series.time).distinct()
    gap_counts = (
        map_overlap(timestamps, series, add_gap, before=1)
        .groupBy(*series.keys, "gap")
        .count()
    )
    return (
        gap_counts.groupBy(*series.keys)
        .agg(
            F.expr("sum(count) AS n_times"),
            F.expr(
                "max_by(gap, IF(gap IS NULL, NULL, struct(count, -gap))) AS cadence_seconds"
            ),
            F.expr("max(IF(gap IS NULL, 0, count)) AS n_at_cadence"),
            F.expr("max(gap) AS max_gap_seconds"),
        )
        .withColumn("hourly", F.expr("cadence_seconds <=> 3600"))
    )
