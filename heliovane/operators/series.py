"""Scalable ordered operations on time series.

A window partitioned only by the series key would process an entire series in one task. These operators split
each series into time blocks instead, distributing long or dense series across the cluster. Per-series steps only
process a few rows or one summary per block, and results exactly match those of a single window.

Keys and timestamps must not be null, and a series must have one row per timestamp.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.functions.columns import quoted
from heliovane.session import estimate_sort_partitions

BLOCK_COL = "_block"
OWNED_COL = "_own"
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class SeriesSpec:
    """Defines how the rows of a table are grouped and ordered into time series.

    ``block`` is the time range of one series sorted by a single task; it affects performance only. Setting ``step``
    declares that the series has a row at every multiple of it between its start and end, which avoids a shuffle.
    """

    keys: tuple[str, ...]
    time: str = "date_time"
    block: timedelta = timedelta(days=16)
    step: timedelta | None = None

    def on_grid(self, step: timedelta) -> SeriesSpec:
        """Return the spec for this series after resampling to ``step``."""
        return replace(self, step=step)

    def split_by(self, *keys: str) -> SeriesSpec:
        """Return a spec that subdivides each series by additional key columns."""
        return replace(self, keys=(*self.keys, *keys), step=None)

    def blocked(self, df: DataFrame) -> DataFrame:
        """Add each row's block index."""
        return df.withColumn(BLOCK_COL, clock.step_index(self.time, self.block))

    def within_block(self) -> WindowSpec:
        """Return a window partitioned by series keys and block, ordered by time."""
        return Window.partitionBy(*self.keys, BLOCK_COL).orderBy(self.time)


@dataclass(frozen=True)
class PartitionLayout:
    """Co-locates rows with the same ``keys`` and block, with the partition count sized for ``n_rows``.

    Downstream windows and aggregations on those keys and the block need no additional shuffle.
    """

    keys: tuple[str, ...]
    n_rows: int = 0

    def deal(self, blocked_df: DataFrame) -> DataFrame:
        """Repartition by the keys and the existing block index."""
        return blocked_df.repartition(
            estimate_sort_partitions(blocked_df.sparkSession, self.n_rows),
            *self.keys,
            BLOCK_COL,
        )


def number_rows(
    blocked_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group and the group's ``length``.

    Rows must have a block index that is non-decreasing in ``order_by`` order. The input is read twice.
    """
    group_window = Window.partitionBy(*keys).orderBy(BLOCK_COL)
    offsets = (
        blocked_df.groupBy(*keys, BLOCK_COL)
        .count()
        .select(
            *keys,
            BLOCK_COL,
            (F.sum("count").over(group_window) - F.col("count")).alias("_offset"),
            F.sum("count").over(_unbounded_window(group_window)).alias("length"),
        )
    )
    numbered_df = blocked_df.withColumn(
        "_row",
        F.row_number().over(Window.partitionBy(*keys, BLOCK_COL).orderBy(*order_by)),
    )
    return (
        numbered_df.join(offsets, [*keys, BLOCK_COL], "left")
        .withColumn("position", F.expr("_offset + _row - 1"))
        .drop(BLOCK_COL, "_row", "_offset")
    )


def with_position(df: DataFrame, series: SeriesSpec) -> DataFrame:
    """Add each row's zero-based ``position`` in time order and its series' ``length``. The input is read twice."""
    return number_rows(series.blocked(df), series.keys, [series.time])


def with_overlap(
    df: DataFrame, series: SeriesSpec, *, before: int, after: int = 0
) -> DataFrame:
    """Replicate rows across blocks so that one copy of each, flagged ``_own``, shares a block with all its neighbours.

    On a regular grid, the timestamp determines which blocks need a copy of the row.
    Otherwise, rows near both ends of every block are also copied to one extra boundary block per series,
    which owns the rows whose window would be truncated in their original block.
    """
    if series.step is not None:
        first_block = clock.step_index(series.time, series.block, -after * series.step)
        last_block = clock.step_index(series.time, series.block, before * series.step)
        replicated_df = df.withColumn(
            BLOCK_COL, F.explode(F.sequence(first_block, last_block))
        )
        return replicated_df.withColumn(
            OWNED_COL, F.col(BLOCK_COL) == clock.step_index(series.time, series.block)
        )

    window = series.within_block()
    numbered_df = series.blocked(df).withColumns(
        {
            "_row": F.row_number().over(window),
            "_rows": F.count(F.lit(1)).over(_unbounded_window(window)),
        }
    )
    is_boundary = f"_row <= {before + after} OR _rows - _row < {before + after}"
    is_truncated = f"_row <= {before} OR _rows - _row < {after}"
    return (
        numbered_df.withColumn(
            BLOCK_COL,
            F.expr(
                f"explode(IF({is_boundary}, array({BLOCK_COL}, NULL), array({BLOCK_COL})))"
            ),
        )
        .withColumn(OWNED_COL, F.expr(f"({is_truncated}) = ({BLOCK_COL} IS NULL)"))
        .drop("_row", "_rows")
    )


def map_overlap(
    df: DataFrame,
    series: SeriesSpec,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    *,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Run ``compute(df, window)`` as if ``window`` spanned each entire series in time order.

    A row's result may depend on at most ``before`` preceding and ``after`` following rows.
    """
    overlapped_df = with_overlap(df, series, before=before, after=after)
    return (
        compute(overlapped_df, series.within_block())
        .filter(OWNED_COL)
        .drop(BLOCK_COL, OWNED_COL)
    )


def with_nearest(
    df: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    counted: Sequence[str] = (),
    layout: PartitionLayout | None = None,
) -> DataFrame:
    """Add the previous and next non-null values for each row, with no limit on distance.

    For each name in ``columns`` or ``counted``, ``<name>__before`` is the last value at or before the row and
    ``<name>__after`` is the first one after it. For those in ``counted``, ``<name>__rows_before`` and
    ``<name>__rows_after`` give the distance to those values in rows.

    Each block is padded with two sentinel rows holding the nearest values outside it. The input is read twice.
    """
    lookup = NearestValues(series, series.time, columns, counted)
    padded_df = lookup.frame(df)
    result_df = lookup.find(layout.deal(padded_df) if layout else padded_df).filter(
        "_side = 0"
    )
    return result_df.drop("_side", BLOCK_COL)


@dataclass(frozen=True)
class NearestValues:
    """Exposes the two steps of :func:`with_nearest` for operators that also compute values between existing rows.

    ``order`` is a column that increases with time. For ``timed`` columns, ``<name>__at__before`` and
    ``<name>__at__after`` hold its value at the nearest non-null rows. A block's leading sentinel row (``_side`` = -1)
    receives the results and the ``carried`` columns of the last row before that block.
    """

    series: SeriesSpec
    order: str
    columns: Sequence[str]
    counted: Sequence[str] = ()
    timed: Sequence[str] = ()
    carried: Sequence[str] = ()

    @property
    def values(self) -> list[str]:
        """The distinct columns to look up nearest values for."""
        return list(dict.fromkeys([*self.columns, *self.counted, *self.timed]))

    def frame(
        self,
        df: DataFrame,
        margin: timedelta = timedelta(),
        horizon: timedelta | None = None,
    ) -> DataFrame:
        """Pad each block with the rows within ``margin`` of it and two sentinel rows. The input is read twice.

        If ``horizon`` is set, empty blocks also get sentinels, up to ``horizon`` after the last row of their series.
        """
        time_col = self.series.time
        block = self.series.block
        block_bounds = {
            "_from": clock.step_index(time_col, block, -margin),
            "_to": clock.step_index(time_col, block, margin),
        }
        bounds_df = df.withColumns(block_bounds)
        block_expr = "explode(sequence(_from, _to))" if margin else "_from"
        blocked_df = bounds_df.selectExpr(
            *map(quoted, df.columns), f"{block_expr} AS {BLOCK_COL}", "0 AS _side"
        )
        return blocked_df.unionByName(
            self._stand_ins(self._summarize(bounds_df), horizon),
            allowMissingColumns=True,
        )

    def find(self, padded_df: DataFrame) -> DataFrame:
        """Add the nearest non-null values to the output of :meth:`frame`."""
        partition_clause = f"PARTITION BY {quoted(*self.series.keys, BLOCK_COL)}"
        ascending_window = f"{partition_clause} ORDER BY _side, `{self.order}`"
        position_template = "IF(_side = 0 AND `{0}` IS NOT NULL, {1}, `{0}__{2}`)"
        time_cols = {
            f"{name}__at": F.expr(
                position_template.format(name, quoted(self.order), "at")
            )
            for name in self.timed
        }
        index_cols = {
            f"{name}__row": F.expr(f"_row + {position_template.format(name, 0, 'row')}")
            for name in self.counted
        }
        numbered_df = padded_df.selectExpr(
            "*", f"row_number() OVER ({ascending_window}) AS _row"
        ).withColumns(time_cols | index_cols)
        windows = {
            "before": f"{ascending_window} ROWS UNBOUNDED PRECEDING",
            "after": f"{partition_clause} ORDER BY _side DESC, `{self.order}` DESC {_PRECEDING_ROWS_FRAME}",
        }
        nearest_exprs = []
        for side, window in windows.items():
            nearest_exprs += [
                f"last(`{name}`, true) OVER ({window}) AS `{name}__{side}`"
                for name in (*self.values, *time_cols)
            ]
            nearest_exprs += [
                f"abs(last(`{name}`, true) OVER ({window}) - _row) AS `{name}s_{side}`"
                for name in index_cols
            ]
        return numbered_df.selectExpr(
            *(
                quoted(name)
                for name in padded_df.columns
                if name not in time_cols | index_cols
            ),
            *nearest_exprs,
        )

    def _summarize(self, df: DataFrame) -> DataFrame:
        """Aggregate each segment (rows of a series in the same blocks) to each column's first and last non-null value.

        For ``counted`` columns, ``__lead`` and ``__trail`` are the row counts before and after those values.
        """
        segment_keys = [*self.series.keys, "_from", "_to"]
        # Map each summary column to its (per-row expression, merge aggregation) pair.
        agg_specs = {
            "_rows": ("1L", "sum(_rows)"),
            "_end": (quoted(self.order), "max(_end)"),
        }
        agg_specs |= {
            f"{name}__last": (quoted(name), f"max_by(`{name}__last`, _end)")
            for name in self.carried
        }
        for name in self.values:
            for agg_func, output_col in (
                ("min", f"{name}__first"),
                ("max", f"{name}__last"),
            ):
                agg_specs[output_col] = (
                    quoted(name),
                    f"{agg_func}_by(`{output_col}`, `{output_col}_at`)",
                )
                agg_specs[f"{output_col}_at"] = (
                    f"IF(`{name}` IS NULL, NULL, `{self.order}`)",
                    f"{agg_func}(`{output_col}_at`)",
                )
        row_summaries = df.selectExpr(
            *map(quoted, segment_keys),
            *(f"{expr} AS `{name}`" for name, (expr, _) in agg_specs.items()),
        )
        merge_exprs = [
            F.expr(f"{expr} AS `{name}`") for name, (_, expr) in agg_specs.items()
        ]
        if not self.counted:
            return row_summaries.groupBy(*segment_keys).agg(*merge_exprs)

        # Only rows with a null can fall outside the first and last values, so pre-aggregate the rest before the shuffle.
        has_null = " OR ".join(f"`{name}__last` IS NULL" for name in self.counted)
        partial_summaries = row_summaries.groupBy(
            *segment_keys, F.expr(f"IF({has_null}, _end, NULL) AS _gap")
        ).agg(*merge_exprs)
        over_segment = f"OVER (PARTITION BY {quoted(*segment_keys)})"
        flag_exprs = []
        count_exprs = []
        for name in self.counted:
            flag_exprs.append(
                f"_end < min(`{name}__first_at`) {over_segment} AS `{name}__lead`"
            )
            flag_exprs.append(
                f"_end > max(`{name}__last_at`) {over_segment} AS `{name}__trail`"
            )
            count_exprs += [
                F.expr(f"sum(int(`{name}__{suffix}`)) AS `{name}__{suffix}`")
                for suffix in ("lead", "trail")
            ]
        return (
            partial_summaries.selectExpr("*", *flag_exprs)
            .groupBy(*segment_keys)
            .agg(*merge_exprs, *count_exprs)
        )

    def _stand_ins(self, summary_df: DataFrame, horizon: timedelta | None) -> DataFrame:
        """Build sentinel rows with the previous or next non-null values for blocks that start or end between segments.

        ``<name>__row`` is the value's row offset from the row that the sentinel represents.
        """
        keys = [quoted(name) for name in self.series.keys]
        ascending_window = f"PARTITION BY {', '.join(keys)} ORDER BY _from, _to"
        over_preceding = f"OVER ({ascending_window} ROWS UNBOUNDED PRECEDING)"
        over_following = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY _from DESC, _to DESC {_PRECEDING_ROWS_FRAME})"

        def build_fill_exprs(
            last_expr: str, first_expr: str, offset: str = ""
        ) -> tuple[str, str]:
            return (
                f"last({last_expr}, true) {over_preceding}{offset}",
                f"last({first_expr}, true) {over_following}{offset}",
            )

        fill_exprs = {name: (f"`{name}__last`", "NULL") for name in self.carried}
        fill_exprs |= {
            name: build_fill_exprs(f"`{name}__last`", f"`{name}__first`")
            for name in self.values
        }
        fill_exprs |= {
            f"{name}__at": build_fill_exprs(f"`{name}__last_at`", f"`{name}__first_at`")
            for name in self.timed
        }
        for name in self.counted:
            fill_exprs[f"{name}__row"] = build_fill_exprs(
                f"_total - `{name}__trail`",
                f"_total - _rows + `{name}__lead`",
                " - _total",
            )

        extra_blocks = ceil(horizon / self.series.block) if horizon else 0
        blocks_expr = (
            "array(IF(_side < 0, _high, _low))"
            if horizon is None
            else "sequence(_low, _high)"
        )
        candidate_exprs = (
            f"{expr} AS `{name}__{side}`"
            for name, pair in fill_exprs.items()
            for side, expr in enumerate(pair)
        )
        output_exprs = (
            f"IF(_side < 0, `{name}__0`, `{name}__1`) AS `{name}`"
            for name in fill_exprs
        )
        return (
            summary_df.selectExpr(
                "*",
                f"sum(_rows) {over_preceding} AS _total",
                f"lead(_from) OVER ({ascending_window}) AS _next_from",
                f"coalesce(lead(_to) OVER ({ascending_window}), _to + {extra_blocks}) AS _next_to",
            )
            .selectExpr(
                *keys, "_from", "_to", "_next_from", "_next_to", *candidate_exprs
            )
            .selectExpr(
                "*",
                "stack(2, -1, _to + 1, _next_to, 1, _from, _next_from - 1) AS (_side, _low, _high)",
            )
            .selectExpr(
                *keys,
                f"explode(IF(_low <= _high, {blocks_expr}, NULL)) AS {BLOCK_COL}",
                "_side",
                *output_exprs,
            )
        )


def _unbounded_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
