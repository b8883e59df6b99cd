"""Streaming jobs for power exchange market data."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliovane.operators import anomalies, market
from heliovane.operators.anomalies import DEFAULT_RULES, FAULTS, AnomalyRules
from heliovane.operators.market import (
    MARKET_COLUMNS,
    MARKET_KEY,
    MARKET_REVISION,
    MARKET_SERIES,
)
from heliovane.runs import JobRun
from heliovane.session import run_concurrently, materialize
from heliovane.sources.days import DAY, with_date_partition, collect_partition_dates
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.tables import BatchId, Table
from heliovane.streaming.incremental import (
    get_or_create_daily_table,
    ingest_incremental,
    merge_daily_partitions,
)

_SERIES_KEY = list(MARKET_SERIES.keys)
_SERIES_DAY_KEY = [*_SERIES_KEY, DAY]


def _to_market_points(normalized_df: DataFrame) -> DataFrame:
    return normalized_df.filter("date_time IS NOT NULL").selectExpr(
        *MARKET_COLUMNS, "1L AS n_records"
    )


def _get_latest_revisions(points: DataFrame) -> DataFrame:
    """Return the latest revision and total record count per point. The input may include earlier results."""
    merged_df = points.groupBy(*MARKET_KEY).agg(
        F.max(F.struct(*MARKET_REVISION, "value")).alias("last"),
        F.sum("n_records").alias("n_records"),
    )
    return merged_df.select(*MARKET_KEY, "last.*", "n_records").select(
        *MARKET_COLUMNS, "n_records"
    )


def market_revision_stream(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest revision of each point into ``live_market_series`` and return the table.

    Records with an unparseable date or time are appended to ``unreadable_records``.
    """
    with JobRun(spark, "market_revision_stream", out_dir) as run:
        stream_df = market.filter_market_window(
            Inputs.of(spark, data).stream("market_rows", files_per_batch)
        )
        series_table = get_or_create_daily_table(
            run,
            "live_market_series",
            _to_market_points(market.normalize_market_rows(stream_df)),
        )
        quarantine_table = run.table("unreadable_records")

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            points_df = with_date_partition(
                _to_market_points(market.normalize_market_rows(batch_df))
            )
            run_concurrently(
                spark,
                lambda: merge_daily_partitions(
                    series_table,
                    points_df,
                    collect_partition_dates(points_df),
                    batch_id,
                    _get_latest_revisions,
                ),
                lambda: quarantine_table.append(
                    market.find_unparseable_rows(batch_df), batch_id
                ),
            )

        ingest_incremental(run, stream_df, process_batch, every)
        return series_table.read().drop(DAY)


def fault_alerts(
    readings_df: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per reading and violated ``rule``."""
    flagged_df = anomalies.flag_faults(
        readings_df.select(*MARKET_KEY, "value"), MARKET_SERIES, "value", rules
    )
    alerts_df = flagged_df.unpivot(
        [*MARKET_KEY, "value"], list(FAULTS), "rule", "fires"
    )
    return alerts_df.filter("fires").select(*MARKET_KEY, "rule", "value")


def find_days_to_recheck(
    counts_df: DataFrame, changed_days: Collection[date], lookback_rows: int
) -> DataFrame:
    """Return the days in each series that have a reading within ``lookback_rows`` readings of a changed day.

    ``counts_df`` holds ``n_readings`` per series and day. Rule windows are row-based rather than time-based, so across
    a gap adjacent readings can be any number of days apart. ``stale`` is true for the changed days and those after
    them, whose alerts may have changed; the preceding days are only needed as context.
    """
    window = Window.partitionBy(*MARKET_SERIES.keys).orderBy(DAY)
    offsets_df = counts_df.withColumns(
        {
            "_end": F.sum("n_readings").over(window),
            "_changed": F.col(DAY).isin(list(changed_days)),
        }
    )
    distances_df = offsets_df.withColumns(
        {
            "_since": F.expr("_end - n_readings")
            - F.expr("max(IF(_changed, _end, NULL))").over(window),
            "_until": F.expr(
                "lead(IF(_changed, _end - n_readings, NULL)) IGNORE NULLS"
            ).over(window)
            - F.col("_end"),
        }
    )
    recheck_df = distances_df.filter(
        f"_since < {lookback_rows} OR _until < {lookback_rows}"
    )
    return recheck_df.selectExpr(
        *_SERIES_DAY_KEY, f"(_since < {lookback_rows}) IS TRUE AS stale"
    )


def _read_counts_with_lookback(
    counts_table: Table,
    batch_df: DataFrame,
    changed_days: Collection[date],
    lookback_rows: int,
) -> DataFrame:
    """Read daily counts for the series in ``batch_df``, starting at the partition before the first changed day.

    Earlier partitions are read only for series with fewer than ``lookback_rows`` readings in that partition.
    """
    days = counts_table.days()
    series_df = batch_df.select(*_SERIES_KEY).distinct()
    start_index = max(bisect_left(days, min(changed_days, default=date.max)) - 1, 0)
    recent_df = counts_table.read(days[start_index:]).join(
        series_df, _SERIES_KEY, "left_semi"
    )
    sparse_series_df = series_df.join(
        counts_table.read(days[start_index : start_index + 1]).filter(
            f"n_readings >= {lookback_rows}"
        ),
        _SERIES_KEY,
        "left_anti",
    )
    if not start_index or sparse_series_df.isEmpty():
        return recent_df
    return recent_df.unionByName(
        counts_table.read(days[:start_index]).join(
            sparse_series_df, _SERIES_KEY, "left_semi"
        )
    )


def market_fault_stream(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
    rules: AnomalyRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain and return ``fault_alerts``: negative values, jumps and frozen values in wind and solar readings.

    A correction can raise or clear alerts on the corrected reading and on the next few. A small table of reading
    counts per series and day identifies the affected days, so only those are rechecked.
    """
    with JobRun(spark, "market_fault_stream", out_dir, rules=rules) as run:
        stream_df = market.filter_market_window(
            Inputs.of(spark, data).stream("market_rows", files_per_batch)
        )
        stream_df = stream_df.filter(
            F.col("metric").isin(*market.POWER_METRIC.values())
        )
        points_df = with_date_partition(
            _to_market_points(market.normalize_market_rows(stream_df))
        )
        readings_table = get_or_create_daily_table(run, "power_readings", points_df)
        alerts_table = get_or_create_daily_table(
            run, "fault_alerts", fault_alerts(readings_table.read(), rules)
        )
        counts_table = run.table("daily_reading_counts", partition_by=DAY).create(
            _count_daily_readings(readings_table.read()).schema
        )

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            changed_days = collect_partition_dates(batch_df)
            merge_daily_partitions(
                readings_table, batch_df, changed_days, batch_id, _get_latest_revisions
            )
            counts_table.replace_days(
                _count_daily_readings(readings_table.read(changed_days)),
                changed_days,
                batch_id,
            )

            lookback_rows = max(rules.frozen_rows - 1, 1)
            recheck_df = materialize(
                find_days_to_recheck(
                    _read_counts_with_lookback(
                        counts_table, batch_df, changed_days, lookback_rows
                    ),
                    changed_days,
                    lookback_rows,
                )
            )
            stale_df = recheck_df.filter("stale")
            context_days, stale_days = run_concurrently(
                spark,
                lambda: collect_partition_dates(recheck_df),
                lambda: collect_partition_dates(stale_df),
            )
            context_df = market.power_readings(readings_table.read(context_days)).join(
                recheck_df, _SERIES_DAY_KEY, "left_semi"
            )
            recomputed_alerts_df = with_date_partition(
                fault_alerts(context_df, rules)
            ).join(stale_df, _SERIES_DAY_KEY, "left_semi")
            unchanged_alerts_df = alerts_table.read(stale_days).join(
                stale_df, _SERIES_DAY_KEY, "left_anti"
            )
            alerts_table.replace_days(
                unchanged_alerts_df.unionByName(recomputed_alerts_df),
                stale_days,
                batch_id,
            )

        ingest_incremental(run, points_df, process_batch, every)
        return alerts_table.read().select(*MARKET_KEY, "rule", "value")


def _count_daily_readings(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy(*_SERIES_DAY_KEY).agg(
        F.count("value").alias("n_readings")
    )
