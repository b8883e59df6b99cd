"""Filtering and deduplication of forecast issues and revisions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.operators.joins import salted_join
from heliovane.periods import ALL_TIME, Period

STATION_TIME_KEY = ("station_code", "date_time")
# Order revisions by update time, breaking ties by ingestion order.
REVISION_ORDER = ("update_time", "ingest_id")
MORNING_ISSUE = time(8)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by`` and numbered from 1 in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle, so heavily skewed keys remain cheap.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(f"`{rank_col}` <= {n}")


def latest_revision(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = REVISION_ORDER
) -> DataFrame:
    """Return the latest row per key according to ``order_by``. Nulls sort as oldest, and duplicates are dropped."""
    return top_n_per_key(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def latest_forecast(df: DataFrame, keys: Sequence[str] = STATION_TIME_KEY) -> DataFrame:
    """Return the latest revision of the latest issue per key. Issue time takes precedence over revision time."""
    return latest_revision(df, keys, ("version", *REVISION_ORDER))


def filter_forecast_window(
    df: DataFrame,
    *,
    valid: Period = ALL_TIME,
    issued: Period = ALL_TIME,
    leads: tuple[int, int] | None = None,
    issued_at: time | None = None,
    sites: DataFrame | None = None,
) -> DataFrame:
    """Filter forecasts by valid date, issue date, stored lead, issue time of day and city.

    Filtering affects which revision is the latest, so apply it before any deduplication in this module.
    """
    df = df.filter(valid.covers("date_time") & issued.covers("version"))
    if leads is not None:
        df = df.filter(F.col("version_diff").between(*leads))
    if issued_at is not None:
        seconds = issued_at.hour * 3600 + issued_at.minute * 60 + issued_at.second
        df = df.filter(
            F.pmod(clock.to_micros("version"), F.lit(clock.micros(clock.DAY)))
            == seconds * 1_000_000
        )
    if sites is not None:
        df = salted_join(df, sites, ["province", "city"], "left_semi")
    return df


def forecast_by_lead(df: DataFrame, first_lead: int, last_lead: int) -> DataFrame:
    """Return the latest revision per station, valid time and lead day, across all issues from that day."""
    return latest_revision(
        filter_forecast_window(df, leads=(first_lead, last_lead)),
        (*STATION_TIME_KEY, "version_diff"),
    )


def forecast_by_issue(df: DataFrame, issued_at: time = MORNING_ISSUE) -> DataFrame:
    """Return the latest revision per station, valid time and issue, for issues made at the given time of day."""
    return latest_revision(
        filter_forecast_window(df, issued_at=issued_at), (*STATION_TIME_KEY, "version")
    )
