"""Transform power exchange records into province-level time series and training labels."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.functions import calendar, clock
from heliovane.functions.columns import with_columns_no_pushdown
from heliovane.functions.numbers import is_finite
from heliovane.operators.joins import salted_join
from heliovane.operators.series import SeriesSpec
from heliovane.operators.versions import latest_revision
from heliovane.periods import ALL_TIME, Period

# The exchange's identifiers for the province-wide area, metrics and trade types.
PROVINCIAL_TOTAL = "汇总"
METRICS = (
    "provincial_load",
    "tie_line",
    "new_energy_total",
    "new_energy_wind",
    "new_energy_solar",
    "non_market",
)
TRADE_TYPES = ("ahead", "realtime")
POWER_METRIC = {"wind": "new_energy_wind", "solar": "new_energy_solar"}

MARKET_SERIES = SeriesSpec(("province", "metric", "trade_type"))
MARKET_KEY = (*MARKET_SERIES.keys, "date_time")
MARKET_REVISION = ("update_time", "record_id")
MARKET_COLUMNS = (*MARKET_KEY, "value", *MARKET_REVISION)

_TIME_LABEL_PATTERN = r"^(?:(?:[01][0-9]|2[0-3]):[0-5][0-9]|24:00)\z"


def filter_market_window(df: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Filter to province-level records whose ``info_date`` string falls within the period."""
    df = df.filter(F.col("area") == PROVINCIAL_TOTAL)
    if period.start:
        df = df.filter(F.col("info_date") >= period.start.isoformat())
    if period.end:
        df = df.filter(F.col("info_date") <= period.end.isoformat())
    return df


def normalize_market_rows(
    df: DataFrame, offset: timedelta = timedelta(), places: int = 2
) -> DataFrame:
    """Add ``date_time`` (null if the date or time cannot be parsed) and round ``value`` half to even.

    ``24:00`` is midnight of the next day. The exchange labels each 15-minute interval by its end time; use an
    ``offset`` of minus 15 minutes to label it by its start time instead.
    """
    minutes = F.expr(
        "int(substring(info_time, 1, 2)) * 60 + int(substring(info_time, 4, 2))"
    )
    valid_minutes = F.when(
        F.col("info_time").rlike(_TIME_LABEL_PATTERN), minutes + offset // clock.MINUTE
    )
    midnight = clock.parse_date(F.col("info_date")).cast("timestamp_ntz")
    parsed = with_columns_no_pushdown(
        df, {"date_time": F.timestamp_add("MINUTE", valid_minutes, midnight)}
    )
    return parsed.withColumn("value", F.expr(f"double(bround(value, {places}))"))


def find_unparseable_rows(df: DataFrame) -> DataFrame:
    """Return the province-level records whose date or time cannot be parsed."""
    return (
        normalize_market_rows(filter_market_window(df), places=3)
        .filter("date_time IS NULL")
        .drop("date_time")
    )


def get_latest_values(normalized: DataFrame) -> DataFrame:
    """Return the latest revision for each series and valid timestamp, even if its value is null."""
    valid_rows = normalized.filter("date_time IS NOT NULL").select(*MARKET_COLUMNS)
    return latest_revision(valid_rows, MARKET_KEY, MARKET_REVISION)


def power_readings(series: DataFrame) -> DataFrame:
    """Filter to wind and solar readings with a non-null value."""
    return series.filter(
        F.col("metric").isin(*POWER_METRIC.values()) & F.isnotnull("value")
    )


def align_market_series(
    series: DataFrame,
    metrics: Sequence[str] = METRICS,
    trade_types: Sequence[str] = TRADE_TYPES,
) -> DataFrame:
    """Pivot the selected series into ``<metric>_<trade type>`` columns, with one row per province and timestamp."""
    pivot_cols = (
        F.expr(
            f"max(IF(metric = '{metric}' AND trade_type = '{trade_type}', value, NULL)) AS {metric}_{trade_type}"
        )
        for trade_type in trade_types
        for metric in metrics
    )
    filtered = series.filter(
        F.col("metric").isin(*metrics) & F.col("trade_type").isin(*trade_types)
    )
    return filtered.groupBy("province", "date_time").agg(*pivot_cols)


def tag_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add each timestamp's date, time label and slot index, plus the date's ``holiday_name`` and ``holiday_tag``."""
    joined = salted_join(df.withColumns(calendar.time_slots()), holidays, ["info_date"])
    tag = calendar.holiday_tag(
        F.col("info_date"), F.col("day_off"), F.col("holiday_name")
    )
    return joined.select(
        *df.columns,
        "info_date",
        "info_time",
        "time_idx",
        "holiday_name",
        tag.alias("holiday_tag"),
    )


def unknown_holidays(tagged: DataFrame) -> DataFrame:
    """Return the distinct names and dates of holidays that :func:`tag_holidays` could not tag."""
    return (
        tagged.filter("holiday_tag IS NULL")
        .select("holiday_name", "info_date")
        .distinct()
    )


def latest_capacity(monthly_capacity: DataFrame) -> DataFrame:
    """Return the latest positive capacity and its month per province and technology, or 0 and a null month if none."""
    latest = F.max(F.when(_has_valid_capacity(), F.struct("year", "month", "capacity")))
    return monthly_capacity.groupBy("province", "technology").agg(
        F.coalesce(latest["capacity"], F.lit(0.0)).alias("capacity"),
        latest["year"].alias("year"),
        latest["month"].alias("month"),
    )


def rescale_by_capacity(series: DataFrame, monthly_capacity: DataFrame) -> DataFrame:
    """Build ``power`` labels by rescaling wind and solar readings to the latest capacity, with a lower bound of 0.

    Months with no valid capacity are left unscaled; capacity is never forward-filled from an earlier month.
    """
    fleet_window = Window.partitionBy("province", "technology")
    capacities = monthly_capacity.filter(_has_valid_capacity()).select(
        "province",
        "technology",
        "year",
        "month",
        F.col("capacity").alias("month_capacity"),
        F.max_by("capacity", F.struct("year", "month"))
        .over(fleet_window)
        .alias("_latest"),
    )
    metric_to_technology = F.create_map(
        *(F.lit(name) for pair in POWER_METRIC.items() for name in reversed(pair))
    )
    readings = power_readings(series).withColumns(
        {
            "technology": metric_to_technology[F.col("metric")],
            "year": F.year("date_time"),
            "month": F.month("date_time"),
        }
    )
    return readings.join(
        capacities, ["province", "technology", "year", "month"], "left"
    ).selectExpr(
        "province",
        "technology",
        "trade_type",
        "date_time",
        "value",
        "month_capacity",
        "greatest(coalesce(round(_latest / month_capacity * value, 4), value), 0D) AS power",
    )


def _has_valid_capacity() -> Column:
    return (F.col("capacity") > 0) & is_finite(F.col("capacity"))
