"""Format forecasts to match the schemas of downstream stores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions import calendar, clock
from heliovane.functions.numbers import limit
from heliovane.operators.joins import salted_join, join_series
from heliovane.operators.limits import USABLE_CAPACITY_FRACTION
from heliovane.sources.schemas import PREDICTIONS, SOLAR_PREDICTION, WIND_PREDICTION


@dataclass(frozen=True)
class ModelMetadata:
    """Model identifiers stored with each value in the warehouse. The log name defaults to the run time."""

    node_name: str = "unify"
    model_version: str = "V3.0"
    model_log_name: str | None = None


def format_run_name(run_time: datetime) -> str:
    """Return the run name used in logs and stores, such as ``20250131-090000``."""
    return f"{run_time:%Y%m%d-%H%M%S}"


def publication_version(run_time: datetime) -> datetime:
    """Return one of the market's two daily versions: 08:00 for runs before noon, otherwise 18:00."""
    return datetime.combine(run_time.date(), time(8 if run_time.hour < 12 else 18))


def unpivot_by_technology(
    forecasts: DataFrame, value_col: str = "predicted"
) -> DataFrame:
    """Unpivot the wind and solar predictions into one row per ``technology``, keeping nulls."""
    stack_sql = f"stack(2, 'wind', {WIND_PREDICTION}, 'solar', {SOLAR_PREDICTION}) AS (technology, `{value_col}`)"
    return forecasts.selectExpr("*", stack_sql).drop(*PREDICTIONS)


def merge_predictions(
    base: DataFrame, *others: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join the predictions for other labels to ``base`` on ``keys``."""
    return reduce(
        lambda merged, other: join_series(merged, other, keys, "left"), others, base
    )


def format_publication(
    forecasts: DataFrame, fleet: DataFrame, run_time: datetime
) -> DataFrame:
    """Format a new version for the forecast store, rounding to three decimal places and summing the rounded values."""
    # Round the cap down so that rounding cannot push a clipped prediction above it.
    cap = F.floor(F.col("fleet_capacity") * USABLE_CAPACITY_FRACTION * 1000) / 1000
    wind = limit(F.round(WIND_PREDICTION, 3), upper=cap)
    solar = F.round(SOLAR_PREDICTION, 3)
    return salted_join(forecasts, fleet, ["province"]).select(
        "province",
        "date_time",
        clock.timestamp(publication_version(run_time)).alias("version"),
        clock.timestamp(run_time).alias("update_time"),
        wind.alias(WIND_PREDICTION),
        solar.alias(SOLAR_PREDICTION),
        F.round(wind + solar, 3).alias("new_energy_all"),
    )


def format_submission(
    forecasts: DataFrame, run_time: datetime, *, use_ahead: bool = True
) -> DataFrame:
    """Convert to the warehouse's wide format. ``version`` is the run date and ``data_version`` the forecast version."""
    labels = calendar.period_end_labels()
    return forecasts.select(
        "province",
        "date_time",
        F.col("version").alias("data_version"),
        clock.timestamp(datetime.combine(run_time.date(), time.min)).alias("version"),
        "version_diff",
        *(label.alias(name) for name, label in labels.items()),
        F.round(WIND_PREDICTION, 4).alias("realtime_new_energy_wind"),
        F.round(SOLAR_PREDICTION, 4).alias("realtime_new_energy_solar"),
        F.round(F.col(WIND_PREDICTION) + F.col(SOLAR_PREDICTION), 4).alias(
            "realtime_new_energy"
        ),
        F.lit("use_ahead" if use_ahead else None).cast("string").alias("comment"),
        clock.timestamp(run_time).alias("update_time"),
    )


def format_chart(
    forecasts: DataFrame,
    run_time: datetime,
    model_time: str,
    column: str = WIND_PREDICTION,
) -> DataFrame:
    """Format one prediction column for the chart store. Timestamps are strings, and midnight stays ``00:00``."""
    labels = calendar.period_end_labels(midnight="00:00")
    return forecasts.select(
        "province",
        clock.format_timestamp(F.col("date_time")).alias("date_time"),
        clock.format_timestamp(F.col("version")).alias("version"),
        F.col("meteo_source").alias("source"),
        column,
        F.lit(model_time).alias("model_version"),
        *(label.alias(name) for name, label in labels.items()),
        clock.format_timestamp(clock.timestamp(run_time)).alias("update_time"),
    )


def format_values(
    forecasts: DataFrame, run_time: datetime, model: ModelMetadata
) -> DataFrame:
    """Convert to the warehouse's long format: one value per row, with version date, version time and three lead times."""
    labels = calendar.period_end_labels()
    return unpivot_by_technology(forecasts, "value").select(
        "province",
        "technology",
        "date_time",
        F.col("version").alias("data_version"),
        "value",
        clock.format_date(F.col("version")).alias("version_date"),
        clock.format_time_of_day(F.col("version"), seconds=True).alias("version_time"),
        *(label.alias(name) for name, label in labels.items()),
        calendar.lead_days().alias("lead_days"),
        calendar.lead_days(today=run_time.date()).alias("capped_lead_days"),
        calendar.half_day_lead().alias("half_day_lead"),
        F.lit(model.node_name).alias("node_name"),
        F.lit(model.model_version).alias("model_version"),
        F.lit(model.model_log_name or format_run_name(run_time)).alias(
            "model_log_name"
        ),
        clock.timestamp(run_time).alias("update_time"),
    )
