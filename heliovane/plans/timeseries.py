"""Jobs that gap-fill, resample and smooth time series."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators import (
    accumulation,
    gaps,
    limits,
    resample,
    smoothing,
    versions,
)
from heliovane.operators.series import SeriesSpec
from heliovane.operators.weather import AMOUNTS, PROVINCE_SERIES, WEIGHTED_SERIES
from heliovane.plans import datasets
from heliovane.plans.defaults import DAILY_LEADS
from heliovane.runs import JobRun
from heliovane.session import materialize
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import (
    AREA_MEASURES,
    PREDICTIONS,
    CUMULATIVE_MEASURES,
    SOLAR_PREDICTION,
    WIND_PREDICTION,
    WIND_SPEED,
)

# Offshore points may report every few seconds, so use short time blocks.
OFFSHORE_SERIES = SeriesSpec(("key_id",), block=timedelta(days=2))
FORECAST_RUNS = WEIGHTED_SERIES.split_by("version")


def _read_offshore_readings(inputs: Inputs) -> DataFrame:
    latest_df = versions.latest_revision(
        inputs.read("offshore_wind"), ("key_id", "date_time")
    )
    return gaps.normalize_missing(latest_df, ["windspeed_100"]).select(
        "key_id", "date_time", "windspeed_100"
    )


def _read_forecast_runs(inputs: Inputs) -> DataFrame:
    latest_df = versions.latest_revision(
        inputs.read("weighted_forecasts"), (*FORECAST_RUNS.keys, "date_time")
    )
    return gaps.normalize_missing(latest_df, AREA_MEASURES + CUMULATIVE_MEASURES)


def offshore_gap_fill(spark: SparkSession, data: Data) -> DataFrame:
    """Fill gaps in the latest revision of the offshore wind readings.

    ``interpolated`` holds the linearly interpolated series; ``filled`` also fills leading gaps, covering both ends.
    """
    output_columns = ("interpolated", "filled")
    readings_df = materialize(_read_offshore_readings(Inputs.of(spark, data)))
    unfilled_df = readings_df.withColumns(
        dict.fromkeys(output_columns, F.col("windspeed_100"))
    )
    return gaps.interpolate_linear(
        unfilled_df, OFFSHORE_SERIES, output_columns, fill_leading=["filled"]
    )


def offshore_full_days(spark: SparkSession, data: Data) -> DataFrame:
    """Resample offshore wind of any cadence to exactly 96 values for each day on which a point reported."""
    return resample.resample_full_days(
        _read_offshore_readings(Inputs.of(spark, data)),
        OFFSHORE_SERIES,
        "windspeed_100",
    )


def offshore_cadence(spark: SparkSession, data: Data) -> DataFrame:
    """Detect each offshore point's typical sampling interval, to identify feeds that are not hourly."""
    return resample.detect_cadence(
        Inputs.of(spark, data).read("offshore_wind"), OFFSHORE_SERIES
    )


def weather_deaccumulation(spark: SparkSession, data: Data) -> DataFrame:
    """Convert each pre-weighted forecast's cumulative precipitation and radiation to per-step amounts."""
    step_specs = {
        "precipitation_step": ("total_precipitation", 1),
        "radiation_step": ("shortwave_radiation", accumulation.SECONDS_PER_HOUR),
    }
    df = accumulation.deaccumulate(
        _read_forecast_runs(Inputs.of(spark, data)), FORECAST_RUNS, step_specs
    )
    return df.select(*FORECAST_RUNS.keys, "date_time", "step_hours", *step_specs)


def weighted_weather_densify(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Upsample coarse pre-weighted forecasts to hourly series with hourly precipitation and radiation.

    All measures are written to ``hourly_weather``, rounded to two decimals; the main ones are returned unrounded.
    """
    key_columns = (*FORECAST_RUNS.keys, "date_time")
    instantaneous_measures = [name for name in AREA_MEASURES if name not in AMOUNTS]
    with JobRun(spark, "weighted_weather_densify", out_dir) as run:
        coarse_df = _read_forecast_runs(Inputs.of(spark, data)).select(
            *key_columns, "coordinate", *instantaneous_measures, *CUMULATIVE_MEASURES
        )
        hourly_df = materialize(
            accumulation.densify_weather(
                materialize(coarse_df), FORECAST_RUNS, instantaneous_measures
            )
        )
        rounded_columns = {
            name: F.round(name, 2) for name in AREA_MEASURES + CUMULATIVE_MEASURES
        }
        run.publish("hourly_weather", hourly_df.withColumns(rounded_columns))
        return hourly_df.select(
            *key_columns, "temperature_2m", WIND_SPEED, *CUMULATIVE_MEASURES, *AMOUNTS
        )


def forecast_96_points(
    spark: SparkSession, data: Data, *, leads: tuple[int, int] = DAILY_LEADS
) -> DataFrame:
    """Upsample each province's latest power forecast per lead day to the market's 15-minute intervals."""
    series = SeriesSpec(("province", "version_diff"))
    df = versions.filter_forecast_window(
        datasets.stored_forecasts(Inputs.of(spark, data)), leads=leads
    )
    latest_df = versions.latest_revision(df, (*series.keys, "date_time"), ["version"])
    latest_df = materialize(
        latest_df.select(*series.keys, "date_time", "version", *PREDICTIONS)
    )
    return resample.expand_to_96_points(latest_df, series, PREDICTIONS)


def forecast_gaussian_smoothing(
    spark: SparkSession, data: Data, *, sigma: float = 4.0
) -> DataFrame:
    """Apply Gaussian smoothing to each province's latest wind forecast to remove jitter for publication."""
    latest_df = datasets.get_latest_forecasts(Inputs.of(spark, data))
    wind_df = materialize(
        latest_df.selectExpr("province", "date_time", f"{WIND_PREDICTION} AS predicted")
    )
    return smoothing.smooth_gaussian(
        wind_df, PROVINCE_SERIES, "predicted", "smoothed", sigma
    )


def solar_midday_smoothing(spark: SparkSession, data: Data) -> DataFrame:
    """Smooth the midday hours of every stored solar and total forecast into an arc-shaped curve."""
    series = SeriesSpec(("province", "version"))
    forecasts_df = datasets.stored_forecasts(Inputs.of(spark, data)).selectExpr(
        *series.keys,
        "date_time",
        f"{SOLAR_PREDICTION} AS solar",
        f"{WIND_PREDICTION} + {SOLAR_PREDICTION} AS total",
    )
    output_columns = {"solar_smoothed": "solar", "total_smoothed": "total"}
    return smoothing.smooth_daytime(forecasts_df, series, output_columns).drop(
        "solar", "total"
    )


def forecast_physical_limits(spark: SparkSession, data: Data) -> DataFrame:
    """Apply physical limits to every stored forecast: clip wind to installed capacity and zero solar at night."""
    inputs = Inputs.of(spark, data)
    clipped_df = limits.clip_power(
        datasets.stored_forecasts(inputs),
        datasets.get_fleet_capacity(inputs),
        WIND_PREDICTION,
    )
    return limits.mask_solar_night(
        clipped_df, inputs.read("sites"), SOLAR_PREDICTION
    ).selectExpr(
        *datasets.FORECAST_KEY,
        f"{WIND_PREDICTION} AS wind_limited",
        "night",
        f"{SOLAR_PREDICTION} AS solar_limited",
    )
