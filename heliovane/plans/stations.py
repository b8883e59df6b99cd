"""Weather at station scope: loading it, choosing the stations, and the table that lays them out side by side."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators import stations as by_station
from heliovane.operators import versions, weather
from heliovane.operators.anchors import read_with_boundary_values
from heliovane.operators.features import (
    PROVINCE_TIME_KEY,
    SOLAR_MEASURES,
    WIND_MEASURES,
)
from heliovane.operators.joins import join_series
from heliovane.operators.series import PartitionLayout
from heliovane.operators.stations import STATION_KEY, STATION_SERIES
from heliovane.periods import ALL_TIME, Period
from heliovane.plans import datasets
from heliovane.runs import JobRun
from heliovane.session import run_concurrently, materialize
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import RADIATION, TECHNOLOGIES

# A collection of station codes, or a DataFrame with a ``station_code`` column.
StationList = Collection[str] | DataFrame


def build_station_code_table(
    spark: SparkSession, station_codes: StationList
) -> DataFrame:
    """Return the distinct station codes as a DataFrame, so a list of any size can be joined instead of inlined."""
    if isinstance(station_codes, str):
        raise TypeError(
            f"A station list is a collection of codes, not the one text {station_codes!r}."
        )
    if not isinstance(station_codes, DataFrame):
        station_codes = spark.createDataFrame(
            pa.table({"station_code": pa.array(list(station_codes), pa.string())})
        )
    return station_codes.select("station_code").distinct()


def build_station_dictionary(
    reports_df: DataFrame, station_codes: StationList | None
) -> DataFrame:
    """Build a lookup table of the listed stations that have weather data, defaulting to those that report regularly."""
    if station_codes is None:
        return by_station.build_station_index(
            by_station.find_regular_stations(reports_df)
        )
    return by_station.build_station_index(
        by_station.find_listed_stations(
            reports_df, build_station_code_table(reports_df.sparkSession, station_codes)
        )
    )


def find_stations_without_weather(
    station_codes: StationList, lookup_df: DataFrame
) -> DataFrame:
    """Return the station codes that are missing from the lookup table."""
    return build_station_code_table(lookup_df.sparkSession, station_codes).join(
        lookup_df, "station_code", "left_anti"
    )


def read_station_availability(inputs: Inputs) -> DataFrame:
    """Materialize the timestamps with weather data for each station in the configured cities, reading only key columns."""
    return materialize(
        datasets.get_configured_station_forecasts(inputs, ()).select(
            *STATION_KEY, "date_time"
        )
    )


def station_weather(
    inputs: Inputs, measures: Sequence[str], period: Period, stations_df: DataFrame
) -> DataFrame:
    """Return the latest repaired weather per station in the configured cities, for ``period`` plus boundary rows.

    For stations in ``stations_df``, the result matches a full-history run and includes at least one row for each
    station that has ever reported.
    """

    def read_latest(
        time_filter: Column, station_subset_df: DataFrame | None
    ) -> DataFrame:
        latest_df = datasets.read_station_forecasts(
            inputs, measures, None, time_filter, station_subset_df
        )
        return latest_df.select(
            *STATION_KEY, "date_time", *weather.ISSUE_KEY, *measures
        )

    boundary_cols = [RADIATION] if RADIATION in measures else ["version"]
    with_boundaries_df = read_with_boundary_values(
        read_latest, stations_df.select(*STATION_KEY).distinct(), boundary_cols, period
    )
    # Co-locate each province's stations so that per-timestamp means are computed before any further shuffle.
    return weather.repair_weather(
        with_boundaries_df,
        STATION_SERIES,
        PartitionLayout(("province",), with_boundaries_df.count()),
    )


def station_feature_table(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
    stations: StationList | None = None,
    saved_stations: bool = False,
) -> DataFrame:
    """Write ``station_features``: one labelled row per province and timestamp where its stations share issue and lead.

    Uses ``stations`` if given, otherwise all stations that report at more than half of the province's timestamps. The
    order is written to ``station_order``; a later run can reuse it with ``saved_stations`` to keep array positions
    consistent across runs. Listed or saved stations with no weather data are reported in ``silent_stations``.
    """
    with JobRun(
        spark,
        "station_feature_table",
        out_dir,
        period=period,
        saved_stations=saved_stations,
    ) as run:
        if saved_stations and stations is not None:
            raise ValueError(
                "Give a station list or ask for the saved stations, not both."
            )
        inputs = Inputs.of(spark, data)
        measures = (*WIND_MEASURES, *SOLAR_MEASURES)
        forecasts_df = inputs.read("station_forecasts")
        filtered_df = versions.filter_forecast_window(
            forecasts_df, valid=period, sites=inputs.read("sites")
        )
        pivot_exprs = [
            F.expr(f"max(IF(technology = '{name}', power, NULL)) AS {name}_power")
            for name in TECHNOLOGIES
        ]
        weather_df, labels_df = run_concurrently(
            spark,
            lambda: materialize(
                station_weather(inputs, measures, period, filtered_df).filter(
                    period.covers()
                )
            ),
            lambda: materialize(
                datasets.labels(inputs, period=period)
                .groupBy(*PROVINCE_TIME_KEY)
                .agg(*pivot_exprs)
            ),
        )
        if saved_stations:
            stations = lookup_df = run.table("station_order").read()
        else:
            lookup_df = run.publish(
                "station_order", build_station_dictionary(weather_df, stations)
            )
        if stations is not None:
            run.report_errors(
                "silent_stations",
                find_stations_without_weather(
                    stations, weather_df.select("station_code").distinct()
                ),
            )
        wide_df = by_station.pivot_stations(
            by_station.join_station_slots(weather_df, lookup_df), measures
        )
        return run.publish(
            "station_features",
            join_series(wide_df, labels_df, PROVINCE_TIME_KEY, "left"),
        )
