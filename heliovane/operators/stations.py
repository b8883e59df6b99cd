"""Weather at station scope: which stations stand for a province, in what order, and the times that they share.

A *dictionary* has a row per province and chosen station, with the station's ``slot`` in code point order, from 0, and
the province's ``n_stations``. Saved with a model or a feature table, it fixes the layout for later runs. The weather
that these operators take has one row per station and time.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.operators.features import PROVINCE_TIME_KEY
from heliovane.operators.joins import salted_join, join_series
from heliovane.operators.series import BLOCK_COL, SeriesSpec, number_rows
from heliovane.operators.weather import ISSUE_KEY
from heliovane.session import materialize

STATION_KEY = ("province", "station_code")
# Use short blocks so that a single task can hold one block for all stations in a province.
STATION_SERIES = SeriesSpec(STATION_KEY, block=timedelta(days=2))


def find_regular_stations(weather: DataFrame) -> DataFrame:
    """Return stations that report at more than half of their province's distinct timestamps. The input is read twice."""
    time_counts = (
        weather.select(*PROVINCE_TIME_KEY)
        .distinct()
        .groupBy("province")
        .agg(F.expr("count(*) AS n_times"))
    )
    report_counts = salted_join(
        weather.groupBy(*STATION_KEY).count(),
        time_counts,
        ["province"],
        spread_by="station_code",
    )
    return report_counts.filter("2 * count > n_times").select(*STATION_KEY)


def find_listed_stations(weather: DataFrame, station_codes: DataFrame) -> DataFrame:
    """Return the distinct province and station pairs in ``weather`` whose code appears in ``station_codes``."""
    return (
        weather.select(*STATION_KEY)
        .distinct()
        .join(station_codes, "station_code", "left_semi")
    )


def build_station_index(stations: DataFrame) -> DataFrame:
    """Build and materialize an index of already distinct stations. Range partitioning avoids a single-task sort per province."""
    partitioned_df = (
        stations.select(*STATION_KEY)
        .repartitionByRange(*STATION_KEY)
        .withColumn(BLOCK_COL, F.spark_partition_id())
    )
    numbered_df = number_rows(
        materialize(partitioned_df), ["province"], ["station_code"]
    )
    return materialize(
        numbered_df.selectExpr(
            *STATION_KEY, "int(position) AS slot", "int(length) AS n_stations"
        )
    )


def join_station_slots(weather: DataFrame, station_index: DataFrame) -> DataFrame:
    """Inner join weather to the station index to add each station's slot."""
    return salted_join(weather, station_index, STATION_KEY, "inner")


def aggregate_common_times(
    indexed_weather: DataFrame, measures: Sequence[str] = ()
) -> DataFrame:
    """Average each measure at timestamps where all stations in a province share the same issue and non-null lead."""
    grouped = indexed_weather.filter("version_diff IS NOT NULL").groupBy(
        *PROVINCE_TIME_KEY, *ISSUE_KEY, "n_stations"
    )
    aggregated_df = grouped.agg(
        F.expr("count(*) AS n_reports"), *(F.avg(name).alias(name) for name in measures)
    )
    return aggregated_df.filter("n_reports = n_stations").select(
        *PROVINCE_TIME_KEY, *ISSUE_KEY, *measures
    )


def pivot_stations(indexed_weather: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot to one row per common timestamp, with ``stations`` and each measure as arrays in slot order.

    Stations differ by province, so arrays are used instead of one column per station. Null elements are preserved.
    """
    readings = F.sort_array(F.collect_list(F.struct("slot", "station_code", *measures)))
    aggregated_df = (
        indexed_weather.filter("version_diff IS NOT NULL")
        .groupBy(*PROVINCE_TIME_KEY, *ISSUE_KEY, "n_stations")
        .agg(readings.alias("cells"))
    )
    return aggregated_df.filter("size(cells) = n_stations").selectExpr(
        *PROVINCE_TIME_KEY,
        *ISSUE_KEY,
        "cells.station_code AS stations",
        *(f"cells.{name} AS {name}" for name in measures),
    )


def impute_with_station_mean(
    indexed_weather: DataFrame, means: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Fill nulls with the cross-station ``means`` from :func:`aggregate_common_times`, keeping only those timestamps."""
    joined_df = join_series(
        indexed_weather,
        means.select(*PROVINCE_TIME_KEY, F.struct(*measures).alias("mean")),
        PROVINCE_TIME_KEY,
    )
    return joined_df.selectExpr(
        *STATION_KEY,
        "date_time",
        *(f"ifnull({name}, mean.{name}) AS {name}" for name in measures),
    )
