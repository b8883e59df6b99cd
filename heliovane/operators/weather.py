"""Aggregate station forecasts into city- and province-level weather series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.operators.gaps import interpolate_linear
from heliovane.operators.joins import salted_join, join_series
from heliovane.operators.resample import resample_grid
from heliovane.operators.series import PartitionLayout, SeriesSpec
from heliovane.operators.sites import SITE_KEY, deduplicate_sites
from heliovane.sources.schemas import RADIATION, TECHNOLOGIES

SITE_SERIES = SeriesSpec(SITE_KEY)
SITE_GRID = SITE_SERIES.on_grid(clock.QUARTER_HOUR)
PROVINCE_SERIES = SeriesSpec(("province",))
WEIGHTED_SERIES = SeriesSpec(("province", "technology", "meteo_scope", "scope_name"))
ISSUE_KEY = ("version", "version_diff")

PERCENTAGES = ("humidity", "cloudcover")
AMOUNTS = ("precipitation_instant", RADIATION)
# Radiation outside these hours is an artefact of interpolation.
FIRST_LIT_HOUR, LAST_LIT_HOUR = 6, 19
# Maps each measure to the capacity column used as its weight.
WEIGHT_COLUMNS = {
    "temperature_2m": "solar_capacity",
    "apparent_temperature": "solar_capacity",
    "humidity": "solar_capacity",
    "pressure_surface": "wind_capacity",
    "cloudcover": "solar_capacity",
    "windspeed_10m": "wind_capacity",
    "windspeed_100m": "wind_capacity",
    "windspeed_200m": "wind_capacity",
    RADIATION: "solar_capacity",
}


def _issue_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS n_stations"),
        F.expr("max(version) AS version"),
        F.expr("max(struct(version, version_diff)).version_diff AS version_diff"),
    ]


def station_mean(name: str, *, skip_nulls: bool = False) -> Column:
    """Average a measure across stations. Nulls count as 0 unless ``skip_nulls`` is set; all-null groups return null."""
    return F.expr(
        f"avg(`{name}`) AS `{name}`"
        if skip_nulls
        else f"sum(`{name}`) / count(*) AS `{name}`"
    )


def site_mean(
    station_df: DataFrame, measures: Sequence[str], *, skip_nulls: bool = False
) -> DataFrame:
    """Average measures by city and timestamp, recording the latest forecast version and its lead time.

    Expects one row per station and timestamp.
    """
    mean_exprs = (station_mean(name, skip_nulls=skip_nulls) for name in measures)
    return station_df.groupBy(*SITE_KEY, "date_time").agg(
        *_issue_aggregates(), *mean_exprs
    )


def province_mean(station_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Average measures by province and timestamp, ignoring nulls. Expects one row per station and timestamp."""
    mean_exprs = (station_mean(name, skip_nulls=True) for name in measures)
    return station_df.groupBy("province", "date_time").agg(
        *_issue_aggregates(), *mean_exprs
    )


def clamp_weather(
    df: DataFrame, columns: Sequence[str] = PERCENTAGES + AMOUNTS
) -> DataFrame:
    """Clamp percentages to 0..100 and amounts to at least 0. Nulls become 0."""
    templates = {
        name: (
            "least(greatest({}, 0D), 100D)"
            if name in PERCENTAGES
            else "greatest({}, 0D)"
        )
        for name in columns
    }
    return df.withColumns(
        {
            name: F.expr(templates[name].format(name))
            for name in df.columns
            if name in templates
        }
    )


def repair_weather(
    df: DataFrame, series: SeriesSpec, layout: PartitionLayout | None = None
) -> DataFrame:
    """Interpolate missing precipitation and radiation by row position, then clamp. The input is read twice."""
    amount_cols = [name for name in AMOUNTS if name in df.columns]
    return clamp_weather(
        interpolate_linear(df, series, amount_cols, layout=layout)
        if amount_cols
        else df
    )


def zero_night_radiation(df: DataFrame) -> DataFrame:
    """Set radiation to 0 outside daylight hours."""
    is_daylight = f"hour(date_time) BETWEEN {FIRST_LIT_HOUR} AND {LAST_LIT_HOUR}"
    return (
        df.withColumn(RADIATION, F.expr(f"IF({is_daylight}, {RADIATION}, 0D)"))
        if RADIATION in df.columns
        else df
    )


def weather_grid(
    means_df: DataFrame,
    measures: Sequence[str],
    series: SeriesSpec = SITE_SERIES,
    **options: Any,
) -> DataFrame:
    """Repair each series as in :func:`repair_weather` and resample it to 15-minute intervals in a single pass.

    ``options`` are passed to :func:`heliovane.operators.resample.resample_grid`.
    """
    amount_cols = [name for name in measures if name in AMOUNTS]
    level_cols = [name for name in measures if name not in AMOUNTS]
    clamped_df = clamp_weather(means_df, PERCENTAGES)
    return zero_night_radiation(
        resample_grid(
            clamped_df,
            series,
            clock.QUARTER_HOUR,
            level_cols,
            amounts=amount_cols,
            **options,
        )
    )


def weight_by_capacity(grid_df: DataFrame) -> DataFrame:
    """Multiply each measure by its site's wind or solar capacity. Missing capacities are treated as 0."""
    filled_df = grid_df.fillna(0, ["wind_capacity", "solar_capacity"])
    weighted_exprs = (
        f"{name} * {capacity_col} AS {name}_capa_w"
        for name, capacity_col in WEIGHT_COLUMNS.items()
    )
    return filled_df.selectExpr(
        *SITE_KEY, "date_time", "wind_capacity", "solar_capacity", *weighted_exprs
    )


def join_weighted_sources(latest_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Pivot each area's wind- and solar-weighted rows into one, keeping pairs with the same version and lead time."""
    pivot_exprs = (
        F.expr(
            f"max(IF(technology = '{technology}', {name}, NULL)) AS {name}_{technology}"
        )
        for technology in TECHNOLOGIES
        for name in measures
    )
    return (
        clamp_weather(latest_df, PERCENTAGES)
        .filter(F.col("technology").isin(*TECHNOLOGIES) & F.isnotnull("version_diff"))
        .groupBy("province", "meteo_scope", "scope_name", "date_time", *ISSUE_KEY)
        .agg(F.expr("count(*) AS _sides"), *pivot_exprs)
        .filter(f"_sides = {len(TECHNOLOGIES)}")
        .drop("_sides")
    )


def join_weather_scopes(
    station_df: DataFrame,
    city_df: DataFrame,
    province_df: DataFrame,
    measures: dict[str, str],
) -> DataFrame:
    """Join each station row to its city and province weather on timestamp, forecast version and lead time.

    ``measures`` maps an alias to its source column; the result has a ``<scope>_<alias>`` column for each scope.
    """

    def prefix_measures(df: DataFrame, scope: str, *keys: str) -> DataFrame:
        return df.selectExpr(
            *keys,
            *(f"{column} AS {scope}_{alias}" for alias, column in measures.items()),
        )

    join_keys = ["province", "date_time", *ISSUE_KEY]
    area_df = join_series(
        prefix_measures(city_df, "city", "city", *join_keys),
        prefix_measures(province_df, "province", *join_keys),
        join_keys,
    )
    joined_df = join_series(
        prefix_measures(station_df, "station", "station_code", "city", *join_keys),
        area_df,
        ["city", *join_keys],
    )
    value_cols = (
        f"{scope}_{alias}"
        for alias in measures
        for scope in ("station", "city", "province")
    )
    return joined_df.select(
        "station_code", "date_time", *SITE_KEY, *ISSUE_KEY, *value_cols
    )


def pivot_sites(
    means_df: DataFrame, sites_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Return one row per province and timestamp where all reporting cities share a forecast version and lead time.

    Each measure becomes an array in the configured city order. Arrays are used instead of one column per city
    because provinces have different cities. The input is read twice.
    """
    city_counts_df = (
        means_df.select(*SITE_KEY)
        .distinct()
        .groupBy("province")
        .agg(F.expr("count(*) AS _expected"))
    )
    struct_fields = ", ".join(["site_id", "city", *measures])
    grouped_df = (
        salted_join(
            means_df.filter("version_diff IS NOT NULL"),
            deduplicate_sites(sites_df).select(*SITE_KEY, "site_id"),
            SITE_KEY,
            "inner",
        )
        .groupBy("province", "date_time", *ISSUE_KEY)
        .agg(F.expr(f"sort_array(collect_list(struct({struct_fields}))) AS _sites"))
    )
    return (
        salted_join(grouped_df, city_counts_df, ["province"])
        .filter("size(_sites) = _expected")
        .selectExpr(
            "province",
            "date_time",
            *ISSUE_KEY,
            "_sites.city AS cities",
            *(f"_sites.{m} AS {m}" for m in measures),
        )
    )
