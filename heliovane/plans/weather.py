"""Jobs that select and aggregate weather forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.operators import gaps, profiles, sketches, sun, versions, weather
from heliovane.operators.joins import salted_join
from heliovane.operators.sites import (
    SITE_KEY,
    as_coverage,
    deduplicate_sites,
    merge_coverage,
)
from heliovane.periods import ALL_TIME, Period
from heliovane.plans import datasets
from heliovane.plans.datasets import SiteWeather
from heliovane.plans.defaults import DAILY_LEADS
from heliovane.runs import JobRun
from heliovane.session import materialize
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import (
    AREA_MEASURES,
    CORE_MEASURES,
    EXTENDED_MEASURES,
    RADIATION,
    STATION_MEASURES,
    WIND_SPEED,
)

PROFILE_MEASURES = tuple(name for name in EXTENDED_MEASURES if name != "winddir_100m")


def latest_station_forecast(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the latest revision of the most recent forecast issue for each station and valid time."""
    df = versions.filter_forecast_window(
        Inputs.of(spark, data).read("station_forecasts"), valid=period
    )
    latest_df = gaps.normalize_missing(versions.latest_forecast(df), STATION_MEASURES)
    return latest_df.select(
        *versions.STATION_TIME_KEY,
        "ingest_id",
        *weather.ISSUE_KEY,
        "update_time",
        *SITE_KEY,
        *STATION_MEASURES,
    )


def forecast_by_lead(
    spark: SparkSession, data: Data, *, leads: tuple[int, int] = DAILY_LEADS
) -> DataFrame:
    """Return each station's forecast per lead day, so that training and inference use the same lead time."""
    df = versions.forecast_by_lead(
        Inputs.of(spark, data).read("station_forecasts"), *leads
    )
    return gaps.normalize_missing(df, CORE_MEASURES).select(
        *versions.STATION_TIME_KEY,
        "version_diff",
        "ingest_id",
        "version",
        "update_time",
        *SITE_KEY,
        *CORE_MEASURES,
    )


def forecast_by_issue(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Return the latest revision of each long-range morning forecast issued in ``period``.

    All rows apply to the monthly horizon; ``ten_day`` flags those whose lead time also fits the ten-day horizon.
    """
    is_ten_day = profiles.TEN_DAYS.accepts_lead().alias("ten_day")
    return datasets.read_morning_issues(Inputs.of(spark, data), period).select(
        "station_code",
        "version",
        "date_time",
        "ingest_id",
        "version_diff",
        *SITE_KEY,
        is_ten_day,
        *EXTENDED_MEASURES,
    )


def station_coverage(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Write the first and last valid time and the latest issue per station and site to ``station_coverage``.

    The table identifies stations that have stopped reporting or moved. Passed to other jobs as the source of the same
    name, it also avoids a full feed scan for sites with no weather data near the requested dates. It must be refreshed
    after each load, which ``station_coverage_stream`` does incrementally from the new files.
    """
    with JobRun(spark, "station_coverage", out_dir) as run:
        coverage_df = merge_coverage(
            as_coverage(Inputs.of(spark, data).read("station_forecasts"))
        )
        return run.publish("station_coverage", coverage_df)


def site_weather_mean(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = ALL_TIME,
    skip_nulls: bool = False,
) -> DataFrame:
    """Average the latest station forecasts for each configured city. Missing values count as 0 by default."""
    stations_df = datasets.get_configured_station_forecasts(
        Inputs.of(spark, data), STATION_MEASURES, period
    )
    return weather.site_mean(stations_df, STATION_MEASURES, skip_nulls=skip_nulls)


def site_weather_by_lead(
    spark: SparkSession,
    data: Data,
    *,
    period: Period = ALL_TIME,
    leads: tuple[int, int] = DAILY_LEADS,
) -> DataFrame:
    """Average station forecasts by configured city, valid time and lead day."""
    stations_df = datasets.get_configured_station_forecasts(
        Inputs.of(spark, data), CORE_MEASURES, period, leads
    )
    mean_exprs = (weather.station_mean(name) for name in CORE_MEASURES)
    return stations_df.groupBy(*SITE_KEY, "date_time", "version_diff").agg(
        F.expr("count(*) AS n_stations"), F.expr("max(version) AS version"), *mean_exprs
    )


def province_weather_mean(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Average the configured stations' latest forecasts by province, then repair and clamp the values."""
    stations_df = datasets.get_configured_station_forecasts(
        Inputs.of(spark, data), AREA_MEASURES, period
    )
    return weather.repair_weather(
        materialize(weather.province_mean(stations_df, AREA_MEASURES)),
        weather.PROVINCE_SERIES,
    )


def site_weather_grid(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Build each city's cleaned 15-minute series from station forecasts and write them to ``site_weather``."""
    with JobRun(spark, "site_weather_grid", out_dir, period=period) as run:
        return run.publish(
            "site_weather",
            SiteWeather.read(Inputs.of(spark, data), STATION_MEASURES, period).grid(),
        )


def capacity_weighted_weather(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Multiply each city's 15-minute weather measures by the corresponding wind or solar capacity."""
    inputs = Inputs.of(spark, data)
    site_weather = SiteWeather.read(inputs, list(weather.WEIGHT_COLUMNS), period)
    return weather.weight_by_capacity(
        site_weather.grid(sites=deduplicate_sites(inputs.read("sites")))
    )


def site_weather_wide(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Pivot city weather to one row per province and time, keeping times where all its cities share the same issue."""
    measures = (WIND_SPEED, "windspeed_200m", "temperature_2m", RADIATION)
    means_df = site_weather_mean(spark, data, period=period).select(
        *SITE_KEY, "date_time", *weather.ISSUE_KEY, *measures
    )
    return weather.pivot_sites(
        materialize(means_df), Inputs.of(spark, data).read("sites"), measures
    )


def multi_scope_weather(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Join station, city and province weather where all three come from the same forecast issue."""
    measures = {
        "wind": WIND_SPEED,
        "temperature": "temperature_2m",
        "radiation": RADIATION,
    }
    columns = list(measures.values())
    configured_df = datasets.get_configured_station_forecasts(
        Inputs.of(spark, data), columns, period
    )
    configured_df = materialize(
        configured_df.select(*SITE_KEY, "date_time", *weather.ISSUE_KEY, *columns)
    )
    provinces_df = weather.repair_weather(
        materialize(weather.province_mean(configured_df, columns)),
        weather.PROVINCE_SERIES,
    )
    stations_df = latest_station_forecast(spark, data, period=period)
    return weather.join_weather_scopes(
        stations_df, weather.site_mean(configured_df, columns), provinces_df, measures
    )


def weighted_wind_solar_weather(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Join the latest wind-weighted and solar-weighted weather for each city and province."""
    measures = ("temperature_2m", "humidity", "cloudcover", WIND_SPEED, RADIATION)
    return weather.join_weighted_sources(
        datasets.read_weighted_forecasts(Inputs.of(spark, data), period), measures
    )


def complete_weather_columns(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Count missing values per city and measure, and write the complete series to ``complete_weather``."""
    with JobRun(spark, "complete_weather_columns", out_dir) as run:
        means_df = SiteWeather.read(Inputs.of(spark, data), STATION_MEASURES).means
        report_df = run.publish(
            "weather_completeness",
            gaps.column_completeness(means_df, SITE_KEY, STATION_MEASURES),
        )
        complete_df = gaps.drop_incomplete_columns(
            means_df, weather.SITE_SERIES, STATION_MEASURES, report_df
        )
        run.publish("complete_weather", complete_df)
        return report_df


def daylight_table(spark: SparkSession, data: Data) -> DataFrame:
    """Compute sunrise and sunset for each configured city on every date for which it has a forecast."""
    inputs = Inputs.of(spark, data)
    site_dates_df = (
        inputs.read("station_forecasts")
        .selectExpr(*SITE_KEY, "to_date(date_time) AS info_date")
        .distinct()
    )
    locations_df = sun.with_location(deduplicate_sites(inputs.read("sites"))).select(
        *SITE_KEY, "lat", "lon"
    )
    return sun.with_sun_times(
        salted_join(
            site_dates_df, locations_df, SITE_KEY, "inner", spread_by="info_date"
        ),
        F.col("info_date"),
    )


def issue_window_profile(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compute each city's diurnal profile over the complete ten-day and monthly windows of each long-range issue."""
    return profiles.profile_by_version(
        datasets.read_morning_issues(Inputs.of(spark, data), period), PROFILE_MEASURES
    )


def delivery_period_profile(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Compute each city's diurnal profile for the ten-day and monthly delivery periods after each long-range issue."""
    return profiles.profile_by_period(
        datasets.read_morning_issues(Inputs.of(spark, data), period), PROFILE_MEASURES
    )


def weather_distribution_approx(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Profile the raw station feed per province and measure in a single pass, to detect data drift."""
    df = versions.filter_forecast_window(
        Inputs.of(spark, data).read("station_forecasts"), valid=period
    )
    normalized_df = gaps.normalize_missing(
        df.filter("province IS NOT NULL"), STATION_MEASURES
    )
    return sketches.profile_measures(normalized_df, ["province"], STATION_MEASURES)
