"""Test daylight-dependent jobs against a brute-force sunrise and sunset search using almanac solar positions."""

import math
from datetime import date, datetime, timedelta
from functools import cache

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heliovane.operators.sun import with_location, with_sun_times
from heliovane.plans.timeseries import (
    FORECAST_RUNS,
    forecast_physical_limits,
    weighted_weather_densify,
)
from heliovane.plans.weather import daylight_table
from tests.support import connect_duckdb, run_reference_sql, frame, make_df

TOLERANCE = timedelta(minutes=3)


@cache
def sun_times(lat, lon, day):
    """Return the first and last daylight minute at UTC+8 by checking every minute, or None in polar day or night."""
    midnight = datetime.combine(day, datetime.min.time())
    days = (midnight - datetime(2000, 1, 1, 20)) / timedelta(days=1) + np.arange(
        1440
    ) / 1440
    anomaly = np.radians(357.529 + 0.98560028 * days)
    longitude = np.radians(
        280.459
        + 0.98564736 * days
        + 1.915 * np.sin(anomaly)
        + 0.020 * np.sin(2 * anomaly)
    )
    obliquity = math.radians(23.436)
    latitude = math.radians(lat)
    right_ascension = np.arctan2(
        math.cos(obliquity) * np.sin(longitude), np.cos(longitude)
    )
    declination = np.arcsin(math.sin(obliquity) * np.sin(longitude))
    hour_angle = (
        np.radians(15 * (18.697374558 + 24.06570982441908 * days) + lon)
        - right_ascension
    )
    sin_elevation = math.sin(latitude) * np.sin(declination) + math.cos(
        latitude
    ) * np.cos(declination) * np.cos(hour_angle)
    daylight_minutes = np.flatnonzero(sin_elevation > math.sin(math.radians(-0.833)))
    return (
        tuple(midnight + timedelta(minutes=int(daylight_minutes[i])) for i in (0, -1))
        if 0 < len(daylight_minutes) < 1440
        else None
    )


def is_near_boundary(timestamp, boundaries):
    return any(abs(timestamp - boundary) <= TOLERANCE for boundary in boundaries)


def test_sun_times_match_reference_across_seasons_and_locations(spark):
    locations = [
        (33.0, 119.0),
        (-35.0, 138.0),
        (0.0, 104.0),
        (53.0, 122.0),
        (39.5, 76.0),
        (85.0, 120.0),
    ]
    rows = [
        (*loc, date(year, month, 21))
        for loc in locations
        for year in (2018, 2030)
        for month in (2, 6, 11, 12)
    ]
    for row in with_sun_times(
        make_df(spark, rows, "lat DOUBLE, lon DOUBLE, day DATE"), F.col("day")
    ).collect():
        if expected := sun_times(row.lat, row.lon, row.day):
            assert (
                abs(row.sunrise - expected[0]) < TOLERANCE
                and abs(row.sunset - expected[1]) < TOLERANCE
            )
        else:
            assert row.sunrise is None and row.sunset is None


def test_with_location_parses_only_valid_decimal_coordinates(spark):
    valid = {
        "33,119": (33.0, 119.0),
        " -33.5 , +119. ": (-33.5, 119.0),
        "90,-180": (90.0, -180.0),
    }
    invalid = [
        None,
        "",
        "119,33",
        "33;119",
        "33,119,0",
        "3e1,119",
        "NaN,119",
        "33,181",
        "33,119\n",
    ]
    coordinates_df = make_df(
        spark, [(text,) for text in (*valid, *invalid)], "coordinate STRING"
    )
    actual = {
        row.coordinate: (row.lat, row.lon)
        for row in with_location(coordinates_df).collect()
    }
    assert actual == {**valid, **dict.fromkeys(invalid, (None, None))}


def test_daylight_table_covers_every_configured_city_and_date(spark, awkward):
    actual = daylight_table(spark, awkward).collect()
    expected = connect_duckdb(awkward).sql(
        "SELECT DISTINCT province, city, date_time::DATE FROM station_forecasts SEMI JOIN sites USING (province, city)"
    )
    assert sorted(row[:3] for row in actual) == sorted(expected.fetchall())
    for row in actual:
        assert (
            (row.sunrise is None)
            == (row.lat is None)
            == (row.city in ("Cedar", "Damson", "Early"))
        )
        if row.lat is not None:
            assert (
                abs(row.sunset - sun_times(row.lat, row.lon, row.info_date)[1])
                < TOLERANCE
            )


def test_forecasts_are_clipped_to_physical_limits(spark, awkward):
    stored = run_reference_sql("stored_forecasts", awkward).to_pandas()
    merged = stored.merge(
        frame(forecast_physical_limits(spark, awkward)), validate="one_to_one"
    )
    assert len(merged) == len(stored)
    wind_limit = np.where(merged.province == "Windy", 9800, np.inf)
    np.testing.assert_allclose(
        merged.wind_limited, merged.new_energy_wind_pred.clip(0, wind_limit)
    )
    np.testing.assert_allclose(
        merged.solar_limited, merged.new_energy_solar_pred.clip(0).mask(merged.night, 0)
    )
    first_site_coords = {"Windy": (32.5, 118.5), "Brief": (28.0, 112.0)}
    for row in merged.itertuples():
        if row.province not in first_site_coords:
            assert row.night == (not "05:30" < f"{row.date_time:%H:%M}" < "19:30")
        elif not is_near_boundary(
            row.date_time,
            daylight := sun_times(
                *first_site_coords[row.province], row.date_time.date()
            ),
        ):
            assert row.night == (not daylight[0] < row.date_time < daylight[1])


def _reference_densify(forecast_run):
    """Densify one forecast run in pandas. Also return whether any hour is within TOLERANCE of sunrise or sunset."""
    hourly = forecast_run.set_index("date_time").sort_index().asfreq("h")
    columns = [
        "temperature_2m",
        "windspeed_100m",
        "total_precipitation",
        "shortwave_radiation",
    ]
    dense = hourly[columns].interpolate("time")
    deltas = dense - dense.shift().fillna(0)
    precipitation = deltas.total_precipitation
    radiation = (deltas.shortwave_radiation / 3600).clip(lower=0)
    near_boundary = False
    for timestamp in hourly.index:
        coordinates = hourly.coordinate[timestamp:].dropna()
        if len(coordinates) and "," in coordinates.iloc[0]:
            daylight = sun_times(
                *map(float, coordinates.iloc[0].split(",")), timestamp.date()
            )
            radiation[timestamp] *= daylight[0] <= timestamp <= daylight[1]
            near_boundary |= is_near_boundary(timestamp, daylight)
    rates = np.array([precipitation, radiation])
    if len(dense) >= 3:
        rates[:, -1] = 2 * rates[:, -2] - rates[:, -3]
    return (
        dense.assign(
            precipitation_instant=rates[0].clip(0), shortwave_radiation_instant=rates[1]
        ),
        near_boundary,
    )


@pytest.mark.parametrize("tables", ["awkward", "one_province"])
def test_densified_runs_match_pandas_reference(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    keys = list(FORECAST_RUNS.keys)
    actual = frame(
        weighted_weather_densify(spark, data_dir, out_dir=str(tmp_path)), "date_time"
    )
    forecast_runs = (
        run_reference_sql("weighted_runs", data_dir).to_pandas().groupby(keys)
    )
    assert actual.groupby(keys).ngroups == forecast_runs.ngroups
    for key, forecast_run in forecast_runs:
        expected, near_boundary = _reference_densify(forecast_run)
        actual_run = actual.groupby(keys).get_group(key)
        assert actual_run.date_time.tolist() == expected.index.tolist()
        compare_columns = expected.columns[:-1] if near_boundary else expected.columns
        np.testing.assert_allclose(
            actual_run[compare_columns], expected[compare_columns], atol=1e-7
        )
    written = pd.read_parquet(next(tmp_path.glob("hourly_weather/write=*")))
    assert len(written) == len(actual)
    np.testing.assert_array_equal(written.humidity, written.humidity.round(2))
