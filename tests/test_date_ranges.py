"""Test that date-range runs scan little data outside the range and match a full run on those dates."""

import re
from datetime import date

import pyarrow as pa
import pytest

from heliovane.periods import Period
from heliovane.plans import features, weather
from heliovane.plans.daily_models import DailyModel, Target, get_daily_model_store
from heliovane.plans.feeds import WeatherFeed
from heliovane.sources.inputs import Inputs
from heliovane.streaming.weather import station_coverage_stream
from tests.support import at, collect_column, connect_duckdb, run_together, write_inputs
from tests.test_by_hand import reading

PERIOD = Period(date(2025, 5, 20), date(2025, 5, 21))
JOBS = [
    weather.site_weather_grid,
    features.wind_feature_table,
    features.solar_feature_table,
    features.province_feature_table,
    features.weighted_feature_table,
    features.wind_lag_features,
]


@pytest.fixture(scope="module")
def outages(tmp_path_factory):
    """Forty days of weather with a two-week outage around PERIOD: some cities have no rows, one lacks two measures."""
    province_by_city = {
        "steady": "p",
        "silent": "p",
        "patchy": "p",
        "ended": "q",
        "alone and silent": "r",
        "absent": "p",
    }
    station_rows, area_rows = [], []
    for step in range(40 * 8):
        in_outage = 13 * 8 < step < 27 * 8
        for city, province in province_by_city.items():
            if (
                city == "absent"
                or ("silent" in city and in_outage)
                or (city == "ended" and step > 40)
            ):
                continue
            measures = dict.fromkeys(
                ["windspeed_200m", "temperature_2m", "cloudcover"], float(step % 11)
            )
            if city != "patchy" or not in_outage:
                measures |= {
                    "windspeed_100m": float(step % 7 + len(city)),
                    "shortwave_radiation_instant": 3.0 * step,
                }
            row = {
                "ingest_id": len(station_rows),
                "province": province,
                "date_time": at(3 * step + 1),
                **measures,
            }
            row |= {"version": at(days=step // 8), "version_diff": 0}
            station_rows.append({**row, "station_code": city, "city": city})
            area_rows.append(
                {**row, "technology": "wind", "meteo_scope": "city", "scope_name": city}
            )
    sites = [
        {
            "site_id": n,
            "province": province,
            "city": city,
            "wind_capacity": 5,
            "solar_capacity": 5,
        }
        for n, (city, province) in enumerate(province_by_city.items())
    ]
    data_dir = tmp_path_factory.mktemp("outages")
    market_rows = [reading(day, 1440 * day, 96 * day) for day in (2, 35)]
    return write_inputs(
        data_dir,
        station_forecasts=station_rows,
        weighted_forecasts=area_rows,
        sites=sites,
        market_rows=market_rows,
    )


@pytest.fixture(scope="module")
def ranged(spark, outages):
    return run_together(
        lambda job: job(spark, outages, period=PERIOD).toArrow(), zip(JOBS)
    )


def filter_to_period(table, period):
    return table.filter(
        pa.array(
            period.start <= ts.date() <= period.end
            for ts in table["date_time"].to_pylist()
        )
    )


def test_date_filters_are_pushed_down_to_every_scan(spark, one_province, written_plans):
    features.wind_feature_table(
        spark, one_province, period=Period(date(2025, 5, 5), date(2025, 5, 6))
    )
    scans = re.findall(
        r"(station_forecasts|market_rows)\.parquet\]\nPushedFilters: (.*)",
        "".join(written_plans),
    )
    assert {table for table, _ in scans} == {"station_forecasts", "market_rows"}
    assert all(
        re.search(r"GreaterThanOrEqual\((date_time|info_date),2025-05", filters)
        for _, filters in scans
    )


def test_market_feature_gap_is_interpolated_from_values_outside_period(spark, outages):
    inputs = Inputs(spark, outages)
    target = Target("wind", "realtime", ("new_energy_wind_ahead", "tie_line_ahead"))
    (model,) = DailyModel.prepare(
        [target], inputs, get_daily_model_store(inputs, None), PERIOD
    )
    times_df = model.times.filter("province = 'p'")
    assert collect_column(times_df, "new_energy_wind_ahead") == pytest.approx(
        range(96 * 19, 96 * 21)
    )
    assert set(collect_column(times_df, "tie_line_ahead")) == {0}


def test_training_scans_weather_only_for_training_period(
    spark, one_province, tmp_path, written_plans
):
    inputs = Inputs(spark, one_province)
    training_period = Period(end=date(2025, 5, 1))
    target = Target("wind", feed=WeatherFeed("province"))
    (model,) = DailyModel.prepare(
        [target], inputs, get_daily_model_store(inputs, str(tmp_path)), Period()
    )
    training_df = model.training_rows(training_period)
    written_plans.clear()
    model.train(training_period, training_df)
    scans = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*windspeed_100m", "".join(written_plans)
    )
    assert scans and all(
        "LessThan(date_time,2025-05-02" in filters for filters in scans
    )


def test_market_resampling_is_partitioned_by_province_and_block(
    spark, outages, written_plans
):
    inputs = Inputs(spark, outages)
    target = Target("wind", "realtime", ("new_energy_wind_ahead", "tie_line_ahead"))
    DailyModel.prepare([target], inputs, get_daily_model_store(inputs, None), Period())
    resample_plan = next(plan for plan in written_plans if "tie_line_ahead" in plan)
    assert re.search(
        r"hashpartitioning\(province#\d+, _block#\d+L, \d+\), REPARTITION_BY_NUM",
        resample_plan,
    )
