"""Tests for the wide station feature table and the station-scope daily job.

Expected table values are computed by hand. All readings are synthetic.
"""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from heliovane.models.store import FeatureMismatchError
from heliovane.operators.stations import build_station_index
from heliovane.periods import Period
from heliovane.plans.daily import station_weather_forecast
from heliovane.plans.stations import station_feature_table
from heliovane.runs import read_run_records
from heliovane.sources.tables import Table
from tests.support import (
    CUTOFF,
    add_parquet_file,
    altered,
    at,
    run_reference_sql,
    error_ratio,
    frame,
    inputs_with_altered_future_labels,
    run_together,
    write_inputs,
)

KEY = ["technology", "province", "date_time"]


def reading(station_code, hours, speed, radiation=None, **overrides):
    keys = {
        "station_code": station_code,
        "province": "p",
        "city": "c",
        "date_time": at(hours),
    }
    measures = {
        "windspeed_100m": speed,
        "shortwave_radiation_instant": radiation,
        "humidity": 140.0,
    }
    return {
        "ingest_id": 1,
        **keys,
        "version": at(-16),
        "version_diff": 1,
        **measures,
        **overrides,
    }


@pytest.fixture
def small(tmp_path):
    rows = [
        reading("9", hours, 9.0, radiation)
        for hours, radiation in ((0, None), (1, 10), (2, None), (400, None))
    ]
    rows += [
        reading("9", 900, 40.0, 40),
        reading("10", 0, -999.0),
        reading("10", 1, 1.0, -5),
    ]
    rows += [
        reading("10", 2, 2.0, version=at(-4)),
        reading("10", 400, 4.0),
        reading("10", 900, 5.0, version_diff=None),
    ]
    rows += [reading("rare", hours, 7.0) for hours in (0, 1)] + [
        reading("outside", n, 1.0, city="x") for n in range(9)
    ]
    return write_inputs(
        tmp_path / "in",
        station_forecasts=rows,
        sites=[{"site_id": 1, "province": "p", "city": "c"}],
    )


def cells(df):
    sorted_df = df.orderBy("date_time").select(
        "date_time", "stations", "windspeed_100m", "shortwave_radiation_instant"
    )
    return [tuple(row) for row in sorted_df.collect()]


def test_regularly_reporting_stations_are_pivoted_on_common_timestamps(spark, small):
    features_df = station_feature_table(spark, small)
    assert cells(features_df) == [
        (at(0), ["10", "9"], [None, 9], [0, 0]),
        (at(1), ["10", "9"], [1, 9], [0, 10]),
        (at(400), ["10", "9"], [4, 9], [0, 30]),
    ]
    assert features_df.first().humidity == [100, 100]
    one_day = Period(at(400).date(), at(400).date())
    assert (
        cells(station_feature_table(spark, small, period=one_day))
        == cells(features_df)[-1:]
    )


def test_accepts_large_station_list_and_reuses_saved_order(spark, small, tmp_path):
    out_dir = str(tmp_path / "out")
    station_codes = ["rare", "9", "9", *(f"absent {n}" for n in range(50_000))]
    expected = [
        (at(0), ["9", "rare"], [9, 7], [0, 0]),
        (at(1), ["9", "rare"], [9, 7], [10, 0]),
    ]
    assert (
        cells(
            station_feature_table(spark, small, stations=station_codes, out_dir=out_dir)
        )
        == expected
    )
    assert read_run_records(spark, out_dir)[0]["figures"] == {"silent_stations": 50_000}
    assert sorted(Table(spark, f"{out_dir}/station_order").read().collect()) == [
        ("p", "9", 0, 2),
        ("p", "rare", 1, 2),
    ]

    add_parquet_file(tmp_path / "in", "station_forecasts", [reading("rare", 2, 8.0)])
    updated_df = station_feature_table(
        spark, small, saved_stations=True, out_dir=out_dir
    )
    assert cells(updated_df) == [*expected, (at(2), ["9", "rare"], [9, 8], [20, 0])]


def test_station_index_is_contiguous_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stations_df = session.range(3000).selectExpr(
        "IF(id < 2900, 'big', 'a') AS province", "string(id) AS station_code"
    )
    for _, group in frame(build_station_index(stations_df), "station_code").groupby(
        "province"
    ):
        assert group.slot.tolist() == list(range(len(group))) and set(
            group.n_stations
        ) == {len(group)}


@pytest.fixture(scope="module")
def runs(spark, four_provinces, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("stations")
    first_station = run_reference_sql("station_feature_table", four_provinces)[
        "stations"
    ][0].as_py()[0]
    missing_station_inputs = altered(
        spark,
        four_provinces,
        base_dir,
        "station_forecasts",
        lambda df: df.where(df.station_code != first_station),
    )
    wind_options = {"technology": "wind"}
    predict_options = {
        "technology": "wind",
        "mode": "predict",
        "model_dir": f"{base_dir}/both",
    }
    cases = {
        "both": (four_provinces, {}),
        "other future": (
            inputs_with_altered_future_labels(spark, four_provinces, base_dir, "ahead"),
            wind_options,
        ),
        "listed": (
            four_provinces,
            {**wind_options, "wind_stations": [first_station, "absent"]},
        ),
        "saved": (
            four_provinces,
            {**predict_options, "forecast_days": (date(2025, 5, 12), None)},
        ),
        "other list": (
            four_provinces,
            {**predict_options, "wind_stations": [first_station]},
        ),
        "lost station": (missing_station_inputs, predict_options),
    }

    def run_forecast(name):
        inputs, options = cases[name]
        dirs = {"model_dir": f"{base_dir}/{name}", "out_dir": f"{base_dir}/{name}/out"}
        forecast = frame(
            station_weather_forecast(spark, inputs, **{**dirs, **options}), *KEY[1:]
        )
        return forecast, read_run_records(spark, dirs["out_dir"])[0]["figures"]

    batches = (
        run_together(run_forecast, zip(names))
        for names in (list(cases)[:3], list(cases)[3:])
    )
    return {name: future for batch in batches for (name,), future in batch.items()}


@pytest.mark.parametrize(("technology", "bound"), [("wind", 0.5), ("solar", 0.3)])
def test_forecast_covers_common_timestamps_within_error_bound(
    runs, four_provinces, technology, bound
):
    reference = (
        run_reference_sql("station_feature_table", four_provinces)
        .to_pandas()
        .eval(f"power = {technology}_power")
    )
    forecast = runs["both"].result()[0].query("technology == @technology")
    expected = reference.query("date_time >= '2025-05-04'").sort_values(KEY[1:])
    assert (
        forecast[[*KEY[1:], "version"]].values.tolist()
        == expected[[*KEY[1:], "version"]].values.tolist()
    )
    np.testing.assert_allclose(forecast.actual, expected.power)
    assert np.isfinite(forecast.predicted).all()
    assert (
        error_ratio(
            forecast, reference[reference.date_time < CUTOFF].query("power >= 50")
        )
        < bound
    )


def test_future_labels_do_not_leak_and_saved_model_reproduces_forecast(runs):
    wind_forecast = (
        runs["both"]
        .result()[0]
        .query("technology == 'wind'")
        .drop(columns="technology")
    )
    np.testing.assert_allclose(
        runs["other future"].result()[0].predicted, wind_forecast.predicted, atol=1e-5
    )
    forecast, metrics = runs["saved"].result()
    assert metrics["trained"] is False
    expected = wind_forecast.query("date_time >= '2025-05-12'").reset_index(drop=True)
    pd.testing.assert_frame_equal(forecast.drop(columns="smoothed"), expected)


def test_station_list_filters_stations_and_counts_those_without_data(runs):
    forecast, metrics = runs["listed"].result()
    assert forecast.province.nunique() == 1 and metrics["silent_stations"] == 1


@pytest.mark.parametrize("name", ["other list", "lost station"])
def test_raises_when_stations_differ_from_saved_model(runs, name):
    with pytest.raises(FeatureMismatchError, match="station_code"):
        runs[name].result()
