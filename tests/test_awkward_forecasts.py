"""Tests for the forecasting jobs on the edge-case dataset, where most provinces have incomplete data."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliovane.models import wind
from heliovane.models.trees import REGRESSION_DEFAULTS
from heliovane.operators.features import WIND_MEASURES, wind_features
from heliovane.periods import Period
from heliovane.plans import boosting, daily, longterm
from heliovane.plans.daily_models import DAY_AHEAD_WIND, get_daily_model_store
from heliovane.plans.datasets import SiteWeather
from heliovane.runs import read_run_records
from heliovane.session import materialize
from heliovane.sources.inputs import Inputs
from tests.support import frame, run_together

PROVINCE_TIME_KEY = ["province", "date_time"]
HOLDOUT_JOBS = [
    boosting.boosted_tree_forecast,
    daily.daily_tree_forecast,
    daily.daily_solar_forecast,
    daily.realtime_wind_forecast,
    daily.province_weather_forecast,
    daily.station_weather_forecast,
]


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def broken_search(spark, data, model_dir):
    invalid_search_space = [replace(REGRESSION_DEFAULTS, max_depth=-1)]
    return boosting.model_tuning(
        spark, data, out_dir=f"{model_dir}/search", search_space=invalid_search_space
    )


@pytest.fixture(scope="module")
def result(spark, awkward, model_dir):
    def run_job(job):
        return frame(
            job(spark, awkward, model_dir=model_dir),
            *([] if job is broken_search else PROVINCE_TIME_KEY),
        )

    futures = run_together(
        run_job,
        zip(
            [
                broken_search,
                *HOLDOUT_JOBS,
                daily.daily_wind_training,
                longterm.ten_day_forecast,
            ]
        ),
    )
    return lambda job: futures[job,].result()


@pytest.mark.parametrize("job", HOLDOUT_JOBS)
def test_predictions_are_finite_non_negative_and_beat_mean_baseline(result, job):
    predictions = result(job)
    assert (
        np.isfinite(predictions.predicted).all() and (predictions.predicted >= 0).all()
    )
    assert (predictions.predicted - predictions.actual).abs().mean() < 0.5 * (
        predictions.actual - predictions.actual.mean()
    ).abs().mean()


def test_long_term_prediction_is_null_for_province_without_historical_labels(result):
    predictions = result(longterm.ten_day_forecast)
    assert set(predictions.province) == {"Brief", "Windy"}
    for column in ("wind_pred", "solar_pred"):
        assert predictions[column].isna().equals(predictions.province == "Brief")


def test_tuning_falls_back_to_defaults_when_trials_fail(spark, result, model_dir):
    summary = result(broken_search)
    assert summary.n_candidates.tolist() == [1, 1] and summary.best_score.equals(
        summary.default_score
    )
    (record,) = read_run_records(spark, f"{model_dir}/search")
    assert record["figures"] == {"wind_failed_trials": [1], "solar_failed_trials": [1]}


@pytest.fixture(scope="module")
def model(spark, awkward, result, model_dir):
    return (
        get_daily_model_store(Inputs(spark, awkward), model_dir)
        .load(DAY_AHEAD_WIND.model_name, wind.FEATURES)
        .tables()
    )


@pytest.fixture(scope="module")
def grid(spark, awkward):
    """Return one day of the 15-minute weather grid, before feature engineering."""
    weather = SiteWeather.read(
        Inputs(spark, awkward),
        WIND_MEASURES,
        Period(date(2025, 4, 12), date(2025, 4, 12)),
    )
    return materialize(weather.grid(sites=weather.sites).filter("province = 'Windy'"))


def predicted(model, features):
    return frame(
        wind.predict(model, features.select(*PROVINCE_TIME_KEY).distinct(), features),
        "date_time",
    ).predicted.to_numpy()


def test_model_extrapolates_beyond_max_training_wind_speed(model, grid):
    pred_at_40, pred_at_50 = (
        predicted(model, wind_features(grid.withColumn("windspeed_100m", F.lit(speed))))
        for speed in (40.0, 50.0)
    )
    assert np.abs(pred_at_50 - pred_at_40).min() > 1
