"""Tests for sparse station vectors and custom models trained on them. All readings are synthetic."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression

from heliovane.models.estimators import CustomModel
from heliovane.models.station_estimators import StationModel
from heliovane.models.store import FeatureMismatchError, ModelStore
from heliovane.operators.station_vectors import (
    build_station_vectors,
    build_vector_layout,
)
from heliovane.plans.daily import daily_job, station_vector_forecast
from tests.support import (
    CUTOFF,
    at,
    collect_column,
    run_reference_sql,
    error_ratio,
    frame,
    inputs_with_altered_future_labels,
    make_df,
    run_together,
)

PROVINCE_TIME_KEY = ["province", "date_time"]
READING_SCHEMA = "province STRING, station_code STRING, date_time TIMESTAMP_NTZ, speed DOUBLE, gust DOUBLE"
LABEL_SCHEMA = "province STRING, date_time TIMESTAMP_NTZ, power DOUBLE, weight DOUBLE"


@pytest.fixture(scope="module")
def least_squares(spark):
    return StationModel(LinearRegression(), ["speed"])


@pytest.fixture(scope="module")
def network(spark):
    """Build labels and readings for two provinces with three stations each.

    Each province's power is proportional to a single station's wind speed. The last ten hours are held out.
    """
    speeds = np.random.default_rng(0).uniform(2, 12, (2, 3, 40))
    label_params = {"a": (0, 0, 10), "b": (1, 2, 700)}
    readings = [
        ("ab"[p], str(code), at(hour), speed, None)
        for (p, code, hour), speed in np.ndenumerate(speeds)
    ]
    labels = [
        (province, at(hour), scale * speed, float(hour < 30))
        for province, (p, code, scale) in label_params.items()
        for hour, speed in enumerate(speeds[p, code])
    ]
    return make_df(spark, labels, LABEL_SCHEMA), make_df(
        spark, readings, READING_SCHEMA
    )


def test_vectors_match_mean_centered_pivot(spark):
    session = spark.newSession()
    rng = np.random.default_rng(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings = [
        (
            province,
            str(code),
            at(hour),
            rng.normal(),
            rng.normal() if code % 7 and hour else None,
        )
        for province, n_stations in (("big", 300), ("a", 2), ("c", 1))
        for code in range(n_stations)
        for hour in range(4)
    ]
    weather = make_df(session, readings, READING_SCHEMA)
    measures = ["gust", "speed"]
    actual = (
        build_station_vectors(weather, build_vector_layout(weather, measures), measures)
        .orderBy(*PROVINCE_TIME_KEY)
        .collect()
    )

    wide = frame(weather).assign(owner=lambda pdf: pdf.province)
    wide = wide.pivot(
        index=PROVINCE_TIME_KEY, columns=["owner", "station_code"], values=measures
    )
    wide = wide.reorder_levels([1, 2, 0], axis=1).sort_index(axis=1)
    assert [(row.province, row.date_time) for row in actual] == list(wide.index)
    assert [len(row.station_vector.indices) for row in actual] == wide.count(
        axis=1
    ).tolist()
    dense_vectors = [row.station_vector.toArray() for row in actual]
    np.testing.assert_allclose(dense_vectors, (wide - wide.mean()).fillna(0), atol=1e-7)


def test_vector_layout_is_stable_when_stations_are_added_or_removed(spark):
    initial_rows = [("p", "1", at(0), 1.0, 10.0), ("p", "2", at(0), 2.0, 20.0)]
    new_rows = [
        ("p", "0", at(1), 9.0, 9.0),
        ("p", "2", at(1), 5.0, None),
        ("new", "1", at(1), 9.0, 9.0),
    ]
    measures = ["speed", "gust"]
    layout = build_vector_layout(make_df(spark, initial_rows, READING_SCHEMA), measures)
    vectors = build_station_vectors(
        make_df(spark, new_rows, READING_SCHEMA), layout, measures
    )
    assert vectors.collect() == [("p", at(1), SparseVector(4, {2: 3.0}))]


def test_reloaded_model_captures_station_signal_lost_by_averaging(
    spark, network, least_squares, tmp_path
):
    labels, weather = network
    store = ModelStore(spark, str(tmp_path))
    store.save("own", least_squares.features, least_squares.fit(labels, weather).model)
    predictions = least_squares.predict(
        store.load("own", ["speed"]).parts(), labels, weather
    )
    assert collect_column(
        predictions, "predicted", *PROVINCE_TIME_KEY
    ) == pytest.approx(collect_column(labels, "power", *PROVINCE_TIME_KEY))

    weather_means = (
        weather.groupBy(*PROVINCE_TIME_KEY)
        .avg("speed")
        .toDF(*PROVINCE_TIME_KEY, "speed")
    )
    baseline_fit = CustomModel(LinearRegression(), ["speed"]).fit(labels, weather_means)
    assert frame(baseline_fit.in_sample).eval("abs(predicted / power - 1)").mean() > 0.1
    with pytest.raises(FeatureMismatchError):
        least_squares.predict(baseline_fit.model, labels, weather)


def test_returns_no_predictions_without_training_samples(network, least_squares):
    labels, weather = network
    model, in_sample = least_squares.fit(labels.where("weight = 0"), weather)
    assert (
        in_sample.isEmpty() and least_squares.predict(model, labels, weather).isEmpty()
    )


def test_rejects_invalid_model_configurations(spark, network, least_squares, tmp_path):
    with pytest.raises(ValueError, match="need 6 entries"):
        replace(least_squares, max_width=5).fit(*network)
    with pytest.raises(FeatureMismatchError):
        replace(least_squares, features=["hour_sin"]).fit(*network)
    with pytest.raises(ValueError, match="station scope"):
        daily_job(spark, str(tmp_path), model=least_squares, scope="city")


def test_forecast_covers_common_timestamps_accurately_without_label_leakage(
    spark, four_provinces, tmp_path
):
    inputs = {
        "given": four_provinces,
        "other": inputs_with_altered_future_labels(
            spark, four_provinces, tmp_path, "ahead"
        ),
    }

    def run_forecast(name):
        return frame(
            station_vector_forecast(
                spark, inputs[name], model_dir=str(tmp_path / name)
            ),
            *PROVINCE_TIME_KEY
        )

    forecast, altered_forecast = (
        future.result() for future in run_together(run_forecast, zip(inputs)).values()
    )
    reference = (
        run_reference_sql("station_feature_table", four_provinces)
        .to_pandas()
        .eval("power = wind_power")
    )
    expected = reference.query("date_time >= '2025-05-04'").sort_values(
        PROVINCE_TIME_KEY
    )
    assert (
        forecast[PROVINCE_TIME_KEY].values.tolist()
        == expected[PROVINCE_TIME_KEY].values.tolist()
    )
    assert (
        error_ratio(
            forecast, reference[reference.date_time < CUTOFF].query("power >= 50")
        )
        < 0.5
    )
    np.testing.assert_allclose(
        altered_forecast.predicted, forecast.predicted, atol=0.01
    )
