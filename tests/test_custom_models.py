"""Test user-defined models in the daily job."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import PolynomialExpansion
from pyspark.ml.param.shared import HasThreshold
from pyspark.ml.regression import LinearRegression
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from heliovane import cli
from heliovane.models.estimators import CustomModel
from heliovane.models.store import FeatureMismatchError, ModelStore
from heliovane.plans.daily import custom_model_forecast, least_squares_wind_model
from heliovane.runs import read_run_records
from tests.support import at, collect_column, frame, make_df

PROVINCE_TIME_KEY = ["province", "date_time"]
WIND_SPEED_COLUMNS = ["windspeed_100m", "windspeed_200m"]


class ConstantModel(Model, HasThreshold, DefaultParamsReadable, DefaultParamsWritable):
    """A pure-Python model that predicts a constant value."""

    def _transform(self, dataset):
        return dataset.withColumn("prediction", F.lit(self.getThreshold()))


class MaxLabelEstimator(Estimator):
    def _fit(self, dataset):
        model = ConstantModel()
        model.set(model.threshold, dataset.agg(F.max("label")).first()[0])
        return model


class FailingEstimator(Estimator):
    def _fit(self, dataset):
        raise AssertionError("The saved model should have been used.")


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def forecast(spark, awkward, model_dir):
    return frame(
        custom_model_forecast(spark, awkward, model_dir=model_dir), *PROVINCE_TIME_KEY
    )


def test_predict_mode_skips_fit_and_rejects_feature_mismatch(
    spark, awkward, forecast, model_dir, tmp_path
):
    model = replace(least_squares_wind_model(), estimator=FailingEstimator())
    options = {"mode": "predict", "model_dir": model_dir, "out_dir": str(tmp_path)}
    predictions_df = custom_model_forecast(spark, awkward, model=model, **options)
    pd.testing.assert_frame_equal(frame(predictions_df, *PROVINCE_TIME_KEY), forecast)
    with pytest.raises(FeatureMismatchError):
        custom_model_forecast(
            spark,
            awkward,
            model=replace(model, features=model.features[::-1]),
            **options
        )
    assert [record["status"] for record in read_run_records(spark, str(tmp_path))] == [
        "succeeded",
        "failed",
    ]


@pytest.mark.parametrize("kind", ["pipeline", "python"])
def test_custom_estimator_predicts_after_save_and_load(spark, tmp_path, kind):
    rows = [
        (name, at(n), scale * n**2.0, 1.0, float(n))
        for name, scale in (("a", 1), ("b", 50))
        for n in range(1, 9)
    ]
    df = make_df(
        spark,
        rows,
        "province STRING, date_time TIMESTAMP_NTZ, power DOUBLE, weight DOUBLE, speed DOUBLE",
    )
    labels_df = df.drop("speed")
    features_df = df.select(*PROVINCE_TIME_KEY, "speed")
    stages = [
        PolynomialExpansion(inputCol="features", outputCol="terms"),
        LinearRegression(featuresCol="terms"),
    ]
    model = CustomModel(
        Pipeline(stages=stages) if kind == "pipeline" else MaxLabelEstimator(),
        ["speed"],
    )

    store = ModelStore(spark, str(tmp_path))
    store.save(
        "own",
        model.features,
        model.fit(labels_df, features_df).model,
        forecaster=model.describe(),
    )
    reloaded = store.load("own", ["speed"]).parts()
    expected = [row[2] for row in rows] if kind == "pipeline" else [64] * 8 + [3200] * 8
    assert collect_column(
        model.predict(reloaded, labels_df, features_df), "predicted", *PROVINCE_TIME_KEY
    ) == pytest.approx(expected)
    with pytest.raises(FeatureMismatchError):
        model.predict(reloaded, labels_df, features_df.drop("speed"))


def test_rejects_invalid_custom_model_arguments(spark):
    with pytest.raises(TypeError):
        CustomModel(sum, ["hour_sin"])
    for features, name in (
        ([], "own"),
        (["hour_sin"] * 2, "own"),
        (["hour_sin"], "../own"),
    ):
        with pytest.raises(ValueError):
            CustomModel(MaxLabelEstimator(), features, name)


def test_cli_loads_custom_model_by_import_path(spark):
    assert (
        cli.load_custom_model("heliovane.plans.daily:least_squares_wind_model").name
        == "least_squares"
    )
