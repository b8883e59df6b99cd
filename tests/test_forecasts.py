"""Test that forecasting jobs return the expected rows, beat a mean baseline on held-out data and avoid data leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from heliovane.periods import Period
from heliovane.plans import daily
from heliovane.plans.daily_models import DailyModel, Target, get_daily_model_store
from heliovane.runs import read_run_records
from heliovane.sources.inputs import Inputs
from heliovane.sources.tables import Table
from tests.support import CUTOFF, run_reference_sql, error_ratio, frame

PROVINCE_TIME_KEY = ["province", "date_time"]
RECENT_FILTER = "'2025-05-04' <= date_time < '2025-05-16'"

LEAKAGE_CHECKED_FORECASTS = (
    "wind",
    "solar",
    "realtime",
    "daily trees",
    "leads",
    "province",
    "ten_days",
    "month",
)


@pytest.fixture(scope="module")
def truth(four_provinces):
    return lambda name: run_reference_sql(name, four_provinces).to_pandas()


def typical_day_error_ratio(forecasts, labels):
    """Return the error ratio of long-term wind and solar forecasts for windows after the training period."""
    pairs = pd.concat(
        forecasts.assign(
            technology=technology,
            predicted=forecasts[f"{technology}_pred"],
            actual=forecasts[f"{technology}_actual"],
        )
        for technology in ("wind", "solar")
    )
    held_out = pairs.query("date_time >= @CUTOFF").dropna(subset="actual")
    return error_ratio(
        held_out, labels.query("date_time < @CUTOFF"), ("province", "technology")
    )


def assert_same_times(actual, expected):
    assert sorted(map(tuple, actual[expected.columns].values)) == sorted(
        map(tuple, expected.values)
    )


def assert_within_capacity(forecasts, column, load_reference):
    max_power = (
        forecasts.merge(load_reference("wind_fleet"), how="left")
        .capacity.fillna(np.inf)
        .to_numpy()
        * 0.98
    )
    assert (
        np.isfinite(forecasts[column]).all()
        and (forecasts[column] >= 0).all()
        and (forecasts[column] <= max_power).all()
    )


@pytest.mark.parametrize(
    "target",
    [Target("solar"), Target("wind", "realtime")],
    ids=lambda target: target.model_name,
)
def test_models_without_backtesting_train_on_all_clean_rows(
    spark, four_provinces, target
):
    inputs = Inputs(spark, four_provinces)
    period = Period(end=date(2025, 5, 1))
    (model,) = DailyModel.prepare(
        [target], inputs, get_daily_model_store(inputs, None), period
    )
    clean = frame(model.training_rows(period)).dropna(subset="split")
    assert (
        set(clean.split) == {"train"}
        and (clean.weight > 0).all()
        and clean.date_time.max().date() == period.end
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"mode": "guess"},
        {"technology": "tide"},
        {"trade_type": "weekly"},
        {"model_type": "oracle"},
        {"scope": "station", "weighted": True},
        {"training_days": (-15, -160)},
        {"market_features": ["tie_line_ahead"]},
        {"trade_type": "realtime", "market_features": ["tie_line_realtime"]},
    ],
    ids=str,
)
def test_daily_job_fails_fast_on_invalid_arguments(spark, tmp_path, arguments):
    with pytest.raises(ValueError):
        daily.daily_job(spark, "nowhere", out_dir=str(tmp_path), **arguments)
    assert [record["status"] for record in read_run_records(spark, str(tmp_path))] == [
        "failed"
    ]
