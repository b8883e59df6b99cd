"""Tests that forecasts sharing inputs process each raw table once and get the same data as standalone runs."""

from datetime import date, datetime, timedelta

import pytest

from heliovane.operators import profiles
from heliovane.periods import Period
from heliovane.plans import publishing, shared
from heliovane.sources.inputs import Inputs
from tests.support import assert_same_rows, make_df


def test_submission_scans_market_and_long_range_feeds_once(
    spark, awkward, tmp_path, written_plans
):
    dirs = {"out_dir": str(tmp_path / "out"), "model_dir": str(tmp_path / "models")}
    submission_df = publishing.own_forecast_submission(
        spark, awkward, tasks=["ten_days", "month"], **dirs
    )
    assert "ten_days" in {
        row.task_name for row in submission_df.select("task_name").distinct().collect()
    }
    assert [
        sum(column in plan for plan in written_plans)
        for column in ("record_id", "ingest_id")
    ] == [1, 1]


def test_shared_inputs_match_standalone_inputs(spark, awkward):
    standalone_inputs = Inputs(spark, awkward)
    period = Period(date(2025, 4, 20), date(2025, 5, 5))
    shared_inputs = shared.share(standalone_inputs, [profiles.TEN_DAYS, profiles.MONTH])
    for read_table in (
        lambda inputs: shared.labels(inputs, ["wind"], "ahead", period),
        lambda inputs: shared.materialize_typical_days(
            inputs, profiles.TEN_DAYS, Period(end=period.end)
        ),
    ):
        expected = read_table(standalone_inputs).toArrow()
        assert len(expected)
        assert_same_rows(read_table(shared_inputs).toArrow(), expected)


@pytest.mark.parametrize("horizon", [profiles.TEN_DAYS, profiles.MONTH])
def test_window_means_aggregate_full_window_and_known_period(spark, horizon):
    timestamps = [datetime(2025, 1, 1, 12) + timedelta(days=day) for day in range(120)]
    versions = [ts.replace(hour=8) for ts in timestamps[:70:3]]
    known_period = Period(end=date(2025, 2, 20))
    label_rows = [
        ("p", "wind", ts, float(day * day)) for day, ts in enumerate(timestamps)
    ]
    labels_df = make_df(
        spark,
        label_rows,
        "province STRING, technology STRING, date_time TIMESTAMP_NTZ, power DOUBLE",
    )
    versions_df = make_df(
        spark,
        [("p", version) for version in versions],
        "province STRING, version TIMESTAMP_NTZ",
    )
    means = (
        profiles.window_means(versions_df, labels_df, horizon, known_period)
        .orderBy("version")
        .collect()
    )
    for version, row in zip(versions, means, strict=True):
        window_power = {
            ts: power
            for *_, ts, power in label_rows
            if horizon.offset <= ts - version < horizon.reach()
        }
        known_power = [
            power for ts, power in window_power.items() if ts.date() <= known_period.end
        ]
        assert (row.date_time, row.n_days, row.known_days) == (
            min(window_power),
            len(window_power),
            len(known_power),
        )
        assert row.actual == sum(window_power.values()) / len(window_power)
        assert row.known_actual == (
            sum(known_power) / len(known_power) if known_power else None
        )
