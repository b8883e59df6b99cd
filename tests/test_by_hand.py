"""Test jobs on small input tables against manually calculated results."""

import math
from decimal import Decimal

import pytest

from heliovane.jobs import discover_jobs
from tests.support import at, run_together, write_inputs


def station(ingest_id, station_code, hours, speed, lead=0, revised=0):
    version_fields = {
        "version": at(days=-lead),
        "version_diff": lead,
        "update_time": at(revised),
    }
    location = {"station_code": station_code, "province": "p", "city": "c"}
    return {
        "ingest_id": ingest_id,
        **location,
        "date_time": at(hours),
        **version_fields,
        "windspeed_100m": speed,
    }


def area(ingest_id, hours, speed, precipitation):
    scope = {
        "province": "p",
        "technology": "wind",
        "meteo_scope": "city",
        "scope_name": "c",
    }
    measures = {"windspeed_100m": speed, "total_precipitation": precipitation}
    return {
        "ingest_id": ingest_id,
        **scope,
        "date_time": at(hours),
        "version": at(),
        **measures,
    }


def reading(record_id, minutes, value):
    series_key = {
        "province": "p",
        "metric": "new_energy_wind",
        "trade_type": "ahead",
        "area": "汇总",
    }
    timestamp = at(minutes=minutes)
    time_fields = {
        "info_date": f"{timestamp:%Y-%m-%d}",
        "info_time": f"{timestamp:%H:%M}",
    }
    return {
        "record_id": record_id,
        **series_key,
        **time_fields,
        "value": Decimal(value),
    }


def forecast(minutes, wind_power, **extra_fields):
    key = {"province": "p", "date_time": at(minutes=minutes), "version": at(days=-1)}
    return {**key, "new_energy_wind_pred": wind_power, **extra_fields}


TABLES = {
    "sites": [{"site_id": 1, "province": "p", "city": "c", "wind_capacity": 1}],
    # At 00:00, the latest version is 6 for station a and 2 for b. At 01:00, a's latest revision is 16 and b is missing.
    "station_forecasts": [
        station(1, "a", 0, 6.0),
        station(2, "a", 0, 9.0, lead=1, revised=5),
        station(3, "b", 0, 2.0),
        station(4, "a", 1, 16.0, revised=2),
        station(5, "a", 1, 30.0, revised=1),
        station(6, "b", 1, -999.0),
    ],
    # The second row revises the first, and the fourth was issued in the evening.
    "extended_forecasts": [
        {
            **station(n, "a", 24 * lead, float(n), lead, revised),
            "version": at(issue_hour),
        }
        for n, (lead, revised, issue_hour) in enumerate(
            [(6, 1, 8), (6, 2, 8), (2, 0, 8), (2, 0, 20)]
        )
    ],
    "weighted_forecasts": [area(1, 0, 2.0, 1.0), area(2, 1, 10.0, 3.5)],
    # Capacity has doubled since these readings, so the labels are rescaled to 2000, 4000 and 12000.
    "market_rows": [reading(1, 15, 1000), reading(2, 30, 2000), reading(3, 45, 6000)],
    "monthly_capacity": [
        {
            "province": "p",
            "technology": "wind",
            "year": 2025,
            "month": month,
            "capacity": capacity,
        }
        for month, capacity in ((5, 10_000.0), (6, 20_000.0), (7, 0.0))
    ],
    # The forecast errors are +1000, -1000 and -3000.
    "power_forecasts": [
        forecast(15, 3000.0),
        forecast(30, 3000.0),
        forecast(45, 9000.0),
    ],
    "forecast_changes": [
        forecast(15, 1.0, seq=3, op="upsert"),
        forecast(15, None, seq=1, op="delete"),
        forecast(30, None, seq=2, op="delete"),
        forecast(45, None, seq=4, op="upsert"),
    ],
    "offshore_wind": [
        {
            "ingest_id": hours,
            "key_id": 1,
            "date_time": at(hours),
            "windspeed_100": speed,
        }
        for hours, speed in ((0, None), (1, 3.0), (2, None), (9, 5.0), (10, None))
    ],
}

# Job name -> (expressions to select, expected rows in sorted order).
EXPECTED = {
    "site_weather_mean": (
        "hour(date_time), n_stations, windspeed_100m",
        [(0, 2, 4), (1, 2, 8)],
    ),
    "province_weather_mean": ("hour(date_time), windspeed_100m", [(0, 4), (1, 16)]),
    "site_weather_by_lead": (
        "hour(date_time), version_diff, windspeed_100m",
        [(0, 0, 4), (0, 1, 9), (1, 0, 8)],
    ),
    "forecast_by_lead": (
        "ingest_id, version_diff, windspeed_100m",
        [(1, 0, 6), (2, 1, 9), (3, 0, 2), (4, 0, 16), (6, 0, None)],
    ),
    "forecast_by_issue": ("windspeed_100m, ten_day", [(1, True), (2, False)]),
    "multi_scope_weather": (
        "station_code, hour(date_time), station_wind, city_wind, province_wind",
        [
            ("a", 0, 6, 4, 4),
            ("a", 1, 16, 8, 16),
            ("b", 0, 2, 4, 4),
            ("b", 1, None, 8, 16),
        ],
    ),
    "site_weather_wide": (
        "size(cities), cities[0], windspeed_100m[0]",
        [(1, "c", 4), (1, "c", 8)],
    ),
    "station_coverage": (
        "station_code, hour(first_time), hour(last_time), n_rows",
        [("a", 0, 1, 4), ("b", 0, 1, 2)],
    ),
    "node_feature_vectors": (
        "size(features), features[0], features[1], features[12]",
        [(13, 4 + slot, 0, slot) for slot in range(5)],
    ),
    # The Huber losses of 0.5, 0.5 and 2.5 million have weights 2, 1 and 3.
    "business_loss": (
        "huber_term, mape_term, amplitude_term, correlation_term",
        [(3e6, 1 / 3, (1 - (3 / 7) ** 0.5) ** 2, 1 - (27 / 28) ** 0.5)],
    ),
    "site_weather_grid": ("windspeed_100m", [(4,), (5,), (6,), (7,), (8,)]),
    "wind_feature_table": (
        "windspeed_100m, power",
        [(4, None), (5, 2000), (6, 4000), (7, 12000), (8, None)],
    ),
    "province_feature_table": (
        "time_idx, windspeed_100m, wind_power",
        [(0, 4, None), (1, 7, 2000), (2, 10, 4000), (3, 13, 12000), (4, 16, None)],
    ),
    "weighted_feature_table": (
        "windspeed_100m, power",
        [(2, None), (4, 2000), (6, 4000), (8, 12000), (10, None)],
    ),
    "weather_deaccumulation": ("precipitation_step, step_hours", [(1, None), (2.5, 1)]),
    "latest_capacity": ("capacity, month", [(20_000, 6)]),
    "power_labels": ("value, power", [(1000, 2000), (2000, 4000), (6000, 12000)]),
    "market_fault_flags": (
        "value, sudden_jump, frozen",
        [(1000, False, True), (2000, False, False), (6000, True, False)],
    ),
    "forecast_scorecard": (
        "accuracy, bias, mae, rmse, r2",
        [
            (
                1 - (1 / 2 + 1 / 4 + 1 / 4) / 3,
                -1000,
                5000 / 3,
                (11e6 / 3) ** 0.5,
                1 - 11 / 56,
            )
        ],
    ),
    "accuracy_by_lead": (
        "lead_days, n_rows, n_versions, business_accuracy",
        [(1, 3, 1, 2 / 3)],
    ),
    "daily_error_report": (
        "actual_mean, predicted_mean, actual_max, predicted_max",
        [(6000, 5000, 12000, 9000)],
    ),
    "forecast_change_replay": (
        "minute(date_time), new_energy_wind_pred, last_seq",
        [(15, 1, 3), (45, 9000, 4)],
    ),
    "offshore_gap_fill": (
        "hour(date_time), interpolated, filled",
        [(0, None, 3), (1, 3, 3), (2, 4, 4), (9, 5, 5), (10, 5, 5)],
    ),
    "offshore_cadence": (
        "n_times, cadence_seconds, n_at_cadence, max_gap_seconds",
        [(5, 3600, 3, 7 * 3600)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_inputs(tmp_path_factory.mktemp("by_hand"), **TABLES)
    jobs = discover_jobs()

    def run_job(name):
        return sorted(
            jobs[name](spark, data_dir)
            .selectExpr(*EXPECTED[name][0].split(", "))
            .collect()
        )

    return run_together(run_job, zip(EXPECTED))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_manually_calculated_results(results, name):
    assert [tuple(row) for row in results[name,].result()] == [
        pytest.approx(row) for row in EXPECTED[name][1]
    ]


@pytest.fixture(scope="module")
def steady_wind(tmp_path_factory):
    """Two days of 8 m/s wind at one site, a site without weather data, and the model 100 + 50 * (speed - 5) / 2."""
    feature = {
        "city": "c",
        "measure": "windspeed_100m",
        "x_mean": 5.0,
        "x_std": 2.0,
        "weights": [1.0] + [0.0] * 95,
    }
    model = {
        "model_id": 1,
        "province": "p",
        "saved_time": at(),
        "y_mean": 100.0,
        "y_std": 50.0,
        "features": [feature],
    }
    return write_inputs(
        tmp_path_factory.mktemp("steady_wind"),
        sites=[
            *TABLES["sites"],
            {"site_id": 2, "province": "p", "city": "d", "wind_capacity": 1},
        ],
        station_forecasts=[station(1, "a", 0, 8.0), station(2, "a", 48, 8.0)],
        market_rows=[reading(n, 15 * n, 500 + n) for n in range(150)],
        sequence_models=[model],
    )


def test_constant_speed_sensitivity_clips_at_zero_and_is_unchanged_at_mean(
    spark, steady_wind
):
    (row,) = discover_jobs()["feature_sensitivity"](spark, steady_wind).collect()
    assert (row.change_at_zero, row.change_at_mean) == pytest.approx((175, 0), rel=1e-5)


def test_power_curve_predicts_median_label_for_constant_wind(spark, steady_wind):
    rows = (
        discover_jobs()["power_curve_forecast"](spark, steady_wind)
        .orderBy("date_time")
        .collect()
    )
    assert [(row.predicted, row.smoothed) for row in rows] == [
        pytest.approx((574.5, 574.5))
    ] * 193
    assert [row.actual for row in rows] == [*range(500, 650), *[None] * 43]


def test_each_anomaly_rule_flags_its_injected_outlier(spark, tmp_path):
    # At 8 m/s the median is about 1075 MW, so the power curve bounds are roughly 307 to 3762 MW.
    wind = [
        reading(n, 15 * n, {20: 3900, 40: 200, 60: 4500, 70: 49}.get(n, 1000 + n))
        for n in range(150)
    ]
    solar = [(300, 80), (345, 40), (360, 200), (375, 3201), (390, 3100)]
    solar = [
        {**reading(1000 + minute, minute, value), "metric": "new_energy_solar"}
        for minute, value in solar
    ]
    weather = [
        {**station(hours, "a", hours, 8.0), "shortwave_radiation_instant": 300.0}
        for hours in (0, 48)
    ]
    sites = [{**TABLES["sites"][0], "solar_capacity": 1}]
    data_dir = write_inputs(
        tmp_path, sites=sites, station_forecasts=weather, market_rows=wind + solar
    )

    def get_flags_by_power(technology):
        rows = (
            discover_jobs()[f"{technology}_anomaly_flags"](spark, data_dir)
            .filter("anomaly")
            .drop("anomaly")
            .collect()
        )
        return {
            row.power: {name for name, value in row.asDict().items() if value is True}
            for row in rows
        }

    jump_flags = {4500: {"sudden_jump", "curve_high"}, 1061: {"sudden_jump"}}
    assert get_flags_by_power("wind") == {
        1000: {"frozen"},
        3900: {"curve_high"},
        200: {"curve_low"},
        **jump_flags,
    }
    assert get_flags_by_power("solar") == {80: {"solar_night"}, 3201: {"sudden_jump"}}
