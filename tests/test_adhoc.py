"""Tests for ad hoc SQL queries on the cleaned time series."""

import pytest
from pyspark.errors import ParseException

from heliovane.plans.adhoc import adhoc_series_query
from tests.support import at, get_physical_plan

REFERENCE_QUERIES = {
    "market_series": "market_series_load",
    "power_labels": "power_labels",
    "station_weather": "latest_station_forecast",
    "site_weather": "site_weather_mean",
    "site_weather_grid": "site_weather_grid",
    "province_weather": "province_weather_mean",
    "forecast_pairs": "forecast_actual_pairs",
}


def test_parameterized_filters_are_pushed_down(spark, awkward):
    summary = adhoc_series_query(spark, awkward, parameters={"trade_type": "realtime"})
    assert "EqualTo(trade_type,realtime)" in get_physical_plan(summary)
    statement = "SELECT humidity FROM station_weather WHERE station_code = :code AND date_time >= :since;"
    plan = get_physical_plan(
        adhoc_series_query(
            spark,
            awkward,
            statement=statement,
            parameters={"code": "01", "since": at(2)},
        )
    )
    assert (
        "EqualTo(station_code,01)" in plan
        and "GreaterThanOrEqual(date_time,2025-05-01T02:00)" in plan
    )
    assert "windspeed" not in plan


# These SQL injection payloads are synthetic test data.
@pytest.mark.parametrize(
    "value",
    [
        "ahead' OR '1' = '1",
        "\\' OR true --",
        "a''b\\\\n :value",
        '汇总"; {x} ${user.home}',
    ],
)
def test_parameter_binding_prevents_sql_injection(spark, awkward, value):
    statement = "WITH own AS (SELECT * FROM market_series WHERE trade_type = :value) SELECT count(*), :value FROM own"
    result_df = adhoc_series_query(
        spark, awkward, statement=statement, parameters={"value": value}
    )
    assert result_df.collect() == [(0, value)]


def test_rejects_unknown_tables_missing_parameters_and_ddl(spark, awkward):
    with pytest.raises(
        ValueError, match="no table `market_rows`; the series are market_series"
    ):
        adhoc_series_query(spark, awkward, statement="SELECT * FROM market_rows")
    for parameters in ({}, {"other": 1}):
        with pytest.raises(ValueError, match="parameter area"):
            adhoc_series_query(
                spark,
                awkward,
                statement="SELECT :area FROM power_labels",
                parameters=parameters,
            )
    with pytest.raises(ParseException):
        adhoc_series_query(
            spark,
            awkward,
            statement="CREATE TABLE copied AS SELECT * FROM power_labels",
        )
