"""Run ad hoc SQL on the cleaned series, so new reports do not require new jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from contextlib import ExitStack
from datetime import datetime
from threading import Lock
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from heliovane.functions import clock
from heliovane.operators import market
from heliovane.periods import ALL_TIME, Period
from heliovane.plans import datasets, weather
from heliovane.plans.datasets import SiteWeather
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import STATION_MEASURES

# Views available to queries. Each has the output schema of the corresponding job listed in the README.
SERIES_VIEWS: dict[str, Callable[[Inputs, Period], DataFrame]] = {
    "market_series": datasets.market_series,
    "power_labels": lambda inputs, period: market.rescale_by_capacity(
        datasets.market_series(inputs, period), inputs.read("monthly_capacity")
    ),
    "station_weather": lambda inputs, period: weather.latest_station_forecast(
        inputs.spark, inputs, period=period
    ),
    "site_weather": lambda inputs, period: weather.site_weather_mean(
        inputs.spark, inputs, period=period
    ),
    "site_weather_grid": lambda inputs, period: SiteWeather.read(
        inputs, STATION_MEASURES, period
    ).grid(),
    "province_weather": lambda inputs, period: weather.province_weather_mean(
        inputs.spark, inputs, period=period
    ),
    "forecast_pairs": lambda inputs, period: datasets.forecast_pairs(inputs).filter(
        period.covers()
    ),
}

DAILY_MARKET_SUMMARY = """
SELECT
    province, metric, to_date(date_time) AS info_date,
    count(*) AS n_points,
    count(value) AS n_values,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value,
    sum(value) / 4 AS energy_mwh,
    min_by(date_time, IF(value IS NULL, NULL, struct(-value, date_time))) AS peak_time
FROM market_series
WHERE trade_type = :trade_type
GROUP BY province, metric, to_date(date_time)
"""

# Temp view names are shared across a session. A query holds this lock only during analysis.
_TEMP_VIEW_LOCK = Lock()


def adhoc_series_query(
    spark: SparkSession,
    data: Data,
    *,
    statement: str | None = None,
    parameters: Mapping[str, Any] | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Run a SQL query on the cleaned market, label and weather series; defaults to a daily market summary.

    The query can reference the views in ``SERIES_VIEWS``, which are filtered to ``period``, and bind ``parameters``
    with ``:name`` markers. Filters on series keys are pushed down to the raw table scan.
    """
    if statement is None:
        statement = DAILY_MARKET_SUMMARY
        parameters = {"trade_type": "ahead", **(parameters or {})}
    inputs = Inputs.of(spark, data)
    tokens = set(re.findall(r"\w+", statement.lower()))
    # Some views are expensive to build, so skip those whose names do not appear in the statement.
    tables = {
        name: build_view(inputs, period)
        for name, build_view in SERIES_VIEWS.items()
        if name in tokens
    }
    try:
        return query_tables(spark, statement, tables, parameters or {})
    except AnalysisException as error:
        if error.getCondition() == "TABLE_OR_VIEW_NOT_FOUND":
            name = error.getMessageParameters()["relationName"]
            raise ValueError(
                f"There is no table {name}; the series are {', '.join(SERIES_VIEWS)}."
            ) from error
        if error.getCondition() == "UNBOUND_SQL_PARAMETER":
            raise ValueError(
                f"No value is given for the parameter {error.getMessageParameters()['name']}."
            ) from error
        raise


def query_tables(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any],
) -> DataFrame:
    """Query DataFrames lazily through temp views that are dropped afterwards. Parameters are bound as literals."""
    sql_args = {
        name: clock.timestamp(value) if isinstance(value, datetime) else value
        for name, value in parameters.items()
    }
    with _TEMP_VIEW_LOCK, ExitStack() as stack:
        for name, df in tables.items():
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        # Only queries are valid inside parentheses, so DDL and DML statements fail with a syntax error.
        return spark.sql(f"({statement.strip().removesuffix(';')}\n)", sql_args)
