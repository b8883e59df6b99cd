"""Tests for physical plan properties that matter at cluster scale but not on small inputs."""

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from heliovane.models import wind
from heliovane.operators.features import (
    PROVINCE_TIME_KEY,
    WEATHER_FEATURES,
    join_on_province_time,
    pool_by_capacity,
)
from heliovane.operators.joins import fan_out
from heliovane.periods import Period
from heliovane.plans import daily, evaluation, explanation, features, market, weather
from heliovane.plans.datasets import SiteWeather
from heliovane.plans.stations import station_weather
from heliovane.session import materialize
from heliovane.sources.inputs import Inputs
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    make_df,
)

MAY = Period(date(2025, 5, 1), date(2025, 5, 31))


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins to simulate large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_weather_scan_pushes_down_filters_and_prunes_columns(spark, awkward):
    plan = get_physical_plan(
        weather.site_weather_by_lead(spark, awkward, period=MAY).select(
            "city", "windspeed_100m"
        )
    )
    assert (
        "GreaterThanOrEqual(date_time,2025-05-01T00:00)" in plan
        and "LessThanOrEqual(version_diff,2)" in plan
    )
    assert "temperature_2m" not in plan


def test_market_alignment_pushes_down_filters_and_parses_time_labels_once(
    spark, awkward
):
    plan = get_physical_plan(market.market_alignment(spark, awkward, period=MAY))
    assert (
        "EqualTo(area,汇总)" in plan
        and "GreaterThanOrEqual(info_date,2025-04-30)" in plan
    )
    assert plan.count("RLIKE(info_time") == 1


def test_revisions_are_deduplicated_before_shuffle(spark, awkward):
    plan = get_physical_plan(weather.latest_station_forecast(spark, awkward))
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_time_series_are_not_broadcast_despite_small_size_estimates(spark, awkward):
    assert "SortMergeJoin Inner" in get_physical_plan(
        evaluation.forecast_actual_pairs(spark, awkward)
    )


def test_fan_out_distributes_skewed_province_across_all_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    time_expr = (
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS date_time"
    )
    times = materialize(session.range(2000).selectExpr("'p' AS province", time_expr))
    sites = materialize(session.range(50).selectExpr("*", "'p' AS province"))
    sizes = [
        row[1]
        for row in fan_out(times, sites, ["province"])
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 100_000 and len(sizes) == 32 and max(sizes) < 10_000


@pytest.mark.parametrize("technology", ["wind", "solar"])
def test_grid_is_shuffled_once_with_partitions_scaled_to_row_count(
    spark, awkward, monkeypatch, technology
):
    monkeypatch.setattr("heliovane.session.ROWS_PER_TASK", 500)
    df = SiteWeather.for_features(Inputs(spark, awkward), [technology]).features(
        technology
    )
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\), (\w+)", get_physical_plan(df)
    )
    (n_partitions,) = (
        int(n)
        for keys, n, origin in shuffles
        if "date_time" in keys or origin == "REPARTITION_BY_NUM"
    )
    assert n_partitions >= df.count() / 500 > 4


def get_shuffle_columns(plan):
    """Return the set of input column names for each shuffle in a physical plan."""
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert exchange_inputs
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize("technology", ["wind", "solar"])
def test_feature_pooling_shuffles_only_hourly_rows(spark, awkward, technology):
    city_df = SiteWeather.for_features(Inputs(spark, awkward), [technology]).features(
        technology
    )
    plan = get_physical_plan(pool_by_capacity(city_df, WEATHER_FEATURES[technology]))
    assert not any("date_time" in columns for columns in get_shuffle_columns(plan))


def test_join_on_province_time_matches_left_join(spark):
    ddl = "province STRING, date_time TIMESTAMP_NTZ, {} LONG"
    df = make_df(
        spark,
        [(name, at(minutes=45 * n), n) for name in "ppq" for n in range(900)],
        ddl.format("n"),
    )
    labels = make_df(
        spark,
        [("p", at(minutes=10 * n), n % 7 or None) for n in range(90, 3000)],
        ddl.format("power"),
    )
    assert_same_rows(
        join_on_province_time(df, labels).toArrow(),
        df.join(labels, list(PROVINCE_TIME_KEY), "left").toArrow(),
    )
    distinct_df = df.distinct()
    assert_same_rows(
        join_on_province_time(labels, distinct_df).toArrow(),
        labels.join(distinct_df, list(PROVINCE_TIME_KEY), "left").toArrow(),
    )


@pytest.fixture(scope="module")
def designed(spark):
    """Build wind model features for one city across three time blocks, with short and long runs of nulls."""
    time_expr = (
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS date_time"
    )
    speed_expr = "IF(id % 7 = 0 OR id BETWEEN 300 AND 360, NULL, id * 13 % 29 / 2)"
    feature_exprs = (f"{speed_expr} AS {name}" for name in WEATHER_FEATURES["wind"])
    city_df = materialize(
        spark.range(900).selectExpr(
            "'p' AS province", "'c' AS city", time_expr, *feature_exprs
        )
    )
    sites = make_df(
        spark,
        [("p", "c", 1.0, 1.0)],
        "province STRING, city STRING, attention DOUBLE, reach DOUBLE",
    )
    return wind.build_features(city_df.select(*PROVINCE_TIME_KEY), city_df, sites)


def test_pooled_wind_features_are_shuffled_once_for_lag_features(designed):
    assert (
        sum(
            "mixed_100m" in columns
            for columns in get_shuffle_columns(get_physical_plan(designed))
        )
        == 1
    )


def test_custom_model_joins_samples_to_weather_once(spark, written_plans):
    time_expr = (
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS date_time"
    )
    labels = materialize(
        spark.range(1, 50).selectExpr(
            "'p' AS province", time_expr, "double(id) AS power", "1D AS weight"
        )
    )
    weather_means = labels.filter("power > 9").selectExpr(
        *PROVINCE_TIME_KEY, "power AS windspeed_100m", "power % 7 AS windspeed_200m"
    )
    fitted = daily.least_squares_wind_model().fit(labels, weather_means)
    assert len(re.findall(r"\(\d+\) SortMergeJoin", "".join(written_plans))) == 1
    assert (
        fitted.in_sample.filter("abs(predicted - power) < 1e-6").count()
        == fitted.in_sample.count()
        == 40
    )


def test_lag_features_match_rolling_means_using_short_window_frames(designed):
    frame_bounds = re.findall(
        r"(?:avg|sum)\(mixed_100m#\d+\) window.*?RowFrame, -(\d+), -?(\d*)",
        get_physical_plan(designed),
    )
    assert (
        max(int(max_lag) - int(min_lag or 0) + 1 for max_lag, min_lag in frame_bounds)
        <= 12
    )
    pdf = frame(designed, "date_time")
    for name, (min_lag, max_lag) in wind.HISTORY_LAG_RANGES.items():
        expected = (
            pdf.mixed_100m.rolling(max_lag - min_lag + 1, min_periods=1)
            .mean()
            .shift(min_lag)
            .fillna(pdf.mixed_100m)
        )
        np.testing.assert_allclose(pdf[name], expected, err_msg=name)


def test_station_imputation_shuffles_once_and_colocates_rows_by_province_time(
    spark, awkward
):
    inputs = Inputs(spark, awkward)
    radiation_col = "shortwave_radiation_instant"
    df = station_weather(
        inputs, [radiation_col], Period(), inputs.read("station_forecasts")
    )
    assert (
        sum(
            "date_time" in columns
            for columns in get_shuffle_columns(get_physical_plan(df))
        )
        == 1
    )
    pdf = frame(df.withColumn("task", F.spark_partition_id()))
    assert (
        pdf.groupby(list(PROVINCE_TIME_KEY)).task.nunique().max()
        == 1
        < pdf.groupby("province").task.nunique().max()
    )


def test_lead_features_are_labelled_and_written_without_reshuffling(
    spark, awkward, written_plans
):
    features.lead_feature_table(spark, awkward, leads=(0, 1))
    assert not any(
        {"city", "date_time"} <= columns
        for columns in get_shuffle_columns(written_plans[-1])
    )


def test_model_inputs_are_assembled_before_shuffle(spark, awkward):
    plan = get_physical_plan(explanation.lag_importance(spark, awkward))
    assert not any(
        {"slot", "date_time"} <= columns for columns in get_shuffle_columns(plan)
    )


def test_sequence_window_partitions_scale_with_row_count(
    spark, awkward, monkeypatch, written_plans
):
    monkeypatch.setattr("heliovane.session.ROWS_PER_TASK", 2000)
    features.sequence_windows(spark, awkward)
    n_partitions, origin = re.findall(
        r"Arguments: hashpartitioning\(.*, (\d+)\), (\w+)", written_plans[-1]
    )[-1]
    assert int(n_partitions) > 4 and origin == "REPARTITION_BY_NUM"
    assert not any(
        {"site_id", "date_time"} <= columns
        for columns in get_shuffle_columns(written_plans[-1])
    )


def test_scan_partition_size_stays_bounded_as_feed_grows(spark, tmp_path, monkeypatch):
    n_files = 3 * spark.sparkContext.defaultParallelism
    for n in range(n_files):
        add_parquet_file(
            tmp_path,
            "station_forecasts",
            [{"ingest_id": n, "station_code": "s", "date_time": at()}],
        )
    monkeypatch.setattr("heliovane.session.SPLIT_BYTES", 8192)
    original_conf = spark.conf.getAll
    feed_df = Inputs(spark, str(tmp_path)).read("station_forecasts")
    assert [
        row[1] for row in feed_df.groupBy(F.spark_partition_id()).count().collect()
    ] == [1] * n_files
    assert feed_df.sparkSession is spark and spark.conf.getAll == original_conf
    latest_df = weather.latest_station_forecast(spark, str(tmp_path), period=MAY)
    assert "GreaterThanOrEqual(date_time,2025-05-01T00:00)" in get_physical_plan(
        latest_df
    )
    assert [row.ingest_id for row in latest_df.collect()] == [n_files - 1]
