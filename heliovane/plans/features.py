"""Feature engineering jobs that build model inputs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions.clock import slot_of_day
from heliovane.operators import attention, features, gaps, market, sequences, weather
from heliovane.operators.anomalies import FLEET_KEY
from heliovane.operators.features import PROVINCE_TIME_KEY, WIND_MEASURES
from heliovane.operators.joins import join_series, union_batches
from heliovane.operators.sites import SITE_KEY, deduplicate_sites
from heliovane.operators.weather import PROVINCE_SERIES, SITE_GRID, WEIGHTED_SERIES
from heliovane.periods import ALL_TIME, Period
from heliovane.plans import datasets
from heliovane.plans.datasets import LabelScreening, SiteWeather
from heliovane.plans.defaults import DAILY_LEADS
from heliovane.runs import JobRun
from heliovane.session import run_concurrently, materialize
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import AREA_MEASURES, TECHNOLOGIES


def _feature_table(
    inputs: Inputs,
    technology: str,
    out_dir: str | None,
    period: Period,
    lead: int | None,
) -> DataFrame:
    with JobRun(
        inputs.spark, f"{technology}_feature_table", out_dir, period=period, lead=lead
    ) as run:
        site_weather, labels_df = run_concurrently(
            inputs.spark,
            lambda: SiteWeather.for_features(inputs, [technology], period, lead),
            lambda: materialize(datasets.labels(inputs, [technology], period=period)),
        )
        labelled_df = features.attach_labels(
            site_weather.features(technology), labels_df
        )
        return run.publish(
            f"{technology}_features",
            features.select_features(labelled_df, technology, "power"),
        )


def wind_feature_table(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
    lead: int | None = None,
) -> DataFrame:
    """Write ``wind_features``, with one row per wind city and 15-minute interval.

    Rows contain wind speeds, pairwise differences, zone means, time features and the label. Uses the latest weather
    forecast or, if ``lead`` is given, the forecast issued that many days ahead.
    """
    return _feature_table(Inputs.of(spark, data), "wind", out_dir, period, lead)


def solar_feature_table(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
    lead: int | None = None,
) -> DataFrame:
    """Write ``solar_features``, with one row per solar city and 15-minute interval.

    Rows contain weather measures, radiation history, time features and the label. Uses the latest weather forecast
    or, if ``lead`` is given, the forecast issued that many days ahead.
    """
    return _feature_table(Inputs.of(spark, data), "solar", out_dir, period, lead)


def lead_feature_table(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
    leads: tuple[int, int] = DAILY_LEADS,
) -> DataFrame:
    """Write ``lead_features``: the wind feature table for each lead day in a range, identified by ``version_diff``.

    Each lead's rows use only that lead's weather, so training and inference use forecasts with the same lead time.
    """
    with JobRun(
        spark, "lead_feature_table", out_dir, period=period, leads=leads
    ) as run:
        inputs = Inputs.of(spark, data)

        def build_lead_features(lead: int, site_weather: SiteWeather) -> DataFrame:
            labelled_df = features.attach_labels(
                site_weather.features("wind"), labels_df
            )
            df = features.select_features(labelled_df, "wind", "power")
            return df.select(
                *SITE_KEY,
                F.lit(lead).alias("version_diff"),
                *df.drop(*SITE_KEY).columns,
            )

        weather_by_lead, labels_df = run_concurrently(
            spark,
            lambda: SiteWeather.by_lead(inputs, "wind", period, leads),
            lambda: materialize(datasets.labels(inputs, ["wind"], period=period)),
        )
        features_df = union_batches(
            run_concurrently(
                spark,
                *(
                    partial(build_lead_features, *item)
                    for item in weather_by_lead.items()
                ),
            )
        )
        return run.publish("lead_features", features_df)


def province_feature_table(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Write ``province_features``: mean weather, holiday tag and both labels per province and 15-minute interval.

    All provinces share one schema and no measure is null, so the table suits any tabular model. Only holidays
    without a known tag produce a null; they are reported as errors in ``unknown_holidays``.
    """
    with JobRun(spark, "province_feature_table", out_dir, period=period) as run:
        inputs = Inputs.of(spark, data)
        means_df = datasets.read_province_means(inputs, period)
        grid_df = materialize(
            weather.weather_grid(means_df, AREA_MEASURES, PROVINCE_SERIES)
        )
        calendar_df = market.tag_holidays(
            grid_df.filter(period.covers()).select(*PROVINCE_TIME_KEY),
            inputs.read("holidays"),
        )
        run.report_errors("unknown_holidays", market.unknown_holidays(calendar_df))
        fill_cols = [
            name
            for name in AREA_MEASURES
            if name not in weather.PERCENTAGES + weather.AMOUNTS
        ]
        filled_df = gaps.fill_edges(grid_df, PROVINCE_SERIES, fill_cols, 0.0).filter(
            period.covers()
        )
        tagged_df = market.tag_holidays(filled_df, inputs.read("holidays"))
        label_aggs = (
            F.expr(f"max(IF(technology = '{name}', power, NULL)) AS {name}_power")
            for name in TECHNOLOGIES
        )
        labels_df = (
            datasets.labels(inputs, period=period)
            .groupBy(*PROVINCE_TIME_KEY)
            .agg(*label_aggs)
        )
        labelled_df = join_series(
            tagged_df.select(*grid_df.columns, "time_idx", "holiday_tag"),
            labels_df,
            PROVINCE_TIME_KEY,
            "left",
        )
        return run.publish("province_features", labelled_df)


def weighted_feature_table(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    period: Period = ALL_TIME,
) -> DataFrame:
    """Write ``weighted_features``: the latest pre-weighted weather and the label per area and 15-minute interval.

    Intended for provinces that receive weather already weighted by plant location instead of station forecasts.
    """
    with JobRun(spark, "weighted_feature_table", out_dir, period=period) as run:
        inputs = Inputs.of(spark, data)
        keys = (*WEIGHTED_SERIES.keys, "date_time")
        latest_df = datasets.read_weighted_forecasts(inputs).select(
            *keys, "version", *AREA_MEASURES
        )
        latest_df = datasets.select_area_rows_with_anchors(
            inputs, latest_df, WEIGHTED_SERIES.keys, period
        )
        grid_df = weather.weather_grid(
            latest_df, AREA_MEASURES, WEIGHTED_SERIES
        ).filter(period.covers())
        labelled_df = join_series(
            grid_df,
            datasets.labels(inputs, period=period),
            [*FLEET_KEY, "date_time"],
            "left",
        )
        time_idx = slot_of_day("date_time").alias("time_idx")
        return run.publish(
            "weighted_features", labelled_df.select(*grid_df.columns, time_idx, "power")
        )


def wind_lag_features(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Build wind speed lags of 1 to 24 hours per wind city; ``trainable`` flags rows whose lags are not imputed."""
    inputs = Inputs.of(spark, data)
    wind_sites_df = (
        deduplicate_sites(inputs.read("sites"))
        .filter("wind_capacity > 0")
        .select(*SITE_KEY)
    )
    grid_df = (
        SiteWeather.read(inputs, WIND_MEASURES, period)
        .grid(sites=wind_sites_df, context=True)
        .drop("version")
    )
    return (
        features.lag_features(grid_df, SITE_GRID, WIND_MEASURES)
        .filter(period.covers())
        .drop(*WIND_MEASURES)
    )


def node_feature_vectors(
    spark: SparkSession, data: Data, *, period: Period = ALL_TIME
) -> DataFrame:
    """Build a fixed-length wind feature vector per graph node and timestamp, as input to a graph model."""
    site_weather = SiteWeather.for_features(Inputs.of(spark, data), ["wind"], period)
    return attention.assign_node_features(
        site_weather.features("wind"), site_weather.nodes(["wind"])
    )


def _build_sequence_samples(inputs: Inputs) -> DataFrame:
    screening = LabelScreening(inputs, ["wind"], with_features=True)
    return sequences.sequence_windows(
        screening.wind_steps(), layout=screening.weather.by_province
    )


def sequence_windows(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Build 96-step sliding-window samples from the clean wind rows, for training a sequence model externally.

    Writes the samples, including their arrays, to ``sequence_samples`` and returns only their metadata.
    """
    with JobRun(spark, "sequence_windows", out_dir) as run:
        return run.publish(
            "sequence_samples", _build_sequence_samples(Inputs.of(spark, data))
        ).drop("sample")


def diagnostic_samples(
    spark: SparkSession, data: Data, *, count: int = 4, seed: int = 42
) -> DataFrame:
    """Select a few samples per province for manual inspection: the highest, the lowest and a seeded random subset."""
    return sequences.select_samples(
        _build_sequence_samples(Inputs.of(spark, data)), count, seed
    )
