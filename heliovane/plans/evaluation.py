"""Jobs that evaluate published forecasts against actuals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions.calendar import lead_days
from heliovane.operators import metrics, training
from heliovane.operators.anomalies import FLEET_KEY, FLEET_SERIES
from heliovane.operators.metrics import ACCURACY_FLOOR, DEFAULT_LOSS, LossSettings
from heliovane.operators.series import with_position
from heliovane.plans import datasets
from heliovane.runs import JobRun
from heliovane.session import run_concurrently, materialize
from heliovane.sources.inputs import Data, Inputs


def forecast_actual_pairs(spark: SparkSession, data: Data) -> DataFrame:
    """Join the latest published wind and solar predictions to their labels to form the base evaluation dataset."""
    return datasets.forecast_pairs(Inputs.of(spark, data))


def _materialize_forecast_actual_pairs(spark: SparkSession, data: Data) -> DataFrame:
    return materialize(forecast_actual_pairs(spark, data).drop("version", "error"))


def forecast_scorecard(
    spark: SparkSession, data: Data, *, floor: float = ACCURACY_FLOOR
) -> DataFrame:
    """Compute market accuracy and standard regression metrics for each series."""
    return metrics.regression_metrics(
        forecast_actual_pairs(spark, data), FLEET_KEY, floor=floor
    )


def business_loss(
    spark: SparkSession, data: Data, *, settings: LossSettings = DEFAULT_LOSS
) -> DataFrame:
    """Compute the training loss and its four components for each series."""
    return metrics.business_loss(
        forecast_actual_pairs(spark, data), FLEET_KEY, settings
    )


def accuracy_by_lead(spark: SparkSession, data: Data) -> DataFrame:
    """Compute accuracy per series and lead day across all published versions."""
    inputs = Inputs.of(spark, data)
    pairs_df = datasets.labelled(datasets.stored_forecasts(inputs), inputs)
    return pairs_df.groupBy(*FLEET_KEY, lead_days().alias("lead_days")).agg(
        *metrics.measure(["n_rows"]),
        F.count_distinct("version").alias("n_versions"),
        *metrics.measure(["business_accuracy", "mae", "bias"]),
    )


def error_by_power_quintile(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each series' error per quintile of actual power, to show how error varies with output level."""
    return metrics.error_by_quantile(
        _materialize_forecast_actual_pairs(spark, data), FLEET_KEY
    )


def pooled_error_quintiles_approx(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the wind forecast error per approximate quintile of actual power, pooled across provinces."""
    wind_df = (
        forecast_actual_pairs(spark, data)
        .filter("technology = 'wind'")
        .select("predicted", "actual")
    )
    return metrics.pooled_error_by_quantile(materialize(wind_df))


def daily_error_report(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Write ``daily_errors`` as CSV: daily power levels, peaks and errors for each series."""
    with JobRun(spark, "daily_error_report", out_dir) as run:
        return run.publish(
            "daily_errors",
            metrics.daily_error_report(forecast_actual_pairs(spark, data), FLEET_KEY),
            "csv",
        )


def backtest_rows(indexed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the forecast/actual pairs in the backtest folds, using the export schema."""
    return training.backtest_folds(indexed_df).selectExpr(
        *keys,
        "fold",
        "date_time",
        "actual",
        "predicted",
        "predicted - actual AS error",
        "in_sample",
    )


def export_backtest(run: JobRun, df: DataFrame, name: str = "backtest") -> None:
    """Write backtest rows as ``<name>_csv`` and ``<name>_json``."""
    run_concurrently(
        run.spark,
        *(partial(run.publish, f"{name}_{fmt}", df, fmt) for fmt in ("csv", "json")),
    )


def _build_backtest_folds(spark: SparkSession, data: Data) -> DataFrame:
    return backtest_rows(
        with_position(_materialize_forecast_actual_pairs(spark, data), FLEET_SERIES),
        FLEET_KEY,
    )


def rolling_backtest(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Evaluate each series on three consecutive trailing folds, without refitting, and export the fold rows."""
    with JobRun(spark, "rolling_backtest", out_dir) as run:
        folds_df = materialize(_build_backtest_folds(spark, data))
        export_backtest(run, folds_df)
        return metrics.fold_metrics(folds_df, FLEET_KEY)


def backtest_summary(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize the stability of each series' accuracy across the folds of :func:`rolling_backtest`."""
    return metrics.backtest_summary(
        metrics.fold_metrics(_build_backtest_folds(spark, data), FLEET_KEY), FLEET_KEY
    )


def backtest_diagnosis(
    spark: SparkSession, data: Data, *, out_dir: str | None = None, days: int = 10
) -> DataFrame:
    """Export the backtest rows as CSV and return each series' worst days from that export."""
    with JobRun(spark, "backtest_diagnosis", out_dir) as run:
        return metrics.worst_days(
            run.publish("backtest_csv", _build_backtest_folds(spark, data), "csv"),
            FLEET_KEY,
            days,
        )
