"""Ten-day and monthly jobs that forecast one typical-day profile per long-range weather forecast issue."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions import calendar, clock
from heliovane.models import typical_day
from heliovane.models.store import Mode, ModelStore, check_cutoff
from heliovane.operators import layouts, limits, market, metrics, profiles
from heliovane.operators.anomalies import FLEET_KEY
from heliovane.operators.joins import union_batches
from heliovane.operators.profiles import (
    DELIVERY_PERIODS,
    ISSUE_WINDOWS,
    DeliveryPeriod,
    Horizon,
)
from heliovane.periods import Day, Period
from heliovane.plans import datasets, shared
from heliovane.plans.defaults import RUN_TIME, TRAINING_DAYS
from heliovane.runs import JobRun, variant_of
from heliovane.session import run_concurrently, materialize
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import TECHNOLOGIES

_FORECAST_KEY = ("province", "version", "date_time")
_TRAINING_TABLES = ("extended_forecasts", "sites", "market_rows", "monthly_capacity")


def _model_name(technology: str, horizon: Horizon) -> str:
    horizon_type = "period" if isinstance(horizon, DeliveryPeriod) else "window"
    return f"{market.POWER_METRIC[technology]}-ahead-{horizon.task}-{horizon_type}"


class _LongRangeIssues:
    """A run's long-range forecast issues, with their typical-day weather and labels."""

    def __init__(self, inputs: Inputs, horizon: Horizon, issued: Period) -> None:
        self.inputs = inputs
        self.horizon = horizon
        label_period = issued.widen(days_after=horizon.reach().days + 1)
        self.labels, (self.issues, self.weather) = run_concurrently(
            inputs.spark,
            partial(shared.labels, inputs, TECHNOLOGIES, "ahead", label_period),
            partial(self._load_weather, issued),
        )
        self.actuals = profiles.window_means(self.issues, self.labels, horizon)

    def _load_weather(self, issued: Period) -> tuple[DataFrame, DataFrame]:
        typical_days_df = shared.materialize_typical_days(
            self.inputs, self.horizon, issued
        )
        weather_df = materialize(
            typical_day.build_issue_weather(typical_days_df, self.inputs.read("sites"))
        )
        return typical_days_df.select("province", "version").distinct(), weather_df

    def train(self, store: ModelStore, period: Period) -> None:
        """Fit the wind and solar models in one pass and save them separately."""
        # Materialize the join of labels to issues so that training and the subsequent forecast can both reuse it.
        self.actuals = materialize(
            profiles.window_means(self.issues, self.labels, self.horizon, period)
        )
        means_df = self.actuals.filter("known_days > 0")
        means_df = means_df.selectExpr(
            *_FORECAST_KEY,
            "technology",
            "known_actual AS actual",
            "known_days AS n_days",
        )
        labels_df = self.labels.filter(period.covers())
        model = typical_day.fit(
            labels_df, means_df, self.weather.filter(period.covers("version"))
        )

        def save_model(technology: str) -> None:
            tables = {
                name: df.filter(F.col("technology") == technology)
                for name, df in model.items()
            }
            store.save(
                _model_name(technology, self.horizon),
                typical_day.FEATURES,
                tables,
                trained_until=period.end,
            )

        run_concurrently(
            self.inputs.spark,
            *(partial(save_model, technology) for technology in TECHNOLOGIES),
        )

    def forecast(self, store: ModelStore, period: Period, cutoff: date) -> DataFrame:
        """Forecast 96 points per issue whose window overlaps ``period``, using saved models trained up to ``cutoff``."""
        model_names = (
            _model_name(technology, self.horizon) for technology in TECHNOLOGIES
        )
        saved_models = [store.load(name, typical_day.FEATURES) for name in model_names]
        for saved_model in saved_models:
            check_cutoff(saved_model, cutoff)
        model_tables = [saved_model.tables() for saved_model in saved_models]
        model = {
            name: union_batches(tables[name] for tables in model_tables)
            for name in model_tables[0]
        }

        issues_df = self.issues.filter(self.horizon.overlaps(period))
        midnight = clock.floor_time(self.horizon.start(), clock.DAY)
        points_df = (
            issues_df.selectExpr(
                "*", f"explode(sequence(0, {clock.SLOTS_PER_DAY - 1})) AS _slot"
            )
            .withColumn(
                "date_time", F.timestamp_add("MINUTE", F.col("_slot") * 15, midnight)
            )
            .select(
                *_FORECAST_KEY, F.explode(F.lit(list(TECHNOLOGIES))).alias("technology")
            )
        )
        long_df = layouts.merge_predictions(
            points_df,
            typical_day.predict(model, points_df, self.weather),
            self.actuals.filter(self.horizon.overlaps(period)).select(
                *_FORECAST_KEY, "technology", "actual"
            ),
            keys=(*_FORECAST_KEY, "technology"),
        )
        pivot_exprs = (
            F.expr(
                f"max(IF(technology = '{technology}', {column}, NULL)) AS {technology}_{suffix}"
            )
            for column, suffix in (("actual", "actual"), ("predicted", "pred"))
            for technology in TECHNOLOGIES
        )
        wide_df = long_df.groupBy(*_FORECAST_KEY).agg(*pivot_exprs)
        clipped_df = limits.clip_power(
            wide_df, datasets.get_fleet_capacity(self.inputs), "wind_pred"
        )
        return limits.mask_solar_night(
            clipped_df, self.inputs.read("sites"), "solar_pred", keep_null=True
        ).drop("night")


def next_delivery_period(spark: SparkSession, task: str, today: date) -> Period:
    """Return the next ten-day or monthly delivery period to be traded."""
    run_date_df = spark.range(1).select(F.lit(today).alias("today"))
    return Period(*run_date_df.select(*calendar.delivery_period(task, "today")).first())


def longterm_job(
    spark: SparkSession,
    data: Data,
    *,
    task: str = "ten_days",
    by_calendar: bool = False,
    mode: str = Mode.REFRESH,
    run_time: datetime = RUN_TIME,
    trained_until: Day = TRAINING_DAYS[1],
    forecast_days: tuple[Day | None, Day | None] = (None, None),
    upcoming: bool = False,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast wind and solar output for each 15-minute slot of the day, averaged over each issue's window.

    The window is at a fixed offset from the issue or, with ``by_calendar``, is the following delivery period. The job
    forecasts issues whose window overlaps ``forecast_days`` (dates or offsets from the run date) or, with
    ``upcoming``, the next delivery period. In 'train' mode it forecasts the training issues instead. Writes
    ``<task>_forecast`` and ``<task>_scorecard``.
    """
    settings = {
        "mode": mode,
        "run_time": run_time,
        "trained_until": trained_until,
        "forecast_days": forecast_days,
    }
    with JobRun(spark, f"longterm_{task}", out_dir, **settings) as run:
        if task not in ISSUE_WINDOWS:
            raise ValueError(
                f"Unknown task {task!r}; expected one of {sorted(ISSUE_WINDOWS)}."
            )
        horizon = (DELIVERY_PERIODS if by_calendar else ISSUE_WINDOWS)[task]
        mode, today = Mode(mode), run_time.date()
        training_period = Period.resolve(today, None, trained_until)
        forecast_period = (
            next_delivery_period(spark, task, today)
            if upcoming
            else Period.resolve(today, *forecast_days)
        )
        run.parameters.update(
            training_period=training_period, forecast_period=forecast_period
        )

        inputs = Inputs.of(spark, data)
        store = ModelStore.at(model_dir, inputs, _TRAINING_TABLES)
        should_train = mode is not Mode.PREDICT or not all(
            store.exists(_model_name(name, horizon)) for name in TECHNOLOGIES
        )
        issue_period = forecast_period.widen(days_before=horizon.reach().days + 1)
        issues = _LongRangeIssues(
            inputs,
            horizon,
            issue_period.hull(training_period) if should_train else issue_period,
        )
        if should_train:
            issues.train(store, training_period)
        run.report(trained=should_train)

        forecast_df = issues.forecast(
            store,
            training_period if mode is Mode.TRAIN else forecast_period,
            training_period.end,
        )
        forecast_df = run.publish(
            f"{task}_forecast", forecast_df.withColumn("task_name", F.lit(task))
        ).drop("task_name")
        unpivot_expr = "stack(2, 'wind', wind_pred, wind_actual, 'solar', solar_pred, solar_actual)"
        pairs_df = metrics.filter_complete_pairs(
            forecast_df.selectExpr(
                "province", f"{unpivot_expr} AS (technology, predicted, actual)"
            )
        )
        run.publish(
            f"{task}_scorecard", metrics.regression_metrics(pairs_df, FLEET_KEY), "csv"
        )
        return forecast_df


@variant_of(longterm_job, "task")
def ten_day_forecast(spark: SparkSession, data: Data, **options: object) -> DataFrame:
    """Forecast the typical-day profile for each issue's ten-day window."""
    return longterm_job(spark, data, task=profiles.TEN_DAYS.task, **options)


@variant_of(longterm_job, "task")
def monthly_forecast(spark: SparkSession, data: Data, **options: object) -> DataFrame:
    """Forecast the typical-day profile for each issue's thirty-day window."""
    return longterm_job(spark, data, task=profiles.MONTH.task, **options)


@variant_of(longterm_job, "by_calendar")
def delivery_period_forecast(
    spark: SparkSession, data: Data, **options: object
) -> DataFrame:
    """Forecast the typical-day profile for the calendar delivery period after each issue (ten-day by default)."""
    return longterm_job(spark, data, by_calendar=True, **options)
