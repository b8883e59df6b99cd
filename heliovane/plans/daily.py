"""Daily training and forecasting jobs.

Models are stored in ``model_dir``, which defaults to a directory in the cluster's shared storage whose name is derived
from the input table locations. Each run reads only the dates it needs, while still filling gaps of any length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions.calendar import lead_days
from heliovane.models.epochs import EarlyStopping
from heliovane.models.estimators import CustomModel
from heliovane.models.station_estimators import StationModel
from heliovane.models.store import Mode, Model
from heliovane.operators import layouts, limits, metrics, mutations, smoothing, training
from heliovane.operators.anomalies import FLEET_KEY
from heliovane.operators.features import PROVINCE_TIME_KEY, WIND_MEASURES, attach_labels
from heliovane.operators.joins import join_series, union_batches
from heliovane.operators.series import SeriesSpec, with_position
from heliovane.operators.sites import SITE_KEY
from heliovane.periods import Day, Period
from heliovane.plans import datasets
from heliovane.plans.cleaning import fit_curves
from heliovane.plans.daily_models import (
    DAY_AHEAD_SERIES,
    DailyModel,
    Target,
    get_daily_model_store,
    resolve_station_indexes,
)
from heliovane.plans.datasets import FORECAST_KEY, SiteWeather
from heliovane.plans.defaults import (
    DAILY_LEADS,
    FORECAST_DAYS,
    HISTORY_DAYS,
    RUN_TIME,
    TRAINING_DAYS,
)
from heliovane.plans.evaluation import backtest_rows, export_backtest
from heliovane.plans.feeds import WEIGHTED_SCOPES, WeatherFeed, city_weather
from heliovane.plans.forecast_store import ForecastStore
from heliovane.plans.stations import StationList, find_stations_without_weather
from heliovane.runs import JobRun, variant_of
from heliovane.session import RowCounter, run_concurrently, materialize
from heliovane.sources.days import with_date_partition, collect_partition_dates
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import (
    PREDICTIONS,
    SOLAR_PREDICTION,
    TECHNOLOGIES,
    WIND_PREDICTION,
    WIND_SPEED,
)

DayRange = tuple[Day | None, Day | None]

BOTH_TECHNOLOGIES = "both"
# Open-ended range: recent days plus all future days with weather data.
OPEN_FORECAST_DAYS = (FORECAST_DAYS[0], None)
_OPEN_FORECAST_OPTIONS = {
    "technology": BOTH_TECHNOLOGIES,
    "forecast_days": OPEN_FORECAST_DAYS,
    "keep_unlabelled": True,
}


def daily_job(
    spark: SparkSession,
    data: Data,
    *,
    mode: str = Mode.PREDICT,
    technology: str = "wind",
    trade_type: str = "ahead",
    market_features: Sequence[str] = (),
    model_type: str = "ridge",
    model: CustomModel | None = None,
    scope: str = "city",
    wind_stations: StationList | None = None,
    solar_stations: StationList | None = None,
    weighted: bool = False,
    lead: int | None = None,
    run_time: datetime = RUN_TIME,
    training_days: DayRange = TRAINING_DAYS,
    forecast_days: DayRange = FORECAST_DAYS,
    keep_unlabelled: bool = False,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_version: int | None = None,
) -> DataFrame:
    """Run daily training or forecasting for one trade type and for 'wind', 'solar' or 'both'.

    ``mode`` is 'train', 'predict' or 'refresh' (train, then predict). A custom ``model`` overrides ``model_type``
    ('ridge' or 'trees'). ``scope`` selects station, city or province weather, derived from station data or read from
    the upstream ``weighted`` feed. ``lead`` selects weather forecasts issued that many days ahead instead of the latest.
    Forecasts include only labelled timestamps unless ``keep_unlabelled`` is set, e.g. for future dates. A saved model
    is rejected if it was trained on different features, weather feed or areas, or on dates after ``training_days``.

    At station scope, each technology uses its station list. Without a list, training uses all regularly reporting
    stations and forecasting uses the saved model's. Listed stations with no weather are reported in ``silent_stations``.

    Training exports ``fitted_curve``, ``backtest_csv``, ``backtest_json``, ``training_scorecard`` and
    ``training_quintiles``; forecasting exports ``forecast``, ``drift``, ``forecast_scorecard`` and
    ``forecast_quintiles``. Every run is recorded with its mode, weather settings and dates, even if it fails.
    """
    day_ranges = {"training_days": training_days, "forecast_days": forecast_days}
    job_params = {
        "mode": mode,
        "model_type": model_type,
        "scope": scope,
        "weighted": weighted,
        "lead": lead,
    }
    with JobRun(
        spark,
        f"daily_{technology}_{trade_type}",
        out_dir,
        run_time=run_time,
        **job_params,
        **day_ranges,
    ) as run:
        mode, feed = Mode(mode), WeatherFeed(scope, weighted, lead)
        technologies, keys = (
            (TECHNOLOGIES, FLEET_KEY)
            if technology == BOTH_TECHNOLOGIES
            else ([technology], ("province",))
        )
        market_cols = tuple(market_features)
        targets = [
            Target(name, trade_type, market_cols, model_type, feed, custom=model)
            for name in technologies
        ]
        station_lists = {
            name: stations
            for name, stations in zip(TECHNOLOGIES, (wind_stations, solar_stations))
            if stations is not None
        }
        if station_lists and scope != "station":
            raise ValueError(
                f"Station lists apply only at station scope, not at {scope} scope."
            )
        training_period, forecast_period = (
            Period.resolve(run_time.date(), *bounds) for bounds in day_ranges.values()
        )
        run.parameters.update(
            training_period=training_period, forecast_period=forecast_period
        )
        inputs = Inputs.of(spark, data)
        store = get_daily_model_store(inputs, model_dir)
        if mode is Mode.TRAIN:
            daily_models = DailyModel.prepare(
                targets,
                inputs,
                store,
                training_period,
                resolve_station_indexes(targets, inputs, station_lists),
            )
            _report_stations_without_weather(run, daily_models, station_lists)
            return _run_training(run, daily_models, keys, training_period)

        refresh = mode is Mode.REFRESH and model_version is None
        run.report(
            trained=refresh
            or not all(store.exists(target.model_name) for target in targets)
        )
        options = {
            "refresh": refresh,
            "version": model_version,
            "station_lists": station_lists,
        }
        loaded_models = load_or_train_models(
            targets, inputs, model_dir, training_period, forecast_period, **options
        )
        _report_stations_without_weather(
            run, [daily_model for daily_model, _ in loaded_models], station_lists
        )
        return _run_forecast(run, loaded_models, keys, forecast_period, keep_unlabelled)


def _report_stations_without_weather(
    run: JobRun,
    daily_models: Sequence[DailyModel],
    station_lists: Mapping[str, StationList],
) -> None:
    models_with_lists = [
        daily_model
        for daily_model in daily_models
        if daily_model.target.technology in station_lists
    ]
    if missing_station_dfs := [
        find_stations_without_weather(
            station_lists[daily_model.target.technology], daily_model.weather.nodes
        )
        for daily_model in models_with_lists
    ]:
        run.report_errors(
            "silent_stations", union_batches(missing_station_dfs).distinct()
        )


def load_or_train_models(
    targets: Sequence[Target],
    inputs: Inputs,
    model_dir: str | None,
    learned: Period,
    forecast_period: Period,
    *,
    refresh: bool = False,
    version: int | None = None,
    station_lists: Mapping[str, StationList] | None = None,
) -> list[tuple[DailyModel, Model]]:
    """Return each target's ``DailyModel``, prepared for ``forecast_period``, paired with its saved model.

    A model is first trained on the ``learned`` period if ``refresh`` is set, or if it is missing and no ``version``
    is requested.
    """
    store = get_daily_model_store(inputs, model_dir)
    scoring_period = forecast_period.widen(days_before=HISTORY_DAYS)
    targets_to_train = [
        target
        for target in targets
        if refresh or (version is None and not store.exists(target.model_name))
    ]

    def load_or_train(daily_model: DailyModel) -> tuple[DailyModel, Model]:
        if daily_model.target in targets_to_train:
            daily_model.train(learned)
        return daily_model, daily_model.load(learned.end, version)

    saved_stations = {
        target.technology: store.load(
            target.model_name, target.features, version
        ).tables()["stations"]
        for target in targets
        if target.feed.scope == "station" and target not in targets_to_train
    }
    stations = resolve_station_indexes(
        targets, inputs, station_lists or {}, saved_stations
    )
    daily_models = DailyModel.prepare(
        targets,
        inputs,
        store,
        scoring_period.hull(learned) if targets_to_train else scoring_period,
        stations,
    )
    return run_concurrently(
        inputs.spark,
        *(partial(load_or_train, daily_model) for daily_model in daily_models),
    )


def _predict_curve(daily_model: DailyModel, model: Model, period: Period) -> DataFrame:
    """Return predictions for the timestamps in ``period``, using the preceding days as history."""
    times_df = daily_model.times.filter(period.widen(days_before=HISTORY_DAYS).covers())
    predictions_df = daily_model.score(model, times_df).filter(period.covers())
    return predictions_df.withColumn("technology", F.lit(daily_model.target.technology))


def _train_and_verify(
    run: JobRun,
    daily_models: Sequence[DailyModel],
    keys: tuple[str, ...],
    period: Period,
) -> DataFrame:
    """Train, save and reload the models, verify that predictions are unchanged, and return the scored samples."""

    def fit_and_reload(daily_model: DailyModel) -> DataFrame:
        training_df = daily_model.training_rows(period)
        before_save_df = daily_model.train(period, training_df).selectExpr(
            *PROVINCE_TIME_KEY, "predicted AS before_saving"
        )
        after_reload_df = daily_model.score(
            daily_model.load(period.end), training_df
        ).filter("split IS NOT NULL")
        return join_series(after_reload_df, before_save_df, PROVINCE_TIME_KEY, "left")

    counter = RowCounter(
        samples="true",
        changed_by_reload="(abs(predicted - before_saving) < 1e-6) IS NOT TRUE",
    )
    comparison_df = counter.watch(
        union_batches(
            run_concurrently(
                run.spark,
                *(partial(fit_and_reload, daily_model) for daily_model in daily_models),
            )
        )
    )
    samples_df = materialize(
        comparison_df.selectExpr(
            *keys, "date_time", "split", "power AS actual", "predicted"
        )
    )
    run.report(**counter.counts())
    if run.figures["changed_by_reload"]:
        raise RuntimeError("The saved model does not predict what the fitted one did.")
    return samples_df


def _run_training(
    run: JobRun,
    daily_models: Sequence[DailyModel],
    keys: tuple[str, ...],
    period: Period,
) -> DataFrame:
    samples_df = _train_and_verify(run, daily_models, keys, period)
    run_concurrently(
        run.spark,
        lambda: export_backtest(
            run,
            materialize(
                backtest_rows(with_position(samples_df, SeriesSpec(keys)), keys)
            ),
        ),
        lambda: _report_scores(run, "training", samples_df, [*keys, "split"]),
        lambda: _export_curve(run, "fitted_curve", samples_df, daily_models[0].target),
    )
    return samples_df


def _run_forecast(
    run: JobRun,
    loaded_models: Sequence[tuple[DailyModel, Model]],
    keys: tuple[str, ...],
    period: Period,
    keep_unlabelled: bool,
) -> DataFrame:
    labelled_dfs = (
        attach_labels(
            _predict_curve(daily_model, model, period), daily_model.labels, "actual"
        )
        for daily_model, model in loaded_models
    )
    curves_df = union_batches(labelled_dfs).select(
        *keys, "date_time", "version", "actual", "predicted"
    )
    curves_df = materialize(
        curves_df if keep_unlabelled else curves_df.filter("actual IS NOT NULL")
    )

    weather_driver_dfs = (
        daily_model.weather.drivers.withColumn(
            "technology", F.lit(daily_model.target.technology)
        )
        for daily_model, _ in loaded_models
    )
    baseline_df = union_batches(
        model["distribution"] for _, model in loaded_models
    ).drop(*set(FLEET_KEY) - set(keys))
    drift_df = training.drift_report(
        baseline_df,
        curves_df,
        union_batches(weather_driver_dfs).filter(period.covers()),
        keys,
    )
    forecast_df, *_ = run_concurrently(
        run.spark,
        lambda: _export_curve(run, "forecast", curves_df, loaded_models[0][0].target),
        lambda: _report_scores(
            run, "forecast", metrics.filter_complete_pairs(curves_df), keys
        ),
        lambda: run.publish("drift", drift_df, "csv"),
    )
    return forecast_df


def _smooth_wind_curve(curve_df: DataFrame, *keys: str) -> DataFrame:
    """Add a ``smoothed`` column to a wind curve. Solar is never smoothed, as that would produce nighttime output."""
    return smoothing.smooth_gaussian(
        curve_df, SeriesSpec(("province", *keys)), "predicted", "smoothed"
    )


def _join_wind_and_solar(curves_df: DataFrame, how: str) -> DataFrame:
    """Join the smoothed wind predictions with the solar predictions for publication."""
    wind_df = _smooth_wind_curve(curves_df.filter("technology = 'wind'")).selectExpr(
        *PROVINCE_TIME_KEY, f"smoothed AS {WIND_PREDICTION}"
    )
    solar_df = curves_df.filter("technology = 'solar'").selectExpr(
        *PROVINCE_TIME_KEY, f"predicted AS {SOLAR_PREDICTION}"
    )
    return join_series(wind_df, solar_df, PROVINCE_TIME_KEY, how)


def _export_curve(
    run: JobRun, name: str, curve_df: DataFrame, target: Target
) -> DataFrame:
    """Write a curve as CSV in time order. Wind-only day-ahead curves are written and returned with ``smoothed``."""
    export_df = curve_df
    if "technology" in curve_df.columns:
        export_df = _join_wind_and_solar(curve_df, "full")
    elif (target.technology, target.trade_type) == ("wind", "ahead"):
        export_df = curve_df = materialize(
            _smooth_wind_curve(
                curve_df, *(["version_diff"] if target.for_all_leads else [])
            )
        )
    run.publish(name, export_df.orderBy("date_time", "province"), "csv")
    return curve_df


def _report_scores(
    run: JobRun, name: str, predictions_df: DataFrame, keys: Sequence[str]
) -> None:
    overall_metrics_df = metrics.regression_metrics(
        predictions_df, [], ("n_rows", "business_accuracy", "bias", "mae")
    )
    run_concurrently(
        run.spark,
        lambda: run.publish(
            f"{name}_quintiles", metrics.error_by_quantile(predictions_df, keys), "csv"
        ),
        lambda: run.publish(
            f"{name}_scorecard", metrics.regression_metrics(predictions_df, keys), "csv"
        ),
        lambda: run.report(**overall_metrics_df.first().asDict()),
    )


@variant_of(daily_job, "mode", "technology")
def daily_wind_training(
    spark: SparkSession, data: Data, **options: object
) -> DataFrame:
    """Train and save the day-ahead wind model, and return its prediction for every sample.

    Verifies that the reloaded model gives the same predictions, then exports backtest rows and the smoothed curve.
    """
    return daily_job(spark, data, mode=Mode.TRAIN, technology="wind", **options)


def wind_early_stopping(
    spark: SparkSession,
    data: Data,
    *,
    max_epochs: int = EarlyStopping.max_epochs,
    patience: int = EarlyStopping.patience,
    watch: str = EarlyStopping.watch,
    run_time: datetime = RUN_TIME,
    training_days: DayRange = TRAINING_DAYS,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the day-ahead wind model with early stopping, and return each province's learning curve.

    Training stops per province at ``max_epochs``, or after ``patience`` epochs without improvement in the validation
    metric ``watch`` ('accuracy' or 'loss'). The best epoch is flagged as ``kept`` and saved as the daily job's wind
    model, which must give the same predictions after reloading. The curves are written to ``learning_curve``.
    """
    stopping_params = {"max_epochs": max_epochs, "patience": patience, "watch": watch}
    date_params = {"run_time": run_time, "training_days": training_days}
    with JobRun(
        spark, "wind_early_stopping", out_dir, **date_params, **stopping_params
    ) as run:
        target = Target("wind", stopping=EarlyStopping(**stopping_params))
        inputs = Inputs.of(spark, data)
        store = get_daily_model_store(inputs, model_dir)
        training_period = Period.resolve(run_time.date(), *training_days)
        _train_and_verify(
            run,
            DailyModel.prepare([target], inputs, store, training_period),
            ("province",),
            training_period,
        )
        return run.publish(
            "learning_curve",
            store.load(target.model_name, target.features).tables()["history"],
        )


@variant_of(daily_job, "technology")
def daily_wind_forecast(
    spark: SparkSession, data: Data, **options: object
) -> DataFrame:
    """Score the last twelve days with the saved wind model; cap, evaluate, smooth and export the forecast."""
    return daily_job(spark, data, technology="wind", **options)


@variant_of(daily_job, "technology")
def daily_solar_forecast(
    spark: SparkSession, data: Data, *, mode: str = Mode.REFRESH, **options: object
) -> DataFrame:
    """Train the solar model and forecast the last twelve days, masking nighttime output."""
    return daily_job(spark, data, mode=mode, technology="solar", **options)


@variant_of(daily_job, "technology", "trade_type")
def realtime_wind_forecast(
    spark: SparkSession,
    data: Data,
    *,
    mode: str = Mode.REFRESH,
    market_features: Sequence[str] = DAY_AHEAD_SERIES,
    **options: object,
) -> DataFrame:
    """Train and forecast real-time wind output from weather and previously published day-ahead series."""
    forecast_df = daily_job(
        spark,
        data,
        mode=mode,
        trade_type="realtime",
        market_features=market_features,
        **options,
    )
    return forecast_df.drop("version")


@variant_of(daily_job, "model_type")
def daily_tree_forecast(
    spark: SparkSession, data: Data, *, mode: str = Mode.REFRESH, **options: object
) -> DataFrame:
    """Train boosted trees for wind and solar, and forecast recent and future days with the saved models."""
    return daily_job(
        spark,
        data,
        mode=mode,
        model_type="trees",
        **{**_OPEN_FORECAST_OPTIONS, **options},
    )


def least_squares_wind_model() -> CustomModel:
    """Build an example custom model: a single least-squares regression on hour of day and mean wind speeds."""
    # The tight tolerance matters only when collinear inputs make MLlib fall back to an iterative solver.
    regression = LinearRegression(tol=1e-15, maxIter=1000)
    return CustomModel(
        regression, ("hour_sin", "hour_cos", *WIND_MEASURES), "least_squares"
    )


@variant_of(daily_job, "model_type")
def custom_model_forecast(
    spark: SparkSession,
    data: Data,
    *,
    mode: str = Mode.REFRESH,
    model: CustomModel | None = None,
    **options: object,
) -> DataFrame:
    """Train, save and reload a custom MLlib model, and use it to forecast recent and future days.

    Defaults to forecasting wind output with :func:`least_squares_wind_model`.
    """
    options = {**_OPEN_FORECAST_OPTIONS, "technology": "wind", **options}
    return daily_job(
        spark, data, mode=mode, model=model or least_squares_wind_model(), **options
    )


@variant_of(daily_job, "scope")
def station_weather_forecast(
    spark: SparkSession, data: Data, *, mode: str = Mode.REFRESH, **options: object
) -> DataFrame:
    """Train and forecast wind and solar from station-level weather, at timestamps common to all stations."""
    return daily_job(
        spark, data, mode=mode, scope="station", **{**_OPEN_FORECAST_OPTIONS, **options}
    )


def station_ridge_wind_model() -> StationModel:
    """An example of a caller's model at station scope: one ridge regression with slopes for every station's speeds."""
    # The direct solver would need a matrix whose size is quadratic in the number of stations.
    regression = LinearRegression(regParam=0.05, solver="l-bfgs")
    return StationModel(
        regression, ("hour_sin", "hour_cos", *WIND_MEASURES), "station_ridge"
    )


@variant_of(daily_job, "scope", "model_type")
def station_vector_forecast(
    spark: SparkSession,
    data: Data,
    *,
    mode: str = Mode.REFRESH,
    model: CustomModel | None = None,
    **options: object,
) -> DataFrame:
    """Train a custom MLlib model on sparse vectors of all stations' weather, then save, reload and forecast with it.

    Defaults to forecasting wind output with :func:`station_ridge_wind_model`.
    """
    model = model or station_ridge_wind_model()
    return custom_model_forecast(
        spark, data, mode=mode, model=model, scope="station", **options
    )


@variant_of(daily_job, "scope")
def province_weather_forecast(
    spark: SparkSession, data: Data, *, mode: str = Mode.REFRESH, **options: object
) -> DataFrame:
    """Train and forecast wind and solar from each province's mean weather. Requires no site capacities or graph."""
    return daily_job(
        spark,
        data,
        mode=mode,
        scope="province",
        **{**_OPEN_FORECAST_OPTIONS, **options},
    )


@variant_of(daily_job, "weighted")
def weighted_weather_forecast(
    spark: SparkSession,
    data: Data,
    *,
    mode: str = Mode.REFRESH,
    scope: str | None = None,
    training_days: DayRange = (None, -3),
    forecast_days: DayRange = (-2, None),
    out_dir: str | None = None,
    **options: object,
) -> DataFrame:
    """Train and forecast wind and solar from pre-weighted weather, for the given ``scope`` or each scope separately.

    The weighted feed has a short retention period, so training uses all but the last two days of its history. Each
    scope writes to its own subdirectory of ``out_dir``.
    """
    options = {
        **_OPEN_FORECAST_OPTIONS,
        "mode": mode,
        "training_days": training_days,
        "forecast_days": forecast_days,
        **options,
    }

    def forecast_for_scope(scope_name: str) -> DataFrame:
        forecast_df = daily_job(
            spark,
            data,
            scope=scope_name,
            weighted=True,
            out_dir=out_dir and f"{out_dir}/{scope_name}",
            **options,
        )
        return forecast_df.select(
            "province", F.lit(scope_name).alias("meteo_scope"), *forecast_df.columns[1:]
        )

    scopes = [scope] if scope else WEIGHTED_SCOPES
    return union_batches(
        run_concurrently(
            spark, *(partial(forecast_for_scope, scope_name) for scope_name in scopes)
        )
    )


def daily_lead_forecast(
    spark: SparkSession,
    data: Data,
    *,
    mode: str = Mode.REFRESH,
    lead: int = DAILY_LEADS[1],
    run_time: datetime = RUN_TIME,
    training_days: DayRange = TRAINING_DAYS,
    forecast_days: DayRange = OPEN_FORECAST_DAYS,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train the wind model on weather issued ``lead`` days ahead, and forecast at every lead time up to ``lead``.

    Each lead time is scored using only its own weather. In 'train' mode the training period is scored instead. A model
    saved for a different maximum lead time is rejected. Exports ``forecast``, and ``forecast_scorecard`` per province
    and lead time.
    """
    day_ranges = {"training_days": training_days, "forecast_days": forecast_days}
    with JobRun(
        spark,
        "daily_lead_forecast",
        out_dir,
        mode=mode,
        lead=lead,
        run_time=run_time,
        **day_ranges,
    ) as run:
        mode, target = Mode(mode), Target(
            "wind", feed=WeatherFeed(lead=lead), for_all_leads=True
        )
        training_period, forecast_period = (
            Period.resolve(run_time.date(), *bounds) for bounds in day_ranges.values()
        )
        forecast_period = training_period if mode is Mode.TRAIN else forecast_period
        run.parameters.update(
            training_period=training_period, forecast_period=forecast_period
        )
        inputs = Inputs.of(spark, data)
        store = get_daily_model_store(inputs, model_dir)
        should_train = mode is not Mode.PREDICT or not store.exists(target.model_name)
        scoring_period = forecast_period.widen(days_before=HISTORY_DAYS)
        read_period = scoring_period.hull(
            training_period if should_train else forecast_period
        )

        weather_by_lead = SiteWeather.by_lead(inputs, "wind", read_period, (0, lead))
        # Training uses only the longest lead time, so the others need just the scoring period.
        weather_by_lead |= {
            lead_time: weather_by_lead[lead_time].within(scoring_period)
            for lead_time in range(lead)
        }
        labels_df, *city_weather_by_lead = run_concurrently(
            spark,
            lambda: materialize(datasets.labels(inputs, ["wind"], period=read_period)),
            *(
                partial(city_weather, site_weather, "wind")
                for site_weather in weather_by_lead.values()
            ),
        )
        max_lead_model = DailyModel(
            target,
            inputs,
            store,
            city_weather_by_lead[-1],
            city_weather_by_lead[-1].times,
            labels_df,
        )
        if should_train:
            max_lead_model.train(training_period)
        run.report(trained=should_train)
        model = max_lead_model.load(training_period.end)
        curves_df = union_batches(
            _predict_curve(
                replace(max_lead_model, weather=lead_weather, times=lead_weather.times),
                model,
                forecast_period,
            ).withColumn("version_diff", F.lit(lead_time))
            for lead_time, lead_weather in zip(weather_by_lead, city_weather_by_lead)
        )
        keys = ("province", "version_diff")
        labelled_df = attach_labels(curves_df, labels_df, "actual")
        curves_df = materialize(
            labelled_df.select(*keys, "date_time", "version", "actual", "predicted")
        )
        forecast_df, _ = run_concurrently(
            spark,
            lambda: _export_curve(run, "forecast", curves_df, target),
            lambda: _report_scores(
                run, "forecast", metrics.filter_complete_pairs(curves_df), keys
            ),
        )
        return forecast_df


def forecast_from_run_date(
    inputs: Inputs, run_time: datetime, model_dir: str | None
) -> DataFrame:
    """Return the saved daily models' materialized forecast from the run date onward, formatted as a new store version."""
    training_period = Period.resolve(run_time.date(), *TRAINING_DAYS)
    forecast_period = Period(start=run_time.date())
    loaded_models = load_or_train_models(
        [Target(name) for name in TECHNOLOGIES],
        inputs,
        model_dir,
        training_period,
        forecast_period,
    )
    curves_df = materialize(
        union_batches(
            _predict_curve(daily_model, model, forecast_period)
            for daily_model, model in loaded_models
        )
    )
    return materialize(
        layouts.format_publication(
            _join_wind_and_solar(curves_df, "left"),
            datasets.get_fleet_capacity(inputs),
            run_time,
        )
    )


def day_ahead_publication(
    spark: SparkSession,
    data: Data,
    *,
    run_time: datetime = RUN_TIME,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Forecast wind and solar output from the run date onward, and upsert it into the forecast store as a new version.

    Uses the saved daily models, training any missing model first.
    """
    with JobRun(spark, "day_ahead_publication", out_dir, run_time=run_time) as run:
        inputs = Inputs.of(spark, data)
        forecast_df = forecast_from_run_date(inputs, run_time, model_dir)
        store = ForecastStore(run, inputs)
        update_conditions = dict.fromkeys(
            (*PREDICTIONS, "version_diff", "update_time"), F.lit(True)
        )
        updates_df = forecast_df.withColumn("version_diff", lead_days())
        partition_dates = collect_partition_dates(with_date_partition(updates_df))
        merged_df = mutations.upsert_by_key(
            store.forecasts(partition_dates),
            updates_df,
            FORECAST_KEY,
            update_conditions,
            ["version"],
        )
        counter = RowCounter(
            rows_inserted="status = 'inserted'", rows_updated="status = 'updated'"
        )
        store.write(partition_dates, counter.watch(merged_df))
        run.report(**counter.counts())
        return forecast_df


def power_curve_forecast(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Run the daily wind job with a cubic power curve, the baseline that other models must beat.

    Saves the curves as ``power_curves`` and scores from that table. Writes ``forecast`` and ``daily_scores`` as CSV.
    """
    with JobRun(spark, "power_curve_forecast", out_dir) as run:
        inputs = Inputs.of(spark, data)
        site_weather, labels_df = datasets.load_weather_and_labels(inputs, ["wind"])
        power_curves_df = run.publish(
            "power_curves", fit_curves(site_weather, labels_df)
        )
        grid_df = site_weather.grid(
            sites=power_curves_df.filter("k IS NOT NULL").select(*SITE_KEY, "k")
        )
        predictions_df = grid_df.selectExpr(
            *PROVINCE_TIME_KEY, "version", f"k * pow({WIND_SPEED}, 3) AS predicted"
        ).dropna()
        clipped_df = limits.clip_power(
            predictions_df, datasets.get_fleet_capacity(inputs), "predicted"
        )
        curve_df = materialize(attach_labels(clipped_df, labels_df, "actual"))

        evaluation_df = metrics.filter_complete_pairs(curve_df).withColumn(
            "info_date", F.to_date("date_time")
        )
        scores_df = metrics.regression_metrics(
            evaluation_df,
            ["province", "info_date"],
            ("business_accuracy", "bias", "mae"),
        )
        forecast_df, _ = run_concurrently(
            spark,
            lambda: _export_curve(run, "forecast", curve_df, Target("wind")),
            lambda: run.publish("daily_scores", scores_df, "csv"),
        )
        return forecast_df.select(
            *PROVINCE_TIME_KEY, "version", "predicted", "smoothed", "actual"
        )
