"""Jobs that train and evaluate models on a chronological train/validation split of the cleaned training set."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, replace
from fractions import Fraction
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.models import trees
from heliovane.models.estimators import RELATIVE_POWER
from heliovane.models.pooled import CITY_RIDGE, tree_features
from heliovane.models.store import Mode, Model, ModelStore
from heliovane.models.trees import (
    CLASSIFICATION_DEFAULTS,
    REGRESSION_DEFAULTS,
    TreeSettings,
)
from heliovane.operators import features, limits, metrics, training
from heliovane.operators.anomalies import FLEET_KEY
from heliovane.operators.features import PROVINCE_TIME_KEY
from heliovane.operators.joins import salted_join, union_batches
from heliovane.operators.metrics import DEFAULT_LOSS
from heliovane.operators.quantiles import exact_quantiles
from heliovane.plans import datasets
from heliovane.plans.datasets import LabelScreening
from heliovane.runs import JobRun
from heliovane.session import RowCounter, run_concurrently, materialize
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import TECHNOLOGIES

log = logging.getLogger(__name__)

# Wind uses MAPE. Solar uses RMSE because its output nears 0 twice a day, where percentage errors are unreliable.
TUNING_METRIC = {"wind": "mape", "solar": "rmse"}
# Candidates tried in addition to the defaults. They form an orthogonal array: each pairwise combination of depth,
# learning rate and sampling fraction occurs once. Early-stopping patience scales inversely with the learning rate
# to keep the effective look-ahead constant.
_LOOK_AHEAD = REGRESSION_DEFAULTS.patience * REGRESSION_DEFAULTS.learning_rate
SEARCH_SPACE = tuple(
    replace(
        REGRESSION_DEFAULTS,
        max_depth=depth,
        learning_rate=rate,
        row_share=sample_fraction,
        feature_share=sample_fraction,
        patience=round(_LOOK_AHEAD / rate),
    )
    for depth_index, depth in enumerate((10, 5, 3))
    for rate_index, rate in enumerate((0.02, 0.06, 0.15))
    for sample_fraction in [(0.6, 0.8, 1.0)[(depth_index + rate_index) % 3]]
)


class _TreeDataset:
    """Labels and features for one technology, with the training and scoring logic shared by all tree jobs."""

    def __init__(
        self, technology: str, rows: DataFrame, weather: DataFrame, fleet: DataFrame
    ) -> None:
        self.technology = technology
        self.features = tree_features(technology)
        self._fleet = fleet
        # Training rows come first in each series, so the tree trainer can reuse the split's position and n_train.
        features_df = _with_weather(rows, technology, weather).selectExpr(
            *FLEET_KEY,
            "date_time",
            "split",
            "position",
            "n_train AS length",
            "power",
            *self.features,
        )
        self.rows = materialize(
            trees.cast_features_to_float(features_df, self.features)
        )
        self.train, self.validation = (
            self.rows.filter(F.col("split") == split)
            for split in ("train", "validation")
        )

    def fit(self, settings: TreeSettings, label: str = RELATIVE_POWER) -> Model:
        """Fit boosted trees on the training split. ``label`` is a SQL expression and defaults to relative power."""
        return trees.train_boosted_trees(
            self.train, self.features, settings, label, prepared=True
        )

    def fit_all(
        self, defaults: TreeSettings, *candidates: TreeSettings
    ) -> list[Model | None]:
        """Fit the default and candidate settings concurrently. Failed candidates are logged and returned as None."""

        def try_fit(settings: TreeSettings) -> Model | None:
            try:
                return train(settings)
            except (ValueError, PySparkException, Py4JJavaError) as error:
                log.error(
                    "The %s trees cannot be fitted with %s: %s",
                    self.technology,
                    settings,
                    error,
                )
                return None

        with trees.tree_trainer(self.train, self.features, prepared=True) as train:
            fit_tasks = (partial(try_fit, settings) for settings in candidates)
            return run_concurrently(
                self.rows.sparkSession, partial(train, defaults), *fit_tasks
            )

    def forecast(self, model: Model, rows: DataFrame) -> DataFrame:
        """Add the regression model's ``predicted`` power column, clipped to physical limits."""
        scored_df = trees.score_trees(rows, model, self.features)
        if self.technology == "wind":
            return limits.clip_power(scored_df, self._fleet, "predicted")
        return scored_df.withColumn("predicted", F.greatest("predicted", F.lit(0.0)))

    def save(
        self, store: ModelStore, name: str, model: Model, settings: TreeSettings
    ) -> None:
        """Save the model with its tree count, its settings and this dataset's feature order."""
        store.save(
            name,
            self.features,
            model,
            settings=asdict(settings),
            n_trees=trees.tree_count(model),
        )

    def load(self, store: ModelStore, name: str) -> Model:
        """Load a saved model, raising an error if its features do not match this dataset's."""
        return store.load(name, self.features).parts()


def _load_labels_and_weather(
    inputs: Inputs, technologies: Sequence[str]
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load the labels with anomaly flags and the weather features for each technology.

    Weather features are aggregated by province and timestamp within the tasks that compute them.
    """
    screening = LabelScreening(inputs, technologies, with_features=True)
    weather_tasks = (
        partial(screening.weather.pooled, technology) for technology in technologies
    )
    flagged_df, *weather_dfs = run_concurrently(
        inputs.spark, screening.flagged, *weather_tasks
    )
    return flagged_df, dict(zip(technologies, weather_dfs))


def _with_weather(rows: DataFrame, technology: str, weather: DataFrame) -> DataFrame:
    return features.with_pooled_features(
        rows.filter(F.col("technology") == technology), weather
    )


def _build_tree_datasets(
    inputs: Inputs, technologies: Sequence[str]
) -> list[_TreeDataset]:
    flagged_df, weather_dfs = _load_labels_and_weather(inputs, technologies)
    labels_df = datasets.build_training_set(flagged_df)
    fleet_df = datasets.get_fleet_capacity(inputs)
    return run_concurrently(
        inputs.spark,
        *(
            partial(_TreeDataset, name, labels_df, weather_dfs[name], fleet_df)
            for name in technologies
        ),
    )


def boosted_tree_forecast(
    spark: SparkSession,
    data: Data,
    *,
    mode: str = Mode.REFRESH,
    out_dir: str | None = None,
    model_dir: str | None = None,
    settings: TreeSettings = REGRESSION_DEFAULTS,
) -> DataFrame:
    """Train, save and reload boosted trees for wind and solar, and score the validation split of each series.

    In 'predict' mode, models saved to ``model_dir`` by this job or :func:`model_tuning` are reused without retraining.
    """
    with JobRun(
        spark, "boosted_tree_forecast", out_dir, mode=mode, settings=settings
    ) as run:
        mode, store = Mode(mode), ModelStore(
            spark, model_dir or f"{run.out_dir}/models"
        )

        def forecast(dataset: _TreeDataset) -> DataFrame:
            model_name = f"{dataset.technology}-trees"
            if mode is Mode.PREDICT and store.exists(model_name):
                return dataset.forecast(
                    dataset.load(store, model_name), dataset.validation
                )
            model = dataset.fit(settings)
            dataset.save(store, model_name, model, settings)
            pre_save_df = dataset.forecast(model, dataset.validation).withColumnRenamed(
                "predicted", "before_saving"
            )
            mismatch_counter = RowCounter(changed="NOT predicted <=> before_saving")
            post_load_df = mismatch_counter.watch(
                dataset.forecast(dataset.load(store, model_name), pre_save_df)
            )
            scored_df = materialize(
                post_load_df.select(*FLEET_KEY, "date_time", "power", "predicted")
            )
            if mismatch_counter.counts()["changed"]:
                raise RuntimeError(
                    f"The saved {dataset.technology} trees do not predict what the fitted ones did."
                )
            run.report(**{f"{dataset.technology}_trees": trees.tree_count(model)})
            return scored_df

        tree_datasets = _build_tree_datasets(Inputs.of(spark, data), TECHNOLOGIES)
        scored_df = union_batches(
            run_concurrently(
                spark, *(partial(forecast, dataset) for dataset in tree_datasets)
            )
        )
        return scored_df.selectExpr(
            *FLEET_KEY, "date_time", "power AS actual", "predicted"
        )


def high_wind_classifier(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    threshold: float = DEFAULT_LOSS.high_power,
    settings: TreeSettings = CLASSIFICATION_DEFAULTS,
) -> DataFrame:
    """Train, save and reload boosted trees that predict whether wind output will exceed ``threshold`` MW."""
    with JobRun(
        spark, "high_wind_classifier", out_dir, threshold=threshold, settings=settings
    ) as run:
        (dataset,), label_expr = (
            _build_tree_datasets(Inputs.of(spark, data), ["wind"]),
            f"power > {float(threshold)}D",
        )
        store, settings = ModelStore(
            spark, model_dir or f"{run.out_dir}/models"
        ), replace(settings, classify=True)
        dataset.save(
            store, "high-wind-trees", dataset.fit(settings, label_expr), settings
        )
        reloaded_model = dataset.load(store, "high-wind-trees")
        run.report(trees=trees.tree_count(reloaded_model))
        scored_df = trees.classify(dataset.validation, reloaded_model, dataset.features)
        return scored_df.selectExpr(
            *PROVINCE_TIME_KEY,
            f"{label_expr} AS actual",
            "probability",
            "probability >= 0.5D AS predicted",
        )


def model_tuning(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    model_dir: str | None = None,
    search_space: Sequence[TreeSettings] = SEARCH_SPACE,
) -> DataFrame:
    """Evaluate the default hyperparameters and those in ``search_space`` on the chronological validation split.

    Random folds would leak information from rows adjacent to the validation rows. Every trial is written to
    ``tuning_trials``, and each technology's best model is saved. Failed candidates are listed in the run record
    and do not affect other trials; if all of them fail, the defaults are used.
    """
    candidates = list(dict.fromkeys([REGRESSION_DEFAULTS, *search_space]))
    settings_json = F.array(
        *(F.lit(json.dumps(asdict(settings))) for settings in candidates)
    )
    with JobRun(spark, "model_tuning", out_dir, candidates=len(candidates)) as run:
        store = ModelStore(spark, model_dir or f"{run.out_dir}/models")

        def run_trials(dataset: _TreeDataset) -> DataFrame:
            metric = TUNING_METRIC[dataset.technology]
            models = dataset.fit_all(*candidates)
            fitted_models = {
                trial: model for trial, model in enumerate(models) if model is not None
            }
            run.report(
                **{
                    f"{dataset.technology}_failed_trials": [
                        i for i in range(len(models)) if i not in fitted_models
                    ]
                }
            )
            validation_df = dataset.validation.withColumn("actual", F.col("power"))
            predictions_df = union_batches(
                dataset.forecast(fitted_models[i], validation_df).withColumn(
                    "trial", F.lit(i)
                )
                for i in fitted_models
            )
            metrics_df = materialize(
                metrics.regression_metrics(
                    predictions_df, ["technology", "trial"], ["n_rows", metric]
                )
            )
            for best in metrics_df.orderBy(metric, "trial").take(1):
                dataset.save(
                    store,
                    f"{dataset.technology}-trees",
                    fitted_models[best.trial],
                    candidates[best.trial],
                )
            return metrics_df.select(
                "technology",
                F.lit(metric).alias("metric"),
                F.lit(dataset.train.count()).cast("long").alias("n_train"),
                F.col("n_rows").alias("n_validation"),
                "trial",
                settings_json[F.col("trial")].alias("settings"),
                F.col(metric).alias("score"),
            )

        tree_datasets = _build_tree_datasets(Inputs.of(spark, data), TECHNOLOGIES)
        trials_df = union_batches(
            run_concurrently(
                spark, *(partial(run_trials, dataset) for dataset in tree_datasets)
            )
        )
        return (
            run.publish("tuning_trials", trials_df)
            .groupBy("technology", "metric", "n_train", "n_validation")
            .agg(
                F.expr("int(count(score)) AS n_candidates"),
                F.expr("min_by(score, trial) AS default_score"),
                F.expr("min(score) AS best_score"),
                F.expr("min_by(settings, struct(score, trial)) AS best_settings"),
            )
        )


def cleaning_effect_report(
    spark: SparkSession, data: Data, *, out_dir: str | None = None
) -> DataFrame:
    """Report how removing anomalous labels affects each series' training label distribution and validation error.

    Both stages use the same ridge regression: 'raw' trains on all labels before the validation period, and 'clean'
    excludes flagged anomalies. Predictions are written to ``stage_predictions``, and the change in each error metric
    from raw to clean is written to ``cleaning_changes``.
    """
    with JobRun(spark, "cleaning_effect_report", out_dir) as run:
        inputs = Inputs.of(spark, data)
        stage_keys = [*FLEET_KEY, "stage"]
        metric_names = ("mae", "rmse", "accuracy")
        flagged_df, weather_dfs = _load_labels_and_weather(inputs, TECHNOLOGIES)
        flagged_df = materialize(
            flagged_df.select(*FLEET_KEY, "date_time", "power", "driver", "anomaly")
        )
        validation_df = datasets.build_training_set(flagged_df).filter(
            "split = 'validation'"
        )
        cutoffs_df = materialize(
            validation_df.groupBy(*FLEET_KEY).agg(
                F.min("date_time").alias("held_out_from")
            )
        )
        labels_df = salted_join(flagged_df, cutoffs_df, FLEET_KEY, "inner").withColumn(
            "held_out", F.expr("date_time >= held_out_from")
        )
        labels_df = labels_df.filter("NOT (held_out AND anomaly)").select(
            *FLEET_KEY, "date_time", "power", "anomaly", "held_out"
        )
        stage_expr = (
            "explode(IF(anomaly, array('raw'), array('raw', 'clean'))) AS stage"
        )

        def fit_and_score(technology: str) -> tuple[DataFrame, DataFrame]:
            """Return training labels and predictions for both stages, joining labels to weather only once."""
            ridge = replace(CITY_RIDGE[technology], keys=tuple(stage_keys))
            feature_cols = features.WEATHER_FEATURES[technology]
            joined_df = _with_weather(
                labels_df,
                technology,
                weather_dfs[technology].drop(
                    *{*feature_cols} - {*ridge.inputs(feature_cols)}
                ),
            )
            features_df = materialize(
                joined_df.select(*labels_df.columns, *ridge.inputs(joined_df.columns))
            )
            features_df = features_df.selectExpr(
                "*", "1D AS weight", "power AS actual", stage_expr
            )
            train_df = features_df.filter("NOT held_out")
            scored_df = ridge.score(
                ridge.learn(train_df, in_blocks=True), features_df.filter("held_out")
            )
            scored_df = scored_df.select(
                *FLEET_KEY, "date_time", "actual", "stage", "predicted"
            )
            return train_df.select(
                *stage_keys, "date_time", "power"
            ), datasets.apply_physical_limits(scored_df, technology, inputs)

        results = run_concurrently(
            spark, *(partial(fit_and_score, technology) for technology in TECHNOLOGIES)
        )
        train_labels_df, predictions_df = map(union_batches, zip(*results))
        metrics_df = metrics.regression_metrics(
            run.publish("stage_predictions", predictions_df),
            stage_keys,
            ("n_rows", *metric_names),
        )
        change_exprs = (
            F.expr(f"sum(IF(stage = 'clean', {name}, -{name})) AS {name}_change")
            for name in metric_names
        )
        run.publish(
            "cleaning_changes", metrics_df.groupBy(*FLEET_KEY).agg(*change_exprs), "csv"
        )

        label_stats_df = training.fit_scalers(
            train_labels_df, stage_keys, ["power"]
        ).withColumnRenamed("n_rows", "n_train")
        percentiles = (5, 50, 95)
        quantiles_df = exact_quantiles(
            train_labels_df,
            stage_keys,
            "power",
            [Fraction(percentile, 100) for percentile in percentiles],
        )
        return (
            label_stats_df.join(quantiles_df, stage_keys)
            .join(metrics_df, stage_keys)
            .selectExpr(
                *stage_keys,
                "n_train",
                "n_rows AS n_validation",
                *(f"power_{name}" for name in ("mean", "min", "max")),
                *(
                    f"quantiles[{i}] AS power_p{percentile:02d}"
                    for i, percentile in enumerate(percentiles)
                ),
                *metric_names,
            )
        )
