"""Train one global MLlib model across all provinces, using any ``pyspark.ml`` estimator.

Provinces differ in size by orders of magnitude, so the regression label is power normalised by the province's mean
training power. A model has two artifacts: the fitted 'pipeline', and 'scales', the table of per-province means.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.models.store import FitResult, Model, check_features
from heliovane.operators.features import with_pooled_features
from heliovane.operators.joins import salted_join
from heliovane.session import materialize

SCALE_COLUMN = "mean_power"
RELATIVE_POWER = f"power / {SCALE_COLUMN}"


def fit_global_model(
    samples: DataFrame,
    features: Sequence[str],
    fit: Callable[[DataFrame], Transformer],
    label: str = RELATIVE_POWER,
) -> Model:
    """Assemble the ``features`` vector, evaluate the ``label`` SQL expression and call ``fit`` on the result.

    The features may include the province's ``mean_power``. If there are no samples, the model has no pipeline.
    """
    return prepare_global_trainer(materialize(samples), features, label)(fit)


def prepare_global_trainer(
    samples: DataFrame, features: Sequence[str], label: str = RELATIVE_POWER
) -> Callable[[Callable[[DataFrame], Transformer]], Model]:
    """Return :func:`fit_global_model` as a function of ``fit``, to reuse materialized samples across models."""
    # Round away floating-point differences from summation order, so that reruns train on identical labels.
    scales = materialize(
        samples.groupBy("province").agg(F.round(F.avg("power"), 7).alias(SCALE_COLUMN))
    )
    scaled = salted_join(samples, scales, ["province"], "inner")
    _check_feature_columns(features, scaled)
    if scales.isEmpty():
        return lambda fit: {"scales": scales}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(
        scaled.withColumn("label", F.expr(f"double({label})"))
    )
    return lambda fit: {
        "scales": scales,
        "pipeline": PipelineModel([assembler, fit(assembled)]),
    }


def apply_global_pipeline(model: Model, df: DataFrame) -> DataFrame | None:
    """Apply the model's pipeline to rows from provinces seen in training. Return None if there is no pipeline."""
    if "pipeline" not in model:
        return None
    scaled = salted_join(df, model["scales"], ["province"], "inner")
    _check_feature_columns(model["pipeline"].stages[0].getInputCols(), scaled)
    return model["pipeline"].transform(scaled)


def predict_global_model(model: Model, df: DataFrame) -> DataFrame:
    """Add a regressor's unclipped ``predicted`` power, keeping only provinces seen in training."""
    if (scored := apply_global_pipeline(model, df)) is None:
        return df.limit(0).withColumn("predicted", F.lit(0.0))
    return scored.select(
        *df.columns, (F.col("prediction") * F.col(SCALE_COLUMN)).alias("predicted")
    )


def _check_feature_columns(features: Sequence[str], df: DataFrame) -> None:
    check_features(features, [name for name in features if name in df.columns])


def _join_mean_weather(times: DataFrame, mean_weather: DataFrame) -> DataFrame:
    """Join the mean weather onto ``times``, dropping unmatched rows."""
    return (
        with_pooled_features(times, mean_weather.withColumn("_known", F.lit(True)))
        .filter("_known")
        .drop("_known")
    )


@dataclass(frozen=True)
class CustomModel:
    """A user-defined model for the daily job.

    ``estimator`` is any ``pyspark.ml`` estimator or pipeline, including pure-Python ones, whose fitted model can be
    saved and adds a ``prediction`` column. It receives ``features``, a vector of the listed columns in order, and
    ``label``; it may also use the sample ``weight``. Each feature is the unweighted mean of a weather feature over the
    province's areas, a time feature or ``mean_power``, and is never null. The model is saved under ``name``.
    """

    estimator: Estimator
    features: Sequence[str]
    name: str = "custom"
    reads: ClassVar[str] = "means"

    def __post_init__(self) -> None:
        if not isinstance(self.estimator, Estimator):
            raise TypeError(
                f"A custom model needs a pyspark.ml estimator, not {type(self.estimator).__name__}."
            )
        if not self.features or len(set(self.features)) < len(self.features):
            raise ValueError(
                f"A custom model needs some features, each of them once, not {list(self.features)}."
            )
        if not re.fullmatch(r"[\w-]+", self.name):
            raise ValueError(
                f"A model's name becomes part of a path, so it cannot be {self.name!r}."
            )

    def fit(
        self,
        train_df: DataFrame,
        mean_weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> FitResult:
        samples = _join_mean_weather(train_df.filter("weight > 0"), mean_weather)
        model = fit_global_model(
            samples, [*self.features, *extra_features], self.estimator.copy().fit
        )
        return FitResult(
            model, self.predict(model, train_df, mean_weather, extra_features)
        )

    def predict(
        self,
        model: Model,
        times: DataFrame,
        mean_weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> DataFrame:
        return predict_global_model(
            model, _join_mean_weather(times, mean_weather)
        ).select(*times.columns, "predicted")

    def describe(self) -> dict[str, Any]:
        params = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        return {"estimator": type(self.estimator).__name__, "settings": params}
