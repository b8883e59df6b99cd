"""A user-defined MLlib model with per-station features, so it can learn which stations are near the plants."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from heliovane.models.estimators import (
    CustomModel,
    fit_global_model,
    predict_global_model,
)
from heliovane.models.store import FeatureMismatchError, FitResult, Model
from heliovane.operators.features import PROVINCE_TIME_KEY, with_pooled_features
from heliovane.operators.joins import join_series
from heliovane.operators.station_vectors import (
    STATION_VECTOR,
    build_station_vectors,
    build_vector_layout,
    vector_width,
)


@dataclass(frozen=True)
class StationModel(CustomModel):
    """A :class:`CustomModel` for station scope, which gets each weather feature once per station instead of its mean.

    Its sparse vector has the other features first, and then the entries of
    :func:`~heliovane.operators.station_vectors.station_vectors`, whose 'layout' is saved with the model. MLlib sends
    a model to every task, so more than ``max_width`` such entries are refused. The daily job's own station model is a
    table, and has no such bound.
    """

    max_width: int = 100_000
    reads: ClassVar[str] = "features"

    def fit(
        self,
        train_df: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> FitResult:
        measures = self._measures(weather)
        samples = train_df.filter("weight > 0")
        layout = build_vector_layout(
            join_series(weather, samples, PROVINCE_TIME_KEY, "left_semi"), measures
        )
        if (width := vector_width(layout)) > self.max_width:
            raise ValueError(
                f"The stations need {width} entries, but max_width is {self.max_width}; list fewer."
            )
        model = {"layout": layout}
        if not width:
            return FitResult(model, predict_global_model(model, train_df))
        vectors = build_station_vectors(weather, layout, measures)
        columns = [
            *(name for name in self.features if name not in measures),
            *extra_features,
            STATION_VECTOR,
        ]
        model |= fit_global_model(
            _with_vectors(samples, vectors), columns, self.estimator.copy().fit
        )
        return FitResult(model, _score(model, train_df, vectors))

    def predict(
        self,
        model: Model,
        times: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> DataFrame:
        if "layout" not in model:
            raise FeatureMismatchError(
                f"The model {self.name} was trained on means, not on each station's weather."
            )
        if "pipeline" not in model:
            return predict_global_model(model, times)
        return _score(
            model,
            times,
            build_station_vectors(weather, model["layout"], self._measures(weather)),
        )

    def _measures(self, weather: DataFrame) -> list[str]:
        if not (
            measures := [name for name in self.features if name in weather.columns]
        ):
            raise FeatureMismatchError(
                f"None of {list(self.features)} is among the stations' {weather.columns}."
            )
        return measures


def _with_vectors(times: DataFrame, vectors: DataFrame) -> DataFrame:
    return with_pooled_features(times, vectors).filter(f"{STATION_VECTOR} IS NOT NULL")


def _score(model: Model, times: DataFrame, vectors: DataFrame) -> DataFrame:
    return predict_global_model(model, _with_vectors(times, vectors)).select(
        *times.columns, "predicted"
    )
