"""The daily forecaster at station scope.

A province may have thousands of stations and only a few hundred labelled times, so one regression on all their values
would be huge and ill-posed. Instead each station gets a ridge regression of its own, the stations' forecasts are
blended by how well they fitted, and a line per province restores the amplitude that averaging takes away. Work and
model size grow only in proportion to the stations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.models.pooled import PooledRidge, solar_ridge, wind_ridge
from heliovane.models.store import FitResult, Model
from heliovane.operators.features import (
    PROVINCE_TIME_KEY,
    weighted_mean,
    with_pooled_features,
)
from heliovane.operators.joins import salted_join
from heliovane.operators.stations import STATION_KEY
from heliovane.session import materialize

_CALIBRATION = PooledRidge({"blended": "blended"}, penalty=1e-3)


@dataclass(frozen=True)
class StationBlend:
    """An ensemble of per-station ``ridge`` models, saved as 'coefficients', 'trust' (weights) and 'calibration'."""

    ridge: PooledRidge
    reads: ClassVar[str] = "features"

    @property
    def features(self) -> tuple[str, ...]:
        return self.ridge.features

    def fit(
        self,
        train_df: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> FitResult:
        samples = materialize(with_pooled_features(train_df, weather))
        coefficients = self.ridge.learn(samples, extra_features)
        scored = self.ridge.score(coefficients, samples, extra_features)
        # Add 1 MW^2 to the variance so that a perfectly fitted station does not get an infinite weight.
        variance = (
            F.ifnull(weighted_mean("pow(predicted - power, 2)", "weight"), F.lit(0.0))
            + 1
        )
        blend_weights = materialize(
            scored.groupBy(*STATION_KEY).agg((1 / variance).alias("trust"))
        )
        calibrated = _CALIBRATION.fit(
            train_df, materialize(_blend_predictions(scored, blend_weights))
        )
        model = {
            "coefficients": coefficients,
            "trust": blend_weights,
            "calibration": calibrated.model["coefficients"],
        }
        return FitResult(model, calibrated.in_sample)

    def predict(
        self,
        model: Model,
        times: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> DataFrame:
        scored = self.ridge.score(
            model["coefficients"], with_pooled_features(times, weather), extra_features
        )
        return _CALIBRATION.predict(
            {"coefficients": model["calibration"]},
            times,
            _blend_predictions(scored, model["trust"]),
        )

    def describe(self) -> dict[str, Any]:
        return asdict(self)


def _blend_predictions(scored: DataFrame, blend_weights: DataFrame) -> DataFrame:
    return (
        salted_join(scored, blend_weights, STATION_KEY)
        .groupBy(*PROVINCE_TIME_KEY)
        .agg(weighted_mean("predicted", "trust").alias("blended"))
    )


STATION_BLEND = {
    "wind": StationBlend(replace(wind_ridge("windspeed_200m"), keys=STATION_KEY)),
    "solar": StationBlend(
        replace(
            solar_ridge(felt_heat="apparent_temperature - temperature_2m"),
            keys=STATION_KEY,
        )
    ),
}
