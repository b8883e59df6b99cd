"""The daily forecaster protocol, and implementations that use weather pooled to one row per province and timestamp."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any, ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.models import trees, wind
from heliovane.models.ridge import fit_ridge, score_ridge
from heliovane.models.store import FitResult, Model
from heliovane.operators.features import (
    TIME_FEATURES,
    WEATHER_FEATURES,
    WIND_TERMS,
    with_pooled_features,
)
from heliovane.operators.weather import PROVINCE_SERIES
from heliovane.session import materialize
from heliovane.sources.schemas import RADIATION, WIND_SPEED


class Forecaster(Protocol):
    """Predicts power from weather. ``extra_features`` lists additional columns of ``train_df`` and ``times`` to use."""

    # The name of the fleet weather table to read, and the ordered features taken from it.
    reads: ClassVar[str]
    features: Sequence[str]

    def fit(
        self,
        train_df: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> FitResult:
        """Fit a model of ``power`` on the rows with a positive ``weight``."""

    def predict(
        self,
        model: Model,
        times: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> DataFrame:
        """Add the unclipped ``predicted`` power to ``times`` for every province seen in training."""

    def describe(self) -> dict[str, Any]:
        """Return the settings to store in the saved model's metadata."""


@dataclass(frozen=True)
class PooledRidge:
    """One ridge regression per key. ``terms`` maps feature names to SQL expressions."""

    terms: Mapping[str, str]
    penalty: float
    min_deviation: float = 0.0
    keys: tuple[str, ...] = ("province",)
    reads: ClassVar[str] = "pooled"

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.terms)

    def fit(
        self,
        train_df: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> FitResult:
        model = {
            "coefficients": self.learn(
                with_pooled_features(train_df, weather), extra_features
            )
        }
        return FitResult(model, self.predict(model, train_df, weather, extra_features))

    def predict(
        self,
        model: Model,
        times: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> DataFrame:
        return self.score(
            model["coefficients"], with_pooled_features(times, weather), extra_features
        ).select(*times.columns, "predicted")

    def describe(self) -> dict[str, Any]:
        return asdict(self)

    def inputs(self, columns: Sequence[str]) -> list[str]:
        """Return the subset of ``columns`` referenced by the term expressions."""
        tokens = set(re.findall(r"\w+", " ".join(self.terms.values())))
        return [name for name in columns if name in tokens]

    def learn(
        self,
        samples: DataFrame,
        extra_features: Sequence[str] = (),
        *,
        in_blocks: bool = False,
    ) -> DataFrame:
        """Fit on samples already joined with weather and return the materialized coefficients table.

        Set ``in_blocks`` to avoid shuffling samples that are already partitioned into per-province blocks.
        """
        coefficients = fit_ridge(
            self._with_terms(samples),
            self.keys,
            [*self.terms, *extra_features],
            "power",
            "weight",
            chunk=(
                None
                if in_blocks
                else clock.step_index("date_time", PROVINCE_SERIES.block)
            ),
            penalty=self.penalty,
            min_deviation=self.min_deviation,
        )
        return materialize(coefficients)

    def score(
        self, coefficients: DataFrame, df: DataFrame, extra_features: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``predicted`` to rows already joined with weather."""
        return score_ridge(
            self._with_terms(df),
            coefficients,
            self.keys,
            [*self.terms, *extra_features],
            "predicted",
        )

    def _with_terms(self, df: DataFrame) -> DataFrame:
        return df.withColumns({name: F.expr(sql) for name, sql in self.terms.items()})


@dataclass(frozen=True)
class PooledTrees:
    """One boosted-tree model for all provinces, trained on every row with a positive weight, weighted equally."""

    features: tuple[str, ...]
    settings: trees.TreeSettings = trees.REGRESSION_DEFAULTS
    reads: ClassVar[str] = "pooled"

    def fit(
        self,
        train_df: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> FitResult:
        samples = with_pooled_features(train_df.filter("weight > 0"), weather)
        model = trees.train_boosted_trees(
            samples,
            [*self.features, *extra_features],
            replace(self.settings, refit=True),
        )
        tree_count_df = train_df.sparkSession.range(1).select(
            F.lit(trees.tree_count(model)).alias("n_trees")
        )
        return FitResult(
            {**model, "tree_count": tree_count_df},
            self.predict(model, train_df, weather, extra_features),
        )

    def predict(
        self,
        model: Model,
        times: DataFrame,
        weather: DataFrame,
        extra_features: Sequence[str] = (),
    ) -> DataFrame:
        scored = trees.score_trees(
            with_pooled_features(times, weather),
            model,
            [*self.features, *extra_features],
        )
        return scored.select(*times.columns, "predicted")

    def describe(self) -> dict[str, Any]:
        return asdict(self)


def tree_features(technology: str) -> tuple[str, ...]:
    """Return the tree model's feature names for city weather: the driver, pooled weather and time features."""
    return ("driver", *WEATHER_FEATURES[technology], *TIME_FEATURES[technology])


def wind_ridge(*columns: str) -> PooledRidge:
    """Build a ridge model from a piecewise-linear power curve on pooled wind speed, the hour and extra ``columns``."""
    segment_terms = {
        name: wind.curve_segment_sql(WIND_SPEED, *bounds)
        for name, bounds in wind.CURVE_SEGMENTS.items()
    }
    linear_terms = {
        name: name for name in (WIND_SPEED, *columns, "hour_sin", "hour_cos")
    }
    return PooledRidge(
        {**segment_terms, **linear_terms}, wind.PENALTY, wind.MIN_DEVIATION
    )


def solar_ridge(*columns: str, **extra_factors: str) -> PooledRidge:
    """Build a ridge model with radiation interaction terms, since output is roughly proportional to radiation."""
    factors = {"radiation": RADIATION, "heat": "temp_above_25", "humidity": "humidity"}
    factors |= {"hour_sin": "hour_sin", "hour_cos": "hour_cos", **extra_factors}
    interaction_terms = {
        f"radiation_x_{name}": f"{RADIATION} * ({factor})"
        for name, factor in factors.items()
    }
    linear_terms = {
        name: name
        for name in (
            RADIATION,
            "cloudcover_x_shortwave",
            *columns,
            "hour_sin",
            "hour_cos",
        )
    }
    return PooledRidge({**linear_terms, **interaction_terms}, penalty=0.003)


CITY_RIDGE = {
    "wind": wind_ridge("windspeed_200m", *WIND_TERMS),
    "solar": solar_ridge("rad_diff_1h", "rad_diff_3h"),
}
PROVINCE_RIDGE = {
    "wind": wind_ridge("windspeed_10m", "windspeed_200m"),
    "solar": solar_ridge(),
}
WEIGHTED_RIDGE = {"wind": wind_ridge(), "solar": solar_ridge()}
