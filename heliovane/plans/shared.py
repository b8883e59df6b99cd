"""Intermediate datasets derived from the raw tables and shared across forecasts in a run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cache, reduce
from operator import or_
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.models import typical_day
from heliovane.operators import profiles
from heliovane.operators.profiles import Horizon
from heliovane.periods import ALL_TIME, Period
from heliovane.plans import datasets
from heliovane.session import materialize
from heliovane.sources.inputs import Inputs

Once = Callable[[], DataFrame]


@dataclass(frozen=True, kw_only=True)
class SharedInputs(Inputs):
    """Run inputs with the full history of day-ahead ``labels`` and typical-day profiles (``days``) for ``horizons``.

    Each dataset is computed lazily on first access and cached, so a failure only affects forecasts that depend on it.
    """

    horizons: tuple[Horizon, ...]
    labels: Once = field(repr=False, compare=False)
    days: Once = field(repr=False, compare=False)


def share(inputs: Inputs, horizons: Sequence[Horizon]) -> Inputs:
    """Wrap ``inputs`` so concurrent forecasts share intermediate datasets. Each horizon must have a distinct task.

    Returns ``inputs`` unchanged if ``horizons`` is empty, since a daily forecast alone reads only the dates it needs.
    """
    if not horizons:
        return inputs
    return SharedInputs(
        inputs.spark,
        inputs.folder,
        inputs.sources,
        horizons=tuple(horizons),
        labels=_memoize(lambda: datasets.labels(inputs)),
        days=_memoize(lambda: _compute_typical_days(inputs, horizons, ALL_TIME)),
    )


def labels(
    inputs: Inputs, technologies: Sequence[str], trade_type: str, period: Period
) -> DataFrame:
    """Return materialized :func:`heliovane.plans.datasets.labels`, reusing the shared result when available."""
    if isinstance(inputs, SharedInputs) and trade_type == "ahead":
        return inputs.labels().filter(
            F.col("technology").isin(*technologies) & period.covers()
        )
    return materialize(datasets.labels(inputs, technologies, trade_type, period))


def materialize_typical_days(
    inputs: Inputs, horizon: Horizon, issue_period: Period
) -> DataFrame:
    """Return materialized typical-day profiles over ``horizon`` for each city and morning issue in ``issue_period``."""
    if isinstance(inputs, SharedInputs) and horizon in inputs.horizons:
        return inputs.days().filter(
            (F.col("task") == horizon.task) & issue_period.covers("version")
        )
    return materialize(_compute_typical_days(inputs, [horizon], issue_period))


def _compute_typical_days(
    inputs: Inputs, horizons: Sequence[Horizon], issue_period: Period
) -> DataFrame:
    # All revisions of a row have the same issue and timestamp, so Spark pushes this filter below the deduplication.
    horizon_filter = reduce(or_, (horizon.covers() for horizon in horizons))
    station_df = datasets.read_morning_issues(inputs, issue_period).filter(
        horizon_filter
    )
    return profiles.build_typical_days(station_df, list(typical_day.MEASURES), horizons)


def _memoize(build: Once) -> Once:
    lock = Lock()
    cached_build = cache(lambda: materialize(build()))

    def get_or_compute() -> DataFrame:
        with lock:
            return cached_build()

    return get_or_compute
