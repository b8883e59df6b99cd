"""The daily wind forecaster: site attention, graph mixing, a learned power curve and a day of history.

Each province gets its own model, and all are fitted together:

1. The site graph is built from the training timestamps.
2. A site's ``attention`` increases with its capacity and with how well its wind speed explains the province's output.
   Propagating that attention along the graph's edges gives each site's ``reach``.
3. Sites are pooled under both weightings into a fixed-width feature set: the power curve segments, the mixed
   (reach-weighted) speeds, and rolling means of the mixed speed over increasingly long windows of the last 96 rows.
4. A weighted ridge regression combines them. With held-out samples it is trained in epochs with early stopping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions.calendar import time_features
from heliovane.models.epochs import TrainingResult
from heliovane.models.ridge import fit_ridge, normal_equations, score_ridge
from heliovane.models.store import FitResult, Model
from heliovane.operators.features import (
    PROVINCE_TIME_KEY,
    WIND_TERMS,
    join_on_province_time,
    weighted_mean,
)
from heliovane.operators.graph import build_site_graph
from heliovane.operators.joins import salted_join, join_series
from heliovane.operators.sequences import WINDOW_STEPS
from heliovane.operators.series import BLOCK_COL, OWNED_COL, with_overlap
from heliovane.operators.sites import SITE_KEY
from heliovane.operators.weather import PROVINCE_SERIES
from heliovane.session import materialize
from heliovane.sources.schemas import WIND_SPEED

# Knots of the piecewise linear power curve, in m/s. Outside this range only the mixed speeds affect the prediction.
CURVE_SEGMENTS = {
    f"curve_{low}_{high}": (low, high)
    for low, high in pairwise((2, 4, 6, 8, 10, 12, 14, 20))
}
# Lookback windows, as inclusive (minimum, maximum) lags in rows.
HISTORY_LAG_RANGES = {
    f"history_{start}_{stop - 1}": (start, stop - 1)
    for start, stop in pairwise((1, 4, 12, 24, 48, WINDOW_STEPS))
}
# Rows per partial sum. The longer lookback windows are exact multiples of this size.
_RUN = 12
FEATURES = (
    *CURVE_SEGMENTS,
    "mixed_100m",
    "mixed_200m",
    *WIND_TERMS,
    *HISTORY_LAG_RANGES,
    "hour_sin",
    "hour_cos",
)
PENALTY = 0.01
# In m/s. Without this floor, a curve segment with little training data would have an unconstrained slope.
MIN_DEVIATION = 1.0


def curve_segment_sql(speed: str, low: float, high: float) -> str:
    """Return SQL for one power curve segment: the speed clipped to ``[low, high]``, preserving nulls."""
    return f"IF({speed} IS NULL, NULL, least(greatest({speed}, {low}), {high}))"


def pooled_terms(prefix: str = "") -> dict[str, tuple[str, str]]:
    """Map each pooled feature to its city-level SQL expression, over columns with ``prefix``, and its weight column."""
    return {
        **{
            name: (curve_segment_sql(prefix + WIND_SPEED, *bounds), "attention")
            for name, bounds in CURVE_SEGMENTS.items()
        },
        **{
            f"mixed_{height}": (f"{prefix}windspeed_{height}", "reach")
            for height in ("100m", "200m")
        },
        **{name: (prefix + name, "attention") for name in WIND_TERMS},
    }


def site_weights(training: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the ``attention`` and ``reach`` weights of each observed site; each sums to 1 within a province.

    Attention is capacity times the signal-to-noise ratio of the site's wind speed as a predictor of ``power``. To get
    reach, each site's attention is distributed over its neighbours, including itself, by a softmax of the edge weights.
    """
    correlation = f"try_divide(covar_pop({WIND_SPEED}, power), stddev_pop({WIND_SPEED}) * stddev_pop(power))"
    site_correlations = (
        training.filter(F.isnotnull(WIND_SPEED))
        .groupBy(*SITE_KEY)
        .agg(F.expr(f"{correlation} AS _fit"))
    )
    r_squared = "pow(least(greatest(_fit, 0.05D), 0.99D), 2)"
    site_stats = nodes.filter("observed").join(
        site_correlations, list(SITE_KEY), "left"
    )
    score = F.expr(f"capacity * {r_squared} / (1 - {r_squared})")
    attention = site_stats.select(
        *SITE_KEY,
        (score / F.sum(score).over(Window.partitionBy("province"))).alias("attention"),
    )

    sources = nodes.filter("observed").selectExpr("province", "city AS source_city")
    softmax_weight = F.exp("weight") / F.sum(F.exp("weight")).over(
        Window.partitionBy("province", "target_city")
    )
    weighted_edges = (
        edges.join(sources, ["province", "source_city"], "left_semi")
        .withColumn("_share", softmax_weight)
        .join(
            attention.withColumnRenamed("city", "target_city"),
            ["province", "target_city"],
        )
    )
    return weighted_edges.groupBy("province", F.col("source_city").alias("city")).agg(
        F.expr("max(IF(source_city = target_city, attention, NULL)) AS attention"),
        F.expr("sum(attention * _share) AS reach"),
    )


def with_rolling_means(pooled: DataFrame, window: WindowSpec) -> DataFrame:
    """Add rolling means of the mixed speed over :data:`HISTORY_LAG_RANGES`; empty windows use the current value."""
    # Spark recomputes a sliding frame for every row, so build the long windows from short partial sums.
    short_window = window.rowsBetween(1 - _RUN, 0)
    partial_sums = pooled.withColumns(
        {
            "_sum": F.sum("mixed_100m").over(short_window),
            "_count": F.count("mixed_100m").over(short_window),
        }
    )

    def rolling_mean(min_lag: int, max_lag: int) -> Column:
        if (max_lag + 1 - min_lag) % _RUN:
            return F.avg("mixed_100m").over(window.rowsBetween(-max_lag, -min_lag))
        total, count = (
            sum(
                F.coalesce(F.lag(column, lag).over(window), F.lit(0))
                for lag in range(min_lag, max_lag, _RUN)
            )
            for column in ("_sum", "_count")
        )
        return F.try_divide(total, count)

    means = {
        name: F.coalesce(rolling_mean(*lag_range), "mixed_100m")
        for name, lag_range in HISTORY_LAG_RANGES.items()
    }
    return partial_sums.withColumns(means).drop("_sum", "_count")


def build_features(
    times: DataFrame, features: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add :data:`FEATURES` to ``times``, one row per province and time, from the city-level wind ``features``.

    Weights are renormalized over the cities with a value at each timestamp. Lags are counted in rows of ``times``.
    """
    means = (
        weighted_mean(value, weight).alias(name)
        for name, (value, weight) in pooled_terms().items()
    )
    pooled = (
        salted_join(features, sites, SITE_KEY).groupBy(*PROVINCE_TIME_KEY).agg(*means)
    )
    # Split the times into overlapping blocks before the join, while the rows are still narrow.
    blocks = join_series(
        with_overlap(times, PROVINCE_SERIES, before=WINDOW_STEPS - 1),
        pooled,
        PROVINCE_TIME_KEY,
        "left",
    )
    with_history = (
        with_rolling_means(blocks, PROVINCE_SERIES.within_block())
        .filter(OWNED_COL)
        .drop(BLOCK_COL, OWNED_COL)
    )
    return with_history.withColumns(
        {name: value for name, value in time_features().items() if name in FEATURES}
    )


def fit(
    rows: DataFrame,
    features: DataFrame,
    nodes: DataFrame,
    extra: Sequence[str] = (),
    in_epochs: (
        Callable[[DataFrame, DataFrame, Sequence[str]], TrainingResult] | None
    ) = None,
) -> FitResult:
    """Fit ``power`` on the rows with a positive ``weight``; other rows are used only for history or validation.

    ``extra`` lists additional feature columns of ``rows``. The model tables are 'graph', 'sites' and 'coefficients'. If
    given, ``in_epochs`` trains on (samples, normal equations, feature names), and its 'history' table is included too.
    """
    city_speeds = features.select(
        *SITE_KEY, "date_time", "site_rank", "n_sites", WIND_SPEED
    )
    training = materialize(
        join_on_province_time(
            city_speeds, rows.filter("weight > 0").select(*PROVINCE_TIME_KEY, "power")
        ).dropna(subset="power")
    )
    speeds = training.selectExpr("*", "'wind' AS technology", f"{WIND_SPEED} AS value")
    graph = materialize(build_site_graph(nodes, speeds))
    sites = materialize(site_weights(training, nodes, graph))
    samples = materialize(build_features(rows, features, sites))
    feature_names = [*FEATURES, *extra]
    ridge_args = (samples, ["province"], feature_names, "power", "weight")
    # build_features already partitions each province's rows into blocks, so aggregate within those partitions.
    ridge_options = {"chunk": None, "penalty": PENALTY, "min_deviation": MIN_DEVIATION}
    model = {"graph": graph, "sites": sites}
    if in_epochs:
        coefficients, model["history"] = in_epochs(
            samples, normal_equations(*ridge_args, **ridge_options), feature_names
        )
    else:
        coefficients = fit_ridge(*ridge_args, **ridge_options)
    model["coefficients"] = materialize(coefficients)
    return FitResult(
        model,
        score_ridge(
            samples, model["coefficients"], ["province"], feature_names, "predicted"
        ),
    )


def predict(
    model: Model, times: DataFrame, features: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Add the unclipped ``predicted`` power to ``times`` for every province that has a model."""
    samples = build_features(times, features, model["sites"])
    scored = score_ridge(
        samples, model["coefficients"], ["province"], [*FEATURES, *extra], "predicted"
    )
    return scored.select(*times.columns, "predicted")
