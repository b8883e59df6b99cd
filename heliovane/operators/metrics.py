"""Forecast evaluation metrics. Operators take pairs: rows with non-null ``predicted`` and ``actual`` power."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.operators.joins import salted_join
from heliovane.operators.quantiles import exact_quantiles
from heliovane.operators.versions import top_n_per_key
from heliovane.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Minimum denominator for percentage errors, in MW.
ACCURACY_FLOOR = 1000.0
REGRESSION_METRICS = (
    "accuracy",
    "bias",
    "mae",
    "rmse",
    "r2",
    "predicted_std",
    "actual_std",
)
SCORECARD = ("n_rows", "business_accuracy", *REGRESSION_METRICS)
DAILY_METRICS = (
    "n_rows",
    "actual_mean",
    "predicted_mean",
    "actual_max",
    "predicted_max",
    "mae",
    "bias",
)
LOSS_COMPONENTS = (
    "huber",
    "mape",
    "predicted_mean",
    "actual_mean",
    "predicted_var",
    "actual_var",
    "covariance",
)

_FORMULAS = {
    "n_rows": "count(*)",
    # Business (market) accuracy clips both values to the floor; model accuracy clips only the denominator.
    "business_accuracy": """1 - avg(abs(greatest(predicted, {floor}) - greatest(actual, {floor}))
                                    / greatest(actual, {floor}))""",
    "accuracy": "1 - avg(abs(predicted - actual) / greatest(abs(actual), {floor}))",
    "mape": "avg(try_divide(abs(predicted - actual), actual))",
    "bias": "avg(predicted - actual)",
    "mae": "avg(abs(predicted - actual))",
    "rmse": "sqrt(avg(pow(predicted - actual, 2)))",
    "r2": "IF(var_pop(actual) * count(*) > 1e-8, 1 - avg(pow(predicted - actual, 2)) / var_pop(actual), 0D)",
    "predicted_std": "stddev_pop(predicted)",
    "actual_std": "stddev_pop(actual)",
    "predicted_mean": "avg(predicted)",
    "actual_mean": "avg(actual)",
    "predicted_max": "max(predicted)",
    "actual_max": "max(actual)",
}


@dataclass(frozen=True)
class LossSettings:
    """Training loss parameters. Errors at very low and very high power have the largest weights."""

    huber_delta: float = 1000.0
    low_power: float = 2500.0
    low_weight: float = 2.0
    high_power: float = 8000.0
    high_weight: float = 3.0
    mape_share: float = 0.25
    amplitude_share: float = 0.03
    correlation_share: float = 0.02

    def power_weight(self, power_col: str) -> Column:
        """Return the sample weight for each row's power level."""
        is_low = F.col(power_col) < self.low_power
        is_high = F.col(power_col) > self.high_power
        return (
            F.when(is_low, self.low_weight)
            .when(is_high, self.high_weight)
            .otherwise(1.0)
        )


DEFAULT_LOSS = LossSettings()


def measure(metric_names: Sequence[str], floor: float = ACCURACY_FLOOR) -> list[Column]:
    """Build aggregate expressions for the given metrics."""
    return [
        F.expr(f"{_FORMULAS[name].format(floor=f'{floor}D')} AS {name}")
        for name in metric_names
    ]


def filter_complete_pairs(df: DataFrame) -> DataFrame:
    """Return the rows that have both a prediction and a label."""
    return df.filter("predicted IS NOT NULL AND actual IS NOT NULL")


def regression_metrics(
    pairs: DataFrame,
    keys: Sequence[str],
    metric_names: Sequence[str] = SCORECARD,
    floor: float = ACCURACY_FLOOR,
) -> DataFrame:
    """Compute the given metrics per key."""
    return pairs.groupBy(*keys).agg(*measure(metric_names, floor))


def daily_error_report(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute mean power, peak power and error metrics per key and ``info_date``."""
    return pairs.groupBy(*keys, F.to_date("date_time").alias("info_date")).agg(
        *measure(DAILY_METRICS)
    )


def fold_metrics(folds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the time range, row counts and regression metrics of each backtest fold."""
    return folds.groupBy(*keys, "fold").agg(
        F.expr("min(date_time) AS start_time"),
        F.expr("max(date_time) AS end_time"),
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(in_sample) AS n_in_sample"),
        *measure(REGRESSION_METRICS),
    )


def backtest_summary(scored_folds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize metrics across folds, weighting each fold equally."""
    return scored_folds.groupBy(*keys).agg(
        F.expr("avg(accuracy) AS accuracy_mean"),
        F.expr("stddev_pop(accuracy) AS accuracy_std"),
        F.expr("min(accuracy) AS accuracy_min"),
        F.expr("max(accuracy) AS accuracy_max"),
        *(F.expr(f"avg({name}) AS {name}_mean") for name in ("r2", "mae", "rmse")),
    )


def worst_days(folds: DataFrame, keys: Sequence[str], n_days: int = 10) -> DataFrame:
    """Return the backtest days with the highest MAE for each series, ranked by ``day_rank``."""
    daily_errors = daily_error_report(folds, [*keys, "fold"])
    worst = top_n_per_key(
        daily_errors,
        keys,
        [F.round("mae", 6).desc(), "info_date", "fold"],
        n_days,
        "day_rank",
    )
    return worst.select(*keys, "day_rank", "fold", "info_date", *DAILY_METRICS)


def business_loss(
    pairs: DataFrame,
    keys: Sequence[str],
    settings: LossSettings = DEFAULT_LOSS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute the training loss per key, with its weighted Huber, MAPE, amplitude and correlation terms.

    Additional aggregates in ``also`` are computed in the same pass.
    """
    abs_error = "abs(predicted - actual)"
    delta = f"{settings.huber_delta}D"
    huber = F.expr(
        f"IF({abs_error} <= {delta}, pow({abs_error}, 2) / 2, {delta} * ({abs_error} - {delta} / 2))"
    )
    terms = pairs.groupBy(*keys).agg(
        F.expr("count(*) AS n_rows"),
        F.avg(settings.power_weight("actual") * huber).alias("huber_term"),
        F.expr(
            f"avg({abs_error} / greatest(abs(actual), {ACCURACY_FLOOR}D)) AS mape_term"
        ),
        *_shape_terms(
            "stddev_pop(predicted)",
            "stddev_pop(actual)",
            "covar_pop(predicted, actual)",
        ),
        *also,
    )
    return _with_loss(terms, settings)


def compute_loss_components(
    predicted: np.ndarray, actual: np.ndarray, settings: LossSettings = DEFAULT_LOSS
) -> dict[str, np.ndarray]:
    """Compute one batch's partial aggregates for :func:`aggregate_loss`. ``predicted`` has one row per forecast."""
    abs_error = np.abs(predicted - actual)
    power_masks = [actual < settings.low_power, actual > settings.high_power]
    weights = np.select(power_masks, [settings.low_weight, settings.high_weight], 1.0)
    clipped_error = np.minimum(abs_error, settings.huber_delta)
    n_rows = len(actual)
    # Shift by the first pair so that a constant series has a variance of exactly 0.
    shifted_predicted = predicted - predicted[:, :1]
    shifted_actual = actual - actual[0]
    components = {
        "n_rows": n_rows,
        "huber": (clipped_error * (abs_error - clipped_error / 2)) @ weights / n_rows,
        "mape": abs_error @ (1 / np.maximum(np.abs(actual), ACCURACY_FLOOR)) / n_rows,
        "predicted_mean": predicted[:, 0] + shifted_predicted.mean(axis=1),
        "actual_mean": actual[0] + shifted_actual.mean(),
        "predicted_var": shifted_predicted.var(axis=1),
        "actual_var": shifted_actual.var(),
        "covariance": shifted_predicted
        @ (shifted_actual - shifted_actual.mean())
        / n_rows,
    }
    return {name: np.full(len(predicted), value) for name, value in components.items()}


def merged_mean_sql(batch_mean: str) -> str:
    """Build SQL for the overall mean by weighting each ``batch_mean`` by its ``n_rows``."""
    return f"(sum(n_rows * ({batch_mean})) / sum(n_rows))"


def aggregate_loss(
    components: DataFrame,
    keys: Sequence[str],
    settings: LossSettings = DEFAULT_LOSS,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute :func:`business_loss` per key from the per-batch output of :func:`compute_loss_components`."""
    means = ("predicted_mean", "actual_mean")
    shifted = components.withColumns(
        {
            name: F.col(name) - F.min(name).over(Window.partitionBy(*keys))
            for name in means
        }
    )

    def cov_sql(batch_cov: str, x: str, y: str) -> str:
        return f"({merged_mean_sql(f'{batch_cov} + {x} * {y}')} - {merged_mean_sql(x)} * {merged_mean_sql(y)})"

    variances = (
        cov_sql(f"{prefix}_var", f"{prefix}_mean", f"{prefix}_mean")
        for prefix in ("predicted", "actual")
    )
    terms = shifted.groupBy(*keys).agg(
        F.expr("sum(n_rows) AS n_rows"),
        *(
            F.expr(f"{merged_mean_sql(name)} AS {name}_term")
            for name in ("huber", "mape")
        ),
        *_shape_terms(
            *(f"sqrt(greatest({variance}, 0D))" for variance in variances),
            cov_sql("covariance", *means),
        ),
        *also,
    )
    return _with_loss(terms, settings)


def _shape_terms(predicted_std: str, actual_std: str, covariance: str) -> list[Column]:
    return [
        F.expr(
            f"pow(({predicted_std} - {actual_std}) / ({actual_std} + 1e-6), 2) AS amplitude_term"
        ),
        F.expr(
            f"1 - {covariance} / ({predicted_std} * {actual_std} + 1e-6) AS correlation_term"
        ),
    ]


def _with_loss(terms: DataFrame, settings: LossSettings) -> DataFrame:
    loss_sql = (
        f"huber_term + {settings.mape_share}D * mape_term + {settings.amplitude_share}D * amplitude_term "
        f"+ {settings.correlation_share}D * correlation_term"
    )
    return terms.withColumn("loss", F.expr(loss_sql))


def error_by_quantile(
    pairs: DataFrame, keys: Sequence[str], n_bins: int = 5
) -> DataFrame:
    """Compute the row count and mean absolute error per quantile bin of actual power.

    Bins are right-closed and edges are deduplicated, so equal actuals fall in the same bin. A bin may be empty.
    The input is scanned three times.
    """
    quantiles = exact_quantiles(
        pairs, keys, "actual", [Fraction(i, n_bins) for i in range(n_bins + 1)]
    )
    edges = quantiles.selectExpr(*keys, "array_distinct(quantiles) AS edges")
    bin_index_sql = " + ".join(
        ["0", *(f"int((actual > get(edges, {i})) IS TRUE)" for i in range(1, n_bins))]
    )
    binned = salted_join(pairs, edges, keys).withColumn("_index", F.expr(bin_index_sql))
    bin_aggs = (
        f"""named_struct('n_rows', count_if(_index = {index}),
                         'mae', avg(IF(_index = {index}, abs(predicted - actual), NULL)))"""
        for index in range(n_bins)
    )
    return (
        binned.groupBy(*keys, "edges")
        .agg(F.expr(f"array({', '.join(bin_aggs)}) AS cells"))
        .selectExpr(
            "*",
            "posexplode(slice(cells, 1, greatest(size(edges) - 1, 1))) AS (_index, cell)",
        )
        .selectExpr(
            *keys,
            "_index + 1 AS bin",
            "edges[_index] AS lower_edge",
            "coalesce(get(edges, _index + 1), edges[0]) AS upper_edge",
            "cell.*",
        )
    )


def pooled_error_by_quantile(
    pairs: DataFrame, n_bins: int = 5, accuracy: int = 10000
) -> DataFrame:
    """Like :func:`error_by_quantile`, but pooled over all pairs, with approximate edges from a mergeable sketch.

    An edge's relative rank error is at most ``1 / accuracy``; counts and errors are exact for the returned edges.
    The input is scanned twice.
    """
    inner_edges = F.percentile_approx(
        "actual", [i / n_bins for i in range(1, n_bins)], accuracy
    )
    edges = pairs.agg(F.array_append(inner_edges, F.max("actual"))).first()[0] or []
    bin_number = sum(((F.col("actual") > edge).cast("int") for edge in edges), F.lit(1))
    bin_metrics = pairs.groupBy(bin_number.alias("bin")).agg(
        *measure(["n_rows", "mae"])
    )
    all_bins = pairs.sparkSession.range(1).select(
        F.posexplode(F.lit(edges).cast("array<double>"))
    )
    return (
        all_bins.selectExpr("pos + 1 AS bin", "col AS upper_edge")
        .join(bin_metrics, "bin", "left")
        .fillna(0, ["n_rows"])
    )
