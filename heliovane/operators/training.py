"""Training set splits, sample weights, feature scaling and summary statistics.

The first three operators take rows numbered by :func:`heliovane.operators.series.with_position` and need no
further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.operators.joins import salted_join
from heliovane.operators.quantiles import exact_quantiles

HOLDOUT_FRACTION = Fraction(1, 5)
FOLD_FRACTION = Fraction(15, 100)
# Added to the standard deviation to avoid division by zero, so that a constant column scales to 0.
EPSILON = 1e-6


def _row_count_sql(fraction: Fraction) -> str:
    return f"(length * {fraction.numerator} div {fraction.denominator})"


def temporal_split(
    numbered_df: DataFrame, holdout_fraction: Fraction = HOLDOUT_FRACTION
) -> DataFrame:
    """Add ``split``: 'validation' for the last ``holdout_fraction`` of each series, 'train' for the first ``n_train`` rows."""
    return numbered_df.withColumn(
        "n_train", F.expr(f"length - {_row_count_sql(holdout_fraction)}")
    ).withColumn("split", F.expr("IF(position < n_train, 'train', 'validation')"))


def with_recency_weights(
    split_df: DataFrame, boost: float = 2.0, tail: float = 0.3
) -> DataFrame:
    """Add a ``weight`` that ramps up by a factor of ``boost`` over the last ``tail`` fraction of the training rows.

    Weights are normalized to mean 1. The ramp is an arithmetic sequence, so its mean is computed from the row count.
    """
    max_position = "greatest(n_train - 1, 1)"
    ramp_start = f"ceil({1 - tail}D * {max_position})"

    def extra_weight_sql(position: str) -> str:
        return f"{boost - 1}D * least(greatest((({position}) / {max_position} - {1 - tail}D) / {tail}D, 0D), 1D)"

    mean_weight = f"1 + (n_train - {ramp_start}) / n_train * {extra_weight_sql(f'({ramp_start} + n_train - 1) / 2')}"
    return split_df.withColumn(
        "weight",
        F.expr(
            f"IF(split = 'train', (1 + {extra_weight_sql('position')}) / ({mean_weight}), NULL)"
        ),
    )


def backtest_folds(
    numbered_df: DataFrame,
    n_folds: int = 3,
    fold_fraction: Fraction = FOLD_FRACTION,
    holdout_fraction: Fraction = HOLDOUT_FRACTION,
) -> DataFrame:
    """Return consecutive, equal-sized folds from the end of each series, with ``fold`` numbered from 1.

    ``in_sample`` flags rows in the training set for the given holdout fraction. A series is dropped if its folds
    would be empty or no rows would precede them.
    """
    fold_size = _row_count_sql(fold_fraction)
    start_position = f"(length - {n_folds} * {fold_size})"
    return numbered_df.filter(
        f"{start_position} > 0 AND position >= {start_position}"
    ).withColumns(
        {
            "fold": F.expr(
                f"int((position - {start_position}) div nullif({fold_size}, 0)) + 1"
            ),
            "in_sample": F.expr(
                f"position < length - {_row_count_sql(holdout_fraction)}"
            ),
        }
    )


def fit_scalers(
    train_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute ``n_rows`` and each column's ``_mean``, population ``_std``, ``_min`` and ``_max`` per key."""
    agg_exprs = (
        F.expr(f"{agg_func}(`{name}`) AS `{name}_{suffix}`")
        for name in columns
        for suffix, agg_func in (
            ("mean", "avg"),
            ("std", "stddev_pop"),
            ("min", "min"),
            ("max", "max"),
        )
    )
    scalers = train_df.groupBy(*keys).agg(F.expr("count(*) AS n_rows"), *agg_exprs)
    # Clip to [min, max]: floating-point error can shift a constant column's mean, and dividing by EPSILON amplifies it by 1e6.
    return scalers.withColumns(
        {
            f"{name}_mean": F.expr(
                f"least(greatest(`{name}_mean`, `{name}_min`), `{name}_max`)"
            )
            for name in columns
        }
    )


def scale_column(name: str) -> Column:
    """Return the column's z-score. Rows must already include the scaler columns."""
    return F.expr(f"(`{name}` - `{name}_mean`) / (`{name}_std` + {EPSILON}D)")


def unscale_column(value: Column, name: str) -> Column:
    """Apply the inverse of :func:`scale_column`."""
    return value * F.expr(f"`{name}_std` + {EPSILON}D") + F.col(f"{name}_mean")


def standardize(
    df: DataFrame, scalers: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Join the scalers and add ``<column>_scaled`` to every row."""
    return salted_join(df, scalers, keys).withColumns(
        {f"{name}_scaled": scale_column(name) for name in columns}
    )


def distribution_snapshot(train_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each series' training ``power`` and ``driver`` as the baseline for :func:`drift_report`."""
    power_quantiles = exact_quantiles(
        train_df, keys, "power", [Fraction(5, 100), Fraction(95, 100)]
    )
    summary_df = fit_scalers(train_df, keys, ["power", "driver"]).join(
        power_quantiles, list(keys)
    )
    statistics = ("mean", "std", "min", "max")
    return summary_df.selectExpr(
        *keys,
        "n_rows",
        *(f"power_{name}" for name in statistics),
        "quantiles[0] AS power_p05",
        "quantiles[1] AS power_p95",
        *(f"driver_{name}" for name in statistics),
    )


def drift_report(
    snapshot: DataFrame, predictions: DataFrame, weather: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare recent ``predicted`` power and recent ``driver`` weather with the training snapshot.

    ``compressed`` flags a forecast whose standard deviation is less than half that of the training labels, which
    usually means the model has collapsed to predicting the mean.
    """
    prediction_stats = (
        predictions.filter("predicted IS NOT NULL")
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(predicted) AS predicted_mean"),
            F.expr("stddev_pop(predicted) AS predicted_std"),
        )
    )
    # Scaling is linear, so apply it to the weather's mean and standard deviation instead of to every row.
    weather_stats = fit_scalers(weather, keys, ["driver"]).selectExpr(
        *keys, "driver_mean AS driver", "driver_std AS _std"
    )
    return (
        prediction_stats.join(snapshot.drop("n_rows"), list(keys))
        .join(weather_stats, list(keys), "left")
        .select(
            *prediction_stats.columns,
            F.expr("predicted_mean - power_mean AS mean_shift"),
            F.expr("predicted_std - power_std AS std_shift"),
            F.expr("predicted_std < power_std / 2 AS compressed"),
            scale_column("driver").alias("scaled_weather_mean"),
            F.expr(f"_std / (driver_std + {EPSILON}D) AS scaled_weather_std"),
        )
    )
