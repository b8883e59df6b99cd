"""Weighted ridge regression with one model per key, all fitted in a single pass.

MLlib fits one model per call, which does not scale to thousands of provinces. A linear model needs only sums of
products (its sufficient statistics), so tasks compute partial sums, Spark aggregates them per key, and each key's
small linear system is solved on an executor. The models are stored as a table and scored with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, Iterator, Tuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.operators.joins import salted_join
from heliovane.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ARRAYS = ("x_mean", "x_std", "coefficients", "system", "moments")


def fit_ridge(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    weight: str,
    **settings: Any,
) -> DataFrame:
    """Fit one ridge model per key. ``settings`` are forwarded to :func:`normal_equations`."""
    return normal_equations(df, keys, features, label, weight, **settings).drop(
        "system", "moments"
    )


def normal_equations(
    df: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    weight: str,
    *,
    chunk: Column | None,
    penalty: float,
    min_deviation: float = 0.0,
) -> DataFrame:
    """Return one row per key with the ``intercept``, the feature scalers and the standardised ``coefficients``.

    The coefficients solve ``system @ coefficients = moments``; ``system`` (row-major) and ``moments`` are returned too.
    Null features are mean-imputed and constant features get a zero coefficient. ``penalty`` is relative to the total
    weight. Standard deviations are floored at ``min_deviation``, which penalises low-variance features more to keep
    extrapolation stable. ``chunk`` splits a key's rows across tasks and does not affect the model. If each key's rows
    are already mostly contiguous, pass ``None`` to pre-aggregate within partitions instead of shuffling the rows.
    """

    def aggregate_chunk(
        key: Tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        products, mins, maxs = 0.0, np.inf, -np.inf
        for batch in batches:
            x = np.column_stack(
                [
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in (*features, label)
                ]
            )
            weights = batch[weight].to_numpy()[:, None]
            is_valid = ~np.isnan(x) & (weights > 0)
            terms = np.hstack([np.where(is_valid, x, 0.0), is_valid])
            products = products + terms.T @ (terms * weights)
            mins = np.minimum(mins, x.min(axis=0, where=is_valid, initial=np.inf))
            maxs = np.maximum(maxs, x.max(axis=0, where=is_valid, initial=-np.inf))
        key_columns = {name: pa.repeat(value, 1) for name, value in zip(keys, key)}
        yield pa.record_batch(
            {
                **key_columns,
                "products": [products.ravel()],
                "lowest": [mins],
                "highest": [maxs],
            }
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            codes = np.array(
                [
                    batch[name].dictionary_encode("encode").indices.to_numpy()
                    for name in keys
                ]
            )
            order = np.lexsort(codes)
            for indices in np.split(
                order, 1 + np.flatnonzero(np.diff(codes[:, order]).any(axis=0))
            ):
                group = batch.take(indices)
                yield from aggregate_chunk(
                    tuple(group[name][0] for name in keys), iter([group])
                )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_stats = zip(
                *(
                    batch[name].to_numpy(zero_copy_only=False)
                    for name in ("products", "lowest", "highest")
                )
            )
            fitted = pa.RecordBatch.from_pylist(
                [_solve_ridge(*stats, penalty, min_deviation) for stats in key_stats]
            )
            yield pa.record_batch(
                [*batch.select(keys).columns, *fitted.columns],
                [*keys, *fitted.schema.names],
            )

    key_schema = df.select(*keys).schema.toNullable().toDDL()
    numeric_columns = (
        F.expr(f"double(`{name}`) AS `{name}`") for name in (*features, label, weight)
    )
    stats_schema = f"{key_schema}, products ARRAY<DOUBLE>, lowest ARRAY<DOUBLE>, highest ARRAY<DOUBLE>"
    if chunk is None:
        partial_stats = df.select(*keys, *numeric_columns).mapInArrow(
            aggregate_partition, stats_schema
        )
    else:
        chunks = df.select(*keys, chunk.alias("_chunk"), *numeric_columns).groupBy(
            *keys, "_chunk"
        )
        partial_stats = chunks.applyInArrow(aggregate_chunk, stats_schema)
    aggregators = {
        "products": Summarizer.sum,
        "lowest": Summarizer.min,
        "highest": Summarizer.max,
    }
    totals = partial_stats.groupBy(*keys).agg(
        *(
            vector_to_array(agg_fn(array_to_vector(name))).alias(name)
            for name, agg_fn in aggregators.items()
        )
    )
    array_schema = ", ".join(f"{name} ARRAY<DOUBLE>" for name in _ARRAYS)
    return totals.mapInArrow(solve, f"{key_schema}, intercept DOUBLE, {array_schema}")


def _solve_ridge(
    products: np.ndarray,
    mins: np.ndarray,
    maxs: np.ndarray,
    penalty: float,
    min_deviation: float,
) -> dict[str, object]:
    """Solve one ridge model from the weighted Gram matrix of the features, the label and their non-null indicators."""
    width = len(mins)
    gram = products.reshape(2 * width, 2 * width)
    valid_weight = np.diag(gram)[width:]
    means = np.diag(gram, width) / np.where(valid_weight > 0, valid_weight, 1.0)
    centring = np.vstack([np.eye(width), -np.diag(means)])
    covariance = centring.T @ gram @ centring / (valid_weight[-1] or 1.0)

    variances = np.diag(covariance)[:-1]
    has_variance = (mins < maxs)[:-1] & (variances > 1e-12 * means[:-1] ** 2)
    stds = np.maximum(np.sqrt(np.where(has_variance, variances, 1.0)), min_deviation)
    scale = has_variance / stds
    system = covariance[:-1, :-1] * np.outer(scale, scale) + penalty * np.eye(width - 1)
    moments = covariance[:-1, -1] * scale
    arrays = (
        means[:-1],
        stds,
        np.linalg.solve(system, moments),
        system.ravel(),
        moments,
    )
    return {"intercept": means[-1], **dict(zip(_ARRAYS, arrays))}


def score_ridge(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    output_column: str,
    how: str = "inner",
    *,
    variants: Sequence[str] = (),
) -> DataFrame:
    """Score each row with its key's model. Null features are imputed with their training mean.

    If a key has several models, identified by the ``variants`` columns, each row is scored once per model.
    """
    # The arrays are unpacked once per model. Indexing them per row makes the generated code too large to compile.
    mean_offsets = "transform(x_mean, (mean, i) -> mean * coefficients[i] / x_std[i])"
    parameters = [
        f"aggregate({mean_offsets}, intercept, (rest, term) -> rest - term) AS _base"
    ]
    terms = ["_base"]
    for i, name in enumerate(features):
        parameters += [
            f"x_mean[{i}] AS _mean{i}",
            f"coefficients[{i}] / x_std[{i}] AS _slope{i}",
        ]
        terms.append(f"_slope{i} * coalesce(`{name}`, _mean{i})")
    joined = salted_join(
        df, models.selectExpr(*keys, *variants, *parameters), keys, how
    )
    return joined.selectExpr(
        *df.columns, *variants, f"{' + '.join(terms)} AS `{output_column}`"
    )
