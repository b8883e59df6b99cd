"""Train a linear model per province by gradient descent, with early stopping on the validation split.

An epoch is one step of Nesterov's accelerated gradient descent on the weighted, regularized squared error of all
'train' samples. The exact gradient comes from the normal equations that Spark has aggregated, so a step needs no pass
over the samples, and one pass can evaluate a whole batch of epochs. Provinces that have stopped are excluded from later
passes. Validation labels are used only to decide when to stop and which epoch to keep.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane.operators.joins import salted_join, union_batches
from heliovane.operators.limits import USABLE_CAPACITY_FRACTION
from heliovane.operators.metrics import (
    LOSS_COMPONENTS,
    compute_loss_components,
    aggregate_loss,
    merged_mean_sql,
)
from heliovane.operators.series import BLOCK_COL
from heliovane.operators.weather import PROVINCE_SERIES
from heliovane.session import RowCounter, materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Maps each metric to the SQL expression to maximize and the minimum increase that counts as an improvement.
MONITORED_METRICS = {
    "accuracy": ("validation_accuracy", 1e-4),
    "loss": ("-validation_loss", 1e-7),
}
HISTORY_METRICS = {
    "n_train": ("train", "n_rows"),
    "n_validation": ("validation", "n_rows"),
    "train_loss": ("train", "loss"),
    "validation_loss": ("validation", "loss"),
    "validation_accuracy": ("validation", "accuracy"),
    "validation_mae": ("validation", "mae"),
}
_SCALER_COLUMNS = ("intercept", "x_mean", "x_std")


@dataclass(frozen=True)
class EarlyStopping:
    """Stop after ``patience`` consecutive epochs without improvement in the monitored validation 'accuracy' or 'loss'.

    ``epochs_per_pass`` is the number of epochs evaluated per pass over the samples; it affects speed, never results.
    """

    max_epochs: int = 100
    patience: int = 16
    watch: str = "accuracy"
    epochs_per_pass: int = 100

    def __post_init__(self) -> None:
        if self.watch not in MONITORED_METRICS:
            raise ValueError(
                f"Cannot watch {self.watch!r}; expected one of {tuple(MONITORED_METRICS)}."
            )
        if min(self.max_epochs, self.patience, self.epochs_per_pass) < 1:
            raise ValueError(f"Numbers of epochs must be positive: {self}.")


class TrainingResult(NamedTuple):
    """The best ridge model for each province, and the training history with one row per province and epoch."""

    models: DataFrame
    history: DataFrame


def train_in_epochs(
    samples: DataFrame,
    equations: DataFrame,
    features: Sequence[str],
    stopping: EarlyStopping,
    fleet: DataFrame,
) -> TrainingResult:
    """Train on each province's :func:`~heliovane.models.ridge.normal_equations`, evaluating on its ``samples``.

    Samples need ``power`` and ``split`` columns. Predictions are clipped to the ``fleet`` capacity only for the
    validation MAE. A province without validation samples has no history and gets the fully converged solution.
    """
    samples = PROVINCE_SERIES.blocked(samples.where("split IS NOT NULL"))
    equations = materialize(equations)
    zeros = F.expr("array_repeat(0D, size(x_mean))")
    optimizer_states = equations.withColumns({"coefficients": zeros, "velocity": zeros})
    trajectories, previous_metrics = [], []
    for first_epoch in range(1, stopping.max_epochs + 1, stopping.epochs_per_pass):
        last_epoch = min(
            first_epoch + stopping.epochs_per_pass - 1, stopping.max_epochs
        )
        trajectories.append(
            materialize(
                _run_gradient_descent(
                    optimizer_states, range(first_epoch, last_epoch + 1)
                )
            )
        )
        metrics = union_batches(
            [
                *previous_metrics,
                _compute_epoch_metrics(
                    samples, trajectories[-1].join(fleet, "province", "left"), features
                ),
            ]
        )
        is_active = f"kept AND epoch + {stopping.patience} > {last_epoch}"
        counter = RowCounter(running=is_active)
        history = materialize(counter.watch(apply_early_stopping(metrics, stopping)))
        if not counter.counts()["running"]:
            break
        previous_metrics = [history.drop("improved", "kept")]
        active_provinces = history.where(is_active).select("province")
        latest_states = (
            trajectories[-1]
            .join(active_provinces, "province", "left_semi")
            .withColumn("coefficients", F.element_at("path", -1))
        )
        optimizer_states = latest_states.drop("path").join(
            equations.select("province", "system", "moments"), "province"
        )
        samples = salted_join(samples, active_provinces, ["province"], "left_semi")

    columns = ("province", *_SCALER_COLUMNS, "coefficients")
    with_best_epoch = union_batches(trajectories).join(
        history.where("kept").select("province", "epoch"), "province"
    )
    best_models = with_best_epoch.withColumn(
        "coefficients", F.expr("get(path, epoch - first_epoch)")
    ).select(*columns)
    best_models = best_models.where("coefficients IS NOT NULL")
    return TrainingResult(
        best_models.unionByName(
            equations.join(history, "province", "left_anti").select(*columns)
        ),
        history,
    )


def apply_early_stopping(metrics: DataFrame, stopping: EarlyStopping) -> DataFrame:
    """Truncate each province's history where it stops, flagging epochs that ``improved`` and the best as ``kept``."""
    score_sql, min_delta = MONITORED_METRICS[stopping.watch]
    improves_sql = f"""next.epoch = 1 OR next.score > element_at(bests, -1).score + {min_delta}D
                                 AND next.epoch <= element_at(bests, -1).epoch + {stopping.patience}"""
    improvements_sql = f"aggregate(epochs, slice(epochs, 1, 0), (bests, next) -> IF({improves_sql}, bests || array(next), bests))"
    epochs_sql = f"sort_array(collect_list(struct(epoch, {score_sql} AS score, {', '.join(HISTORY_METRICS)})))"
    return (
        metrics.groupBy("province")
        .agg(F.expr(f"{epochs_sql} AS epochs"))
        .selectExpr("province", "epochs", f"{improvements_sql}.epoch AS improving")
        .selectExpr(
            "*", f"inline(slice(epochs, 1, array_max(improving) + {stopping.patience}))"
        )
        .selectExpr(
            *("province", "epoch", *HISTORY_METRICS),
            "array_contains(improving, epoch) AS improved",
            "epoch = array_max(improving) AS kept",
        )
    )


def _run_gradient_descent(optimizer_states: DataFrame, epochs: range) -> DataFrame:
    """Run ``epochs`` for each province, storing the coefficients after each one in ``path``, from ``first_epoch``."""

    def run_epochs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in (row for batch in batches for row in batch.to_pylist()):
            coefficients, velocity, moments = (
                np.array(state[name])
                for name in ("coefficients", "velocity", "moments")
            )
            system = np.reshape(state["system"], (len(coefficients), -1))
            learning_rate = 1 / np.linalg.eigvalsh(system)[-1]
            path = []
            for epoch in epochs:
                lookahead = coefficients + velocity * (epoch - 1) / (epoch + 2)
                velocity = (
                    lookahead
                    - learning_rate * (system @ lookahead - moments)
                    - coefficients
                )
                coefficients = coefficients + velocity
                path.append(coefficients.tolist())
            passthrough_fields = {
                name: state[name] for name in ("province", *_SCALER_COLUMNS)
            }
            updated_fields = {
                "first_epoch": np.int32(epochs[0]),
                "path": path,
                "velocity": velocity,
            }
            yield pa.RecordBatch.from_pylist([passthrough_fields | updated_fields])

    model_ddl = (
        optimizer_states.select("province", *_SCALER_COLUMNS)
        .schema.toNullable()
        .toDDL()
    )
    return optimizer_states.mapInArrow(
        run_epochs,
        f"{model_ddl}, first_epoch INT, path ARRAY<ARRAY<DOUBLE>>, velocity ARRAY<DOUBLE>",
    )


def _compute_epoch_metrics(
    samples: DataFrame, trajectories: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the ``HISTORY_METRICS`` for each province and epoch.

    Each task scores one block of a province's samples for all epochs in one matrix product and emits only partial loss
    aggregates, avoiding a row per sample and epoch. Null features are imputed with their training mean.
    """
    metrics_ddl = ", ".join(
        f"{name} DOUBLE" for name in (*LOSS_COMPONENTS, "limited_miss")
    )
    schema = StructType.fromDDL(
        f"province STRING, split STRING, epoch INT, n_rows BIGINT, {metrics_ddl}"
    )
    arrow_schema = to_arrow_schema(schema)

    def score_block(rows: pa.Table, block_models: pa.Table) -> pa.Table:
        tables = [arrow_schema.empty_table()]
        for model in block_models.drop_columns("path").to_pylist():
            path = (
                block_models["path"]
                .combine_chunks()
                .flatten()
                .flatten()
                .to_numpy()
                .reshape(-1, len(features))
            )
            x = np.column_stack([rows[name].to_numpy() for name in features])
            x_scaled = np.where(
                np.isnan(x), 0.0, (x - model["x_mean"]) / model["x_std"]
            )
            max_power = (
                np.inf
                if model["fleet_capacity"] is None
                else model["fleet_capacity"] * USABLE_CAPACITY_FRACTION
            )
            splits = rows["split"].combine_chunks().dictionary_encode()
            power = rows["power"].to_numpy()
            for code, split in enumerate(splits.dictionary):
                in_split = splits.indices.to_numpy() == code
                predicted = model["intercept"] + path @ x_scaled[in_split].T
                actual = power[in_split]
                metrics = compute_loss_components(predicted, actual) | {
                    "province": pa.repeat(model["province"], len(path)),
                    "split": pa.repeat(split, len(path)),
                    "epoch": model["first_epoch"] + np.arange(len(path)),
                    "limited_miss": np.abs(predicted.clip(0, max_power) - actual).mean(
                        axis=1
                    ),
                }
                tables.append(
                    pa.table(metrics).select(arrow_schema.names).cast(arrow_schema)
                )
        return pa.concat_tables(tables).combine_chunks()

    block_keys = ("province", BLOCK_COL)
    models = materialize(samples.select(*block_keys).distinct()).join(
        trajectories.drop("velocity"), "province"
    )
    rows = samples.select(*block_keys, "split", "power", *features)
    partial_metrics = (
        rows.groupBy(*block_keys)
        .cogroup(models.groupBy(*block_keys))
        .applyInArrow(score_block, schema)
    )
    extra_aggs = (
        F.expr(f"1 - {merged_mean_sql('mape')} AS accuracy"),
        F.expr(f"{merged_mean_sql('limited_miss')} AS mae"),
    )
    split_metrics = aggregate_loss(
        partial_metrics.repartition("province"),
        ["province", "epoch", "split"],
        also=extra_aggs,
    )
    pivot_exprs = (
        f"max(IF(split = '{split_name}', {metric}, NULL)) AS {name}"
        for name, (split_name, metric) in HISTORY_METRICS.items()
    )
    return (
        split_metrics.groupBy("province", "epoch")
        .agg(*map(F.expr, pivot_exprs))
        .where("n_validation > 0")
    )
