"""Scoring and feature importance for saved per-province sequence models with a one-day weather lookback window.

Spark builds one input vector per timestamp and splits each province into blocks that overlap by a window.
Each task receives one block and its model, and delegates inference to a :class:`~heliovane.models.scorers.Scorer`.
The expanded windows, 96 times the size of the input, are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliovane.functions import clock
from heliovane.functions.numbers import limit
from heliovane.models.scorers import Model, Scorer
from heliovane.operators.features import PROVINCE_TIME_KEY, get_province_time_keys
from heliovane.operators.joins import salted_join, aggregate_ordered, join_series
from heliovane.operators.limits import USABLE_CAPACITY_FRACTION
from heliovane.operators.metrics import ACCURACY_FLOOR
from heliovane.operators.sequences import WINDOW_STEPS
from heliovane.operators.series import BLOCK_COL, number_rows
from heliovane.operators.sites import SITE_KEY
from heliovane.operators.versions import latest_revision
from heliovane.session import register_pickle_by_value
from heliovane.sources.schemas import STATION_MEASURES

register_pickle_by_value(__name__)

ROWS_PER_BLOCK = 2048
_LABELS = ("power", "fleet_capacity")
# Error metrics for feature importance. 'change' needs no labels because it compares against the baseline prediction.
ERRORS: dict[str, Callable[[Column, Column], Column]] = {
    "mape": lambda predicted, actual: F.abs(predicted - actual)
    / F.greatest(F.abs(actual), F.lit(ACCURACY_FLOOR)),
    "mse": lambda predicted, actual: F.pow(predicted - actual, 2),
    "change": lambda predicted, actual: F.abs(predicted - actual),
}


def get_latest_models(models: DataFrame) -> DataFrame:
    """Return the most recently saved model for each province."""
    return latest_revision(models, ["province"], ("saved_time", "model_id"))


def get_required_measures(models: DataFrame) -> list[str]:
    """Return the supported weather measures used by at least one model."""
    usage_flags = models.selectExpr(
        *(
            f"bool_or(array_contains(features.measure, '{name}'))"
            for name in STATION_MEASURES
        )
    )
    return [
        name for name, is_used in zip(STATION_MEASURES, usage_flags.first()) if is_used
    ]


def check_models(models: DataFrame, coverage: DataFrame) -> DataFrame:
    """Validate each model's parameters and its province's weather coverage.

    Adds ``problem``, the reason the model cannot be scored, or null if it is valid. Also adds ``first_time`` and
    ``length``, the start and number of 15-minute steps of the period covered by all of the model's cities.
    """

    def is_finite_sql(*exprs: str) -> str:
        return " AND ".join(f"abs({expr}) < double('inf')" for expr in exprs)

    measures = ", ".join(f"'{name}'" for name in STATION_MEASURES)
    checks = {
        "its label scaler is not finite": is_finite_sql("y_mean", "y_std"),
        "it has no features": "size(features) > 0",
        "a feature scaler is unusable": f"forall(features, f -> {is_finite_sql('f.x_mean', 'f.x_std')} AND f.x_std > 0)",
        f"a feature lacks {WINDOW_STEPS} finite weights": (
            f"forall(features, f -> size(f.weights) = {WINDOW_STEPS} AND forall(f.weights, w -> {is_finite_sql('w')}))"
        ),
        "a city has no weather": "_found = size(features)",
        "a measure is unknown": f"forall(features, f -> f.measure IN ({measures}))",
        "a feature is repeated": "size(array_distinct(arrays_zip(features.city, features.measure))) = size(features)",
    }
    when_clauses = " ".join(
        f"WHEN ({condition}) IS NOT TRUE THEN '{reason}'"
        for reason, condition in checks.items()
    )
    model_coverage = (
        models.selectExpr("province", "explode(features.city) AS city")
        .join(coverage.where("observed"), list(SITE_KEY))
        .groupBy("province")
        .agg(
            F.expr("count(*) AS _found"),
            F.expr("max(first_time) AS first_time"),
            F.expr(
                "(min(last_time) - max(first_time)) div INTERVAL 15 MINUTES + 1 AS length"
            ),
        )
    )
    joined = models.join(model_coverage, "province", "left")
    return joined.selectExpr(
        *models.columns, "first_time", "length", f"CASE {when_clauses} END AS problem"
    )


def filter_usable_models(checked_models: DataFrame) -> DataFrame:
    """Keep the valid models whose cities have at least one full window of weather in common."""
    return checked_models.where(f"problem IS NULL AND length >= {WINDOW_STEPS}").drop(
        "problem"
    )


def model_sites(models: DataFrame) -> DataFrame:
    """Return the cities that the usable models read, each with its input vector indices in ``slots``."""
    features = models.selectExpr(
        "province", "first_time", "length", "posexplode(features) AS (slot, feature)"
    )
    return features.groupBy(
        "province", F.col("feature.city").alias("city"), "first_time", "length"
    ).agg(F.expr("collect_list(struct(slot, feature.measure)) AS slots"))


def build_input_vectors(grid: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Build each timestamp's vector ``x`` and ``position`` from the :func:`model_sites` grid, filling nulls with 0."""
    current_step, first_step = (
        clock.step_index(name, clock.QUARTER_HOUR)
        for name in ("date_time", "first_time")
    )
    value_sql = (
        "coalesce("
        + "".join(f"IF(measure = '{name}', {name}, NULL), " for name in measures)
        + "0D)"
    )
    entries = (
        grid.withColumn("position", current_step - first_step)
        .where("position BETWEEN 0 AND length - 1")
        .selectExpr("*", "inline(slots)")
        .selectExpr(
            *get_province_time_keys(grid),
            "position",
            "length",
            "slot",
            f"{value_sql} AS value",
        )
    )
    return aggregate_ordered(
        entries, get_province_time_keys(grid), "slot", {"x": "collect_list(value)"}
    ).drop("slot", "value", BLOCK_COL)


def score_sequences(
    vectors: DataFrame,
    models: DataFrame,
    scorer: Scorer,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Return unclipped predictions. Timestamps before the first full window are backfilled and flagged ``padded``.

    If the input has ``substitutes``, a list of replacement vectors, the result also has ``altered``: the predictions
    with one feature replaced at a time, ordered by substitute and then by feature. Columns added by
    :func:`with_labels` are passed through.
    """
    has_substitutes = "substitutes" in vectors.columns
    label_columns = [name for name in _LABELS if name in vectors.columns]

    def score_block(model: Model, block: pa.Table) -> dict[str, object]:
        z = _standardize(model, block["x"])[:, 0]
        position = block["position"].to_numpy()
        # The first block emits all its rows; later blocks skip the leading overlap, which is only lookback history.
        output_indices = np.arange(
            0 if position[0] == 0 else WINDOW_STEPS - 1, len(block)
        )
        window_indices = np.maximum(output_indices - (WINDOW_STEPS - 1), 0)
        result = {
            **{
                name: block[name].take(output_indices)
                for name in (*label_columns, "date_time")
            },
            "padded": position[output_indices] < WINDOW_STEPS - 1,
            "predicted": model["y_mean"]
            + model["y_std"] * scorer.score(model, z, WINDOW_STEPS)[window_indices],
        }
        if has_substitutes:
            substitutes = _standardize(model, block["substitutes"]).transpose(1, 0, 2)
            scores = np.hstack(
                [
                    scorer.score_substituted(model, z, substitute, WINDOW_STEPS)
                    for substitute in substitutes
                ]
            )
            altered = model["y_mean"] + model["y_std"] * scores[window_indices]
            result["altered"] = pa.FixedSizeListArray.from_arrays(
                altered.ravel(), altered.shape[1]
            )
        return result

    output_ddl = "".join(f"{name} DOUBLE, " for name in label_columns)
    output_ddl += "date_time TIMESTAMP_NTZ, padded BOOLEAN, predicted DOUBLE"
    if has_substitutes:
        output_ddl += ", altered ARRAY<DOUBLE>"
    return _apply_per_block(vectors, models, score_block, output_ddl, rows_per_block)


def lag_importance(
    vectors: DataFrame,
    models: DataFrame,
    scorer: Scorer,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Sum the absolute change in the prediction when each lag is ablated, per province and ``lag_step``."""

    def ablate_lags(model: Model, block: pa.Table) -> dict[str, object]:
        effects = scorer.step_effects(
            model, _standardize(model, block["x"])[:, 0], WINDOW_STEPS
        )
        return {
            "lag_step": np.arange(WINDOW_STEPS),
            "change": np.abs(model["y_std"] * effects).sum(axis=0),
        }

    changes = _apply_per_block(
        vectors, models, ablate_lags, "lag_step INT, change DOUBLE", rows_per_block
    )
    totals = changes.groupBy("province", "lag_step").agg(
        F.sum("change").alias("total_change")
    )
    province_total = F.sum("total_change").over(Window.partitionBy("province"))
    return totals.withColumn(
        "importance", F.col("total_change") / (province_total + 1e-10)
    )


def _apply_per_block(
    vectors: DataFrame,
    models: DataFrame,
    block_fn: Callable[[Model, pa.Table], dict[str, object]],
    output_ddl: str,
    rows_per_block: int,
) -> DataFrame:
    """Apply ``block_fn`` to each block's rows in time order, preceded by the lookback rows for its first window."""
    if rows_per_block < WINDOW_STEPS:
        raise ValueError(f"A block must hold at least {WINDOW_STEPS} rows.")
    schema = StructType.fromDDL(f"province STRING, model_id BIGINT, {output_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def process_block(block: pa.Table, model_table: pa.Table) -> pa.Table:
        model = model_table.to_pylist()[0]
        result = pa.table(block_fn(model, block.sort_by("position")))
        key_columns = [
            pa.repeat(model[name], len(result)) for name in ("province", "model_id")
        ]
        return pa.table([*key_columns, *result.columns], names=arrow_schema.names).cast(
            arrow_schema
        )

    last_window_end = f"least(position + {WINDOW_STEPS - 1}, length - 1)"
    block_sql = f"explode(sequence(position div {rows_per_block}, {last_window_end} div {rows_per_block})) AS {BLOCK_COL}"
    block_rows = vectors.selectExpr("*", block_sql).drop("length")
    block_models = models.selectExpr(
        "*", f"explode(sequence(0L, (length - 1) div {rows_per_block})) AS {BLOCK_COL}"
    )
    return (
        block_rows.groupBy("province", BLOCK_COL)
        .cogroup(block_models.groupBy("province", BLOCK_COL))
        .applyInArrow(process_block, schema)
    )


def _standardize(model: Model, column: pa.ChunkedArray) -> np.ndarray:
    """Standardise a column of vectors, or of lists of vectors, into an array of shape (row, vector, feature)."""
    values = column.combine_chunks()
    while pa.types.is_list(values.type):
        values = values.flatten()
    means, stds = np.array(
        [(feature["x_mean"], feature["x_std"]) for feature in model["features"]]
    ).T
    return (values.to_numpy().reshape(len(column), -1, len(means)) - means) / stds


def _append_substitutes(vectors: DataFrame, array_sql: str) -> Column:
    return F.expr(
        f"concat(substitutes, {array_sql})"
        if "substitutes" in vectors.columns
        else array_sql
    )


def with_zero_substitute(vectors: DataFrame) -> DataFrame:
    """Append an all-zero vector to ``substitutes``."""
    return vectors.withColumn(
        "substitutes", _append_substitutes(vectors, "array(array_repeat(0D, size(x)))")
    )


def with_mean_substitute(vectors: DataFrame) -> DataFrame:
    """Append the province's mean feature vector to ``substitutes``. The input is read twice."""
    means = (
        vectors.selectExpr("province", "posexplode(x) AS (slot, value)")
        .groupBy("province", "slot")
        .agg(F.avg("value").alias("mean"))
        .groupBy("province")
        .agg(F.expr("sort_array(collect_list(struct(slot, mean))).mean AS _means"))
    )
    joined = salted_join(vectors, means, ["province"])
    return joined.withColumn(
        "substitutes", _append_substitutes(vectors, "array(_means)")
    ).drop("_means")


def with_shuffled_substitutes(
    vectors: DataFrame, repeats: int, seed: int, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Append ``repeats`` vectors to ``substitutes``, each from an independent permutation of the province's rows.

    Each permutation sorts the rows by a seeded hash. The hash is range-partitioned into blocks, so the sort is
    distributed and its result depends on neither row order nor partitioning. The input is read three times.
    """
    draws = vectors.selectExpr(
        "province",
        "position",
        "length",
        "x",
        f"explode(sequence(1, {repeats})) AS repeat",
    )
    draws = draws.selectExpr(
        "*",
        f"shiftrightunsigned(xxhash64({seed}, repeat, province, position), 11) AS draw",
    )
    block_sql = (
        f"floor(draw / pow(2, 53) * ceil(length / {rows_per_block})) AS {BLOCK_COL}"
    )
    block_rows = draws.selectExpr(
        "province", "repeat", "draw", "position AS origin", "x", block_sql
    )
    permuted = (
        number_rows(block_rows, ["province", "repeat"], ["draw", "origin"])
        .groupBy("province", "position")
        .agg(F.expr("sort_array(collect_list(struct(repeat, x))).x AS _shuffled"))
    )
    joined = join_series(vectors, permuted, ["province", "position"])
    return joined.withColumn(
        "substitutes", _append_substitutes(vectors, "_shuffled")
    ).drop("_shuffled")


def with_labels(
    vectors: DataFrame, labels: DataFrame | None, fleet: DataFrame
) -> DataFrame:
    """Join ``fleet_capacity`` and, if labels are given, ``power`` onto the vectors. Unmatched rows get nulls.

    Call this before scoring to avoid shuffling the predictions for every substitute and feature.
    """
    labelled = (
        vectors
        if labels is None
        else join_series(
            vectors,
            labels.select(*PROVINCE_TIME_KEY, "power"),
            PROVINCE_TIME_KEY,
            "left",
        )
    )
    return salted_join(labelled, fleet, ["province"])


def error_rises(
    scored: DataFrame,
    models: DataFrame,
    substitute_groups: Mapping[str, Sequence[int]],
    metric: str = "mape",
) -> DataFrame:
    """Compute, per province and feature, the ``baseline_error`` and its increase when that feature is substituted.

    ``metric`` is a key of :data:`ERRORS` and is evaluated on clipped predictions. ``substitute_groups`` maps each
    output column to the substitute indices it averages over. :func:`with_labels` must be applied before scoring.
    """
    if metric not in ERRORS:
        raise ValueError(
            f"Unknown metric {metric!r}; expected one of {sorted(ERRORS)}."
        )

    def clip_prediction(column: str) -> Column:
        return limit(
            F.col(column), upper=F.col("fleet_capacity") * USABLE_CAPACITY_FRACTION
        )

    def compute_error(column: str) -> Column:
        return ERRORS[metric](clip_prediction(column), F.col("power"))

    labelled = (
        scored.withColumn("power", clip_prediction("predicted"))
        if metric == "change"
        else scored.dropna(subset="power")
    )
    baseline = compute_error("predicted")
    error_increases = (
        labelled.selectExpr("*", "posexplode(altered) AS (_index, _altered)")
        .groupBy("province", "_index")
        .agg(
            F.avg(baseline).alias("_baseline"),
            F.avg(compute_error("_altered") - baseline).alias("_rise"),
        )
        .join(
            models.selectExpr(
                "province", "features.city AS _cities", "features.measure AS _measures"
            ),
            "province",
        )
    )
    feature_index = "_index % size(_cities)"
    substitute_index = "_index div size(_cities)"
    mean_increases = (
        F.expr(
            f"avg(IF({substitute_index} IN ({', '.join(map(str, indices))}), _rise, NULL)) AS {name}"
        )
        for name, indices in substitute_groups.items()
    )
    feature_keys = (
        F.expr(f"_cities[{feature_index}] AS city"),
        F.expr(f"_measures[{feature_index}] AS measure"),
    )
    return error_increases.groupBy("province", *feature_keys).agg(
        F.expr("max(_baseline) AS baseline_error"), *mean_increases
    )
