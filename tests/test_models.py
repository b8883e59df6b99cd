"""Tests for the model components, checked against direct computation."""

import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from heliovane.models import sequence, tree_passes, trees
from heliovane.models.ridge import fit_ridge, score_ridge
from heliovane.models.scorers import LinearScorer, Scorer
from heliovane.models.store import FeatureMismatchError, ModelStore
from heliovane.operators.series import SeriesSpec, with_position
from heliovane.session import materialize
from heliovane.sources.schemas import SCHEMAS
from tests.support import (
    assert_same_rows,
    at,
    collect_column,
    frame,
    get_physical_plan,
    make_df,
)


def test_ridge_matches_closed_form_solution_per_key(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(5, 2, (300, 4))
    y = x @ [3, -2, 0, 0] + rng.normal(size=300)
    weights = rng.choice([0.0, 1.0, 2.5], 300)
    x[rng.random(300) < 0.2, 1], x[:, 2], x[:, 3] = np.nan, 0.1, np.nan
    keys = np.repeat(["a", "b"], 150)
    feature_values = [
        [None if math.isnan(value) else value for value in row] for row in x
    ]
    rows = [
        (keys[n], at(hours=n), *feature_values[n], y[n], weights[n]) for n in range(300)
    ]
    rows.append(("idle", at(), 1, 1, 1, 1, 9, 0))
    feature_cols = ["plain", "gappy", "constant", "void"]
    ddl = f"key STRING, date_time TIMESTAMP_NTZ, {', '.join(f'{name} DOUBLE' for name in (*feature_cols, 'y', 'w'))}"
    df = make_df(spark, rows, ddl)

    models = fit_ridge(
        df,
        ["key"],
        feature_cols,
        "y",
        "w",
        chunk=F.dayofmonth("date_time"),
        penalty=0.1,
    )
    scored = frame(
        score_ridge(df, models, ["key"], feature_cols, "predicted"), "key", "date_time"
    )

    assert scored.predicted.iloc[-1] == 0
    for key in ("a", "b"):
        idx = np.flatnonzero((keys == key) & (weights > 0))
        norm_weights = weights[idx] / weights[idx].sum()
        masked_x = np.ma.masked_invalid(x[idx, :2])
        centred = (
            masked_x - np.ma.average(masked_x, axis=0, weights=norm_weights)
        ).filled(0)
        z = centred / np.sqrt(norm_weights @ centred**2)
        coefs = np.linalg.solve(
            z.T @ (z * norm_weights[:, None]) + 0.1 * np.eye(2),
            z.T @ (norm_weights * y[idx]),
        )
        np.testing.assert_allclose(
            scored.predicted[idx], norm_weights @ y[idx] + z @ coefs
        )


def test_unchunked_ridge_fits_same_models_without_shuffling_samples(spark):
    key_exprs = ["string(nullif(id div 500, 1)) AS key", "string(id % 2) AS stage"]
    df = spark.range(2000).selectExpr(
        *key_exprs, "nullif(id % 13, 3) AS x", "id % 13 + id % 5 AS y", "id % 3 AS w"
    )
    fit_args = (df, ["key", "stage"], ["x"], "y", "w")
    unchunked, chunked = (
        fit_ridge(*fit_args, chunk=chunk, penalty=0.1) for chunk in (None, F.col("w"))
    )
    assert get_physical_plan(unchunked).count(") Exchange") == 1
    assert_same_rows(unchunked.toArrow(), chunked.toArrow())


def test_linear_scorer_fast_paths_match_base_scorer():
    rng = np.random.default_rng(2)
    model = {
        "features": [{"weights": list(weights)} for weights in rng.normal(size=(3, 8))]
    }
    z, z_sub = rng.normal(size=(2, 20, 3))
    linear, base = LinearScorer(), Scorer()
    base.predict = linear.predict
    np.testing.assert_allclose(linear.score(model, z, 8), base.score(model, z, 8))
    np.testing.assert_allclose(
        linear.score_substituted(model, z, z_sub, 8),
        base.score_substituted(model, z, z_sub, 8),
    )
    np.testing.assert_allclose(
        linear.step_effects(model, z, 8), base.step_effects(model, z, 8)
    )


def _make_feature(**overrides):
    return {
        "city": "c",
        "measure": "humidity",
        "x_mean": 0.0,
        "x_std": 2.0,
        "weights": [1.0] * 96,
        **overrides,
    }


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [("p", at(minutes=15 * n), n, 400, [float(n)]) for n in range(400)]
    return make_df(
        spark,
        rows,
        "province STRING, date_time TIMESTAMP_NTZ, position LONG, length LONG, x ARRAY<DOUBLE>",
    )


def test_custom_scorer_receives_full_windows_across_blocks(spark, vectors):
    class PeakScorer(Scorer):
        def predict(self, model, windows):
            return windows[:, 0, 0] * windows.max(axis=(1, 2))

    model = (1, "p", at(), 10.0, 4.0, [_make_feature()], 400)
    models = make_df(spark, [model], f"{SCHEMAS['sequence_models']}, length LONG")
    scored = frame(
        sequence.score_sequences(vectors, models, PeakScorer(), rows_per_block=100),
        "date_time",
    )
    assert scored.predicted.tolist() == [10 + max(n - 95, 0) * n for n in range(400)]
    assert scored.padded.tolist() == [n < 95 for n in range(400)]


def test_scoring_preserves_labels_and_uses_unlabelled_rows_as_history(spark, vectors):
    models = make_df(
        spark,
        [(1, "p", at(), 0.0, 1.0, [_make_feature()], 400)],
        f"{SCHEMAS['sequence_models']}, length LONG",
    )
    labels = vectors.filter("position % 2 = 1").selectExpr(
        "province", "date_time", "double(position) AS power"
    )
    fleet = make_df(spark, [("p", 5.0)], "province STRING, fleet_capacity DOUBLE")
    scored = sequence.score_sequences(
        sequence.with_labels(vectors, labels, fleet), models, LinearScorer(), 100
    )
    result = frame(scored, "date_time")
    assert (
        result.power.dropna().tolist() == list(range(1, 400, 2))
        and (result.fleet_capacity == 5).all()
    )
    assert result.predicted.iloc[-1] == pytest.approx(sum(range(304, 400)) / 2)


def test_substitutes_are_independent_permutations_regardless_of_partitioning(vectors):
    def collect_substitutes(df, rows_per_block):
        return np.array(
            collect_column(
                sequence.with_shuffled_substitutes(df, 3, 42, rows_per_block),
                "substitutes",
            )
        )[:, :, 0]

    permuted = collect_substitutes(vectors, 50)
    np.testing.assert_array_equal(
        permuted, collect_substitutes(vectors.repartition(5), 1000)
    )
    np.testing.assert_array_equal(np.sort(permuted, axis=0).T, [np.arange(400)] * 3)
    correlations = np.corrcoef([np.arange(400), *permuted.T])
    assert np.abs(correlations - np.eye(4)).max() < 0.2


def test_check_models_reports_each_validation_error(spark):
    cases = [
        (1.0, [_make_feature()], None),
        (None, [_make_feature()], "its label scaler is not finite"),
        (math.nan, [_make_feature()], "its label scaler is not finite"),
        (1.0, None, "it has no features"),
        (1.0, [], "it has no features"),
        (1.0, [None], "a feature scaler is unusable"),
        (1.0, [_make_feature(x_std=0.0)], "a feature scaler is unusable"),
        (1.0, [_make_feature(x_mean=math.inf)], "a feature scaler is unusable"),
        (1.0, [_make_feature(weights=[1.0] * 95)], "a feature lacks 96 finite weights"),
        (
            1.0,
            [_make_feature(weights=[None, *[1.0] * 95])],
            "a feature lacks 96 finite weights",
        ),
        (
            1.0,
            [_make_feature(), _make_feature(city="elsewhere")],
            "a city has no weather",
        ),
        (1.0, [_make_feature(measure=None)], "a measure is unknown"),
        (1.0, [_make_feature(), _make_feature()], "a feature is repeated"),
    ]
    rows = [
        (n, f"p{n}", at(), 0.0, y_std, features)
        for n, (y_std, features, _) in enumerate(cases)
    ]
    models = make_df(spark, rows, SCHEMAS["sequence_models"])
    coverage = models.selectExpr(
        "province",
        "'c' AS city",
        "true AS observed",
        "saved_time AS first_time",
        "saved_time AS last_time",
    )
    assert collect_column(
        sequence.check_models(models, coverage), "problem", "model_id"
    ) == [case[2] for case in cases]


def test_model_store_saves_are_versioned_and_atomic(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.load("m", ["a", "b"])
    store.save("m", ["a", "b"], {"part": spark.range(1)}, note="first")
    store.save("m", ["a", "b"], {"part": spark.range(2)})
    failing_df = spark.sql("SELECT int(raise_error('lost')) AS x")
    with pytest.raises(PySparkException, match="lost"):
        store.save("m", ["a", "b"], {"part": spark.range(3), "other": failing_df})
    assert store.load("m", ["a", "b"]).tables()["part"].count() == 2
    assert store.load("m", ["a", "b"], version=1).details == {"note": "first"}
    with pytest.raises(FeatureMismatchError):
        store.load("m", ["b", "a"])


def test_ridge_extrapolates_beyond_training_range(spark):
    df = spark.range(10).selectExpr(
        "'k' AS key", "double(id) AS x", "3D * id AS y", "1D AS w", "id AS date_time"
    )
    models = fit_ridge(df, ["key"], ["x"], "y", "w", chunk=F.lit(0), penalty=1e-9)
    assert score_ridge(
        df.withColumn("x", F.lit(100.0)), models, ["key"], ["x"], "p"
    ).first().p == pytest.approx(300)


def hourly(spark, power_expr, n_rows=500):
    time_expr = (
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2025-01-01 00:00:00') AS date_time"
    )
    x_expr = "double(nullif(id * 7 % 50, 7)) AS x"
    return spark.range(n_rows).selectExpr(
        "string(id % 3) AS province",
        time_expr,
        x_expr,
        f"double({power_expr}) AS power",
    )


def test_boosting_stops_early_when_validation_loss_stops_improving(spark):
    settings = replace(
        trees.REGRESSION_DEFAULTS, max_depth=1, max_trees=30, feature_share=1
    )

    def count_trees(power_expr, **overrides):
        return trees.tree_count(
            trees.train_boosted_trees(
                hourly(spark, power_expr), ["x"], replace(settings, **overrides)
            )
        )

    assert count_trees("100 + id * 7 % 50") == 30
    noisy_expr = "100 + id * 7 % 50 + pmod(hash(id), 60)"
    assert (
        1
        < count_trees(noisy_expr, learning_rate=0.2)
        == count_trees(noisy_expr, learning_rate=0.2, refit=True)
        < 30
    )
    assert count_trees("100 + IF(id < 400, 1, -1) * (id * 7 % 50 - 25)") == 1


def test_shared_trees_are_deterministic_and_fit_provinces_of_any_scale(spark):
    # Keep the cardinality of x low enough that each distinct value gets its own bin.
    df = hourly(spark, "(50 + id * 7 % 50) * pow(10, id % 3)", 3000).filter(
        "x < 25 OR x IS NULL"
    )
    settings = replace(
        trees.REGRESSION_DEFAULTS, max_trees=4, learning_rate=0.3, min_leaf_rows=2
    )

    def train_and_score(train_df):
        return frame(
            trees.score_trees(
                df, trees.train_boosted_trees(train_df, ["x"], settings), ["x"]
            ),
            "date_time",
        )

    scored = train_and_score(df.filter("province != '1'"))
    assert set(scored.province) == {"0", "2"} and scored.equals(
        train_and_score(df.filter("province != '1'").repartition(5))
    )
    assert (scored.predicted / scored.power - 1).abs().max() < 0.04
    assert train_and_score(df.limit(0)).empty
    with pytest.raises(FeatureMismatchError):
        trees.score_trees(
            df.drop("x"),
            trees.train_boosted_trees(df, ["x"], replace(settings, max_trees=1)),
            ["x"],
        )


def run_and_count_jobs(spark, job_group, action):
    """Run an action and return its result and the number of Spark jobs it triggered."""
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        return action(), len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)
        )
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_deep_tree_trains_in_one_pass_over_samples(spark):
    df = hourly(spark, "100 + id * 7 % 50 + pmod(hash(id), 60)", 3000)
    settings = replace(trees.REGRESSION_DEFAULTS, max_trees=40, check_share=0)
    model, n_jobs = run_and_count_jobs(
        spark, "deep trees", lambda: trees.train_boosted_trees(df, ["x"], settings)
    )
    assert trees.tree_count(model) == 40 and n_jobs < 2 * 40


def test_leaf_values_equal_mean_gradient_over_all_rows_after_previous_trees(spark):
    df = hourly(
        spark, "100 + id * 7 % 50 * (id % 11) + pmod(hash(id), 60)", 100_000
    ).fillna(7.0)
    df = df.withColumn(
        "z", F.expr("double(pmod(hash(power), 1000) + power)")
    ).withColumn("province", F.lit("p"))
    settings = trees.TreeSettings(
        6, 3, 0.1, row_share=1, feature_share=1, min_leaf_rows=20, check_share=0
    )
    model = trees.train_boosted_trees(df, ["x", "z"], settings)
    pdf = frame(df, "date_time")
    stage = model["pipeline"].stages[-1]
    scale = pdf.power.mean()
    bin_edges = np.array(stage.getOrDefault("forest")["edges"])
    x = pdf[["x", "z"]].assign(scale=0.0).to_numpy()
    label = pdf.power / scale
    pred = np.zeros(len(pdf))
    for tree_idx, tree in enumerate(stage.trees):
        node = np.zeros(len(pdf), int)
        for feature, split_bin in (
            np.array(split)[:, node] for split in tree["splits"]
        ):
            goes_right = (
                x[np.arange(len(x)), feature]
                > np.c_[bin_edges, [np.inf] * 3][feature, split_bin]
            )
            node = np.unique(2 * node + goes_right, return_inverse=True)[1]
        pred += (
            (0.1 * 2 * (label - pred) if tree_idx else label)
            .groupby(node)
            .transform("mean")
            .to_numpy()
        )
    scored = frame(trees.score_trees(df, model, ["x", "z"]), "date_time")
    np.testing.assert_allclose(scored.predicted, pred * scale, rtol=1e-5)


def test_tree_trainer_bins_samples_once_across_settings(spark, monkeypatch):
    df = hourly(spark, "100 + id * 7 % 50 + pmod(hash(id), 60)")
    calls = []
    original_binned = tree_passes.binned
    monkeypatch.setattr(
        tree_passes,
        "binned",
        lambda *args: calls.append(args) or original_binned(*args),
    )
    candidates = [
        replace(trees.REGRESSION_DEFAULTS, max_trees=3, max_depth=depth)
        for depth in (1, 2)
    ]
    with trees.tree_trainer(df, ["x"]) as train:
        models = [train(settings) for settings in candidates]
    assert len(calls) == 1
    models.append(trees.train_boosted_trees(df, ["x"], candidates[1]))
    first, second, standalone = (model["pipeline"].stages[-1].trees for model in models)
    assert first != second == standalone


def test_prepared_samples_train_same_trees_without_renumbering_or_rematerializing(
    spark, written_plans
):
    df = hourly(spark, "100 + id * 7 % 50 + pmod(hash(id), 60)").withColumn(
        "x", F.col("x") / 7e3
    )
    settings = replace(trees.REGRESSION_DEFAULTS, max_trees=3, max_depth=3)
    baseline = trees.train_boosted_trees(df, ["x"], settings)
    samples = materialize(
        trees.cast_features_to_float(
            with_position(df, SeriesSpec(("province",))), ["x"]
        )
    )
    written_plans.clear()
    prepared = trees.train_boosted_trees(samples, ["x"], settings, prepared=True)
    assert len(written_plans) == 1 and "Window" not in written_plans[0]
    assert (
        prepared["pipeline"].stages[-1].trees == baseline["pipeline"].stages[-1].trees
    )
    scored = trees.score_trees(samples, prepared, ["x"])
    assert "rint" not in get_physical_plan(scored)
    assert collect_column(scored, "predicted", "date_time") == collect_column(
        trees.score_trees(df, baseline, ["x"]), "predicted"
    )
