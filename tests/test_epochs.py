"""Training in epochs with early stopping, against a plain loop over the samples."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from heliovane.models.epochs import (
    HISTORY_METRICS,
    EarlyStopping,
    apply_early_stopping,
    train_in_epochs,
)
from heliovane.models.ridge import normal_equations
from heliovane.operators import metrics
from heliovane.plans import daily
from heliovane.runs import read_run_records
from tests.support import assert_same_rows, at, frame, make_df, run_together

FEATURE_NAMES = [f"x{n}" for n in range(8)]
PENALTY = 0.001


def make_synthetic_samples():
    """Few, noisy samples of alike features, which a fit soon begins to overfit. 'short' has none to validate on."""
    rng, parts = np.random.default_rng(5), []
    for province, size in (("a", 40), ("b", 300), ("short", 4)):
        x = rng.normal(size=(size, 1)) + 0.2 * rng.normal(
            size=(size, len(FEATURE_NAMES))
        )
        trains = np.arange(size) < size - size // 5
        columns = {
            "province": province,
            "date_time": [at(n) for n in range(size)],
            **dict(zip(FEATURE_NAMES, x.T)),
        }
        columns["power"] = 5000 + 2500 * x[:, 0] + rng.normal(0, 30_000 / size, size)
        columns |= {
            "split": np.where(trains, "train", "validation"),
            "weight": trains * rng.uniform(1, 3, size),
        }
        parts.append(pd.DataFrame(columns))
    return pd.concat(parts, ignore_index=True)


def trained(spark, samples, stopping):
    numbers = ", ".join(f"{name} DOUBLE" for name in (*FEATURE_NAMES, "power"))
    ddl = f"province STRING, date_time TIMESTAMP_NTZ, {numbers}, split STRING, weight DOUBLE"
    rows = make_df(spark, samples.itertuples(index=False), ddl)
    settings = {"chunk": F.day("date_time"), "penalty": PENALTY}
    equations = normal_equations(
        rows, ["province"], FEATURE_NAMES, "power", "weight", **settings
    )
    fleet = make_df(spark, [("a", 6000.0)], "province STRING, fleet_capacity DOUBLE")
    models, history = train_in_epochs(rows, equations, FEATURE_NAMES, stopping, fleet)
    return frame(models).set_index("province"), frame(history, "province", "epoch")


def business_loss(p, y):
    miss = np.abs(p - y)
    huber = np.where(miss <= 1000, miss**2 / 2, 1000 * (miss - 500)) * np.select(
        [y < 2500, y > 8000], [2, 3], 1
    )
    amplitude = (p.std() / y.std() - 1) ** 2
    fit = np.corrcoef(p, y)[0, 1]
    return (
        huber.mean()
        + 0.25 * np.mean(miss / np.maximum(abs(y), 1000))
        + 0.03 * amplitude
        + 0.02 * (1 - fit)
    )


def reference_training_loop(rows, stopping, ceiling):
    """The history and the kept coefficients of one province, from a pass over its samples in every epoch."""
    share = (rows.weight / rows.weight.sum()).to_numpy()
    y = rows.power.to_numpy()
    held = rows.weight.to_numpy() == 0
    centred = rows[FEATURE_NAMES].to_numpy() - share @ rows[FEATURE_NAMES].to_numpy()
    z = centred / np.sqrt(share @ centred**2)
    place, before, best, kept, history = (
        np.zeros(len(FEATURE_NAMES)),
        np.zeros(len(FEATURE_NAMES)),
        -np.inf,
        (0, None),
        [],
    )
    while len(history) < min(stopping.max_epochs, kept[0] + stopping.patience):
        epoch = len(history) + 1
        ahead = place + (place - before) * (epoch - 1) / (epoch + 2)
        gradient = z.T @ (share * (share @ y + z @ ahead - y)) + PENALTY * ahead
        before = place
        place = ahead - gradient / (
            np.linalg.norm(z * np.sqrt(share)[:, None], 2) ** 2 + PENALTY
        )
        p = share @ y + z @ place
        accuracy = 1 - np.mean((abs(p - y) / np.maximum(abs(y), 1000))[held])
        loss = business_loss(p[held], y[held])
        score, gain = (
            (accuracy, 1e-4) if stopping.watch == "accuracy" else (-loss, 1e-7)
        )
        if improved := score > best + gain:
            best, kept = score, (epoch, place)
        mae = abs(np.clip(p, 0, ceiling) - y)[held].mean()
        train_loss = business_loss(p[~held], y[~held])
        history.append(
            [
                epoch,
                (~held).sum(),
                held.sum(),
                train_loss,
                loss,
                accuracy,
                mae,
                improved,
            ]
        )
    return [[*row, row[0] == kept[0]] for row in history], kept[1]


@pytest.mark.parametrize(
    "stopping",
    [EarlyStopping(), EarlyStopping(40, 4, "loss", epochs_per_pass=13)],
    ids=str,
)
def test_epochs_equal_a_plain_loop(spark, stopping):
    samples = make_synthetic_samples()
    models, history = trained(spark, samples, stopping)
    assert set(history.province) == {"a", "b"} and sorted(models.index) == [
        "a",
        "b",
        "short",
    ]
    assert history.groupby("province").size().nunique() == 2
    for province, ceiling in (("a", 0.98 * 6000), ("b", np.inf)):
        expected, coefficients = reference_training_loop(
            samples[samples.province == province], stopping, ceiling
        )
        np.testing.assert_allclose(
            history[history.province == province].iloc[:, 1:].astype(float), expected
        )
        np.testing.assert_allclose(models.coefficients[province], coefficients)


def test_the_loss_merged_from_batches_equals_that_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    pairs = []
    parts = []
    for key, actual in (
        ("varied", rng.uniform(0, 12_000, 90)),
        ("constant", np.full(90, 4321.1)),
    ):
        predicted = np.array([actual + rng.normal(0, 900, 90), np.full(90, 777.7)])
        pairs += [
            (key, n, *pair)
            for n, row in enumerate(predicted)
            for pair in zip(row, actual)
        ]
        for batch in (slice(0, 1), slice(1, 30), slice(30, 90)):
            figures = metrics.compute_loss_components(
                predicted[:, batch], actual[batch]
            )
            parts.append(pd.DataFrame({"key": key, "epoch": [0, 1], **figures}))
    rows = make_df(
        spark, pairs, "key STRING, epoch LONG, predicted DOUBLE, actual DOUBLE"
    )
    keys = ["key", "epoch"]
    merged = metrics.aggregate_loss(spark.createDataFrame(pd.concat(parts)), keys)
    assert_same_rows(merged.toArrow(), metrics.business_loss(rows, keys).toArrow())


def test_validation_labels_move_only_the_stop(spark):
    samples = make_synthetic_samples()
    reversed_labels = samples.assign(
        power=samples.power.where(samples.split == "train", 10_000 - samples.power)
    )
    (_, history), (_, other) = (
        trained(spark, rows, EarlyStopping()) for rows in (samples, reversed_labels)
    )
    both = history.merge(other, on=["province", "epoch"])
    np.testing.assert_allclose(both.train_loss_x, both.train_loss_y)
    assert other.query("kept").epoch.tolist() != history.query("kept").epoch.tolist()


def test_a_gain_must_be_large_enough_and_come_in_time(spark):
    accuracies = [0.5, 0.50009, 0.4, 0.50011, 0.5002, 0.1, 0.1, 0.9]
    ddl = "province STRING, epoch INT, " + ", ".join(
        f"{name} DOUBLE" for name in HISTORY_METRICS
    )
    figures = make_df(
        spark,
        [("p", n, *[value] * 6) for n, value in enumerate(accuracies, start=1)],
        ddl,
    )
    judged = frame(apply_early_stopping(figures, EarlyStopping(patience=3)), "epoch")
    assert (
        len(judged),
        list(judged.epoch[judged.improved]),
        list(judged.epoch[judged.kept]),
    ) == (7, [1, 4], [4])
    with pytest.raises(ValueError, match="watch"):
        EarlyStopping(watch="luck")


def test_the_kept_epoch_is_the_daily_jobs_model(spark, four_provinces, tmp_path):
    def run(job):
        folders = {"model_dir": f"{tmp_path}/{job.__name__}", "out_dir": str(tmp_path)}
        return frame(job(spark, four_provinces, **folders), "province")

    outcomes = run_together(
        run, zip([daily.wind_early_stopping, daily.daily_wind_training])
    )
    curves, samples = (outcome.result() for outcome in outcomes.values())
    kept = curves.query("kept")
    ends = curves.sort_values("epoch").groupby("province")
    errors = (
        samples.query("split == 'validation'")
        .eval("error = abs(predicted - actual)")
        .groupby("province")
        .error
    )
    np.testing.assert_allclose(
        kept[["validation_mae", "n_validation"]], errors.agg(["mean", "size"])
    )
    assert (
        ends.size().tolist()
        == ends.epoch.max().tolist()
        == np.minimum(kept.epoch + 16, 100).tolist()
    )
    assert (ends.train_loss.last() < ends.train_loss.first()).all()
    assert [
        record["figures"]["changed_by_reload"]
        for record in read_run_records(spark, str(tmp_path))
    ] == [0, 0]
