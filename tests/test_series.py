"""Tests that block-partitioned operators match a single window over each full series for any block size."""

import random
from datetime import timedelta
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from heliovane.functions.clock import HOUR, QUARTER_HOUR
from heliovane.operators.gaps import fill_edges, interpolate_linear
from heliovane.operators.quantiles import exact_quantiles
from heliovane.operators.resample import resample_grid
from heliovane.operators.series import (
    BLOCK_COL,
    OWNED_COL,
    PartitionLayout,
    SeriesSpec,
    map_overlap,
    with_overlap,
    with_position,
)
from heliovane.operators.smoothing import smooth_gaussian
from tests.support import at, frame, make_df

BLOCK_SIZES = [timedelta(minutes=20), timedelta(hours=9), timedelta(days=400)]
ORDER = ("key", "date_time")


@pytest.fixture(scope="module")
def ragged(spark):
    """Build dense, sparse, very short and all-null time series, including long runs of nulls."""
    rng = random.Random(3)
    rows = []
    shapes = [
        ("dense", 400, 9),
        ("sparse", 60, 3000),
        ("tiny", 3, 50),
        ("one", 1, 5),
        ("void", 30, 90),
    ]
    for key, size, max_gap_minutes in shapes:
        minute = 0
        for n in range(size):
            minute += rng.randint(1, max_gap_minutes)
            is_null = key == "void" or (
                size > 3
                and (n < 4 or n > size - 5 or 100 < n < 300 or rng.random() < 0.3)
            )
            rows.append(
                (key, at(minutes=minute), None if is_null else rng.uniform(0, 100))
            )
    rng.shuffle(rows)
    return make_df(spark, rows, "key STRING, date_time TIMESTAMP_NTZ, x DOUBLE").cache()


@pytest.fixture(params=BLOCK_SIZES, ids=str)
def series(request):
    return SeriesSpec(("key",), block=request.param)


def test_with_position_adds_row_index_and_series_length(ragged, series):
    actual = frame(with_position(ragged, series), *ORDER)
    assert actual.position.tolist() == actual.groupby("key").cumcount().tolist()
    assert (
        actual.length.tolist() == actual.groupby("key").key.transform("size").tolist()
    )


def _add_neighbors(rows, window):
    return rows.withColumn(
        "near",
        F.collect_list("date_time").over(window.rowsBetween(-5, 3)).cast("string"),
    )


def test_map_overlap_includes_neighbors_across_block_boundaries(ragged, series):
    expected_df = _add_neighbors(ragged, Window.partitionBy("key").orderBy("date_time"))
    actual_df = map_overlap(ragged, series, _add_neighbors, before=5, after=3)
    pd.testing.assert_frame_equal(frame(actual_df, *ORDER), frame(expected_df, *ORDER))


def test_map_overlap_includes_neighbors_on_regular_grid(spark, series):
    grid_df = make_df(
        spark,
        [("a", at(minutes=15 * n)) for n in range(100)],
        "key STRING, date_time TIMESTAMP_NTZ",
    )
    expected_df = _add_neighbors(
        grid_df, Window.partitionBy("key").orderBy("date_time")
    )
    actual_df = map_overlap(
        grid_df, series.on_grid(QUARTER_HOUR), _add_neighbors, before=5, after=3
    )
    pd.testing.assert_frame_equal(frame(actual_df, *ORDER), frame(expected_df, *ORDER))


def test_with_overlap_bounds_group_size_for_skewed_series(spark):
    time_expr = "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2025-01-01') AS date_time"
    skewed_df = spark.range(100_000).selectExpr("'a' AS key", time_expr)
    group_counts = (
        with_overlap(
            skewed_df, SeriesSpec(("key",), block=timedelta(days=1)), before=11
        )
        .groupBy("key", BLOCK_COL)
        .count()
    )
    assert group_counts.agg(F.max("count")).first()[0] < 2000


def test_interpolation_is_linear_in_row_position(ragged, series):
    source = frame(ragged, *ORDER)
    expected = source.groupby("key").x.transform(lambda x: x.interpolate())
    np.testing.assert_allclose(
        frame(interpolate_linear(ragged, series, ["x"]), *ORDER).x, expected
    )


def test_fill_edges_applies_forward_fill_then_backfill_then_default(ragged, series):
    expected = (
        frame(ragged, *ORDER)
        .groupby("key")
        .x.transform(lambda x: x.ffill().bfill().fillna(-1))
    )
    np.testing.assert_array_equal(
        frame(fill_edges(ragged, series, ["x"], -1.0), *ORDER).x, expected
    )


def test_resampling_is_linear_in_time(ragged, series):
    resampled = frame(
        resample_grid(
            ragged.withColumn("source", F.col("date_time")), series, HOUR, ["x"]
        ),
        *ORDER,
    )
    for key, group in frame(ragged, *ORDER).groupby("key"):
        grid = pd.date_range(
            group.date_time.min().ceil("h"), group.date_time.max(), freq="h"
        )
        reindexed = (
            group.assign(source=group.date_time)
            .set_index("date_time")
            .reindex(grid.union(group.date_time))
        )
        actual = resampled[resampled.key == key]
        assert actual.date_time.tolist() == grid.tolist()
        assert actual.source.tolist() == reindexed.source.ffill()[grid].tolist()
        np.testing.assert_allclose(actual.x, reindexed.x.interpolate("time")[grid])


def test_resampled_blocks_include_owned_and_overlap_rows_even_within_gaps(
    ragged, series
):
    df = ragged.selectExpr("*", "x AS amount", "x AS held")
    options = {"amounts": ["amount"], "extend_by": HOUR}
    expected = frame(
        resample_grid(
            df,
            SeriesSpec(("key",), block=timedelta(days=99_999)),
            HOUR,
            ["x"],
            **options,
        ),
        *ORDER,
    )
    actual = frame(
        resample_grid(
            df, series, HOUR, ["x"], layout=PartitionLayout(()), margin=HOUR, **options
        ),
        *ORDER,
    )
    pd.testing.assert_frame_equal(
        actual[actual[OWNED_COL]][expected.columns].reset_index(drop=True), expected
    )
    pd.testing.assert_frame_equal(
        actual[expected.columns].drop_duplicates(ignore_index=True), expected
    )
    since_epoch = expected.date_time - pd.Timestamp(0)
    assert (
        len(actual)
        == (
            (since_epoch + HOUR) // series.block
            - (since_epoch - HOUR) // series.block
            + 1
        ).sum()
    )


def test_resampling_interpolates_across_multi_year_gap(spark):
    endpoints_df = make_df(
        spark,
        [("a", at(), 0.0), ("a", at(days=1000), 96000.0)],
        "key STRING, date_time TIMESTAMP_NTZ, x DOUBLE",
    )
    actual = frame(
        resample_grid(endpoints_df, SeriesSpec(("key",)), QUARTER_HOUR, ["x"]), *ORDER
    )
    np.testing.assert_allclose(actual.x, np.arange(96001))


def test_gaussian_smoothing_uses_symmetric_padding(ragged, series):
    kernel = np.exp(-np.arange(-16, 17) ** 2 / 32)
    for _, group in frame(
        smooth_gaussian(ragged, series, "x", "smoothed"), *ORDER
    ).groupby("key"):
        assert group.smoothed.isna().tolist() == group.x.isna().tolist()
        if len(non_null := group.dropna()):
            expected = np.convolve(
                np.pad(non_null.x, 16, "symmetric"), kernel / kernel.sum(), "valid"
            )
            np.testing.assert_allclose(non_null.smoothed, expected)


@pytest.mark.parametrize("accuracy", [20, 5000])
def test_quantiles_are_exact_regardless_of_sketch_accuracy(spark, accuracy):
    rng = np.random.default_rng(5)
    groups = {
        f"n{size}": rng.normal(size=size) for size in (*range(1, 24), 101, 20_000)
    }
    groups["tied"] = rng.choice([0.0, 0.0, 0.0, 1.0, 7.5], 5000)
    pdf = pd.DataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        columns=["key", "x"],
    )
    probabilities = [Fraction(n, 20) for n in (0, 1, 4, 10, 12, 19, 20)]
    df = spark.createDataFrame(pdf).repartition(7)
    actual = exact_quantiles(
        df, ["key"], "x", probabilities, spread_by="x", accuracy=accuracy
    ).collect()
    assert {row.key: row.n_values for row in actual} == {
        key: len(values) for key, values in groups.items()
    }
    for row in actual:
        np.testing.assert_allclose(
            row.quantiles,
            np.quantile(groups[row.key], list(map(float, probabilities))),
            atol=1e-12,
        )
