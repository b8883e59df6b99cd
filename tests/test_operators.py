"""Operator unit tests covering small, hand-verifiable cases and options the jobs do not use by default."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from heliovane.functions import calendar, clock
from heliovane.operators import (
    anomalies,
    graph,
    layouts,
    market,
    metrics,
    mutations,
    resample,
    training,
    weather,
)
from heliovane.operators.anomalies import AnomalyRules
from heliovane.operators.mutations import Update
from heliovane.operators.series import SeriesSpec, with_position
from heliovane.operators.sites import site_coverage
from heliovane.operators.smoothing import smooth_daytime, smooth_gaussian
from heliovane.periods import Period
from heliovane.sources.schemas import SCHEMAS
from tests.support import at, collect_column, frame, make_df

SERIES = SeriesSpec(("key",))


@pytest.fixture
def series_of(spark):
    def make_series(values, step=timedelta(minutes=15), start=at()):
        rows = [
            ("a", start + n * step, None if x is None else float(x))
            for n, x in enumerate(values)
        ]
        return make_df(spark, rows, "key STRING, date_time TIMESTAMP_NTZ, x DOUBLE")

    return make_series


def evaluate(spark, *expressions):
    return tuple(spark.range(1).select(*expressions).first())


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    time = datetime(2025, 3, 30, 2, 37, 0, 1)
    dst_gap_ts = clock.timestamp(time)
    assert evaluate(
        spark,
        clock.format_timestamp(dst_gap_ts),
        clock.floor_time(dst_gap_ts, clock.QUARTER_HOUR),
        clock.ceil_time(dst_gap_ts, clock.QUARTER_HOUR),
        clock.from_micros(clock.to_micros(dst_gap_ts)),
    ) == (
        "2025-03-30 02:37:00",
        datetime(2025, 3, 30, 2, 30),
        datetime(2025, 3, 30, 2, 45),
        time,
    )


@pytest.mark.parametrize(
    ("task", "issued", "first", "last"),
    [
        ("ten_days", date(2024, 2, 9), date(2024, 2, 11), date(2024, 2, 20)),
        ("ten_days", date(2024, 2, 10), date(2024, 2, 21), date(2024, 2, 29)),
        ("ten_days", date(2024, 2, 20), date(2024, 3, 1), date(2024, 3, 10)),
        ("month", date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 31)),
    ],
)
def test_delivery_periods(spark, task, issued, first, last):
    df = make_df(spark, [(issued,)], "issued DATE")
    assert df.select(*calendar.delivery_period(task, "issued")).first() == (first, last)


def test_period_resolves_dates_or_offsets_and_rejects_start_after_end():
    assert Period.resolve(date(2025, 5, 16), -12, date(2025, 5, 9)) == Period(
        date(2025, 5, 4), date(2025, 5, 9)
    )
    with pytest.raises(ValueError, match="after its end"):
        Period.resolve(date(2025, 5, 16), -1, -2)


def test_period_end_labels_round_trip(spark):
    df = make_df(
        spark,
        [
            ("2024-12-31", "24:00", Decimal("2.675")),
            ("2024-12-31", "00:15", Decimal("2.665")),
        ],
        "info_date STRING, info_time STRING, value DECIMAL(12, 3)",
    )
    assert collect_column(market.normalize_market_rows(df), "date_time")[1] == datetime(
        2025, 1, 1
    )
    period_starts = market.normalize_market_rows(df, offset=-clock.QUARTER_HOUR)
    assert collect_column(period_starts, "value") == [2.66, 2.68]
    labels = period_starts.withColumns(calendar.period_end_labels()).select(
        "info_date", "info_time"
    )
    assert sorted(labels.collect()) == sorted(
        df.select("info_date", "info_time").collect()
    )


@pytest.mark.parametrize(("skip_nulls", "expected"), [(False, 5.0), (True, 10.0)])
def test_site_mean_treats_nulls_as_zero_unless_skipped(series_of, skip_nulls, expected):
    stations = series_of([10, None], timedelta()).selectExpr(
        "*",
        "key AS province",
        "key AS city",
        "date_time AS version",
        "1 AS version_diff",
    )
    assert collect_column(
        weather.site_mean(stations, ["x"], skip_nulls=skip_nulls), "x"
    ) == [expected]


def test_site_coverage_deduplicates_configured_cities(spark, series_of):
    sites = make_df(
        spark, [(n, "a", "a", None, None, None, n, n) for n in (2, 1)], SCHEMAS["sites"]
    )
    means = series_of([1]).selectExpr("key AS province", "key AS city", "date_time")
    assert [
        (row.site_id, row.n_sites) for row in site_coverage(sites, means).collect()
    ] == [(1, 1)]


@pytest.mark.parametrize(("add_last", "points"), [(True, 97), (False, 93)])
def test_upsamples_hourly_series_to_quarter_hours(series_of, add_last, points):
    expanded = resample.expand_to_96_points(
        series_of(range(0, 96, 4), clock.HOUR), SERIES, ["x"], add_last=add_last
    )
    assert collect_column(expanded, "x") == [min(n, 92) for n in range(points)]


@pytest.mark.parametrize(("anchored", "evening"), [(True, 18.0), (False, 12.0)])
def test_resampling_interpolates_across_days_only_when_anchored(
    series_of, anchored, evening
):
    df = resample.resample_full_days(
        series_of([0, 12, 24], 12 * clock.HOUR), SERIES, "x", anchor_next_day=anchored
    )
    values = collect_column(df, "x")
    assert (len(values), values[6 * 4], values[18 * 4]) == (192, 6.0, evening)


def test_gaussian_smoothing_attenuates_spike(series_of):
    smoothed = collect_column(
        smooth_gaussian(series_of([100, *[0] * 39]), SERIES, "x", "y"), "y"
    )
    assert smoothed[:3] == pytest.approx([19.640955, 18.468990, 16.330647])


def test_daytime_smoothing_supports_custom_window_and_degree(series_of):
    values = np.random.default_rng(1).uniform(50, 100, 9)
    smoothed = collect_column(
        smooth_daytime(
            series_of(values, start=at(10)), SERIES, {"y": "x"}, length=7, degree=3
        ),
        "y",
    )
    for position, actual in enumerate(smoothed):
        window = np.arange(7) + min(max(position - 3, 0), 2)
        assert actual == pytest.approx(
            np.polyval(np.polyfit(window, values[window], 3), position)
        )


def test_jump_threshold_ignores_floating_point_error(series_of):
    flagged = anomalies.flag_faults(series_of([1096.02, 4096.02, 7096.03]), SERIES, "x")
    assert 4096.02 - 1096.02 > 3000
    assert collect_column(flagged, "sudden_jump") == [False, False, True]


def test_flags_frozen_values(series_of):
    assert collect_column(
        anomalies.flag_faults(series_of([50, *[200] * 12]), SERIES, "x"), "frozen"
    ) == [False] * 12 + [True]
    assert (
        collect_column(
            anomalies.flag_faults(series_of([200] * 3), SERIES, "x"), "frozen"
        )
        == [True] * 3
    )
    flagged = anomalies.flag_faults(
        series_of([200] * 3), SERIES, "x", AnomalyRules(frozen_min_rows=3)
    )
    assert collect_column(flagged, "frozen") == [False, False, True]


@pytest.mark.parametrize(("rows", "k"), [(99, None), (100, 2.0)])
def test_power_curve_requires_at_least_100_samples(series_of, rows, k):
    samples = series_of([250] * rows).selectExpr(
        "key", "date_time", "x AS power", "5D AS driver"
    )
    assert anomalies.fit_power_curve(samples, ["key"]).first() == ("a", rows, k)


def test_refit_stops_at_max_fits_without_converging(spark, series_of):
    readings = series_of([*[1000] * 120, *[9000] * 5])
    samples = readings.selectExpr(
        "key AS province", "date_time", "x AS power", "10D AS driver"
    )
    fleet = make_df(spark, [], "province STRING, fleet_capacity DOUBLE")
    assert anomalies.refit_power_curve(samples, fleet, max_fits=1).first() == (
        "a",
        125,
        1,
        False,
        1.0,
        1.0,
        5,
    )


def test_backtest_fold_boundaries(series_of):
    folds = frame(training.backtest_folds(with_position(series_of(range(100)), SERIES)))
    assert folds.groupby("fold").x.agg(["min", "max"]).values.tolist() == [
        [55, 69],
        [70, 84],
        [85, 99],
    ]
    assert training.backtest_folds(with_position(series_of(range(6)), SERIES)).isEmpty()


def test_recency_weights_have_unit_mean_for_any_series_length(spark):
    numbered = spark.range(1, 60).selectExpr(
        "id AS length", "explode(sequence(0L, id - 1)) AS position"
    )
    weighted = frame(
        training.with_recency_weights(
            training.temporal_split(numbered), boost=3.0, tail=0.4
        )
    )
    np.testing.assert_allclose(weighted.groupby("length").weight.mean(), 1)


def test_business_accuracy_differs_from_accuracy_below_floor(spark):
    predictions = make_df(
        spark,
        [(500.0, 800.0), (2200.0, 2000.0), (4000.0, 5000.0)],
        "predicted DOUBLE, actual DOUBLE",
    )
    scores = metrics.regression_metrics(
        predictions, [], ["business_accuracy", "accuracy", "bias", "mae", "rmse", "r2"]
    )
    assert tuple(scores.first()) == pytest.approx(
        (0.9, 0.8, -366.666667, 500, 613.731755, 0.879274)
    )


def test_tied_actuals_fall_in_same_quintile(series_of):
    predictions = series_of([1, 2, 2, 2, 3, 4, 5, 6, 7, 8]).selectExpr(
        "*", "x AS actual", "x + 1 AS predicted"
    )
    bins = frame(metrics.error_by_quantile(predictions, ["key"]), "bin")
    assert bins.upper_edge.tolist() == pytest.approx([2, 2.6, 4.4, 6.2, 8])
    assert bins.n_rows.tolist() == [4, 0, 2, 2, 2]


def test_tiled_correlations_match_pandas(spark):
    rng = np.random.default_rng(2)
    wide_pdf = pd.DataFrame(rng.normal(size=(80, 7)) + rng.normal(size=(80, 1))).mask(
        rng.random((80, 7)) < 0.2
    )
    rows = [
        ("p", "wind", site, 7, at(days=day), float(x))
        for (day, site), x in wide_pdf.stack().dropna().items()
    ]
    long_df = make_df(
        spark,
        rows,
        "province STRING, technology STRING, site_rank INT, n_sites INT, date_time TIMESTAMP_NTZ, value DOUBLE",
    )
    result = frame(
        graph.pair_correlations(long_df, sites_per_tile=3), "low_rank", "high_rank"
    )
    np.testing.assert_allclose(
        result.correlation, wide_pdf.corr().abs().to_numpy()[np.triu_indices(7)]
    )


def _make_edges_df(spark, node_pairs):
    return make_df(
        spark,
        [("p", "wind", source, target, 0.1) for source, target in node_pairs],
        "province STRING, technology STRING, source_city STRING, target_city STRING, weight DOUBLE",
    )


def test_check_symmetric_rejects_missing_reverse_edge(spark):
    with pytest.raises(ValueError, match="not symmetric"):
        graph.check_symmetric(_make_edges_df(spark, ["aa", "ab"]))


def test_connected_components_span_multi_hop_paths(spark):
    nodes = make_df(
        spark,
        [
            ("p", "wind", city, 9 - n, 100 if city == "a" else 1)
            for n, city in enumerate("abcdefg")
        ],
        "province STRING, technology STRING, city STRING, site_id BIGINT, capacity INT",
    )
    node_pairs = ["ab", "bc", "cd", "ef"]
    edges = _make_edges_df(
        spark,
        [
            *node_pairs,
            *(pair[::-1] for pair in node_pairs),
            *(city * 2 for city in "abcdefg"),
        ],
    )
    result = (
        graph.graph_components(nodes, edges)
        .orderBy("city")
        .select("component_id", "component_size", "hops")
    )
    assert result.collect() == [
        (6, 4, 0),
        (6, 4, 1),
        (6, 4, 2),
        (6, 4, 3),
        (4, 2, None),
        (4, 2, None),
        (3, 1, None),
    ]


def test_update_inserts_one_row_when_nothing_matches(series_of):
    updated, n_matched = mutations.update_where(
        series_of([1, None]), Update({"x": 1.0}, {"key": "b"})
    )
    assert (n_matched, collect_column(updated, "key")) == (1, ["b", "a"])
    updated, n_matched = mutations.update_where(
        series_of([None]), Update({"x": 1.0}, {"key": "b"})
    )
    assert (n_matched, updated.orderBy("key").collect()) == (
        0,
        [("a", at(), None), ("b", None, 1.0)],
    )


def test_overlapping_out_of_order_change_batches_match_sequential_replay(spark):
    rng = random.Random(4)
    expected = {key: (1.0, 2.0) for key in range(0, 60, 2)}
    snapshot = make_df(
        spark,
        [(key, *row) for key, row in expected.items()],
        "key INT, a DOUBLE, b DOUBLE",
    )
    change_log = [
        (
            seq,
            rng.choice(mutations.OPERATIONS),
            rng.randrange(60),
            *rng.choices([None, float(seq)], k=2),
        )
        for seq in range(200)
    ]
    for _, op, key, *values in change_log:
        old_values = expected.pop(key, (None, None))
        if op != "delete":
            expected[key] = tuple(
                old if op == "upsert" and new is None else new
                for new, old in zip(values, old_values)
            )

    rng.shuffle(change_log)
    tracked = mutations.init_change_tracking(snapshot, ["key"])
    for batch in (change_log[:90], change_log[60:]):
        changes = make_df(
            spark, batch, "seq BIGINT, op STRING, key INT, a DOUBLE, b DOUBLE"
        )
        tracked = mutations.apply_changes(tracked, changes, ["key"]).drop("effect")
    assert {
        row.key: (row.a, row.b) for row in mutations.drop_tombstones(tracked).collect()
    } == expected


@pytest.mark.parametrize(("hour", "version_hour"), [(11, 8), (12, 18)])
def test_publication_version_switches_to_evening_at_noon(hour, version_hour):
    assert layouts.publication_version(at(hour, 59)) == at(version_hour)
