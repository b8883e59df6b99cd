"""Tests that approximate jobs stay within their error bounds and compute their exact statistics correctly."""

import numpy as np
import pytest

from heliovane.plans.evaluation import pooled_error_quintiles_approx
from heliovane.plans.weather import weather_distribution_approx
from heliovane.sources.schemas import STATION_MEASURES
from tests.support import run_reference_sql, frame

RANK_ERROR = 0.005


def assert_near_quantile(values, estimate, probability):
    assert (values < estimate).sum() <= (probability + RANK_ERROR) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - RANK_ERROR) * len(values) - 1


@pytest.fixture(params=["awkward", "four_provinces"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_weather_distribution_is_within_error_bounds(spark, folder):
    readings = (
        run_reference_sql("station_rows", folder)
        .to_pandas()
        .melt(["province", "station_code"], STATION_MEASURES, "measure")
    )
    groups = {
        key: group
        for key, group in readings.groupby(["province", "measure"])
        if group.value.notna().any()
    }
    profiles = weather_distribution_approx(spark, folder).collect()
    assert sorted(row[:2] for row in profiles) == sorted(groups)
    for row in profiles:
        non_null = groups[row[:2]].dropna()
        expected = (
            len(non_null),
            len(groups[row[:2]]) - len(non_null),
            non_null.value.min(),
            non_null.value.max(),
        )
        assert (row.n_values, row.n_missing, row.min_value, row.max_value) == expected
        assert row.n_stations == pytest.approx(
            non_null.station_code.nunique(), rel=0.1, abs=2
        )
        for estimate, probability in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
            assert_near_quantile(non_null.value, estimate, probability)


def test_pooled_error_quintiles_are_within_error_bounds(spark, folder):
    pairs = (
        run_reference_sql("forecast_actual_pairs", folder)
        .to_pandas()
        .query("technology == 'wind'")
    )
    bins = frame(pooled_error_quintiles_approx(spark, folder), "bin")
    assert (
        bins.bin.tolist() == [1, 2, 3, 4, 5]
        and bins.upper_edge[4] == pairs.actual.max()
    )
    for row in bins.itertuples():
        assert_near_quantile(pairs.actual, row.upper_edge, row.bin / 5)
    errors_by_bin = pairs.error.abs().groupby(
        np.searchsorted(bins.upper_edge, pairs.actual)
    )
    assert (
        bins.n_rows.tolist()
        == errors_by_bin.size().reindex(range(5), fill_value=0).tolist()
    )
    np.testing.assert_allclose(bins.mae, errors_by_bin.mean().reindex(range(5)))
