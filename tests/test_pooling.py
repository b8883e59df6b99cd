"""Tests for pooling weather by province within the partitions that generate its time grid."""

from heliovane.operators import features
from heliovane.plans.datasets import SiteWeather
from heliovane.sources.inputs import Inputs
from tests.support import assert_same_rows, get_physical_plan


def test_solar_features_are_pooled_without_sorting_grid_by_time(spark, awkward):
    weather = SiteWeather.for_features(Inputs(spark, awkward), ["solar"])
    city_df = weather.features("solar", complete_only=False)
    baseline_df = features.pool_by_capacity(city_df, features.WEATHER_FEATURES["solar"])
    pooled_df = weather.pooled("solar")
    assert (
        get_physical_plan(pooled_df).count(") Sort\n")
        == get_physical_plan(baseline_df).count(") Sort\n") - 1
    )
    assert_same_rows(pooled_df.toArrow(), baseline_df.toArrow())
