"""Data profiling for entire raw feeds using fixed-size, mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_measures(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], accuracy: int = 500
) -> DataFrame:
    """Compute exact counts, min and max, plus approximate percentiles and station count, per key and measure.

    Measures that are entirely null for a key are omitted. Percentile rank error is at most ``1 / accuracy``.
    All measures are aggregated in a single pass, so only the sketches are shuffled.
    """
    profile_exprs = (F.expr(f"""named_struct(
                'n_values', count(`{name}`),
                'n_missing', count(*) - count(`{name}`),
                'min_value', min(`{name}`),
                'max_value', max(`{name}`),
                'percentiles', percentile_approx(`{name}`, array(0.05, 0.5, 0.95), {accuracy}),
                'n_stations', hll_sketch_estimate(hll_sketch_agg(IF(`{name}` IS NULL, NULL, _station)))
            ) AS `{name}`""") for name in measures)
    wide_df = (
        df.withColumn("_station", F.xxhash64("station_code"))
        .groupBy(*keys)
        .agg(*profile_exprs)
    )
    long_df = wide_df.unpivot(list(keys), list(measures), "measure", "profile").select(
        *keys, "measure", "profile.*"
    )
    return long_df.filter("n_values > 0").selectExpr(
        *keys,
        "measure",
        "n_values",
        "n_missing",
        "min_value",
        "max_value",
        *(
            f"percentiles[{index}] AS {name}"
            for index, name in enumerate(("p05", "p50", "p95"))
        ),
        "n_stations",
    )
