"""Build sliding-window samples for sequence models."""

from __future__ import annotations

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.operators.features import PROVINCE_TIME_KEY, get_province_time_keys
from heliovane.operators.joins import aggregate_ordered
from heliovane.operators.series import PartitionLayout, map_overlap
from heliovane.operators.versions import top_n_per_key
from heliovane.operators.weather import PROVINCE_SERIES

WINDOW_STEPS = 96
# Range of years encoded for the models; years outside it are clamped.
FIRST_YEAR, LAST_YEAR = 2018, 2030
_HEIGHTS = ("100m", "200m")


def wind_steps(features: DataFrame) -> DataFrame:
    """Collect ``speeds`` by site and height (nulls as 0) and their cross-site means per province and timestamp."""
    speeds = {height: f"coalesce(windspeed_{height}, 0D)" for height in _HEIGHTS}
    agg_exprs = {
        "speeds": f"collect_list(CAST(array({', '.join(speeds.values())}) AS ARRAY<FLOAT>))",
        "n_sites": "count(*)",
        **{f"mean_{height}": f"avg({speed})" for height, speed in speeds.items()},
    }
    return aggregate_ordered(
        features.drop("n_sites"), get_province_time_keys(features), "site_id", agg_exprs
    ).select(*PROVINCE_TIME_KEY, *agg_exprs)


def sequence_windows(
    steps: DataFrame, length: int = WINDOW_STEPS, layout: PartitionLayout | None = None
) -> DataFrame:
    """Build sliding windows of ``length`` rows from labelled :func:`wind_steps`, each with its last row's label.

    ``sample`` is an array indexed by step, site and height; ``ramp_<height>`` is its linearly weighted mean, where step
    j has weight j. Windows are row-based, not time-based, and ``contiguous`` is false if a sample spans a gap. They are
    built after the last shuffle because they are ``length`` times the size of the input. Adaptive query execution
    cannot account for that growth, so pass a ``layout`` to size the tasks that build them.
    """

    def add_windows(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - length, 0)
        columns = {
            "start_time": F.lag("date_time", length - 1).over(window),
            "sample": F.collect_list("speeds").over(frame),
        }
        for height in _HEIGHTS:
            weighted_sum = F.expr(f"sum(_row * mean_{height})").over(frame)
            total = F.sum(f"mean_{height}").over(frame)
            columns[f"ramp_{height}"] = (
                weighted_sum - (F.col("_row") - length) * total
            ) / (length * (length + 1) / 2)
        df = layout.deal(df) if layout else df
        return df.withColumn("_row", F.row_number().over(window)).withColumns(columns)

    samples = map_overlap(
        steps, PROVINCE_SERIES, add_windows, before=length - 1
    ).filter("start_time IS NOT NULL")
    return samples.select(
        *PROVINCE_TIME_KEY,
        "start_time",
        (
            clock.add_duration("start_time", (length - 1) * clock.QUARTER_HOUR)
            == F.col("date_time")
        ).alias("contiguous"),
        F.col("power").alias("label"),
        F.expr(
            f"least(greatest(year(date_time), {FIRST_YEAR}), {LAST_YEAR}) - {FIRST_YEAR} AS year_id"
        ),
        F.col("n_sites").cast("int"),
        *(f"ramp_{height}" for height in _HEIGHTS),
        "sample",
    )


def select_samples(samples: DataFrame, n: int = 4, seed: int = 42) -> DataFrame:
    """Select ``n`` highest-power, ``n`` lowest-power and ``n`` random samples per province.

    Random sampling uses a seeded hash of the key, so it is deterministic.
    """
    key_hash = F.md5(
        F.concat_ws(
            "|",
            F.lit(str(seed)),
            "province",
            clock.format_timestamp(F.col("date_time")),
        )
    )
    candidates = samples.withColumn("_draw", key_hash).selectExpr(
        *PROVINCE_TIME_KEY,
        "start_time",
        "label",
        """stack(3, 'high_power', -label, '',
                    'low_power', label, '',
                    'random', 0D, _draw) AS (sample_mode, _by_label, _by_draw)""",
    )
    selected = top_n_per_key(
        candidates,
        ("province", "sample_mode"),
        ["_by_label", "_by_draw", "date_time"],
        n,
        "pick",
    )
    return selected.select(
        "province", "sample_mode", "pick", "start_time", "date_time", "label"
    )
