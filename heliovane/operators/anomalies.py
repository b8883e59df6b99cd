"""Rule-based detection of physically implausible fleet power readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from heliovane.operators.joins import salted_join, union_batches
from heliovane.operators.quantiles import exact_quantiles
from heliovane.operators.series import SeriesSpec, map_overlap
from heliovane.session import RowCounter, materialize

FLEET_KEY = ("province", "technology")
FLEET_SERIES = SeriesSpec(FLEET_KEY)
FAULTS = ("negative", "sudden_jump", "frozen")
# Readings are decimal numbers; this keeps floating-point error from flagging a difference that equals a threshold.
_FLOAT_TOLERANCE = 1e-7


@dataclass(frozen=True)
class AnomalyRules:
    """Thresholds for the cleaning rules. Power is in MW, wind speed in m/s and radiation in W/m^2."""

    min_label: float = 50.0
    max_jump: float = 3000.0
    frozen_rows: int = 12
    frozen_min_rows: int = 1
    frozen_above: float = 100.0
    cut_in_speed: float = 3.0
    cut_out_speed: float = 25.0
    min_curve_rows: int = 100
    curve_ratio: float = 3.5
    high_above_speed: float = 6.0
    low_above_speed: float = 5.0
    low_above_power: float = 100.0
    dark_below: float = 1.0
    dark_power_above: float = 50.0


DEFAULT_RULES = AnomalyRules()


def as_driver(expression: str) -> Column:
    """Return a SQL expression as the ``driver`` column, rounded so threshold checks don't depend on summation order."""
    return F.expr(f"rint(({expression}) * 1e9) / 1e9 AS driver")


def filter_training_rows(
    labels: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the labels whose power is at least ``min_label``."""
    return labels.filter(f"power >= {rules.min_label}D")


def flag_jumps(
    column: str, window: WindowSpec, rules: AnomalyRules = DEFAULT_RULES
) -> Column:
    """Flag values that differ from the previous row by more than ``max_jump``. A series' first row is never flagged."""
    change = F.abs(F.col(column) - F.lag(column).over(window))
    return F.coalesce(change > rules.max_jump + _FLOAT_TOLERANCE, F.lit(False))


def flag_frozen(
    column: str, window: WindowSpec, rules: AnomalyRules = DEFAULT_RULES
) -> Column:
    """Flag values above ``frozen_above`` that are constant for ``frozen_rows`` rows, or since the series began."""
    trailing_window = window.rowsBetween(1 - rules.frozen_rows, 0)
    is_constant = F.min(column).over(trailing_window) == F.max(column).over(
        trailing_window
    )
    return (
        is_constant
        & (F.col(column) > rules.frozen_above)
        & (F.count(column).over(trailing_window) >= rules.frozen_min_rows)
    )


def flag_faults(
    df: DataFrame, series: SeriesSpec, column: str, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Add the weather-independent flags ``negative``, ``sudden_jump`` and ``frozen``. Values must not be null."""

    def add_flags(block_df: DataFrame, window: WindowSpec) -> DataFrame:
        flags = (
            F.col(column) < 0,
            flag_jumps(column, window, rules),
            flag_frozen(column, window, rules),
        )
        return block_df.withColumns(dict(zip(FAULTS, flags)))

    return map_overlap(df, series, add_flags, before=max(rules.frozen_rows - 1, 1))


def fit_power_curve(
    readings: DataFrame, keys: Sequence[str], rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Fit ``power = k * speed^3`` using the median ratio, which is robust to outliers. ``driver`` holds the speed.

    Returns ``n_rows`` and ``k`` for each key with a valid reading; ``k`` is null with fewer than ``min_curve_rows``.
    The input is read twice.
    """
    valid_readings = readings.filter(
        F.col("driver").between(rules.cut_in_speed, rules.cut_out_speed)
        & (F.col("power") > 0)
    )
    ratios = valid_readings.withColumn(
        "ratio", F.expr("power / (driver * driver * driver)")
    )
    return exact_quantiles(ratios, keys, "ratio", [Fraction(1, 2)]).selectExpr(
        *keys,
        "n_values AS n_rows",
        f"IF(n_values >= {rules.min_curve_rows}, quantiles[0], NULL) AS k",
    )


def flag_power_curve(
    readings: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``expected`` power from ``k`` and ``fleet_capacity``, and the flags ``curve_high`` and ``curve_low``."""
    expected = "IF(k IS NULL OR driver IS NULL, NULL, least(k * driver * driver * driver, fleet_capacity))"
    is_high = f"power > {rules.curve_ratio}D * expected AND driver > {rules.high_above_speed}D"
    is_low = (
        f"power < expected / {rules.curve_ratio}D "
        f"AND driver > {rules.low_above_speed}D AND power > {rules.low_above_power}D"
    )
    return readings.withColumn("expected", F.expr(expected)).withColumns(
        {
            "curve_high": F.expr(f"({is_high}) IS TRUE"),
            "curve_low": F.expr(f"({is_low}) IS TRUE"),
        }
    )


def detect_anomalies(
    labels: DataFrame, fleet: DataFrame, rules: AnomalyRules = DEFAULT_RULES
) -> DataFrame:
    """Apply all rules to wind and solar labels that have a ``driver`` column (wind speed or radiation).

    Each rule is evaluated independently on all rows; ``anomaly`` is true if any matches. The input is read three times.
    """
    curves = fit_power_curve(
        labels.filter("technology = 'wind'"), FLEET_KEY, rules
    ).join(fleet, "province", "left")
    flagged = salted_join(
        flag_faults(labels, FLEET_SERIES, "power", rules),
        curves.drop("n_rows"),
        FLEET_KEY,
    )
    has_night_output = f"technology = 'solar' AND driver < {rules.dark_below}D AND power > {rules.dark_power_above}D"
    return (
        flag_power_curve(flagged, rules)
        .withColumn("solar_night", F.expr(f"({has_night_output}) IS TRUE"))
        .withColumn(
            "anomaly",
            F.expr(" OR ".join([*FAULTS, "curve_high", "curve_low", "solar_night"])),
        )
        .drop("k", "fleet_capacity")
    )


def drop_anomalies(flagged: DataFrame) -> DataFrame:
    """Return the labels that are not flagged by any rule."""
    return flagged.filter("NOT anomaly").select(
        *FLEET_KEY, "date_time", "power", "driver"
    )


def anomaly_summary(flagged: DataFrame) -> DataFrame:
    """Count the flagged rows in each series, per rule and in total."""
    counts = flagged.groupBy(*FLEET_KEY).agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(sudden_jump) AS n_sudden_jump"),
        F.expr("count_if(frozen) AS n_frozen"),
        F.expr("count_if(curve_high OR curve_low) AS n_power_curve"),
        F.expr("count_if(solar_night) AS n_solar_night"),
        F.expr(
            "sum(int(sudden_jump) + int(frozen) + int(curve_high OR curve_low) + int(solar_night)) AS n_flags"
        ),
        F.expr("count_if(anomaly) AS n_anomalies"),
    )
    return counts.withColumn("n_clean", F.expr("n_rows - n_anomalies"))


def refit_power_curve(
    readings: DataFrame,
    fleet: DataFrame,
    rules: AnomalyRules = DEFAULT_RULES,
    max_fits: int = 10,
) -> DataFrame:
    """Iteratively fit the power curve and remove outliers until none remain or ``max_fits`` is reached.

    Returns one summary row per province. All provinces are processed together, and those that have converged are
    excluded from later iterations.
    """
    remaining = salted_join(
        readings.select("province", "date_time", "power", "driver"), fleet, ["province"]
    )
    summaries = []
    for iteration in range(1, max_fits + 1):
        curves = fit_power_curve(remaining, ["province"], rules)
        flagged = flag_power_curve(salted_join(remaining, curves, ["province"]), rules)
        flagged = flagged.selectExpr(
            *remaining.columns, "k", "curve_high OR curve_low AS outlier"
        )
        counter = RowCounter(outliers="outlier")
        flagged = materialize(counter.watch(flagged))
        summary = flagged.groupBy("province").agg(
            F.lit(iteration).alias("fit"),
            F.expr("count(*) AS n_rows"),
            F.expr("max(k) AS k"),
            F.expr("count_if(outlier) AS n_outliers"),
        )
        summaries.append(summary)
        if not counter.counts()["outliers"]:
            break
        unconverged = summary.filter("n_outliers > 0").select("province")
        remaining = salted_join(
            flagged.filter("NOT outlier"), unconverged, ["province"], "left_semi"
        ).drop("k", "outlier")
    return (
        union_batches(summaries)
        .groupBy("province")
        .agg(
            F.expr("max(n_rows) AS n_start"),
            F.expr("max(fit) AS rounds"),
            F.expr("min(n_outliers) = 0 AS converged"),
            F.expr("min_by(k, fit) AS first_k"),
            F.expr("max_by(k, fit) AS final_k"),
            F.expr("sum(n_outliers) AS n_removed"),
        )
    )
