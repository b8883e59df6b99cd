"""Exact quantiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliovane.operators.joins import salted_join


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    probabilities: Sequence[Fraction],
    *,
    spread_by: str = "date_time",
    accuracy: int = 5000,
) -> DataFrame:
    """Compute ``n_values`` and a ``quantiles`` array per key: the value at rank ``p * (n - 1)`` for each probability.

    Fractional ranks are interpolated and nulls are ignored. Spark's ``percentile`` gives the same result but holds
    all of a group's distinct values in one task's memory. Here a fixed-size sketch first finds a bounding interval
    for each quantile. A second pass reduces each range outside those intervals to its count, min and max, so only
    the few values inside them are sorted. ``accuracy`` controls the interval width and never affects the result.
    """
    values = df.select(
        *keys,
        F.col(spread_by).alias("_spread"),
        F.col(column).cast("double").alias("_value"),
    )
    values = values.filter("_value IS NOT NULL")
    margin = 2 / accuracy
    bound_probabilities = [
        min(max(float(p) + sign * margin, 0.0), 1.0)
        for p in probabilities
        for sign in (-1, 1)
    ]
    bounds = values.groupBy(*keys).agg(
        F.percentile_approx("_value", bound_probabilities, accuracy).alias("_ends")
    )

    in_bounds = " OR ".join(
        f"_value BETWEEN _ends[{2 * i}] AND _ends[{2 * i + 1}]"
        for i in range(len(probabilities))
    )
    range_index = " + ".join(
        f"int(_value > _ends[{2 * i + 1}])" for i in range(len(probabilities))
    )
    buckets = (
        salted_join(values, bounds, keys, spread_by="_spread")
        .groupBy(
            *keys,
            F.expr(f"{range_index} AS _passed"),
            F.expr(f"IF({in_bounds}, _value, NULL) AS _exact"),
        )
        .agg(
            F.expr("count(*) AS _size"),
            F.expr("min(_value) AS _low"),
            F.expr("max(_value) AS _high"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("_low")
    ranked = buckets.withColumns(
        {
            "_end": F.sum("_size").over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
            "_n": F.sum("_size").over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )
    quantiles_sql = ", ".join(_quantile_sql(Fraction(p)) for p in probabilities)
    return ranked.groupBy(*keys).agg(
        F.expr("max(_n) AS n_values"), F.expr(f"array({quantiles_sql}) AS quantiles")
    )


def _quantile_sql(p: Fraction) -> str:
    """Build the SQL aggregate for quantile ``p`` over ranked buckets. Rational arithmetic keeps integer ranks exact."""
    scaled_rank = f"(_n - 1) * {p.numerator}"
    lower = _value_at_rank_sql(f"{scaled_rank} div {p.denominator}")
    upper = _value_at_rank_sql(
        f"({scaled_rank} + {p.denominator - 1}) div {p.denominator}"
    )
    return f"{lower} + ({upper} - {lower}) * (max({scaled_rank} % {p.denominator}) / {p.denominator})"


def _value_at_rank_sql(rank: str) -> str:
    """Build the SQL aggregate for the value at ``rank``.

    The rank is either inside a bounding interval, where each bucket has one distinct value, or directly adjacent to
    one, at a bucket's min or max.
    """
    return f"max(CASE WHEN {rank} = _end - _size THEN _low WHEN {rank} > _end - _size AND {rank} < _end THEN _high END)"
