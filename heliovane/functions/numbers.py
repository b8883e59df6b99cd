"""Missing-value handling, number parsing and clipping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value that feeds use for a missing measurement.
MISSING_SENTINEL = -999

_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, and false for null, NaN and infinite values."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def missing_to_null(col_name: str) -> Column:
    """Cast a column to double, replacing NaN, infinite values and the missing-value sentinel with null."""
    value_sql = f"try_cast(`{col_name}` AS DOUBLE)"
    return F.expr(
        f"IF(abs({value_sql}) < double('inf') AND {value_sql} != {MISSING_SENTINEL}, {value_sql}, NULL)"
    )


def parse_number(text: Column) -> Column:
    """Parse a decimal string without trimming it. Return null for anything else, such as ``[]`` or ``NaN``."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def limit(value: Column, lower: float = 0.0, upper: Column | None = None) -> Column:
    """Clip a value to ``lower``, then to ``upper``. Nulls are preserved; a null ``upper`` means no upper bound."""
    lower_clipped = F.greatest(value, F.lit(lower))
    return F.when(
        F.isnotnull(value),
        lower_clipped if upper is None else F.least(lower_clipped, upper),
    )
