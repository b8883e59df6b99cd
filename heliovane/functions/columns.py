"""Helpers for quoting column names in SQL and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(*names: str) -> str:
    """Return a backtick-quoted SQL column list, safe for place names and other names that are not valid identifiers."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, for expensive expressions used in downstream filters or joins.

    Predicate pushdown inlines a projected expression into the filter, once per condition. Spark does not do that
    with generator output, so these columns are produced by a single-row generator. Filters on all other columns
    are still pushed down to the scan.
    """
    temp_names = [f"{name}__computed" for name in columns]
    computed_df = df.select(
        "*", F.stack(F.lit(1), *columns.values()).alias(*temp_names)
    )
    return computed_df.drop(*columns).withColumnsRenamed(dict(zip(temp_names, columns)))
