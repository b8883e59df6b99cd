"""Helpers for partitioning stored tables by valid date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAY = "valid_date"
# Fallback partition for rows with a null ``date_time``, shared with any rows that fall on this date.
UNDATED_PARTITION = date(1970, 1, 1)


def with_date_partition(df: DataFrame) -> DataFrame:
    """Add the date partition column, derived from ``date_time``."""
    return df.withColumn(
        DAY, F.coalesce(F.to_date("date_time"), F.lit(UNDATED_PARTITION))
    )


def collect_partition_dates(df: DataFrame) -> list[date]:
    """Collect the distinct partition dates. The result size is bounded by the date range, not the row count."""
    return [row[DAY] for row in df.select(DAY).distinct().collect()]
