"""DataFrame utilities that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliovane.session import materialize, get_shuffle_partitions

# monotonically_increasing_id stores the row index in this many low-order bits, and the partition ID above them.
_ROW_BITS = 33


def document_key() -> Column:
    """Return a document key that avoids shuffling the text. Duplicate rows share a key, even when doc_id is null."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    while name in existing:
        name += "_"
    return name


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a ``lookup`` table with one row per ``join_key``, salting on a hash of the ``salt_by`` columns.

    Each lookup row is replicated only for the salts that occur with its key, so a rare key needs one copy and a hot key
    one per shuffle partition. ``df`` is scanned twice and should be cheap to read.
    """
    salt_col = unique_column_name(df, "salt")
    n_salts = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn(salt_col, F.pmod(F.xxhash64(*salt_by), F.lit(n_salts)))
    salted_lookup = salted.select(join_key, salt_col).distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, salt_col], how).drop(salt_col)


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based row number within each ``group_col`` group, without shuffling the group to a single task.

    Rows are range-partitioned, sorted and materialized. The window runs over only one count per group and partition.
    """
    id_col, partition_col, offset_col = (
        unique_column_name(df, column) for column in ("place", "span", "shift")
    )
    partitioned = df.repartitionByRange(group_col, *order_by).sortWithinPartitions(
        group_col, *order_by
    )
    indexed = materialize(
        partitioned.withColumn(id_col, F.monotonically_increasing_id())
    )
    indexed = indexed.withColumn(partition_col, F.shiftright(id_col, _ROW_BITS))
    row_counts = indexed.groupBy(group_col, partition_col).agg(
        F.count("*").alias("n_rows"), F.min(id_col).alias("first_place")
    )
    n_preceding = F.sum("n_rows").over(
        Window.partitionBy(group_col).orderBy(partition_col)
    ) - F.col("n_rows")
    offsets = row_counts.select(
        group_col, partition_col, (n_preceding - F.col("first_place")).alias(offset_col)
    )
    return (
        indexed.join(offsets, [group_col, partition_col])
        .withColumn(output_col, F.col(id_col) + F.col(offset_col))
        .drop(id_col, partition_col, offset_col)
    )
