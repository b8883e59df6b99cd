"""Join, union and aggregation helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions.columns import quoted
from heliovane.session import get_shuffle_partitions

SALT_BUCKETS = 8


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "date_time",
) -> DataFrame:
    """Join a lookup with one or a few rows per key, such as series statistics, to a table with many rows per key.

    The join is salted on ``spread_by`` to distribute skewed keys in ``df`` across tasks. Salting also gives each
    side its own shuffle, which adaptive query execution (AQE) needs to split a skewed partition further.
    There is no broadcast hint: ``lookup`` grows with the number of keys, so Spark decides based on its size. Spark
    cannot estimate the size of a join result, so materialize such a ``lookup`` before using it in an inner join.
    """
    salted = df.withColumn(
        "_salt", F.expr(f"pmod(hash(`{spread_by}`), {SALT_BUCKETS})")
    )
    replicated = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0, {SALT_BUCKETS - 1}))")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df``, replicated per salt bucket, is within the broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        SALT_BUCKETS
        * int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def fan_out(
    df: DataFrame, members: DataFrame, keys: Sequence[str], n_buckets: int | Column = 4
) -> DataFrame:
    """Join each timestamped row to all ``members`` with the same key, such as a province's sites.

    The output is far larger than either input, which AQE cannot infer from their shuffle sizes. Both sides are
    therefore repartitioned by key, date and member hash bucket, with an explicit partition count to prevent coalescing.
    Each row is replicated once per bucket, so ``n_buckets`` can be set per row. ``df`` is scanned twice.
    """
    join_keys = [*keys, "_date", "_lane"]
    n_partitions = get_shuffle_partitions(df.sparkSession)
    with_date = df.withColumns(
        {"_date": F.to_date("date_time"), "_lanes": F.lit(n_buckets)}
    )
    daily_members = salted_join(
        with_date.select(*keys, "_date", "_lanes").distinct(),
        members,
        keys,
        "inner",
        spread_by="_date",
    )
    # Offset bucket IDs by the squared bucket count so rows with different counts never share a bucket.
    bucket_offset = F.col("_lanes") * F.col("_lanes")
    bucketed = daily_members.withColumn(
        "_lane", bucket_offset + F.pmod(F.hash(*members.columns), "_lanes")
    )
    replicated = with_date.withColumn(
        "_lane",
        F.explode(F.sequence(bucket_offset, bucket_offset + F.col("_lanes") - 1)),
    )
    joined = join_series(
        replicated.repartition(n_partitions, *join_keys),
        bucketed.repartition(n_partitions, *join_keys),
        join_keys,
    )
    return joined.drop("_date", "_lanes", "_lane")


def join_series(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two time series with a forced sort-merge join. Including time in the join keys avoids skew.

    Time series compress well on disk and expand when resampled, so Spark can underestimate their size by a factor
    of 100. Without the hint, it could broadcast a side with millions of rows.
    """
    return left.join(right.hint("merge"), list(keys), how)


def aggregate_ordered(
    df: DataFrame, keys: Sequence[str], order_by: str, aggregates: Mapping[str, str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, with SQL ``aggregates`` over the key's rows in that order.

    Intended for small groups, such as a province's cities at one timestamp. Each row comes from a different task, so
    ``groupBy`` would gain nothing from partial aggregation and would then have to sort every array. A window avoids both.
    """
    window_sql = f"PARTITION BY {quoted(*keys)} ORDER BY {quoted(order_by)}"
    unbounded_window_sql = (
        f"{window_sql} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    agg_exprs = (
        f"{aggregate} OVER ({unbounded_window_sql}) AS {quoted(name)}"
        for name, aggregate in aggregates.items()
    )
    return (
        df.selectExpr("*", *agg_exprs, f"row_number() OVER ({window_sql}) AS _nth")
        .filter("_nth = 1")
        .drop("_nth")
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
