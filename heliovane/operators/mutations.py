"""Upserts, updates, deletes and change data capture (CDC) for keyed tables, as DataFrame transformations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions import clock

OPERATIONS = ("insert", "upsert", "delete")


def upsert_by_key(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    supplied: Mapping[str, Column],
    order: Sequence[str],
) -> DataFrame:
    """Upsert ``source`` into ``target`` by key, adding a ``status`` of 'inserted', 'updated' or 'kept'.

    ``supplied`` maps each column to a condition that is true when a source record provides it. The latest such record
    by ``order`` overwrites the column, even with null; other columns are unchanged. The source is aggregated to one
    row per key before the join.
    """
    latest_values = (
        F.max(F.when(is_supplied, F.struct(*order, F.col(name).alias("_value")))).alias(
            f"{name}__new"
        )
        for name, is_supplied in supplied.items()
    )
    changes = source.groupBy(*keys).agg(F.lit(True).alias("_named"), *latest_values)
    joined = target.withColumn("_stored", F.lit(True)).join(changes, list(keys), "full")
    merge_exprs = {
        name: F.expr(f"IF(`{name}__new` IS NULL, `{name}`, `{name}__new`._value)")
        for name in supplied
    }
    status = F.expr(
        "CASE WHEN _stored IS NULL THEN 'inserted' WHEN _named THEN 'updated' ELSE 'kept' END"
    )
    return joined.withColumns(merge_exprs).select(
        *target.columns, status.alias("status")
    )


@dataclass(frozen=True)
class Update:
    """An update that sets ``values`` on rows matching every column-value pair in ``match``."""

    match: Mapping[str, Any]
    values: Mapping[str, Any]

    def matches(self, df: DataFrame) -> Column:
        """Build the predicate for the rows to update, casting literals to the column types of ``df``."""
        conditions = (
            F.col(name) == value
            for name, value in _to_typed_literals(self.match, df).items()
        )
        return reduce(and_, conditions, F.lit(True))


def _to_typed_literals(values: Mapping[str, Any], df: DataFrame) -> dict[str, Column]:
    return {
        name: (
            clock.timestamp(value) if isinstance(value, datetime) else F.lit(value)
        ).cast(df.schema[name].dataType)
        for name, value in values.items()
    }


def update_where(df: DataFrame, update: Update) -> tuple[DataFrame, int]:
    """Apply ``update`` and return the resulting table and the number of matched rows.

    If no row matches, insert one row with the ``match`` and ``values`` entries and null in all other columns.
    """
    condition = update.matches(df)
    n_matched = df.filter(condition).count()
    if n_matched:
        values = _to_typed_literals(update.values, df)
        update_exprs = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
        return df.withColumns(update_exprs), n_matched
    row = _to_typed_literals(
        {**dict.fromkeys(df.columns), **update.match, **update.values}, df
    )
    return (
        df.unionByName(
            df.sparkSession.range(1).select(
                *(value.alias(name) for name, value in row.items())
            )
        ),
        0,
    )


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows matching ``condition``, keeping those where it is false or null."""
    return df.filter(~condition.eqNullSafe(True))


def is_valid_change(keys: Sequence[str]) -> Column:
    """Check that a change has a supported ``op`` and no null key columns. The result is never null."""
    valid_ops = ", ".join(f"'{op}'" for op in OPERATIONS)
    return F.expr(
        " AND ".join(
            [
                f"(op IN ({valid_ops})) IS TRUE",
                *(f"`{key}` IS NOT NULL" for key in keys),
            ]
        )
    )


def init_change_tracking(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the metadata for :func:`apply_changes`: a tombstone flag and the last applied ``seq`` per row and column."""
    null_seq = F.lit(None).cast("bigint")
    seq_cols = {
        f"{name}__seq": null_seq for name in snapshot.columns if name not in keys
    }
    return snapshot.withColumns(
        {"last_seq": null_seq, "deleted": F.lit(False), **seq_cols}
    )


def drop_tombstones(tracked: DataFrame) -> DataFrame:
    """Filter out the soft-deleted rows of a change-tracked table."""
    return tracked.filter("NOT deleted")


def carry_over_change_tracking(
    tracked: DataFrame, snapshot: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace the rows of ``tracked`` with ``snapshot``, preserving each key's sequence numbers.

    A key that has change history but is missing from ``snapshot`` becomes a tombstone.
    """
    seq_cols = [
        name for name in tracked.columns if name not in (*snapshot.columns, "deleted")
    ]
    history = tracked.filter("last_seq IS NOT NULL").select(*keys, *seq_cols)
    joined = snapshot.withColumn("deleted", F.lit(False)).join(
        history, list(keys), "full"
    )
    return joined.fillna(True, ["deleted"]).select(*tracked.columns)


def apply_changes(
    tracked: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a change log as if replayed in ascending ``seq`` order, recording each row's outcome in ``effect``.

    An insert replaces the row, an upsert sets its non-null values, and a delete removes the row. Inserts and
    deletes write every column, so each column resolves as last-write-wins by ``seq``. Replay therefore takes one
    aggregation regardless of the number of changes per key, is idempotent, and accepts changes out of order or in
    separate batches. Deleted rows are retained as tombstones so that a late-arriving change cannot restore them.
    """
    value_cols = [
        name.removesuffix("__seq") for name in tracked.columns if name.endswith("__seq")
    ]
    missing_cols = _to_typed_literals(
        {name: None for name in value_cols if name not in changes.columns}, tracked
    )
    agg_exprs = []
    for name in value_cols:
        write_seq = f"IF(op != 'upsert' OR `{name}` IS NOT NULL, seq, NULL)"
        value = f"IF(op = 'delete', NULL, `{name}`)"
        agg_exprs += [
            f"max({write_seq}) AS `{name}__new_seq`",
            f"max_by({value}, {write_seq}) AS `{name}__new`",
        ]
    net_changes = (
        changes.filter(is_valid_change(keys))
        .withColumns(missing_cols)
        .groupBy(*keys)
        .agg(
            F.expr("max(seq) AS _seq"),
            F.expr("max_by(op = 'delete', seq) AS _deletes"),
            *map(F.expr, agg_exprs),
        )
    )

    def is_newer(new: str, old: str) -> str:
        return f"(`{new}` IS NOT NULL AND (`{old}` IS NULL OR `{new}` > `{old}`))"

    is_deleted = f"IF({is_newer('_seq', 'last_seq')}, _deletes, deleted)"
    merge_sql = {"deleted": is_deleted, "last_seq": "greatest(_seq, last_seq)"}
    is_updated = {
        name: is_newer(f"{name}__new_seq", f"{name}__seq") for name in value_cols
    }
    for name in value_cols:
        merge_sql[name] = f"IF({is_updated[name]}, `{name}__new`, `{name}`)"
        merge_sql[f"{name}__seq"] = f"greatest(`{name}__new_seq`, `{name}__seq`)"
    merge_sql[
        "effect"
    ] = f"""CASE WHEN deleted IS NOT FALSE THEN IF({is_deleted}, NULL, 'inserted')
                                WHEN {is_deleted} THEN 'deleted'
                                WHEN {" OR ".join([is_newer("_seq", "last_seq"), *is_updated.values()])} THEN 'updated' END"""
    joined = tracked.join(net_changes, list(keys), "full")
    return joined.withColumns(
        {name: F.expr(sql) for name, sql in merge_sql.items()}
    ).select(*tracked.columns, "effect")
