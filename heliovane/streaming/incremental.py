"""Incrementally merge a stream into stored tables, one micro-batch at a time.

A correction may arrive months late, so there is no watermark or state store: all state is kept in the target table.
The table is partitioned by event date, and a batch reads and overwrites only the affected partitions.
Each table records its last committed batch, so replaying a batch after a restart is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame

from heliovane.runs import JobRun
from heliovane.sources.days import DAY, with_date_partition
from heliovane.sources.tables import BatchId, Table


def ingest_incremental(
    run: JobRun,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    every: str | None = None,
    *,
    until_idle: bool = False,
) -> None:
    """Call ``process_batch`` on each micro-batch of files not yet processed by a run with this ``out_dir``.

    By default, return once the files available at startup are processed. Python data sources cannot report that end
    offset to Spark, so they need ``until_idle`` instead. Set ``every`` to a trigger interval, such as '5 minutes', to
    keep polling for new files.
    """
    writer = stream_df.writeStream.foreachBatch(
        lambda df, epoch_id: process_batch(df, BatchId(run.job, epoch_id))
    )
    trigger = (
        {"processingTime": every or "0 seconds"}
        if every or until_idle
        else {"availableNow": True}
    )
    query = (
        writer.trigger(**trigger)
        .option("checkpointLocation", f"{run.out_dir}/_streams/{run.job}")
        .start()
    )
    try:
        if until_idle and not every:
            query.processAllAvailable()
        else:
            query.awaitTermination()
    finally:
        query.stop()


def get_or_create_daily_table(run: JobRun, name: str, template_df: DataFrame) -> Table:
    """Return a date-partitioned table, creating it empty with the schema of ``template_df`` on the first run."""
    return run.table(name, partition_by=DAY).create(
        with_date_partition(template_df).schema
    )


def merge_daily_partitions(
    table: Table,
    updates_df: DataFrame,
    days: Collection[date],
    batch_id: BatchId,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the ``days`` partitions with ``merge_fn`` applied to the union of their rows and ``updates_df``.

    ``updates_df`` must already have the date partition column.
    """
    table.replace_days(
        with_date_partition(merge_fn(table.read(days).unionByName(updates_df))),
        days,
        batch_id,
    )
