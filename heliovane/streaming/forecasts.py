"""Change data capture (CDC) stream for the forecast store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from heliovane.operators import mutations
from heliovane.operators.gaps import normalize_missing
from heliovane.plans import datasets
from heliovane.plans.datasets import FORECAST_KEY
from heliovane.runs import JobRun
from heliovane.session import run_concurrently
from heliovane.sources.days import DAY, with_date_partition, collect_partition_dates
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.schemas import PREDICTIONS
from heliovane.sources.tables import BatchId
from heliovane.streaming.incremental import ingest_incremental


def forecast_change_stream(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Apply changes to ``live_forecasts`` in ``seq`` order, regardless of arrival order, and return the table.

    The table is initialized from the forecast store. Invalid changes are appended to ``skipped_changes``.
    """
    with JobRun(spark, "forecast_change_stream", out_dir) as run:
        inputs = Inputs.of(spark, data)
        live_table = run.table("live_forecasts", partition_by=DAY)
        skipped_table = run.table("skipped_changes")
        if not live_table.exists():
            live_table.replace_days(
                with_date_partition(
                    mutations.init_change_tracking(
                        datasets.stored_forecasts(inputs), FORECAST_KEY
                    )
                ),
                [],
            )
        is_valid = mutations.is_valid_change(FORECAST_KEY)

        def merge_changes(changes_df: DataFrame, batch_id: BatchId) -> None:
            days = collect_partition_dates(with_date_partition(changes_df))
            merged_df = mutations.apply_changes(
                live_table.read(days),
                normalize_missing(changes_df, PREDICTIONS),
                FORECAST_KEY,
            )
            live_table.replace_days(
                with_date_partition(merged_df.drop("effect")), days, batch_id
            )

        def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            run_concurrently(
                spark,
                lambda: merge_changes(batch_df.filter(is_valid), batch_id),
                lambda: skipped_table.append(batch_df.filter(~is_valid), batch_id),
            )

        ingest_incremental(
            run,
            inputs.stream("forecast_changes", files_per_batch),
            process_batch,
            every,
        )
        return mutations.drop_tombstones(live_table.read()).select(
            *FORECAST_KEY, "meteo_source", *PREDICTIONS, "last_seq"
        )
