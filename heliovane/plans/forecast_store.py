"""The forecast store updated by the maintenance and publishing jobs."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliovane.operators import mutations
from heliovane.operators.gaps import normalize_missing
from heliovane.plans.datasets import FORECAST_KEY
from heliovane.runs import JobRun
from heliovane.sources.days import DAY, with_date_partition
from heliovane.sources.inputs import Inputs
from heliovane.sources.schemas import PREDICTIONS
from heliovane.sources.tables import Table


class ForecastStore:
    """Read and write the ``power_forecasts`` table in a run's ``out_dir``, or at ``target``.

    Input tables are read-only, so the store is seeded from the input table of the same name, and the first write
    also copies the unaffected dates. The table is partitioned by valid date, and later writes overwrite only the
    affected partitions. Every writer preserves the change log sequence numbers applied to each key, even after its
    row is deleted, so replaying a log never reverts a later write.
    """

    def __init__(self, run: JobRun, inputs: Inputs, target: str | None = None) -> None:
        self._table = Table(
            run.spark, target or f"{run.out_dir}/power_forecasts", partition_by=DAY
        )
        seed_df = inputs.read("power_forecasts")
        self._columns = seed_df.columns
        self._seed = with_date_partition(
            mutations.init_change_tracking(seed_df, FORECAST_KEY)
        )

    def tracked(self, days: Collection[date] | None = None) -> DataFrame:
        """Return rows and tombstones for ``days`` (default all), with sequence numbers and missing predictions as null."""
        return normalize_missing(self._read(days).drop(DAY), PREDICTIONS)

    def rows(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the active rows in the input table's schema, with values exactly as stored."""
        return mutations.drop_tombstones(self._read(days)).select(*self._columns)

    def forecasts(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the active rows with missing predictions normalized to null."""
        return normalize_missing(self.rows(days), PREDICTIONS)

    def write(self, days: Collection[date], df: DataFrame) -> None:
        """Replace all active rows for ``days`` with ``df``."""
        self.write_tracked(
            days,
            mutations.carry_over_change_tracking(
                self.tracked(days), df.select(*self._columns), FORECAST_KEY
            ),
        )

    def write_tracked(self, days: Collection[date], df: DataFrame) -> None:
        """Replace all rows and tombstones for ``days`` with ``df``, which must include the sequence numbers."""
        df = with_date_partition(df)
        if not self._table.exists():
            df = self._seed.filter(~F.col(DAY).isin(list(days))).unionByName(df)
        self._table.replace_days(df, days)

    def _read(self, days: Collection[date] | None) -> DataFrame:
        if self._table.exists():
            return self._table.read(days)
        return (
            self._seed
            if days is None
            else self._seed.filter(F.col(DAY).isin(list(days)))
        )
