"""Job run tracking: output tables, metrics and final status."""

from __future__ import annotations

import inspect
import json
import logging
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from types import TracebackType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from heliovane.session import RowCounter, new_scratch_path
from heliovane.sources.folders import RecordFolder
from heliovane.sources.tables import Table

log = logging.getLogger("heliovane")

Job = Callable[..., DataFrame]
_MAX_LOGGED_ERRORS = 5


class JobRun:
    """Context manager for a job run that writes its tables under ``out_dir``.

    On exit, a record of the job's parameters, metrics and status is written to ``<out_dir>/_runs`` and logged;
    alerting relies on the ``heliovane`` logger. If ``out_dir`` is omitted, the run uses a new directory under
    the cluster's shared directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        out_dir: str | None = None,
        **parameters: Any,
    ) -> None:
        self.spark = spark
        self.job = job
        self.out_dir = (
            str(out_dir).rstrip("/")
            if out_dir
            else new_scratch_path(spark, f"runs/{job}")
        )
        self.parameters = parameters
        self.figures: dict[str, Any] = {}
        self._started = datetime.now(UTC)

    def __enter__(self) -> JobRun:
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        record = {
            "job": self.job,
            "status": "failed" if error else "succeeded",
            "error": repr(error) if error else None,
            "started": self._started,
            "finished": datetime.now(UTC),
            "parameters": self.parameters,
            "figures": self.figures,
        }
        log.log(
            logging.ERROR if error else logging.INFO,
            "%s",
            json.dumps(record, ensure_ascii=False, default=str),
        )
        run_id = f"{self._started:%Y%m%dT%H%M%S%f}-{self.job}-{uuid.uuid4().hex[:8]}"
        RecordFolder(self.spark, f"{self.out_dir}/_runs").add_record(run_id, record)

    def table(
        self, name: str, fmt: str = "parquet", partition_by: str | None = None
    ) -> Table:
        """Return the output table ``name``."""
        return Table(self.spark, f"{self.out_dir}/{name}", fmt, partition_by)

    def publish(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        """Overwrite the output table ``name`` with ``df`` and return the rows as written."""
        table = self.table(name, fmt, partition_by)
        table.replace(df)
        return table.read()

    def set_aside(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Quarantine rejected rows in the table ``name`` and report the row count."""
        counter = RowCounter(rows="true")
        written_df = self.publish(name, counter.watch(rejected_df))
        self.report(**{name: counter.counts()["rows"]})
        return written_df

    def report_errors(self, name: str, errors_df: DataFrame) -> None:
        """Write non-fatal errors that need manual review to the table ``name`` and log the first few."""
        written_df = self.set_aside(name, errors_df)
        if n_errors := self.figures[name]:
            examples = [row.asDict() for row in written_df.take(_MAX_LOGGED_ERRORS)]
            log.error(
                "%s found %d %s, listed in %s/%s: %s",
                self.job,
                n_errors,
                name,
                self.out_dir,
                name,
                examples,
            )

    def report(self, **figures: Any) -> None:
        """Add metrics, such as counts or scores, to the run record."""
        self.figures.update(figures)


def read_run_records(spark: SparkSession, out_dir: str) -> list[dict[str, Any]]:
    """Return the records of all runs that wrote to ``out_dir``, oldest first."""
    return RecordFolder(spark, f"{out_dir}/_runs").records()


def variant_of(base_job: Job, *fixed_params: str) -> Callable[[Job], Job]:
    """Decorate a job that forwards its ``**options`` to ``base_job``.

    The job's signature is extended with the parameters of ``base_job``, excluding ``fixed_params``.
    """

    def decorator(job: Job) -> Job:
        parameters = {
            **inspect.signature(base_job).parameters,
            **inspect.signature(job).parameters,
        }
        exposed_params = [
            parameter
            for name, parameter in parameters.items()
            if name not in (*fixed_params, "options")
        ]
        job.__signature__ = inspect.signature(job).replace(parameters=exposed_params)
        return job

    return decorator
