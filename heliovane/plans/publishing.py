"""Jobs that publish forecasts from the forecast store or the saved models to downstream stores.

Each job writes a table in its ``out_dir``. If a ``sink`` is given (an existing table in a SQL warehouse or document
store), the run's rows are also written there. Retries append only the rows missing from the sink.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.functions.calendar import lead_days
from heliovane.models.store import Mode
from heliovane.operators import layouts
from heliovane.operators.joins import union_batches
from heliovane.operators.layouts import ModelMetadata
from heliovane.operators.profiles import ISSUE_WINDOWS
from heliovane.plans import daily, datasets, longterm, shared
from heliovane.plans.datasets import FORECAST_KEY
from heliovane.plans.defaults import RUN_TIME
from heliovane.runs import JobRun
from heliovane.session import RowCounter, run_concurrently
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.readers import Sink
from heliovane.sources.schemas import PREDICTIONS, SOLAR_PREDICTION, WIND_PREDICTION
from heliovane.sources.tables import BatchId, Table

# Target warehouse table for each task's forecasts.
SUBMISSION_TABLES = {
    "by_day": "daily_submissions",
    "ten_days": "longterm_submissions",
    "month": "longterm_submissions",
}
DEFAULT_STAMP = ModelMetadata()
_SUBMISSION_KEY = ("province", "date_time", "data_version")


def forecast_with_saved_models(
    inputs: Inputs, task: str, run_time: datetime, model_dir: str | None
) -> DataFrame:
    """Return the saved models' forecast for ``task`` in the forecast store schema. Missing models are trained first."""
    if task not in SUBMISSION_TABLES:
        raise ValueError(
            f"Unknown task {task!r}; expected one of {sorted(SUBMISSION_TABLES)}."
        )
    if task == "by_day":
        df = daily.forecast_from_run_date(inputs, run_time, model_dir).withColumn(
            "version_diff", lead_days()
        )
    else:
        options = {
            "task": task,
            "mode": Mode.PREDICT,
            "run_time": run_time,
            "model_dir": model_dir,
        }
        df = longterm.longterm_job(inputs.spark, inputs, **options)
        df = df.withColumn("version_diff", F.lit(None).cast("int"))
        df = df.withColumnsRenamed(
            {"wind_pred": WIND_PREDICTION, "solar_pred": SOLAR_PREDICTION}
        )
    return df.selectExpr(
        *FORECAST_KEY, "version_diff", "string(NULL) AS meteo_source", *PREDICTIONS
    )


def _resolve_forecasts(
    inputs: Inputs, own_task: str | None, run_time: datetime, model_dir: str | None
) -> DataFrame:
    return (
        forecast_with_saved_models(inputs, own_task, run_time, model_dir)
        if own_task
        else datasets.stored_forecasts(inputs)
    )


def _append_idempotent(
    run: JobRun, table: Table, df: DataFrame, batch_name: str
) -> None:
    counter = RowCounter(rows_written="true")
    was_written = table.append(counter.watch(df), BatchId(batch_name))
    run.report(**(counter.counts() if was_written else {"rows_written": 0}))


def _write_to_sink(
    df: DataFrame, run_filter: Column, sink: Sink | None, keys: Sequence[str]
) -> DataFrame:
    run_df = df.filter(run_filter)
    if sink is not None:
        sink.append_missing(run_df, [*keys, "update_time"], among=run_filter)
    return run_df


def warehouse_submission(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    task: str = "by_day",
    use_ahead: bool = True,
    model_dir: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Append the stored forecasts to the daily warehouse table, idempotently per run time, and return this run's rows.

    ``use_ahead`` records whether the forecasts used the day-ahead market series. The store holds only daily forecasts,
    so a long-term ``task`` is delegated to :func:`own_forecast_submission`, which writes to the long-term table.
    """
    run_filter = F.col("update_time") == clock.timestamp(run_time)
    if task != "by_day":
        dir_options = {"out_dir": out_dir, "model_dir": model_dir}
        submission_df = own_forecast_submission(
            spark, data, run_time=run_time, tasks=[task], **dir_options
        )
        return _write_to_sink(
            submission_df,
            run_filter & (F.col("task_name") == task),
            sink,
            (*_SUBMISSION_KEY, "task_name"),
        )
    with JobRun(
        spark, "warehouse_submission", out_dir, run_time=run_time, task=task
    ) as run:
        forecasts_df = datasets.stored_forecasts(Inputs.of(spark, data))
        submission_df = layouts.format_submission(
            forecasts_df, run_time, use_ahead=use_ahead
        )
        # This table also holds forecasts from the saved models; a null model_log_name identifies stored forecasts.
        table = run.table(SUBMISSION_TABLES[task])
        batch_df = submission_df.withColumn(
            "model_log_name", F.lit(None).cast("string")
        )
        _append_idempotent(
            run, table, batch_df, f"stored:{layouts.format_run_name(run_time)}"
        )
        published_df = (
            table.read().filter("model_log_name IS NULL").select(*submission_df.columns)
        )
        return _write_to_sink(published_df, run_filter, sink, _SUBMISSION_KEY)


def own_forecast_submission(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    tasks: Sequence[str] = tuple(SUBMISSION_TABLES),
    model_dir: str | None = None,
) -> DataFrame:
    """Generate and submit the daily, ten-day and monthly forecasts using the saved models.

    Each task is appended to its warehouse table idempotently per run time and has its own run record, and a failed
    task does not block the others. Market data and the long-range feed are aggregated once and shared across tasks.
    Returns this run's rows.
    """
    inputs = shared.share(
        Inputs.of(spark, data),
        [window for task, window in ISSUE_WINDOWS.items() if task in tasks],
    )
    run_name = layouts.format_run_name(run_time)
    write_lock = Lock()
    with JobRun(
        spark, "own_forecast_submission", out_dir, run_time=run_time, tasks=tasks
    ) as run:

        def submit(task: str) -> DataFrame:
            with JobRun(
                spark, f"submit_{task}", run.out_dir, run_time=run_time
            ) as task_run:
                forecasts_df = forecast_with_saved_models(
                    inputs, task, run_time, model_dir
                )
                submission_df = layouts.format_submission(
                    forecasts_df, run_time, use_ahead=False
                )
                audit_cols = (F.lit(run_name).alias("model_log_name"), "update_time")
                submission_df = submission_df.select(
                    F.lit(task).alias("task_name"),
                    *submission_df.drop("update_time").columns,
                    *audit_cols,
                )
                table = run.table(SUBMISSION_TABLES[task])
                metric_name = f"{SUBMISSION_TABLES[task]}_written"
                with write_lock:
                    _append_idempotent(
                        task_run, table, submission_df, f"{task}:{run_name}"
                    )
                    run.report(
                        **{
                            metric_name: run.figures.get(metric_name, 0)
                            + task_run.figures["rows_written"]
                        }
                    )
                batch_filter = (F.col("task_name") == task) & (
                    F.col("model_log_name") == run_name
                )
                return table.read().filter(batch_filter).select(*submission_df.columns)

        return union_batches(
            run_concurrently(
                spark, *(partial(submit, task) for task in dict.fromkeys(tasks))
            )
        )


def chart_upload(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    model_time: str | None = None,
    own_task: str | None = None,
    model_dir: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Write the wind forecasts to ``chart_documents`` as JSON documents in the chart store's schema.

    Uses the stored forecasts by default. If ``own_task`` is set, uses the saved models' forecasts for that task.
    """
    with JobRun(
        spark, "chart_upload", out_dir, run_time=run_time, own_task=own_task
    ) as run:
        forecasts_df = _resolve_forecasts(
            Inputs.of(spark, data), own_task, run_time, model_dir
        )
        documents_df = layouts.format_chart(
            forecasts_df, run_time, model_time or layouts.format_run_name(run_time)
        )
        run_filter = F.col("update_time") == clock.format_timestamp(
            clock.timestamp(run_time)
        )
        return _write_to_sink(
            run.publish("chart_documents", documents_df, "json"),
            run_filter,
            sink,
            FORECAST_KEY,
        )


def warehouse_value_upload(
    spark: SparkSession,
    data: Data,
    *,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    model: ModelMetadata = DEFAULT_STAMP,
    own_task: str | None = None,
    model_dir: str | None = None,
    sink: Sink | None = None,
) -> DataFrame:
    """Append one row per stored prediction to ``forecast_values``, idempotently per run time; return this run's rows.

    If ``own_task`` is set, the saved models' predictions for that task are written to ``<task>_forecast_values`` instead.
    """
    with JobRun(
        spark,
        "warehouse_value_upload",
        out_dir,
        run_time=run_time,
        model=model,
        own_task=own_task,
    ) as run:
        values_df = layouts.format_values(
            _resolve_forecasts(Inputs.of(spark, data), own_task, run_time, model_dir),
            run_time,
            model,
        )
        table = run.table(
            f"{own_task}_forecast_values" if own_task else "forecast_values",
            partition_by="version_date",
        )
        _append_idempotent(run, table, values_df, layouts.format_run_name(run_time))
        run_filter = F.col("update_time") == clock.timestamp(run_time)
        return _write_to_sink(
            table.read(),
            run_filter,
            sink,
            ("province", "technology", "date_time", "data_version"),
        )
