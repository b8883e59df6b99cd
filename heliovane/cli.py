"""Command-line interface: ``list`` the jobs, ``run`` a job, or print the ``paths`` of an output table."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

from heliovane.jobs import discover_jobs
from heliovane.models.epochs import MONITORED_METRICS
from heliovane.models.estimators import CustomModel
from heliovane.models.store import Mode
from heliovane.operators.market import TRADE_TYPES
from heliovane.operators.sun import UTC_OFFSET_HOURS
from heliovane.periods import Period
from heliovane.plans.daily import BOTH_TECHNOLOGIES
from heliovane.plans.daily_models import MODEL_TYPES
from heliovane.plans.feeds import SCOPES
from heliovane.runs import Job
from heliovane.session import build_session
from heliovane.sources.documents import DocumentSource
from heliovane.sources.inputs import Inputs
from heliovane.sources.objects import ObjectTree
from heliovane.sources.readers import (
    ConnectorSource,
    FileSource,
    OutputSource,
    Source,
    warehouse_table,
)
from heliovane.sources.record_store import RecordStore
from heliovane.sources.schemas import TECHNOLOGIES
from heliovane.sources.tables import FORMAT_OPTIONS, Table

SOURCE_KINDS = {
    "files": FileSource,
    "documents": DocumentSource,
    "objects": ObjectTree,
    "output": OutputSource,
    "records": RecordStore,
    "warehouse": warehouse_table,
    "connector": ConnectorSource,
}


def day(text: str) -> date | int:
    """Parse an ISO date such as ``2025-05-04``, or a signed offset in days from the run date."""
    return date.fromisoformat(text) if "-" in text[1:] else int(text)


def period(text: str) -> Period:
    """Parse a ``FIRST..LAST`` date range. Either bound may be omitted."""
    start, end = text.split("..")
    return Period(
        *(date.fromisoformat(bound) if bound else None for bound in (start, end))
    )


def codes(path: str) -> list[str]:
    """Read whitespace-separated station codes from a text file."""
    return Path(path).read_text(encoding="utf-8").split()


def load_custom_model(factory_name: str) -> CustomModel:
    """Call a ``module:function`` model factory. Building an MLlib estimator requires an active Spark session."""
    return pkgutil.resolve_name(factory_name)()


def _build_source(config: dict[str, Any]) -> Source:
    return SOURCE_KINDS[config.pop("kind")](**config)


def sink(path: str) -> Source:
    """Load a sink from a JSON file containing one source's ``kind`` and settings."""
    return _build_source(json.loads(Path(path).read_text(encoding="utf-8")))


def sources(path: str) -> dict[str, Source]:
    """Load each table's source ``kind`` and settings from a JSON file, keeping secrets off the command line."""
    source_configs = json.loads(Path(path).read_text(encoding="utf-8"))
    return {table: _build_source(config) for table, config in source_configs.items()}


# CLI flags that are forwarded to the job as keyword arguments of the same name.
JOB_OPTIONS: dict[str, dict[str, Any]] = {
    "out_dir": {"help": "folder of the job's tables and run records"},
    "model_dir": {"help": "folder of the saved models"},
    "model_version": {
        "type": int,
        "help": "forecast with this saved version instead of the newest",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "local time that the run stands for; by default now",
    },
    "mode": {"choices": [mode.value for mode in Mode]},
    "technology": {"choices": (*TECHNOLOGIES, BOTH_TECHNOLOGIES)},
    "model_type": {"choices": MODEL_TYPES},
    "model": {
        "metavar": "MODULE:FUNCTION",
        "help": "a function that returns your own CustomModel",
    },
    "max_epochs": {"type": int},
    "patience": {"type": int, "help": "stop after this many epochs without a gain"},
    "watch": {
        "choices": MONITORED_METRICS,
        "help": "the validation metric that stops training",
    },
    "scope": {"choices": SCOPES, "help": "whose weather the daily model reads"},
    "stations": {"type": codes, "metavar": "FILE"},
    "wind_stations": {"type": codes, "metavar": "FILE"},
    "solar_stations": {"type": codes, "metavar": "FILE"},
    "saved_stations": {
        "action": "store_true",
        "help": "keep the stations and order of the last run",
    },
    "weighted": {
        "action": "store_true",
        "help": "read the weather that was weighted upstream",
    },
    "trade_type": {"choices": TRADE_TYPES},
    "market_features": {"nargs": "*", "metavar": "SERIES"},
    "task": {"help": "by_day, ten_days or month"},
    "tasks": {
        "nargs": "+",
        "metavar": "TASK",
        "help": "the tasks to forecast and submit",
    },
    "own_task": {
        "help": "upload the saved models' forecast for this task instead of the stored forecasts"
    },
    "period": {"type": period, "metavar": "FIRST..LAST"},
    "training_days": {"type": day, "nargs": 2, "metavar": "DAY"},
    "forecast_days": {"type": day, "nargs": 2, "metavar": "DAY"},
    "trained_until": {"type": day, "metavar": "DAY"},
    "keep_unlabelled": {
        "action": "store_true",
        "help": "also forecast the times that have no label",
    },
    "by_calendar": {
        "action": "store_true",
        "help": "forecast trading periods instead of fixed windows",
    },
    "upcoming": {"action": "store_true", "help": "forecast the next trading period"},
    "lead": {
        "type": int,
        "help": "use the weather as it was forecast this many days ahead",
    },
    "leads": {"type": int, "nargs": 2, "metavar": "DAYS"},
    "threshold": {"type": float},
    "seed": {"type": int},
    "metric": {"help": "error measure of the importance jobs: mape, mse or change"},
    "width": {"type": int, "help": "length of a site's embedding"},
    "heads": {"type": int, "help": "number of attention heads"},
    "statement": {"help": "SQL query on the clean series"},
    "parameters": {
        "type": json.loads,
        "metavar": "JSON",
        "help": "values of the statement's named parameters",
    },
    "condition": {
        "help": "SQL condition of the rows to delete, or of the documents to load"
    },
    "documents": {"help": "file or folder of JSON documents, one per line"},
    "fields": {
        "nargs": "+",
        "metavar": "PATH",
        "help": "the fields of the documents to load",
    },
    "csv_folder": {"help": "folder of forecast CSV files"},
    "target": {"help": "folder of the forecast store to merge into"},
    "sink": {
        "type": sink,
        "metavar": "FILE",
        "help": "warehouse or connector table that also gets the rows",
    },
    "prefix": {"help": "list only the object keys that start with this"},
    "key_pattern": {
        "help": "list only the object keys that contain this regular expression"
    },
    "files_per_batch": {"type": int},
    "every": {
        "help": "keep a stream running, with this pause between batches, such as '5 minutes'"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the ``list``, ``paths`` and ``run`` subcommands."""
    parser = argparse.ArgumentParser(
        prog="heliovane", description="Wind and solar power forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every job")
    subparsers.add_parser(
        "paths", help="print the folders of a table's current files"
    ).add_argument("table")

    run_cmd = subparsers.add_parser("run", help="run one job")
    run_cmd.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_cmd.add_argument("--data", required=True, help="folder of the input tables")
    run_cmd.add_argument(
        "--sources",
        type=sources,
        default={},
        metavar="FILE",
        help="tables that lie elsewhere",
    )
    run_cmd.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    run_cmd.add_argument(
        "--result",
        metavar="FOLDER",
        help="write the job's result there instead of showing its start",
    )
    run_cmd.add_argument(
        "--format", choices=FORMAT_OPTIONS, default="parquet", help="format of --result"
    )
    option_group = run_cmd.add_argument_group(
        "job options", "Each job takes some of these."
    )
    for name, kwargs in JOB_OPTIONS.items():
        option_group.add_argument(
            f"--{name.replace('_', '-')}", default=argparse.SUPPRESS, **kwargs
        )
    return parser


def resolve_job_options(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Validate and return the job options, defaulting ``run_time`` to the current local time if the job accepts it."""
    parameters = inspect.signature(job).parameters
    options = {name: value for name, value in vars(args).items() if name in JOB_OPTIONS}
    if unsupported := [name for name in options if name not in parameters]:
        raise ValueError(f"{job.__name__} does not take {', '.join(unsupported)}")
    if "run_time" in parameters:
        now = datetime.now(UTC) + timedelta(hours=UTC_OFFSET_HOURS)
        options.setdefault("run_time", now.replace(tzinfo=None, microsecond=0))
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("heliovane").setLevel(logging.INFO)

    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    elif args.command == "paths":
        print(*Table(build_session(), args.table).paths(), sep="\n")
    else:
        job = discover_jobs()[args.job]
        try:
            options = resolve_job_options(job, args)
        except ValueError as error:
            parser.error(str(error))
        spark = build_session(args.master)
        if "model" in options:
            options["model"] = load_custom_model(options["model"])
        result = job(spark, Inputs(spark, args.data, args.sources), **options)
        if args.result:
            Table(spark, args.result, args.format).replace(result)
        else:
            result.show(truncate=False)
