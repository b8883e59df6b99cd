"""Helpers for Spark sessions, the cluster's shared directory, lineage truncation and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource
from pyspark.sql.types import StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Time series compress well and resampling multiplies their row count, so a few megabytes can saturate all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A job has a few dozen stages, and these settings cut the overhead between them by about a third: skip per-column
    # call site capture, send listeners the simple plan of each re-planned query, and cache generated code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# At a few hundred bytes per row, a task has several times the memory needed to sort this many rows.
ROWS_PER_TASK = 400_000
# Feed files decompress to 20x their size, and each task sorts its entire input to find the latest revisions.
SPLIT_BYTES = 16 * 2**20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Results do not depend on these settings, so any session can be used."""
    builder = SparkSession.builder.appName("heliovane").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. On a cluster its absence is an error,
    because a folder on one machine would be lost with that machine.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="heliovane-"))
    return f"{(configured_dir or sc.getCheckpointDir()).rstrip('/')}/heliovane"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, read_as: StructType | None = None) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so that downstream steps do not recompute it.

    The result survives executor loss. Using Parquet rather than an RDD checkpoint allows column pruning and
    gives the join planner accurate size statistics. Each Spark application writes these tables under one
    directory, which can be deleted once the application has ended. ``read_as`` overrides the read schema and
    must have the same physical representation.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, f"scratch/{spark.sparkContext.applicationId}/table")
    df.write.parquet(path)
    return spark.read.schema(read_as or df.schema).parquet(path)


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load files with ``read_fn``, limiting each task's input to :data:`SPLIT_BYTES` regardless of file size.

    Spark takes the split size from the session that loads the files, so large inputs are loaded in a copy of the
    session. The result belongs to the caller's session, whose configuration is unchanged.
    """
    df = read_fn(spark)
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    bytes_per_core = size_bytes / spark.sparkContext.defaultParallelism
    if (
        min(
            bytes_per_core,
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        )
        <= SPLIT_BYTES
    ):
        return df
    read_session = spark.newSession()
    for name, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    read_session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    return df.limit(0).union(read_fn(read_session))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for small but compute-heavy shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(spark: SparkSession, n_rows: int | None) -> int:
    """Estimate the partitions needed to sort ``n_rows`` rows in memory. AQE would use their compressed size instead."""
    return max(get_shuffle_partitions(spark), ceil((n_rows or 0) / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class RowCounter:
    """Counts rows with an ``Observation`` as they are written, avoiding a second pass over the data."""

    def __init__(self, **conditions: str) -> None:
        self._conditions = conditions
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the observation attached. The first action on the result populates the counts."""
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in self._conditions.items()
        )
        return df.observe(self._observation, *count_exprs)

    def counts(self) -> dict[str, int]:
        """Return the row count for each condition. Call this only after an action on the observed DataFrame."""
        try:
            return self._observation.get
        except Py4JJavaError as error:
            # AQE prunes an empty branch together with its observation, leaving no metrics row to return.
            if "AssertionError" not in str(error):
                raise
            return dict.fromkeys(self._conditions, 0)


def register_source(spark: SparkSession, source: type[DataSource]) -> str:
    """Register a Python data source for use from the calling thread and return its format name."""
    # Spark resolves the name in the thread's active session, which is only set in the thread that created the session.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    spark.dataSource.register(source)
    return source.name()


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's executor-side functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
