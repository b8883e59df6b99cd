"""Output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode duplicates rows when a job
restarts. Here each write goes to a new subfolder, and a numbered commit record then lists the subfolders that make up
the table. A failure before the commit leaves the previous version intact. Files are never deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliovane.sources.folders import RecordFolder, escape_glob, record_name

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}
# Options that give each format a lossless write/read round trip.
FORMAT_OPTIONS = {
    "parquet": {},
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": "true",
        "multiLine": "true",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


@dataclass(frozen=True)
class BatchId:
    """An idempotency key for a write. Batch numbers must be strictly increasing for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)

    def includes(self, batch: BatchId | None) -> bool:
        return batch is not None and self.applied.get(batch.writer, -1) >= batch.number


class Table:
    """A Parquet, CSV or JSON table under ``root``, optionally partitioned by a date column."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        if fmt not in FORMAT_OPTIONS:
            raise ValueError(
                f"Unknown format {fmt!r}; expected one of {sorted(FORMAT_OPTIONS)}."
            )
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.partition_by = partition_by
        self._commits = RecordFolder(spark, f"{self.root}/_commits")

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._current().schema is not None

    def includes(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._current().includes(batch)

    def paths(self) -> list[str]:
        """Return the folders that contain the table's current files, for non-Spark readers."""
        return [f"{self.root}/{folder}" for folder in self._current().folders]

    def days(self) -> list[date]:
        """Return the dates of the non-empty partitions in a table maintained by :meth:`replace_days`."""
        return sorted(
            date.fromisoformat(folder.rpartition("=")[2])
            for folder in self._current().folders
        )

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the partitions for ``days``."""
        commit = self._current()
        if commit.schema is None:
            raise FileNotFoundError(f"No table has been written at {self.root}.")
        schema = StructType.fromJson(commit.schema)
        folders = commit.folders
        if days is not None:
            selected_partitions = {"", *self._partition_names(days)}
            folders = [
                folder
                for folder in folders
                if folder.partition("/")[2] in selected_partitions
            ]
        df = self._load(folders, schema)
        return (
            df if days is None else df.filter(F.col(self.partition_by).isin(list(days)))
        )

    def create(self, schema: StructType) -> Table:
        """Create an empty table if it does not exist."""
        commit = self._current()
        if commit.schema is None:
            self._commit(commit, schema, [], None)
        return self

    def replace(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> bool:
        """Overwrite the table with ``df``. If ``check`` raises on the staged rows, nothing is committed.

        Returns False without writing if ``batch`` has already been committed.
        """
        commit = self._current()
        if commit.includes(batch):
            return False
        staged_folders = [self._write(df, commit)]
        if check:
            check(self._load(staged_folders, df.schema))
        self._commit(commit, df.schema, staged_folders, batch)
        return True

    def append(self, df: DataFrame, batch: BatchId | None = None) -> bool:
        """Append rows, matching columns by name. Columns missing from either side are filled with nulls.

        Returns False without writing if ``batch`` has already been committed.
        """
        commit = self._current()
        if commit.includes(batch):
            return False
        if commit.schema is not None:
            df = _align_columns(df, StructType.fromJson(commit.schema))
        self._commit(
            commit, df.schema, [*commit.folders, self._write(df, commit)], batch
        )
        return True

    def replace_days(
        self, df: DataFrame, days: Collection[date], batch: BatchId | None = None
    ) -> bool:
        """Overwrite the partitions for ``days`` and for any dates in ``df``, leaving other partitions unchanged.

        A table maintained with this method must not be written to in any other way.
        """
        commit = self._current()
        if commit.includes(batch):
            return False
        if self.partition_by is None or any(
            "/" not in folder for folder in commit.folders
        ):
            raise ValueError(f"The table at {self.root} is not maintained by day.")
        staged_folder = self._write(df, commit)
        new_partitions = RecordFolder(
            self.spark, f"{self.root}/{staged_folder}"
        ).subfolders()
        replaced_partitions = {*self._partition_names(days), *new_partitions}
        unchanged = [
            folder
            for folder in commit.folders
            if folder.partition("/")[2] not in replaced_partitions
        ]
        self._commit(
            commit,
            df.schema,
            [*unchanged, *(f"{staged_folder}/{name}" for name in new_partitions)],
            batch,
        )
        return True

    def _partition_names(self, days: Collection[date]) -> list[str]:
        return [f"{self.partition_by}={day.isoformat()}" for day in days]

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        reader = (
            self.spark.read.format(self.fmt)
            .schema(schema)
            .options(**FORMAT_OPTIONS[self.fmt])
        )
        if self.fmt == "csv":
            # Treat only unquoted empty fields as null. By default, Spark also reads quoted empty strings as null.
            reader = reader.option("nullValue", "\0")
        paths = [escape_glob(f"{self.root}/{folder}") for folder in folders]
        return (
            reader.option("basePath", self.root)
            .load(paths)
            .select(*(f"`{name}`" for name in schema.names))
        )

    def _current(self) -> _Commit:
        return _Commit(**(self._commits.numbered_record() or {}))

    def _write(self, df: DataFrame, previous_commit: _Commit) -> str:
        folder = f"write=n{previous_commit.number + 1}-{uuid.uuid4().hex[:12]}"
        partition_cols = [self.partition_by] if self.partition_by else []
        if self.fmt != "parquet":
            # Casting to string omits fractional seconds when they are zero, which no timestamp format can do.
            df = df.withColumns(
                {
                    name: df[name].cast("string")
                    for name, dtype in df.dtypes
                    if dtype == "timestamp_ntz"
                }
            )
        # Rebalance so small date partitions produce one file and large ones are split across tasks.
        writer = (
            df.hint("rebalance", *partition_cols) if partition_cols else df
        ).write.partitionBy(*partition_cols)
        writer.format(self.fmt).options(**FORMAT_OPTIONS[self.fmt]).save(
            f"{self.root}/{folder}"
        )
        return folder

    def _commit(
        self,
        previous_commit: _Commit,
        schema: StructType,
        folders: list[str],
        batch: BatchId | None,
    ) -> None:
        applied_batches = (
            {**previous_commit.applied, batch.writer: batch.number}
            if batch
            else previous_commit.applied
        )
        commit = _Commit(
            previous_commit.number + 1, schema.jsonValue(), folders, applied_batches
        )
        self._commits.add_record(record_name(commit.number), asdict(commit))


def _align_columns(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Align ``df`` with the table schema, filling missing columns with nulls and placing new columns last."""
    actual_types = {column.name: column.dataType.simpleString() for column in df.schema}
    for column in table_schema:
        expected_type = column.dataType.simpleString()
        if actual_types.get(column.name, expected_type) != expected_type:
            raise TypeError(
                f"Column {column.name} is stored as {expected_type}, not {actual_types[column.name]}."
            )
    missing_columns = {
        c.name: F.lit(None).cast(c.dataType)
        for c in table_schema
        if c.name not in actual_types
    }
    column_names = dict.fromkeys([*table_schema.names, *actual_types])
    return df.withColumns(missing_columns).select(
        *(f"`{name}`" for name in column_names)
    )
