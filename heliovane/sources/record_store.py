"""An external store for atomic bulk loads of JSON records.

Implements a warehouse-style two-phase commit on a folder. Each task attempt stages its own file. Once all tasks have
succeeded, the load is committed by writing a single receipt: a manifest of the files from the attempts that Spark
accepted. Failed, retried or speculative tasks therefore add no extra records, and a failed load commits nothing.
"""

from __future__ import annotations

import gzip
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from heliovane.session import register_source, register_pickle_by_value
from heliovane.sources.buckets import Bucket
from heliovane.sources.folders import RecordFolder, escape_glob
from heliovane.sources.readers import Sink

register_pickle_by_value(__name__)

_RECEIPTS_DIR = "_receipts"


@dataclass(frozen=True)
class RecordStore(Sink):
    """A table of all committed records under ``root``. Columns are matched by name; missing columns are null."""

    root: str

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        receipts = RecordFolder(spark, f"{self.root}/{_RECEIPTS_DIR}").records()
        paths = [
            escape_glob(f"{self.root}/{key}")
            for receipt in receipts
            for key in receipt["files"]
        ]
        return (
            spark.read.format("json")
            .schema(schema)
            .option("mode", "FAILFAST")
            .load(paths)
        )

    def append(self, df: DataFrame) -> None:
        spark = df.sparkSession
        format_name = register_source(spark, RecordStoreDataSource)
        # Cast timestamps to strings to preserve microseconds, which the default JSON timestamp format drops.
        cast_df = df.withColumns(
            {
                name: df[name].cast("string")
                for name, dtype in df.dtypes
                if dtype == "timestamp_ntz"
            }
        )
        lines_df = cast_df.select(
            F.concat(F.to_json(F.struct("*")), F.lit("\n")).cast("binary").alias("line")
        )
        lines_df.write.format(format_name).option(
            "root", RecordFolder(spark, self.root).path
        ).mode("append").save()

    def identity(self, spark: SparkSession) -> str:
        return RecordFolder(spark, self.root).path


class RecordStoreDataSource(DataSource):
    """Writes a DataFrame with a single binary column to the store at the ``root`` option, as one bulk load."""

    @classmethod
    def name(cls) -> str:
        return "heliovane_records"

    def writer(self, schema: StructType, overwrite: bool) -> RecordStoreWriter:
        if overwrite:
            raise ValueError("A record store can only be appended to.")
        return RecordStoreWriter(self.options["root"])


@dataclass
class StagedCommitMessage(WriterCommitMessage):
    """The key and record count of the file staged by one task attempt."""

    key: str
    n_records: int


class RecordStoreWriter(DataSourceArrowWriter):
    """Writes a single bulk load, staging its files in a new, unique folder."""

    def __init__(self, root: str) -> None:
        self._root = root
        self._load = f"load-{uuid.uuid4().hex}"
        self._receipt = f"{_RECEIPTS_DIR}/{self._load}.json"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> StagedCommitMessage:
        bucket = Bucket(self._root)
        message = StagedCommitMessage(f"{self._load}/{uuid.uuid4().hex}.json.gz", 0)
        bucket.store.create_dir(bucket.path(self._load))
        stream = bucket.store.open_output_stream(
            bucket.path(message.key), compression=None
        )
        # Field names repeat in every record, so even the fastest gzip level compresses well.
        with stream, gzip.GzipFile(fileobj=stream, mode="wb", compresslevel=1) as file:
            for batch in iterator:
                file.write(b"".join(batch[0].to_pylist()))
                message.n_records += len(batch)
        return message

    def commit(self, messages: list[StagedCommitMessage]) -> None:
        if non_empty := [msg for msg in messages if msg.n_records]:
            receipt = {
                "files": [msg.key for msg in non_empty],
                "n_records": sum(msg.n_records for msg in non_empty),
            }
            Bucket(self._root).put(self._receipt, json.dumps(receipt).encode())
        else:
            self.abort(messages)

    def abort(self, messages: list[StagedCommitMessage | None]) -> None:
        bucket = Bucket(self._root)
        if (
            bucket.kind(self._load) == fs.FileType.Directory
            and bucket.kind(self._receipt) == fs.FileType.NotFound
        ):
            bucket.store.delete_dir(bucket.path(self._load))
