"""Object store access for jobs, backed by either a directory tree or a table with one row per file.

Both backends provide ``listing`` to list files by prefix, ``arrivals`` to stream new files, and ``pieces`` to read
listed files in chunks. A chunk's ``content`` is the file's header line followed by a block of complete lines;
``lines_skipped`` is the number of lines between the header and that block.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from heliovane.session import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)
from heliovane.sources.buckets import Bucket
from heliovane.sources.folders import RecordFolder
from heliovane.sources.inputs import Inputs
from heliovane.sources.object_listing import ObjectListing
from heliovane.sources.readers import Source
from heliovane.sources.schemas import SCHEMAS

register_pickle_by_value(__name__)

_READ_AHEAD_BYTES = 1 << 16


@dataclass(frozen=True)
class ObjectTree(Source):
    """Text files in a folder or bucket, keyed by their path relative to ``root``.

    Files are listed and read on the executors, with one task per ``split_bytes`` regardless of file size.
    """

    root: str
    split_bytes: int = 8 << 20

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        # A column expression loads content lazily: only for files that pass the filters, and only if the job uses it.
        content = self._from_files(
            spark, lambda file, _: file.read(), F.lit(0), pa.binary()
        ).cast("string")
        return self.listing(spark).select(
            "object_key", "modified_time", content.alias("content"), "size_bytes"
        )

    def listing(self, spark: SparkSession, prefix: str = "") -> DataFrame:
        """Return a snapshot of the files whose keys start with ``prefix``, listing only that subtree."""
        reader = spark.read.format(ObjectListing.registered(spark))
        files_df = reader.load(
            root=RecordFolder(spark, self.root).path,
            tasks=get_shuffle_partitions(spark),
        )
        return materialize(
            _with_modified_time(files_df.where(F.col("object_key").startswith(prefix)))
        )

    def arrivals(
        self,
        spark: SparkSession,
        prefix: str,
        journal: str,
        files_per_batch: int | None,
    ) -> DataFrame:
        """Stream the files whose keys start with ``prefix``, tracking seen files in the ``journal`` folder."""
        path_options = {
            "root": RecordFolder(spark, self.root).path,
            "journal": RecordFolder(spark, journal).path,
        }
        reader = spark.readStream.format(ObjectListing.registered(spark))
        return _with_modified_time(
            reader.load(
                **path_options, prefix=prefix, files_per_batch=files_per_batch or 0
            )
        )

    def pieces(self, files_df: DataFrame) -> DataFrame:
        """Return one row per byte range of each file, with the header and the line after each newline in that range.

        A first pass counts the newlines in all but the last range of each file. Their running total is the line offset.
        """
        spark = files_df.sparkSession
        split_bytes = self.split_bytes

        def count_newlines(file: BinaryIO, start: int) -> int:
            file.seek(start)
            return file.read(split_bytes).count(b"\n")

        def read_chunk(file: BinaryIO, start: int) -> bytes:
            header = file.readline()
            file.seek(start)
            _, newline, lines = file.read(split_bytes).partition(b"\n")
            return header + lines + file.readline() if newline else header

        offsets = F.explode(
            F.sequence(
                F.lit(0),
                F.greatest(F.col("size_bytes") - 1, F.lit(0)),
                F.lit(split_bytes),
            )
        )
        repartition_args = (get_shuffle_partitions(spark), "object_key", "start")
        non_final_start = F.when(
            F.col("start") + split_bytes < F.col("size_bytes"), F.col("start")
        )
        ranges_df = files_df.withColumn("start", offsets).repartition(*repartition_args)
        counts_df = ranges_df.withColumn(
            "line_ends",
            self._from_files(spark, count_newlines, non_final_start, pa.int64()),
        )
        preceding_window = (
            Window.partitionBy("object_key")
            .orderBy("start")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        chunks_df = counts_df.withColumn(
            "lines_skipped",
            F.ifnull(F.sum("line_ends").over(preceding_window), F.lit(0)),
        )
        content = (
            self._from_files(spark, read_chunk, F.col("start"), pa.binary())
            .cast("string")
            .alias("content")
        )
        return chunks_df.repartition(*repartition_args).select(
            "object_key", "modified_time", "lines_skipped", content
        )

    def _from_files(
        self,
        spark: SparkSession,
        read_fn: Callable[[BinaryIO, int], object],
        start: Column,
        return_type: pa.DataType,
    ) -> Column:
        """Apply ``read_fn`` to each row's file and ``start`` offset, one row at a time. A null offset yields null."""
        root = RecordFolder(spark, self.root).path

        def read_object(bucket: Bucket, key: str, offset: int) -> object:
            with io.BufferedReader(
                bucket.store.open_input_file(bucket.path(key)), _READ_AHEAD_BYTES
            ) as file:
                return read_fn(file, offset)

        def load(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            bucket = Bucket(root)
            for keys, offsets in batches:
                for key, offset in zip(keys.to_pylist(), offsets.to_pylist()):
                    yield pa.array(
                        [None if offset is None else read_object(bucket, key, offset)],
                        return_type,
                    )

        return F.arrow_udf(load, from_arrow_type(return_type))("object_key", start)


@dataclass(frozen=True)
class ObjectTable:
    """An object store backed by a table with one row per file. Each file's ``content`` is a single chunk."""

    source: Source

    def listing(self, spark: SparkSession, prefix: str = "") -> DataFrame:
        return self.source.read(spark, SCHEMAS["bucket_objects"]).where(
            F.col("object_key").startswith(prefix)
        )

    def arrivals(
        self,
        spark: SparkSession,
        prefix: str,
        journal: str,
        files_per_batch: int | None,
    ) -> DataFrame:
        files_df = self.source.stream(spark, SCHEMAS["bucket_objects"], files_per_batch)
        return files_df.where(F.col("object_key").startswith(prefix))

    def pieces(self, files_df: DataFrame) -> DataFrame:
        return files_df.withColumn("lines_skipped", F.lit(0))


def object_store(inputs: Inputs) -> ObjectTree | ObjectTable:
    """Return the object store for a job's ``bucket_objects`` input."""
    source = inputs.source("bucket_objects")
    return source if isinstance(source, ObjectTree) else ObjectTable(source)


def _with_modified_time(files_df: DataFrame) -> DataFrame:
    return files_df.withColumn(
        "modified_time", F.timestamp_millis("modified").cast("timestamp_ntz")
    ).drop("modified")
