"""A Spark data source that lists files recursively, in batch or streaming mode.

Spark's built-in listing skips empty files, names starting with a dot or an underscore, and in-progress copies, which
are exactly the uploads that need monitoring. The batch and streaming readers here share a listing that includes them.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import batched, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    InputPartition,
    StringStartsWith,
)
from pyspark.sql.types import StructType

from heliovane.session import register_source, register_pickle_by_value
from heliovane.sources.buckets import Bucket, BucketEntry

register_pickle_by_value(__name__)

FILES_PER_PAGE = 2048
_ENTRY_ARROW_TYPE = pa.struct(
    zip(BucketEntry._fields, (pa.string(), pa.int64(), pa.int64()))
)


class ObjectListing(DataSource):
    """Produces one row per file under the ``root`` option, using up to ``tasks`` tasks.

    Streaming reads also take ``prefix``, a ``journal`` folder and, optionally, ``files_per_batch``.
    """

    @classmethod
    def name(cls) -> str:
        return "heliovane_objects"

    @classmethod
    def registered(cls, spark: SparkSession) -> str:
        """Enable filter pushdown, register the source with the session and return its format name."""
        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        return register_source(spark, cls)

    def schema(self) -> str:
        return "object_key STRING, modified BIGINT, size_bytes BIGINT"

    def reader(self, schema: StructType) -> ListingReader:
        return ListingReader(self.options["root"], int(self.options["tasks"]))

    def streamReader(self, schema: StructType) -> ListingStreamReader:
        limit = int(self.options.get("files_per_batch", 0)) or None
        return ListingStreamReader(
            self.options["root"], self.options["prefix"], self.options["journal"], limit
        )


class ListingReader(DataSourceReader):
    """Prunes the listing with pushed-down ``object_key`` filters and distributes the folders across tasks."""

    def __init__(self, root: str, tasks: int) -> None:
        self._root = root
        self._tasks = tasks
        self._prefix = ""

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        supported = (f for f in filters if isinstance(f, StringStartsWith | EqualTo))
        key_filters = [f for f in supported if f.attribute == ("object_key",)]
        self._prefix = max((f.value for f in key_filters), key=len, default="")
        pushed = [
            f
            for f in key_filters
            if isinstance(f, StringStartsWith) and self._prefix.startswith(f.value)
        ]
        return [f for f in filters if f not in pushed]

    def partitions(self) -> list[InputPartition]:
        """Expand folders breadth-first until there is a subtree per task. Only folder names are held in memory."""
        bucket, expanded, subtrees = Bucket(self._root), [], [self._prefix]
        while 0 < len(subtrees) < self._tasks:
            expanded += subtrees
            children = (
                entry for prefix in subtrees for entry in bucket.children(prefix)
            )
            subtrees = [
                f"{entry.object_key}/" for entry in children if entry.size_bytes is None
            ]
        splits = [
            *((prefix, False) for prefix in expanded),
            *((prefix, True) for prefix in subtrees),
        ]
        return [
            InputPartition(splits[task :: self._tasks])
            for task in range(min(self._tasks, len(splits)))
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        bucket = Bucket(self._root)
        files = (
            file
            for prefix, recursive in partition.value
            for file in bucket.files(prefix, recursive=recursive)
        )
        return map(_to_record_batch, batched(files, FILES_PER_PAGE))


class ListingStreamReader(DataSourceStreamReader):
    """Streams each file once, regardless of its modification time.

    New files are logged to numbered journal pages, and the offset is the page count, so a batch replayed after a
    restart contains the same files. As in Spark's file source, the process that plans the stream tracks every seen
    file in memory, here as a short hash of its key.
    """

    def __init__(
        self, root: str, prefix: str, journal: str, files_per_batch: int | None
    ) -> None:
        self._root = root
        self._prefix = prefix
        self._journal = journal
        self._files_per_batch = files_per_batch
        self._n_pages, self._seen = 0, set()

    def initialOffset(self) -> dict[str, int]:
        return {"pages": 0}

    def latestOffset(self) -> dict[str, int]:
        journal = Bucket(self._journal)
        while journal.kind(_page_name(self._n_pages)) == fs.FileType.File:
            self._remember(self._page(self._n_pages))
        new_files = (
            file
            for file in Bucket(self._root).files(self._prefix)
            if _hash_object_key(file) not in self._seen
        )
        for page in batched(islice(new_files, self._files_per_batch), FILES_PER_PAGE):
            journal.put(_page_name(self._n_pages), json.dumps(page).encode())
            self._remember(page)
        return {"pages": self._n_pages}

    def partitions(
        self, start: dict[str, int], end: dict[str, int]
    ) -> list[InputPartition]:
        return [
            InputPartition(page_number)
            for page_number in range(start["pages"], end["pages"])
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield _to_record_batch(self._page(partition.value))

    def _page(self, page_number: int) -> list[BucketEntry]:
        return [
            BucketEntry(*file)
            for file in json.loads(Bucket(self._journal).get(_page_name(page_number)))
        ]

    def _remember(self, page: Iterable[BucketEntry]) -> None:
        self._seen.update(map(_hash_object_key, page))
        self._n_pages += 1


def _page_name(page_number: int) -> str:
    return f"{page_number:012d}.json"


def _hash_object_key(file: BucketEntry) -> bytes:
    return hashlib.blake2b(file.object_key.encode(), digest_size=16).digest()


def _to_record_batch(files: Iterable[BucketEntry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(files, _ENTRY_ARROW_TYPE))
