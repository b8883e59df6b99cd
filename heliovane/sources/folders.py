"""Small metadata records stored alongside the data, on any file system configured for Spark."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def record_name(number: int) -> str:
    """Format a sequence number as a zero-padded record name."""
    return f"{number:012d}"


class RecordFolder:
    """An append-only folder of immutable JSON records, each written atomically."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def _load(self, path: Any) -> dict[str, Any]:
        stream = self._fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def subfolders(self) -> list[str]:
        """Return the names of the immediate subfolders."""
        statuses = self._fs.listStatus(self._new_path(self.path))
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def records(self) -> list[dict[str, Any]]:
        """Return all records, sorted by name."""
        statuses = self._fs.globStatus(
            self._new_path(f"{escape_glob(self.path)}/*.json")
        )
        return [self._load(status.getPath()) for status in statuses]

    def numbered_record(self, number: int | None = None) -> dict[str, Any] | None:
        """Return the record with the given sequence number (the latest by default), or None if it does not exist.

        Records must be numbered consecutively from 1. Exponential search finds the latest without listing the history.
        """

        def get_path(n: int) -> Any:
            return self._new_path(self.path, f"{record_name(n)}.json")

        if number is None:
            upper = 1
            while self._fs.exists(get_path(upper)):
                upper *= 2
            number = (
                bisect_left(
                    range(upper),
                    True,
                    upper // 2 + 1,
                    key=lambda n: not self._fs.exists(get_path(n)),
                )
                - 1
            )
        return (
            self._load(get_path(number)) if self._fs.exists(get_path(number)) else None
        )

    def add_record(self, name: str, record: dict[str, Any]) -> None:
        """Write a record to a temporary file and rename it into place. Raise ``FileExistsError`` if the name is taken.

        With concurrent writers, this is safe only on file systems where rename never overwrites, such as HDFS.
        """
        temp_path = self._new_path(self.path, f".{name}-{uuid.uuid4().hex}.draft")
        final_path = self._new_path(self.path, f"{name}.json")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(record, ensure_ascii=False, default=str).encode())
        finally:
            stream.close()
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            if self._fs.exists(final_path):
                raise FileExistsError(
                    f"Another writer added {self.path}/{name}.json first."
                )
            raise OSError(f"Could not add {self.path}/{name}.json.")
