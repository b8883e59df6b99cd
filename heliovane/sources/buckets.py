"""Directory and bucket access for Python tasks, using PyArrow file systems and credentials from the environment."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

from pyarrow import fs

from heliovane.session import register_pickle_by_value

register_pickle_by_value(__name__)


class BucketEntry(NamedTuple):
    """A file, or a directory if ``size_bytes`` is ``None``. ``modified`` is in milliseconds since the Unix epoch."""

    object_key: str
    modified: int | None = None
    size_bytes: int | None = None


class Bucket:
    """Provides access to the files under ``root``, a Hadoop-style URI. Keys are paths relative to that root."""

    def __init__(self, root: str) -> None:
        if root.startswith("file:"):
            self.store = fs.LocalFileSystem()
            base_path = root.removeprefix("file:")
        else:
            self.store, base_path = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", root)
            )
        self._top = base_path.rstrip("/")

    def path(self, key: str) -> str:
        """Return the full path of ``key`` in ``store``."""
        return f"{self._top}/{key}"

    def kind(self, key: str) -> fs.FileType:
        """Return the file type of ``key``: file, directory or not found."""
        return self.store.get_file_info(self.path(key)).type

    def children(self, prefix: str) -> Iterator[BucketEntry]:
        """List the files and directories matching ``prefix`` that are direct children of its directory component."""
        directory = prefix[: prefix.rfind("/") + 1]
        if (
            {"", ".", ".."} & set(directory.split("/")[:-1])
            or directory
            and self.kind(directory) != fs.FileType.Directory
        ):
            return iter(())
        entries = (
            self._local_entries(directory)
            if self.store.type_name == "local"
            else self._remote_entries(directory)
        )
        return (entry for entry in entries if entry.object_key.startswith(prefix))

    def files(self, prefix: str, *, recursive: bool = True) -> Iterator[BucketEntry]:
        """Yield all files whose keys start with ``prefix``, including hidden ones. Other subtrees are not traversed."""
        for entry in self.children(prefix):
            if entry.size_bytes is not None:
                yield entry
            elif recursive:
                yield from self.files(f"{entry.object_key}/")

    def get(self, key: str) -> bytes:
        """Read the entire contents of a file."""
        with self.store.open_input_file(self.path(key)) as file:
            return file.read()

    def put(self, key: str, content: bytes) -> None:
        """Write a small file to a temporary path and move it into place, so readers never see a partial write."""
        temp_path = self.path(f"{key}.{uuid.uuid4().hex}.draft")
        self.store.create_dir(temp_path.rpartition("/")[0])
        with self.store.open_output_stream(temp_path) as file:
            file.write(content)
        self.store.move(temp_path, self.path(key))

    def _local_entries(self, directory: str) -> Iterator[BucketEntry]:
        with os.scandir(self.path(directory)) as entries:
            for entry in entries:
                # An upload may be renamed between the listing and the stat call.
                with suppress(FileNotFoundError):
                    metadata = (
                        ()
                        if entry.is_dir()
                        else (
                            entry.stat().st_mtime_ns // 1_000_000,
                            entry.stat().st_size,
                        )
                    )
                    yield BucketEntry(directory + entry.name, *metadata)

    def _remote_entries(self, directory: str) -> Iterator[BucketEntry]:
        for info in self.store.get_file_info(fs.FileSelector(self.path(directory))):
            metadata = (info.mtime_ns // 1_000_000, info.size) if info.is_file else ()
            yield BucketEntry(directory + info.base_name, *metadata)
