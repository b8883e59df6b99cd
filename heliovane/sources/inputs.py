"""The input tables of a job."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from heliovane.sources.readers import FileSource, Source
from heliovane.sources.schemas import OPTIONAL_SCHEMAS, SCHEMAS

_KNOWN_SCHEMAS = SCHEMAS | OPTIONAL_SCHEMAS
# These tables are bounded by configuration, so they are small enough to read over a single connection.
_DIMENSION_TABLES = ("sites", "monthly_capacity", "holidays", "sequence_models")


@dataclass(frozen=True)
class Inputs:
    """Resolves each input table to ``<folder>/<name>.parquet``, unless overridden in ``sources``."""

    spark: SparkSession
    folder: str
    sources: Mapping[str, Source] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_tables := sorted(set(self.sources) - set(_KNOWN_SCHEMAS)):
            raise ValueError(f"Unknown input tables: {', '.join(unknown_tables)}.")
        for name, source in self.sources.items():
            if name not in _DIMENSION_TABLES and not source.is_parallel():
                raise ValueError(
                    f"One task would read all of {name}; give its warehouse table a split."
                )

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Inputs:
        """Normalize a job's ``data`` argument, which may be a folder path or an ``Inputs`` instance."""
        return data if isinstance(data, Inputs) else cls(spark, str(data))

    def source(self, name: str) -> Source:
        """Return the source for the named table."""
        return self.sources.get(name) or FileSource(
            f"{self.folder.rstrip('/')}/{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return self.source(name).read(self.spark, _KNOWN_SCHEMAS[name])

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the named table as a file stream with its declared schema."""
        return self.source(name).stream(
            self.spark, _KNOWN_SCHEMAS[name], files_per_batch
        )

    def check(self, name: str) -> None:
        """Validate the named table's source against its declared schema, raising on a mismatch."""
        self.source(name).check(self.spark, _KNOWN_SCHEMAS[name])

    def fingerprint(self, *names: str) -> str:
        """Return a short hash of the tables' source identities, used as the key for artifacts derived from them."""
        identities = "\n".join(self.source(name).identity(self.spark) for name in names)
        return hashlib.sha256(identities.encode()).hexdigest()[:16]


Data = str | Inputs
