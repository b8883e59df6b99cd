"""Sources for input tables: data files, SQL warehouses, connectors and object stores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliovane.session import read_with_small_splits
from heliovane.sources.folders import RecordFolder
from heliovane.sources.tables import Table


class SchemaMismatchError(ValueError):
    """Raised when a source does not match the declared schema."""


class Source(Protocol):
    """Interface for reading a table with a declared schema."""

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the table with the declared schema."""

    def stream(
        self, spark: SparkSession, schema: str, files_per_batch: int | None
    ) -> DataFrame:
        """Read the table as a streaming DataFrame."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read as a stream.")

    def check(self, spark: SparkSession, schema: str) -> None:
        """Raise :class:`SchemaMismatchError` if the source does not match the declared schema."""
        self.read(spark, schema)

    def identity(self, spark: SparkSession) -> str:
        """Return a unique identifier for this source that is stable as new rows arrive. It may contain secrets."""
        return repr(self)

    def is_parallel(self) -> bool:
        """Return whether reads are distributed across multiple tasks."""
        return True


class Sink(Source, Protocol):
    """An external table that also supports appends."""

    def append(self, df: DataFrame) -> None:
        """Bulk-append rows, matching columns by name."""

    def append_missing(self, df: DataFrame, keys: Sequence[str], among: Column) -> None:
        """Append rows whose ``keys`` are not in the table, so rerunning a full or partial load adds no duplicates.

        Only existing rows that match the ``among`` filter are read for the anti join.
        """
        existing_df = self.read(
            df.sparkSession, df.select(*keys).schema.toNullable().toDDL()
        )
        self.append(
            df.join(existing_df.filter(among), list(keys), "left_anti").select(
                *df.columns
            )
        )


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the declared columns. Each must be present and in the same type category as its declared type."""
    expected_schema = StructType.fromDDL(schema)
    actual_types = {
        column.name.lower(): column.dataType.simpleString() for column in df.schema
    }
    mismatches = [
        f"{column.name} is {actual_types.get(column.name, 'absent')}, not {column.dataType.simpleString()}"
        for column in expected_schema
        if _type_category(actual_types.get(column.name, "absent"))
        != _type_category(column.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.selectExpr(
        *(
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in expected_schema
        )
    )


def _type_category(type_name: str) -> str:
    if type_name in ("tinyint", "smallint", "int", "bigint"):
        return "integer"
    return (
        "fraction"
        if type_name.startswith(("float", "double", "decimal"))
        else type_name
    )


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


@dataclass(frozen=True)
class FileSource(Source):
    """A file or folder of files in Parquet, ORC, JSON Lines or CSV (with a header) format."""

    path: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return (
            {"header": "true", **self.options}
            if self.fmt == "csv"
            else dict(self.options)
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        def create_reader(session: SparkSession) -> DataFrameReader:
            return session.read.format(self.fmt).options(**self._options())

        if self.fmt in ("parquet", "orc"):
            return read_with_small_splits(
                spark,
                lambda session: create_reader(session).schema(schema).load(self.path),
            )
        if self.fmt != "csv":
            return create_reader(spark).schema(schema).load(self.path)
        # Spark applies a schema to CSV columns by position, so read them as strings and select by name.
        columns = StructType.fromDDL(schema)
        raw_df = create_reader(spark).load(self.path)
        return raw_df.select(
            *(F.col(c.name).try_cast(c.dataType).alias(c.name) for c in columns)
        )

    def stream(
        self, spark: SparkSession, schema: str, files_per_batch: int | None
    ) -> DataFrame:
        # Streaming reads reject a literal path to a single file, but accept a glob that matches a file or a folder.
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        options = {
            "enforceSchema": "false",
            **self._options(),
            **batch_limit_options(files_per_batch),
        }
        return (
            spark.readStream.format(self.fmt)
            .schema(schema)
            .options(**options)
            .load(f"{parent}{slash}{{{name}}}")
        )

    def check(self, spark: SparkSession, schema: str) -> None:
        if self.fmt in ("parquet", "orc"):
            conform_to_schema(
                spark.read.format(self.fmt).options(**self._options()).load(self.path),
                schema,
            )
        else:
            self.read(spark, schema)

    def identity(self, spark: SparkSession) -> str:
        return RecordFolder(spark, self.path).path


@dataclass(frozen=True)
class OutputSource(Source):
    """The current snapshot of a Parquet table written to ``root`` by one of this library's jobs."""

    root: str

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return conform_to_schema(Table(spark, self.root).read(), schema)


@dataclass(frozen=True)
class ConnectorSource(Sink):
    """Any Spark data source on the cluster's classpath, such as a document store connector.

    Spark applies predicate pushdown and column pruning where the connector supports them. The options may contain
    credentials, so they are excluded from ``repr`` and from run records.
    """

    fmt: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return conform_to_schema(
            spark.read.format(self.fmt).options(**self.options).load(), schema
        )

    def identity(self, spark: SparkSession) -> str:
        return repr(
            [
                self,
                *sorted(item for item in self.options.items() if item[0] != "password"),
            ]
        )

    def is_parallel(self) -> bool:
        return self.fmt != "jdbc" or "partitionColumn" in self.options

    def append(self, df: DataFrame) -> None:
        """Bulk-append rows to the table, using one connection per partition."""
        df.write.format(self.fmt).options(**self.options).mode("append").save()


def warehouse_table(
    url: str,
    table: str,
    settings: Mapping[str, str] | None = None,
    *,
    split: tuple[str, object, object] | None = None,
    connections: int = 64,
) -> ConnectorSource:
    """Create a JDBC source for a SQL warehouse table or a parenthesized, aliased subquery.

    ``split`` is a numeric, date or timestamp partition column with approximate lower and upper bounds, used to divide
    the read into ``connections`` partitions. Rows outside the bounds are still read. Only dimension tables may omit it.
    """
    options = {
        "url": url,
        "dbtable": table,
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
        "batchsize": "10000",
    }
    if split:
        partition_column, lower_bound, upper_bound = split
        options |= {
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
        }
    return ConnectorSource(
        "jdbc",
        table,
        {**options, "numPartitions": str(connections), **(settings or {})},
    )
