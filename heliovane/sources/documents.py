"""Read semi-structured JSON Lines exports from a document store, with nested fields and inconsistent types.

Each line is parsed once into a ``VARIANT``, and fields are extracted by path. No schema is inferred, so an unknown
field or a type change never fails the read or affects the other fields in the document.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from heliovane.functions.columns import with_columns_no_pushdown
from heliovane.sources.folders import RecordFolder
from heliovane.sources.readers import FileSource, Source

# Extended JSON wrapper keys for types that plain JSON cannot represent.
EXTENDED_JSON_WRAPPERS = (
    "$numberDecimal",
    "$numberDouble",
    "$numberLong",
    "$numberInt",
    "$date",
    "$oid",
)
_LINES_SCHEMA = "value STRING"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or folder into a ``value`` column. Large files are split across tasks."""
    return FileSource(path, "text").read(spark, _LINES_SCHEMA)


def parse_documents(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into ``text`` and ``document`` columns. ``document`` is null for malformed lines.

    A valid line contains exactly one JSON object with no duplicate keys.
    """
    # The parser ignores trailing content. Wrapping the line in an array exposes it as an error or a second element.
    json_array = F.try_parse_json(F.concat(F.lit("["), "text", F.lit("]")))
    text_df = lines_df.select(F.col("value").alias("text")).filter(
        F.col("text").rlike(r"\S")
    )
    first, second = (
        F.try_variant_get("values", f"$[{index}]", "variant") for index in (0, 1)
    )
    document = F.when(F.col("text").rlike(r"^\s*\{") & second.isNull(), first)
    return with_columns_no_pushdown(
        with_columns_no_pushdown(text_df, {"values": json_array}),
        {"document": document},
    ).drop("values")


def document_field(path: str, data_type: DataType) -> Column:
    """Extract the value at a dotted path in ``document`` and cast it to ``data_type``.

    Accepts plain values, strings and values wrapped in ``EXTENDED_JSON_WRAPPERS``. Returns null if the field is missing
    or cannot be cast. Casting via string preserves numeric precision and prevents ``true`` from being coerced to 1.
    """
    json_path = "$" + "".join(f'["{name}"]' for name in path.split("."))
    raw_value = F.try_variant_get("document", json_path, "string")
    unwrapped = (
        F.try_variant_get("document", f'{json_path}["{wrapper}"]', "string")
        for wrapper in EXTENDED_JSON_WRAPPERS
    )
    return F.ifnull(
        F.when(raw_value.startswith('{"$'), F.coalesce(*unwrapped)), raw_value
    ).try_cast(data_type)


def documents_to_rows(
    parsed_df: DataFrame,
    schema: str,
    paths: Mapping[str, str],
    condition: str | None = None,
) -> DataFrame:
    """Flatten valid documents into ``schema``. ``paths`` maps columns to field paths, defaulting to the column name.

    The SQL filter ``condition`` can reference these columns or any other field, e.g.
    ``document:quality.checked::boolean``.
    """
    target_schema = StructType.fromDDL(schema)
    columns = (
        document_field(paths.get(c.name, c.name), c.dataType).alias(c.name)
        for c in target_schema
    )
    valid_df = parsed_df.filter("document IS NOT NULL").select("document", *columns)
    return (valid_df.filter(condition) if condition else valid_df).select(
        *target_schema.names
    )


@dataclass(frozen=True)
class DocumentSource(Source):
    """A source for semi-structured JSON files that skips malformed lines. See :func:`documents_to_rows`."""

    path: str
    paths: Mapping[str, str] = field(default_factory=dict)
    condition: str | None = None

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return documents_to_rows(
            parse_documents(read_lines(spark, self.path)),
            schema,
            self.paths,
            self.condition,
        )

    def stream(
        self, spark: SparkSession, schema: str, files_per_batch: int | None
    ) -> DataFrame:
        lines_df = FileSource(self.path, "text").stream(
            spark, _LINES_SCHEMA, files_per_batch
        )
        return documents_to_rows(
            parse_documents(lines_df), schema, self.paths, self.condition
        )

    def broken(self, spark: SparkSession) -> DataFrame:
        """Return the raw ``text`` of malformed lines."""
        return (
            parse_documents(read_lines(spark, self.path))
            .filter("document IS NULL")
            .select("text")
        )

    def identity(self, spark: SparkSession) -> str:
        return repr(
            [
                RecordFolder(spark, self.path).path,
                sorted(self.paths.items()),
                self.condition,
            ]
        )
