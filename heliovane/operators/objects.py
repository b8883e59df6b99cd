"""List object store files and parse CSV feeds into DataFrames.

Feed files each have their own header, are unquoted, and are often truncated. Spark's CSV reader applies one schema
to all files and cannot report a malformed line's number, so lines are split and cast with column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliovane.functions import clock
from heliovane.functions.numbers import parse_number
from heliovane.operators.gaps import normalize_missing
from heliovane.sources.schemas import CORE_MEASURES, PREDICTIONS


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed definition: its object key prefix, columns by type and required columns."""

    prefix: str
    texts: Sequence[str]
    times: Sequence[str]
    numbers: Sequence[str]
    required: Sequence[str]

    def owns(self) -> Column:
        """Check whether an object is a completed file of this feed, based on its prefix and ``.csv`` suffix."""
        return F.col("object_key").startswith(self.prefix) & F.col(
            "object_key"
        ).endswith(".csv")


WEATHER_FEED = CsvFeed(
    prefix="weather/",
    texts=("station_code", "province", "city"),
    times=("date_time", "version", "update_time"),
    numbers=CORE_MEASURES,
    required=("station_code", "date_time", "version"),
)
POWER_FEED = CsvFeed(
    prefix="power/",
    texts=("province",),
    times=("date_time", "version"),
    numbers=PREDICTIONS,
    required=("province", "date_time", "version"),
)


def list_objects(objects: DataFrame) -> DataFrame:
    """List each object with its parsed key (``product/yyyyMMddHH/name``), its size and whether it is loadable."""
    folder = F.when(F.size("_parts") >= 3, F.get("_parts", 1))
    issue_time_str = F.regexp_replace(
        folder, r"^([0-9]{4})([0-9]{2})([0-9]{2})([0-9]{2})\z", "$1-$2-$3 $4:00:00"
    )
    # Filesystem sources provide size metadata, which avoids reading file contents.
    length = (
        F.col("size_bytes")
        if "size_bytes" in objects.columns
        else F.octet_length("content")
    )
    size = F.coalesce(length, F.lit(0)).cast("bigint")
    return objects.withColumn("_parts", F.split("object_key", "/")).select(
        "object_key",
        F.expr("IF(size(_parts) > 1, _parts[0], NULL) AS product"),
        F.when(F.length(folder) == 10, clock.parse_timestamp(issue_time_str)).alias(
            "issue_time"
        ),
        F.element_at("_parts", -1).alias("file_name"),
        size.alias("size_bytes"),
        "modified_time",
        (F.col("object_key").endswith(".csv") & (size > 0)).alias("loadable"),
    )


def empty_files(chunks: DataFrame) -> DataFrame:
    """Return the files that have no data lines after the header."""
    has_lines = F.bool_or(F.col("content").rlike(r"\n(?!\r?\n|\z)")).alias("has_lines")
    return (
        chunks.groupBy("object_key", "modified_time")
        .agg(has_lines)
        .filter("has_lines IS NOT TRUE")
        .drop("has_lines")
    )


def parse_lines(chunks: DataFrame, feed: CsvFeed) -> DataFrame:
    """Parse a feed's file chunks into one typed row per non-empty data line.

    A chunk's ``content`` is the file header followed by a range of lines; ``lines_skipped`` is that range's offset.
    The output has the feed's columns, ``line_number`` (the header is 1) and a ``has_<column>`` flag per numeric
    column to distinguish a missing column from an empty field. Invalid lines also have ``problem`` and the raw ``line``.
    """
    columns = (*feed.texts, *feed.times, *feed.numbers)
    header = F.split(F.regexp_extract("content", r"^\uFEFF?([^\n]*?)\r?\n", 1), ",")
    files = chunks.withColumn("_header", header)
    files = files.selectExpr(
        "object_key",
        "modified_time",
        "lines_skipped",
        "content",
        "size(_header) AS _width",
        *(
            f"int(array_position(_header, '{name}')) - 1 AS `{name}__at`"
            for name in columns
        ),
    )
    lines = files.select(
        "*", F.posexplode(F.split("content", "\r?\n")).alias("_index", "line")
    )
    # Parsing fields costs far more than splitting a file, so rebalance a large file's lines across partitions first.
    rebalanced = (
        lines.drop("content").filter("_index > 0 AND line != ''").hint("rebalance")
    )
    fields = rebalanced.withColumn("_fields", F.split("line", ","))
    raw = fields.selectExpr(
        "*",
        *(f"nullif(get(_fields, `{name}__at`), '') AS `{name}`" for name in columns),
    )
    typed = raw.withColumns(
        {
            **{name: clock.parse_timestamp(F.col(name)) for name in feed.times},
            **{name: parse_number(F.col(name)) for name in feed.numbers},
        }
    )
    checks = " ".join(
        f"WHEN `{name}` IS NULL THEN 'no valid {name}'" for name in feed.required
    )
    validated = typed.withColumn(
        "problem",
        F.expr(f"CASE WHEN size(_fields) != _width THEN 'field count' {checks} END"),
    )
    return normalize_missing(validated, feed.numbers).selectExpr(
        "object_key",
        "modified_time",
        "int(lines_skipped + _index + 1) AS line_number",
        *columns,
        *(f"`{name}__at` >= 0 AS `has_{name}`" for name in feed.numbers),
        "problem",
        "IF(problem IS NULL, NULL, line) AS line",
    )


def filter_valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return parsed.filter("problem IS NULL").drop("problem", "line")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that failed validation, in the quarantine schema."""
    return parsed.filter("problem IS NOT NULL").select(
        "object_key", "line_number", "problem", "line"
    )


def exclude_ingested_files(df: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return the rows whose ``object_key`` is not in ``ingested``."""
    return df.join(ingested.select("object_key").distinct(), "object_key", "left_anti")
