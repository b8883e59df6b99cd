"""Migrate weather documents from a document store to the warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliovane.operators.gaps import normalize_missing
from heliovane.operators.versions import REVISION_ORDER, latest_revision
from heliovane.runs import JobRun
from heliovane.session import RowCounter, materialize
from heliovane.sources.documents import document_field, parse_documents, read_lines
from heliovane.sources.inputs import Data, Inputs
from heliovane.sources.readers import Sink
from heliovane.sources.record_store import RecordStore
from heliovane.sources.schemas import EXTENDED_MEASURES, SCHEMAS

WEATHER_KEY = ("station_code", "date_time", "version")
# Document paths for columns that do not map to a top-level field of the same name.
WEATHER_PATHS = {
    "ingest_id": "_id",
    **{name: f"measures.{name}" for name in EXTENDED_MEASURES},
}
_WEATHER_SCHEMA = SCHEMAS["extended_forecasts"]


def weather_document_load(
    spark: SparkSession,
    data: Data,
    *,
    documents: str | DataFrame | None = None,
    condition: str | None = None,
    fields: Sequence[str] | None = None,
    sink: Sink | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load semi-structured JSON weather documents into the keyed warehouse table, then read back and return the table.

    ``documents`` is a path to JSON Lines files (by default ``weather_documents`` in the input folder) or a DataFrame
    with the lines in a ``value`` column. Only documents matching the SQL ``condition`` are loaded; it can reference
    table columns or any document field, e.g. ``document:quality.checked::boolean``. ``fields`` lists the dotted paths
    to load in addition to the key, each into the column named after its last segment. Malformed documents and those
    with an incomplete key are quarantined in ``broken_documents``.

    The result has the latest revision per station, timestamp and issue. Only rows that are new or supersede a stored
    revision are appended, so the load is idempotent. The default ``sink`` is the ``warehouse_weather`` record store,
    which commits each load atomically.
    """
    with JobRun(
        spark, "weather_document_load", out_dir, condition=condition, fields=fields
    ) as run:
        if not isinstance(documents, DataFrame):
            documents = read_lines(
                spark, documents or f"{Inputs.of(spark, data).folder}/weather_documents"
            )
        sink = sink or RecordStore(f"{run.out_dir}/warehouse_weather")
        read_counter = RowCounter(documents_read="true", documents_selected="selected")
        write_counter = RowCounter(rows_loaded="true")
        classified_df = materialize(
            read_counter.watch(
                _classify_documents(parse_documents(documents), condition, fields)
            )
        )
        run.report(**read_counter.counts())
        run.set_aside(
            "broken_documents",
            classified_df.filter("problem IS NOT NULL").select("problem", "text"),
        )

        existing_df = sink.read(spark, _WEATHER_SCHEMA).withColumn(
            "is_stored", F.lit(True)
        )
        incoming_df = (
            classified_df.filter("selected")
            .withColumn("is_stored", F.lit(False))
            .select(*existing_df.columns)
        )
        latest_df = latest_revision(
            incoming_df.unionByName(existing_df),
            WEATHER_KEY,
            (*REVISION_ORDER, "is_stored"),
        )
        sink.append(
            write_counter.watch(latest_df.filter("NOT is_stored").drop("is_stored"))
        )
        run.report(**write_counter.counts())
        return latest_revision(sink.read(spark, _WEATHER_SCHEMA), WEATHER_KEY).drop(
            "ingest_id"
        )


def _classify_documents(
    parsed_df: DataFrame, condition: str | None, fields: Sequence[str] | None
) -> DataFrame:
    """Extract each document's columns and add a ``selected`` flag, plus ``problem`` and raw ``text`` if it is invalid."""
    schema = StructType.fromDDL(_WEATHER_SCHEMA)
    requested_paths = {path.rpartition(".")[2]: path for path in fields or ()}
    if unknown_paths := [
        path
        for name, path in requested_paths.items()
        if name not in (*schema.names, "_id")
    ]:
        raise ValueError(f"The warehouse table has no column for {unknown_paths}.")
    paths = WEATHER_PATHS | requested_paths
    included_cols = (
        schema.names
        if fields is None
        else (*WEATHER_KEY, *REVISION_ORDER, *requested_paths)
    )
    columns = {
        field.name: document_field(paths.get(field.name, field.name), field.dataType)
        for field in schema
    }
    null_key_checks = " ".join(
        f"WHEN {name} IS NULL THEN 'no valid {name}'" for name in WEATHER_KEY
    )
    df = normalize_missing(parsed_df.withColumns(columns), EXTENDED_MEASURES)
    return df.withColumn(
        "problem",
        F.expr(f"CASE WHEN document IS NULL THEN 'invalid JSON' {null_key_checks} END"),
    ).select(
        *(
            F.when(F.lit(name in included_cols), F.col(name)).alias(name)
            for name in schema.names
        ),
        (F.isnull("problem") & F.expr(condition or "true")).alias("selected"),
        "problem",
        F.when(F.isnotnull("problem"), F.col("text")).alias("text"),
    )
