"""Tests for semi-structured document ingestion and atomic record store writes.

All documents in this module, valid or malformed, are synthetic test data.
"""

import json
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from heliovane.plans.market import market_series_load
from heliovane.plans.migration import weather_document_load
from heliovane.plans.publishing import warehouse_submission
from heliovane.runs import read_run_records
from heliovane.sources.documents import DocumentSource
from heliovane.sources.inputs import Inputs
from heliovane.sources.record_store import RecordStoreWriter, RecordStore
from heliovane.sources.tables import Table
from tests.support import assert_same_rows, at, run_reference_sql


def document(number, code, measures=None, **extra_fields):
    timestamps = {
        "date_time": "2025-05-01 00:00:00",
        "version": {"$date": "2025-05-01T01:00"},
    }
    fields = {
        "_id": number,
        "station_code": code,
        **timestamps,
        "measures": measures,
        **extra_fields,
    }
    return json.dumps(fields, ensure_ascii=False)


def load(spark, folder, lines, **options):
    (path := folder / f"export-{len(list(folder.iterdir()))}.json").write_text(
        "\n".join(lines), encoding="utf-8"
    )
    weather_df = weather_document_load(
        spark, "nowhere", documents=str(path), out_dir=f"{folder}/out", **options
    )
    return {row.station_code: row for row in weather_df.collect()}, read_run_records(
        spark, f"{folder}/out"
    )[-1]["figures"]


def test_parses_mixed_type_fields_and_quarantines_invalid_documents(spark, tmp_path):
    humidities = [
        0.1 + 0.2,
        "1e-300",
        {"$numberDecimal": "55.5"},
        {"$numberLong": "7"},
        12,
    ]
    humidities += [
        None,
        "[]",
        [],
        True,
        "NaN",
        -999,
        {"$numberDouble": "Infinity"},
        {"value": 3},
    ]
    valid = [
        document(n, f"{n:02}", {"humidity": value, "new": [1]}, extra={"a": 1})
        for n, value in enumerate(humidities)
    ]
    valid += [
        document(
            20,
            77,
            "none",
            city=" 风\n城 ",
            version_diff="2",
            update_time="2025-05-01 02:00:00.000007",
        )
    ]
    malformed = [
        valid[0][:-1],
        valid[0] + " x",
        f"{valid[0]},{valid[1]}",
        "[1]",
        "null",
        '{"a": 1, "a": 2}',
    ]
    rows, metrics = load(spark, tmp_path, [*valid, "", *malformed, document(30, None)])

    assert [rows[f"{n:02}"].humidity for n in range(13)] == [
        0.1 + 0.2,
        1e-300,
        55.5,
        7,
        12,
        *[None] * 8,
    ]
    assert rows["77"][1:7] == (
        at(),
        at(1),
        2,
        at(2).replace(microsecond=7),
        None,
        " 风\n城 ",
    )
    assert metrics == {
        "documents_read": 21,
        "documents_selected": 14,
        "broken_documents": 7,
        "rows_loaded": 14,
    }
    expected = [
        *(("invalid JSON", line) for line in malformed),
        ("no valid station_code", document(30, None)),
    ]
    assert sorted(
        Table(spark, f"{tmp_path}/out/broken_documents").read().collect()
    ) == sorted(expected)


def test_upsert_keeps_latest_revision_and_is_idempotent(spark, tmp_path):
    noon = {"update_time": "2025-05-01 12:00:00"}
    first_batch = [
        document(9, "a", city="old"),
        document(2, "a", city="wins", **noon),
        document(1, "a", city="tie", **noon),
    ]
    first_batch += [document(3, "b", {"humidity": 5}, city="first")] * 2
    rows, metrics = load(spark, tmp_path, first_batch)
    assert (rows["a"].city, rows["b"].city, metrics["rows_loaded"]) == (
        "wins",
        "first",
        2,
    )

    paths_before = set(tmp_path.glob("out/warehouse_weather/**"))
    assert load(spark, tmp_path, first_batch) == (rows, {**metrics, "rows_loaded": 0})
    assert set(tmp_path.glob("out/warehouse_weather/**")) == paths_before

    rows, metrics = load(
        spark,
        tmp_path,
        [document(50, "a", city="stale"), document(4, "b", city="revised")],
    )
    assert (
        rows["a"].city,
        rows["b"].city,
        rows["b"].humidity,
        metrics["rows_loaded"],
    ) == ("wins", "revised", None, 1)


def test_filter_and_projection_support_nested_fields(spark, tmp_path):
    lines = [
        document(
            n,
            str(n),
            {"humidity": str(10 * n), "cloudcover": n},
            place={"city": "c", "checked": n != 4},
        )
        for n in range(5)
    ]
    condition = "humidity > 15 AND document:place.checked::boolean"
    rows, _ = load(
        spark,
        tmp_path,
        lines,
        condition=condition,
        fields=["measures.cloudcover", "place.city"],
    )
    assert sorted(
        (row.cloudcover, row.humidity, row.city) for row in rows.values()
    ) == [(2, None, "c"), (3, None, "c")]
    with pytest.raises(ValueError, match="measures.fog"):
        load(spark, tmp_path, lines, fields=["measures.fog"])


def test_reads_input_table_from_semi_structured_documents(
    spark, awkward, awkward_rows, tmp_path
):
    def to_json_line(row):
        value = (
            {"$numberDecimal": str(row["value"])}
            if isinstance(row.get("value"), Decimal)
            else "[]"
        )
        return json.dumps(
            {**row, "value": "elsewhere", "reading": {"mw": value}}, default=str
        )

    (path := tmp_path / "market.json").write_text(
        "\n".join([*map(to_json_line, awkward_rows["market_rows"]), '{"cut'])
    )
    inputs = Inputs(
        spark,
        "nowhere",
        {"market_rows": DocumentSource(str(path), {"value": "reading.mw"})},
    )
    series_df = market_series_load(spark, inputs, out_dir=str(tmp_path))
    assert_same_rows(
        series_df.toArrow(), run_reference_sql("market_series_load", awkward)
    )
    assert read_run_records(spark, str(tmp_path))[0]["figures"]["broken_documents"] == 1


def test_append_leaves_table_unchanged_on_task_failure(spark, tmp_path):
    store = RecordStore(str(tmp_path))
    store.append(spark.sql("SELECT 'x' AS other, 1 AS id"))
    failing_df = spark.range(0, 100_000, numPartitions=4).select(
        F.expr("IF(id = 99999, raise_error('lost'), id) AS id")
    )
    with pytest.raises(PySparkException, match="lost"):
        store.append(failing_df)
    assert store.read(spark, "id LONG, absent STRING, other STRING").collect() == [
        (1, None, "x")
    ]


def test_only_committed_task_attempt_is_visible(spark, tmp_path):
    def generate_batches(*, fail=False):
        yield pa.record_batch({"line": [b'{"id": 1}\n', b'{"id": 2}\n']})
        if fail:
            raise ConnectionError

    store, writer, aborted_writer = RecordStore(str(tmp_path)), *(
        RecordStoreWriter(f"file:{tmp_path}") for _ in range(2)
    )
    with pytest.raises(ConnectionError):
        writer.write(generate_batches(fail=True))
    speculative = writer.write(generate_batches())
    accepted = writer.write(generate_batches())
    assert speculative != accepted and store.read(spark, "id LONG").count() == 0
    writer.commit([accepted])
    aborted_writer.abort([aborted_writer.write(generate_batches()), None])
    assert (
        store.read(spark, "id LONG").collect() == [(1,), (2,)]
        and len(list(tmp_path.glob("load-*"))) == 1
    )


def test_warehouse_submission_to_record_store_is_idempotent(spark, awkward, tmp_path):
    sink = RecordStore(str(tmp_path))
    schemas = {
        warehouse_submission(spark, awkward, sink=sink).schema.toNullable().toDDL()
        for _ in range(2)
    }
    assert_same_rows(
        sink.read(spark, *schemas).toArrow(),
        run_reference_sql("warehouse_submission", awkward),
    )


def test_stored_records_are_smaller_than_raw_json(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 2).toDF("shortwave_radiation_instant")
    store = RecordStore(str(tmp_path))
    store.append(df)
    assert (
        store.read(spark, df.schema.toDDL()).orderBy(*df.columns).collect()
        == df.collect()
    )
    assert sum(file.stat().st_size for file in tmp_path.glob("load-*/*")) < 20_000 * 10
