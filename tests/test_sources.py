"""Tests that jobs produce the same results regardless of input source or storage format."""

import pytest
from pyspark.sql import functions as F

from heliovane.plans import publishing
from heliovane.plans.market import latest_capacity, market_series_load
from heliovane.plans.storage import (
    bucket_inventory,
    warehouse_window_extract,
    weather_file_load,
)
from heliovane.sources.inputs import Inputs
from heliovane.sources.objects import ObjectTree
from heliovane.sources.readers import (
    ConnectorSource,
    FileSource,
    SchemaMismatchError,
    warehouse_table,
)
from heliovane.streaming.weather import weather_file_stream
from tests.support import assert_same_rows, at, run_reference_sql, write_objects


def test_loads_market_documents_from_json(spark, awkward, tmp_path):
    Inputs(spark, awkward).read("market_rows").write.json(
        path := str(tmp_path / "documents")
    )
    inputs = Inputs(spark, str(tmp_path), {"market_rows": FileSource(path, "json")})
    assert_same_rows(
        market_series_load(spark, inputs).toArrow(),
        run_reference_sql("market_series_load", awkward),
    )


def test_csv_columns_are_matched_by_name(spark, awkward, tmp_path):
    capacity_df = Inputs(spark, awkward).read("monthly_capacity")
    capacity_df.select(*reversed(capacity_df.columns)).write.csv(
        path := str(tmp_path / "csv"), header=True
    )
    inputs = Inputs(spark, str(tmp_path), {"monthly_capacity": FileSource(path, "csv")})
    assert_same_rows(
        latest_capacity(spark, inputs).toArrow(),
        run_reference_sql("latest_capacity", awkward),
    )


def test_loads_bucket_objects_from_local_directory(
    spark, awkward, awkward_rows, tmp_path
):
    bucket_dir = write_objects(tmp_path / "a bucket", awkward_rows["bucket_objects"])
    inputs = Inputs(spark, str(tmp_path), {"bucket_objects": ObjectTree(bucket_dir)})
    assert_same_rows(
        bucket_inventory(spark, inputs).toArrow(),
        run_reference_sql("bucket_inventory", awkward),
    )
    assert_same_rows(
        weather_file_load(spark, inputs).toArrow(),
        run_reference_sql("weather_file_load", awkward),
    )
    assert_same_rows(
        weather_file_stream(spark, inputs).toArrow(),
        run_reference_sql("weather_file_stream", awkward),
    )


def test_inventory_includes_hidden_temporary_and_empty_files(spark, tmp_path):
    keys = [
        "a.csv",
        "p/_b.csv",
        "p/.c.csv.tmp",
        "p/d.csv._COPYING_",
        "_staging/.deep/e [1].csv",
        "p/empty.csv",
    ]
    files = [
        {"object_key": key, "modified_time": at(n), "content": "x" * (5 - n)}
        for n, key in enumerate(keys)
    ]
    inputs = Inputs(
        spark, "nowhere", {"bucket_objects": ObjectTree(write_objects(tmp_path, files))}
    )
    inventory = (
        bucket_inventory(spark, inputs)
        .select("modified_time", "object_key", "size_bytes")
        .collect()
    )
    assert sorted(inventory) == [(at(n), key, 5 - n) for n, key in enumerate(keys)]


def test_inventory_filters_keys_and_raises_when_none_match(spark, awkward):
    inventory_df = bucket_inventory(
        spark, awkward, prefix="power/", key_pattern=r"/[ab]\."
    )
    assert sorted(row.file_name for row in inventory_df.collect()) == ["a.csv", "b.csv"]
    with pytest.raises(FileNotFoundError, match="tide/"):
        bucket_inventory(spark, awkward, prefix="tide/")


def test_warehouse_extract_reads_from_connector(spark, awkward, tmp_path):
    source = ConnectorSource("orc", "stations", {"path": str(tmp_path / "stations")})
    stations_df = Inputs(spark, awkward).read("station_forecasts")
    source.append(
        stations_df.withColumn("version_diff", F.expr("bigint(version_diff)"))
    )
    extract_df = warehouse_window_extract(
        spark, Inputs(spark, awkward, {"station_forecasts": source})
    )
    assert_same_rows(
        extract_df.toArrow(), run_reference_sql("warehouse_window_extract", awkward)
    )


@pytest.mark.parametrize(
    "job", [publishing.warehouse_submission, publishing.chart_upload]
)
def test_upload_appends_only_missing_rows_to_partially_written_sink(
    spark, awkward, tmp_path, job
):
    sink = ConnectorSource("parquet", "sink", {"path": str(tmp_path / "sink")})
    sink.append(job(spark, awkward).filter("province = 'Brief'"))
    job(spark, awkward, sink=sink)
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "sink")).toArrow(),
        run_reference_sql(job.__name__, awkward),
    )


def test_rejects_source_with_schema_mismatch(spark, awkward, tmp_path):
    stations_df = Inputs(spark, awkward).read("station_forecasts")
    stations_df.drop("humidity").withColumn("version", F.lit("v1")).write.parquet(
        path := str(tmp_path / "stations")
    )
    with pytest.raises(
        SchemaMismatchError,
        match="version is string, not timestamp_ntz; humidity is absent",
    ):
        warehouse_window_extract(
            spark, Inputs(spark, awkward, {"station_forecasts": FileSource(path)})
        )


def test_jdbc_source_partitions_reads_and_omits_secrets_from_repr():
    # The URL and password are dummy test values.
    source = warehouse_table(
        "jdbc:mysql://warehouse.invalid/weather",
        "stations",
        {"password": "made-up"},
        split=("ingest_id", 0, 10**9),
    )
    assert source.fmt == "jdbc"
    expected = {
        "dbtable": "stations",
        "partitionColumn": "ingest_id",
        "numPartitions": "64",
    }
    assert expected.items() <= source.options.items()
    assert "made-up" not in repr(source)


def test_jdbc_fingerprints_differ_by_url_and_large_tables_require_partitioning(spark):
    # The URLs are dummy test values.
    east, west = (
        warehouse_table(f"jdbc:mysql://{host}.invalid/weather", "t")
        for host in ("east", "west")
    )
    assert (
        len(
            {
                Inputs(spark, "anywhere", {"sites": source}).fingerprint("sites")
                for source in (east, west)
            }
        )
        == 2
    )
    with pytest.raises(ValueError, match="split"):
        Inputs(spark, "anywhere", {"station_forecasts": east})


def test_rejects_unknown_tables(spark):
    with pytest.raises(ValueError, match="tides"):
        Inputs(spark, "anywhere", {"tides": FileSource("elsewhere")})
