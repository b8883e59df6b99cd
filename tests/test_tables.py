"""Tests for atomic table writes and job run records."""

import logging
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from heliovane.runs import JobRun, read_run_records
from heliovane.session import RowCounter, materialize, get_shared_dir
from heliovane.sources.folders import RecordFolder, record_name
from heliovane.sources.tables import BatchId, Table
from tests.support import at, make_df

MAY_1, MAY_2, MAY_3 = (date(2025, 5, day) for day in (1, 2, 3))


def ids(table, days=None):
    return sorted(row.id for row in table.read(days).collect())


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_data_round_trips_in_each_format(spark, tmp_path, fmt):
    texts = [" padded ", "", None, 'a,"b"\\', "two\nlines", "汇总"]
    rows = [
        (n, text, at(minutes=n / 7), n / 3 or None, MAY_1)
        for n, text in enumerate(texts)
    ]
    table = Table(spark, str(tmp_path / "odd [name]"), fmt)
    table.replace(
        make_df(
            spark, rows, "id INT, text STRING, time TIMESTAMP_NTZ, x DOUBLE, day DATE"
        )
    )
    assert sorted(table.read().collect()) == rows


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(0, 100, 1, 4).selectExpr(
                "IF(id = 99, raise_error('lost'), id) AS id"
            )
        )
    assert ids(table) == [0, 1, 2]
    table.replace(table.read().filter("id > 0"))
    assert ids(table) == [1, 2]


def test_append_matches_columns_by_name_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    assert table.append(spark.sql("SELECT 1 AS id, 'a' AS left"), BatchId("first"))
    assert table.append(spark.sql("SELECT 'b' AS right, 2 AS id"), BatchId("second"))
    assert not table.append(spark.sql("SELECT 3 AS id"), BatchId("first"))
    assert sorted(table.read().collect()) == [(1, "a", None), (2, None, "b")]
    with pytest.raises(TypeError, match="id is stored as int"):
        table.append(spark.sql("SELECT 'three' AS id"))


def test_replace_days_does_not_rewrite_other_partitions(spark, tmp_path):
    def make_daily_df(*rows):
        return make_df(spark, rows, "id INT, day DATE")

    table = Table(spark, str(tmp_path), partition_by="day").create(
        make_daily_df().schema
    )
    assert ids(table) == []
    table.replace_days(
        make_daily_df((1, MAY_1), (2, MAY_2), (3, MAY_3)), [MAY_1, MAY_2, MAY_3]
    )
    original_files = table.read([MAY_3]).inputFiles()
    table.replace_days(make_daily_df((4, MAY_1)), [MAY_1, MAY_2])
    assert (ids(table), ids(table, [MAY_1, MAY_2])) == ([3, 4], [4])
    assert table.read([MAY_3]).inputFiles() == original_files


def test_job_run_records_status_metrics_and_parameters(spark, tmp_path, caplog):
    with JobRun(spark, "fine", str(tmp_path), mode="train") as run:
        run.report(rows=3)
        run.report_errors("strays", spark.range(7))
    with pytest.raises(KeyError), JobRun(spark, "broken", str(tmp_path), day=MAY_1):
        raise KeyError("gone")
    succeeded, failed = read_run_records(spark, str(tmp_path))
    assert (succeeded["status"], succeeded["figures"]) == (
        "succeeded",
        {"rows": 3, "strays": 7},
    )
    assert (failed["status"], failed["error"]) == ("failed", "KeyError('gone')")
    assert (succeeded["parameters"], failed["parameters"]) == (
        {"mode": "train"},
        {"day": "2025-05-01"},
    )
    assert (
        sum(
            record.name == "heliovane" and record.levelno == logging.ERROR
            for record in caplog.records
        )
        == 2
    )


def test_row_counter_returns_zero_for_empty_dataframe(spark):
    counter = RowCounter(rows="true")
    materialize(counter.watch(spark.range(9).filter("sqrt(id) > 9")).hint("rebalance"))
    assert counter.counts() == {"rows": 0}


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert get_shared_dir(spark).startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_replace_does_not_commit_when_validation_fails(spark, tmp_path):
    def fail_validation(df):
        raise ValueError(f"{df.count()} rows")

    table = Table(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="2 rows"):
        table.replace(spark.range(2), check=fail_validation)
    assert table.read().count() == 1


def test_numbered_record_returns_latest_after_each_write(spark, tmp_path):
    folder = RecordFolder(spark, str(tmp_path))
    assert folder.numbered_record() is None
    for number in range(1, 20):
        folder.add_record(record_name(number), {"number": number})
        assert folder.numbered_record() == {"number": number}
