"""Tests for job side outputs, run metrics and idempotency."""

import json
from datetime import date, datetime

import numpy as np
import pytest
from heliovane.operators.mutations import Update
from heliovane.periods import Period
from heliovane.plans import evaluation, features, market, publishing, storage, weather
from heliovane.runs import read_run_records
from heliovane.sources.tables import Table
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    connect_duckdb,
    run_reference_sql,
    frame,
    write_inputs,
    write_objects,
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def figures(spark, out_dir):
    return [record["figures"] for record in read_run_records(spark, out_dir)]


def stored(spark, out_dir, table_name, fmt="parquet"):
    return Table(spark, f"{out_dir}/{table_name}", fmt).read()


@pytest.mark.parametrize(
    "job",
    [
        market.market_series_load,
        storage.weather_archive_append,
        storage.forecast_change_replay,
        publishing.warehouse_submission,
        publishing.warehouse_value_upload,
    ],
)
def test_job_is_idempotent(spark, awkward, out, job):
    job(spark, awkward, out_dir=out)
    assert_same_rows(
        job(spark, awkward, out_dir=out).toArrow(),
        run_reference_sql(job.__name__, awkward),
    )
    first_run, second_run = figures(spark, out)
    for metric in first_run.keys() & {
        "rows_written",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
    }:
        assert first_run[metric] > 0 and second_run[metric] == 0


def test_incremental_archive_appends_only_new_rows(
    spark, awkward, awkward_rows, tmp_path, out
):
    initial_rows = [
        row
        for row in awkward_rows["station_forecasts"]
        if row["version"] < datetime(2025, 4, 15)
    ]
    storage.weather_archive_append(
        spark,
        write_inputs(tmp_path / "in", station_forecasts=initial_rows),
        out_dir=out,
    )
    archived = storage.weather_archive_append(spark, awkward, out_dir=out)
    assert_same_rows(
        archived.toArrow(), run_reference_sql("weather_archive_append", awkward)
    )


def test_replay_metrics_reconcile_with_row_counts(spark, awkward, awkward_rows, out):
    n_rows = storage.forecast_change_replay(spark, awkward, out_dir=out).count()
    (counts,) = figures(spark, out)
    assert (
        n_rows
        == len(awkward_rows["power_forecasts"])
        + counts["rows_inserted"]
        - counts["rows_deleted"]
    )
    skipped_seqs = {
        change["seq"]
        for change in awkward_rows["forecast_changes"]
        if change["op"] == "UPSERT"
        or None in (change["province"], change["date_time"], change["version"])
    }
    assert {
        row.seq for row in stored(spark, out, "skipped_changes").collect()
    } == skipped_seqs
    assert counts["skipped_changes"] == len(skipped_seqs)


def test_initial_replay_writes_table_once(spark, awkward, tmp_path, out):
    storage.forecast_change_replay(spark, awkward, out_dir=out)
    assert len(list(tmp_path.glob("out/power_forecasts/write=*"))) == 1


def test_market_load_filters_by_date_range_and_quarantines_malformed_records(
    spark, awkward, out
):
    period = Period(date(2025, 5, 3), date(2025, 5, 4))
    loaded = frame(
        market.market_series_load(spark, awkward, out_dir=out, period=period)
    )
    assert datetime(2025, 5, 3) <= loaded.date_time.min() <= datetime(2025, 5, 3, 0, 30)
    assert (
        datetime(2025, 5, 4, 23, 30) <= loaded.date_time.max() <= datetime(2025, 5, 5)
    )
    ((n_provincial,),) = (
        connect_duckdb(awkward)
        .sql("SELECT count(*) FROM market_rows WHERE area = '汇总'")
        .fetchall()
    )
    n_malformed = n_provincial - len(run_reference_sql("market_points", awkward))
    assert figures(spark, out) == [{"unreadable_records": n_malformed}]
    assert stored(spark, out, "unreadable_records").count() == n_malformed > 0


@pytest.mark.parametrize(
    "job", [market.market_calendar_tags, features.province_feature_table]
)
def test_unknown_holidays_are_reported(spark, awkward, out, job):
    job(spark, awkward, out_dir=out)
    assert stored(spark, out, "unknown_holidays").collect() == [
        ("Labour_Day", date(2025, 5, 2))
    ]


def test_file_load_ingests_each_file_exactly_once(
    spark, awkward, awkward_rows, tmp_path, out
):
    files = sorted(
        awkward_rows["bucket_objects"],
        key=lambda row: row["object_key"] != "weather/2025050808/a.csv",
    )
    inputs = write_inputs(tmp_path / "in", bucket_objects=files[:1])
    storage.weather_file_load(spark, inputs, out_dir=out)
    add_parquet_file(tmp_path / "in", "bucket_objects", files[1:])
    storage.weather_file_load(spark, inputs, out_dir=out)
    loaded = storage.weather_file_load(spark, inputs, out_dir=out)
    assert_same_rows(loaded.toArrow(), run_reference_sql("weather_file_load", awkward))
    assert sorted(
        (row.line_number, row.problem)
        for row in stored(spark, out, "bad_lines").collect()
    ) == [
        (2, "no valid station_code"),
        (5, "no valid station_code"),
        (6, "no valid date_time"),
        (7, "no valid date_time"),
        (8, "field count"),
        (9, "no valid date_time"),
        (12, "field count"),
    ]
    assert list(tmp_path.glob("out/weather_lines/*/version_date=2025-05-08"))


def test_csv_upsert_supports_custom_source_and_target(
    spark, awkward, awkward_rows, tmp_path, out
):
    csv_folder = (
        write_objects(tmp_path / "bucket", awkward_rows["bucket_objects"]) + "/power"
    )
    options = {
        "out_dir": out,
        "csv_folder": csv_folder,
        "target": str(tmp_path / "store"),
    }
    expected = run_reference_sql("forecast_csv_upsert", awkward)
    assert_same_rows(
        storage.forecast_csv_upsert(spark, awkward, **options).toArrow(), expected
    )
    rerun_result = storage.forecast_csv_upsert(spark, awkward, **options)
    assert_same_rows(
        rerun_result.drop("status").toArrow(), expected.drop_columns("status")
    )
    assert (
        figures(spark, out)
        == [{"applied_lines": 5, "skipped_lines": 2, "empty_files": 1}] * 2
    )


def test_maintenance_jobs_run_sequentially_on_same_table(spark, awkward, out):
    n_rows = storage.forecast_change_replay(spark, awkward, out_dir=out).count()
    assert (
        storage.forecast_bulk_update(spark, awkward, out_dir=out).count() == n_rows + 1
    )
    assert [update["inserted"] for update in figures(spark, out)[-1]["updates"]] == [
        0,
        1,
    ]
    summary = frame(
        storage.forecast_retention_delete(
            spark, awkward, out_dir=out, condition="province = 'Fresh'"
        )
    )
    assert (
        summary.n_deleted.sum() > 0
        and summary.n_deleted.sum() + summary.n_remaining.sum() == n_rows + 1
    )
    rerun_summary = frame(
        storage.forecast_retention_delete(
            spark, awkward, out_dir=out, condition="province = 'Fresh'"
        )
    )
    assert rerun_summary.n_deleted.sum() == 0


def test_repeated_replay_is_noop_after_writes_by_other_jobs(spark, awkward, out):
    storage.forecast_change_replay(spark, awkward, out_dir=out)
    storage.forecast_bulk_update(
        spark, awkward, out_dir=out, updates=[Update({}, {"new_energy_wind_pred": 7.0})]
    )
    storage.forecast_csv_upsert(spark, awkward, out_dir=out)
    storage.forecast_retention_delete(
        spark, awkward, out_dir=out, condition="minute(date_time) < 30"
    )
    before = stored(spark, out, "power_forecasts").toArrow()
    storage.forecast_change_replay(spark, awkward, out_dir=out)
    assert_same_rows(stored(spark, out, "power_forecasts").toArrow(), before)
    assert [
        figures(spark, out)[-1][f"rows_{effect}"]
        for effect in ("inserted", "updated", "deleted")
    ] == [0, 0, 0]


def test_upsert_rewrites_only_affected_date_partition(spark, awkward, tmp_path, out):
    storage.forecast_change_replay(spark, awkward, out_dir=out)
    paths_before = set(Table(spark, f"{out}/power_forecasts").paths())
    csv_template = "province,date_time,version,new_energy_wind_pred\nNew,{} 12:00:00,2025-05-01 08:00:00,5\n"
    day = max(path.rpartition("=")[2] for path in paths_before)
    objects = [
        {
            "object_key": "a.csv",
            "modified_time": datetime(2025, 5, 1),
            "content": csv_template.format(day),
        }
    ]
    storage.forecast_csv_upsert(
        spark, awkward, out_dir=out, csv_folder=write_objects(tmp_path / "csv", objects)
    )
    changed_paths = paths_before ^ set(Table(spark, f"{out}/power_forecasts").paths())
    assert len(paths_before) > 2 and [
        path.rpartition("=")[2] for path in changed_paths
    ] == [day, day]


def test_long_term_submission_contains_long_term_forecast(
    spark, awkward, tmp_path, out
):
    options = {"out_dir": out, "model_dir": str(tmp_path / "models")}
    submission = publishing.warehouse_submission(
        spark, awkward, task="ten_days", **options
    )
    assert submission.select(
        "task_name", "comment", "version_diff"
    ).distinct().collect() == [("ten_days", None, None)]
    assert {
        row["count"]
        for row in submission.groupBy("province", "data_version").count().collect()
    } == {96}
    with pytest.raises(ValueError, match="Unknown task"):
        publishing.own_forecast_submission(
            spark, awkward, tasks=["year", "ten_days"], **options
        )
    statuses = {
        record["job"]: record["status"] for record in read_run_records(spark, out)
    }
    assert statuses == {
        "own_forecast_submission": "failed",
        "submit_year": "failed",
        "submit_ten_days": "succeeded",
    }
    assert stored(spark, out, "longterm_submissions").count() == submission.count()


def test_chart_documents_are_json_lines(spark, awkward, tmp_path, out):
    documents = publishing.chart_upload(
        spark, awkward, out_dir=out, model_time="20250101-000000"
    )
    lines = "".join(
        path.read_text() for path in tmp_path.glob("out/chart_documents/write=*/*.json")
    ).splitlines()
    assert len(lines) == documents.count()
    assert all(list(json.loads(line)) == documents.columns for line in lines)


def test_only_complete_columns_are_written(spark, awkward, out):
    report = frame(weather.complete_weather_columns(spark, awkward, out_dir=out)).query(
        "kept"
    )
    written_counts = (
        frame(stored(spark, out, "complete_weather"))
        .groupby(["province", "city", "measure"])
        .value.count()
    )
    assert (
        written_counts.to_dict()
        == report.set_index(["province", "city", "measure"]).n_rows.to_dict()
        != {}
    )


def test_backtest_rows_are_exported_as_csv_and_json(spark, awkward, out):
    evaluation.rolling_backtest(spark, awkward, out_dir=out)
    for fmt in ("csv", "json"):
        exported = stored(spark, out, f"backtest_{fmt}", fmt).toArrow()
        assert_same_rows(
            exported,
            run_reference_sql("backtest_rows", awkward).select(exported.column_names),
        )
