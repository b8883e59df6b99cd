"""A stream ends at the batch result, however its input is split and wherever it is stopped."""

from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from heliovane.runs import read_run_records
from heliovane.sources.tables import Table
from heliovane.streaming.forecasts import forecast_change_stream
from heliovane.streaming.market import market_fault_stream, market_revision_stream
from heliovane.streaming.weather import (
    site_weather_stream,
    station_coverage_stream,
    weather_file_stream,
)
from tests.support import (
    add_parquet_file,
    assert_same_rows,
    at,
    run_reference_sql,
    run_together,
    write_inputs,
)

SOURCE_TABLE_BY_STREAM = {
    weather_file_stream: "bucket_objects",
    market_revision_stream: "market_rows",
    market_fault_stream: "market_rows",
    site_weather_stream: "station_forecasts",
    forecast_change_stream: "forecast_changes",
}


@pytest.fixture(scope="module")
def interrupted(spark, awkward_rows, tmp_path_factory):
    """Each stream's table after three batches, with a crash right after the second batch's first table was stored."""
    crashed = set()
    replace_days = Table.replace_days

    def replace_then_crash(table, df, days, batch=None):
        written = replace_days(table, df, days, batch)
        if batch and batch.number == 1 and batch.writer not in crashed:
            crashed.add(batch.writer)
            raise RuntimeError("power cut")
        return written

    def run(job, home):
        name = SOURCE_TABLE_BY_STREAM[job]
        rows = awkward_rows[SOURCE_TABLE_BY_STREAM[job]]
        options = {"out_dir": str(home / "out"), "files_per_batch": 1}
        data = write_inputs(home / "in", **{**awkward_rows, name: rows[0::3]})
        add_parquet_file(home / "in", name, rows[1::3])
        with pytest.raises(StreamingQueryException, match="power cut"):
            job(spark, data, **options)
        add_parquet_file(home / "in", name, rows[2::3])
        return job(spark, data, **options).toArrow(), options["out_dir"]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "replace_days", replace_then_crash)
        outcomes = run_together(
            run,
            [
                (job, tmp_path_factory.mktemp(job.__name__))
                for job in SOURCE_TABLE_BY_STREAM
            ],
        )
    return {job: outcome for (job, _), outcome in outcomes.items()}


@pytest.mark.parametrize("job", SOURCE_TABLE_BY_STREAM)
def test_stream_resumes_without_losing_or_doubling(interrupted, awkward, job):
    assert_same_rows(
        interrupted[job].result()[0], run_reference_sql(job.__name__, awkward)
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (weather_file_stream, "bad_lines"),
        (market_revision_stream, "unreadable_records"),
    ],
)
def test_bad_input_is_set_aside_once(spark, interrupted, job, table):
    rows = Table(spark, f"{interrupted[job].result()[1]}/{table}").read()
    assert rows.count() == rows.distinct().count() > 0


def test_a_late_reading_withdraws_and_raises_alerts_weeks_later(spark, tmp_path):
    def reading(record_id, day, value):
        labels = {
            "info_date": f"{at(days=day):%Y-%m-%d}",
            "info_time": "12:00",
            "area": "汇总",
        }
        series = {"province": "p", "metric": "new_energy_wind", "trade_type": "ahead"}
        return {
            "record_id": record_id,
            **series,
            **labels,
            "value": value and Decimal(value),
        }

    def alerts(*rows):
        add_parquet_file(tmp_path, "market_rows", rows)
        table = market_fault_stream(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
        return sorted(
            ((row.date_time - at()).days, row.rule) for row in table.collect()
        )

    assert alerts(reading(1, 0, 50), reading(2, 40, 5000), reading(3, 80, 4000)) == [
        (40, "sudden_jump")
    ]
    before = set(tmp_path.glob("out/*/write=*/*/"))
    assert alerts(reading(4, 20, 2500)) == []
    written = set(tmp_path.glob("out/*/write=*/*/")) - before
    assert {folder.name for folder in written} == {f"valid_date={at(days=20):%Y-%m-%d}"}
    assert alerts(reading(5, 20, None), reading(6, 0, None)) == [(40, "frozen")]


def test_coverage_is_renewed_from_new_files_alone_and_counts_a_replayed_batch_once(
    spark, awkward, awkward_rows, tmp_path, monkeypatch
):
    rows = awkward_rows["station_forecasts"]
    out_dir = str(tmp_path / "out")
    replace = Table.replace

    def replace_then_crash(*arguments):
        replace(*arguments)
        raise RuntimeError("power cut")

    def renewed(*files):
        for file in files:
            add_parquet_file(tmp_path, "station_forecasts", file)
        coverage = station_coverage_stream(
            spark, str(tmp_path), out_dir=out_dir, files_per_batch=1
        )
        return (
            coverage.toArrow(),
            read_run_records(spark, out_dir)[-1]["figures"]["rows_read"],
        )

    assert renewed([], rows[0::3])[1] == len(rows[0::3])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "replace", replace_then_crash)
        renewed(rows[1::3])
    for files in ([rows[2::3]], []):
        coverage, n_read = renewed(*files)
        assert n_read == sum(map(len, files))
        assert_same_rows(coverage, run_reference_sql("station_coverage", awkward))
