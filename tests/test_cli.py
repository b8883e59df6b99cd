"""Test the command-line interface."""

import json
from datetime import date

import pytest

from heliovane import cli
from heliovane.jobs import discover_jobs
from heliovane.periods import Period
from heliovane.sources.tables import Table
from tests.support import assert_same_rows, run_reference_sql


def parse_job_options(*argv):
    args = cli.build_parser().parse_args(["run", *argv, "--data", "anywhere"])
    return cli.resolve_job_options(discover_jobs()[args.job], args)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(discover_jobs())


def test_parses_dates_and_offsets_and_defaults_run_time_to_now():
    options = parse_job_options(
        "daily_wind_forecast", "--forecast-days", "2025-05-04", "-1"
    )
    assert options["forecast_days"] == [date(2025, 5, 4), -1]
    assert abs(options["run_time"].date() - date.today()).days <= 1
    assert parse_job_options("power_labels", "--period", "..2025-05-04") == {
        "period": Period(end=date(2025, 5, 4))
    }


@pytest.mark.parametrize("job", ["latest_capacity", "daily_wind_training"])
def test_rejects_unsupported_job_option(capsys, job):
    with pytest.raises(SystemExit):
        cli.main(["run", job, "--data", "anywhere", "--mode", "train"])
    assert f"{job} does not take mode" in capsys.readouterr().err


def test_run_uses_configured_sources_and_paths_lists_output(
    spark, awkward, tmp_path, capsys
):
    config_path = tmp_path / "sources.json"
    result_path = str(tmp_path / "result")
    source_config = {"kind": "files", "path": f"{awkward}/monthly_capacity.parquet"}
    config_path.write_text(json.dumps({"monthly_capacity": source_config}))
    cli.main(
        [
            "run",
            "latest_capacity",
            "--data",
            "nowhere",
            "--sources",
            str(config_path),
            "--result",
            result_path,
        ]
    )
    assert_same_rows(
        Table(spark, result_path).read().toArrow(),
        run_reference_sql("latest_capacity", awkward),
    )
    cli.main(["paths", result_path])
    assert spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == 3
