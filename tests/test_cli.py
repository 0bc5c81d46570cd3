import pytest

from kilocast import cli
from kilocast.plans.features import series_slice
from tests.support import assert_rows_equal


def test_runs_job_with_options_on_table_path(spark, made_up, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "series_slice",
            f"{made_up}/daily_demand.parquet",
            "--start",
            "2",
            "--end",
            "4",
            "--save",
            output_path,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_path),
        series_slice(spark, made_up, start=2, end=4).toArrow(),
    )


def test_options_are_parsed_as_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        [
            "l1_trial_report",
            "tables",
            "--eval-start",
            "2021-01-31",
            "--strengths",
            "0",
            "0.5",
        ]
    )
    assert (options.eval_start.day, options.strengths, options.lags) == (
        31,
        [0.0, 0.5],
        20,
    )
    assert (
        parse_args(["arima_model_report", "tables", "--all-candidates"]).all_candidates
        is True
    )


def test_help_prints_usage_for_every_job(capsys):
    parser = cli.build_parser()
    for command in ([], *([name] for name in cli.discover_jobs())):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
        assert capsys.readouterr().out.startswith("usage: kilocast")
