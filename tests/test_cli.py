"""Tests for the command-line interface."""

import pytest

from tripcast import cli


def test_runs_job_with_options_and_writes_result(spark, odd_data, tmp_path):
    cli.main(
        ["rank-destinations", odd_data, "--k", "2", "--result", f"{tmp_path}/ranks"]
    )
    assert {row.place for row in spark.read.parquet(f"{tmp_path}/ranks").collect()} == {
        1,
        2,
    }


def test_rejects_unknown_setting_before_running_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["train-destination-models", "in", "--settings", '{"max_dept": 5}'])
    assert "unknown boosting parameters ['max_dept']" in capsys.readouterr().err


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for job_name in cli.find_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out
