"""Tests for the command-line interface."""

import pytest

from lotcast.cli import build_parser, main
from lotcast.jobs import JOBS
from lotcast.sources.table import Table


def test_help_lists_every_job():
    assert all(name in build_parser().format_help() for name in JOBS)


def test_forest_options_are_passed_to_job(spark, tiny_dir, out_dir):
    assert (
        main(
            [
                "site_models_holdout",
                "--data-dir",
                tiny_dir,
                "--out-dir",
                out_dir,
                "--trees",
                "3",
            ]
        )
        == 0
    )
    assert {
        row.tree_count
        for row in Table(spark, f"{out_dir}/site_models").read().collect()
    } == {3}


def test_missing_input_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["air_half_hourly", "--data-dir", str(tmp_path)]) == 1
    assert "air_readings is missing" in capsys.readouterr().err
