"""Tests that a load exceeding the data loss threshold does not overwrite the previous load."""

from pathlib import Path

import pytest

from lotcast.cli import main
from lotcast.sources.table import Table
from tests.helpers import parse_ts, deliver, collect_sorted_rows

READINGS_SCHEMA = "station_id BIGINT, pm10 DOUBLE"


def test_unrecognized_header_fails_command_and_preserves_previous_load(
    spark, tmp_path, out_dir, capsys
):
    def run_merge(header):
        landed_file = (
            "air/export.csv",
            parse_ts("2024-03-01"),
            f"STATION,DATE,{header}\nNaru Hill,2024010101,31\n".encode(),
        )
        data_dir = deliver(
            Path(tmp_path, header),
            sites=[{"site_id": 1, "district": "Naru"}],
            landed_files=[landed_file],
        )
        return main(
            [
                "air_files_merge",
                "--data-dir",
                data_dir,
                "--out-dir",
                out_dir,
                "--max-loss",
                "0.1",
            ]
        )

    assert (run_merge("PM10"), run_merge("DUST")) == (0, 1)
    assert "pm10 would have 0 values instead of 1" in capsys.readouterr().err
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/air_raw").select("pm10")
    ) == [(31,)]
