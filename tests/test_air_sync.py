"""Tests that incremental sync mirrors the landing directory without rereading unchanged files."""

import os

import pytest

from lotcast.plans.air.sync import air_files_sync
from lotcast.sources.table import Table
from tests.helpers import (
    parse_ts,
    deliver,
    list_files_by_partition,
    count_publications,
    collect_sorted_rows,
    stopping_before_publishing,
)


@pytest.fixture
def land(tmp_path):
    """Return a helper that lands a synthetic one-row CSV with its mtime set to noon on the given day in March."""

    def write_export(name, day, pm10, header="STATION,DATE,PM10"):
        path = tmp_path / "air" / name
        mtime = parse_ts(f"2024-03-{day:02d} 12:00").timestamp()
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"{header}\nNaru Hill,2024010101,{pm10}\n")
        os.utime(path, (mtime, mtime))
        return path

    return write_export


@pytest.fixture
def sync(spark, tmp_path, out_dir):
    data_dir = deliver(tmp_path, sites=[{"site_id": 1, "district": "Naru"}])
    return lambda: collect_sorted_rows(
        air_files_sync(spark, data_dir, out_dir).select("file_path", "pm10", "district")
    )


def test_sync_handles_added_modified_and_deleted_files(
    spark, tmp_path, out_dir, land, sync
):
    land("kept.csv", 1, 10), land("2024/again.csv", 2, 20), land(
        "broken.csv", 2, 30, "no,known,header"
    )
    file_to_delete = land("gone.csv", 3, 40)
    assert [row[1] for row in sync()] == [20, 40, 10]
    assert collect_sorted_rows(Table(spark, f"{out_dir}/air_skipped_files").read()) == [
        ("air/broken.csv", "wrong_layout")
    ]
    first_day_files = list_files_by_partition(f"{out_dir}/air_lines")[
        "day_start=2024-03-01"
    ]

    # kept.csv has the same mtime and size, so it counts as unchanged. Its new value would reveal a reread.
    land("kept.csv", 1, 99), land("2024/again.csv", 2, 200), land(
        "broken.csv", 4, 31
    ), file_to_delete.unlink()
    expected = [
        ("air/2024/again.csv", 200),
        ("air/broken.csv", 31),
        ("air/kept.csv", 10),
    ]
    assert sync() == [(*row, "Naru") for row in expected]
    assert (
        list_files_by_partition(f"{out_dir}/air_lines")["day_start=2024-03-01"]
        == first_day_files
    )

    deliver(tmp_path, sites=[{"site_id": 2, "district": "Hill"}])
    assert sync() == [
        (*row, district) for row in expected for district in ("Hill", "Naru")
    ]
    assert count_publications(f"{out_dir}/air_lines") == 2


def test_sync_removes_rows_from_interrupted_run_when_file_changes_again(
    out_dir, land, sync
):
    land("export.csv", 1, 10)
    with stopping_before_publishing(f"{out_dir}/air_loaded_files", number=2):
        sync()
    land("export.csv", 2, 20)
    assert sync() == [("air/export.csv", 20, "Naru")]
