"""Test published tables, input tables and the shared staging directory."""

import csv
from datetime import date
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from lotcast.errors import LotcastError, MissingInputError
from lotcast.session import (
    get_shared_dir,
    staged,
    stage_concurrently,
    temporary_staging,
)
from lotcast.sources import storage
from lotcast.sources.bucketed import BucketedTable
from lotcast.sources.csv_handoff import read_csv
from lotcast.sources.inputs import read_input
from lotcast.sources.merges import upsert
from lotcast.sources.partitions import (
    PartitionColumn,
    partition_by_bucket,
    by_month,
    by_week,
    by_year,
)
from lotcast.sources.table import Table
from tests.helpers import (
    SimulatedCrash,
    parse_ts,
    get_executed_plan,
    list_files_by_partition,
    make_df,
    count_publications,
    collect_sorted_rows,
    stopping_before_publishing,
)

SCHEMA = "key INT, version INT, text STRING"
STORED_ROWS = [(1, 5, "a"), (2, 5, "b"), (11, 5, "c")]
PARTITION_BY_TENS = [PartitionColumn("tens", "key", "{} DIV 10")]


@pytest.fixture
def table(spark, out_dir):
    table = Table(spark, out_dir, PARTITION_BY_TENS)
    table.write(make_df(spark, SCHEMA, STORED_ROWS))
    return table


def test_upsert_rewrites_only_affected_partitions(spark, table):
    files_before = list_files_by_partition(table.path)
    updates_df = make_df(
        spark, SCHEMA, [(1, 4, "older"), (2, 6, None), (21, 1, "new"), (21, 1, "new")]
    )
    for _ in range(2):
        upsert(table, updates_df, ["key"], ["version"])
        assert collect_sorted_rows(table.rows()) == [
            (1, 5, "a"),
            (2, 6, None),
            (11, 5, "c"),
            (21, 1, "new"),
        ]
    files_after = list_files_by_partition(table.path)
    assert (
        files_after["tens=1"] == files_before["tens=1"]
        and files_after["tens=0"] != files_before["tens=0"]
    )


def test_table_is_readable_as_plain_parquet_after_overwrite_upsert_and_append(
    spark, table
):
    table.write(make_df(spark, SCHEMA, STORED_ROWS[1:]))
    upsert(table, make_df(spark, SCHEMA, [(11, 6, "newer")]), ["key"], ["version"])
    table.append(make_df(spark, SCHEMA, [(3, 1, "added")]))
    expected = [(2, 5, "b", 0), (3, 1, "added", 0), (11, 6, "newer", 1)]
    assert (
        collect_sorted_rows(spark.read.parquet(table.path))
        == collect_sorted_rows(pq.read_table(table.path))
        == expected
    )


@pytest.mark.parametrize("period", [by_year, by_month, by_week])
def test_time_filter_prunes_partitions(spark, out_dir, period):
    timestamps = [
        parse_ts("0001-01-01"),
        parse_ts("2023-12-20"),
        parse_ts("2024-01-02 09:30"),
        parse_ts("2024-01-04"),
        parse_ts("9999-12-31"),
    ]
    table = Table(spark, out_dir, [period("ts"), partition_by_bucket("site_id")])
    table.write(
        make_df(
            spark, "site_id BIGINT, ts TIMESTAMP_NTZ", [(1, ts) for ts in timestamps]
        )
    )
    assert [row[1] for row in collect_sorted_rows(table.rows())] == timestamps
    for file in Path(out_dir).rglob("*.parquet"):
        if "=2024" not in str(file):
            file.write_bytes(b"corrupted by the test, so that reading it would fail")
    filtered_df = table.between(parse_ts("2024-01-02"), parse_ts("2024-01-03"))
    assert [row.ts for row in filtered_df.collect()] == [
        timestamps[2]
    ] and "PartitionFilters: []" not in get_executed_plan(filtered_df)


def test_upsert_without_newer_rows_skips_write(spark, table):
    files_before = list_files_by_partition(table.path)
    upsert(
        table,
        make_df(spark, SCHEMA, [(1, 4, "older"), (11, 5, "c")]),
        ["key"],
        ["version"],
    )
    table.append(make_df(spark, SCHEMA, []))
    assert (
        list_files_by_partition(table.path) == files_before
        and count_publications(table.path) == 1
    )
    upsert(
        table,
        make_df(spark, SCHEMA, [(1, 4, "older"), (11, 6, "newer")]),
        ["key"],
        ["version"],
    )
    assert list_files_by_partition(table.path)["tens=0"] == files_before["tens=0"]


def test_upsert_rejects_mismatched_partitioning(spark, table):
    with pytest.raises(LotcastError, match="partitioned in another way"):
        upsert(
            Table(spark, table.path, [partition_by_bucket("key")]),
            make_df(spark, SCHEMA, [(2, 6, "x")]),
            ["key"],
            ["version"],
        )
    assert collect_sorted_rows(table.rows()) == STORED_ROWS


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(LotcastError, match="lie in tens=2"):
        table.replace(["tens=0"], make_df(spark, SCHEMA, [(1, 6, "x"), (21, 1, "y")]))
    assert collect_sorted_rows(table.rows()) == STORED_ROWS


def test_partitions_can_be_emptied_and_appended_to(spark, table):
    table.replace(["tens=0", "tens=1"], make_df(spark, SCHEMA, []))
    assert collect_sorted_rows(table.rows()) == [] and table.rows().columns == [
        "key",
        "version",
        "text",
    ]
    for _ in range(2):
        table.append(make_df(spark, SCHEMA, [(1, 1, "again")]))
    assert collect_sorted_rows(table.rows()) == [(1, 1, "again")] * 2


def test_interrupted_or_failed_write_leaves_table_unchanged(spark, table):
    with stopping_before_publishing(table.path):
        table.write(make_df(spark, SCHEMA, [(3, 1, "half-written")]))
    with pytest.raises(Exception, match="broken row"):
        table.replace(
            ["tens=0"],
            table.rows(["tens=0"]).withColumn(
                "text", raise_error("broken row").cast("string")
            ),
        )
    assert (
        collect_sorted_rows(spark.read.parquet(table.path).drop("tens")) == STORED_ROWS
    )


@pytest.mark.parametrize(("is_whole", "moves"), [(True, 5), (False, 6)])
def test_crash_at_any_rename_keeps_old_rows_or_completes_on_resume(
    spark, tmp_path, is_whole, moves
):
    old_df = make_df(spark, SCHEMA, STORED_ROWS)
    new_rows = [(1, 6, "x"), (21, 1, "y")]
    original_move = storage.move
    outcomes = []
    for crash_index in range(moves):
        table, move_counter = (
            Table(spark, f"{tmp_path}/{crash_index}/table", PARTITION_BY_TENS),
            count(),
        )
        table.write(old_df)

        def move_or_crash(*args, move_counter=move_counter, crash_index=crash_index):
            if next(move_counter) == crash_index:
                raise SimulatedCrash
            original_move(*args)

        with patch.object(storage, "move", move_or_crash), pytest.raises(
            SimulatedCrash
        ):
            new_df = make_df(spark, SCHEMA, new_rows)
            (
                table.write(new_df)
                if is_whole
                else table.replace(["tens=0", "tens=1", "tens=2"], new_df)
            )
        table.resume()
        outcomes.append(
            collect_sorted_rows(pq.read_table(table.path).drop_columns("tens"))
        )
    moves_before_commit = 2 if is_whole else 1
    assert outcomes == [STORED_ROWS] * moves_before_commit + [new_rows] * (
        moves - moves_before_commit
    )


def test_overwrite_archives_replaced_rows_and_preserves_unmanaged_files(
    spark, table, tmp_path
):
    published_df = table.write(make_df(spark, SCHEMA, [(3, 1, "next")]))
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{table.beside('_replaced')}/*/tens=*/*.parquet")
        )
        == STORED_ROWS
    )
    (tmp_path / "letters").mkdir()
    (tmp_path / "letters" / "first.txt").touch()
    with pytest.raises(LotcastError, match="no job has published"):
        Table(spark, f"{tmp_path}/letters").write(published_df)
    assert (tmp_path / "letters" / "first.txt").exists()


def test_bucketed_table_is_not_shuffled_when_joined_in_another_session(spark, tmp_path):
    path = f"{tmp_path}/the site's series"
    other_session = spark.newSession()
    BucketedTable(spark, path).write(
        make_df(spark, SCHEMA, STORED_ROWS), ["key", "version"]
    )
    other_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    other_session.conf.set("spark.sql.shuffle.partitions", "50")
    keys_df = other_session.range(3).selectExpr(
        "int(id) AS key", "int(id + 4) AS version"
    )
    joined_df = keys_df.join(
        BucketedTable(other_session, path).read(), ["key", "version"], "left"
    )
    assert (
        get_executed_plan(joined_df).count("Exchange")
        == get_executed_plan(joined_df).count("Sort [")
        == 1
    )
    assert collect_sorted_rows(joined_df) == [(0, 4, None), (1, 5, "a"), (2, 6, None)]
    assert (
        collect_sorted_rows(spark.read.parquet(path)) == STORED_ROWS
        and not spark.catalog.listTables()
    )


def test_reading_unpublished_table_raises(spark, out_dir):
    with pytest.raises(MissingInputError, match="Nothing has been published"):
        Table(spark, out_dir).read()


def test_read_input_accepts_published_table(spark, tiny_dir, out_dir):
    sites_df = read_input(spark, tiny_dir, "sites")
    Table(spark, f"{out_dir}/sites").write(
        sites_df.selectExpr("'extra' AS note", *reversed(sites_df.columns))
    )
    assert collect_sorted_rows(
        read_input(spark, out_dir, "sites")
    ) == collect_sorted_rows(sites_df)


def test_read_input_accepts_csv_export(spark, tmp_path):
    header = "site_id,site_name,district,weather_station_id,air_station_id,first_day,last_day"
    (tmp_path / "sites.csv").write_text(
        f'{header}\r\n1,"나루, ""본관""",,7,,2024-01-01,2024-01-02\r\n', "utf-8-sig"
    )
    expected_site = (
        1,
        '나루, "본관"',
        None,
        7,
        None,
        date(2024, 1, 1),
        date(2024, 1, 2),
    )
    assert collect_sorted_rows(read_input(spark, str(tmp_path), "sites")) == [
        expected_site
    ]


@pytest.mark.parametrize(
    ("text", "is_split"), [('a, "b"', True), ("a\nb", False), ('a"\n7,"b', False)]
)
def test_csv_file_is_split_unless_it_has_multiline_fields(
    spark, tmp_path, session_settings, text, is_split
):
    rows = [(key, 1, text if key % 100 == 99 else "plain") for key in range(1_000)]
    with open(tmp_path / "large.csv", "w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NONNUMERIC).writerows(
            [("key", "version", "text"), *rows]
        )
    session_settings({"spark.sql.files.maxPartitionBytes": "2000"})
    csv_df = read_csv(spark, file.name, SCHEMA)
    assert sorted(collect_sorted_rows(csv_df)) == rows
    assert (csv_df.rdd.getNumPartitions() > 1) == is_split


def is_stored(df) -> bool:
    return all(Path(file.removeprefix("file://")).exists() for file in df.inputFiles())


def test_temporary_staging_cleans_up_only_its_own_scope(spark):
    existing_df = staged(spark.range(1))
    with temporary_staging(spark):
        scoped_dfs = [
            staged(existing_df),
            *stage_concurrently(existing_df, existing_df),
        ]
        with pytest.raises(LotcastError), temporary_staging(spark):
            nested_df = staged(existing_df)
            raise LotcastError
        retained_df = staged(scoped_dfs[0], keep=True)
        assert all(map(is_stored, scoped_dfs)) and not is_stored(nested_df)
    assert not any(map(is_stored, scoped_dfs))
    assert (
        collect_sorted_rows(existing_df) == collect_sorted_rows(retained_df) == [(0,)]
    )


def test_staged_data_is_written_to_shared_dir(spark):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    files = staged(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(shared_dir) for file in files
    )


def test_cluster_requires_configured_shared_dir():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///scratch"
    with pytest.raises(LotcastError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
    spark_context.setCheckpointDir.assert_not_called()
