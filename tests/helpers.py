"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, DataFrameWriter

from lotcast.schemas import INPUT_SCHEMAS
from lotcast.sources.publishing import OutputDirectory
from lotcast.sql_definitions import build_job_sql

SLOT = timedelta(minutes=30)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def parse_ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[sql_type])
            for name, sql_type in map(str.split, schema.split(", "))
        ]
    )
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema: str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    schema = INPUT_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def deliver(data_dir: Path, **tables: Iterable[Mapping | Sequence]) -> str:
    """Append one Parquet file to each named input table in ``data_dir`` and return that directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows),
            table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
        )
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table present in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def run_sql_definition(job: str, data_dir: str) -> list[dict]:
    """Run the job's SQL definition in DuckDB and return the rows as dicts."""
    return connect_duckdb(data_dir).sql(build_job_sql(job)).to_arrow_table().to_pylist()


def collect_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence],
) -> list[tuple]:
    """Collect the rows as tuples, sorted by value with nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(
        map(tuple, result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(actual, expected) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a tolerance of 1e-9."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:5]}"
    for row, expected_row in zip(actual, expected, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql_definition(result: DataFrame, job: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the output of the job's SQL definition."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(build_job_sql(job)).to_arrow_table()

    def get_column_types(table: pa.Table) -> list[tuple]:
        return [
            (field.name, field.type.id, getattr(field.type, "value_type", field.type))
            for field in table.schema
        ]

    assert get_column_types(actual) == get_column_types(
        expected
    ), f"{actual.schema} instead of {expected.schema}"
    assert_rows_equal(actual, expected)


def predict(model, features: Mapping) -> float:
    """Return the native Spark ML forest prediction for one row. Missing or null features default to 0."""
    return model.forest.predict(
        Vectors.dense([features.get(name) or 0 for name in model.layout.names])
    )


def get_executed_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on ``df``, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame the enclosed job writes or stages as Parquet."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_publications(path: str) -> int:
    """Count how many times an output has been published, in full or in part."""
    return len(list(Path(path).parent.glob(f"_replaced/{Path(path).name}/*.json")))


def list_files_by_partition(path: str) -> dict[str, set[str]]:
    """Return a table's Parquet file names, keyed by relative partition directory."""
    files = {}
    for file in Path(path).rglob("*.parquet"):
        files.setdefault(str(file.parent.relative_to(path)), set()).add(file.name)
    return files


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stopping_before_publishing(path: str, number: int = 1) -> Iterator[None]:
    """Crash the enclosed job just before it publishes its ``number``-th staged write to ``path``, and assert it fails."""
    original_swap_in = OutputDirectory.swap_in
    publish_attempts = count(1)

    def publish_or_crash(output, draft, parts):
        if output.path == path and next(publish_attempts) == number:
            raise SimulatedCrash("stopped by the test")
        original_swap_in(output, draft, parts)

    with patch.object(OutputDirectory, "swap_in", publish_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield
