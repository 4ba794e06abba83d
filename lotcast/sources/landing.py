"""Read landed CSV files as one row per file, then explode them into one row per line.

Spark's CSV reader supports one encoding and schema per read, but both vary between landed files. Files are therefore
read as bytes, headers are matched per file, and lines are parsed in parallel across the cluster.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, is_valid_utf8, lit, struct, when

from lotcast.errors import MissingInputError
from lotcast.functions.csv_text import split_csv_line
from lotcast.operators.columns import with_columns_evaluated_once
from lotcast.session import repartition_across_cluster
from lotcast.sources import storage
from lotcast.sources.folder_tree import (
    decode_with_fallback,
    list_files,
    read_text_ranges,
)
from lotcast.sources.inputs import (
    create_file_stream_reader,
    find_input,
    read_input,
    stream_input,
)

LINES_PER_BLOCK = 2_000

# Flush decoded files once they reach this total size, since Python holds several copies of each until then.
DECODED_BYTES = 1 << 20

# Line number of the first line after the header. Every file produces a row with this number.
FIRST_LINE_NO = 2

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_BOM = "\N{BYTE ORDER MARK}"


def read_landed_files(spark: SparkSession, source: str, area: str) -> DataFrame:
    """Return one row per file under ``area/``, regardless of name or size, without opening the files.

    Each row has ``file_path``, ``landed_at`` and either the file's bytes or its location. ``source`` is a data
    directory with a ``landed_files`` table, or the landing directory itself.
    """
    if find_input(spark, source, "landed_files"):
        return _filter_by_area(read_input(spark, source, "landed_files"), area)
    return list_files(spark, _get_landing_root(spark, source, area), area)


def stream_landed_files(
    spark: SparkSession, source: str, area: str, names: str
) -> DataFrame:
    """Stream the files listed by :func:`read_landed_files`, emitting each file once.

    For a landing directory, only non-empty files matching the glob ``names`` are included. File names starting with
    ``.`` or ``_`` are skipped.
    """
    if find_input(spark, source, "landed_files"):
        return _filter_by_area(stream_input(spark, source, "landed_files"), area)
    root = _get_landing_root(spark, source, area)
    reader = (
        create_file_stream_reader(spark)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return reader.load(
        f"{source}/{area}", recursiveFileLookup=True, pathGlobFilter=names
    ).select(
        lit(root).alias("root"),
        expr(f"substring(path, {len(root) + 2}) AS file_path"),
        expr("CAST(modificationTime AS TIMESTAMP_NTZ) AS landed_at"),
        "length",
    )


def _filter_by_area(files_df: DataFrame, area: str) -> DataFrame:
    return files_df.filter(col("file_path").startswith(f"{area}/"))


def _get_landing_root(spark: SparkSession, source: str, area: str) -> str:
    if not storage.exists(spark, f"{source}/{area}"):
        raise MissingInputError(
            f"{source} has neither a landed_files table nor a folder {area}/."
        )
    return storage.qualify_path(spark, source).rstrip("/")


def file_texts(
    files_df: DataFrame, file_filter: str, encodings: Sequence[str]
) -> DataFrame:
    """Decode landed files into ``text`` and ``encoding_name``, using the first encoding valid for the whole file.

    Both columns are null if the file is empty or undecodable, or its path fails the SQL predicate ``file_filter``.
    Large files in a landing directory are split into multiple rows, each with the header line and a ``first_byte``
    offset that defines their order.
    """
    if "file_bytes" not in files_df.columns:
        return read_text_ranges(files_df, file_filter, encodings)
    content = _decoded(
        expr(f"if({file_filter} AND length(file_bytes) > 0, file_bytes, NULL)"),
        encodings,
    )
    return files_df.withColumn("content", content).selectExpr(
        "file_path", "landed_at", "0L AS first_byte", "content.*"
    )


@contextmanager
def few_files_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about :data:`DECODED_BYTES`, or a single larger file.

    By default Spark sends up to 10,000 files or 64 MB per batch, so Python worker memory would grow with the backlog.
    """
    previous = spark.conf.get(_ARROW_BATCH_BYTES, None)
    spark.conf.set(_ARROW_BATCH_BYTES, str(DECODED_BYTES))
    try:
        yield
    finally:
        (
            spark.conf.unset(_ARROW_BATCH_BYTES)
            if previous is None
            else spark.conf.set(_ARROW_BATCH_BYTES, previous)
        )


def _decoded(file_bytes: Column, encodings: Sequence[str]) -> Column:
    """Decode a binary column. Spark can only validate UTF-8 natively, so other encodings require a Python UDF."""
    if list(encodings) == ["utf-8"]:
        text = file_bytes.cast("string").alias("text")
        return when(
            is_valid_utf8(text), struct(lit("utf-8").alias("encoding_name"), text)
        )

    @arrow_udf("encoding_name STRING, text STRING")
    def decode_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct([("encoding_name", pa.string()), ("text", pa.string())])
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for file_no, file in enumerate(batch, 1):
                content = file.as_py() or b""
                buffer.append(decode_with_fallback(content, encodings))
                buffered_bytes += len(content)
                if buffered_bytes >= DECODED_BYTES or file_no == len(batch):
                    yield pa.array(buffer, result_type)
                    buffer, buffered_bytes = [], 0

    return decode_files(file_bytes)


def split_header(files_df: DataFrame) -> DataFrame:
    """Split each file's ``text`` into ``header`` (the fields of the first line) and ``body`` (the remaining lines)."""
    normalized_text = f"replace(if(startswith(text, '{_BOM}'), substring(text, 2), text), '\\r\\n', '\\n')"
    first_line = "substring_index(text, '\\n', 1)"
    columns = {
        "header": split_csv_line(first_line),
        "body": expr(f"substring(text, length({first_line}) + 2)"),
    }
    return with_columns_evaluated_once(
        files_df.withColumn("text", expr(normalized_text)), columns
    ).drop("text")


def explode_data_lines(
    files_df: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Explode each file's ``body`` into one row per line, with ``line_no``, ``fields`` and the file's other columns.

    ``fields`` is null for an empty line, and a file without a body produces one such row. Lines are repartitioned in
    blocks so that large files are parsed in parallel. Line numbers increase within a file but may have gaps, because
    they are offset by each range's ``first_byte``.
    """
    passthrough_cols = [name for name in files_df.columns if name != "body"]
    blocks_sql = f"transform(sequence(1, size(lines), {lines_per_block}), start -> slice(lines, start, {lines_per_block}))"
    blocks_df = files_df.selectExpr(
        *passthrough_cols, "split(coalesce(body, ''), '\\n') AS lines"
    ).selectExpr(*passthrough_cols, f"posexplode({blocks_sql}) AS (block_no, block)")
    repartitioned_df = repartition_across_cluster(
        blocks_df, "file_path", "first_byte", "block_no"
    )
    return repartitioned_df.selectExpr(
        "*", "posexplode_outer(block) AS (position, line)"
    ).select(
        *passthrough_cols,
        expr(
            f"first_byte + bigint(block_no) * {lines_per_block} + position + {FIRST_LINE_NO} AS line_no"
        ),
        when(expr("line != ''"), split_csv_line("line")).alias("fields"),
    )


def line_hash() -> Column:
    """Hash the file path and line number to distinguish :func:`explode_data_lines` rows with identical content."""
    return F.hash("file_path", "line_no").alias("line_hash")


def skipped_file_column() -> Column:
    """Build ``skipped``: a skipped file's path and ``status``, set only on its first :func:`explode_data_lines` row."""
    return expr(
        f"if(status != 'loaded' AND line_no = {FIRST_LINE_NO}, struct(file_path, status), NULL) AS skipped"
    )
