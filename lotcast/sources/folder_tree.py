"""Distributed listing and reading of the files in a directory tree.

Spark's file sources skip empty files, as well as files and directories whose names start with ``.`` or ``_``. Real
exports do have such names, so these tasks use Arrow file systems instead.

The tree is listed breadth-first, repartitioning the directories at each level. Files are read in byte ranges, and each
line belongs to the range it starts in. The line feed byte never occurs inside a multibyte character in UTF-8 or the
East Asian code pages, so a file is valid in an encoding if and only if all of its ranges are.
"""

import io
import re
import sys
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr, lit

from lotcast.session import repartition_across_cluster, staged

# Pickle this module's functions by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark config key for the number of bytes of a file that one task decodes at a time.
RANGE_BYTES_SETTING = "spark.lotcast.bytesPerRange"
DEFAULT_RANGE_BYTES = 16 << 20

_ENTRY_SCHEMA = "root STRING, file_path STRING, changed_micros BIGINT, length BIGINT, is_folder BOOLEAN"
_TEXT_SCHEMA = "file_path STRING, landed_at TIMESTAMP_NTZ, first_byte BIGINT, encoding_name STRING, text STRING"


def list_files(spark: SparkSession, root: str, subdir: str) -> DataFrame:
    """Recursively list the files currently under ``<root>/<subdir>``. ``root`` must include a URI scheme.

    Returns ``root``, the relative ``file_path``, the modification time as ``landed_at``, and ``length``.
    """
    level_dfs = []
    dirs_df = spark.range(0, 1, 1, 1).select(
        lit(root).alias("root"), lit(subdir).alias("file_path")
    )
    while not dirs_df.isEmpty():
        level_dfs.append(
            staged(
                repartition_across_cluster(dirs_df).mapInArrow(
                    _list_folders, _ENTRY_SCHEMA
                )
            )
        )
        dirs_df = level_dfs[-1].filter("is_folder").select("root", "file_path")
    landed_at = "CAST(timestamp_micros(changed_micros) AS TIMESTAMP_NTZ) AS landed_at"
    return (
        reduce(DataFrame.union, level_dfs)
        .filter("NOT is_folder")
        .selectExpr("root", "file_path", landed_at, "length")
    )


def read_text_ranges(
    files_df: DataFrame, file_filter: str, encodings: Sequence[str]
) -> DataFrame:
    """Read files as one row per byte range, with its ``first_byte`` and its ``text`` prefixed by the header line.

    ``encoding_name`` is the first of ``encodings`` that decodes the whole file. Detecting it takes an extra pass for
    files with multiple ranges. A file that is undecodable, empty or excluded by the SQL predicate ``file_filter``
    produces a single row with null ``text`` and ``encoding_name``.
    """
    range_bytes = int(
        files_df.sparkSession.conf.get(RANGE_BYTES_SETTING, str(DEFAULT_RANGE_BYTES))
    )

    def split_into_ranges(df: DataFrame) -> DataFrame:
        offsets = expr(f"explode(sequence(0, greatest(length - 1, 0), {range_bytes}))")
        return repartition_across_cluster(
            df.withColumn("first_byte", offsets), "file_path", "first_byte"
        )

    def find_failed_encodings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row, content in _read_byte_ranges(batches, range_bytes):
            if failed := [
                encoding
                for encoding in encodings
                if not decode_with_fallback(content, [encoding])
            ]:
                yield pa.record_batch(
                    {
                        "file_path": row["file_path"].to_pylist() * len(failed),
                        "misfit": failed,
                    }
                )

    def decode_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, content in _read_byte_ranges(batches, range_bytes):
            decoded = decode_with_fallback(
                content,
                [
                    name
                    for name in encodings
                    if name not in (row["misfits"][0].as_py() or ())
                ],
            )
            arrays = {
                name: pa.array([decoded.get(name)], pa.string())
                for name in ("encoding_name", "text")
            }
            yield pa.record_batch(
                {name: row[name] for name in ("file_path", "landed_at", "first_byte")}
                | arrays
            )

    candidates_df = files_df.withColumn("length", expr(f"if({file_filter}, length, 0)"))
    failures_df = split_into_ranges(
        candidates_df.filter(f"length > {range_bytes}")
    ).mapInArrow(find_failed_encodings, "file_path STRING, misfit STRING")
    failures_by_file_df = failures_df.groupBy("file_path").agg(
        collect_set("misfit").alias("misfits")
    )
    readable_length = expr(f"if(array_size(misfits) <=> {len(encodings)}, 0, length)")
    checked_df = candidates_df.join(
        failures_by_file_df, "file_path", "left"
    ).withColumn("length", readable_length)
    return split_into_ranges(checked_df).mapInArrow(decode_ranges, _TEXT_SCHEMA)


def decode_with_fallback(
    content: bytes | None, encodings: Sequence[str]
) -> dict[str, str]:
    """Return ``encoding_name`` and ``text`` for the first valid encoding, or ``{}`` for empty or undecodable input."""
    for encoding in encodings if content else ():
        try:
            return {"encoding_name": encoding, "text": content.decode(encoding)}
        except UnicodeDecodeError:
            continue
    return {}


def _resolve_file_systems(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, FileSystem, str]]:
    """Yield each row with the file system and base path resolved from its ``root`` URI."""
    resolved_roots = {}
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        root = row["root"][0].as_py()
        if root not in resolved_roots:
            resolved_roots[root] = FileSystem.from_uri(
                quote(re.sub("^s3a:", "s3:", root), safe=":/@")
            )
        yield row, *resolved_roots[root]


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, file_system, base_path in _resolve_file_systems(batches):
        entries = [
            {
                "root": row["root"][0].as_py(),
                "file_path": entry.path.removeprefix(f"{base_path}/"),
                "changed_micros": (entry.mtime_ns or 0) // 1_000,
                "length": entry.size or 0,
                "is_folder": entry.type == FileType.Directory,
            }
            for entry in file_system.get_file_info(
                FileSelector(f"{base_path}/{row['file_path'][0]}")
            )
        ]
        if entries:
            yield pa.RecordBatch.from_pylist(entries)


def _read_byte_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[tuple[pa.RecordBatch, bytes]]:
    """Yield each row with its file's header and the data lines starting within ``range_bytes`` from ``first_byte``."""
    for row, file_system, base_path in _resolve_file_systems(batches):
        start, content = row["first_byte"][0].as_py(), b""
        if row["length"][0].as_py():
            with io.BufferedReader(
                file_system.open_input_file(f"{base_path}/{row['file_path'][0]}")
            ) as file:
                content = file.readline()
                if start:
                    file.seek(start - 1)
                    file.readline()
                if file.tell() < start + range_bytes:
                    content += (
                        file.read(start + range_bytes - 1 - file.tell())
                        + file.readline()
                    )
        yield row, content
