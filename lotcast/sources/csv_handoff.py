"""Spreadsheet-compatible CSV exports that round-trip without data loss."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ltrim
from pyspark.sql.types import StructType

from lotcast.sources.publishing import OutputDirectory

# Spreadsheets are limited to about a million rows.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read a UTF-8 CSV file or directory, with or without BOMs. Fail on a mismatched header or malformed record.

    Large files are split across tasks unless a field contains a line break. In that case each file is read by a single
    task, because record boundaries can't be detected from an arbitrary offset.
    """
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, multiLine=not _has_single_line_records(spark, path))


def _has_single_line_records(spark: SparkSession, path: str | list[str]) -> bool:
    line = ltrim("value", lit("\N{BYTE ORDER MARK}"))
    return (
        spark.read.text(path)
        .filter(col("value").contains('"') & ~line.rlike(_RECORD_PATTERN))
        .isEmpty()
    )


class CsvExport(OutputDirectory):
    """A published set of UTF-8 CSV files. Nulls and empty strings are both written as empty fields."""

    def write(self, df: DataFrame) -> None:
        """Overwrite the export. Each file starts with a byte order mark (BOM) so that spreadsheets detect UTF-8."""
        draft_dir = self.new_draft()
        # Spark has no BOM option, so prepend it to the first column name, which is written at the start of each file.
        bom_df = df.withColumnRenamed(
            df.columns[0], f"\N{BYTE ORDER MARK}{df.columns[0]}"
        )
        writer = bom_df.write.options(
            **_CSV_OPTIONS, lineSep="\n", emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
        )
        writer.csv(draft_dir)
        self.publish(draft_dir, {"columns": df.columns})

    def read(self, schema: StructType | str) -> DataFrame:
        """Read the currently published files."""
        return read_csv(self.spark, self.path, schema)
