"""Read CSV files and delimited spreadsheet exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.columns import require_converted
from tillhouse.functions.times import parse_time, time_to_nanos
from tillhouse.sources.schemas import EPOCH_NANOS, RAW_SCHEMAS, raw_columns
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder


def read_delimited(
    spark: SparkSession,
    path: str,
    table: str,
    delimiter: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Recursively read the RFC 4180 files under `path` using the raw table's declared schema.

    Each file must start with a header listing the columns in their declared order. Empty fields
    are read as null. Epoch nanosecond columns are parsed from timestamp strings, as displayed in a
    spreadsheet. A mismatched header or malformed record raises an error to prevent data loss.

    With `multiline`, quoted fields may contain line breaks, but each file is read by a single task
    and all files must use the same line ending. Disable it if no field spans multiple lines, so
    Spark can split large files.
    """
    nanos_columns = raw_columns(table, EPOCH_NANOS)
    csv_fields = [
        StructField(field.name, StringType()) if field.name in nanos_columns else field
        for field in RAW_SCHEMAS[table]
    ]
    df = spark.read.csv(
        path,
        StructType(csv_fields),
        sep=delimiter,
        escape='"',
        header=True,
        enforceSchema=False,
        multiLine=multiline,
        lineSep=_detect_line_ending(spark, path) if multiline else None,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return df.withColumns({name: _cell_to_nanos(name) for name in nanos_columns})


def land_delimited(
    spark: SparkSession,
    path: str,
    table: str,
    raw_dir: str,
    delimiter: str = ",",
    multiline: bool = True,
) -> DataFrame:
    """Overwrite `<raw_dir>/<table>` with data from the delimited files under `path`."""
    df = read_delimited(spark, path, table, delimiter, multiline)
    return replace_folder(df, join_path(raw_dir, table))


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    """Detect the line ending. Without it, the parser rewrites line breaks in quoted fields."""
    header = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).first()
    return "\r\n" if header and header.value.endswith("\r") else "\n"


def _cell_to_nanos(column_name: str) -> Column:
    return require_converted(
        column_name, time_to_nanos(parse_time(column_name)), "a time"
    )
