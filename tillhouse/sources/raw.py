"""Read raw Parquet tables."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import StructField, StructType, TimestampType

from tillhouse.functions.columns import require_converted
from tillhouse.functions.times import (
    nanos_to_time,
    parse_time,
    time_to_nanos,
    format_utc,
)
from tillhouse.operators.conform import (
    compare_schemas,
    conform_to_schema,
    build_column_casts,
)
from tillhouse.sources.schemas import EPOCH_NANOS, RAW_SCHEMAS, TIME_TEXT, raw_columns
from tillhouse.storage.files import exists, join_path

RAW_ZONE = "raw"
_PATH_TEMPLATES = (
    "raw_{table}.parquet",
    "{table}.parquet",
    "{table}",
    RAW_ZONE + "/{table}",
)
_NANOS_AS_LONG_CONF = "spark.sql.legacy.parquet.nanosAsLong"


def list_raw_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the raw tables available in `data_dir`."""
    return [table for table in RAW_SCHEMAS if _find_table_path(spark, data_dir, table)]


def resolve_raw_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Return a raw table's path in an extracts folder, staging area or refreshed data lake."""
    if path := _find_table_path(spark, data_dir, table):
        return path
    raise FileNotFoundError(
        f"{data_dir} holds none of {', '.join(_PATH_TEMPLATES).format(table=table)}"
    )


def read_raw(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a raw table from `data_dir` and conform it to its declared schema."""
    return read_extract(spark, table, resolve_raw_path(spark, data_dir, table))


def read_extract(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a Parquet extract and conform it to the raw table's declared schema.

    Mismatched types are cast after the scan: DataFrame libraries store integer columns containing
    nulls as doubles, and timestamp encodings vary by source.

    Missing columns raise an error, except in tables with epoch nanosecond columns, whose sources
    omit all-null columns. Those tables require only the first timestamp column, unless the extract
    has unexpected columns. All timestamp columns are then required, as one may have been misnamed.
    """
    nanos_columns = raw_columns(table, EPOCH_NANOS)
    source_df = read_with_merged_schema(spark, path)
    schema_diff = compare_schemas(source_df.schema, RAW_SCHEMAS[table])
    required_columns = (
        nanos_columns if schema_diff.extra else nanos_columns[:1]
    ) or raw_columns(table)
    if missing_columns := [
        name for name in required_columns if name in schema_diff.missing
    ]:
        raise ValueError(f"the extract of {table} lacks {', '.join(missing_columns)}")
    if nanos_columns and not schema_diff.retyped:
        return read_with_declared_schema(spark, table, path)
    return (
        source_df
        if source_df.schema == RAW_SCHEMAS[table]
        else cast_to_declared_schema(source_df, table)
    )


def read_with_declared_schema(
    spark: SparkSession, table: str, *paths: str
) -> DataFrame:
    """Read Parquet files using a raw table's declared schema.

    With this schema, Spark reads Parquet nanosecond timestamps as plain integers, so files may mix
    both encodings. Microsecond timestamps would also be read unscaled; use `read_extract` to
    convert those.
    """
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(*paths)


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet extract with schema merging, treating nanosecond timestamps as integers.

    Spark tasks read every file's footer. Conflicting column types raise an error, since a scan
    would silently misinterpret timestamp units.
    """
    try:
        return spark.read.parquet(path, mergeSchema=True)
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" in str(error):
            raise ValueError(
                f"the files of {path} disagree on a column's type"
            ) from error
        if "PARQUET_TYPE_ILLEGAL" not in str(error) or _is_nanos_as_long_enabled(spark):
            raise
    # Only schema inference needs nanosAsLong, so use a new session to leave the caller's unchanged.
    inference_session = spark.newSession()
    fs_conf = {
        key: value for key, value in spark.conf.getAll.items() if key[:3] == "fs."
    }
    for key, value in {**fs_conf, _NANOS_AS_LONG_CONF: "true"}.items():
        inference_session.conf.set(key, value)
    return spark.read.schema(
        read_with_merged_schema(inference_session, path).schema
    ).parquet(path)


def cast_to_declared_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform `df` to a raw table's declared schema, including its timestamp encodings.

    Strings in epoch nanosecond columns must be integers or ISO timestamps; others raise an error.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    timestamp_fields = [
        StructField(name, TimestampType())
        for name in raw_columns(table, EPOCH_NANOS)
        if source_types.get(name) in ("date", "timestamp", "timestamp_ntz")
    ]
    timestamp_casts = build_column_casts(df, StructType(timestamp_fields))
    conversions = {
        name: time_to_nanos(timestamp) for name, timestamp in timestamp_casts.items()
    }
    for name in raw_columns(table, EPOCH_NANOS):
        if source_types.get(name) == "string":
            nanos = coalesce(
                col(name).try_cast("long"), time_to_nanos(parse_time(name))
            )
            conversions[name] = require_converted(name, nanos, EPOCH_NANOS)
    for name in raw_columns(table, TIME_TEXT):
        if source_types.get(name) == "bigint":
            conversions[name] = format_utc(nanos_to_time(name))
    return conform_to_schema(df.withColumns(conversions), RAW_SCHEMAS[table])


def event_time(table: str) -> Column:
    """Return a raw table's event time: its first timestamp, or `signup_date` for customers."""
    if nanos_columns := raw_columns(table, EPOCH_NANOS):
        return nanos_to_time(nanos_columns[0])
    return parse_time(
        "signup_date" if table == "customers" else raw_columns(table, TIME_TEXT)[0]
    )


def _is_nanos_as_long_enabled(spark: SparkSession) -> bool:
    return spark.conf.get(_NANOS_AS_LONG_CONF).lower() == "true"


def _find_table_path(spark: SparkSession, data_dir: str, table: str) -> str | None:
    paths = (
        join_path(data_dir, template.format(table=table))
        for template in _PATH_TEMPLATES
    )
    return next((path for path in paths if exists(spark, path)), None)
