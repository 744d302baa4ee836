"""Flatten JSON Lines exports from a document store into tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get_json_object,
    lit,
    regexp_replace,
    try_multiply,
)
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillhouse.functions.columns import require_converted
from tillhouse.functions.times import parse_time, time_to_nanos
from tillhouse.plans.steps import run_concurrently
from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder

COLLECTIONS = ("ad_clicks", "reviews", "web_sessions")
DOCUMENT_ID = "_id"
NANOS_PER_MILLI = 1_000_000


def read_collection(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read an exported collection with the union of its documents' fields, except the document ID.

    The table's declared columns come first and keep their types even if no document has them.
    Malformed JSON or an invalid value in a declared integer column raises an error.
    """
    inferred_schema = spark.read.json(path, mode="FAILFAST").schema
    declared_schema = RAW_SCHEMAS[table]
    extra_fields = [
        field
        for field in inferred_schema
        if field.name not in (*declared_schema.names, DOCUMENT_ID)
    ]
    # Read as strings to preserve numeric precision and keep nested values as JSON.
    string_fields = [StructField(name, StringType()) for name in declared_schema.names]
    documents_df = spark.read.json(
        path, StructType(string_fields + extra_fields), mode="FAILFAST"
    )
    integer_columns = [
        field.name for field in declared_schema if field.dataType == LongType()
    ]
    return documents_df.withColumns(
        {name: _parse_integer(name) for name in integer_columns}
    )


def land_collections(
    spark: SparkSession,
    exports_dir: str,
    raw_dir: str,
    collections: Sequence[str] = COLLECTIONS,
) -> dict[str, DataFrame]:
    """Overwrite `<raw_dir>/<collection>` from `<exports_dir>/<collection>`; return the tables."""

    def land_collection(table: str) -> DataFrame:
        documents_df = read_collection(spark, join_path(exports_dir, table), table)
        return replace_folder(documents_df, join_path(raw_dir, table))

    return run_concurrently(spark, land_collection, collections)


def _parse_integer(column_name: str) -> Column:
    """Parse a plain integer, or an Extended JSON `$numberLong` or `$date` (as epoch nanos)."""
    raw_value = col(column_name)
    millis = get_json_object(raw_value, "$['$date']['$numberLong']").try_cast("long")
    parsed_value = coalesce(
        raw_value.try_cast("long"),
        regexp_replace(raw_value, r"\.0$", "").try_cast("long"),
        get_json_object(raw_value, "$['$numberLong']").try_cast("long"),
        time_to_nanos(parse_time(get_json_object(raw_value, "$['$date']"))),
        try_multiply(millis, lit(NANOS_PER_MILLI)),
    )
    return require_converted(column_name, parsed_value, "an integer or a date")
