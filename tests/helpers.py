"""Helpers for building small test datasets and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.expected_sql import build_expected_sql
from tillhouse.sources.schemas import RAW_SCHEMAS


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp into a naive datetime, as returned by `collect_sorted_rows`."""
    return datetime.fromisoformat(text)


def to_epoch_nanos(text: str) -> int:
    """Convert a UTC timestamp string to epoch nanoseconds."""
    return (parse_utc(text) - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000


def make_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    """Create an Arrow table from tuples and a Spark schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples, interpreting timestamps as UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema))


def raw(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples using the named raw table's schema."""
    return make_df(spark, rows, RAW_SCHEMAS[table_name])


def write_raw(path: Path, table_name: str, rows: Iterable[tuple]) -> None:
    """Write tuples to a single Parquet file using the named raw table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, RAW_SCHEMAS[table_name]), path)


def write_raw_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all twelve raw tables to `folder` and return its path. Omitted tables are empty."""
    for table_name in RAW_SCHEMAS:
        write_raw(
            folder / f"raw_{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timestamps as naive UTC datetimes."""
    table = _to_normalized_arrow(result)
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return sort_rows(zip(*column_values))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in the same order as `collect_sorted_rows`."""

    def sort_key(value):
        if value is None or value != value:
            return (True, value is None)
        return (False, float(f"{value:.9g}") if isinstance(value, float) else value)

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def run_sql(query: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in RAW_SCHEMAS:
            connection.read_parquet(f"{data_dir}/raw_{table_name}.parquet").create_view(
                f"raw_{table_name}"
            )
        return pa.table(connection.sql(query))


def run_reference_query(query_name: str, data_dir: str | Path) -> pa.Table:
    """Run the named reference SQL query against the raw tables in `data_dir`."""
    return run_sql(build_expected_sql(query_name), data_dir)


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, with a float tolerance for summation order."""
    actual, expected = _to_normalized_arrow(actual), _to_normalized_arrow(expected)
    assert list(zip(actual.column_names, actual.schema.types)) == list(
        zip(expected.column_names, expected.schema.types)
    )
    mismatches = [
        (got, want)
        for got, want in zip(collect_sorted_rows(actual), collect_sorted_rows(expected))
        if not all(map(_values_match, got, want))
    ]
    assert (actual.num_rows, mismatches[:3]) == (expected.num_rows, [])


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return the metrics of each Spark stage that it executed."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    stages = [
        store.lastStageAttempt(n) for n in sorted(stage_ids) if tracker.getStageInfo(n)
    ]
    return [stage for stage in stages if stage.numCompleteTasks()]


def _values_match(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-11, abs_tol=1e-12)
    return got == want


def _to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))
