"""The transformed zone: one Parquet directory per cleaned table, plus the date dimension."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.profile import count_rows
from tillhouse.plans.steps import ProgressTracker, run_concurrently
from tillhouse.sources.raw import resolve_raw_path, read_extract, read_raw
from tillhouse.storage.files import exists, is_same_path, join_path
from tillhouse.storage.parquet import is_complete, replace_folder
from tillhouse.transform.calendar import read_calendar, with_date_key
from tillhouse.transform.tables import TABLE_DEPENDENCIES, CLEAN_TABLES

TRANSFORMED_ZONE = "transformed"
CALENDAR_TABLE = "dim_date"

# The default reporting date is fixed so that job results are reproducible.
DEFAULT_AS_OF_DATE = date(2025, 1, 1)


class TransformedZone:
    """Cleaned tables stored under `folder`. `calendar_dir` points to an external date dimension."""

    def __init__(
        self, spark: SparkSession, folder: str, calendar_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.calendar_dir = calendar_dir
        self._just_stored: dict[str, DataFrame] = {}

    @classmethod
    def of_lake(
        cls, spark: SparkSession, data_dir: str, calendar_dir: str | None = None
    ) -> TransformedZone | None:
        """Return the data lake's transformed zone, or None if `data_dir` doesn't contain one."""
        folder = join_path(data_dir, TRANSFORMED_ZONE)
        return cls(spark, folder, calendar_dir) if exists(spark, folder) else None

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension from `calendar_dir`, the zone or the default, in that order."""
        return read_calendar(self.spark, self._calendar_source())

    def read(self, table: str) -> DataFrame:
        """Read a table, raising FileNotFoundError if it is missing or partially written."""
        if table == CALENDAR_TABLE:
            return self.calendar
        if table in self._just_stored:
            return self._just_stored[table]
        folder = join_path(self.folder, table)
        if not is_complete(self.spark, folder):
            raise FileNotFoundError(
                f"{folder} is missing or was not written to its end"
            )
        return self.spark.read.parquet(folder)

    def keep_calendar(self) -> None:
        """Write the date dimension to the zone, unless it was read from there."""
        source_path = self._calendar_source()
        if not (
            source_path
            and is_same_path(
                self.spark, source_path, join_path(self.folder, CALENDAR_TABLE)
            )
        ):
            self.store(CALENDAR_TABLE, self.calendar)

    def store(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table's directory and return the written data."""
        self._just_stored[table] = replace_folder(df, join_path(self.folder, table))
        return self._just_stored[table]

    def rebuild(
        self,
        raw_dir: str,
        tables: Iterable[str] = CLEAN_TABLES,
        as_of: date = DEFAULT_AS_OF_DATE,
        progress: ProgressTracker | None = None,
    ) -> None:
        """Clean and write `tables` after their dependencies, and write the date dimension.

        Upstream tables are read back from the zone, so each is computed only once and order
        totals, refunds and click promotions stay consistent with the stored data.
        """
        calendar = self.calendar

        def rebuild_table(table: str) -> None:
            spec = CLEAN_TABLES[table]
            source_path = resolve_raw_path(self.spark, raw_dir, table)
            if is_same_path(self.spark, source_path, join_path(self.folder, table)):
                raise ValueError(
                    f"the cleaned table would replace its own input, {source_path}"
                )
            df = spec.build(
                read_extract(self.spark, table, source_path), self.read, as_of
            )
            if spec.dated_by:
                df = with_date_key(df, spec.dated_by, calendar)
            self.store(table, df)

        required_tables = {
            name
            for table in tables
            for name in (table, *TABLE_DEPENDENCIES.get(table, ()))
        }
        progress = progress or ProgressTracker(self.spark)
        rebuild_all = partial(
            progress.run,
            "transform",
            rebuild_table,
            sorted(required_tables),
            after=TABLE_DEPENDENCIES,
        )
        run_concurrently(
            self.spark, lambda step: step(), [rebuild_all, self.keep_calendar]
        )

    def summary(self, raw_dir: str) -> DataFrame:
        """Count the input rows, output rows and rows with a null `date_key` for each table."""
        output_dfs = {table: self.read(table) for table in CLEAN_TABLES}
        date_keyed_tables = [
            name for name, spec in CLEAN_TABLES.items() if spec.dated_by
        ]
        return count_rows(
            rows_in=run_concurrently(
                self.spark, partial(read_raw, self.spark, raw_dir), output_dfs
            ),
            rows_out=output_dfs,
            rows_without_date_key={
                name: output_dfs[name].filter("date_key IS NULL")
                for name in date_keyed_tables
            },
        )

    def _calendar_source(self) -> str | None:
        zone_calendar_dir = join_path(self.folder, CALENDAR_TABLE)
        return self.calendar_dir or (
            zone_calendar_dir if is_complete(self.spark, zone_calendar_dir) else None
        )
