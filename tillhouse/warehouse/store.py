"""Create, read and load the warehouse tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, length, lit, when

from tillhouse.functions.columns import is_true
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.profile import count_rows
from tillhouse.plans.steps import ProgressTracker, run_concurrently
from tillhouse.storage.files import (
    exists,
    join_path,
    list_names,
    make_folder,
    qualify_path,
)
from tillhouse.storage.rewriting import RewritableTable
from tillhouse.storage.scratch import new_run_folder
from tillhouse.transform.zone import TransformedZone
from tillhouse.warehouse.derived import DERIVATIONS
from tillhouse.warehouse.model import PARENT_TABLES, TABLES

DATE_KEY_COLUMN = "date_key"


class Warehouse:
    """Manage the warehouse and staging schemas, creating them under `location` if needed.

    Without a location, existing schemas are used in place and new ones are created in the shared
    folder. Tables are external, so a later application using the same location can recover their
    data even if its catalog starts out empty.

    With `partition_facts`, new fact tables are partitioned by `date_key`. This enables partition
    pruning for date filters, including those applied through a join with `dim_date`, and pays off
    once a daily partition reaches a few hundred megabytes. Populated tables keep their layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        schema: str = "dw",
        staging_schema: str = "staging",
        partition_facts: bool = False,
    ) -> None:
        self.spark = spark
        self._partition_facts = partition_facts
        self._schema_of = {
            name: staging_schema if spec.staging else schema
            for name, spec in TABLES.items()
        }
        self._folders = {}
        root = location or new_run_folder(spark, "warehouse")
        for name in (schema, staging_schema):
            target_uri = qualify_path(spark, join_path(root, name))
            spark.sql(
                "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
                [name, target_uri],
            )
            self._folders[name] = unquote(spark.catalog.getDatabase(name).locationUri)
            if location and qualify_path(spark, self._folders[name]) != target_uri:
                raise ValueError(
                    f"schema {name} is at {self._folders[name]}, not at {target_uri}"
                )

    def name_of(self, table: str) -> str:
        """The table's name in the catalog, such as `dw.fact_orders`."""
        return f"{self._schema_of[table]}.{table}"

    def read(self, table: str) -> DataFrame:
        """Read a table, creating it first if it does not exist."""
        if not self.spark.catalog.tableExists(self.name_of(table)):
            self._create(table)
        return self.spark.table(self.name_of(table))

    def rejected(self, table: str) -> DataFrame | None:
        """Return the quarantined rows, or None if the table was never validated.

        The `too_long` column lists the columns that exceeded their length limits.
        """
        quarantine_path = self._folder(table, "quarantine", table)
        if not exists(self.spark, quarantine_path):
            return None
        schema = f"{TABLES[table].schema.toDDL()}, too_long ARRAY<STRING>"
        return self.spark.read.schema(schema).parquet(quarantine_path)

    def fill(
        self,
        table: str,
        df: DataFrame,
        append: bool = False,
        enforce_limits: bool = True,
    ) -> None:
        """Overwrite or append to a table, matching columns by name.

        With `enforce_limits`, rows that exceed a string length limit are quarantined. Strings are
        never truncated.
        """
        df = conform_to_schema(df, TABLES[table].schema)
        max_lengths = TABLES[table].text_limits if enforce_limits else {}
        valid_df, rejected_df = split_by_length(df, max_lengths)
        writes = [partial(self._insert, table, valid_df, overwrite=not append)]

        quarantine_path = self._folder(table, "quarantine", table)
        if max_lengths or exists(self.spark, quarantine_path):
            mode = "append" if append else "overwrite"
            writes.append(partial(rejected_df.write.parquet, quarantine_path, mode))
        run_concurrently(self.spark, lambda write: write(), writes)

    def load(
        self,
        zone: TransformedZone,
        tables: Iterable[str] = TABLES,
        enforce_limits: bool = True,
        progress: ProgressTracker | None = None,
    ) -> None:
        """Overwrite `tables` from the transformed zone in dependency order.

        If a source table is missing from the zone, the load fails before any table is modified.
        """
        tables = list(tables)
        sources = [TABLES[name].source for name in tables if TABLES[name].source]
        source_dfs = run_concurrently(self.spark, zone.read, sources)

        def load_table(name: str) -> None:
            spec = TABLES[name]
            if spec.source:
                self.fill(name, source_dfs[spec.source], enforce_limits=enforce_limits)
            else:
                derived_df = DERIVATIONS[name](*map(self.read, spec.derived_from))
                self.fill(name, derived_df, enforce_limits=False)

        (progress or ProgressTracker(self.spark)).run(
            "load", load_table, tables, after=PARENT_TABLES
        )

    def rewritable(self, table: str) -> list[RewritableTable]:
        """Return handles for rewriting the table and its quarantine, if it has one."""
        path = self._folder(table, table)
        quarantine_path = self._folder(table, "quarantine", table)
        insert = partial(self._insert, table, overwrite=True)
        targets = [RewritableTable(self.spark, path, partial(self.read, table), insert)]
        quarantine_table = RewritableTable.of_folder(self.spark, quarantine_path)
        return [*targets, quarantine_table] if quarantine_table.exists() else targets

    def row_counts(self, tables: Iterable[str] = TABLES) -> DataFrame:
        """Return the loaded and rejected row counts for each table."""
        loaded_dfs, rejected_dfs = {}, {}
        for table in tables:
            loaded_dfs[self.name_of(table)] = self.read(table)
            if (rejected_df := self.rejected(table)) is not None:
                rejected_dfs[self.name_of(table)] = rejected_df
        return count_rows(loaded_rows=loaded_dfs, rejected_rows=rejected_dfs).fillna(0)

    def _insert(self, table: str, df: DataFrame, overwrite: bool) -> None:
        df = df.select(self.read(table).columns)
        if self._is_kept_by_day(table):
            # Unlike a repartition, a rebalance splits a skewed date partition across tasks.
            df = df.hint("rebalance", DATE_KEY_COLUMN)
        df.write.insertInto(self.name_of(table), overwrite)

    def _create(self, table: str) -> None:
        is_partitioned = self._is_kept_by_day(table)
        path = self._folder(table, table)
        make_folder(self.spark, path)
        layout = f"OPTIONS (partitionOverwriteMode 'static') PARTITIONED BY ({DATE_KEY_COLUMN})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({TABLES[table].schema.toDDL()}) "
            f"USING PARQUET {layout if is_partitioned else ''} LOCATION ?",
            [self.name_of(table), path],
        )
        if is_partitioned:
            self.spark.catalog.recoverPartitions(self.name_of(table))

    def _is_kept_by_day(self, table: str) -> bool:
        if not (table.startswith("fact_") and DATE_KEY_COLUMN in TABLES[table].columns):
            return False
        entries = list_names(self.spark, self._folder(table, table))
        return (
            entries[0].startswith(f"{DATE_KEY_COLUMN}=")
            if entries
            else self._partition_facts
        )

    def _folder(self, table: str, *parts: str) -> str:
        return join_path(self._folders[self._schema_of[table]], *parts)


def split_by_length(
    df: DataFrame, max_lengths: Mapping[str, int]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid and rejected rows using per-column string length limits.

    Rejected rows get a `too_long` column listing the columns that exceeded their limits.
    """
    violations = {
        name: is_true(length(name) > limit) for name, limit in max_lengths.items()
    }
    is_rejected = reduce(or_, violations.values(), lit(False))
    failed_columns = array(
        *[when(condition, name) for name, condition in violations.items()]
    )
    too_long = array_compact(failed_columns.cast("array<string>"))
    return df.filter(~is_rejected), df.filter(is_rejected).withColumn(
        "too_long", too_long
    )
