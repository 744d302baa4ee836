"""Publish a copy of the star schema with primary and foreign key constraints enforced."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillhouse.operators.dedup import deduplicate_by_min, get_key_duplicates
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.profile import count_rows
from tillhouse.plans.refresh import table_totals
from tillhouse.plans.steps import run_concurrently
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import TempWorkspace
from tillhouse.warehouse.model import (
    AMOUNT_COLUMNS,
    TABLE_BY_PRIMARY_KEY,
    PARENT_TABLES,
    STAR_TABLES,
    TABLES,
)
from tillhouse.warehouse.store import Warehouse

NULL_KEY, ORPHAN, REPEATED = REASONS = ("null_key", "orphan", "repeated")


@dataclass(frozen=True)
class PublishedStarSchema:
    """The fourteen published tables under `folder`, with rejected rows under `quarantine`.

    A row is quarantined for the first violation found: a null primary key, a reference to an
    unpublished row (so rejections cascade), or a duplicate primary key. Deduplication keeps the
    first row in ascending order of all columns, nulls last. Values are never changed and the
    warehouse is not modified.
    """

    warehouse: Warehouse
    folder: str

    def publish(self) -> None:
        """Overwrite all published and quarantine tables, parents before children."""
        run_concurrently(
            self.warehouse.spark, self._publish, STAR_TABLES, after=PARENT_TABLES
        )

    def read(self, table: str) -> DataFrame:
        """Read a published table."""
        reader = self.warehouse.spark.read.schema(TABLES[table].schema)
        return reader.parquet(join_path(self.folder, table))

    def quarantined(self, table: str) -> DataFrame:
        """Read a table's quarantined rows, including `quarantine_reason` and `table_name`."""
        schema = f"{TABLES[table].schema.toDDL()}, quarantine_reason STRING, table_name STRING"
        return self.warehouse.spark.read.schema(schema).parquet(self._quarantine(table))

    def balance(self) -> DataFrame:
        """Report input, quarantined and published row counts and the published amount per table."""
        name_of = self.warehouse.name_of
        quarantined_dfs = {
            name_of(table): self.quarantined(table) for table in STAR_TABLES
        }
        quarantined_by_reason = {
            f"{reason}_rows": {
                name: df.filter(col("quarantine_reason") == reason)
                for name, df in quarantined_dfs.items()
            }
            for reason in REASONS
        }
        loaded_dfs = {
            name_of(table): self.warehouse.read(table) for table in STAR_TABLES
        }
        published_totals = table_totals(self.read, name_of, AMOUNT_COLUMNS)
        published_totals = published_totals.toDF(
            "table_name", "kept_rows", "kept_amount"
        )
        return count_rows(rows_in=loaded_dfs, **quarantined_by_reason).join(
            published_totals, "table_name"
        )

    def _publish(self, table: str) -> None:
        key = TABLES[table].primary_key
        with TempWorkspace() as workspace:
            flagged_df = workspace.store("judged", self._judged(table))
            quarantined_df = flagged_df.filter(col("quarantine_reason").isNotNull())
            valid_df = flagged_df.filter(col("quarantine_reason").isNull()).drop(
                "quarantine_reason"
            )
            if key:
                duplicates_df = get_key_duplicates(valid_df, [key]).withColumn(
                    "quarantine_reason", lit(REPEATED)
                )
                quarantined_df, valid_df = quarantined_df.unionByName(
                    duplicates_df
                ), deduplicate_by_min(valid_df, [key])
            quarantined_df = quarantined_df.withColumn(
                "table_name", lit(self.warehouse.name_of(table))
            )
            outputs = {
                join_path(self.folder, table): valid_df,
                self._quarantine(table): quarantined_df,
            }
            run_concurrently(
                valid_df.sparkSession,
                lambda path: replace_folder(outputs[path], path),
                outputs,
            )

    def _judged(self, table: str) -> DataFrame:
        """Read a table and set `quarantine_reason` for null primary or orphaned foreign keys."""
        spec = TABLES[table]
        df = self.warehouse.read(table)
        is_orphan = lit(False)
        for key in spec.foreign_keys:
            parent_keys = self.read(TABLE_BY_PRIMARY_KEY[key]).select(
                key, lit(True).alias(f"has_{key}")
            )
            df = join_dimension(df, parent_keys, [key])
            is_orphan |= col(key).isNotNull() & col(f"has_{key}").isNull()
        has_null_key = isnull(spec.primary_key) if spec.primary_key else lit(False)
        reason = when(has_null_key, NULL_KEY).when(is_orphan, ORPHAN)
        return df.select(*spec.columns, reason.alias("quarantine_reason"))

    def _quarantine(self, table: str) -> str:
        return join_path(self.folder, "quarantine", table)
