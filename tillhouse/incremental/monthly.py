"""A fact table partitioned by month, so late-arriving rows only require reloading their months."""

from __future__ import annotations

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit
from pyspark.sql.types import StructType

from tillhouse.functions.times import utc_day
from tillhouse.operators.conform import conform_to_schema
from tillhouse.storage.files import join_path
from tillhouse.warehouse.model import TABLES

UNDATED = "undated"


@dataclass(frozen=True)
class MonthlyTable:
    """A table with `schema`, stored in `folder` and partitioned by the UTC month of column `time`.

    Months are formatted as yyyy-MM; rows with a null timestamp go to the `undated` partition. Each
    row records the `load_number` that wrote it.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    time: str

    def load(self, df: DataFrame, load_number: int) -> None:
        """Overwrite the whole table."""
        self._write(self._labelled(df, load_number), "static")

    def reload(self, df: DataFrame, months: Collection[str], load_number: int) -> None:
        """Overwrite the given months with their rows from `df`, leaving other partitions untouched."""
        for month in months:
            if month != UNDATED and not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", month):
                raise ValueError(f"{month!r} is not a month of the form yyyy-MM")
        reload_df = self._labelled(df, load_number).filter(col("month").isin(*months))
        self._write(reload_df, "dynamic")
        # Dynamic partition overwrite skips months that no longer have rows, so clear them explicitly.
        written_months = {
            month for (month,) in reload_df.select("month").distinct().collect()
        }
        for month in set(months) - written_months:
            empty_df = reload_df.drop("month").limit(0)
            empty_df.write.parquet(
                join_path(self.folder, f"month={month}"), mode="overwrite"
            )

    def read(self) -> DataFrame:
        """Return the stored rows with their `load_number` and `month`."""
        schema = f"{self.schema.toDDL()}, load_number INT, month STRING"
        return self.spark.read.schema(schema).parquet(self.folder)

    def _labelled(self, df: DataFrame, load_number: int) -> DataFrame:
        month = coalesce(date_format(utc_day(self.time), "yyyy-MM"), lit(UNDATED))
        metadata_columns = {"load_number": lit(load_number), "month": month}
        return conform_to_schema(df, self.schema).withColumns(metadata_columns)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        # Unlike a repartition, a rebalance spreads a large month over several tasks.
        writer = (
            df.hint("rebalance", "month").write.mode("overwrite").partitionBy("month")
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.folder)


def session_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """Return the web session fact table in `folder`, partitioned by session start month."""
    return MonthlyTable(
        spark, folder, TABLES["fact_web_sessions"].schema, "session_start"
    )
