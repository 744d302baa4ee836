"""Commands that run on an existing transformed zone or warehouse without reading raw tables.

`location` is the storage location of the `dw` and `staging` schemas; see `Warehouse`.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillhouse.operators.profile import profile_tables, profile_columns
from tillhouse.transform.zone import TransformedZone
from tillhouse.warehouse.enforcement import PublishedStarSchema
from tillhouse.warehouse.model import TABLES
from tillhouse.warehouse.retention import erase_inactive_customers
from tillhouse.warehouse.store import Warehouse

# Missing values in these columns are imputed by sampling, so their distinct counts don't reflect
# the source data.
_IMPUTED_COLUMNS = ("gender",)


def load_zone(
    spark: SparkSession,
    zone_dir: str,
    calendar_dir: str | None = None,
    location: str | None = None,
    partition_facts: bool = False,
) -> DataFrame:
    """Load all sixteen tables from an existing transformed zone and profile every column.

    No cleaning is applied and the zone is not modified. Fails if a table is missing or partially
    written.
    """
    warehouse = Warehouse(spark, location, partition_facts=partition_facts)
    warehouse.load(TransformedZone(spark, zone_dir, calendar_dir))
    loaded_dfs = {warehouse.name_of(table): warehouse.read(table) for table in TABLES}
    return profile_tables(loaded_dfs, _profile_columns)


def publish_star(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Publish the star schema to `folder` with primary and foreign key constraints enforced."""
    warehouse = Warehouse(spark, location)
    star_schema = PublishedStarSchema(warehouse, folder)
    star_schema.publish()
    return star_schema.balance()


def erase_customers(
    spark: SparkSession, cut_off: date, location: str | None = None
) -> DataFrame:
    """Delete customers with no activity since `cut_off` and set references to them to null."""
    return erase_inactive_customers(Warehouse(spark, location), cut_off)


def _profile_columns(rows: DataFrame) -> DataFrame:
    def build_metrics(position: int, name: str) -> dict[str, Column]:
        distinct_count = (
            lit(None).cast("long") if name in _IMPUTED_COLUMNS else count_distinct(name)
        )
        return {
            "column_position": lit(position),
            "row_count": count("*"),
            "null_count": count("*") - count(name),
            "distinct_count": distinct_count,
        }

    return profile_columns(
        rows,
        {
            name: build_metrics(position, name)
            for position, name in enumerate(rows.columns, 1)
        },
    )
