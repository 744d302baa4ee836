"""Idempotent warehouse load jobs. Reruns overwrite existing data.

If the data lake has a transformed zone, its tables are loaded as is. Otherwise, raw tables are
first cleaned into a temporary zone, using the date dimension in `calendar_dir` or the default one.
`location` is the storage location of the `dw` and `staging` schemas; see `Warehouse`.
"""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import temporary_folder
from tillhouse.storage.scratch import get_shared_folder
from tillhouse.transform.tables import CLEAN_TABLES
from tillhouse.transform.zone import TransformedZone
from tillhouse.warehouse.model import TABLES
from tillhouse.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    partition_facts: bool = False,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Load all sixteen tables, enforcing VARCHAR limits, and count loaded and rejected rows."""
    warehouse = Warehouse(spark, location, partition_facts=partition_facts)
    _load(warehouse, data_dir, calendar_dir, TABLES, enforce_limits=True)
    return warehouse.row_counts()


def dim_warehouse(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Stage inventory and assign each site a surrogate key. VARCHAR limits aren't enforced."""
    sites = _load_derived(Warehouse(spark, location), data_dir, "dim_warehouse")
    logger.info("dim_warehouse holds %d sites", sites.count())
    return sites


def fact_inventory(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load inventory facts for known products by warehouse ID. VARCHAR limits aren't enforced."""
    return _load_derived(Warehouse(spark, location), data_dir, "fact_inventory")


def fact_ad_clicks(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    calendar_dir: str | None = None,
) -> DataFrame:
    """Load attributed clicks through their staging table. VARCHAR limits aren't enforced."""
    return _load_derived(
        Warehouse(spark, location), data_dir, "fact_ad_clicks", calendar_dir
    )


def _load_derived(
    warehouse: Warehouse, data_dir: str, table: str, calendar_dir: str | None = None
) -> DataFrame:
    tables = [*TABLES[table].derived_from, table]
    _load(warehouse, data_dir, calendar_dir, tables, enforce_limits=False)
    return warehouse.read(table)


def _load(
    warehouse: Warehouse,
    data_dir: str,
    calendar_dir: str | None,
    tables: Collection[str],
    enforce_limits: bool,
) -> None:
    spark = warehouse.spark
    if zone := TransformedZone.of_lake(spark, data_dir, calendar_dir):
        warehouse.load(zone, tables, enforce_limits)
        return
    source_tables = [
        TABLES[table].source for table in tables if TABLES[table].source in CLEAN_TABLES
    ]
    with temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
        zone = TransformedZone(spark, temp_dir, calendar_dir)
        zone.rebuild(data_dir, source_tables)
        warehouse.load(zone, tables, enforce_limits)
