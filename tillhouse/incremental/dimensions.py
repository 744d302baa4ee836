"""Append-only dimensions whose surrogate keys are stable across loads."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.surrogate_keys import assign_surrogate_keys
from tillhouse.storage.versioned import VersionedTable, partition_by_id_range
from tillhouse.warehouse.derived import warehouse_sites


class SiteDimension:
    """The warehouse dimension stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "warehouse_id int, warehouse_location string, first_load int"
        self._table = VersionedTable(
            spark, folder, schema, partition_by_id_range("warehouse_id")
        )

    def extend(self, inventory_logs: DataFrame, load_number: int) -> None:
        """Append the sites in the inventory log that are not yet in the dimension."""
        new_sites = warehouse_sites(inventory_logs, self.read())
        self._table.append(new_sites.withColumn("first_load", lit(load_number)))

    def read(self) -> DataFrame:
        """Return each site with its ID and the number of the load that added it."""
        return self._table.read()


class CustomerKeyMap:
    """The mapping from customer ID to dense surrogate key, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = "customer_id bigint, customer_key bigint, is_placeholder boolean"
        self._table = VersionedTable(
            spark, folder, schema, partition_by_id_range("customer_key")
        )

    def add_customers(self, customers: DataFrame) -> None:
        """Assign surrogate keys to new customers."""
        self._add(customers, is_placeholder=False)

    def add_placeholders(self, facts: Iterable[DataFrame]) -> None:
        """Assign keys to customers found only in fact tables, so that no fact row is orphaned."""
        self._add(
            union_by_name(df.select("customer_id") for df in facts), is_placeholder=True
        )

    def read(self) -> DataFrame:
        """Return each customer ID with its key and whether it was added as a placeholder."""
        return self._table.read()

    def _add(self, df: DataFrame, is_placeholder: bool) -> None:
        new_members = assign_surrogate_keys(
            df, "customer_id", "customer_key", self.read()
        )
        self._table.append(
            new_members.withColumn("is_placeholder", lit(is_placeholder))
        )
