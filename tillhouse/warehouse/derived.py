"""Dimension and fact tables derived from the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.operators.joins import join_dimension
from tillhouse.operators.surrogate_keys import assign_surrogate_keys
from tillhouse.warehouse.model import TABLES


def warehouse_sites(inventory: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return inventory sites not in `known`, with surrogate keys assigned in code point order."""
    locations = inventory.select(col("warehouse").alias("warehouse_location"))
    sites = assign_surrogate_keys(
        locations, "warehouse_location", "warehouse_id", known
    )
    return sites.select(col("warehouse_id").cast("int"), "warehouse_location")


def inventory_facts(
    inventory: DataFrame, sites: DataFrame, products: DataFrame
) -> DataFrame:
    """Inner join inventory records to the warehouse and product dimensions.

    Each record appears once per matching product row. Unmatched records are dropped.
    """
    site_ids = sites.select(
        "warehouse_id", col("warehouse_location").alias("warehouse")
    )
    inventory_with_site_ids = join_dimension(
        inventory, site_ids, ["warehouse"], "inner"
    )
    matched_df = join_dimension(
        inventory_with_site_ids, products.select("product_id"), ["product_id"], "inner"
    )
    return matched_df.select(*TABLES["fact_inventory"].columns)


def click_facts(clicks: DataFrame) -> DataFrame:
    """Select the fact columns from attributed clicks, dropping the nanosecond `click_time`."""
    return clicks.select(*TABLES["fact_ad_clicks"].columns)


# Each function takes the tables listed in its `TableSpec.derived_from`, in that order.
DERIVATIONS = {
    "dim_warehouse": warehouse_sites,
    "fact_inventory": inventory_facts,
    "fact_ad_clicks": click_facts,
}
