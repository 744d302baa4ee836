"""Tables maintained by batch upserts that are idempotent and independent of batch order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, coalesce, col, lit

from tillhouse.operators.dedup import deduplicate_by_max, deduplicate_by_min
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.files import join_path
from tillhouse.storage.scratch import materialize
from tillhouse.storage.versioned import (
    IDS_PER_PARTITION,
    VersionedTable,
    partition_by_id_range,
)
from tillhouse.transform.sales import LINE_QUALITY_RULE, clean_order_items, order_totals
from tillhouse.transform.shipments import DELIVERED, PENDING, SHIPPED
from tillhouse.warehouse.model import TABLES


class OrderTotals:
    """Order lines and per-order totals, stored in `folder` and range-partitioned by order id."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ids_per_partition: int = IDS_PER_PARTITION,
    ) -> None:
        amount_fields = "total_amount double, net_amount double"
        lines_schema = (
            "order_id bigint, product_id bigint, order_date timestamp, quantity bigint, "
            f"price_each double, discount_percent double, {amount_fields}"
        )
        totals_schema = f"order_id bigint, line_count bigint, {amount_fields}"
        partition = partition_by_id_range("order_id", ids_per_partition)
        self.lines = VersionedTable(
            spark, join_path(folder, "lines"), lines_schema, partition
        )
        self.totals = VersionedTable(
            spark, join_path(folder, "totals"), totals_schema, partition
        )

    def merge(self, raw_lines: DataFrame) -> None:
        """Merge raw lines into the stored lines and upsert the totals of the affected orders.

        Totals are recomputed from the stored lines, never incremented. If a run stops between the
        two steps, merging the same batch again completes it.
        """
        incoming_lines = materialize(clean_order_items(raw_lines))
        partitions = self.lines.merge(
            incoming_lines,
            lambda df: deduplicate_by_min(
                df, LINE_QUALITY_RULE.key, LINE_QUALITY_RULE.prefer
            ),
        )
        affected_ids = incoming_lines.select("order_id").distinct()
        affected_lines = join_dimension(
            self.lines.read(partitions), affected_ids, ["order_id"], "left_semi"
        )
        unchanged_df = self.totals.read(partitions).join(
            affected_ids, "order_id", "left_anti"
        )
        self.totals.replace(
            partitions, unchanged_df.unionByName(order_totals(affected_lines))
        )

    def read(self) -> DataFrame:
        """Return the line count and summed amounts for each order."""
        return self.totals.read()


class CurrentShipments:
    """One current row per shipment, stored in `folder` and range-partitioned by shipment id."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        ids_per_partition: int = IDS_PER_PARTITION,
    ) -> None:
        schema = TABLES["dim_shipments"].schema.toDDL()
        partition = partition_by_id_range("shipment_id", ids_per_partition)
        self._table = VersionedTable(spark, folder, schema, partition)

    def merge(self, shipments: DataFrame) -> None:
        """Upsert cleaned shipments, ignoring stale updates."""
        self._table.merge(materialize(furthest_advanced(shipments)), furthest_advanced)

    def read(self) -> DataFrame:
        """Return the most advanced state of each shipment."""
        return self._table.read()


def furthest_advanced(shipments: DataFrame) -> DataFrame:
    """Deduplicate by shipment id, preferring the most advanced status, then the latest dates."""
    status_rank = array_position(
        lit([PENDING, SHIPPED, DELIVERED]), col("shipment_status")
    )
    ranked_df = shipments.withColumn("_progress", coalesce(status_rank, lit(0)))
    tiebreakers = [
        "delivery_date",
        "shipment_date",
        "order_id",
        "carrier",
        "shipment_status",
    ]
    return deduplicate_by_max(
        ranked_df, ["shipment_id"], ["_progress", *tiebreakers]
    ).drop("_progress")
