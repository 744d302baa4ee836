"""Incrementally update the whole warehouse from deliveries of new raw rows."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_dimension, split_by_key_bitmap
from tillhouse.plans.refresh import table_totals
from tillhouse.plans.steps import run_concurrently
from tillhouse.sources.raw import read_raw
from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.storage.files import (
    exists,
    join_path,
    list_names,
    publish_text,
    read_text,
)
from tillhouse.storage.scratch import TempWorkspace
from tillhouse.storage.versioned import (
    IDS_PER_PARTITION,
    MAX_PARTITIONS,
    VersionedTable,
    partition_by_id_range,
    partition_by_period,
)
from tillhouse.transform.calendar import read_calendar, with_date_key
from tillhouse.transform.sales import (
    LINE_QUALITY_RULE,
    ORDER_QUALITY_RULE,
    with_order_totals,
)
from tillhouse.transform.tables import CLEAN_TABLES
from tillhouse.transform.zone import DEFAULT_AS_OF_DATE
from tillhouse.warehouse.derived import click_facts, inventory_facts, warehouse_sites
from tillhouse.warehouse.model import AMOUNT_COLUMNS, TABLES
from tillhouse.warehouse.store import split_by_length

CONTROL_COLUMNS = {
    **AMOUNT_COLUMNS,
    "fact_ad_clicks": "discount_percent",
    "fact_inventory": "stock_quantity",
}

_LINES = "fact_order_items"
_CLICKS = "temp_fact_ad_clicks"
# The id column used to range-partition and recompute a table, where it isn't the primary key.
_RANGE_PARTITION_KEYS = {
    _LINES: "order_id",
    "fact_returns": "order_id",
    _CLICKS: "click_id",
}
_STOCK_DAYS_PER_PARTITION = 90
# The upstream tables that each table depends on.
_DEPENDENCIES = {name: table.derived_from for name, table in TABLES.items()} | {
    "fact_orders": [_LINES],
    "fact_returns": [_LINES],
    _CLICKS: ["dim_campaigns"],
}


@dataclass(frozen=True)
class IncrementalWarehouse:
    """Keeps the sixteen tables in `folder` equal to a full load of all rows delivered so far.

    Only warehouse ids differ from a full load: once assigned, they never change. A delivery reads
    and rewrites only the id-range partitions it affects. The exceptions are late-arriving campaigns
    and products, which require a scan of the stored clicks and inventory readings. Within a
    partition, unaffected rows are copied without a shuffle.
    """

    spark: SparkSession
    folder: str
    calendar_dir: str | None = None
    as_of: date = DEFAULT_AS_OF_DATE
    ids_per_partition: int = IDS_PER_PARTITION

    def apply(self, name: str, delivery_dir: str) -> None:
        """Load a directory of twelve raw tables, unless the delivery `name` was already applied.

        If a run is interrupted, retry the same delivery. Others are rejected until it completes.
        """
        log_dir = join_path(self.folder, "deliveries")
        batch_ids = range(len(list_names(self.spark, join_path(log_dir, "begun"))))
        begun = [
            read_text(self.spark, join_path(log_dir, "begun", str(n)))
            for n in batch_ids
        ]

        def is_applied(batch: int) -> bool:
            return exists(self.spark, join_path(log_dir, "applied", str(batch)))

        batch = [*begun, name].index(name)
        if is_applied(batch):
            return
        if batch and not is_applied(batch - 1):
            raise RuntimeError(f"the delivery {begun[-1]} has to be finished first")
        raw_tables = run_concurrently(
            self.spark, lambda t: read_raw(self.spark, delivery_dir, t), RAW_SCHEMAS
        )
        if name not in begun:
            publish_text(self.spark, join_path(log_dir, "begun", str(batch)), name)
        with TempWorkspace() as workspace:
            run_concurrently(
                self.spark,
                _BatchUpdate(self, raw_tables, batch, workspace).run,
                TABLES,
                _DEPENDENCIES,
            )
        publish_text(self.spark, join_path(log_dir, "applied", str(batch)), name)

    def read(self, table: str) -> DataFrame:
        """Return a table's current rows."""
        return self.stored(table).read()

    def rejected(self, table: str) -> DataFrame:
        """Return a table's quarantined rows, with the offending columns in `too_long`."""
        return self.stored(table, "quarantine").read()

    def control_totals(self) -> DataFrame:
        """Return the `row_count` and `CONTROL_COLUMNS` total of each star schema table."""
        totals = table_totals(self.read, "dw.{}".format, CONTROL_COLUMNS)
        return totals.withColumnRenamed("amount", "control_total")

    def stored(self, table: str, kind: str = "tables") -> VersionedTable:
        """Return the versioned table of a `kind`: `tables`, `quarantine` or `seen` (distinct raw rows)."""
        model = TABLES[table]
        schema = (RAW_SCHEMAS[model.source] if kind == "seen" else model.schema).toDDL()
        if kind == "quarantine":
            schema += ", too_long ARRAY<STRING>"
        if key := _get_range_partition_key(table):
            partition = partition_by_id_range(key, self.ids_per_partition)
        else:
            partition = partition_by_period("last_updated", _STOCK_DAYS_PER_PARTITION)
        return VersionedTable(
            self.spark, join_path(self.folder, kind, table), schema, partition
        )


class _BatchUpdate:
    """Applies one delivery to the warehouse tables.

    Each table's update is derived from the delivery, the table's rows before `batch` and its
    upstream tables. The update is committed under `batch`, so retries are idempotent.
    """

    def __init__(
        self,
        warehouse: IncrementalWarehouse,
        raw_tables: dict[str, DataFrame],
        batch: int,
        workspace: TempWorkspace,
    ) -> None:
        self.live = warehouse
        self.raw = raw_tables
        self.batch = batch
        self.workspace = workspace
        self._arrived: dict[str, DataFrame] = {}
        self._rewritten: dict[str, set[int]] = {}

    def run(self, table: str) -> None:
        """Bring one table up to date."""
        handlers: dict[str, Callable[[str], None]] = {
            "dim_date": self._replace_calendar,
            _LINES: self._merge_lines,
            "fact_orders": self._repair_orders,
            "fact_returns": self._repair_returns,
            _CLICKS: self._repair_clicks,
            "fact_ad_clicks": self._follow_clicks,
            "dim_warehouse": self._add_sites,
            "fact_inventory": self._add_stock_facts,
        }
        handlers.get(table, self._add_new_rows)(table)

    @cached_property
    def _calendar(self) -> DataFrame:
        return read_calendar(self.live.spark, self.live.calendar_dir)

    def _replace_calendar(self, table: str) -> None:
        self._replace(table, range(MAX_PARTITIONS), self._calendar)

    def _add_new_rows(self, table: str) -> None:
        outputs = self._parts(table, self._cleaned(table, self._unseen(table)))
        for target, output_df in outputs.items():
            target.append(output_df, self.batch)
        self._arrived[table] = next(iter(outputs.values()))

    def _merge_lines(self, table: str) -> None:
        lines = self.workspace.store(
            table, self._cleaned(table, self.raw["order_items"])
        )
        self.live.stored(table).merge(
            lines,
            lambda df: deduplicate_by_min(
                df, LINE_QUALITY_RULE.key, LINE_QUALITY_RULE.prefer
            ),
            self.batch,
        )
        self._arrived[table] = lines

    def _repair_orders(self, table: str) -> None:
        headers = ORDER_QUALITY_RULE.complete(self.raw["orders"])

        def recompute(read_affected: Callable[..., DataFrame]) -> DataFrame:
            existing_df = union_by_name(
                [read_affected(table), read_affected(table, "quarantine")]
            ).select(headers.columns)
            orders = with_order_totals(
                headers.union(existing_df).distinct(), read_affected(_LINES)
            )
            return self.workspace.store(
                table, with_date_key(orders, "order_date", self._calendar)
            )

        self._repair(table, [headers, self._arrived[_LINES]], recompute)

    def _repair_returns(self, table: str) -> None:
        new_df = self._unseen(table)
        lines = self._arrived[_LINES]
        seen_table = self.live.stored(table, "seen")
        existing_df = seen_table.read(
            seen_table.partitions_of(lines), before=self.batch
        )

        def recompute(read_affected: Callable[..., DataFrame]) -> DataFrame:
            returns = union_by_name(
                [new_df, read_affected(table, "seen", before=self.batch)]
            )
            return self.workspace.store(
                table, self._cleaned(table, returns, read_affected(_LINES))
            )

        self._repair(
            table, [new_df, _filter_by_ids(existing_df, lines, "order_id")], recompute
        )

    def _repair_clicks(self, table: str) -> None:
        existing_df = self.live.stored(table, "seen").read(before=self.batch)
        backfill_df = _filter_by_ids(
            existing_df, self._arrived["dim_campaigns"], "campaign_id"
        )
        new_df = self._unseen(table)
        campaigns = self.live.read("dim_campaigns")

        def recompute(read_affected: Callable[..., DataFrame]) -> DataFrame:
            clicks = union_by_name(
                [new_df, read_affected(table, "seen", before=self.batch)]
            )
            return self._cleaned(table, clicks, campaigns)

        self._repair(table, [new_df, backfill_df], recompute)

    def _follow_clicks(self, table: str) -> None:
        partitions = self._rewritten[_CLICKS]
        facts = click_facts(self.live.stored(_CLICKS).read(partitions))
        self._replace(table, partitions, facts.limit(0), kept=facts)

    def _add_sites(self, table: str) -> None:
        sites = self.live.stored(table)
        existing_df = sites.read(before=self.batch)
        sites.append(
            warehouse_sites(self._arrived["inventory"], existing_df), self.batch
        )

    def _add_stock_facts(self, table: str) -> None:
        """Append facts for new inventory readings and backfill earlier readings of new products."""
        sites = self.live.read("dim_warehouse")
        existing_df = self.live.stored("inventory").read(before=self.batch)
        existing_df, _ = split_by_key_bitmap(
            existing_df, self._arrived["dim_products"], "product_id"
        )
        new_df = inventory_facts(
            self._arrived["inventory"], sites, self.live.read("dim_products")
        )
        backfill_df = inventory_facts(existing_df, sites, self._arrived["dim_products"])
        self.live.stored(table).append(new_df.union(backfill_df), self.batch)

    def _unseen(self, table: str) -> DataFrame:
        """Return the delivered rows, excluding previously seen ones if the source is deduplicated."""
        source = TABLES[table].source
        quality_rule = CLEAN_TABLES[source].screen
        raw_df = self.raw[source]
        if not (quality_rule and quality_rule.unique):
            return raw_df
        seen_table = self.live.stored(table, "seen")
        existing_df = seen_table.read(
            seen_table.partitions_of(raw_df), before=self.batch
        )
        existing_df, _ = split_by_key_bitmap(
            existing_df, raw_df, _get_range_partition_key(table)
        )
        new_df = join_dimension(
            quality_rule.kept(raw_df),
            existing_df,
            raw_df.columns,
            "left_anti",
            match_nulls=True,
        )
        new_df = self.workspace.store(f"unseen {table}", new_df)
        seen_table.append(new_df, self.batch)
        return new_df

    def _cleaned(
        self, table: str, raw_df: DataFrame, parent_df: DataFrame | None = None
    ) -> DataFrame:
        spec = CLEAN_TABLES[TABLES[table].source]
        cleaned_df = spec.build(raw_df, lambda _: parent_df, self.live.as_of)
        return (
            with_date_key(cleaned_df, spec.dated_by, self._calendar)
            if spec.dated_by
            else cleaned_df
        )

    def _repair(
        self,
        table: str,
        changes: list[DataFrame],
        recompute: Callable[[Callable], DataFrame],
    ) -> None:
        """Replace the rows whose range partition key occurs in `changes` with `recompute`'s output.

        `recompute` receives a function that reads only the affected ids from any stored table.
        """
        key = _get_range_partition_key(table)
        affected_ids = (
            union_by_name(df.select(key) for df in changes).dropna().distinct()
        )
        affected_ids = self.workspace.store(f"ids of {table}", affected_ids)
        partitions = self._rewritten[table] = self.live.stored(table).partitions_of(
            affected_ids
        )

        def read_affected(
            name: str, kind: str = "tables", before: int | None = None
        ) -> DataFrame:
            return _filter_by_ids(
                self.live.stored(name, kind).read(partitions, before), affected_ids, key
            )

        existing_dfs = (
            self.live.stored(table, kind).read(partitions)
            for kind in ("tables", "quarantine")
        )
        candidates, unchanged_df = split_by_key_bitmap(
            union_by_name(existing_dfs), affected_ids, key
        )
        false_positives = join_dimension(candidates, affected_ids, [key], "left_anti")
        self._replace(
            table,
            partitions,
            union_by_name([recompute(read_affected), false_positives]),
            unchanged_df,
        )

    def _replace(
        self,
        table: str,
        partitions: Collection[int],
        df: DataFrame,
        kept: DataFrame | None = None,
    ) -> None:
        kept_dfs = () if kept is None else self._parts(table, kept).values()
        for (target, output_df), kept_df in zip_longest(
            self._parts(table, df).items(), kept_dfs
        ):
            target.replace(partitions, output_df, self.batch, kept_df)

    def _parts(self, table: str, df: DataFrame) -> dict[VersionedTable, DataFrame]:
        """Split rows between the table and, if it has text length limits, its quarantine table."""
        model = TABLES[table]
        valid_df, rejected_df = split_by_length(
            conform_to_schema(df, model.schema), model.text_limits
        )
        quarantine = (
            {self.live.stored(table, "quarantine"): rejected_df}
            if model.text_limits
            else {}
        )
        return {self.live.stored(table): valid_df, **quarantine}


def _filter_by_ids(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return rows whose `key` is in `ids`. A bitmap prefilter keeps most others out of the shuffle."""
    candidates, _ = split_by_key_bitmap(df, ids, key)
    return join_dimension(candidates, ids.select(key), [key], "left_semi")


def _get_range_partition_key(table: str) -> str | None:
    return _RANGE_PARTITION_KEYS.get(table, TABLES[table].primary_key)
