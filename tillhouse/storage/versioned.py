"""A partitioned Parquet table with atomic, idempotent batch commits.

Plain Parquet can't be overwritten by a query that reads it, and an interrupted write leaves it
corrupt. Here each batch writes its changed partitions to a new folder, then commits a small
manifest listing the current folders. Readers therefore never see a partial batch, and a batch id
that is already committed is skipped. Each table supports a single writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, pmod

from tillhouse.functions.columns import floor_div
from tillhouse.functions.times import SECONDS_PER_DAY, time_bucket
from tillhouse.operators.frames import create_empty_df
from tillhouse.operators.joins import split_by_key_bitmap
from tillhouse.storage.files import (
    exists,
    join_path,
    list_names,
    pin_settings,
    publish_text,
    read_text,
)

# Partition numbers wrap at MAX_PARTITIONS, and a partition is rewritten once it spans MAX_PIECES
# folders. Together they bound the size of a manifest and of every list of partitions or folders.
MAX_PARTITIONS = 4096
MAX_PIECES = 32
# Rewritten partitions are compacted once their average file count exceeds this limit.
MAX_FILES = 128
IDS_PER_PARTITION = 5_000_000
DAYS_PER_PARTITION = 30
_PARTITION_COL = "part"


class Partitioning(NamedTuple):
    """A partition `number` expression and a `description` that is fixed after the first write.

    `identifier` is the id column when the table is partitioned by id range.
    """

    number: Column
    description: str
    identifier: str | None = None


def partition_by_id_range(
    id_col: str, range_size: int = IDS_PER_PARTITION
) -> Partitioning:
    """Partition by ranges of `range_size` ids, so a batch of new ids affects few partitions."""
    number = _wrap_partition_number(floor_div(id_col, range_size))
    return Partitioning(number, f"{range_size} ids of {id_col}", id_col)


def partition_by_period(time_col: str, days: int = DAYS_PER_PARTITION) -> Partitioning:
    """Partition by periods of `days` UTC days."""
    return Partitioning(
        _wrap_partition_number(time_bucket(time_col, days * SECONDS_PER_DAY)),
        f"{days} days of {time_col}",
    )


@dataclass(frozen=True, eq=False)
class VersionedTable:
    """A versioned table stored in `folder`.

    Build `partition` with `partition_by_id_range(...)` or `partition_by_period(...)`.
    """

    spark: SparkSession
    folder: str
    schema: str
    partition: Partitioning

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all), optionally as they were before a batch."""
        return self._scan(
            (partition, batch)
            for partition, batches in self._manifest(before).items()
            if partitions is None or partition in partitions
            for batch in batches
        )

    def written_by(self, batch: int) -> DataFrame:
        """Return the rows written by a committed batch, including rewritten rows."""
        return self._scan(
            (partition, batch) for partition in self._partitions_written(batch)
        )

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition numbers of `df` (at most `MAX_PARTITIONS`)."""
        return {
            number
            for (number,) in df.select(self.partition.number).distinct().collect()
        }

    def has_batch(self, batch: int) -> bool:
        """Return whether the batch is committed."""
        return exists(self.spark, self._manifest_path(batch))

    def next_batch(self) -> int:
        """Return the id following the last committed batch."""
        return max(self._batches(), default=-1) + 1

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows, rewriting only the partitions that have reached `MAX_PIECES` folders."""
        to_compact = {
            number
            for number, batches in self._manifest().items()
            if len(batches) >= MAX_PIECES
        }
        self.replace(
            to_compact,
            self.read(to_compact).unionByName(df) if to_compact else df,
            batch,
        )

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> set[int]:
        """Upsert by applying `combine` to the union of `updates_df` and the partitions it affects.

        With id range partitioning, `combine` must process each id independently: existing rows
        whose ids aren't in `updates_df` may bypass it.

        Returns the affected partitions. `updates_df` is evaluated multiple times, so it should be
        materialized or cheap to compute.
        """
        affected_partitions = self.partitions_of(updates_df)
        existing_df = self.read(affected_partitions)
        unchanged_df = None
        if self.partition.identifier:
            existing_df, unchanged_df = split_by_key_bitmap(
                existing_df, updates_df, self.partition.identifier
            )
        self.replace(
            affected_partitions,
            combine(existing_df.unionByName(updates_df)),
            batch,
            unchanged_df,
        )
        return affected_partitions

    def replace(
        self,
        partitions: Collection[int],
        df: DataFrame,
        batch: int | None = None,
        kept: DataFrame | None = None,
    ) -> None:
        """Atomically truncate the given partitions and insert `df` and `kept`.

        `kept` holds rows read from files with this partitioning. They are already co-located, so
        they are copied without a shuffle unless the files need compaction.
        """
        batch = self.next_batch() if batch is None else batch
        if self.has_batch(batch):
            return
        pin_settings(
            self.spark, self.folder, f"partitions of {self.partition.description}"
        )
        if kept is not None and self._is_fragmented(partitions):
            df, kept = df.unionByName(kept), None
        partitioned_df = df.withColumn(_PARTITION_COL, self.partition.number).hint(
            "rebalance", _PARTITION_COL
        )
        if kept is not None:
            partitioned_df = partitioned_df.unionByName(
                kept.withColumn(_PARTITION_COL, self.partition.number)
            )
        partitioned_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self._batch_folder(batch), partitionBy=_PARTITION_COL)
        manifest = {
            partition: batches
            for partition, batches in self._manifest().items()
            if partition not in partitions
        }
        for partition in self._partitions_written(batch):
            manifest.setdefault(partition, []).append(batch)
        publish_text(self.spark, self._manifest_path(batch), json.dumps(manifest))

    def superseded_folders(self) -> list[str]:
        """List folders the current manifest no longer references, for a retention job to delete."""
        manifest = self._manifest()
        return [
            self._partition_folder(partition, batch)
            for batch in self._batches()
            for partition in self._partitions_written(batch)
            if batch not in manifest.get(partition, ())
        ]

    def _is_fragmented(self, partitions: Collection[int]) -> bool:
        return len(self.read(partitions).inputFiles()) > MAX_FILES * len(partitions)

    def _scan(self, partition_batches) -> DataFrame:
        folders = [
            self._partition_folder(partition, batch)
            for partition, batch in partition_batches
        ]
        if not folders:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _manifest(self, before: int | None = None) -> dict[int, list[int]]:
        batches = [
            batch for batch in self._batches() if before is None or batch < before
        ]
        if not batches:
            return {}
        raw_manifest = json.loads(
            read_text(self.spark, self._manifest_path(max(batches)))
        )
        return {
            int(partition): batch_ids for partition, batch_ids in raw_manifest.items()
        }

    def _batches(self) -> list[int]:
        names = list_names(self.spark, join_path(self.folder, "manifests"))
        return sorted(int(name.removesuffix(".json")) for name in names)

    def _partitions_written(self, batch: int) -> list[int]:
        names = list_names(self.spark, self._batch_folder(batch))
        return [int(name.removeprefix(f"{_PARTITION_COL}=")) for name in names]

    def _manifest_path(self, batch: int) -> str:
        return join_path(self.folder, "manifests", f"{batch}.json")

    def _batch_folder(self, batch: int) -> str:
        return join_path(self.folder, "batches", str(batch))

    def _partition_folder(self, partition: int, batch: int) -> str:
        return join_path(self._batch_folder(batch), f"{_PARTITION_COL}={partition}")


def _wrap_partition_number(number: Column) -> Column:
    return coalesce(pmod(number, lit(MAX_PARTITIONS)).cast("int"), lit(0))
