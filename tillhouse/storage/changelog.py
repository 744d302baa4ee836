"""An append-only Parquet table of numbered batches, with write cost proportional to batch size.

Each batch writes to its own folder, then commits a small manifest listing the active folders.
Updates are merged on read. Compaction runs once the combined size of newer folders reaches that of
the preceding folder, so each row is rewritten a logarithmic number of times.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.operators.frames import create_empty_df
from tillhouse.storage.files import (
    exists,
    join_path,
    list_names,
    publish_text,
    read_text,
    get_size_bytes,
)

MIN_COMPACTED_FOLDERS = 8
# Without a merge function, compaction only serves to avoid small files, so large folders skip it.
LARGE_FOLDER_BYTES = 1 << 30

MergeFunction = Callable[[DataFrame], DataFrame]


def merge_latest_by_key(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""
    return lambda df: deduplicate_by_max(df, keys, ["batch"])


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table stored in `folder`. Supports one writer at a time.

    `merge` receives rows with their `batch` column and reduces them to the current state. It must
    give the same result if some consecutive batches have already been merged.
    """

    spark: SparkSession
    folder: str
    schema: str
    merge: MergeFunction | None = None

    def append(self, df: DataFrame, batch: int) -> None:
        """Append a batch idempotently, skipping the write if its ID is already committed."""
        if exists(self.spark, self._manifest_path(batch)):
            # Streaming state only advances if the batch is evaluated, so run a no-op write.
            df.write.format("noop").mode("overwrite").save()
            return
        folder_sizes = self._manifest()
        folder_sizes |= self._write(
            df.withColumn("batch", lit(batch).cast("long")), str(batch)
        )
        if to_compact := self._due_for_compaction(folder_sizes):
            folder_sizes = {
                name: size
                for name, size in folder_sizes.items()
                if name not in to_compact
            }
            folder_sizes |= self._write(
                self._merged(to_compact).hint("rebalance"), f"{batch}-compacted"
            )
        publish_text(self.spark, self._manifest_path(batch), json.dumps(folder_sizes))

    def read(self) -> DataFrame:
        """Return the merged snapshot as of the last committed batch."""
        return self._merged(list(self._manifest())).drop("batch")

    def superseded_folders(self) -> list[str]:
        """List the folders replaced by compaction, for a retention job to delete."""
        last_batch = self._last_batch()
        manifest = self._manifest()
        names = list_names(self.spark, self._path())
        committed_names = (
            name for name in names if int(name.partition("-")[0]) <= last_batch
        )
        return [self._path(name) for name in committed_names if name not in manifest]

    def _due_for_compaction(self, folder_sizes: dict[str, int]) -> list[str]:
        names = list(folder_sizes)
        newer_bytes = 0
        to_compact = []
        for index in reversed(range(len(names))):
            size = folder_sizes[names[index]]
            if self.merge is None and size >= LARGE_FOLDER_BYTES:
                break
            if size <= newer_bytes:
                to_compact = names[index:]
            newer_bytes += size
        return to_compact if len(to_compact) >= MIN_COMPACTED_FOLDERS else []

    def _merged(self, names: list[str]) -> DataFrame:
        schema = f"{self.schema}, batch bigint"
        if not names:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*map(self._path, names))
        return self.merge(df) if self.merge else df

    def _write(self, df: DataFrame, name: str) -> dict[str, int]:
        df.write.parquet(self._path(name), "overwrite")
        return {name: get_size_bytes(self.spark, self._path(name))}

    def _manifest(self) -> dict[str, int]:
        """Return the size in bytes of each active folder, oldest first."""
        last_batch = self._last_batch()
        return (
            json.loads(read_text(self.spark, self._manifest_path(last_batch)))
            if last_batch >= 0
            else {}
        )

    def _last_batch(self) -> int:
        names = list_names(self.spark, join_path(self.folder, "manifests"))
        return max((int(name.removesuffix(".json")) for name in names), default=-1)

    def _manifest_path(self, batch: int) -> str:
        return join_path(self.folder, "manifests", f"{batch}.json")

    def _path(self, *name: str) -> str:
        return join_path(self.folder, "batches", *name)
