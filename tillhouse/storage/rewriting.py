"""Rewrite a Parquet table in place without losing data if the job is interrupted."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import (
    draft_folder,
    exists,
    join_path,
    list_names,
    get_modification_time,
    publish_text,
)
from tillhouse.storage.parquet import replace_folder

_COMMIT_MARKER = "_SETTLED"


@dataclass(frozen=True)
class RewritableTable:
    """A table stored in `folder`, accessed through the given `read` and `overwrite` functions.

    New data is first written to a staging folder next to the table, which is deleted once the
    overwrite succeeds. An interrupted run leaves its staging folder for the next run to recover
    from. Previous versions of the table are not retained.
    """

    spark: SparkSession
    folder: str
    read: Callable[[], DataFrame]
    overwrite: Callable[[DataFrame], object]

    @classmethod
    def of_folder(cls, spark: SparkSession, folder: str) -> RewritableTable:
        """Create a rewritable table backed by a plain Parquet folder."""
        overwrite = partial(replace_folder, folder=folder)
        return cls(spark, folder, partial(spark.read.parquet, folder), overwrite)

    def exists(self) -> bool:
        """Return whether the table exists, or existed when its last rewrite began."""
        return exists(self.spark, self.folder) or exists(self.spark, self._drafts)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply `transform` to the table and overwrite it with the result."""
        with draft_folder(self.spark, self._drafts) as staging_path:
            self.overwrite(replace_folder(transform(self.read()), staging_path))

    def recover(self) -> None:
        """Complete an interrupted rewrite whose data was fully staged. Call this before reading."""
        staging_paths = [
            join_path(self._drafts, name)
            for name in list_names(self.spark, self._drafts)
        ]
        staging_paths = [
            path
            for path in staging_paths
            if not exists(self.spark, join_path(path, _COMMIT_MARKER))
        ]
        latest_path = max([self.folder, *staging_paths], key=self._finished_at)
        if latest_path != self.folder:
            self.overwrite(self.spark.read.parquet(latest_path))
        for path in staging_paths:
            publish_text(self.spark, join_path(path, _COMMIT_MARKER), "")

    @property
    def _drafts(self) -> str:
        return f"{join_path(self.folder)}.drafts"

    def _finished_at(self, folder: str) -> int:
        return get_modification_time(self.spark, join_path(folder, "_SUCCESS"))
