"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Sequence
from contextlib import ExitStack
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.files import join_path, create_temp_folder, temporary_folder
from tillhouse.storage.parquet import replace_folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for a job with no configured output path."""
    return join_path(get_shared_folder(spark), "tillhouse", f"{prefix}-{uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and return a DataFrame backed by the new files.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the copy is
    columnar and has size statistics that the optimizer uses to plan downstream joins.
    """
    spark = df.sparkSession
    return replace_folder(df, create_temp_folder(spark, _get_scratch_folder(spark)))


class TempWorkspace(ExitStack):
    """Context manager for intermediate tables in the shared folder, which are deleted on exit.

    Data needed after the `with` block must first be written elsewhere, e.g. with `materialize`.
    """

    def __init__(self) -> None:
        super().__init__()
        self._copies: dict[str, ExitStack] = {}

    def store(self, name: str, df: DataFrame, **options: str) -> DataFrame:
        """Materialize `df` as `name`, deleting the previous version once the write succeeds."""
        spark = df.sparkSession
        cleanup_stack = self.enter_context(ExitStack())
        folder = cleanup_stack.enter_context(
            temporary_folder(spark, _get_scratch_folder(spark))
        )
        materialized_df = replace_folder(df, folder, **options)
        if name in self._copies:
            self._copies[name].close()
        self._copies[name] = cleanup_stack
        return materialized_df

    def store_bucketed(self, df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
        """Store `df` as a bucketed table so joins on exactly `join_keys` don't reshuffle it."""
        spark = df.sparkSession
        table = f"tillhouse_scratch_{uuid4().hex}"
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        folder = self.enter_context(temporary_folder(spark, _get_scratch_folder(spark)))
        writer = (
            df.repartition(num_buckets, *join_keys)
            .write.bucketBy(num_buckets, *join_keys)
            .sortBy(*join_keys)
        )
        writer.saveAsTable(table, "parquet", path=folder)
        self.callback(spark.sql, "DROP TABLE IDENTIFIER(?)", [table])
        return spark.table(table)


def _get_scratch_folder(spark: SparkSession) -> str:
    return join_path(get_shared_folder(spark), "tillhouse", "scratch")
