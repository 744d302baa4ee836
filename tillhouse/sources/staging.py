"""Copy extracts to the staging area, one folder per table."""

from __future__ import annotations

import logging

from pyspark.sql import SparkSession

from tillhouse.plans.steps import ProgressTracker
from tillhouse.sources.raw import resolve_raw_path, read_with_merged_schema
from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.storage.files import is_same_path, join_path
from tillhouse.storage.parquet import replace_folder

logger = logging.getLogger(__name__)


def stage_tables(
    spark: SparkSession,
    extracts_dir: str,
    prefix: str,
    progress: ProgressTracker | None = None,
) -> dict[str, str]:
    """Copy the twelve extracts unchanged to `<prefix>/<table>` and return the paths by table.

    The prefix may be on any file system that Spark writes to, so no separate upload is needed.
    """
    folders = {table: join_path(prefix, table) for table in RAW_SCHEMAS}

    def stage_table(table: str) -> None:
        source_path = resolve_raw_path(spark, extracts_dir, table)
        # Overwriting the folder being read would destroy the source data.
        if not is_same_path(spark, source_path, folders[table]):
            replace_folder(read_with_merged_schema(spark, source_path), folders[table])
        logger.info("staged %s at %s", table, folders[table])

    (progress or ProgressTracker(spark)).run("stage", stage_table, folders)
    return folders
