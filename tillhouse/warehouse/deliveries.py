"""Incremental loading of Parquet batches with schema drift handling."""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json
from pyspark.sql.types import StructType

from tillhouse.operators.conform import (
    SchemaDifferences,
    compare_schemas,
    build_column_casts,
)
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IncrementalTable:
    """A fixed-schema table in `folder`, loaded incrementally in batches (deliveries).

    Rows with a null in any `required` column after casting are quarantined with their raw values.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    required: Sequence[str] = ()

    def append(self, batch_name: str, batch_df: DataFrame) -> SchemaDifferences:
        """Append a batch, matching columns by name, and return its schema differences.

        Reloading a batch under the same name overwrites its previous output.
        """
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", batch_name):
            raise ValueError(f"{batch_name!r} can't name the folder of a delivery")
        differences = compare_schemas(batch_df.schema, self.schema)
        logger.info("delivery %s: %s", batch_name, differences)
        casts = build_column_casts(batch_df, self.schema)
        is_missing_required = lit(False)
        for column in self.required:
            is_missing_required |= casts[column].isNull()

        accepted_df = batch_df.filter(~is_missing_required).select(
            *[expr.alias(c) for c, expr in casts.items()]
        )
        raw_json = to_json(struct("*"), {"ignoreNullFields": "false"}).alias("raw_row")
        rejected_df = batch_df.filter(is_missing_required).select(
            lit(batch_name).alias("delivery"), raw_json
        )
        replace_folder(rejected_df, join_path(self.folder, "quarantine", batch_name))
        replace_folder(accepted_df, join_path(self.folder, "rows", batch_name))
        return differences

    def read(self) -> DataFrame:
        """Read the accepted rows from all batches."""
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(join_path(self.folder, "rows"))

    def rejected(self) -> DataFrame:
        """Read the quarantined rows from all batches, serialized as JSON in `raw_row`."""
        reader = self.spark.read.option("recursiveFileLookup", True)
        return reader.parquet(join_path(self.folder, "quarantine"))
