"""Row filtering rules shared by the cleaning job and its audit."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, lit, struct

from tillhouse.operators.dedup import (
    deduplicate_by_min,
    get_exact_duplicates,
    get_key_duplicates,
)

MISSING_VALUE = "missing_value"
DUPLICATE = "repeated"


@dataclass(frozen=True)
class RowFilter:
    """Drops rows with missing required values, then deduplicates the rest.

    Attributes:
        required: Columns that must not be null or NaN.
        unique: Whether to drop duplicates.
        key: Columns to deduplicate on. Defaults to all columns.
        prefer: Tie-breaker columns. With a `key`, the row with the smallest values is kept.
        prepare: Transformation applied before filtering.
    """

    required: Sequence[str] = ()
    unique: bool = True
    key: Sequence[str] = ()
    prefer: Sequence[str] = ()
    prepare: Callable[[DataFrame], DataFrame] | None = None

    def complete(self, raw_df: DataFrame) -> DataFrame:
        """Return the prepared rows that have all required values, including duplicates."""
        df = self._prepared(raw_df)
        return df.filter(~self._lacks_value(df))

    def kept(self, raw_df: DataFrame) -> DataFrame:
        """Return the prepared rows that pass the filter."""
        df = self.complete(raw_df)
        if not self.unique:
            return df
        return (
            deduplicate_by_min(df, self.key, self.prefer) if self.key else df.distinct()
        )

    def dropped(self, raw_df: DataFrame) -> DataFrame:
        """Return the `reason` and original `raw_row` for each dropped row."""
        df = self._prepared(raw_df.withColumn("raw_row", struct(*raw_df.columns)))
        is_incomplete = self._lacks_value(df)
        incomplete_df = df.filter(is_incomplete).select(
            lit(MISSING_VALUE).alias("reason"), "raw_row"
        )
        if not self.unique:
            return incomplete_df
        if self.key or self.prepare:
            duplicates_df = get_key_duplicates(
                df.filter(~is_incomplete), self.key or raw_df.columns, self.prefer
            )
        else:
            duplicates_df = get_exact_duplicates(
                df.filter(~is_incomplete).select("raw_row")
            )
        return incomplete_df.unionByName(
            duplicates_df.select(lit(DUPLICATE).alias("reason"), "raw_row")
        )

    def _prepared(self, raw_df: DataFrame) -> DataFrame:
        return self.prepare(raw_df) if self.prepare else raw_df

    def _lacks_value(self, df: DataFrame) -> Column:
        # Use per-column predicates because, unlike dropna, they are pushed down to the Parquet scan.
        dtypes = dict(df.dtypes)
        conditions = [col(name).isNull() for name in self.required]
        conditions += [
            isnan(name) for name in self.required if dtypes[name] in ("double", "float")
        ]
        return reduce(or_, conditions, lit(False))
