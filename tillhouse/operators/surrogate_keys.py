"""Dense surrogate keys that remain stable once assigned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.operators.ordered import add_row_numbers


def assign_surrogate_keys(
    df: DataFrame, natural_key: str, surrogate_key: str, dim_df: DataFrame | None = None
) -> DataFrame:
    """Return the non-null natural keys missing from `dim_df`, each with a new surrogate key.

    Keys are assigned in ascending natural key order, starting after the dimension's maximum key or
    at 1. Numbering is distributed, so it scales from 40 sites to billions of customers.
    """
    new_keys_df = df.select(natural_key).filter(col(natural_key).isNotNull()).distinct()
    max_key = lit(0)
    if dim_df is not None:
        new_keys_df = new_keys_df.join(dim_df, natural_key, "left_anti")
        max_key = coalesce(dim_df.select(F.max(surrogate_key)).scalar(), max_key)
    numbered_df = add_row_numbers(new_keys_df, [natural_key], "_position")
    return numbered_df.select(
        natural_key, (col("_position") + max_key).alias(surrogate_key)
    )
