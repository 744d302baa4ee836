"""Detect inconsistent label spellings that would split one report group into several."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct

from tillhouse.functions.text import normalize_label
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.scratch import materialize

# The text columns that reports group by or match exactly.
LABEL_COLUMNS = {
    "orders": ("order_status",),
    "products": ("category", "brand"),
    "customers": ("gender", "location"),
    "inventory_logs": ("warehouse",),
    "shipments": ("carrier", "shipment_status"),
    "returns": ("reason",),
    "reviews": ("sentiment",),
    "ad_clicks": ("ad_platform",),
    "web_sessions": ("device_type", "browser"),
    "cart_activity": ("activity_type",),
}


def spellings(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot `columns` into `column_name` and `spelling` pairs, dropping nulls."""
    return rows.unpivot([], list(columns), "column_name", "spelling").dropna()


def find_label_variants(label_values: DataFrame) -> DataFrame:
    """Return each variant spelling alongside its canonical spelling.

    `label_values` is the output of `spellings` plus a `table_name` column. Spellings match if they
    differ only in leading or trailing spaces and ASCII case. The canonical spelling is the most
    frequent one, with ties going to the first in code point order.
    """
    spelling_counts = materialize(
        label_values.groupBy(label_values.columns).agg(count("*").alias("row_count"))
    )
    normalized = spelling_counts.withColumn("label", normalize_label("spelling"))
    label_keys = ["table_name", "column_name", "label"]
    canonical_spellings = normalized.groupBy(*label_keys).agg(
        min_by("spelling", struct(-col("row_count"), "spelling")).alias(
            "usual_spelling"
        ),
        F.max("row_count").alias("usual_rows"),
    )
    joined = join_dimension(normalized, canonical_spellings, label_keys, "inner").drop(
        "label"
    )
    return joined.filter(col("spelling") != col("usual_spelling"))
