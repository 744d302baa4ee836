"""Column expressions and filters shared by all document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    lit,
    make_valid_utf8,
    min_by,
    sha2,
    struct,
    to_json,
)

from tillhouse.operators.joins import broadcast_if_small, join_dimension
from tillhouse.storage.scratch import materialize


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def valid_text() -> Column:
    """Return `text` with invalid UTF-8 bytes replaced by U+FFFD, treating null as empty."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def filter_documents(
    docs: DataFrame, decisions: DataFrame, by_text: bool = False
) -> DataFrame:
    """Filter `docs` by materialized `decisions` (`doc_id`, `kept`), preserving all columns.

    `decisions` has one row per row of `docs`. A duplicate id, including null, is retained if any
    of its rows is kept, with one row per distinct text; null text counts as empty. With `by_text`,
    only those of its texts whose `text_sha256` is marked as kept are retained. Only dropped or
    duplicate ids are joined, so the texts are not shuffled while those ids fit in a broadcast.
    """
    id_stats = decisions.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    flagged_ids = materialize(id_stats.filter(~col("kept") | (col("rows") > 1)))

    def join_on_doc_id(df: DataFrame, ids: DataFrame, how: str) -> DataFrame:
        same_id = equal_null("rows.doc_id", "listed.doc_id")
        return df.alias("rows").join(ids.alias("listed"), same_id, how)

    unique_docs = join_on_doc_id(
        docs, broadcast_if_small(flagged_ids.select("doc_id")), "left_anti"
    )
    duplicate_ids = flagged_ids.filter("kept").select("doc_id")
    if duplicate_ids.isEmpty():
        return unique_docs

    duplicate_ids = broadcast_if_small(duplicate_ids)
    keys = ["doc_id", "text_sha256"]
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    document = struct("*")
    duplicate_docs = join_on_doc_id(docs, duplicate_ids, "left_semi")
    duplicate_docs = duplicate_docs.select(
        document_id(), digest, document.alias("document")
    )
    # Duplicates may differ in their other columns, so pick one deterministically.
    deduplicated_df = duplicate_docs.groupBy(*keys).agg(
        min_by("document", to_json("document")).alias("row")
    )
    if by_text:
        retained_keys = join_on_doc_id(
            decisions.filter("kept"), duplicate_ids, "left_semi"
        ).select(*keys)
        deduplicated_df = join_dimension(
            deduplicated_df, retained_keys, keys, "left_semi", match_nulls=True
        )
    return unique_docs.union(deduplicated_df.select("row.*"))
