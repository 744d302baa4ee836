"""Partition documents into shards of bounded size using extendible hashing on the document id."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillhouse.llm.documents import text_bytes
from tillhouse.llm.extendible import Directory, bucket_prefix, hash_key
from tillhouse.operators.joins import broadcast_if_small, join_dimension
from tillhouse.operators.ordered import ordered_window, row_position
from tillhouse.storage.files import join_path
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import TempWorkspace

SHARD_BYTES = 16 << 20
ID_BYTES = 8


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus stored as one folder per shard, with a hash `directory` that maps ids to shards.

    A shard holds the ids whose hashes start with its bit prefix. As the corpus grows, shards only
    split in two, so a document never moves to an unrelated shard. The exception is a *hot key*, an
    id whose rows together exceed the shard size: each of its rows is salted with a row number.
    """

    spark: SparkSession
    folder: str

    def write(self, docs: DataFrame, max_bytes: int = SHARD_BYTES) -> None:
        """Write `docs` to the fewest hash-prefix shards that hold at most `max_bytes` each.

        A document's size is the UTF-8 length of its text (0 if null) plus `ID_BYTES`. Every row is
        stored intact with all its columns. Rows with the same id, including null, share a shard
        unless the id is a hot key. Only a single document can exceed the limit; it gets its own
        shard, which the manifest marks as `oversized`. Empty input produces no shards.
        """
        keyed_docs = docs.select(
            _hash_doc_id(col("doc_id")).alias("key"),
            (length(text_bytes()).cast("long") + ID_BYTES).alias("n_bytes"),
            struct("*").alias("document"),
        )
        with TempWorkspace() as workspace:
            key_sizes = workspace.store("loads", _select_key_sizes(keyed_docs))
            hot_keys = replace_folder(
                _find_hot_keys(key_sizes, max_bytes), self._path("crowds")
            )
            if not hot_keys.isEmpty():
                keyed_docs = _salt_hot_keys(keyed_docs, hot_keys, workspace)
                key_sizes = workspace.store("loads", _select_key_sizes(keyed_docs))
            directory = Directory.grow(key_sizes, max_bytes, self._path("directory"))
            routed = directory.route(keyed_docs).withColumnRenamed("bucket", "shard")
            shards = routed.repartition("shard").sortWithinPartitions("shard", "key")
            shards.write.mode("overwrite").partitionBy("shard").parquet(
                self._path("shards")
            )
            replace_folder(routed.limit(0), self._path("schema"))

            manifest = (
                directory.route(key_sizes)
                .groupBy(col("bucket").alias("shard"))
                .agg(
                    count("*").alias("n_docs"),
                    F.sum("load").alias("shard_bytes"),
                    (F.sum("load") > max_bytes).alias("oversized"),
                )
            )
            prefix = bucket_prefix(col("shard"))
            replace_folder(
                manifest.withColumn("prefix", prefix), self._path("manifest")
            )

    def manifest(self) -> DataFrame:
        """Return one row per `shard`, with `n_docs`, `shard_bytes`, `oversized` and `prefix`."""
        return self.spark.read.parquet(self._path("manifest"))

    def read(self) -> DataFrame:
        """Read every stored `document` as a struct, with its `shard`, `key` and `n_bytes`."""
        schema = self.spark.read.parquet(self._path("schema")).schema
        return self.spark.read.schema(schema).parquet(self._path("shards"))

    def fetch(self, doc_id: int) -> DataFrame:
        """Look up the rows for `doc_id`, reading only its shard (or shards, for a hot key)."""
        directory = Directory.of(self.spark.read.parquet(self._path("directory")))
        lookup_df = self.spark.range(1).select(_hash_doc_id(lit(doc_id)).alias("key"))
        key, shard = directory.route(lookup_df).first()
        hot_keys = self.spark.read.parquet(self._path("crowds"))
        if hot_key := hot_keys.filter(col("key") == key).first():
            salts = self.spark.range(1, hot_key.n_docs + 1)
            salted_keys = salts.select(_salted_key(lit(key), col("id")))
            shards = (
                directory.route(salted_keys)
                .select(col("bucket").alias("shard"))
                .distinct()
            )
            # The filter enables dynamic partition pruning, so the join skips the other shards.
            shards = broadcast_if_small(shards.filter(col("shard") > 0))
            candidates = self.read().join(shards, "shard", "left_semi")
        else:
            candidates = self.read().filter(
                (col("shard") == shard) & (col("key") == key)
            )
        return candidates.select("document.*").filter(col("doc_id") == doc_id)

    def _path(self, name: str) -> str:
        return join_path(self.folder, name)


def _hash_doc_id(doc_id: Column) -> Column:
    return hash_key(md5(coalesce(doc_id.cast("string"), lit(""))))


def _salted_key(hot_key: Column, salt: Column) -> Column:
    return _hash_doc_id(concat_ws("/", hot_key, salt)).alias("key")


def _select_key_sizes(df: DataFrame) -> DataFrame:
    return df.select("key", col("n_bytes").alias("load"))


def _find_hot_keys(key_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Return `key` and `n_docs` for each key with multiple rows totalling more than `max_bytes`."""
    key_totals = key_sizes.groupBy("key").agg(
        count("*").alias("n_docs"), F.sum("load").alias("load")
    )
    return key_totals.filter((col("n_docs") > 1) & (col("load") > max_bytes)).drop(
        "load"
    )


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, workspace: TempWorkspace
) -> DataFrame:
    """Salt each row of a hot key with its row number within that key, ordered by text hash."""
    hot_keys = broadcast_if_small(hot_keys.select("key"))
    sort_cols = {
        "digest": xxhash64("document.text"),
        "row": monotonically_increasing_id(),
    }
    hot_rows = join_dimension(df, hot_keys, ["key"], "left_semi").withColumns(sort_cols)
    hot_rows = workspace.store("members", hot_rows)
    numbered = ordered_window(hot_rows, ["key"], list(sort_cols), number=row_position())
    salted = numbered.select(
        _salted_key(col("key"), col("number")), "n_bytes", "document"
    )
    return join_dimension(df, hot_keys, ["key"], "left_anti").unionByName(salted)
