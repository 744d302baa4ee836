"""Extendible hash table directory (Fagin et al., 1979), built with Spark aggregations.

Each bucket contains the keys that start with its bit prefix. The bucket id is that prefix with a
leading 1 bit, so bucket 1 covers all keys and bucket n splits into 2n and 2n + 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    collect_set,
    conv,
    count_if,
    explode,
    get,
    length,
    lit,
    sequence,
    shiftright,
    substring,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import broadcast_if_small, join_dimension
from tillhouse.storage.parquet import replace_folder
from tillhouse.storage.scratch import TempWorkspace

KEY_BITS = 60
_DOUBLINGS_PER_PASS = 4


def hash_key(hex_digest: Column) -> Column:
    """Return the first `KEY_BITS` bits of a hex digest as a long."""
    return conv(substring(hex_digest, 1, KEY_BITS // 4), 16, 10).cast("long")


def bucket_prefix(bucket: Column) -> Column:
    """Return a bucket's key prefix as a bit string whose length is the bucket's local depth."""
    return substring(F.bin(bucket), 2, KEY_BITS)


@dataclass(frozen=True)
class Directory:
    """Maps the first `depth` bits of a key to its bucket.

    Each stored row lists the `buckets` for one `slot`, the first `slot_bits` bits of a key. Nearly
    every slot has one bucket. Doublings caused by a single oversized key only add buckets to that
    key's slot, so the row count scales with the number of buckets rather than the number of keys.
    """

    slots: DataFrame
    slot_bits: int
    depth: int

    @classmethod
    def grow(cls, loads: DataFrame, capacity: int, folder: str) -> Directory:
        """Write the smallest directory that fits (`key`, `load`) rows into buckets of `capacity`.

        A bucket is split on its next bit only while it exceeds capacity and has multiple keys. If
        its local depth equals the global depth, the directory doubles. Each pass over `loads`,
        which should be materialized, computes the splits for several doublings. Later passes only
        read the keys of buckets that still overflow.
        """
        if capacity < 1:
            raise ValueError("the capacity must be positive")
        total_load = loads.agg(F.sum("load")).first()[0] or 0
        slot_bits = depth = min(
            (total_load // capacity).bit_length() + _DOUBLINGS_PER_PASS, KEY_BITS
        )
        resolved_dfs = []
        with TempWorkspace() as workspace:
            while True:
                slots = workspace.store(
                    f"slots {depth}", _local_depths(loads, capacity, depth)
                )
                is_resolved = col("local_depth") <= depth
                slot = shiftright("slot", depth - slot_bits).alias("slot")
                bucket = _bucket_for_slot("local_depth", depth).alias("bucket")
                resolved_dfs.append(slots.filter(is_resolved).select(slot, bucket))
                overflow_slots = slots.filter(~is_resolved).select("slot")
                if overflow_slots.isEmpty():
                    break
                with_slot = loads.withColumn(
                    "slot", shiftright("key", KEY_BITS - depth)
                )
                loads = workspace.store(
                    "loads",
                    join_dimension(with_slot, overflow_slots, ["slot"], "left_semi"),
                )
                depth = min(depth + _DOUBLINGS_PER_PASS, KEY_BITS)
            slots = (
                union_by_name(resolved_dfs)
                .groupBy("slot")
                .agg(collect_set("bucket").alias("buckets"))
            )
            return cls.of(
                replace_folder(slots.withColumn("slot_bits", lit(slot_bits)), folder)
            )

    @classmethod
    def of(cls, slots: DataFrame) -> Directory:
        """Create a directory from its stored slots."""
        slot_bits, max_bucket = slots.agg(
            F.max("slot_bits"), F.max(array_max("buckets"))
        ).first()
        return cls(slots, slot_bits or 0, (max_bucket or 1).bit_length() - 1)

    def route(self, df: DataFrame) -> DataFrame:
        """Add the `bucket` for each row's `key`. It may be null for keys not in the table."""

        def matches_key_prefix(bucket: Column) -> Column:
            suffix_bits = KEY_BITS - length(bucket_prefix(bucket))
            key_with_sentinel = col("key") + (1 << KEY_BITS)
            return call_function("shiftright", key_with_sentinel, suffix_bits) == bucket

        with_slot = df.withColumn("slot", shiftright("key", KEY_BITS - self.slot_bits))
        slots = broadcast_if_small(self.slots.select("slot", "buckets"))
        bucket = get(F.filter("buckets", matches_key_prefix), 0).alias("bucket")
        return join_dimension(with_slot, slots, ["slot"]).select(*df.columns, bucket)


def _bucket_for_slot(local_depth_col: str, depth: int) -> Column:
    """Return the bucket at depth `local_depth_col` that covers `slot` in a `depth`-bit directory."""
    return call_function(
        "shiftright", col("slot") + (1 << depth), depth - col(local_depth_col)
    )


def _local_depths(loads: DataFrame, capacity: int, depth: int) -> DataFrame:
    """Compute the local depth of each slot's bucket, or `depth` + 1 if the slot itself overflows."""
    aggs = [
        F.sum("load").alias("load"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    ]
    slots = (
        loads.withColumns({"low": col("key"), "high": col("key")})
        .groupBy(shiftright("key", KEY_BITS - depth).alias("slot"))
        .agg(*aggs)
    )
    slot_buckets = slots.withColumn("level", explode(sequence(lit(0), lit(depth))))
    slot_buckets = slot_buckets.withColumn("bucket", _bucket_for_slot("level", depth))
    needs_split = (col("load") > capacity) & (col("low") < col("high"))
    buckets = (
        slot_buckets.groupBy("bucket")
        .agg(*aggs)
        .select("bucket", needs_split.alias("splits"))
    )
    return (
        join_dimension(slot_buckets.select("slot", "bucket"), buckets, ["bucket"])
        .groupBy("slot")
        .agg(count_if("splits").cast("int").alias("local_depth"))
    )
