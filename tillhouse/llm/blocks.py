"""Hash-partition a corpus into document blocks and count keys across all blocks.

Counting shingles with one Spark row each would shuffle many times the size of the corpus. Instead,
each block sends its distinct keys as packed arrays, one per shard of the key space, and receives
counts only for duplicate keys. A key takes four bytes and is sent to its shard once per block,
regardless of its frequency. The arrays get shorter as the number of blocks grows, so for a
terabyte-scale corpus, use blocks as large as executor memory allows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, pmod, xxhash64

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    find_run_offsets,
    segment_sums,
    unpack_binary,
)
from tillhouse.llm.documents import document_id, text_bytes
from tillhouse.operators.frames import replicate_rows
from tillhouse.operators.joins import broadcast_if_small, join_dimension
from tillhouse.storage.scratch import materialize

BLOCK_BYTES = 4 << 20
_ROW_BYTES = 32
_SHARD_SHIFT = np.uint64(32)


class DocumentBlocks:
    """The `doc_id` and `text` bytes of all documents, in `count` blocks of about `block_bytes`.

    Block assignment depends only on a document's content, so a retried task sees the same rows.
    Duplicates of a row (same id and text) that exceed half a block are salted individually to
    avoid skew. Within one query, all passes over the blocks reuse a single shuffle of the texts.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        texts = docs.select(document_id(), text_bytes())
        texts = texts.withColumn("lot", xxhash64("doc_id", "text"))
        row_bytes = length("text").cast("long") + _ROW_BYTES
        is_hot_key = F.sum(row_bytes) - F.max(row_bytes) > block_bytes // 2
        key_stats = texts.groupBy("lot").agg(
            F.sum(row_bytes).alias("size"), is_hot_key.alias("crowded")
        )
        total_bytes, has_hot_keys = key_stats.agg(
            coalesce(F.sum("size"), lit(0)), F.max("crowded")
        ).first()
        if has_hot_keys:
            texts = _salt_hot_keys(
                texts, materialize(key_stats.filter("crowded").select("lot"))
            )
        self.count = max(
            docs.sparkSession.sparkContext.defaultParallelism,
            total_bytes // block_bytes + 1,
        )
        self._rows = texts.select(
            "doc_id", "text", pmod("lot", self.count).alias("block")
        )

    def census(self, hash_fn: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Return, for each block, the corpus-wide counts of its hashes that occur more than once.

        Read them with `lookup_hash_counts`. Hashes are truncated, so collisions may inflate a
        count, but it is never too low and it is the same in every block.
        """
        num_shards = self.count

        def count_block_keys(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(
                shard_keys(hash_fn(block), num_shards), return_counts=True
            )
            return build_shard_messages(block, keys, counts=counts.astype(np.uint32))

        schema = "block long, shard long, keys binary, counts binary"
        partial_counts = self._rows.groupBy("block").applyInArrow(
            count_block_keys, schema
        )
        return partial_counts.groupBy("shard").applyInArrow(
            _find_duplicate_keys, schema
        )

    def apply(
        self,
        messages: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the documents with `messages` by block and apply `func` to each group."""
        return (
            self._rows.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(func, schema)
        )


def shard_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Encode each hash as a shard id (upper 32 bits) and a key within that shard (lower 32 bits)."""
    shard_ids = (hashes >> _SHARD_SHIFT) * np.uint64(num_shards) >> _SHARD_SHIFT
    return shard_ids << _SHARD_SHIFT | hashes.astype(np.uint32)


def find_shard_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the shards in sorted `shard_keys` output."""
    return find_run_offsets(keys >> _SHARD_SHIFT)


def build_shard_messages(
    block: pa.Table, keys: np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Pack a block's sorted keys and their values into one row per destination shard."""
    offsets = find_shard_offsets(keys)
    shard_ids = (keys[offsets[:-1]] >> _SHARD_SHIFT).astype(np.int64)
    payload = {"keys": keys.astype(np.uint32), **values}
    return pa.table(
        {
            "block": np.full_like(shard_ids, block["block"][0].as_py()),
            "shard": shard_ids,
            **{name: pack_binary(column, offsets) for name, column in payload.items()},
        }
    )


def lookup_hash_counts(
    hashes: np.ndarray, duplicate_counts: pa.Table, num_shards: int
) -> np.ndarray:
    """Look up each hash's corpus-wide count in its block's `duplicate_counts`, defaulting to 1."""
    keys, offsets = unpack_binary(duplicate_counts["keys"], np.uint32)
    shard_ids = np.repeat(
        duplicate_counts["shard"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    indices = pc.index_in(
        shard_keys(hashes, num_shards), pa.array(shard_ids << _SHARD_SHIFT | keys)
    )
    counts = np.append(
        unpack_binary(duplicate_counts["counts"], np.uint32)[0], np.uint32(1)
    )
    return counts[indices.fill_null(-1).to_numpy()]


def _salt_hot_keys(texts: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Salt the partitioning key `lot` with a per-row number wherever it occurs in `hot_keys`."""
    hot_keys = broadcast_if_small(hot_keys)
    row_counts = (
        join_dimension(texts, hot_keys, ["lot"], "left_semi")
        .groupBy(*texts.columns)
        .count()
    )
    copies = replicate_rows(row_counts, col("count"), "copy")
    salted_df = copies.select("doc_id", "text", xxhash64("lot", "copy").alias("lot"))
    return join_dimension(texts, hot_keys, ["lot"], "left_anti").unionByName(salted_df)


def _find_duplicate_keys(reports: pa.Table) -> pa.Table:
    keys, offsets = unpack_binary(reports["keys"], np.uint32)
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    totals = np.bincount(key_indices, unpack_binary(reports["counts"], np.uint32)[0])[
        key_indices
    ]
    is_duplicate = totals > 1
    lengths = segment_sums(is_duplicate, offsets)
    counts = np.minimum(totals[is_duplicate], np.iinfo(np.uint32).max).astype(np.uint32)
    columns = {
        "block": reports["block"],
        "shard": reports["shard"],
        "keys": pack_binary(keys[is_duplicate], lengths_to_offsets(lengths)),
        "counts": pack_binary(counts, lengths_to_offsets(lengths)),
    }
    return pa.table(columns).filter(lengths > 0)
