"""Sequence packing: concatenate all documents into one token stream and split it into equal chunks.

The first pass tokenizes each partition and records each document's offset within it. Prefix sums
of the partitions' token counts then give each partition's offset in the stream. Tokens are not
shuffled until the sequences are assembled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    bit_count,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)

from tillhouse.functions.columns import truncating_div
from tillhouse.llm.arrays import unpack_binary
from tillhouse.llm.tokens import ID_TYPE, Vocabulary
from tillhouse.storage.scratch import materialize

SEQUENCE_TOKENS = 2048


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize documents and split them into chunks that fill every sequence but possibly the last.

    Each chunk has `doc_id`, `start` (its token offset in the document), `length`, `doc_tokens`,
    `sequence_id`, `offset` (its position in that sequence) and `ids`. Documents are concatenated
    in partition and row order, so sort `docs` first if the order matters. Every row is a separate
    document, even if its id is null or duplicated; `doc_offset`, its position in the stream,
    distinguishes such rows. Null or empty text yields one end token. Other columns are ignored.
    """
    if sequence_tokens < 1:
        raise ValueError("a sequence must hold a token at least")
    # Materialize so that both passes see the same partitions even if an executor is lost in between.
    tokens = materialize(
        vocabulary.tokenize(docs).withColumn("partition", spark_partition_id())
    )

    preceding = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    totals = tokens.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    # Safe to broadcast: one row per partition, regardless of the number of documents.
    partition_offsets = broadcast(
        totals.select("partition", F.sum("total").over(preceding).alias("base"))
    )
    doc_offset = coalesce("base", lit(0)) + col("local_offset")
    with_offsets = tokens.join(partition_offsets, "partition").withColumn(
        "doc_offset", doc_offset
    )

    doc_start = col("doc_offset")
    doc_end = col("doc_offset") + col("doc_tokens")
    sequence_ids = sequence(
        *(
            truncating_div(offset, sequence_tokens)
            for offset in (doc_start, doc_end - 1)
        )
    )
    seq_start = col("sequence_id") * sequence_tokens
    chunk_start = greatest(doc_start, seq_start)
    chunk_end = least(doc_end, seq_start + sequence_tokens)
    id_bytes = ID_TYPE.itemsize
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        (chunk_start - doc_start).alias("start"),
        (chunk_end - chunk_start).alias("length"),
        "doc_tokens",
        "sequence_id",
        (chunk_start - seq_start).alias("offset"),
        "doc_offset",
        substring(
            "ids",
            (chunk_start - doc_start) * id_bytes + 1,
            (chunk_end - chunk_start) * id_bytes,
        ).alias("ids"),
    )


def assemble_sequences(
    chunks: DataFrame, pad_id: int, sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per `sequence_id` with its `input_ids`, `n_tokens` and chunk `boundaries`.

    A short sequence is padded to `sequence_tokens`, unless its length is a power of two.
    """
    chunk = struct("offset", "length", "doc_id", "start", "ids")
    sequences = chunks.groupBy("sequence_id").agg(
        sort_array(collect_list(chunk)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    packed_ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    ids = arrow_udf(_unpack_token_ids, "array<int>")(packed_ids)
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_tokens - col("n_tokens")
    ).otherwise(0)
    return sequences.select(
        "sequence_id",
        concat(ids, array_repeat(lit(pad_id), pad_length.cast("int"))).alias(
            "input_ids"
        ),
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("boundaries"),
    )


def _unpack_token_ids(cells: pa.Array) -> pa.Array:
    ids, offsets = unpack_binary(cells, ID_TYPE)
    return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
