"""Mix data sources to target weights using a low-discrepancy schedule.

Each source is treated as a word stream: its documents are reshuffled for every repeat and split
into equal-sized blocks. Slot i is assigned a source by looking up the i-th van der Corput point in
the cumulative source weights, and a source's n-th slot gets its n-th block. Any contiguous range of
the mix therefore approximates the target proportions, and the full mix matches them exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    conv,
    explode,
    greatest,
    isnull,
    least,
    lit,
    lpad,
    regexp_count,
    reverse,
    sequence,
    struct,
    xxhash64,
)

from tillhouse.functions.columns import truncating_div
from tillhouse.llm.documents import document_id
from tillhouse.operators.frames import create_literal_df, replicate_rows
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import ordered_window, row_position, running_sum
from tillhouse.storage.scratch import materialize

BLOCK_WORDS = 2048
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_CELL_POINTS = 256

WeightFunction = Callable[[DataFrame], DataFrame]


def cyclic_weights(cycle: Sequence[float]) -> WeightFunction:
    """Assign weights from `cycle` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        with_null_flag = sources.withColumn("unnamed", isnull("source"))
        ranked = ordered_window(
            with_null_flag, [], ["unnamed", "source"], place=row_position()
        )
        cycle_index = ((col("place") - 1) % len(cycle)).cast("int")
        return ranked.withColumn(
            "weight", lit([float(value) for value in cycle])[cycle_index]
        )

    return assign_weights


def listed_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rows = (
            {"source": source, "weight": weight} for source, weight in weights.items()
        )
        weights_df = create_literal_df(
            sources.sparkSession, rows, "source: string, weight: double"
        )
        return join_dimension(sources, weights_df, ["source"], match_nulls=True)

    return assign_weights


@dataclass(frozen=True)
class MixPlan:
    """Specifies which word ranges to read from each document, and in what order.

    Attributes:
        documents: each document's `doc_id`, `source` and `size` in words.
        sources: each `source` with its `source_size` and its `target`.
        schedule: one row per segment of the mix. A segment covers `length` words from `start` in
            a document of `size` words, belongs to a zero-based `repeat`, and is placed at `offset`
            within a `slot`. Slots increase in read order but are not contiguous.
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weight_fn: WeightFunction,
        share: float = 1.0,
        max_repeats: int = 2,
        block_words: int = BLOCK_WORDS,
        seed: int = 0,
    ) -> MixPlan:
        """Allocate a budget of `share` times the word count of `docs` across sources by weight.

        Each target is capped at `max_repeats` times the source size, and the excess is
        redistributed by weight. Targets are met to the nearest word, so one document per source
        may be truncated.

        Words are delimited by ASCII whitespace, and null text has no words. A null source is
        treated like any other. Rows with the same id and source (null-safe) count as one document
        with their combined word count. Other columns are ignored, and empty input produces an
        empty plan. The plan depends only on the rows and `seed`, not on row order or partitioning.
        """
        word_count = coalesce(regexp_count("text", lit(_WORD_PATTERN)), lit(0))
        documents = docs.groupBy(document_id(), _source()).agg(
            F.sum(word_count).alias("size")
        )
        documents = materialize(documents)
        source_sizes = materialize(
            documents.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        sources = materialize(
            _compute_capped_targets(weight_fn(source_sizes), share, max_repeats)
        )

        quotas = sources.withColumn("quota", F.round("target").cast("long")).filter(
            "quota > 0"
        )
        blocks = _split_into_blocks(documents, quotas, block_words, seed)
        slots = _assign_block_slots(quotas, block_words)
        segments = join_dimension(
            blocks, slots, ["source", "block"], "inner", match_nulls=True
        )
        return cls(documents, sources, segments.drop("block"))

    def taken(self) -> DataFrame:
        """Return each document's `size`, source statistics and words `taken` across all repeats."""
        join_keys = ["doc_id", "source"]
        word_counts = self.schedule.groupBy(*join_keys).agg(
            F.sum("length").alias("taken")
        )
        with_counts = join_dimension(
            self.documents, word_counts, join_keys, match_nulls=True
        ).fillna({"taken": 0})
        with_source_stats = join_dimension(
            with_counts, self.sources, ["source"], match_nulls=True
        )
        return with_source_stats.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def draw(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled rows of `docs` in order, once per repeat, with full text and all columns.

        A document truncated by its source's quota is included if at least half of it is scheduled.
        Rows that count as one document are adjacent and ordered by text hash.
        """
        samples = self.schedule.groupBy("doc_id", "source", "repeat", "size").agg(
            F.min(struct("slot", "offset")).alias("place"),
            F.sum("length").alias("taken"),
        )
        samples = samples.filter(2 * col("taken") >= col("size")).select(
            "doc_id", "source", "place"
        )
        keyed_docs = docs.select(
            document_id(), _source(), struct("*").alias("document")
        )
        sampled_docs = join_dimension(
            keyed_docs, samples, ["doc_id", "source"], "inner", match_nulls=True
        )
        return sampled_docs.orderBy("place", xxhash64("document.text")).select(
            "document.*"
        )


def _source() -> Column:
    return col("source").cast("string").alias("source")


def _compute_capped_targets(
    sources: DataFrame, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's target as min(cap, weight * scale), with a common scale (water-filling).

    Sources reach their caps in order of cap / weight. Each source gives a candidate scale by
    assuming that exactly the preceding sources are capped. No candidate is too high and one is
    exact, so the maximum is the correct scale.
    """
    weight = greatest("weight", lit(0.0))
    sources = sources.withColumns(
        {"weight": weight, "cap": max_repeats * col("source_size")}
    )
    sources = materialize(sources.select("source", "source_size", "weight", "cap"))
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    weighted_sources = sources.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    running_totals = ordered_window(
        weighted_sources,
        [],
        ["full_at", "source"],
        caps=running_sum("cap"),
        weights=running_sum("weight"),
    )
    remaining_words = share * (total_words or 0) - (col("caps") - col("cap"))
    remaining_weight = (total_weight or 0) - (col("weights") - col("weight"))
    scale = (
        running_totals.agg(
            F.max(remaining_words / greatest(remaining_weight, "weight"))
        ).first()[0]
        or 0.0
    )
    target = least("cap", scale * col("weight"))
    return sources.select("source", "source_size", target.alias("target"))


def _split_into_blocks(
    documents: DataFrame, quotas: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split documents into segments, one per numbered `block` they overlap in the source's stream."""
    eligible_docs = join_dimension(
        documents.filter("size > 0"), quotas, ["source"], "inner", match_nulls=True
    )
    last_repeat = truncating_div(col("quota") - 1, col("source_size"))
    repeated = eligible_docs.withColumn(
        "repeat", explode(sequence(lit(0), last_repeat))
    )
    random_key = xxhash64(lit(seed), "repeat", "doc_id").alias("lot")
    shuffled = repeated.select(
        "source", "repeat", random_key, "doc_id", "size", "quota"
    )
    order_cols = ["repeat", "lot", "doc_id"]
    stream = ordered_window(shuffled, ["source"], order_cols, end=running_sum("size"))

    doc_start = col("end") - col("size")
    doc_end = least("end", "quota")
    block_ids = sequence(
        truncating_div(doc_start, block_words), truncating_div(doc_end - 1, block_words)
    )
    block_start = col("block") * block_words
    start = greatest(doc_start, block_start)
    end = least(doc_end, block_start + block_words)
    return (
        stream.filter(doc_start < doc_end)
        .withColumn("block", explode(block_ids))
        .withColumns(
            {
                "start": start - doc_start,
                "length": end - start,
                "offset": start - block_start,
            }
        )
        .select(
            "source", "block", "offset", "doc_id", "repeat", "size", "start", "length"
        )
    )


def _assign_block_slots(quotas: DataFrame, block_words: int) -> DataFrame:
    """Assign a `slot` to each `block` of each `source`.

    A source's weight is its block count. The first 2**k van der Corput points cover each multiple
    of 2**-k exactly once, so a source's interval of the cumulative weights contains exactly one
    point per block. Slots whose points fall outside all intervals are left empty.
    """
    block_counts = quotas.select(
        "source", ceil(col("quota") / block_words).alias("blocks")
    )
    total_blocks = block_counts.agg(F.sum("blocks")).first()[0] or 0
    num_bits = max(total_blocks - 1, 1).bit_length()
    bit_reversed = conv(reverse(lpad(F.bin("slot"), num_bits, "0")), 2, 10).cast("long")
    points = (
        quotas.sparkSession.range(1 << num_bits)
        .toDF("slot")
        .withColumn("point", bit_reversed)
    )
    points = points.withColumn("cell", truncating_div("point", _CELL_POINTS))

    # Replicate each interval to every cell it overlaps to turn the range join into an equi-join.
    intervals = ordered_window(block_counts, [], ["source"], high=running_sum("blocks"))
    interval_start = col("high") - col("blocks")
    first_cell, last_cell = (
        truncating_div(bound, _CELL_POINTS)
        for bound in (interval_start, col("high") - 1)
    )
    cells = replicate_rows(intervals, last_cell - first_cell + 1, "number")
    cells = cells.withColumn("cell", first_cell + col("number") - 1)
    in_interval = col("point").between(interval_start, col("high") - 1)
    source_slots = (
        points.join(cells, "cell").filter(in_interval).select("source", "slot")
    )

    ranked = ordered_window(source_slots, ["source"], ["slot"], rank=row_position())
    return ranked.select("source", (col("rank") - 1).alias("block"), "slot")
