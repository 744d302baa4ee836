"""Exact Jaccard similarity self-join on the word shingles of documents.

1. Compute each shingle's document frequency for prefix filtering. Similar documents must share one
   of their rarest shingles (their *prefix*), so documents with no shared prefix shingle are pruned.
2. Group documents with identical shingle sets into a *class*, represented by its smallest id.
3. For each prefix shingle, pick the most representative document containing it as the leader. A
   leader's *canopy* is every document whose prefix has a shingle it leads. Every similar pair is in
   some canopy, and each document is in only a few because most of its shingles share a leader.
4. Partition canopies into cells of bounded size. Each task indexes its cells' count vectors in an
   R-tree to bound their overlap, then verifies the candidate pairs on their full shingle sets.

Shingles are compared by 64-bit hash. There is no limit on the number of candidates or matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    equal_null,
    explode,
    first,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    segment_sums,
    iter_text_chunks,
    rebatch_by_key,
)
from tillhouse.llm.blocks import BLOCK_BYTES, DocumentBlocks, lookup_hash_counts
from tillhouse.llm.count_tree import CountTree
from tillhouse.llm.documents import filter_documents
from tillhouse.llm.shingles import SHINGLE_WORDS, shingle_sets
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.scratch import TempWorkspace, materialize

_DOCUMENTS_PER_TILE = 1024
_CHUNK_BYTES = 1 << 20
_PROFILE_SCHEMA = (
    "doc_id long, n_shingles long, n_shared long, support long, fingerprint binary, "
    "prefix array<long>, text binary"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets satisfy 100 * intersection >= `percent` * union.

    The sets are defined by `shingle_sets`. Documents with no words or a null id are never linked.
    Rows that share an id each get a result row but count as a single node. Other columns are
    ignored, and empty input produces empty output. `block_bytes` and `tile_shingles` limit
    per-task memory use and never affect the result.
    """

    percent: int = 80
    shingle_words: int = SHINGLE_WORDS
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100:
            raise ValueError("percent must lie between 1 and 100")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's `n_shingles` and `component_id`, the smallest id in its component.

        Pairs already known to be connected are skipped. Large canopies are first joined within
        each tile, which connects a cluster of near-duplicates at linear cost. Only documents left
        outside the canopy's largest component are then compared against all of its tiles.
        """
        with TempWorkspace() as workspace:
            documents, members, texts = self._canopies(docs, workspace)
            components = connected_components(
                self._connect(_assign_tile_cells(members), texts)
            )

            multi_tile = members.filter(col("tiles") > 1)
            if not multi_tile.isEmpty():
                multi_tile = workspace.store(
                    "split",
                    _flag_outsiders(_labelled(multi_tile, "doc_id", components)),
                )
                new_edges = workspace.store(
                    "missed", self._connect(_assign_cross_tile_cells(multi_tile), texts)
                )
                components = (
                    components
                    if new_edges.isEmpty()
                    else connected_components(components.union(new_edges))
                )

            labelled = _labelled(documents, "class_id", components)
            component_id = col("label").alias("component_id")
            return materialize(labelled.select("doc_id", "n_shingles", component_id))

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between classes, and the class of each document.

        Links are (`left_id`, `right_id`, `jaccard`) with the smaller id on the left. Documents
        have `n_shingles`, `class_id` and `n_links`, the number of linked documents. The link count
        is quadratic in the size of a near-duplicate cluster; `components` avoids enumerating them.
        """
        with TempWorkspace() as workspace:
            documents, members, texts = self._canopies(docs, workspace)
            all_members = members.withColumns(
                {"label": col("doc_id"), "outsider": lit(True)}
            )
            cells = _cells(_assign_cross_tile_cells(all_members), texts)
            pairs = cells.mapInArrow(
                self._pairs, "left_id long, right_id long, jaccard double"
            )
            pairs = materialize(pairs.distinct())
            return pairs, materialize(_with_link_counts(documents, pairs))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs` with the smallest id in their component, preserving all columns."""
        is_representative = equal_null("doc_id", "component_id")
        return filter_documents(
            docs, self.components(docs).withColumn("kept", is_representative)
        )

    def _canopies(
        self, docs: DataFrame, workspace: TempWorkspace
    ) -> tuple[DataFrame, ...]:
        """Return all documents with their class ids, the canopy members, and one text per class."""
        blocks = DocumentBlocks(docs, self.block_bytes)
        num_shards = blocks.count
        shingle_words = self.shingle_words
        doc_freqs = blocks.census(
            lambda block: shingle_sets(block["text"], shingle_words)[0]
        )
        profiles = blocks.apply(
            doc_freqs,
            lambda block, freqs: self._profile(block, freqs, num_shards),
            _PROFILE_SCHEMA,
        )
        profiles = workspace.store("profiles", profiles, compression="zstd")

        by_fingerprint = profiles.filter(col("fingerprint").isNotNull()).groupBy(
            "fingerprint"
        )
        classes = by_fingerprint.agg(
            F.min("doc_id").alias("doc_id"),
            *_any_value_aggs("n_shingles support prefix"),
        )
        classes = workspace.store("classes", classes)
        weight = greatest("n_shingles", lit(self.tile_shingles // _DOCUMENTS_PER_TILE))
        members = _elect_leaders(classes).join(
            classes.select("doc_id", "fingerprint", weight.alias("weight")), "doc_id"
        )
        members = workspace.store("members", members)
        num_tiles = ceil(F.sum("weight") / self._tile_weight(members)).alias("tiles")

        class_ids = classes.select("fingerprint", col("doc_id").alias("class_id"))
        documents = join_dimension(profiles, class_ids, ["fingerprint"]).select(
            "doc_id", "n_shingles", coalesce("class_id", "doc_id").alias("class_id")
        )
        members = join_dimension(
            members, members.groupBy("leader").agg(num_tiles), ["leader"], "inner"
        )
        return documents, members, by_fingerprint.agg(*_any_value_aggs("n_shared text"))

    def _tile_weight(self, members: DataFrame) -> float:
        """Return the mean weight per shuffle partition, clamped to avoid tiny or oversized tiles."""
        num_partitions = int(
            members.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        weight_per_partition = (
            members.agg(F.sum("weight")).first()[0] or 0
        ) / num_partitions
        return min(
            max(weight_per_partition, self.tile_shingles / 16), self.tile_shingles
        )

    def _profile(
        self, block: pa.Table, shingle_counts: pa.Table, num_shards: int
    ) -> pa.Table:
        """Compute each document's shingle count and, if it could have a match, its search fields."""
        shingles, offsets = shingle_sets(block["text"], self.shingle_words)
        doc_freqs = lookup_hash_counts(shingles, shingle_counts, num_shards)
        sizes = np.diff(offsets)
        num_shared = segment_sums(doc_freqs > 1, offsets)
        min_overlap = -(-sizes * self.percent // 100)
        is_candidate = (
            (num_shared >= min_overlap)
            & (sizes > 0)
            & block["doc_id"].is_valid().to_numpy()
        )

        support = np.zeros_like(sizes)
        fingerprints = [None] * len(sizes)
        prefixes = [np.zeros(0, np.uint64)]
        for row in np.flatnonzero(is_candidate):
            doc_slice = slice(offsets[row], offsets[row + 1])
            rarest_first = shingles[doc_slice][
                np.argsort(doc_freqs[doc_slice], kind="stable")
            ]
            prefixes.append(
                rarest_first[
                    sizes[row] - num_shared[row] : sizes[row] - min_overlap[row] + 1
                ]
            )
            fingerprints[row] = blake2b(shingles[doc_slice], digest_size=16).digest()
            support[row] = doc_freqs[doc_slice].min()
        prefix_offsets = lengths_to_offsets(
            is_candidate * (num_shared - min_overlap + 1)
        )
        prefix_values = np.concatenate(prefixes).view(np.int64)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "n_shingles": sizes,
                "n_shared": num_shared,
                "support": support,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "prefix": pa.ListArray.from_arrays(prefix_offsets, prefix_values),
                "text": pc.if_else(is_candidate, block["text"], None),
            }
        )

    def _connect(self, seats: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges between labels with the same connectivity as the links within the cells."""
        return _cells(seats, texts).mapInArrow(self._edges, "node long, component long")

    def _edges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _rebatch_by_cell(batches):
            labels, groups = np.unique(cells["label"].to_numpy(), return_inverse=True)
            initial_groups = groups.copy()
            for left, right, _ in self._verified(cells, groups):
                low, high = sorted((groups[left], groups[right]))
                groups[groups == high] = low
            is_merged = groups != initial_groups
            edges = {
                "node": labels[initial_groups[is_merged]],
                "component": labels[groups[is_merged]],
            }
            yield pa.record_batch(edges)

    def _pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in _rebatch_by_cell(batches):
            ids = cells["doc_id"].to_numpy()
            fields = [("left", int), ("right", int), ("jaccard", float)]
            matches = np.fromiter(self._verified(cells, ids), fields)
            columns = [ids[matches["left"]], ids[matches["right"]], matches["jaccard"]]
            yield pa.record_batch(columns, ["left_id", "right_id", "jaccard"])

    def _verified(
        self, cells: pa.Table, groups: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield similar row pairs in different `groups`, which the caller may update while iterating."""
        shingles, offsets = shingle_sets(cells["text"], self.shingle_words)
        ids, num_shared, is_outsider = (
            cells[c].to_numpy() for c in ("doc_id", "n_shared", "outsider")
        )
        probe_rows, indexed_rows = (
            np.flatnonzero(cells[role].to_numpy()) for role in ("probe", "indexed")
        )
        cell_indices = np.unique(cells["cell"].to_numpy(), return_inverse=True)[1]
        tree = CountTree(shingles, offsets, cell_indices, num_shared)
        sets = np.split(shingles, offsets[1:-1])

        def should_compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            # A pair of outsiders appears in both orders, so keep only one of them.
            return (groups[left] != groups[right]) & (
                (ids[left] < ids[right]) | ~is_outsider[right]
            )

        for left_rows, right_rows in tree.candidates(
            probe_rows, indexed_rows, self.percent, should_compare
        ):
            for left, right in zip(left_rows.tolist(), right_rows.tolist()):
                if groups[left] != groups[right]:
                    overlap = len(
                        np.intersect1d(sets[left], sets[right], assume_unique=True)
                    )
                    union_size = len(sets[left]) + len(sets[right]) - overlap
                    if 100 * overlap >= self.percent * union_size:
                        yield left, right, overlap / union_size


def _any_value_aggs(column_names: str) -> list[Column]:
    """Build `first` aggregations for columns where any row in a class gives a valid value."""
    return [first(name).alias(name) for name in column_names.split()]


def _elect_leaders(classes: DataFrame) -> DataFrame:
    """Pair each class with the `leader` of every canopy it belongs to.

    A shingle's leader is the document with the highest `support`, the frequency of its rarest
    shingle. Given a text and its edited copies, this selects the original.
    """
    postings = classes.select("doc_id", "support", explode("prefix").alias("shingle"))
    leaders = (
        postings.groupBy("shingle")
        .agg(
            F.max(struct("support", "doc_id")).alias("best"),
            count("*").alias("holders"),
        )
        .filter(col("holders") > 1)
        .select("shingle", col("best.doc_id").alias("leader"))
    )
    return (
        join_dimension(postings, leaders, ["shingle"], "inner")
        .select("doc_id", "leader")
        .distinct()
    )


def _assign_tile(salt: int, num_tiles_col: str) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), col(num_tiles_col))


def _all_tile_ids(num_tiles_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(num_tiles_col) - 1)


def _assign_cells(
    members: DataFrame, cell: Column, probe: bool, indexed: bool
) -> DataFrame:
    role_flags = [lit(probe).alias("probe"), lit(indexed).alias("indexed")]
    return members.select(
        cell.alias("cell"), "doc_id", "fingerprint", "label", "outsider", *role_flags
    )


def _assign_tile_cells(members: DataFrame) -> DataFrame:
    """Assign one cell per tile. Multi-tile canopies are hashed with two salts so tiles overlap."""
    tile_ids = (
        when(
            (col("tiles") == 1) | (col("doc_id") == col("leader")),
            _all_tile_ids("tiles"),
        )
        .otherwise(
            array(_assign_tile(0, "tiles"), col("tiles") + _assign_tile(1, "tiles"))
        )
        .alias("tile")
    )
    assignments = members.withColumn("tile", explode(tile_ids))
    assignments = assignments.withColumns(
        {"label": col("doc_id"), "outsider": lit(True)}
    )
    return _assign_cells(
        assignments, xxhash64("leader", "tile"), probe=True, indexed=True
    )


def _assign_cross_tile_cells(members: DataFrame) -> DataFrame:
    """Assign one cell to each pairing of a canopy tile with a tile of that canopy's outsiders."""
    outsider_fraction = F.sum(when(col("outsider"), col("weight"))) / F.sum("weight")
    probe_tile_counts = members.groupBy("leader").agg(
        ceil(outsider_fraction * F.max("tiles")).alias("lots")
    )
    members = join_dimension(members, probe_tile_counts, ["leader"])
    build_side = members.withColumn("lot", explode(_all_tile_ids("lots")))
    probe_side = members.filter("outsider").withColumn(
        "tile", explode(_all_tile_ids("tiles"))
    )
    return _assign_cells(
        build_side, xxhash64("leader", _assign_tile(0, "tiles"), "lot"), False, True
    ).union(
        _assign_cells(
            probe_side, xxhash64("leader", "tile", _assign_tile(1, "lots")), True, False
        )
    )


def _cells(seats: DataFrame, texts: DataFrame) -> DataFrame:
    with_text = seats.join(texts, "fingerprint").drop("fingerprint")
    return with_text.repartition("cell").sortWithinPartitions("cell")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in iter_text_chunks(batch["text"], _CHUNK_BYTES)
    )
    return rebatch_by_key(chunks, "cell")


def _labelled(df: DataFrame, node: str, components: DataFrame) -> DataFrame:
    """Add `label`, the smallest id known to be connected to the id in column `node`."""
    joined = join_dimension(df, components.toDF(node, "label"), [node])
    return joined.withColumn("label", coalesce("label", node))


def _flag_outsiders(members: DataFrame) -> DataFrame:
    """Add an `outsider` flag for members outside their canopy's largest component."""
    largest_components = (
        members.groupBy("leader", "label")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(F.max(struct("weight", "label"))["label"].alias("largest"))
    )
    joined = join_dimension(members, largest_components, ["leader"], "inner")
    return joined.withColumn("outsider", col("label") != col("largest"))


def _with_link_counts(documents: DataFrame, pairs: DataFrame) -> DataFrame:
    class_sizes = documents.groupBy("class_id").agg(
        count_distinct("doc_id").alias("size")
    )
    edges = pairs.select("left_id", "right_id").union(
        pairs.select("right_id", "left_id")
    )
    linked_sizes = join_dimension(
        edges.toDF("own", "class_id"), class_sizes, ["class_id"]
    ).select("own", "size")
    link_counts = (
        class_sizes.union(linked_sizes)
        .groupBy("class_id")
        .agg((F.sum("size") - 1).alias("n_links"))
    )
    return join_dimension(documents, link_counts, ["class_id"]).fillna({"n_links": 0})
