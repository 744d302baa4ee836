"""Approximate nearest neighbour search with adaptive dimension sampling (Gao and Long, 2023).

Vectors are clustered into inverted lists, randomly rotated and stored in column blocks. After the
rotation, the leading dimensions of a difference vector are an unbiased sample of all dimensions, so
a hypothesis test on the partial distance prunes most candidates without reading the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from tillhouse.llm.quantizer import Quantizer, find_nearest_indices, squared_distances
from tillhouse.operators.frames import create_literal_df
from tillhouse.storage.scratch import TempWorkspace, materialize

NEIGHBOURS = 10
TARGET_RECALL = 0.97
CONFIDENCE = 2.1
SAMPLE_VALUES = 1 << 21
BLOCK_COLUMNS = 16
_PART_VALUES = 1 << 16
_SAMPLE_PER_LIST = 16
_QUERIES_PER_CHUNK = 64
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector."""
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors.dropna().filter(
        is_finite & exists("embedding", lambda value: value != 0)
    )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file (IVF) index: `parts` stores the lists and `sizes` holds their row counts."""

    quantizer: Quantizer
    sizes: np.ndarray
    parts: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        recall: float = TARGET_RECALL,
        sample_values: int = SAMPLE_VALUES,
    ) -> VectorIndex:
        """Index the vectors that pass `filter_valid_vectors` and have the most common dimension.

        The centroids, and the number of probes needed for the target `recall`, are fitted on a
        sample of at most `sample_values` scalars. Each list is stored in parts of bounded size, so
        a skewed list is spread over many tasks. Duplicate rows are all indexed, other columns are
        ignored, and empty input produces an empty index.
        """
        vectors = filter_valid_vectors(df)
        dim_counts = vectors.groupBy(size("embedding").alias("length")).count()
        dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
        vectors = vectors.filter(size("embedding") == dim)
        sample = _sample_vectors(
            vectors, n_vectors, max(sample_values // dim, 1)
        ).reshape(-1, dim)
        n_lists = max(1, min(math.isqrt(n_vectors), len(sample) // _SAMPLE_PER_LIST))
        quantizer = Quantizer.fit(
            sample if n_vectors else np.ones((1, 1)), n_lists, NEIGHBOURS, recall
        )

        def assign_list(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                find_nearest_indices(
                    _to_matrix(embeddings, dim), quantizer.centroids, 1
                )[:, 0]
            )

        with TempWorkspace() as workspace:
            assign_list_udf = arrow_udf(assign_list, "long").asNondeterministic()
            assigned = workspace.store(
                "listed", vectors.withColumn("list", assign_list_udf("embedding"))
            )
            counts = dict(assigned.groupBy("list").count().collect())
            sizes = np.array(
                [counts.get(list_id, 0) for list_id in range(len(quantizer.centroids))]
            )
            with_part_counts = assigned.join(_parts_per_list(df, sizes, dim), "list")
            part_id = pmod(xxhash64("vec_id", "embedding"), col("parts"))
            grouped = with_part_counts.withColumn("part", part_id).groupBy(
                "list", "part"
            )
            schema = "list long, part long, ids binary, columns array<binary>, originals binary"
            parts = grouped.applyInArrow(
                lambda group: _build_index_part(group, quantizer.rotation), schema
            )
            return cls(quantizer, sizes, materialize(parts))

    def search(
        self,
        queries: DataFrame,
        k: int = NEIGHBOURS,
        probes: int | None = None,
        confidence: float = CONFIDENCE,
    ) -> DataFrame:
        """Find the `k` nearest neighbours of each valid query (`vec_id`, `embedding`).

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the Euclidean distance between
        the original vectors; ties go to the smaller id. Rows with the query's own id are excluded.
        A query returns all other rows if there are fewer than `k`, and none if its dimension
        differs from the index's. Queries with the same id share one ranking.

        The nearest lists are scanned first to get a distance bound for pruning the remaining ones.
        The search is exact when `probes` covers all lists and `confidence` is infinite.
        """
        dim = len(self.quantizer.rotation)
        probes = probes or self.quantizer.probes
        valid_queries = (
            filter_valid_vectors(queries).filter(size("embedding") == dim).distinct()
        )
        scan = _PartitionScan(self.quantizer.rotation, k, confidence)
        initial_probes = math.ceil(probes / 16)
        with TempWorkspace() as workspace:
            routed = valid_queries.withColumn("lists", self._lists_to_probe(probes, k))
            routed = workspace.store(
                "routed", routed.withColumnRenamed("vec_id", "query_id")
            )
            first_pass = routed.withColumns(
                {"lists": F.slice("lists", 1, initial_probes), "bound": lit(math.inf)}
            )
            initial_top_k = workspace.store(
                "first", _top_k_per_query(self._scan(first_pass, scan), k)
            )

            bounds = initial_top_k.filter(col("rank") == k).select("query_id", "score")
            second_pass = routed.join(bounds, "query_id", "left").withColumns(
                {
                    "lists": F.slice("lists", initial_probes + 1, len(self.sizes)),
                    "bound": coalesce("score", lit(math.inf)),
                }
            )
            return materialize(
                _top_k_per_query(
                    initial_top_k.drop("rank").union(self._scan(second_pass, scan)), k
                )
            )

    def measure_recall(self, queries: DataFrame, k: int = NEIGHBOURS) -> float:
        """Return the recall@k of `search` against an exact search, or 1 if no neighbours exist."""
        exact = self.search(queries, k, len(self.sizes), math.inf)
        missed = exact.join(
            self.search(queries, k), ["query_id", "vec_id"], "left_anti"
        )
        return 1 - missed.count() / max(exact.count(), 1)

    def _lists_to_probe(self, probes: int, k: int) -> Column:
        """Select the nearest `probes` lists, adding more until they hold more than `k` rows."""
        centroids = self.quantizer.centroids
        sizes = self.sizes

        def select_lists(embeddings: pa.Array) -> pa.Array:
            order = find_nearest_indices(
                _to_matrix(embeddings, centroids.shape[1]), centroids, probes + 2 * k
            )
            preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
            is_probed = (np.arange(order.shape[1]) < probes) | (preceding_rows <= k)
            return pa.ListArray.from_arrays(
                lengths_to_offsets(is_probed.sum(axis=1)), order[is_probed]
            )

        udf = arrow_udf(select_lists, "array<long>").asNondeterministic()
        return udf("embedding")

    def _scan(self, queries: DataFrame, scan: _PartitionScan) -> DataFrame:
        """Join each list's parts to bounded batches of the queries probing it, and scan each pair."""
        dim = len(scan.rotation)
        query_lists = queries.withColumn("list", explode("lists"))
        n_batches = ceil(F.count("*") * dim / _PART_VALUES).alias("batches")
        split_counts = query_lists.groupBy("list").agg(n_batches)
        # Safe to broadcast: one row per list, and the sample size bounds the number of lists.
        split_counts = broadcast(
            split_counts.join(_parts_per_list(queries, self.sizes, dim), "list")
        )
        query_batches = (
            query_lists.join(split_counts, "list")
            .withColumn("batch", pmod(xxhash64("query_id"), col("batches")))
            .groupBy("list", "parts", "batch")
            .agg(
                collect_list(struct("query_id", "embedding", "bound")).alias("queries")
            )
            .withColumn("part", _explode_range("parts"))
        )
        replicated_parts = self.parts.join(split_counts, "list").withColumn(
            "batch", _explode_range("batches")
        )
        pairs = query_batches.join(replicated_parts, ["list", "part", "batch"])
        return pairs.select("queries", "ids", "columns", "originals").mapInArrow(
            scan.run, _CANDIDATE_SCHEMA
        )


@dataclass(frozen=True)
class _PartitionScan:
    """Searches one part of an inverted list for a batch of queries."""

    rotation: np.ndarray
    count: int
    confidence: float

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            results = [
                result for row in zip(*batch.columns) for result in self._cell(*row)
            ]
            yield pa.concat_batches(results)

    def _cell(self, queries, ids, columns, originals) -> Iterator[pa.RecordBatch]:
        ids = np.frombuffer(ids.as_buffer(), np.int64)
        *blocks, originals = (
            np.frombuffer(blob.as_buffer()).reshape(len(ids), -1)
            for blob in (*columns, originals)
        )
        for start in range(0, len(queries), _QUERIES_PER_CHUNK):
            query_ids, vectors, bounds = queries.values[
                start : start + _QUERIES_PER_CHUNK
            ].flatten()
            query_ids = query_ids.to_numpy()
            vectors = _to_matrix(vectors, len(self.rotation))
            is_self_match = query_ids[:, None] == ids
            query_idx, row_idx = self._survivors(
                vectors @ self.rotation, bounds.to_numpy(), blocks, is_self_match
            )

            scores = np.sqrt(
                ((vectors[query_idx] - originals[row_idx]) ** 2).sum(axis=1)
            )
            order = np.lexsort((ids[row_idx], scores, query_idx))
            top_k = order[
                concat_ranges(0, np.diff(find_run_offsets(query_idx[order])))
                < self.count
            ]
            arrays = [query_ids[query_idx[top_k]], ids[row_idx[top_k]], scores[top_k]]
            yield pa.record_batch(arrays, ["query_id", "vec_id", "score"])

    def _survivors(
        self,
        queries: np.ndarray,
        bounds: np.ndarray,
        blocks: list[np.ndarray],
        is_self_match: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune candidates by partial distance and return the remaining (query, row) indices."""
        query_blocks = _split_column_blocks(queries)
        partial_dist = np.where(
            is_self_match, np.inf, squared_distances(query_blocks[0], blocks[0])
        )
        thresholds = bounds**2
        if is_self_match.shape[1] > self.count:
            # Compute full distances for the best candidates first; their maximum is also a bound.
            candidates = np.argpartition(partial_dist, self.count - 1, axis=1)[
                :, : self.count
            ]
            full_dist = np.take_along_axis(partial_dist, candidates, axis=1)
            for query_block, block in zip(query_blocks[1:], blocks[1:]):
                full_dist += ((block[candidates] - query_block[:, None]) ** 2).sum(
                    axis=2
                )
            thresholds = np.minimum(thresholds, full_dist.max(axis=1))
        # Add a tolerance so that rounding error from the rotation cannot break a tie.
        thresholds = thresholds + 1e-12 * (
            np.abs(thresholds) + (queries**2).sum(axis=1)
        )

        dims_read = np.cumsum([block.shape[1] for block in blocks])
        scales = np.minimum(
            dims_read / dims_read[-1] * (1 + self.confidence / np.sqrt(dims_read)) ** 2,
            1,
        )
        query_idx, row_idx = np.nonzero(
            (partial_dist <= scales[0] * thresholds[:, None]) & ~is_self_match
        )
        partial_dist = partial_dist[query_idx, row_idx]
        for query_block, block, scale in zip(query_blocks[1:], blocks[1:], scales[1:]):
            difference = query_block[query_idx] - block[row_idx]
            partial_dist += np.einsum("ij,ij->i", difference, difference)
            in_bound = partial_dist <= scale * thresholds[query_idx]
            query_idx = query_idx[in_bound]
            row_idx = row_idx[in_bound]
            partial_dist = partial_dist[in_bound]
        return query_idx, row_idx


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dim)


def _split_column_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(vectors, range(BLOCK_COLUMNS, vectors.shape[1], BLOCK_COLUMNS))


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0).cast("long"), col(count_col) - 1))


def _sample_vectors(vectors: DataFrame, n_vectors: int, sample_size: int) -> np.ndarray:
    """Return up to `sample_size` vectors as a flat array, ordered by row hash."""
    hash_fraction = pmod(xxhash64("vec_id", "embedding"), 1 << 52) / (1 << 52)
    sample = (
        vectors.filter(hash_fraction * n_vectors < 1.2 * sample_size + 20)
        .orderBy(hash_fraction)
        .limit(sample_size)
    )
    return sample.toArrow()["embedding"].combine_chunks().flatten().to_numpy()


def _parts_per_list(df: DataFrame, sizes: np.ndarray, dim: int) -> DataFrame:
    part_counts = np.maximum(-(-sizes * dim // _PART_VALUES), 1).tolist()
    rows = (
        {"list": list_id, "parts": count} for list_id, count in enumerate(part_counts)
    )
    return broadcast(
        create_literal_df(df.sparkSession, rows, "list: long, parts: long")
    )


def _build_index_part(table: pa.Table, rotation: np.ndarray) -> pa.Table:
    originals = _to_matrix(table["embedding"].combine_chunks(), len(rotation))
    return pa.table(
        {
            "list": table["list"][:1],
            "part": table["part"][:1],
            "ids": [table["vec_id"].to_numpy().tobytes()],
            "columns": [
                [
                    block.tobytes()
                    for block in _split_column_blocks(originals @ rotation)
                ]
            ],
            "originals": [originals.tobytes()],
        }
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep each query's `k` nearest rows. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)
