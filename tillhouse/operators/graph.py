"""Iterative graph algorithms. Each step is materialized, so executor loss costs at most one step."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_dimension
from tillhouse.storage.scratch import TempWorkspace, materialize

MAX_PAGE_RANK_ITERATIONS = 200
ROWS_PER_SALT = 500_000


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to the smallest node in its `component`.

    The smallest nodes themselves are omitted. Alternates the large-star and small-star steps of
    Kiveris et al. (2014), with an iteration count logarithmic in path length. Each step is an
    aggregation and a join, so a high-degree node's neighbours are never collected in one task.
    """
    node_cols = node_pairs.columns
    edges = node_pairs.select(
        greatest(*node_cols).alias("high"), least(*node_cols).alias("low")
    )
    with TempWorkspace() as workspace:
        edges = workspace.store(
            "edges", edges.filter(col("high") != col("low")).distinct()
        )
        while not _is_star_forest(edges):
            edges = workspace.store("edges", _large_star(edges))
            edges = workspace.store("edges", _small_star(edges))
        return materialize(edges.toDF("node", "component"))


def basket_page_rank(
    shared: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute each `item`'s PageRank `score`, weighting edges by the number of shared baskets.

    `shared` is the output of `filter_multi_item_baskets` and should be materialized. Chebyshev
    acceleration converges in about twenty iterations, regardless of graph size. Iteration stops
    once the residual guarantees that every score is within the relative `tolerance`.
    """
    with TempWorkspace() as workspace:
        agg_exprs = count("*").alias("baskets"), F.sum(col("size") - 1.0).alias(
            "weight"
        )
        item_stats = workspace.store("items", shared.groupBy("item").agg(*agg_exprs))
        item_count, mean_weight = item_stats.agg(count("*"), avg("weight")).first()
        if not item_count:
            return shared.limit(0).select("item", lit(0.0).alias("score"))
        members = BucketedMembers.store(shared, item_stats, workspace)

        # Scores are scaled to a mean of 1. Initializing by weight starts close to the solution.
        initial_score = (1 - damping) + damping * col("weight") / mean_weight
        state = item_stats.withColumns(
            {"score": initial_score, "earlier": initial_score}
        )
        chebyshev_weight = 1.0
        for iteration in range(MAX_PAGE_RANK_ITERATIONS):
            state = workspace.store("state", members.rank_step(state, damping))
            if _error_bound(state, damping, mean_weight) <= tolerance:
                return materialize(
                    state.select("item", (col("target") / item_count).alias("score"))
                )
            next_score = col("earlier") + chebyshev_weight * (
                col("target") - col("earlier")
            )
            state = state.withColumns(
                {"score": next_score, "earlier": col("score")}
            ).drop("target")
            chebyshev_weight = 1 / (
                1 - damping**2 * (chebyshev_weight / 4 if iteration else 1 / 2)
            )
    raise RuntimeError(
        f"the ranks did not settle within {MAX_PAGE_RANK_ITERATIONS} steps"
    )


@dataclass(frozen=True)
class BucketedMembers:
    """Basket membership rows, stored twice: bucketed by item and bucketed by basket.

    Each PageRank iteration then shuffles only the scores and partial sums. Items and baskets with
    more than `ROWS_PER_SALT` rows are salted across several buckets.
    """

    by_item: DataFrame
    by_basket: DataFrame

    @classmethod
    def store(
        cls, shared: DataFrame, item_stats: DataFrame, workspace: TempWorkspace
    ) -> BucketedMembers:
        """Salt and bucket `filter_multi_item_baskets` output, using each item's `baskets` count."""
        with_basket_counts = join_dimension(
            shared, item_stats.select("item", "baskets"), ["item"], "inner"
        )
        by_item = with_basket_counts.select(
            "item", _assign_salt("basket", "baskets"), "basket", "size"
        )
        by_basket = shared.select("basket", _assign_salt("item", "size"), "item")
        return cls(
            workspace.store_bucketed(by_item, ["item", "salt"]),
            workspace.store_bucketed(by_basket, ["basket", "salt"]),
        )

    def rank_step(self, state: DataFrame, damping: float) -> DataFrame:
        """Add `target`, each item's score after one unaccelerated PageRank iteration.

        Item-to-item edges are never built. Rank propagates from items to baskets and back, minus
        each item's own contribution, so the cost is linear in rows regardless of basket size.
        """
        contribution = col("score") / col("weight")
        contributions = state.select(
            "item", _explode_salts("baskets"), contribution.alias("share")
        )
        basket_totals = (
            self.by_item.join(contributions, ["item", "salt"])
            .groupBy("basket", "size")
            .agg(F.sum("share").alias("inflow"))
            .select("basket", _explode_salts("size"), "inflow")
        )
        inflows = self.by_basket.join(basket_totals, ["basket", "salt"]).select(
            "item", "inflow"
        )
        self_loop_corrections = state.withColumn(
            "inflow", -col("baskets") * contribution
        )
        state_aggs = [
            F.max(name).alias(name) for name in state.columns if name != "item"
        ]
        target = (1 - damping) + damping * F.sum("inflow")
        return (
            union_by_name([self_loop_corrections, inflows])
            .groupBy("item")
            .agg(*state_aggs, target.alias("target"))
        )


def _salt_count(row_count_col: str) -> Column:
    return ceil(col(row_count_col) / ROWS_PER_SALT).cast("int")


def _assign_salt(hash_col: str, row_count_col: str) -> Column:
    return pmod(F.hash(hash_col), _salt_count(row_count_col)).alias("salt")


def _explode_salts(row_count_col: str) -> Column:
    return explode(sequence(lit(0), _salt_count(row_count_col) - 1)).alias("salt")


def _error_bound(state: DataFrame, damping: float, mean_weight: float) -> float:
    """Return an upper bound on the relative error of any score.

    Solving the PageRank equation maps a constant residual of (1 - damping) to the scores, and a
    residual of (1 - damping) * weight to the weights. A residual below
    e * (1 - damping) * (1 + weight) therefore implies an error below e * (score + weight).
    """
    weight = col("weight") / mean_weight
    residual = F.abs(col("target") - col("score")) / ((1 - damping) * (1 + weight))
    amplification = 1 + weight / greatest("target", lit(1 - damping))
    return state.agg(F.max(residual) * F.max(amplification)).first()[0]


def _get_min_neighbours(edges: DataFrame, node: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_dimension(edges, _get_min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = join_dimension(edges, _get_min_neighbours(edges, "high"), ["high"])
    node = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined_df.select(node.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edges."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    violates_star = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
