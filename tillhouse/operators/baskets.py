"""Exact item co-occurrence statistics for baskets of any size.

A basket of n items produces n * n pairs, so a single bulk order could dominate the cost. No basket
is dropped or truncated. Instead, each item's largest baskets are deferred: they skip the self-join
and their contribution is computed through lookups. Inputs must contain distinct, non-null
(`basket`, `item`) rows and should be materialized, since they are read several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline_outer,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from tillhouse.functions.columns import sum_or_zero
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.storage.scratch import materialize

# Baskets with more items than this are either deferred or split into blocks of about this size.
LARGE_BASKET_SIZE = 64
MAX_DEFERRED_BASKETS = 16


def filter_multi_item_baskets(basket_items: DataFrame) -> DataFrame:
    """Keep rows from baskets with at least two items, and add the basket's `size`."""
    basket_sizes = basket_items.groupBy("basket").agg(count("*").alias("size"))
    return join_dimension(
        basket_items, basket_sizes.filter(col("size") > 1), ["basket"], "inner"
    )


def find_frequent_pairs(
    basket_items: DataFrame, min_count: int, bulk_size: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Return pairs (`item` < `partner`) that occur `together` in at least `min_count` baskets.

    Uses prefix filtering: a pair sharing `min_count` baskets still co-occurs in the smallest one
    after each item's `min_count` - 1 largest baskets are deferred. Only these candidate pairs are
    then looked up in the deferred baskets.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_count)
    )
    basket_items = materialize(
        filter_multi_item_baskets(
            join_dimension(basket_items, frequent_items, ["item"], "left_semi")
        )
    )
    large_baskets = basket_items.filter(col("size") > bulk_size)
    deferred_baskets = _get_largest_baskets(
        large_baskets, min(min_count - 1, MAX_DEFERRED_BASKETS)
    )

    prefix_df = _exclude_deferred_baskets(basket_items, deferred_baskets, bulk_size)
    pair_counts = (
        _join_by_basket(
            prefix_df, prefix_df.withColumnRenamed("item", "partner"), bulk_size
        )
        .filter(col("item") < col("partner"))
        .groupBy("item", "partner")
        .agg(count("*").alias("met"))
    )
    return _add_deferred_counts(
        pair_counts, deferred_baskets, large_baskets, min_count
    ).filter(col("together") >= min_count)


def find_frequent_itemsets(
    basket_items: DataFrame,
    min_count: int,
    max_size: int,
    bulk_size: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return sorted `items` arrays of size 2 to `max_size` found in at least `min_count` baskets.

    Itemsets grow one item at a time, using only items that already form a frequent itemset with
    the same prefix. Baskets are stored as arrays of frequent items only. There are at most
    (row count / `min_count`) such items, a constant when `min_count` is a fraction of the baskets.
    """
    pairs = find_frequent_pairs(basket_items, min_count, bulk_size)
    level = materialize(
        pairs.select(array("item").alias("items"), "partner", "together")
    )
    levels = [level]

    paired_items = level.select(
        explode(array_append("items", col("partner"))).alias("item")
    )
    projected_baskets = (
        join_dimension(basket_items, paired_items.distinct(), ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .select(F.slice("rest", 1, 0).alias("items"), "rest")
    )
    for _ in range(3, max_size + 1):
        partners = level.groupBy("items").agg(collect_list("partner").alias("partners"))
        projected_baskets = materialize(
            join_dimension(
                _extend_itemsets(projected_baskets), partners, ["items"], "inner"
            )
            .select("items", array_intersect("rest", "partners").alias("rest"))
            .filter(size("rest") > 1)
        )
        level = materialize(
            _extend_itemsets(projected_baskets)
            .select("items", explode("rest").alias("partner"))
            .groupBy("items", "partner")
            .agg(count("*").alias("together"))
            .filter(col("together") >= min_count)
        )
        levels.append(level)
    return union_by_name(levels).select(
        array_append("items", col("partner")).alias("items"), "together"
    )


def count_cooccurring_items(
    basket_items: DataFrame, bulk_size: int = LARGE_BASKET_SIZE
) -> DataFrame:
    """Count the distinct other items that share a basket with each `item`.

    Expects the output of `filter_multi_item_baskets`, with integer items. Baskets are encoded as
    bitmaps of 64-bit words and merged with bitwise OR. An item's largest basket above `bulk_size`
    contributes only its size, and masks items found in other baskets to avoid double counting.
    """
    item_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod("item", lit(64)).cast("int")
    )
    basket_bitmaps = basket_items.groupBy(
        "basket", "size", shiftright("item", 6).alias("word")
    ).agg(bit_or(item_bit).alias("bits"))
    largest_baskets = _get_largest_baskets(
        basket_items.filter(col("size") > bulk_size), 1
    )
    masks = basket_bitmaps.filter(col("size") > bulk_size).select(
        "basket", "word", col("bits").alias("mask")
    )

    partner_bitmaps = (
        _join_by_basket(
            _exclude_deferred_baskets(basket_items, largest_baskets, bulk_size),
            basket_bitmaps,
            bulk_size,
        )
        .groupBy("item", "word")
        .agg(bit_or("bits").alias("bits"))
    )
    with_masks = join_dimension(
        join_dimension(partner_bitmaps, largest_baskets, ["item"]),
        masks,
        ["basket", "word"],
    )
    unmasked_bits = col("bits").bitwiseAND(bitwise_not(coalesce("mask", lit(0))))
    partial_counts = union_by_name(
        [
            with_masks.select("item", bit_count(unmasked_bits).alias("size")),
            largest_baskets,
        ]
    )
    return partial_counts.groupBy("item").agg(
        (sum_or_zero("size") - 1).alias("partner_count")
    )


def _get_largest_baskets(large_baskets: DataFrame, n: int) -> DataFrame:
    ranked_df = top_n_per_group(
        large_baskets, ["item"], [desc("size"), "basket"], n, "_rank"
    )
    return ranked_df.drop("_rank")


def _exclude_deferred_baskets(
    basket_items: DataFrame, deferred_baskets: DataFrame, bulk_size: int
) -> DataFrame:
    is_large = col("size") > bulk_size
    remaining_df = basket_items.filter(is_large).join(
        deferred_baskets, ["basket", "item"], "left_anti"
    )
    return basket_items.filter(~is_large).unionByName(remaining_df)


def _join_by_basket(
    left_df: DataFrame, right_df: DataFrame, block_size: int
) -> DataFrame:
    """Join on basket, salting large baskets into blocks to distribute them across tasks."""
    num_blocks = ceil(col("size") / block_size).cast("int")
    salted_df = left_df.withColumn("_block", pmod(F.hash("item"), num_blocks))
    replicated_df = right_df.withColumn(
        "_block", explode(sequence(lit(0), num_blocks - 1))
    )
    return salted_df.drop("size").join(replicated_df.drop("size"), ["basket", "_block"])


def _add_deferred_counts(
    pair_counts: DataFrame,
    deferred_baskets: DataFrame,
    large_baskets: DataFrame,
    min_count: int,
) -> DataFrame:
    """Add co-occurrences from baskets deferred for either item, counting each basket once."""
    for side in ("item", "partner"):
        # Each list contains at most `MAX_DEFERRED_BASKETS` baskets.
        deferred_lists = deferred_baskets.groupBy(col("item").alias(side)).agg(
            collect_list("basket").alias("_list")
        )
        pair_counts = join_dimension(pair_counts, deferred_lists, [side])
        pair_counts = pair_counts.withColumn(
            f"{side}_aside", coalesce("_list", array())
        ).drop("_list")

    def build_lookup_keys(baskets: Column, item_col: str) -> Column:
        return transform(
            baskets, lambda b: struct(b.alias("basket"), col(item_col).alias("sought"))
        )

    lookup_keys = concat(
        build_lookup_keys(col("item_aside"), "partner"),
        build_lookup_keys(array_except("partner_aside", "item_aside"), "item"),
    )
    candidate_pairs = pair_counts.filter(
        col("met") + size("item_aside") + size("partner_aside") >= min_count
    )
    memberships = large_baskets.select(
        "basket", col("item").alias("sought"), lit(True).alias("found")
    )
    lookups = candidate_pairs.select(
        "item", "partner", "met", inline_outer(lookup_keys)
    )
    return (
        join_dimension(lookups, memberships, ["basket", "sought"])
        .groupBy("item", "partner")
        .agg((F.max("met") + count("found")).alias("together"))
    )


def _extend_itemsets(projected_baskets: DataFrame) -> DataFrame:
    """Extend `items` by each non-final item of `rest`, keeping the later items as `rest`."""
    exploded_df = projected_baskets.select("*", posexplode("rest").alias("at", "next"))
    return exploded_df.filter(col("at") + 1 < size("rest")).select(
        array_append("items", col("next")).alias("items"),
        F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
    )
