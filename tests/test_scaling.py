"""Tests for query plan properties that matter at cluster scale but don't show in small results."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when, xxhash64

from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import ordered_window, row_position
from tillhouse.reports.sales.jobs import top_products_per_category
from tillhouse.shop import Shop
from tillhouse.storage.scratch import TempWorkspace, materialize, get_shared_folder


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1_000)
    return spark.range(200_000, numPartitions=8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_join_dimension_enables_aqe_skew_join_unlike_plain_join(
    spark, settings, skewed
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    dimension_df = spark.range(5_000).groupBy((col("id") % 1_000).alias("key")).count()

    def get_aggregate_plan(joined_df) -> str:
        return get_executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))
        )

    assert "skew=true" not in get_aggregate_plan(
        skewed.join(dimension_df, "key", "left")
    )
    assert "skew=true" in get_aggregate_plan(
        join_dimension(skewed, dimension_df, ["key"])
    )


def test_ordered_window_distributes_skewed_key_across_partitions(
    settings, many_partitions, skewed
):
    settings({"spark.sql.shuffle.partitions": "32"})
    numbered_df = ordered_window(skewed, ["key"], ["value"], position=row_position())
    partition_stats = (
        numbered_df.groupBy(spark_partition_id())
        .agg(count("*"), F.max("position"))
        .collect()
    )
    assert max(position for *_, position in partition_stats) == 100_000
    assert max(row_count for _, row_count, _ in partition_stats) < 30_000


def test_top_n_limit_is_applied_before_shuffle(spark, shops):
    plan = get_executed_plan(top_products_per_category(spark, shops["sample"]))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_event_key_lookup_uses_broadcast_join_without_shuffle(spark, settings, shops):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_executed_plan(Shop(spark, shops["sample"]).keyed("cart_activity"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_not_null_filters_are_pushed_down_to_scan(spark, shops):
    plan = get_executed_plan(Shop(spark, shops["sample"]).cleaned("shipments"))
    assert "PushedFilters: [IsNotNull(shipment_id), IsNotNull(order_id)]" in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_temp_workspace_deletes_files_on_overwrite_and_exit(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    with TempWorkspace() as workspace:
        first_df = workspace.store("numbers", spark.range(3))
        second_df = workspace.store("numbers", first_df.union(first_df))
        assert second_df.count() == 6 and not any(
            map(Path.exists, get_input_paths(first_df))
        )
    assert not any(map(Path.exists, get_input_paths(second_df)))
