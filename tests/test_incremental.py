"""Incremental loads must give the same rows despite out-of-order, replayed or failed batches."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from tests.awkward_shop import generate_edge_case_tables
from tests.helpers import (
    assert_results_equal,
    parse_utc,
    run_reference_query,
    make_df,
    raw,
    collect_sorted_rows,
    collect_stage_metrics,
)
from tillhouse.incremental.changes import write_change_set
from tillhouse.incremental.dimensions import SiteDimension
from tillhouse.incremental.jobs import customer_surrogate_keys
from tillhouse.incremental.monthly import UNDATED, MonthlyTable
from tillhouse.incremental.upserts import CurrentShipments, OrderTotals
from tillhouse.operators.dedup import deduplicate_by_max
from tillhouse.storage import versioned
from tillhouse.storage.versioned import VersionedTable, partition_by_id_range
from tillhouse.transform.shipments import clean_shipments


@pytest.fixture
def table(spark, tmp_path):
    """Return a versioned table with IDs 1, 15 and 25, each in its own partition."""
    versioned_table = VersionedTable(
        spark, str(tmp_path), "id int, state int", partition_by_id_range("id", 10)
    )
    versioned_table.append(
        make_df(spark, [(1, 0), (15, 0), (25, 0)], versioned_table.schema)
    )
    return versioned_table


def upsert(table, rows, batch=None):
    updates_df = make_df(table.spark, rows, table.schema)
    table.merge(
        updates_df, lambda combined_df: deduplicate_by_max(combined_df, ["id"]), batch
    )


def test_merge_rewrites_only_affected_partitions(table, tmp_path):
    upsert(table, [(15, 1), (16, 1)])
    assert collect_sorted_rows(table.read()) == [(1, 0), (15, 1), (16, 1), (25, 0)]
    assert collect_sorted_rows(table.written_by(1)) == [(15, 1), (16, 1)]
    assert collect_sorted_rows(table.read(before=1)) == [(1, 0), (15, 0), (25, 0)]
    assert table.superseded_folders() == [f"{tmp_path}/batches/0/part=1"]


def test_merge_shuffles_only_incoming_ids(spark, tmp_path):
    versioned_table = VersionedTable(
        spark, str(tmp_path), "id bigint, state int", partition_by_id_range("id")
    )
    versioned_table.append(spark.range(1_000).withColumn("state", lit(0)))
    stages = collect_stage_metrics(
        spark, lambda: upsert(versioned_table, [(7, 1), (1_000, 1)])
    )
    assert collect_sorted_rows(versioned_table.read()) == [
        (n, int(n in (7, 1_000))) for n in range(1_001)
    ]
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 50


def test_merge_compacts_partition_over_file_limit(table, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_FILES", 1)
    for row_id in (16, 17):
        upsert(table, [(row_id, 1)])
    assert collect_sorted_rows(table.read({1})) == [(15, 0), (16, 1), (17, 1)]
    assert len(table.read({1}).inputFiles()) == 1


def test_repeated_appends_trigger_partition_compaction(table, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_PIECES", 2)
    for state in (1, 2):
        table.append(make_df(table.spark, [(1, state)], table.schema))
    assert collect_sorted_rows(table.read()) == [
        (1, 0),
        (1, 1),
        (1, 2),
        (15, 0),
        (25, 0),
    ]
    assert table.superseded_folders() == [
        f"{tmp_path}/batches/{n}/part=0" for n in (0, 1)
    ]


def test_merge_skips_already_committed_batch(table):
    upsert(table, [(1, 9)], batch=0)
    assert collect_sorted_rows(table.read()) == [(1, 0), (15, 0), (25, 0)]


def test_merge_rejects_partition_width_mismatch(table):
    with pytest.raises(ValueError, match="10 ids of id, not with partitions of 1 ids"):
        upsert(replace(table, partition=partition_by_id_range("id", 1)), [(15, 1)])


def test_failed_write_leaves_previous_version_readable(table):
    failing_df = table.read().withColumn("state", raise_error(lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace({0, 1, 2}, failing_df)
    assert collect_sorted_rows(table.read()) == [(1, 0), (15, 0), (25, 0)]
    upsert(table, [(25, 2)])
    assert collect_sorted_rows(table.read()) == [(1, 0), (15, 0), (25, 2)]


def test_order_totals_handle_replayed_and_interrupted_batches(
    spark, shops, tmp_path, monkeypatch
):
    order_items = generate_edge_case_tables(seed=1)["order_items"]
    first_df, second_df, third_df = (
        raw(spark, "order_items", order_items[start::3]) for start in range(3)
    )
    totals = OrderTotals(spark, str(tmp_path), ids_per_partition=25)
    totals.merge(third_df)
    totals.merge(first_df)

    original_publish = versioned.publish_text

    def fail_on_totals_commit(session, path, text):
        if "/totals/" in path:
            raise InterruptedError
        original_publish(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(versioned, "publish_text", fail_on_totals_commit)
        totals.merge(second_df)
    totals.merge(second_df)
    totals.merge(third_df)
    assert_results_equal(
        totals.read(), run_reference_query("order_totals", shops["awkward"])
    )


def test_stale_shipment_updates_are_ignored(spark, shops, tmp_path):
    updates = generate_edge_case_tables(seed=1)["shipments"]
    shipments = CurrentShipments(spark, str(tmp_path), ids_per_partition=40)
    for start in (2, 0, 1, 2):
        shipments.merge(clean_shipments(raw(spark, "shipments", updates[start::3])))
    assert_results_equal(
        shipments.read(), run_reference_query("current_shipments", shops["awkward"])
    )


def test_site_ids_are_stable_across_loads(spark, tmp_path):
    loads = [["b", "d", None], ["a", "b", "c"], ["a", "b", "c"]]
    for load_number, sites in enumerate(loads, start=1):
        inventory_df = make_df(spark, [(site,) for site in sites], "warehouse string")
        SiteDimension(spark, str(tmp_path)).extend(inventory_df, load_number)
    dimension_df = SiteDimension(spark, str(tmp_path)).read()
    assert collect_sorted_rows(dimension_df) == [
        (1, "b", 1),
        (2, "d", 1),
        (3, "a", 2),
        (4, "c", 2),
    ]


def test_customer_surrogate_keys_are_stable_across_reruns(spark, shops, tmp_path):
    for _ in range(2):
        keys_df = customer_surrogate_keys(spark, shops["awkward"], str(tmp_path))
    assert_results_equal(
        keys_df, run_reference_query("customer_surrogate_keys", shops["awkward"])
    )


def test_reload_overwrites_only_requested_month_partitions(spark, tmp_path):
    schema = StructType.fromDDL("id int, seen timestamp")
    january = parse_utc("2024-01-31 23:59")
    february = parse_utc("2024-02-01")
    march = parse_utc("2024-03-01")
    monthly_table = MonthlyTable(spark, str(tmp_path), schema, "seen")
    monthly_table.load(
        make_df(spark, [(1, january), (2, february), (3, march), (4, None)], schema), 1
    )

    def get_january_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "month=2024-01").iterdir()
        }

    mtimes_before = get_january_mtimes()
    corrected_df = make_df(
        spark, [(9, january), (2, february), (2, february), (5, None)], schema
    )
    for _ in range(2):
        monthly_table.reload(corrected_df, ["2024-02", "2024-03", UNDATED], 2)
    assert collect_sorted_rows(monthly_table.read(), "id", "load_number") == [
        (1, 1),
        (2, 2),
        (2, 2),
        (5, 2),
    ]
    assert get_january_mtimes() == mtimes_before
    with pytest.raises(ValueError, match="not a month"):
        monthly_table.reload(corrected_df, ["../2024"], 3)


def test_applying_change_set_reproduces_new_snapshot(spark, tmp_path):
    old_df = make_df(
        spark,
        [(1, None), (2, "a"), (2, "b"), (3, "gone"), (None, "x")],
        "id int, v string",
    )
    new_df = make_df(
        spark,
        [(1, None), (1, None), (2, "a"), (2, "b "), (4, "new")],
        "id int, v string",
    )
    changed_keys_df = write_change_set(old_df, new_df, "id", str(tmp_path))
    assert collect_sorted_rows(changed_keys_df) == [
        (2, "update", 2, 2),
        (3, "delete", 1, 0),
        (4, "insert", 0, 1),
    ]
    upserts_df = spark.read.parquet(str(tmp_path / "rows")).drop("change_type")
    assert_results_equal(
        old_df.dropna(subset=["id"])
        .join(changed_keys_df, "id", "left_anti")
        .union(upserts_df),
        new_df.distinct(),
    )
