"""Tests for loading the star schema and resuming an interrupted refresh."""

from __future__ import annotations

import json
from uuid import uuid4

import pytest
from pyspark.sql.types import StructType

from tests.helpers import make_df, collect_sorted_rows
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.warehouse.deliveries import IncrementalTable
from tillhouse.warehouse.model import TABLE_BY_PRIMARY_KEY, TABLES
from tillhouse.warehouse.store import Warehouse


def make_isolated_warehouse(spark, location, **options) -> Warehouse:
    suffix = uuid4().hex
    return Warehouse(
        spark, str(location), f"dw_{suffix}", f"staging_{suffix}", **options
    )


def test_oversized_strings_are_quarantined_untruncated_and_columns_match_by_name(
    spark, tmp_path
):
    warehouse = make_isolated_warehouse(spark, tmp_path / "a folder with blanks")
    genders = ["🙂" * 10, "Female" + " " * 5, None]
    df = make_df(spark, zip(genders, range(3)), "gender string, customer_id int")
    for _ in range(2):
        warehouse.fill("dim_customers", df)
    assert collect_sorted_rows(
        warehouse.read("dim_customers"), "customer_id", "gender"
    ) == [
        (0, genders[0]),
        (2, None),
    ]
    assert collect_sorted_rows(
        warehouse.rejected("dim_customers"), "gender", "too_long"
    ) == [(genders[1], ["gender"])]

    warehouse.fill("dim_customers", df, append=True)
    counts_df = warehouse.row_counts(["dim_customers"])
    assert collect_sorted_rows(counts_df, "loaded_rows", "rejected_rows") == [(4, 2)]
    assert [path.name for path in tmp_path.iterdir()] == ["a folder with blanks"]


def test_load_without_length_limits_clears_stale_quarantine(spark, tmp_path):
    warehouse = make_isolated_warehouse(spark, tmp_path)
    df = make_df(spark, [("x" * 256,)], "warehouse string")
    for enforce_limits, expected in {True: (0, 1), False: (1, 0)}.items():
        warehouse.fill("inventory", df, enforce_limits=enforce_limits)
        counts_df = warehouse.row_counts(["inventory"])
        assert collect_sorted_rows(counts_df, "loaded_rows", "rejected_rows") == [
            expected
        ]


def test_partitioned_facts_support_pruning_full_overwrite_and_recovery(
    spark, settings, tmp_path
):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    schemas = (f"dw_{uuid4().hex}", f"staging_{uuid4().hex}")
    warehouse = Warehouse(spark, str(tmp_path), *schemas, partition_facts=True)
    orders = [(1, 20240101), (2, 20240102), (3, None)]
    for rows in ([(9, 20230101)], orders):
        warehouse.fill(
            "fact_orders", make_df(spark, rows, "order_id bigint, date_key int")
        )
    single_day_df = warehouse.read("fact_orders").filter("date_key = 20240102")
    assert ["date_key=20240102" in path for path in single_day_df.inputFiles()] == [
        True
    ]

    spark.sql(f"DROP TABLE {warehouse.name_of('fact_orders')}")
    recovered_df = Warehouse(spark, str(tmp_path), *schemas).read("fact_orders")
    assert recovered_df.schema == TABLES["fact_orders"].schema
    assert collect_sorted_rows(recovered_df, "order_id", "date_key") == orders


def test_existing_schema_at_different_location_is_rejected(spark, tmp_path):
    schemas = (f"dw_{uuid4().hex}", f"staging_{uuid4().hex}")
    Warehouse(spark, str(tmp_path / "first"), *schemas)
    with pytest.raises(ValueError, match="not at"):
        Warehouse(spark, str(tmp_path / "second"), *schemas)


def test_batch_append_is_idempotent_and_retains_rejected_rows(spark, tmp_path):
    table = IncrementalTable(
        spark, str(tmp_path), StructType.fromDDL("id bigint, town string"), ["id"]
    )
    drifted_df = make_df(
        spark, [("Aston", 1.0), ("Bray", 2.5)], "town string, id double"
    )
    for _ in range(2):
        schema_diff = table.append("monday", drifted_df)
    table.append("tuesday", make_df(spark, [(1,)], "id bigint"))
    assert schema_diff.reordered and schema_diff.retyped == {"id": ("double", "bigint")}
    assert collect_sorted_rows(table.read()) == [(1, "Aston"), (1, None)]
    ((batch_name, row_json),) = collect_sorted_rows(table.rejected())
    assert (batch_name, json.loads(row_json)) == ("monday", {"town": "Bray", "id": 2.5})
    for invalid_name in ("", "..", "_hidden", "a/../.."):
        with pytest.raises(ValueError, match="can't name"):
            table.append(invalid_name, drifted_df)


class SimulatedFailure(Exception):
    pass


@pytest.fixture(scope="module")
def resumed(spark, shops, tmp_path_factory):
    """Resume a refresh after a failure in each phase, two of which leave a partially written table."""
    lake_path = tmp_path_factory.mktemp("lake")
    warehouse = make_isolated_warehouse(spark, lake_path / "warehouse")
    completed_steps = []

    def run_refresh(fail_after=None):
        def record_step(step: str) -> None:
            completed_steps.append(step)
            if step == fail_after:
                raise SimulatedFailure

        return refresh_warehouse(
            spark,
            shops["awkward"],
            str(lake_path),
            "monday",
            warehouse=warehouse,
            on_finished=record_step,
        )

    order_items_path = "warehouse/" + warehouse.name_of("fact_order_items").replace(
        ".", "/"
    )
    failure_points = {
        "stage/orders": None,
        "transform/order_items": "transformed/orders",
        "load/fact_orders": order_items_path,
    }
    for fail_after, partial_output_path in failure_points.items():
        with pytest.raises(SimulatedFailure):
            run_refresh(fail_after)
        if partial_output_path:
            (lake_path / partial_output_path).mkdir(parents=True)
            (lake_path / partial_output_path / "part-0.parquet").write_text(
                "a made-up, truncated file"
            )
    return lake_path, warehouse, run_refresh(), completed_steps


def test_resumed_refresh_runs_each_step_exactly_once(resumed):
    *_, completed_steps = resumed
    assert len(completed_steps) == len(set(completed_steps)) == 12 + 12 + 16


def test_tables_load_in_dependency_order(resumed):
    *_, completed_steps = resumed
    assert sum(len(table.foreign_keys) for table in TABLES.values()) == 24
    for name, table in TABLES.items():
        for parent in [
            *map(TABLE_BY_PRIMARY_KEY.get, table.foreign_keys),
            *table.derived_from,
        ]:
            assert completed_steps.index(f"load/{parent}") < completed_steps.index(
                f"load/{name}"
            )
