"""Round-trip tests for every source type. The malformed files are synthetic test data."""

from __future__ import annotations

import csv
import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_results_equal,
    sort_rows,
    to_epoch_nanos,
    raw,
    collect_sorted_rows,
    write_raw_tables,
)
from tillhouse.sources import delimited, documents, jobs
from tillhouse.sources.catalog import register_raw_tables
from tillhouse.sources.raw import read_with_declared_schema, read_raw
from tillhouse.sources.schemas import raw_columns

EDGE_CASE_STRINGS = [
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "cr\r\nlf",
    "back\\slash",
    "Größe 🙂",
    "#1",
]


def write_csv(path, header, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *rows])


def test_documents_preserve_all_fields_except_object_id(spark, tmp_path):
    records = [
        {"_id": {"$oid": "00"}, "review_id": review_id, "review_text": text}
        for review_id, text in enumerate([*EDGE_CASE_STRINGS, "", "12"])
    ]
    records.append({"review_id": 2**63 - 1, "helpful_votes": 3})
    (tmp_path / "reviews").write_text("\n".join(map(json.dumps, records)))
    landed_tables = documents.land_collections(
        spark, str(tmp_path), str(tmp_path / "raw"), ["reviews"]
    )
    columns = [*raw_columns("reviews"), "helpful_votes"]
    assert landed_tables["reviews"].columns == columns
    assert collect_sorted_rows(landed_tables["reviews"]) == [
        tuple(map(row.get, columns)) for row in records
    ]


def test_extended_json_numbers_and_dates_are_parsed_as_integers(spark, tmp_path):
    cases = [
        (1704164645123456789, 1704164645123456789),
        (5.0, 5),
        ({"$numberLong": "1704164645123456789"}, 1704164645123456789),
        (
            {"$date": "2024-01-02T03:04:05.123Z"},
            to_epoch_nanos("2024-01-02 03:04:05.123"),
        ),
        ({"$date": {"$numberLong": "-1500"}}, -1_500_000_000),
    ]
    lines = [
        json.dumps({"click_id": n, "click_time": case[0]})
        for n, case in enumerate(cases)
    ]
    (tmp_path / "clicks.json").write_text("\n".join(lines))
    clicks_df = documents.read_collection(spark, str(tmp_path), "ad_clicks")
    assert collect_sorted_rows(clicks_df, "click_id", "click_time") == [
        (n, case[1]) for n, case in enumerate(cases)
    ]


@pytest.mark.parametrize(
    ("line", "message"),
    [('{"click_id": 1', "Malformed"), ('{"click_id": "one"}', "click_id is")],
)
def test_invalid_document_raises(spark, tmp_path, line, message):
    (tmp_path / "clicks.json").write_text(line)
    with pytest.raises(Exception, match=message):
        documents.read_collection(spark, str(tmp_path), "ad_clicks").collect()


def test_csv_exports_round_trip(spark, tmp_path):
    header = raw_columns("cart_activity")
    rows = [
        (n, 2**62, None, text, "2024-03-10 02:30:00.125")
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    write_csv(tmp_path / "sheets/2024-03/a.csv", header, rows)
    write_csv(
        tmp_path / "sheets/old/b.csv",
        header,
        [(9, 1, 1, "", "1969-12-31 23:59:59.999"), [None] * 5],
    )
    landed_df = delimited.land_delimited(
        spark, str(tmp_path / "sheets"), "cart_activity", str(tmp_path)
    )
    assert collect_sorted_rows(landed_df) == [
        *[(*row[:4], to_epoch_nanos(row[4])) for row in rows],
        (9, 1, 1, None, -1_000_000),
        (None,) * 5,
    ]


@pytest.mark.parametrize(
    ("header", "line"),
    [
        (raw_columns("cart_activity"), (1, 2, 3, "add")),
        (raw_columns("cart_activity"), (1, 2, 3, "add", "2024-01-01", "surplus")),
        (raw_columns("cart_activity"), ("one", 2, 3, "add", "2024-01-01")),
        (raw_columns("cart_activity"), (1, 2, 3, "add", "yesterday")),
        (sorted(raw_columns("cart_activity")), (1, 2, 3, "add", "2024-01-01")),
    ],
)
def test_csv_schema_mismatch_raises(spark, tmp_path, header, line):
    write_csv(tmp_path / "sheet.csv", header, [line])
    with pytest.raises(Exception, match="MALFORMED|not a time|header does not conform"):
        delimited.read_delimited(spark, str(tmp_path), "cart_activity").collect()


def test_timestamp_and_int64_nanoseconds_are_read_identically(spark, tmp_path):
    values = [1704164645123456789, 0, -1, None]
    for name, arrow_type in {
        "stamped": pa.timestamp("ns"),
        "plain": pa.int64(),
    }.items():
        pq.write_table(
            pa.table({"click_time": pa.array(values, arrow_type)}),
            tmp_path / f"{name}.parquet",
        )
    clicks_df = read_with_declared_schema(spark, "ad_clicks", str(tmp_path))
    assert collect_sorted_rows(clicks_df, "click_time") == sort_rows(
        [(value,) for value in values * 2]
    )


@pytest.mark.parametrize(
    "kind", [pa.timestamp("us"), pa.timestamp("ms", "UTC"), pa.date32()]
)
def test_coarser_time_units_are_converted_to_nanoseconds(spark, tmp_path, kind):
    timestamps = pa.array([datetime(2024, 3, 10)]).cast(kind)
    columns = {"click_id": [7.0], "click_time": timestamps}
    pq.write_table(pa.table(columns), tmp_path / "ad_clicks.parquet")
    clicks_df = read_raw(spark, str(tmp_path), "ad_clicks")
    assert collect_sorted_rows(clicks_df, "click_time") == [
        (to_epoch_nanos("2024-03-10"),)
    ]
    assert collect_sorted_rows(clicks_df, "click_id", "ad_platform") == [(7, None)]


def test_nanosecond_timestamps_are_cast_to_declared_string_type(spark, tmp_path):
    last_updated = pa.array(
        [to_epoch_nanos("2024-03-10 02:30:00.5")], pa.timestamp("ns")
    )
    columns = {
        "product_id": [1],
        "warehouse": ["A"],
        "stock_quantity": [2],
        "last_updated": last_updated,
    }
    pq.write_table(pa.table(columns), tmp_path / "inventory_logs.parquet")
    inventory_df = read_raw(spark, str(tmp_path), "inventory_logs")
    assert collect_sorted_rows(inventory_df) == [(1, "A", 2, "2024-03-10 02:30:00.5")]


@pytest.mark.parametrize("detectable", [True, False])
def test_nanosecond_files_preserve_source_columns(
    spark, settings, tmp_path, detectable
):
    settings({"spark.sql.legacy.parquet.nanosAsLong": str(detectable)})
    columns = {"click_time": pa.array([-1], pa.timestamp("ns")), "keyword": ["lamp"]}
    pq.write_table(pa.table(columns), tmp_path / "ad_clicks.parquet")
    clicks_df = register_raw_tables(spark, str(tmp_path))["raw_ad_clicks"]
    assert clicks_df.columns == list(columns)
    assert collect_sorted_rows(clicks_df, "click_time") == [(-1,)]


@pytest.mark.parametrize("detectable", [True, False])
@pytest.mark.parametrize("units", [("ns", "us"), ("us", "ns")])
def test_files_with_mixed_time_units_are_rejected(
    spark, settings, tmp_path, units, detectable
):
    settings({"spark.sql.legacy.parquet.nanosAsLong": str(detectable)})
    (tmp_path / "ad_clicks").mkdir()
    for file_index, unit in enumerate(units):
        timestamps = pa.array([datetime(2024, 5, 1)], pa.timestamp(unit))
        pq.write_table(
            pa.table({"click_time": timestamps}),
            tmp_path / f"ad_clicks/{file_index}.parquet",
        )
    with pytest.raises(ValueError, match="disagree on a column's type"):
        read_raw(spark, str(tmp_path), "ad_clicks")


def test_nanosecond_column_accepts_only_parseable_strings(spark, tmp_path):
    def round_trip(**columns):
        pq.write_table(pa.table(columns), tmp_path / "ad_clicks.parquet")
        return collect_sorted_rows(
            read_raw(spark, str(tmp_path), "ad_clicks"), "click_time"
        )

    timestamps = ["-5", "2024-05-01T10:00:00", None]
    assert round_trip(click_time=timestamps) == [
        (-5,),
        (to_epoch_nanos("2024-05-01 10:00"),),
        (None,),
    ]
    with pytest.raises(Exception, match="click_time is not a time"):
        round_trip(click_time=["yesterday"])
    with pytest.raises(ValueError, match="lacks click_time"):
        round_trip(clicked_at=[1])


def test_staging_merges_schemas_across_files(spark, tmp_path):
    extracts_path = write_raw_tables(tmp_path / "extracts")
    orders_path = tmp_path / "extracts/raw_orders.parquet"
    orders_path.unlink()
    orders_path.mkdir()
    pq.write_table(pa.table({"order_id": [1]}), orders_path / "a.parquet")
    pq.write_table(
        pa.table({"order_id": [2], "coupon": ["TEN"]}), orders_path / "b.parquet"
    )
    jobs.stage_raw_tables(spark, extracts_path, str(tmp_path / "staged"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "staged/orders"))) == [
        (1, None),
        (2, "TEN"),
    ]


def test_extracts_are_cast_to_declared_schema(spark, tmp_path):
    columns = {"order_id": [1.0], "customer_id": [2], "order_date": [date(2024, 1, 2)]}
    pq.write_table(pa.table(columns), tmp_path / "orders.parquet")
    with pytest.raises(ValueError, match="lacks order_status"):
        read_raw(spark, str(tmp_path), "orders")
    pq.write_table(
        pa.table({**columns, "order_status": ["Pending"]}), tmp_path / "orders.parquet"
    )
    assert collect_sorted_rows(read_raw(spark, str(tmp_path), "orders")) == [
        (1, 2, "2024-01-02", "Pending")
    ]
    with pytest.raises(FileNotFoundError, match="raw_returns.parquet"):
        read_raw(spark, str(tmp_path), "returns")


def test_staging_is_idempotent_even_in_place(spark, shops, tmp_path):
    prefix = str(tmp_path)
    expected = jobs.stage_raw_tables(spark, shops["awkward"], prefix).toArrow()
    assert_results_equal(
        jobs.stage_raw_tables(spark, shops["awkward"], prefix), expected
    )
    assert_results_equal(jobs.stage_raw_tables(spark, prefix, prefix), expected)


def test_adhoc_sql_runs_on_raw_tables(spark, shops):
    result_df = jobs.raw_adhoc_sql(
        spark, shops["awkward"], "SELECT count(*) FROM raw_reviews"
    )
    assert collect_sorted_rows(result_df) == [
        (read_raw(spark, shops["awkward"], "reviews").count(),)
    ]


def test_raw_tables_can_be_registered_as_external_tables(spark, shops):
    spark.sql("CREATE SCHEMA landing")
    try:
        register_raw_tables(spark, shops["awkward"], ["orders"], schema="landing")
        assert spark.catalog.getTable("landing.raw_orders").tableType == "EXTERNAL"
        assert_results_equal(
            spark.table("landing.raw_orders"),
            read_raw(spark, shops["awkward"], "orders"),
        )
    finally:
        spark.sql("DROP SCHEMA landing CASCADE")
