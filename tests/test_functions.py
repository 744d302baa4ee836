"""Tests for timestamp, money and text column expressions."""

from __future__ import annotations

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import isnull

from tests.helpers import parse_utc, make_df, collect_sorted_rows
from tillhouse.functions import money, text, times
from tillhouse.functions.columns import floor_div, truncating_div


def evaluate(spark, data_type: str, inputs, expression) -> dict:
    """Evaluate the expression with the inputs as column `x` and map each input to its result."""
    inputs = list(inputs)
    df = make_df(spark, enumerate(inputs), f"position int, x {data_type}").select(
        "position", expression
    )
    return {inputs[position]: value for position, value in collect_sorted_rows(df)}


def test_parse_time_reads_iso_strings_as_utc(spark):
    cases = {
        "2024-01-02": parse_utc("2024-01-02 00:00"),
        "2024-01-02 03:04:05": parse_utc("2024-01-02 03:04:05"),
        "2024-01-02T03:04": parse_utc("2024-01-02 03:04"),
        "  2024-02-29T23:59:59.5 ": parse_utc("2024-02-29 23:59:59.500"),
        "2024-01-02 03:04:05.123456789": parse_utc("2024-01-02 03:04:05.123456"),
        "2024-01-02T03:04:05Z": parse_utc("2024-01-02 03:04:05"),
        "2024-01-02T03:04:05+02:00": parse_utc("2024-01-02 01:04:05"),
        "1938-07-05": parse_utc("1938-07-05"),
        "0001-01-01": parse_utc("0001-01-01"),
        "9999-12-31 23:59:59": parse_utc("9999-12-31 23:59:59"),
        # In the session time zone, the first falls in a DST gap and the second in a DST overlap.
        "2024-03-10 02:30:00": parse_utc("2024-03-10 02:30"),
        "2024-11-03 01:30:00": parse_utc("2024-11-03 01:30"),
    }
    assert evaluate(spark, "string", cases, times.parse_time("x")) == cases
    round_trip = times.parse_time(times.format_utc(times.parse_time("x")))
    assert evaluate(spark, "string", cases, round_trip) == cases


def test_parse_time_returns_null_for_invalid_strings(spark):
    # Synthetic, deliberately malformed timestamps.
    invalid = [
        None,
        "",
        "now",
        "2024",
        "2024-01",
        "10:00:00",
        "31/12/2023",
        "2023-02-29",
        "2024-1-2",
    ]
    invalid += [
        "2024-06-11 24:00:00",
        "2024-06-11 23:60:00",
        "0000-00-00 00:00:00",
        "2024-01-02x",
    ]
    assert evaluate(spark, "string", invalid, times.parse_time("x")) == dict.fromkeys(
        invalid
    )


def test_nanoseconds_are_truncated_toward_zero(spark):
    inputs = [1704164645999999999, -1_500_000_000, -999, None]
    assert list(
        evaluate(spark, "bigint", inputs, times.nanos_to_time("x")).values()
    ) == [
        parse_utc("2024-01-02 03:04:05.999999"),
        parse_utc("1969-12-31 23:59:58.500"),
        parse_utc("1970-01-01"),
        None,
    ]
    assert list(
        evaluate(spark, "bigint", inputs, times.nanos_to_whole_seconds("x")).values()
    ) == [
        parse_utc("2024-01-02 03:04:05"),
        parse_utc("1969-12-31 23:59:59"),
        parse_utc("1970-01-01"),
        None,
    ]


def test_utc_day_ignores_session_time_zone(spark):
    cases = {
        parse_utc("2024-01-01 00:00"): date(2024, 1, 1),
        parse_utc("2023-12-31 23:59:59.999999"): date(2023, 12, 31),
        parse_utc("1969-12-31 23:59:59.999999"): date(1969, 12, 31),
    }
    assert evaluate(spark, "timestamp", cases, times.utc_day("x")) == cases


def test_integer_division_is_exact_over_bigint_range(spark):
    inputs = [0, 7, -7, -10, 2**63 - 1, -(2**63)]
    assert evaluate(spark, "bigint", inputs, floor_div("x", 10)) == {
        x: x // 10 for x in inputs
    }
    assert evaluate(spark, "bigint", [-17, 17], truncating_div("x", 10)) == {
        -17: -1,
        17: 1,
    }


def test_amounts_match_decimal_arithmetic(spark):
    rng = random.Random(0)
    order_items = [
        (1, 1.005, 0.0),
        (1, 2.675, 0.0),
        (-1, 0.25, 50.0),
        (3, 19.99, 10.0),
        (10**9, 9999.99, 0.5),
    ]
    # Too large for the integer fast path: first the price, then the product of all three factors.
    order_items += [(3, 30_000_000.01, 12.5), (10**9, 99_999.99, 0.01)]
    order_items += [
        (
            rng.randint(-3, 50),
            rng.randint(0, 99_999) / 100,
            rng.choice([0, 12.5, 33.33, 50, 100 / 3]),
        )
        for _ in range(3_000)
    ]

    def round_to_cents(amount: Decimal) -> float:
        return float(amount.quantize(Decimal("0.01"), ROUND_HALF_UP))

    result_df = make_df(spark, order_items, "q bigint, p double, d double").select(
        "*", money.gross_amount("q", "p"), money.discounted_amount("q", "p", "d")
    )
    for quantity, price, discount_pct, gross, net in collect_sorted_rows(result_df):
        exact = quantity * Decimal(repr(price))
        assert (gross, net) == (
            round_to_cents(exact),
            round_to_cents(exact * (1 - Decimal(repr(discount_pct)) / 100)),
        )


def test_sum_money_is_exact_and_ignores_null_and_non_finite_values(spark):
    amounts_df = make_df(
        spark,
        [(0.1,)] * 1_001 + [(None,), (float("nan"),), (float("inf"),)],
        "x double",
    )
    assert collect_sorted_rows(amounts_df.agg(money.sum_money("x"))) == [(100.1,)]
    assert collect_sorted_rows(
        amounts_df.filter(isnull("x")).agg(money.sum_money("x"))
    ) == [(0.0,)]


def test_normalize_label_only_lowercases_ascii_and_trims_spaces(spark):
    cases = {" Damaged ": "damaged", "GRÖSSE": "grÖsse", "\tA": "\ta"}
    assert evaluate(spark, "string", cases, text.normalize_label("x")) == cases


def test_extract_words_handles_unicode_empty_and_long_text(spark):
    long_text = "x " * 20_000 + "End"
    words = evaluate(
        spark, "string", ["Größe 2x, 箱🙂ok", "", long_text], text.extract_words("x")
    )
    assert words["Größe 2x, 箱🙂ok"] == ["größe", "x", "箱", "ok"]
    assert words[""] == []
    assert words[long_text][-1] == "end"
