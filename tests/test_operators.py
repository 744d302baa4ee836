"""Test generic operators against brute-force references on data with key skew, ties and nulls."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit
from pyspark.sql.types import StructType

from tests.helpers import parse_utc, make_df, sort_rows, collect_sorted_rows
from tillhouse.operators import dedup, joins, ordered, ranking
from tillhouse.operators.conform import (
    SchemaDifferences,
    compare_schemas,
    conform_to_schema,
)
from tillhouse.operators.frames import replicate_rows
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.surrogate_keys import assign_surrogate_keys
from tillhouse.operators.temporal import as_of_join, sum_events_in_range

pytestmark = pytest.mark.usefixtures("many_partitions")


def random_skewed_key(rng: random.Random) -> int | None:
    return rng.choice([5, 5, 5, None, rng.randint(1, 12), rng.randint(1, 12)])


def random_timestamp(rng: random.Random):
    return parse_utc("1969-12-31 23:59:30") + timedelta(seconds=rng.randint(0, 60))


def test_deduplicate_keeps_one_intact_row_per_key(spark):
    rows = [
        (1, None, "a"),
        (1, 2, None),
        (1, 2, "z"),
        (1, 3, "b"),
        (None, 5, "x"),
        (None, 6, "y"),
    ]
    df = make_df(spark, rows, "key int, rank int, note string")
    assert collect_sorted_rows(dedup.deduplicate_by_min(df, ["key"], ["rank"])) == [
        (1, 2, "z"),
        (None, 5, "x"),
    ]
    assert collect_sorted_rows(dedup.deduplicate_by_min(df, ["key"], ["note"])) == [
        (1, None, "a"),
        (None, 5, "x"),
    ]
    assert collect_sorted_rows(dedup.deduplicate_by_max(df, ["key"], ["rank"])) == [
        (1, 3, "b"),
        (None, 6, "y"),
    ]


def test_union_of_deduplicated_rows_and_duplicates_equals_input(spark):
    rng = random.Random(1)
    rows = [(random_skewed_key(rng), rng.choice([None, 1, 2])) for _ in range(300)]
    df = make_df(spark, rows, "key int, rank int")
    recombined_df = dedup.deduplicate_by_min(df, ["key"]).union(
        dedup.get_key_duplicates(df, ["key"])
    )
    assert collect_sorted_rows(recombined_df) == sort_rows(rows)
    assert collect_sorted_rows(
        df.distinct().union(dedup.get_exact_duplicates(df))
    ) == sort_rows(rows)


def test_replicated_rows_are_numbered_consecutively_across_chunks(spark):
    counts_df = make_df(spark, [(0,), (1,), (250_001,)], "n bigint")
    grouped = replicate_rows(counts_df, col("n"), "number").groupBy("n")
    summary_df = grouped.agg(F.count("*"), count_distinct("number"), F.max("number"))
    assert collect_sorted_rows(summary_df) == [(1, 1, 1, 1), (250_001,) * 4]


def test_join_dimension_matches_null_keys_only_when_enabled(spark):
    fact_df = make_df(spark, [("a", 1), ("b", None), ("c", 3)], "name string, key int")
    dimension_df = make_df(spark, [(1, "one"), (None, "none")], "key int, label string")
    assert collect_sorted_rows(join_dimension(fact_df, dimension_df, ["key"])) == [
        ("a", 1, "one"),
        ("b", None, None),
        ("c", 3, None),
    ]
    matched_df = join_dimension(
        fact_df, dimension_df, ["key"], "inner", match_nulls=True
    )
    assert collect_sorted_rows(matched_df) == [("a", 1, "one"), ("b", None, "none")]
    with pytest.raises(TypeError, match="two types"):
        join_dimension(
            fact_df, dimension_df.withColumn("key", col("key").cast("long")), ["key"]
        )


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_window_matches_brute_force(spark, keys):
    rng = random.Random(2)
    rows = [
        (step, random_skewed_key(rng), rng.choice([None, rng.randint(-9, step)]))
        for step in range(600)
    ]
    result_df = ordered.ordered_window(
        make_df(spark, rows, "step int, key int, value int"),
        keys,
        ["step"],
        position=ordered.row_position(),
        so_far=ordered.running_sum("value"),
        record=ordered.running_max("value"),
        total=ordered.group_sum("value"),
        before=ordered.lag_value("value"),
        after=ordered.lead_value("value"),
    )
    for step, key, _, *actual in collect_sorted_rows(result_df):
        group = [row for row in rows if not keys or row[1] == key]
        values = [row[2] for row in group]
        position = sum(row[0] <= step for row in group)
        running_values = [value for value in values[:position] if value is not None]
        padded = [None, *values, None]
        assert actual == [
            position,
            sum(running_values),
            max(running_values, default=None),
            sum(filter(None, values)),
            padded[position - 1],
            padded[position + 1],
        ]
    assert result_df.count() == len(rows)


@pytest.mark.parametrize(("forward", "within"), [(False, None), (False, 3), (True, 3)])
def test_as_of_join_matches_brute_force(spark, forward, within):
    rng = random.Random(3)
    rows = [
        (i, random_skewed_key(rng), random_timestamp(rng) if i % 9 else None)
        for i in range(300)
    ]
    events = [
        (random_skewed_key(rng), i, random_timestamp(rng) if i % 9 else None)
        for i in range(90)
    ]
    joined_df = as_of_join(
        make_df(spark, rows, "id int, key int, asked timestamp"),
        make_df(spark, events, "key int, event int, happened timestamp"),
        ["key"],
        "asked",
        "happened",
        forward,
        within,
    )

    def find_nearest_event(key, as_of_time):
        direction = -1 if forward else 1
        candidates = [
            (-abs(as_of_time - event_time), event, event_time)
            for event_key, event, event_time in events
            if None not in (key, as_of_time, event_time) and key == event_key
            if 0
            <= (as_of_time - event_time).total_seconds() * direction
            <= (within or math.inf)
        ]
        return max(candidates, default=(None,) * 3)[1:]

    assert collect_sorted_rows(joined_df) == [
        (*row, *find_nearest_event(*row[1:])) for row in rows
    ]


def test_sum_events_in_range_matches_brute_force(spark):
    rng = random.Random(4)
    starts = [(i, random_skewed_key(rng), random_timestamp(rng)) for i in range(200)]
    intervals = [
        (*row, row[2] + timedelta(seconds=rng.choice([0, 1, 40]))) for row in starts
    ]
    events = [
        (random_skewed_key(rng), random_timestamp(rng), rng.choice([None, 1, -4]))
        for _ in range(200)
    ]
    result_df = sum_events_in_range(
        make_df(spark, intervals, "id int, key int, opens timestamp, closes timestamp"),
        make_df(
            spark, [*events, (5, None, 100)], "key int, happened timestamp, value int"
        ),
        ["key"],
        "opens",
        "closes",
        "happened",
        sums={"events": lit(1), "total": "value"},
        first_event="first",
    )

    def aggregate_events(key, start, end):
        in_range = [
            e
            for e in events
            if key is not None and e[0] == key and start <= e[1] <= end
        ]
        first_event_time = min((e[1] for e in in_range), default=None)
        return len(in_range), sum(e[2] or 0 for e in in_range), first_event_time

    assert collect_sorted_rows(result_df) == [
        (*interval, *aggregate_events(*interval[1:])) for interval in intervals
    ]


def test_exact_quantile_uses_nearest_rank(spark):
    rng = random.Random(5)
    rows = [(random_skewed_key(rng), rng.randint(0, 200)) for _ in range(700)]
    histogram_df = ranking.ranked_histogram(
        make_df(spark, rows, "key int, value int"), ["key"], "value"
    )
    quantiles_df = histogram_df.groupBy("key").agg(
        ranking.exact_quantile("value", Fraction(9, 10))
    )
    assert dict(collect_sorted_rows(quantiles_df)) == {
        key: sorted(value for k, value in rows if k == key)[
            math.ceil(Fraction(9, 10) * size) - 1
        ]
        for key, size in Counter(key for key, _ in rows).items()
    }


@pytest.mark.parametrize("count", [0, 3, 5000])
def test_row_numbers_are_consecutive_across_partitions(spark, count):
    values = random.Random(7).sample(range(-(10**6), 10**6), count)
    numbered_df = ordered.add_row_numbers(
        make_df(spark, zip(values), "value int"), ["value"], "place"
    )
    assert collect_sorted_rows(numbered_df, "place", "value") == list(
        enumerate(sorted(values), start=1)
    )


def test_new_surrogate_keys_continue_from_max_in_code_point_order(spark):
    names_df = make_df(
        spark,
        [(name,) for name in ["b", "🙂", "Ｚ", "a", "a", None, "", "B"]],
        "name string",
    )
    existing_df = make_df(spark, [("b", 41)], "name string, id int")
    new_keys_df = assign_surrogate_keys(names_df, "name", "id", existing_df)
    assert collect_sorted_rows(new_keys_df, "id", "name") == list(
        enumerate(["", "B", "a", "Ｚ", "🙂"], start=42)
    )


def test_conform_to_schema_matches_by_name_and_nulls_fractional_ids(spark):
    target_schema = StructType.fromDDL(
        "id bigint, first string, second string, seen timestamp, note string"
    )
    source_df = make_df(
        spark,
        [("2nd", "1st", 7.0, date(2024, 3, 10), "x"), ("b", "a", 7.5, None, "y")],
        "second string, FIRST string, id double, seen date, surplus string",
    )
    assert collect_sorted_rows(conform_to_schema(source_df, target_schema)) == [
        (7, "1st", "2nd", parse_utc("2024-03-10"), None),
        (None, "a", "b", None, None),
    ]
    assert compare_schemas(source_df.schema, target_schema) == SchemaDifferences(
        missing=["note"],
        extra=["surplus"],
        retyped={"id": ("double", "bigint"), "seen": ("date", "timestamp")},
        reordered=True,
    )


def test_split_by_key_bitmap_preserves_rows_and_has_no_false_negatives(spark):
    lookup_keys = [None, -(2**63), -1, 63, 64, 2**63 - 1]
    colliding_keys = [0, 63 + joins._SIEVE_BITS]
    other_keys = [-2, 1, 31, 62, 65, 127]
    df = make_df(
        spark,
        [(key,) for key in 2 * (lookup_keys + colliding_keys + other_keys)],
        "id bigint",
    )
    candidate_df, unmatched_df = joins.split_by_key_bitmap(
        df, make_df(spark, [(key,) for key in lookup_keys], "id bigint"), "id"
    )
    assert Counter(key for (key,) in collect_sorted_rows(candidate_df)) == Counter(
        2 * (lookup_keys + colliding_keys)
    )
    assert Counter(key for (key,) in collect_sorted_rows(unmatched_df)) == Counter(
        2 * other_keys
    )
