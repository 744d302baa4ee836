"""A small, low-cardinality retail dataset with frequent ties, duplicates and boundary values.

All names, addresses and texts are synthetic, and some are deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import timedelta

from tests.helpers import parse_utc, to_epoch_nanos

NAN = float("nan")

# Year ends, a leap day, a daylight saving time transition, and the calendar's date range limits.
EDGE_CASE_TIMESTAMPS = [
    "2024-12-25",
    "2024-12-25",
    "2024-03-10 02:00",
    "2024-02-29 23:30",
    "2023-12-31 23:59",
]
BOUNDARY_TIMESTAMPS = [
    "2019-12-31 23:59:59",
    "2020-01-01",
    "2025-12-31 23:59:59",
    "2026-01-01",
]
# Offsets in seconds, at and just past the time thresholds that the jobs use.
OFFSETS = [
    0,
    0,
    1,
    10,
    60,
    61,
    1800,
    1801,
    3600,
    3601,
    72 * 3600,
    168 * 3600,
    168 * 3600 + 1,
]
UNPARSEABLE_TIMESTAMPS = ["", "soon", "31/12/2023", "2023-02-29", "2024-06-11 25:00:00"]
OUT_OF_RANGE_NANOS = [0, -1, -1_500_000_000, to_epoch_nanos("2034-05-01 12:00:00")]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate the twelve raw tables. Id columns are skewed toward 1, and any value may be null."""
    rng = random.Random(seed)

    def one_of(*values):
        return lambda: rng.choice(values)

    def skewed_ids(max_id: int):
        return lambda: 1 if rng.random() < 1 / 3 else rng.randint(-1, max_id)

    def random_timestamp():
        if rng.random() < 0.05:
            return parse_utc(rng.choice(BOUNDARY_TIMESTAMPS))
        return parse_utc(rng.choice(EDGE_CASE_TIMESTAMPS)) + timedelta(
            seconds=rng.choice(OFFSETS)
        )

    def random_ts_string():
        ts = random_timestamp()
        variants = [f"{ts}"] * 6 + [
            ts.isoformat(),
            f" {ts} ",
            f"{ts}.250",
            f"{ts.date()}",
        ]
        return rng.choice([*variants, rng.choice(UNPARSEABLE_TIMESTAMPS)])

    def random_ts_nanos():
        if rng.random() < 0.04:
            return rng.choice(OUT_OF_RANGE_NANOS)
        return to_epoch_nanos(str(random_timestamp())) + rng.choice(
            [0, 0, 0, 999, 1_000, 999_999_999]
        )

    def generate_rows(count: int, *column_generators) -> list[tuple]:
        rows = [
            tuple(
                None if rng.random() < 0.04 else generate()
                for generate in column_generators
            )
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 8) + rows[:1] * (count // 8)
        rng.shuffle(rows)
        return rows

    order_id = skewed_ids(90)
    product_id = skewed_ids(14)
    customer_id = skewed_ids(25)
    campaign_id = skewed_ids(8)
    too_long = "é" * 256
    return {
        "orders": generate_rows(
            140,
            *(order_id, customer_id, random_ts_string),
            one_of(
                "Delivered",
                "Delivered",
                "Shipped",
                "Pending",
                "Cancelled",
                "",
                "x" * 51,
            ),
        ),
        "order_items": generate_rows(
            500,
            *(order_id, product_id, random_ts_string, one_of(1, 1, 2, 3, 7, 0, -1)),
            one_of(19.99, 0.05, 1.005, 2.675, 100.0, 0.0, NAN),
            one_of(0.0, 10.0, 12.5, 33.33, 50.0, 100.0, NAN),
        ),
        "products": generate_rows(
            30,
            *(product_id, one_of("Lamp", "", "Mug", "🙂" * 255, too_long)),
            *(one_of("Books", "Books ", "Décor", "Décor", ""), one_of("Acme", "acme")),
            *(
                one_of(1.0, 9.5, 9.5, NAN),
                one_of(4.25, 4.35, 4.34, 1.0),
                random_ts_string,
            ),
        ),
        "customers": generate_rows(
            50,
            *(
                customer_id,
                one_of("Ann Lee", " ann lee", "Émile", "émile", "Bo", "Cy", ""),
            ),
            one_of(
                "m", "F", "F\n", " m", "female", "Male", "", "Prefer not to say", None
            ),
            one_of(
                "1990-12-31",
                "1990-12-31 08:00:00",
                "2007-06-01",
                "1955-01-01",
                "1954-12-31",
                "?",
            ),
            one_of(
                *[f"{letter}@mail.example" for letter in "abcdefghijklmnopAB"],
                "n/a",
                "n/a",
                "",
            ),
            *(one_of("Aston", "aston", "Zürich", too_long), random_ts_string),
        ),
        "inventory_logs": generate_rows(
            400,
            *(
                product_id,
                one_of("North", "North", "north", "North ", "", "Ｚ", "🙂", too_long),
            ),
            *(one_of(0, 5, 5, 9, -2), random_ts_string),
        ),
        "returns": generate_rows(
            120,
            *(skewed_ids(100), order_id, product_id, random_ts_string),
            one_of(
                "Damaged", " damaged", "GRÖSSE", "", " ", 'said "no",\ntwice', too_long
            ),
            one_of(0.0, 7.5, 19.99, 500.0, None, NAN),
        ),
        "shipments": generate_rows(
            250,
            *(
                skewed_ids(120),
                order_id,
                random_ts_string,
                random_ts_string,
                one_of("Fast", "fast", "Slow", "Ünited"),
            ),
            one_of("Delivered", "Delivered", "Shipped", "Pending", "delivered", "Lost"),
        ),
        "ad_clicks": generate_rows(
            600,
            *(skewed_ids(300), customer_id, campaign_id, random_ts_nanos),
            one_of("Search", "Search", "Social", "search", "", too_long),
        ),
        "reviews": generate_rows(
            200,
            *(
                skewed_ids(150),
                customer_id,
                product_id,
                random_ts_nanos,
                one_of(0, 1, 3, 5, 6),
            ),
            one_of(
                "Bad, bad lid!",
                "good\tlid 🙂",
                "",
                'not "bad"\r\nat all',
                "Größe 2x 箱",
                "a\\b",
            ),
            one_of("Positive", "Negative", " NEGATIVE", "Neutral ", "mixed"),
        ),
        "web_sessions": generate_rows(
            300,
            *(skewed_ids(250), customer_id, random_ts_nanos, random_ts_nanos),
            *(one_of("Mobile", "mobile", ""), one_of("Lynx", too_long)),
        ),
        "campaigns": generate_rows(
            24,
            campaign_id,
            product_id,
            random_ts_string,
            random_ts_string,
            one_of(5, 20),
        ),
        "cart_activity": generate_rows(
            700,
            *(skewed_ids(600), customer_id, product_id),
            one_of(
                "add",
                "add",
                "add",
                "remove",
                "checkout",
                "Add",
                " add",
                "",
                'a,"b"\n' * 4,
            ),
            random_ts_nanos,
        ),
    }
