"""Revenue over time and by order. `lines` are cleaned order lines with a `date_key`."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lag,
    month,
    when,
)

from tillhouse.functions.columns import is_true, sum_or_zero
from tillhouse.functions.money import from_cents, sum_cents, sum_money
from tillhouse.functions.times import utc_day
from tillhouse.operators.dedup import deduplicate_by_min
from tillhouse.operators.frames import fill_missing_days
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ranking import exact_quantile, ranked_histogram

ORDER_STATUSES = ("Delivered", "Shipped", "Pending", "Cancelled")
YEAR_OVER_YEAR_LAG_DAYS = 364


def denormalize_sales(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    customers: DataFrame,
    calendar: DataFrame,
) -> DataFrame:
    """Return one row per order line, enriched with order, product, customer and date attributes.

    `orders` must be unique by `order_id`; products and customers are deduplicated here.
    """
    product_dim = deduplicate_by_min(
        products.select("product_id", "category", "brand"), ["product_id"]
    )
    customer_dim = deduplicate_by_min(
        customers.select("customer_id", "location", "age_group"), ["customer_id"]
    )
    order_dim = join_dimension(
        orders.select("order_id", "customer_id", "order_status"),
        customer_dim,
        ["customer_id"],
    )

    facts = lines.select("order_id", "product_id", "date_key", "quantity", "net_amount")
    enriched = join_dimension(
        join_dimension(facts, product_dim, ["product_id"]), order_dim, ["order_id"]
    )
    attributes = [
        "customer_id",
        "order_status",
        "category",
        "brand",
        "location",
        "age_group",
    ]
    # Safe to broadcast: the calendar's size is validated when it is built or read.
    date_dim = broadcast(calendar.select("date_key", "is_weekend"))
    return enriched.join(date_dim, "date_key", "left").select(
        *facts.columns, *attributes, "is_weekend"
    )


def aggregate_monthly_sales(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate orders, lines, units and amounts by calendar month and category."""
    day = utc_day("order_date")
    return (
        join_dimension(
            lines.filter(col("date_key").isNotNull()), categories, ["product_id"]
        )
        .groupBy(F.year(day).alias("year"), month(day).alias("month"), "category")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("line_count"),
            sum_or_zero("quantity").alias("units"),
            sum_money("total_amount").alias("total_amount"),
            sum_money("net_amount").alias("net_amount"),
        )
    )


def build_revenue_cube(
    lines: DataFrame, orders: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build a cube of line count, distinct orders and revenue over year, category and order status.

    `rolled_up` is a grouping ID bitmask (year = 4, category = 2, order status = 1) that
    distinguishes subtotals from null dimension values.
    """
    year = when(col("date_key").isNotNull(), F.year(utc_day("order_date")))
    statuses = orders.groupBy("order_id").agg(
        F.min("order_status").alias("order_status")
    )
    enriched = join_dimension(
        lines.withColumn("sales_year", year), categories, ["product_id"]
    )
    enriched = join_dimension(enriched, statuses, ["order_id"])

    # An order has one status, so distinct order counts are additive across statuses. Only year and
    # category have to be rolled up at line level, which halves the number of shuffled rows.
    dims = ["sales_year", "category"]
    grouping_sets = [
        [*subset, "order_status"] for subset in (dims, dims[:1], dims[1:], [])
    ]
    by_status = enriched.groupingSets(grouping_sets, *dims, "order_status").agg(
        (grouping("sales_year") * 4 + grouping("category") * 2).alias("level"),
        count("*").alias("line_count"),
        count_distinct("order_id").alias("order_count"),
        sum_cents("net_amount").alias("cents"),
    )
    group_cols = ["level", *dims]
    cube = by_status.groupingSets(
        [[*group_cols, "order_status"], group_cols], *group_cols, "order_status"
    ).agg(
        (col("level") + grouping("order_status")).alias("rolled_up"),
        F.sum("line_count").alias("line_count"),
        F.sum("order_count").alias("order_count"),
        from_cents(F.sum("cents")).alias("net_amount"),
    )
    return cube.select(
        "rolled_up", *dims, "order_status", "line_count", "order_count", "net_amount"
    )


def compute_daily_trend(lines: DataFrame) -> DataFrame:
    """Compute revenue and trend metrics for every day from the first sale to the last."""
    daily = (
        lines.filter(col("date_key").isNotNull())
        .groupBy(utc_day("order_date").alias("sales_day"))
        .agg(sum_cents("net_amount").alias("cents"))
    )
    # From here on there is at most one row per calendar day, so a single partition is safe.
    gap_filled = fill_missing_days(daily, [], "sales_day", "cents")
    day_window = Window.orderBy("sales_day")
    ytd_window = Window.partitionBy(F.year("sales_day")).orderBy("sales_day")
    return gap_filled.select(
        "sales_day",
        from_cents("cents").alias("net_amount"),
        from_cents(avg("cents").over(day_window.rowsBetween(-6, 0))).alias(
            "mean_7_days"
        ),
        from_cents(F.sum("cents").over(ytd_window)).alias("year_to_date"),
        from_cents(lag("cents", YEAR_OVER_YEAR_LAG_DAYS).over(day_window)).alias(
            "last_year"
        ),
    )


def summarize_orders_by_location(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute order counts by status and exact median and p90 values per customer location."""
    locations = customers.groupBy("customer_id").agg(
        F.min("location").alias("location")
    )
    status = col("order_status")
    status_conditions = {name.lower(): status == name for name in ORDER_STATUSES}
    status_conditions["other_status"] = ~is_true(status.isin(*ORDER_STATUSES))
    histogram = ranked_histogram(
        join_dimension(orders, locations, ["customer_id"]),
        ["location"],
        "net_amount",
        *[
            count_if(condition).alias(name)
            for name, condition in status_conditions.items()
        ],
    )
    return histogram.groupBy("location").agg(
        F.sum("frequency").alias("order_count"),
        *[F.sum(name).alias(name) for name in status_conditions],
        exact_quantile("net_amount", Fraction(1, 2)).alias("median_value"),
        exact_quantile("net_amount", Fraction(9, 10)).alias("p90_value"),
    )
