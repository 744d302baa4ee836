"""Product and category performance metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    regr_intercept,
    regr_slope,
    stddev_pop,
    try_divide,
    when,
)

from tillhouse.functions.columns import safe_divide, sum_or_zero, truncating_div
from tillhouse.functions.money import from_cents, sum_cents, to_cents
from tillhouse.functions.times import utc_day
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordered import (
    group_sum,
    ordered_window,
    row_position,
    running_sum,
)
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.storage.scratch import materialize
from tillhouse.transform.sales import LINE_KEY

# A product is in class A or B if higher-ranked products total less than this share of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def rank_bestsellers(
    lines: DataFrame, categories: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` products by revenue per year and category, with their revenue share."""
    group_cols = ["sales_year", "category"]
    yearly_sales = materialize(
        lines.dropna(subset=["date_key", "product_id"])
        .groupBy(F.year(utc_day("order_date")).alias("sales_year"), "product_id")
        .agg(
            sum_or_zero("quantity").alias("units"),
            sum_cents("net_amount").alias("cents"),
        )
        .join(categories, "product_id", "left")
    )
    top_products = top_n_per_group(
        yearly_sales, group_cols, [desc("cents"), "product_id"], top_n, "sales_rank"
    )
    totals = yearly_sales.groupBy(*group_cols).agg(
        F.sum("cents").alias("category_cents")
    )
    return join_dimension(top_products, totals, group_cols, match_nulls=True).select(
        *group_cols,
        "sales_rank",
        "product_id",
        "units",
        from_cents("cents").alias("net_amount"),
        safe_divide("cents", "category_cents").alias("category_share"),
    )


def assign_abc_classes(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign class A, B or C, or N if revenue is not positive."""
    revenue = (
        union_by_name(
            [lines.select("product_id", "net_amount"), products.select("product_id")]
        )
        .filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_cents("net_amount").alias("cents"))
    )
    has_revenue = col("cents") > 0
    ranked = ordered_window(
        revenue.withColumn("descending", -col("cents")),
        keys=[],
        order_by=["descending", "product_id"],
        position=row_position(),
        cumulative=running_sum("cents"),
        total=group_sum(when(has_revenue, col("cents"))),
    )
    scaled_preceding_revenue = (col("cumulative") - col("cents")).cast(
        "decimal(20,0)"
    ) * 100
    total = col("total").cast("decimal(20,0)")
    abc_class = (
        when(~has_revenue, "N")
        .when(scaled_preceding_revenue < total * CLASS_A_PERCENT, "A")
        .when(scaled_preceding_revenue < total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        from_cents("cents").alias("net_amount"),
        when(has_revenue, col("position")).alias("sales_rank"),
        when(has_revenue, safe_divide("cumulative", "total")).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def estimate_discount_effect(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute the discount cost and a least-squares fit of quantity on discount per category."""
    x, y = "discount_percent", "quantity"
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    correlation = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    discount_cents = sum_or_zero(to_cents("total_amount") - to_cents("net_amount"))
    return (
        join_dimension(lines.filter(col("quantity") > 0), categories, ["product_id"])
        .groupBy("category")
        .agg(
            count("*").alias("line_count"),
            from_cents(discount_cents).alias("discount_cost"),
            when(x_varies, regr_slope(y, x)).alias("slope"),
            when(x_varies, regr_intercept(y, x)).alias("intercept"),
            when(x_varies & y_varies, correlation).alias("correlation"),
        )
    )


def compute_revenue_bridge(
    lines: DataFrame, categories: DataFrame, year: int
) -> DataFrame:
    """Decompose each category's revenue change from the prior year to `year` into four effects.

    For a product sold in both years, the volume effect is the change in units at the prior year's
    average price, truncated to cents, and the price effect is the remainder. Products sold in only
    one of the years count as gained or lost. Only lines with a product, an amount and a positive
    quantity are included.
    """
    sales_year = F.year(utc_day("order_date"))
    agg_exprs = []
    for period, in_period in {
        "before": sales_year == year - 1,
        "after": sales_year == year,
    }.items():
        agg_exprs += [
            sum_or_zero(when(in_period, col("quantity"))).alias(f"units_{period}"),
            sum_cents(when(in_period, col("net_amount"))).alias(period),
        ]
    product_sales = (
        lines.dropna(subset=["product_id", "net_amount"])
        .filter((col("quantity") > 0) & sales_year.between(year - 1, year))
        .groupBy("product_id")
        .agg(*agg_exprs)
    )

    before, after = col("before"), col("after")
    is_gained = col("units_before") == 0
    is_lost = col("units_after") == 0
    units_delta = (col("units_after") - col("units_before")).cast("decimal(18,0)")
    volume_effect = when(
        ~is_gained & ~is_lost, truncating_div(units_delta * before, col("units_before"))
    )
    components = {
        "revenue_before": before,
        "volume_effect": volume_effect,
        "price_effect": after - before - volume_effect,
        "gained_products": when(is_gained, after),
        "lost_products": when(is_lost, -before),
        "revenue_after": after,
    }
    return (
        product_sales.join(categories, "product_id", "left")
        .groupBy("category")
        .agg(
            *[
                from_cents(sum_or_zero(cents)).alias(name)
                for name, cents in components.items()
            ]
        )
    )


def compute_return_rates(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute each product's share of returned order lines and its revenue net of refunds."""
    refunds = returns.groupBy(*LINE_KEY).agg(
        sum_cents("refund_amount").alias("refund_cents")
    )
    revenue_cents = sum_cents("net_amount")
    refunded_cents = sum_or_zero("refund_cents")
    return (
        lines.filter(col("product_id").isNotNull())
        .join(refunds, list(LINE_KEY), "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("line_count"),
            count("refund_cents").alias("returned_lines"),
            safe_divide(count("refund_cents"), count("*")).alias("return_rate"),
            from_cents(revenue_cents).alias("net_amount"),
            from_cents(refunded_cents).alias("refunded"),
            from_cents(revenue_cents - refunded_cents).alias("kept_revenue"),
        )
    )
