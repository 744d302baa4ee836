"""Monetary expressions. Amounts are stored as doubles but computed as decimals or integer cents.

Floating-point sums depend on row order, and a floating-point product can round the wrong way at a
half cent. Exact arithmetic makes every amount deterministic. Typical prices and discounts use
integer arithmetic, which is much faster; all other values fall back to decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_multiply, when

from tillhouse.functions.columns import (
    ColumnOrName,
    as_column,
    sum_or_zero,
    truncating_div,
)

# Precision is high enough for amounts below 10^16 and low enough that products keep a scale of 15.
_AMOUNT_TYPE = "decimal(28,12)"
_PERCENT_TYPE = "decimal(20,15)"
_BASIS_POINTS = 10_000


def to_decimal(amount: ColumnOrName) -> Column:
    """Cast a double to the decimal matching its string form; null for NaN and infinity."""
    return as_column(amount).try_cast(_AMOUNT_TYPE)


def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount with two decimal places to integer cents; null for NaN and infinity."""
    return rint(as_column(amount) * 100).try_cast("long")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to the nearest double amount."""
    return as_column(cents) / 100


def sum_cents(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts in cents, or 0 if there are none."""
    return sum_or_zero(to_cents(amount))


def sum_money(amount: ColumnOrName) -> Column:
    """Return the sum of the non-null amounts, exact to the cent, or 0 if there are none."""
    return from_cents(sum_cents(amount))


def gross_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Return quantity times price, rounded to cents (half away from zero)."""
    decimal_fallback = F.round(_gross_decimal(quantity, price), 2).cast("double")
    return coalesce(from_cents(_gross_cents(quantity, price)), decimal_fallback)


def discounted_amount(
    quantity: ColumnOrName, price: ColumnOrName, percent: ColumnOrName
) -> Column:
    """Discount quantity times price by `percent`, rounding once to cents (half away from zero)."""
    scaled = try_multiply(
        _gross_cents(quantity, price), _BASIS_POINTS - _to_hundredths(percent)
    )
    # trunc(2x) - trunc(x) rounds x half away from zero.
    integer_cents = truncating_div(scaled, _BASIS_POINTS // 2) - truncating_div(
        scaled, _BASIS_POINTS
    )
    decimal_cents = _gross_decimal(quantity, price) * (
        100 - as_column(percent).try_cast(_PERCENT_TYPE)
    )
    return from_cents(coalesce(integer_cents, F.round(decimal_cents).cast("double")))


def prorate_amount(amount: ColumnOrName, fraction: Decimal) -> Column:
    """Return a fixed fraction of an amount, rounded to cents (half away from zero)."""
    return F.round(to_decimal(amount) * lit(fraction), 2).cast("double")


def _to_hundredths(number: ColumnOrName) -> Column:
    """Convert a double to hundredths; null if it has over two decimal places or overflows int."""
    value = as_column(number)
    scaled = rint(value * 100)
    return when(scaled / 100 == value, scaled.try_cast("int").cast("long"))


def _gross_cents(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    return try_multiply(quantity, _to_hundredths(price))


def _gross_decimal(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    # Limiting the quantity to twelve digits lets the product keep nine decimal places.
    return (as_column(quantity).try_cast("decimal(12,0)") * to_decimal(price)).try_cast(
        _AMOUNT_TYPE
    )
