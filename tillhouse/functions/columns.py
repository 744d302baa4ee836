"""General-purpose column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    nanvl,
    raise_error,
    try_divide,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def truncating_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", as_column(value), lit(divisor))


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    dividend = as_column(value)
    return truncating_div(dividend, divisor) - (dividend % divisor < 0).cast("int")


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if `denominator` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def require_converted(col_name: str, converted: Column, expected: str) -> Column:
    """Return `converted`, raising an error with the source value if a non-null became null."""
    message = concat(lit(f"{col_name} is not {expected}: "), col(col_name))
    return coalesce(converted, when(col(col_name).isNotNull(), raise_error(message)))


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null in a double column."""
    return nanvl(value, lit(None).cast("double"))
