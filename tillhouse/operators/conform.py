"""Conform a DataFrame to a target schema, matching columns by name rather than position."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.times import (
    from_naive_utc,
    parse_time,
    start_of_day,
    format_utc,
)


@dataclass(frozen=True)
class SchemaDifferences:
    """Differences between two schemas. `retyped` maps a column to its (source, target) types."""

    missing: list[str]
    extra: list[str]
    retyped: dict[str, tuple[str, str]]
    reordered: bool


def compare_schemas(
    source_schema: StructType, target_schema: StructType
) -> SchemaDifferences:
    """Return the differences that `conform_to_schema` must resolve. Names are case-insensitive."""
    source_types = {
        field.name.lower(): field.dataType.simpleString() for field in source_schema
    }
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in target_schema
    }
    common_cols = [name for name in target_types if name in source_types]
    return SchemaDifferences(
        missing=[name for name in target_types if name not in source_types],
        extra=[name for name in source_types if name not in target_types],
        retyped={
            name: (source_types[name], target_types[name])
            for name in common_cols
            if source_types[name] != target_types[name]
        },
        reordered=common_cols
        != [name for name in source_types if name in target_types],
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Cast and reorder columns to the schema, filling missing ones with null and dropping extras."""
    return df.select(
        *[
            column.alias(name)
            for name, column in build_column_casts(df, target_schema).items()
        ]
    )


def build_column_casts(df: DataFrame, target_schema: StructType) -> dict[str, Column]:
    """Build a cast expression per target column. Missing columns and failed casts yield null."""
    source_fields = {field.name.lower(): field for field in df.schema}
    casts = {}
    for target_field in target_schema:
        source_field = source_fields.get(target_field.name.lower())
        if source_field is None:
            casts[target_field.name] = lit(None).cast(target_field.dataType)
        else:
            casts[target_field.name] = _convert(
                col(source_field.name), source_field.dataType, target_field.dataType
            )
    return casts


def _convert(column: Column, source_type: DataType, target_type: DataType) -> Column:
    match source_type, target_type:
        case _ if source_type == target_type:
            return column
        case StringType(), TimestampType():
            return parse_time(column)
        case TimestampNTZType(), TimestampType():
            return from_naive_utc(column)
        case DateType(), TimestampType():
            return start_of_day(column)
        case TimestampType(), StringType():
            return format_utc(column)
        case FractionalType(), IntegralType():
            # A plain cast would truncate ID 7.5 to the unrelated ID 7.
            return when(column % 1 == 0, column.try_cast(target_type))
        case _:
            return column.try_cast(target_type)
