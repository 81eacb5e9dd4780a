"""Additive schema evolution: columns match by name, ignoring case and position."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from flagfall.functions.clock import timestamp_ntz_literal


def fields_by_name(schema: StructType) -> dict[str, StructField]:
    """Return the schema's fields keyed by lowercase name."""
    fields = {field.name.lower(): field for field in schema}
    if len(fields) < len(schema):
        raise ValueError(f"column names differ only in case: {schema.names}")
    return fields


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def widen_schema(
    table_schema: StructType,
    incoming_schemas: Iterable[StructType],
    declared: StructType,
) -> StructType:
    """Append new incoming columns to the table schema, lowercasing their names.

    A new column uses its declared type if it has one, so that the type does not depend on load order.
    """
    fields = fields_by_name(table_schema)
    declared_fields = fields_by_name(declared)
    for schema in incoming_schemas:
        for name, field in fields_by_name(schema).items():
            fields.setdefault(
                name, StructField(name, declared_fields.get(name, field).dataType)
            )
    return StructType(list(fields.values()))


def lossless_cast(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to ``target``, returning null if the cast is lossy, such as 1.5 to bigint."""
    if source == target:
        return value
    if (source, target) == (TimestampType(), TimestampNTZType()):
        # Writers that mark a wall-clock time as an instant store it as if it were UTC.
        return timestamp_ntz_literal("1970-01-01") + expr(
            "INTERVAL 1 microsecond"
        ) * unix_micros(value)
    converted = value.try_cast(target)
    if StringType() in (source, target):
        return converted
    is_lossless = converted.try_cast(source) == value
    if {source, target} in ({LongType(), DoubleType()}, {LongType(), FloatType()}):
        # 2**63 and the maximum bigint differ but cast to each other, so they pass the round-trip check.
        is_lossless &= value.cast("double") < float(2**63)
    return when(is_lossless, converted)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``, filling missing columns with nulls."""
    if df.schema == schema:
        return df
    source_fields = fields_by_name(df.schema)

    def align_column(target: StructField) -> Column | str:
        source = source_fields.get(target.name.lower())
        if source is None:
            return lit(None).cast(target.dataType).alias(target.name)
        if (source.name, source.dataType) == (target.name, target.dataType):
            return quote_identifier(source.name)
        return lossless_cast(
            col(quote_identifier(source.name)), source.dataType, target.dataType
        ).alias(target.name)

    return df.select(*map(align_column, schema))
