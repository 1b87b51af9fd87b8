"""Helpers for exploding rows, unioning DataFrames and estimating row sizes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

# Spark's row format uses 8-byte words: one per field, plus one for the null bitmap.
_WORD_BYTES = 8


def explode_rows(
    column_names: Sequence[str], rows: Iterable[Sequence[Column | str]]
) -> Column:
    """Build a generator column that expands each input row into ``rows`` in a single scan."""
    rows = list(rows)
    values = (value for row in rows for value in row)
    return F.stack(F.lit(len(rows)), *values).alias(*column_names)


def pooled(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Grouping the result by a shared key replaces an outer join with a single shuffle. Partial
    aggregation runs before that shuffle, so hot keys do not cause skew.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def fixed_width(data_type: DataType) -> int | None:
    """Return the type's in-memory size in bytes, or None for a variable-width type."""
    if isinstance(data_type, (ArrayType, MapType, StringType, BinaryType)):
        return None
    if isinstance(data_type, StructType):
        widths = [fixed_width(field.dataType) for field in data_type]
        return None if None in widths else _WORD_BYTES + sum(widths)
    return _WORD_BYTES


def row_bytes(schema: StructType, row: Column | None = None) -> Column:
    """Estimate a row's in-memory size in bytes, including its strings and arrays."""
    fixed_bytes, variable_sizes = _WORD_BYTES, []
    for field in schema:
        width = fixed_width(field.dataType)
        if width is None:
            value = F.col(field.name) if row is None else row[field.name]
            variable_sizes.append(
                F.coalesce(_variable_width_bytes(value, field.dataType), F.lit(0))
            )
        fixed_bytes += width or 2 * _WORD_BYTES
    return sum(variable_sizes, F.lit(fixed_bytes).cast("long"))


def _variable_width_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return row_bytes(data_type, value)
    if not isinstance(data_type, ArrayType):
        return F.octet_length(value)
    element_type = data_type.elementType
    if width := fixed_width(element_type):
        return F.array_size(value).cast("long") * width
    return F.aggregate(
        value,
        F.lit(0).cast("long"),
        lambda acc, item: acc
        + 2 * _WORD_BYTES
        + _variable_width_bytes(item, element_type),
    )
