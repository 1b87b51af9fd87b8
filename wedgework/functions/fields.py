"""Parse and format the fields of a text line.

Fields are delimited by ASCII whitespace. The patterns are anchored and stop after the required
fields, so a line with thousands of extra fields costs no more than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY_FIELD_PATTERN = r"\S++"
_INTEGER_FIELD_PATTERN = r"([+-]?[0-9]++)"


def _leading_fields_pattern(field_pattern: str, count: int) -> str:
    return r"\A\s*+" + r"\s++".join([field_pattern] * count) + r"(?!\S)"


def has_fields(line: Column, count: int, *, exact: bool = False) -> Column:
    """Check whether the line has at least (or exactly) ``count`` fields. False for a null line."""
    pattern = _leading_fields_pattern(_ANY_FIELD_PATTERN, count) + (
        r"\s*+\z" if exact else ""
    )
    return F.coalesce(line.rlike(pattern), F.lit(False))


def has_integer_fields(line: Column, count: int) -> Column:
    """Check whether the first ``count`` fields are all ASCII digits with an optional sign."""
    return line.rlike(_leading_fields_pattern(_INTEGER_FIELD_PATTERN, count))


def integer_fields(line: Column, count: int) -> list[Column]:
    """Parse the first ``count`` fields as 64-bit integers, regardless of ANSI mode.

    If any of them is not an integer, all are null. On overflow, only the affected field is null.
    """
    pattern = _leading_fields_pattern(_INTEGER_FIELD_PATTERN, count)
    return [
        F.regexp_extract(line, pattern, group + 1).try_cast("long")
        for group in range(count)
    ]


def comma_separated(numbers: Column | str) -> Column:
    """Format an integer array as a comma-separated string of decimals without spaces."""
    array_col = F.col(numbers) if isinstance(numbers, str) else numbers
    return F.concat_ws(",", array_col.cast("array<string>"))
