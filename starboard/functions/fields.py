"""Type conversion for raw fields, which are initially read as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from starboard.functions.numbers import parse_count, parse_number

_PARSERS = {
    StringType(): lambda text: text,
    DoubleType(): parse_number,
    LongType(): parse_count,
}


def parse_field(text: Column, field: StructField) -> Column:
    """Convert raw text to the field's type. Invalid values become null and the row is kept."""
    if field.dataType not in _PARSERS:
        raise TypeError(f"{field.name} must be declared as string, double or bigint")
    return _PARSERS[field.dataType](text).alias(field.name)
