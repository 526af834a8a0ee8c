"""Strict JSON Lines reader that rejects the whole file if any line is malformed."""

from __future__ import annotations

from collections.abc import Sequence
from textwrap import shorten

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, struct, when
from pyspark.sql.types import StructType

from starboard.sources.json_fields import inferred_records
from starboard.sources.json_lines import is_blank_line, parse_lines, read_lines, records


class MalformedFileError(ValueError):
    """Raised when a strict read finds a line that is neither blank nor a valid record."""


def validate_files(
    lines: DataFrame, order_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each file's ``accepted`` flag, ``records`` (0 if rejected) and ``first_bad`` line."""
    first_malformed = F.min(when(~col("is_record") & ~is_blank_line(), col(order_col)))
    is_accepted = first_malformed.isNull()
    return (
        parse_lines(lines)
        .groupBy(*group_cols)
        .agg(
            is_accepted.alias("accepted"),
            when(is_accepted, count_if("is_record")).otherwise(0).alias("records"),
            first_malformed.alias("first_bad"),
        )
    )


def parse_accepted_records(
    lines: DataFrame, validation: Row, schema: StructType | None = None
) -> DataFrame:
    """Parse an accepted file, inferring the schema if none is given. Raise if it was rejected."""
    if not validation.accepted:
        raise MalformedFileError(
            shorten(f"First malformed line: {validation.first_bad}", 1_000)
        )
    return records(lines, schema) if schema else inferred_records(lines.select("line"))


def read_strict(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Validate and read a file, raising before any rows are returned if it is malformed."""
    lines = read_lines(spark, path)
    with_location = lines.withColumn("place", struct("position.*", "line"))
    return parse_accepted_records(
        lines, validate_files(with_location, "place").first(), schema
    )
