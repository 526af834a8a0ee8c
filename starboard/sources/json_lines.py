"""JSON Lines with an explicit schema, where a valid record is a line with exactly one JSON object.

Spark's JSON source is too permissive for exact record counts: it ignores text after an object,
expands an array into several rows, and may drop a row depending on which columns a query reads.
This module reads files as text and parses each line once, inside a JSON envelope that exposes
these cases. The parser would also reformat numbers, so they are passed as sentinel-marked strings.
"""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    from_json,
    get,
    inline_outer,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from starboard.functions.fields import parse_field
from starboard.storage import find

# A check-in list can be longer than the 20 million characters that the parser allows by default.
JSON_OPTIONS = {"allowSingleQuotes": "false", "maxStringLen": str(2**31 - 1)}

_VALUES = "_line_values"
_END = "_line_end"
_UNPARSED = "_line_unparsed"

# Randomly generated per process to avoid collisions with input data.
_SENTINEL = secrets.token_hex(8)

STRING_BODY = r'(?:[^"\\]++|\\.)*+'

# Everything up to the next number or bare NaN outside strings (group 1), and that value (group 2).
_NEXT_NUMBER = (
    rf'\G((?:[^-"0-9N]++|"{STRING_BODY}")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?|NaN)(?=\s*+[],}])"
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with a ``position`` that sorts by file name and then by line order."""
    # Expand globs first, since Spark logs a stack trace when given a glob pattern directly.
    paths = [entry.path for entry in find(spark, path)]
    if not paths:
        raise FileNotFoundError(f"No file matches {path}")
    position = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("sequence"),
    )
    return spark.read.text(paths).select(
        position.alias("position"), col("value").alias("line")
    )


def _parse_in_envelope(field_names: Sequence[str]) -> Column:
    """Parse the line as the first element of an array whose second element is an end sentinel."""
    element_schema = StructType(
        [StructField(name, StringType()) for name in (*field_names, _END)]
    )
    envelope_schema = (
        StructType()
        .add(_VALUES, ArrayType(element_schema))
        .add(_UNPARSED, StringType())
    )
    marked = regexp_replace("line", _NEXT_NUMBER, f'$1"#{_SENTINEL}$2#{_SENTINEL}"')
    wrapped = concat(
        lit(f'{{"{_VALUES}":['), marked, lit(f',{{"{_END}":"{_SENTINEL}"}}]}}')
    )
    strict_options = {
        "allowNonNumericNumbers": "false",
        "columnNameOfCorruptRecord": _UNPARSED,
    }
    return from_json(wrapped, envelope_schema, {**JSON_OPTIONS, **strict_options})


def _raw_text(record: Column, field_name: str) -> Column:
    """Return a string field as is and any other value as JSON, preserving number formatting."""
    text = record[field_name]
    return when(
        text.contains(_SENTINEL), regexp_replace(text, f'"?#{_SENTINEL}"?', "")
    ).otherwise(text)


def parse_lines(lines: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Add ``is_record`` and the schema's fields to each ``line`` of a batch or streaming DataFrame.

    Missing keys are null, and duplicate keys resolve to the last value.
    """
    fields = schema.fields if schema else []
    envelope = _parse_in_envelope([field.name for field in fields])
    # The generator blocks predicate pushdown, so filters cannot parse the line again.
    parsed = lines.select("*", inline_outer(array(envelope)))
    record = get(_VALUES, 0)
    has_end_sentinel = get(_VALUES, 1)[_END].eqNullSafe(_SENTINEL)
    is_record = col(_UNPARSED).isNull() & record.isNotNull() & has_end_sentinel
    typed_columns = [
        parse_field(_raw_text(record, field.name), field) for field in fields
    ]
    return parsed.select(*lines.columns, is_record.alias("is_record"), *typed_columns)


def records(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the parsed valid records, keeping all input columns except ``line``."""
    return parse_lines(lines, schema).filter("is_record").drop("is_record", "line")


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that are valid records."""
    return parse_lines(lines).filter("is_record").drop("is_record")


def is_blank_line() -> Column:
    """Check whether ``line`` is empty or contains only spaces and tabs."""
    return col("line").rlike(r"\A[ \t]*\z")


def rejection_reason() -> Column:
    """Return the likely reason that a rejected ``line`` is invalid."""
    line = btrim("line", lit(" \t"))
    return (
        when(line == "", "blank line")
        .when(~line.startswith("{"), "does not start a JSON object")
        .when(~line.endswith("}"), "cut short or followed by more text")
        .otherwise("invalid JSON or more than one object")
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, each with a rejection ``reason``."""
    rejected = parse_lines(lines).filter(~col("is_record"))
    return rejected.select(*lines.columns, rejection_reason().alias("reason"))


def to_json_lines(
    df: DataFrame, schema: StructType, order_col: str = "line_no"
) -> DataFrame:
    """Serialize the schema's fields in each row to a JSON ``line``."""
    return df.select(order_col, to_json(struct(*schema.names)).alias("line"))
