"""CSV I/O that preserves free text: quotes are doubled, and backslashes and whitespace are kept.

Files with multiline records are not splittable, so keep large tables as the directory of part
files that ``write_csv`` produces.
"""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starboard.functions.fields import parse_field
from starboard.functions.text import entry_count
from starboard.operators.cleaning import require_names
from starboard.storage import (
    find,
    read_first_line,
    get_latest_version_path,
    get_next_version_path,
    writer,
)
from starboard.workspace import create_small_df

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_CORRUPT_RECORD_COLUMN = "_misfit_record"

# Spark part file names contain a part number and the UUID of the write job.
_PART_NUMBER = re.compile(r"(?<=/part-)[0-9]+(?=-[-0-9a-f]{36}[^/]*$)")

_READ_OPTIONS = {
    "multiLine": "true",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    # Column pruning would hide extra fields.
    "columnPruning": "false",
    # Defaults to the NUL character, which would then be stripped from quoted text.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(rows: DataFrame, folder: str) -> None:
    """Write part files with headers as a new version that supersedes earlier or partial writes."""
    writer(rows).options(**_CSV_OPTIONS).csv(
        get_next_version_path(rows.sparkSession, folder)
    )


def _group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the files under ``path`` by header, opening only one part file per write job."""
    files_by_write = defaultdict(list)
    for entry in find(spark, path):
        for file in find(spark, f"{entry.path}/[^_.]*") if entry.is_folder else [entry]:
            if file.size and not file.is_folder:
                files_by_write[_PART_NUMBER.sub("", file.path)].append(file.path)
    files_by_header = defaultdict(list)
    for files in files_by_write.values():
        if header := read_first_line(spark, files[0]).removeprefix(
            "\N{BYTE ORDER MARK}"
        ):
            files_by_header[tuple(next(csv.reader([header])))] += files
    return files_by_header


def _read_files_with_header(
    spark: SparkSession,
    files: list[str],
    header: Sequence[str],
    schema: StructType,
    skip_overlong: bool,
) -> DataFrame:
    # Use placeholder names for unused columns, whose names may be duplicated or invalid.
    columns = [
        (
            name
            if name in schema.names and index == header.index(name)
            else f"_unused_{index}"
        )
        for index, name in enumerate(header)
    ]
    raw_schema = StructType(
        [StructField(name, StringType()) for name in (*columns, _CORRUPT_RECORD_COLUMN)]
    )
    raw_df = (
        spark.read.schema(raw_schema)
        .options(**_CSV_OPTIONS, **_READ_OPTIONS)
        .csv(files)
    )

    # Spark returns the raw text of a record with the wrong field count, but not whether it has
    # too many or too few. Count the commas outside quotes to find out.
    corrupt_record = col(_CORRUPT_RECORD_COLUMN)
    is_overlong = entry_count(regexp_replace(corrupt_record, '"[^"]*+"', "")) > len(
        header
    )
    # Include the first field: Spark rejects reads of only the corrupt record column, as in a count.
    is_blank = concat_ws("", corrupt_record, columns[0]).rlike(r"\A\s*\z")
    error_template = "Record with too many fields in %s: %s"
    error = raise_error(
        format_string(error_template, "_metadata.file_path", corrupt_record)
    )
    should_keep = when(corrupt_record.isNull(), True).when(
        is_overlong, False if skip_overlong else error
    )

    def get_column_or_null(name: str) -> Column:
        return col(name) if name in header else lit(None).cast("string")

    valid_df = raw_df.filter(should_keep.otherwise(~is_blank))
    return valid_df.select(
        *(parse_field(get_column_or_null(field.name), field) for field in schema)
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    skip_overlong: bool = False,
    required: Sequence[str] = (),
) -> DataFrame:
    """Read the latest ``write_csv`` output, or any files with headers, matching columns by name.

    Matching is case-sensitive and order-independent. Unknown columns are ignored and missing ones
    are null, but a file missing a ``required`` column raises ``MissingColumnsError``. A record with
    more fields than its header fails the read, or is dropped if ``skip_overlong`` is set. Blank
    records are skipped and short ones padded with nulls. Empty fields and invalid numbers are null.
    """
    path = get_latest_version_path(spark, path) or path
    if not find(spark, path):
        raise FileNotFoundError(f"No file matches {path}")
    files_by_header = _group_files_by_header(spark, path)
    require_names(set.intersection(*map(set, files_by_header or [()])), required)
    dfs = [
        _read_files_with_header(spark, files, header, schema, skip_overlong)
        for header, files in files_by_header.items()
    ]
    return reduce(DataFrame.union, dfs) if dfs else create_small_df(spark, [], schema)
