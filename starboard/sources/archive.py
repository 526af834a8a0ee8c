"""Restore raw files that the warehouse stores as tables of unparsed lines or records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, when
from pyspark.sql.types import StructType

from starboard.operators.ordering import index_in_partition
from starboard.storage import writer


def restore_lines(lines: DataFrame, path: str, order_col: str | None = None) -> None:
    """Write each ``line`` to a new directory of text files.

    Setting ``order_col`` adds a sort, so reading the files in name order yields sorted lines.
    """
    if order_col:
        lines = lines.orderBy(order_col)
    writer(lines.select("line")).text(path)


def restore_csv(records: DataFrame, path: str, schema: StructType) -> None:
    """Append each ``csv_text`` verbatim to a directory of CSV files, each with a header row."""
    header = when(index_in_partition() == 0, ",".join(schema.names))
    text = records.select(concat_ws("\n", header, "csv_text"))
    writer(text).mode("append").option("maxRecordsPerFile", 0).text(path)
