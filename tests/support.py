"""Helpers for building small test warehouses and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starboard.operators.skew import HOT_KEY_ROWS_SETTING
from starboard.schemas import TABLES

# Force the large-scale code paths on small tables: no broadcast joins, and keys are salted.
AS_IF_HUGE = {
    HOT_KEY_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "timestamp_ntz": "TIMESTAMP"}


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def add_rows(data_dir: Path | str, table: str, rows: Sequence[tuple]) -> None:
    """Append rows to a warehouse table as a new Parquet part file."""
    schema = to_arrow_schema(TABLES[table])
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    name = f"part-{len(list(path.iterdir()))}.parquet"
    # Write to a hidden file, then rename, so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), path / f"_{name}")
    (path / f"_{name}").rename(path / name)


def write_warehouse(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write a warehouse and return its path. Omitted tables are created empty."""
    for name in TABLES:
        add_rows(data_dir, name, tables.get(name, []))
    return str(data_dir)


def query_duckdb(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement against the warehouse tables in DuckDB."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match within floating-point tolerance, ignoring order."""
    actual_rows = sorted(map(tuple, actual_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(_values_match, row, other)
        ), f"{row} != {other}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = query_duckdb(data_dir, sql)
    columns = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in actual_df.dtypes
    ]
    assert columns == list(zip(expected.columns, map(str, expected.types)))
    assert_rows(actual_df, expected.fetchall())
