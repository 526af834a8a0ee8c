"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame, Row, SparkSession

from starboard.operators.skew import BROADCAST_ROWS_SETTING
from starboard.workspace import create_small_df
from tests import support

DOCUMENTS_SCHEMA = "doc_id long, text string"

LARGE_SCALE_SETTINGS = {**support.AS_IF_HUGE, BROADCAST_ROWS_SETTING: "0"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f",
    "one",
    "One  two",
    " padded with blanks ",
    "no\xa0break wide 　 spaces\x85 too",
    "ÉCOLE école École 東京 🙂 \x00 nul",
    "line\nline\n\nline\r\nline\n \n \n",
    "a <|endoftext|> b\n <|endoftext|>c </s> <s>",
    "#*$%&|<> 12 34",
    "x" * 5_000,
    "again " * 700,
]


def words_of(text: str | None, lower: bool = False) -> list[str]:
    """Split ``text`` on ASCII whitespace, optionally lowercasing A-Z."""
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate ``num_words`` random words of three to seven letters, separated by spaces."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(num_words)
    )


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and IDs starting at 0."""
    return create_small_df(spark, enumerate(texts), DOCUMENTS_SCHEMA).repartition(3)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    """Collect all rows, sorted by the ``key`` column."""
    return sorted(df.collect(), key=lambda row: row[key])


def fetch_duckdb_rows(corpus_dir: str, sql: str, tables: Sequence[str]) -> list[tuple]:
    """Run a DuckDB query against the given corpus tables and return its rows."""
    connection = duckdb.connect()
    for name in tables:
        connection.execute(f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'")
    return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
