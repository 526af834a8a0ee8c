"""Storage for the cleaned businesses, reviews and users that training saves for later runs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starboard.operators.cleaning import require_columns
from starboard.schemas import CORE_FEEDS, FEEDS, CoreTables
from starboard.sources.csv_files import read_csv, write_csv
from starboard.storage import (
    FileEntry,
    get_current_version,
    publish,
    require_current_path,
)
from starboard.workspace import run_in_parallel

FORMATS = ("csv", "parquet")

# Columns required for feature computation.
REQUIRED_COLUMNS = {
    "business": ("categories", "review_count", "stars"),
    "review": ("business_id", "stars", "text"),
    "user": ("average_stars", "review_count"),
}


@dataclass(frozen=True)
class ProcessedStore:
    """Stores one table per feed, named ``<feed>.<format>``.

    CSV is convenient for exchanging data with other tools, but reads empty strings back as null.
    Parquet is lossless and much faster to read.
    """

    spark: SparkSession
    folder: str
    file_format: str = "csv"

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {self.file_format!r}"
            )

    def path(self, feed: str) -> str:
        """Return the path of the feed's table."""
        return f"{self.folder}/{feed}.{self.file_format}"

    def current(self, feed: str) -> FileEntry | None:
        """Return the current version of the feed's table, or None if missing or uncommitted."""
        return get_current_version(self.spark, self.path(feed))

    def save(self, feed: str, df: DataFrame) -> None:
        """Replace the feed's table with ``df``, keeping only the columns in the feed's schema."""
        write = write_csv if self.file_format == "csv" else publish
        write(df.select(*FEEDS[feed].names), self.path(feed))

    def save_all(self, tables: CoreTables) -> None:
        """Replace all three tables."""
        run_in_parallel(
            self.spark,
            lambda feed_and_df: self.save(*feed_and_df),
            zip(CORE_FEEDS, tables),
        )

    def load(self, feed: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, matching columns by name to ``schema`` (the feed's schema by default).

        Raises if any of the feed's ``REQUIRED_COLUMNS`` is missing; other missing columns are null.
        CSV records with extra fields are allowed only in the review feed.
        """
        path = require_current_path(self.spark, self.path(feed))
        schema = schema or FEEDS[feed]
        if self.file_format == "csv":
            return read_csv(
                self.spark, path, schema, feed == "review", REQUIRED_COLUMNS[feed]
            )
        return require_columns(
            self.spark.read.parquet(path), REQUIRED_COLUMNS[feed]
        ).to(schema)

    def load_all(self) -> CoreTables:
        """Read all three tables."""
        return CoreTables(*map(self.load, CORE_FEEDS))
