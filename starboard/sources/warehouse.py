"""Warehouse access: a directory with one Parquet file or directory per table in ``TABLES``."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starboard.operators import cleaning
from starboard.operators.features import BusinessFeatures
from starboard.schemas import FEEDS, TABLES, CoreTables
from starboard.sources.archive import restore_lines
from starboard.sources.json_lines import records
from starboard.storage import fingerprint
from starboard.workspace import run_in_parallel, new_scratch_path, shared_root

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class Warehouse:
    """Provides the stored tables and the cleaned views that most queries start from."""

    spark: SparkSession
    folder: str

    def results_folder(self) -> str:
        """Return the default directory for this application's models and query output."""
        path_hash = hashlib.sha256(self.folder.encode()).hexdigest()[:16]
        return f"{shared_root(self.spark)}/results-{self.spark.sparkContext.applicationId}-{path_hash}"

    def fingerprint(self, *names: str) -> str:
        """Return a fingerprint that changes whenever any of the given tables changes."""
        return fingerprint(
            self.spark, *(f"{self.folder}/{name}.parquet" for name in names)
        )

    def table(self, name: str) -> DataFrame:
        """Read a table as stored. A missing table or column raises instead of reading as null."""
        raw_df = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return cleaning.require_columns(raw_df, TABLES[name].names).to(TABLES[name])

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        # A streaming source accepts a single file only if its path is a glob pattern.
        return reader.schema(TABLES[name]).parquet(f"{self.folder}/{{{name}}}.parquet")

    def businesses(self) -> DataFrame:
        """Return all business rows, cleaned."""
        return cleaning.clean_businesses(self.table("businesses"))

    def listings(self) -> DataFrame:
        """Return the current record for each business."""
        return cleaning.deduplicate_by_id(self.businesses(), "business_id")

    def users(self) -> DataFrame:
        """Return all user rows, cleaned."""
        return cleaning.clean_users(self.table("reviewers"))

    def profiles(self) -> DataFrame:
        """Return the current record for each user."""
        return cleaning.deduplicate_by_id(self.users(), "user_id")

    def reviews(self) -> DataFrame:
        """Return cleaned reviews, excluding incomplete records."""
        return cleaning.clean_reviews(self.table("reviews"))

    def dated_reviews(self) -> DataFrame:
        """Return cleaned reviews with parsed dates, dropping those without a valid date."""
        return cleaning.with_valid_date(self.reviews())

    def reviews_to_tokenize(self) -> DataFrame:
        """Return cleaned reviews, repartitioned if the input files would leave cores idle.

        This only affects performance: results and fitted models do not depend on partitioning.
        """
        reviews = self.reviews()
        num_cores = self.spark.sparkContext.defaultParallelism
        if (
            len(reviews.inputFiles()) >= num_cores
            or reviews.rdd.getNumPartitions() > num_cores
        ):
            return reviews
        return reviews.repartition(num_cores, "line_no")

    def core_tables(self) -> CoreTables:
        """Return the cleaned businesses, reviews and users."""
        return CoreTables(self.businesses(), self.reviews(), self.users())

    def features(self) -> BusinessFeatures:
        """Return the feature tables for the score model."""
        return BusinessFeatures(self.core_tables())

    def export_lines(self, feed: str) -> DataFrame:
        """Return ``line_no`` and ``line`` for one feed of the archived export."""
        return self.table("dump_lines").filter(col("feed") == feed).drop("feed")

    def export_records(self, feed: str) -> DataFrame:
        """Parse and clean one feed of the archived export, keeping ``line_no``."""
        return cleaning.CLEANERS[feed](records(self.export_lines(feed), FEEDS[feed]))

    def restore_export(self, *feeds: str) -> str:
        """Restore feeds from the archived export to a new raw directory and return its path."""
        raw_dir = new_scratch_path(self.spark, "raw")

        def restore_feed(feed: str) -> None:
            # Line order only matters for the business feed.
            order_by = "line_no" if feed == "business" else None
            restore_lines(self.export_lines(feed), f"{raw_dir}/{feed}.jsonl", order_by)

        run_in_parallel(self.spark, restore_feed, feeds)
        return raw_dir
