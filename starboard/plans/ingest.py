"""Queries that read the archived raw export and CSV files."""

from __future__ import annotations

import logging
from urllib.parse import quote

from pyspark.sql import DataFrame, Row, SparkSession

from starboard.jobs.folders import Folders
from starboard.jobs.ingest import ingest_feed, line_accounts, preprocess
from starboard.operators import cleaning
from starboard.schemas import CORE_FEEDS, FEEDS, REVIEW
from starboard.sources import json_fields, json_lines, json_strict
from starboard.sources.archive import restore_csv
from starboard.sources.csv_files import read_csv, write_csv
from starboard.sources.warehouse import Warehouse
from starboard.storage import publish
from starboard.workspace import run_in_parallel, materialize, new_scratch_path

logger = logging.getLogger(__name__)


def _read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Restore and ingest a feed's raw file, reporting skipped lines and counts."""
    raw_dir = Warehouse(spark, data_dir).restore_export(feed)
    ingested = ingest_feed(spark, raw_dir, feed, new_scratch_path(spark, "quarantine"))
    return ingested.records.drop("position")


def ingest_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw business file as the cleaned five-column business table."""
    return cleaning.clean_businesses(_read_feed(spark, data_dir, "business"))


def ingest_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw review file, keeping only complete reviews."""
    return _read_feed(spark, data_dir, "review")


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw user file as the four-column user table."""
    return _read_feed(spark, data_dir, "user")


def ingest_tips(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Ingest the raw tip file and parse its dates; flag invalid dates, or fail if ``strict``."""
    return cleaning.clean_tips(_read_feed(spark, data_dir, "tip"), strict)


def ingest_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw check-in file and count the visits in each list."""
    return cleaning.count_checkins(_read_feed(spark, data_dir, "checkin"))


def preprocess_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw businesses, reviews and users as cleaned CSV, and reconcile line counts."""
    folders = Folders.scratch(
        spark, Warehouse(spark, data_dir).restore_export(*CORE_FEEDS)
    )
    return line_accounts(
        preprocess(spark, folders, check_fields=False), folders.store(spark)
    )


def rejected_lines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Quarantine raw lines that are not exactly one JSON object in ``folder`` for later repair."""
    warehouse = Warehouse(spark, data_dir)
    rejected = json_lines.get_rejected_lines(warehouse.table("dump_lines"))
    return publish(rejected, folder or f"{warehouse.results_folder()}/rejected_lines")


def strict_dump_read(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate each raw file and accept or reject it as a whole.

    Each accepted file is written with all its fields to a table in ``folder`` named after its feed.
    """
    warehouse = Warehouse(spark, data_dir)
    accepted_dir = folder or f"{warehouse.results_folder()}/accepted"
    validation_results = materialize(
        json_strict.validate_files(warehouse.table("dump_lines"), "line_no", ["feed"])
    )

    def publish_if_accepted(result: Row) -> None:
        try:
            records = json_strict.parse_accepted_records(
                warehouse.export_lines(result.feed), result
            )
        except json_strict.MalformedFileError as error:
            logger.warning("Refused the %s file: %s", result.feed, error)
        else:
            if records.columns:
                publish(records, f"{accepted_dir}/{quote(result.feed, safe='')}")

    run_in_parallel(spark, publish_if_accepted, validation_results.toLocalIterator())
    return validation_results.withColumnRenamed("first_bad", "first_bad_line_no")


def read_dump_inferred(
    spark: SparkSession, data_dir: str, columns: list[str] | None = None
) -> DataFrame:
    """Read all raw files with schema inference, optionally selecting only ``columns``."""
    raw_dir = Warehouse(spark, data_dir).restore_export(*FEEDS)
    return json_fields.read_inferred(spark, f"{raw_dir}/*", columns)


def dump_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in each raw file by JSON type and frequency."""
    return json_fields.profile_fields(Warehouse(spark, data_dir).table("dump_lines"))


def reviews_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned reviews to CSV and read them back."""
    path = new_scratch_path(spark, "reviews-csv")
    write_csv(Warehouse(spark, data_dir).reviews().select(*REVIEW.names), path)
    return read_csv(spark, path, REVIEW)


def read_review_csv_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived review CSV, dropping rows with extra fields and null-padding short rows."""
    path = new_scratch_path(spark, "reviews-csv")
    restore_csv(Warehouse(spark, data_dir).table("review_csv"), path, REVIEW)
    return read_csv(spark, path, REVIEW, skip_overlong=True)
