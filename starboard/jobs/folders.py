"""Directory layout shared by the training and ranking jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from starboard.sources.processed import ProcessedStore
from starboard.workspace import new_scratch_path


def raw_file_glob(raw_dir: str, feed: str) -> str:
    """The pattern of a feed's files, such as ``review.jsonl`` or ``2025_review.json.gz``.

    It matches neither ``preview.json`` nor ``review.json.bak``.
    """
    return f"{raw_dir}/{{,[^._]*[-_.]}}{feed}.{{json,jsonl}}{{,.gz,.bz2,.zst,.lz4,.snappy}}"


@dataclass(frozen=True)
class Folders:
    """Paths to the raw export, processed tables and saved models."""

    raw: str
    processed: str
    models: str
    file_format: str = "csv"

    @classmethod
    def under(cls, root: str, raw_dir: str, file_format: str = "csv") -> Folders:
        """Return a layout with the processed and model directories under ``root``."""
        return cls(raw_dir, f"{root}/processed", f"{root}/models", file_format)

    @classmethod
    def scratch(
        cls, spark: SparkSession, raw_dir: str, file_format: str = "csv"
    ) -> Folders:
        """Return a per-run layout with new processed and model paths under the shared root."""
        return cls.under(new_scratch_path(spark, "run"), raw_dir, file_format)

    @property
    def score_model(self) -> str:
        """Path to the saved score model."""
        return f"{self.models}/score_model"

    @property
    def quarantine(self) -> str:
        """Path to the quarantined lines, stored as one table per feed."""
        return f"{self.processed}/quarantine"

    def store(self, spark: SparkSession) -> ProcessedStore:
        """Return the store for the processed tables."""
        return ProcessedStore(spark, self.processed, self.file_format)
