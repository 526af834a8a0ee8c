"""Append-only tables that ingest reviews from incoming JSON Lines files.

Both use Spark's Parquet sink, whose metadata log guarantees exactly-once output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sha2, struct, to_json, unhex, when
from pyspark.sql.streaming import DataStreamWriter

from starboard.jobs.ingest import KEPT, sort_out
from starboard.models.sentiment import predict_stars
from starboard.operators.cleaning import clean_reviews
from starboard.schemas import REVIEW
from starboard.sources.json_lines import records
from starboard.sources.warehouse import FILES_PER_BATCH
from starboard.streaming.live_table import LiveTable

_SCORED_SCHEMA = (
    "review_id string, business_id string, stars double, predicted_stars double"
)


def read_line_stream(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the text files under ``path`` as one row per ``line``, with its source ``file``."""
    raw_df = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(path)
    return raw_df.select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def _deduplicate_locally(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch to avoid shuffling bursts of duplicates."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


class DeduplicatedReviews(LiveTable):
    """Cleaned reviews, deduplicated no matter how often or how late they are redelivered.

    The state holds a SHA-256 digest of each review instead of its text.
    """

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        # Give rejected lines unique keys so they all survive deduplication and are quarantined.
        review_json = to_json(struct(*REVIEW.names))
        dedup_key = when(col("status") == KEPT, review_json).otherwise(expr("uuid()"))
        hashed_df = sort_out(lines, "review").withColumn(
            "digest", unhex(sha2(dedup_key, 256))
        )
        deduped_df = (
            _deduplicate_locally(hashed_df, "digest")
            .dropDuplicates(["digest"])
            .drop("digest")
        )
        sink = deduped_df.writeStream.format("parquet").partitionBy("status")
        return sink.option("path", f"{self.folder}/table")

    def _stored(self) -> DataFrame:
        schema = (
            f"{REVIEW.toDDL()}, file string, reason string, line string, status string"
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/table")

    def read(self) -> DataFrame:
        return self._stored().filter(col("status") == KEPT).select(*REVIEW.names)

    def quarantine(self) -> DataFrame:
        """Return malformed and incomplete records, including duplicates, with their source file."""
        rejected_df = self._stored().filter(col("status") != KEPT)
        return rejected_df.select("file", "status", "reason", "line")


class ReviewSentiment(LiveTable):
    """Cleaned reviews with the star rating that a sentiment model predicts from their text."""

    def __init__(self, spark: SparkSession, folder: str, model: PipelineModel):
        super().__init__(spark, folder)
        self._model = model

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        scored_df = predict_stars(self._model, clean_reviews(records(lines, REVIEW)))
        output_df = scored_df.select(
            "review_id", "business_id", "stars", "predicted_stars"
        )
        return output_df.writeStream.format("parquet").option(
            "path", f"{self.folder}/table"
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(_SCORED_SCHEMA).parquet(f"{self.folder}/table")
