"""Access to a stored corpus, and the settings used by its queries and pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from starboard.llm.toxicity import ToxicityModel, fit_toxicity_model
from starboard.operators.skew import broadcast_if_small


@dataclass(frozen=True)
class Fold:
    """A holdout fold excluded from training: one of ``parts`` hash buckets of the document id."""

    parts: int
    number: int

    def holds_out(self) -> Column:
        """Return whether a row's ``doc_id`` is in this fold. Null ids are never held out."""
        return (crc32(col("doc_id").cast("string")) % self.parts).eqNullSafe(
            self.number
        )

    def training(self, df: DataFrame) -> DataFrame:
        """Return the training split: all rows outside this fold."""
        return df.filter(~self.holds_out())

    def report(self, scored_df: DataFrame, *columns: str) -> DataFrame:
        """Select ``doc_id``, a ``held_out`` flag and the given columns."""
        return scored_df.select("doc_id", self.holds_out().alias("held_out"), *columns)


TOXICITY_FOLD = Fold(5, 0)
FLUENCY_FOLD = Fold(7, 2)
LANGUAGE_FOLD = Fold(4, 2)


@dataclass(frozen=True)
class Corpus:
    """A directory of Parquet tables: documents, labels, embeddings and conversations."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def toxicity_model(self) -> ToxicityModel:
        """Fit the toxicity model on the labelled documents outside its holdout fold."""
        labels_df = TOXICITY_FOLD.training(self.table("labels")).select(
            "doc_id", "toxic"
        )
        texts_df = self.table("documents").select("doc_id", "text")
        return fit_toxicity_model(
            texts_df.join(broadcast_if_small(labels_df), "doc_id")
        )
