"""Streaming ratings in which an edited review supersedes its previous version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from starboard.functions.text import review_weight
from starboard.operators.cleaning import clean_reviews, with_valid_date
from starboard.operators.ordering import latest_per_key
from starboard.operators.ratings import weighted_rating
from starboard.sources.keyed_table import KeyedTable
from starboard.streaming.live_table import UpsertedTable
from starboard.workspace import cached

_VERSION_SCHEMA = (
    "review_id string, date timestamp_ntz, line_no bigint, "
    "business_id string, stars double, weight bigint"
)
_VERSION_ORDER_COLUMNS = ("date", "line_no")
_SUM_COLUMNS = ("reviews", "weight_sum", "weighted_stars")


def _signed_delta(version: Column, sign: int) -> Column:
    """Return the change in business totals from adding (+1) or retracting (-1) a review version."""
    weight = version["weight"] * sign
    deltas = (lit(sign), weight, weight * version["stars"])
    delta_columns = [delta.alias(name) for name, delta in zip(_SUM_COLUMNS, deltas)]
    return struct(version["business_id"].alias("business_id"), *delta_columns)


class EditedRatings(UpsertedTable):
    """Weighted rating per business, based on the latest version of each review.

    A second table stores those versions without their text. Each batch applies only deltas, so
    a business's other reviews are never rescanned.
    """

    schema = (
        "business_id string, reviews bigint, weight_sum bigint, weighted_stars double"
    )
    key = ("business_id",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.versions = KeyedTable(
            spark, f"{folder}/versions", _VERSION_SCHEMA, ["review_id"]
        )

    def prepare(self, reviews: DataFrame) -> DataFrame:
        return with_valid_date(clean_reviews(reviews)).select(
            "review_id",
            *_VERSION_ORDER_COLUMNS,
            "business_id",
            "stars",
            review_weight("text").alias("weight"),
        )

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        # Write versions last, so a batch retried before that commit computes the same deltas.
        if self.versions.has(batch_label):
            return
        with (
            cached(
                latest_per_key(batch_df, ["review_id"], _VERSION_ORDER_COLUMNS)
            ) as incoming_df,
            cached(self._newer_than_stored(incoming_df)) as updates_df,
        ):
            if not self.table.has(batch_label):
                self._book(updates_df, batch_label)
            self.versions.upsert(updates_df, batch_label)

    def _newer_than_stored(self, incoming_df: DataFrame) -> DataFrame:
        """Return new reviews and newer versions, with any superseded version in ``replaced``."""
        existing_df = self.versions.read(incoming_df.select("review_id"))
        previous_df = existing_df.select(
            "review_id", struct(*incoming_df.columns).alias("replaced")
        )
        is_newer = struct(*_VERSION_ORDER_COLUMNS) > struct(
            *(f"replaced.{name}" for name in _VERSION_ORDER_COLUMNS)
        )
        joined_df = incoming_df.join(previous_df, "review_id", "left")
        return joined_df.filter(col("replaced").isNull() | is_newer)

    def _book(self, updates_df: DataFrame, batch_label: str) -> None:
        new_version = struct("business_id", "stars", "weight")
        delta_array = array(
            _signed_delta(new_version, 1), _signed_delta(col("replaced"), -1)
        )
        sum_exprs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
        deltas_df = updates_df.select(inline(delta_array)).dropna(
            subset=["business_id"]
        )
        with cached(deltas_df.groupBy("business_id").agg(*sum_exprs)) as net_deltas_df:
            existing_df = self.table.read(net_deltas_df.select("business_id"))
            totals_df = (
                existing_df.unionByName(net_deltas_df)
                .groupBy("business_id")
                .agg(*sum_exprs)
            )
            changes_df = totals_df.withColumn("emptied", col("reviews") == 0)
            self.table.upsert(changes_df, batch_label, removed="emptied")

    def read(self) -> DataFrame:
        return self.table.read().select("business_id", "reviews", weighted_rating())
