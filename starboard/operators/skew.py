"""Joins that keep partitions balanced when the join key is skewed.

Adaptive query execution does not split a skewed join whose other side is an aggregate on the join
key, which is the common case here. Hot keys are therefore detected by counting and then salted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from starboard.workspace import materialize, stage_as_parquet, get_shuffle_partitions

HOT_KEY_ROWS_SETTING = "spark.starboard.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Any key beyond the most frequent 1,000 holds under 0.1% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 1_000
_SALT_BUCKETS_PER_TASK = 4

_MAX_BROADCAST_HASHES = 2_000_000

BROADCAST_ROWS_SETTING = "spark.starboard.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000

SALT_COLUMN = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of salt buckets for each.

    Keys are stored as 64-bit hashes, so key types must match on both sides of a join.
    """

    key: tuple[str, ...]
    pieces: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
        """Detect hot keys in ``df``, including null, in one pass over the key columns."""
        return cls.among(df.groupBy(xxhash64(*key_cols)).count(), key_cols)

    @classmethod
    def among(
        cls,
        key_counts: DataFrame,
        key_cols: Sequence[str],
        num_partitions: int | None = None,
    ) -> HotKeys:
        """Select hot keys from a two-column DataFrame of key hash and ``count``."""
        spark = key_counts.sparkSession
        num_partitions = num_partitions or get_shuffle_partitions(spark)
        threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
        frequent_keys = key_counts.filter(col("count") > threshold).orderBy(
            desc("count")
        )
        top_counts = dict(frequent_keys.take(_MAX_HOT_KEYS))
        bucket_size = max(
            threshold,
            sum(top_counts.values()) / (_SALT_BUCKETS_PER_TASK * num_partitions),
        )
        buckets_by_hash = {
            key_hash: math.ceil(n / bucket_size)
            for key_hash, n in top_counts.items()
            if n > bucket_size
        }
        return cls(tuple(key_cols), buckets_by_hash)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.key).isin(list(self.pieces))

    def _pieces_of_row(self) -> Column:
        if not self.pieces:
            return lit(1)
        entries = ", ".join(f"{key_hash}L, {n}" for key_hash, n in self.pieces.items())
        return when(
            self.is_hot(), F.expr(f"map({entries})")[xxhash64(*self.key)]
        ).otherwise(1)

    def split(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its buckets.

        Hashing the partition id separates exact duplicates. Unlike a random salt, this one is
        deterministic across task retries.
        """
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        return df.withColumn(
            SALT_COLUMN, pmod(row_hash, self._pieces_of_row()).cast("int")
        )

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's row once per salt value."""
        return lookup_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._pieces_of_row() - 1))
        )

    def join(self, df: DataFrame, lookup_df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``lookup_df`` to ``df``, salting only if there are hot keys."""
        if not self.pieces:
            return df.join(lookup_df, list(self.key), how)
        return (
            self.split(df)
            .join(self.repeat(lookup_df), [*self.key, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def join_and_return(
        self, df: DataFrame, lookup_df: DataFrame, num_partitions: int
    ) -> DataFrame:
        """Left-join ``lookup_df`` across ``num_partitions``, then restore ``df``'s partitioning."""
        join_keys = [*self.key, SALT_COLUMN]
        salted_df = (
            self.split(df)
            .withColumn("_task", spark_partition_id())
            .repartition(num_partitions, *join_keys)
        )
        joined_df = salted_df.join(
            self.repeat(lookup_df).repartition(num_partitions, *join_keys),
            join_keys,
            "left",
        )
        return joined_df.repartitionById(num_partitions, "_task").drop(
            SALT_COLUMN, "_task"
        )


def skew_lookup_join(
    df: DataFrame, lookup_df: DataFrame, *key_cols: str, how: str = "left"
) -> DataFrame:
    """Join ``lookup_df``, which has one or a few rows per key, to a possibly skewed ``df``.

    ``df`` is read twice, so it should be a scan or materialized.
    """
    return HotKeys.find(df, key_cols).join(df, lookup_df, how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_side: int = 2_048
) -> DataFrame:
    """Run a many-to-many inner join where a key may be skewed on both sides.

    Each key's cross product is split into square tiles, limiting a task to ``tile_side`` by
    ``tile_side`` rows. Both sides are read several times, so they should be materialized.
    """
    tile_counts = [
        df.groupBy(key).agg(ceil(count("*") / tile_side).alias(f"{axis}s"))
        for df, axis in ((left, "_row"), (right, "_column"))
    ]
    grids = stage_as_parquet(tile_counts[0].join(tile_counts[1], key), "grids")
    join_keys = [key, "_row", "_column"]

    def assign_tiles(df: DataFrame, salt_axis: str, replica_axis: str) -> DataFrame:
        salt = pmod(xxhash64(*df.columns), col(f"{salt_axis}s"))
        replica_idx = explode(sequence(lit(0), col(f"{replica_axis}s") - 1))
        tiled_df = skew_lookup_join(df, grids, key, how="inner").withColumns(
            {salt_axis: salt, replica_axis: replica_idx}
        )
        return tiled_df.drop("_rows", "_columns").repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        )

    joined_df = assign_tiles(left, "_row", "_column").join(
        assign_tiles(right, "_column", "_row"), join_keys
    )
    return joined_df.drop("_row", "_column")


def _is_broadcastable(df: DataFrame) -> bool:
    max_rows = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit.

    This triggers a count and ignores row width, so ``df`` should be materialized and narrow.
    """
    return broadcast(df) if _is_broadcastable(df) else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = _MAX_BROADCAST_HASHES
) -> DataFrame:
    """Drop rows whose key is not in ``keys_df`` with a broadcast semi-join at the scan.

    Only key hashes are broadcast; above ``max_keys`` of them, ``df`` is returned unfiltered. This
    reduces the input to a later join on ``key``, but does not replace that join.
    """
    key_hashes = materialize(keys_df.select(xxhash64(key).alias("_wanted")).distinct())
    if key_hashes.count() > max_keys:
        return df
    return df.join(broadcast(key_hashes), xxhash64(key) == col("_wanted"), "left_semi")


def scalar(df: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over ``df`` as a scalar subquery, usable with any DataFrame."""
    return df.agg(agg_expr).scalar()


def with_aggregates(
    input_df: DataFrame,
    group_cols: Sequence[str],
    *,
    keep_tasks: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Add group aggregates to each row, or global aggregates if ``group_cols`` is empty.

    A window function would do the same but shuffle each group into a single task. The aggregates
    are staged first, so Spark knows their true size and broadcasts them only if they are small.

    Use ``keep_tasks`` for materialized input that is already in partitions of bounded size. That
    partitioning is preserved regardless of the session's shuffle partition count.
    """
    if not group_cols:
        return input_df.withColumns(
            {name: scalar(input_df, expr) for name, expr in aggregates.items()}
        )
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = stage_as_parquet(
        input_df.groupBy(*group_cols).agg(count("*").alias("count"), *agg_exprs),
        "groups",
    )
    lookup_df = aggregated_df.drop("count")
    if keep_tasks and _is_broadcastable(lookup_df):
        return input_df.join(broadcast(lookup_df), list(group_cols), "left")
    num_partitions = input_df.rdd.getNumPartitions() if keep_tasks else None
    hot_keys = HotKeys.among(
        aggregated_df.select(xxhash64(*group_cols), "count"), group_cols, num_partitions
    )
    return (
        hot_keys.join_and_return(input_df, lookup_df, num_partitions)
        if keep_tasks
        else hot_keys.join(input_df, lookup_df)
    )
