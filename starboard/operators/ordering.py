"""Deduplication, top-N, row numbers and running aggregates that avoid large window partitions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from starboard.functions.dates import SECONDS_PER_DAY
from starboard.operators.skew import HotKeys, skew_lookup_join
from starboard.workspace import materialize


def index_in_partition() -> Column:
    """Return a row's zero-based index in its partition: the lower 33 bits of its monotonic ID."""
    return monotonically_increasing_id().bitwiseAND(2**33 - 1)


def top_n_per_group(
    df: DataFrame,
    order_by: Sequence[Column | str],
    count: int,
    by: Sequence[str] = (),
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    Spark pushes the row number limit below the shuffle, so each task emits at most ``count`` rows
    per group. Without ``by``, the limit is applied first so the window sees only the top rows.
    """
    if not by:
        df = df.orderBy(*order_by).limit(count)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= count)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row according to ``order_by``."""
    return top_n_per_group(df, [desc(name) for name in order_by], 1, keys, "_age").drop(
        "_age"
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort ``df``, adding each row's partition ID and index within it."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {"_slice": spark_partition_id(), "_place": index_in_partition()}
    return materialize(sorted_df.withColumns(position_cols))


def _aggregate_per_partition(
    partitioned: DataFrame, agg_expr: Column, default: int
) -> list[int]:
    results = dict(partitioned.groupBy("_slice").agg(agg_expr).collect())
    return [
        results.get(partition, default)
        for partition in range(max(results, default=0) + 1)
    ]


def _lookup_by_partition(values: Sequence[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[_slice]")


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign global row numbers starting at 1. ``order_by`` must not produce ties."""
    partitioned = _range_partition(df, order_by)
    offsets = list(
        accumulate(_aggregate_per_partition(partitioned, F.count("*"), 0), initial=1)
    )
    return partitioned.withColumn(
        output_col, _lookup_by_partition(offsets) + col("_place")
    ).drop("_slice", "_place")


def running_max(
    df: DataFrame, column: str, order_by: str, output_col: str
) -> DataFrame:
    """Add the global running maximum of an integer ``column``, ordered by ``order_by``.

    Each range partition has its own window, seeded with the maximum of the preceding partitions.
    """
    partitioned = _range_partition(df, [order_by])
    min_long = -(2**63)
    prefix_max = list(
        accumulate(
            _aggregate_per_partition(partitioned, F.max(column), min_long),
            max,
            initial=min_long,
        )
    )
    window = (
        Window.partitionBy("_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_max = greatest(
        F.max(column).over(window), _lookup_by_partition(prefix_max)
    )
    return partitioned.withColumn(output_col, cumulative_max).drop("_slice", "_place")


def _window_sums_before(
    df: DataFrame,
    by: Sequence[str],
    order_by: str,
    sum_cols: Sequence[str],
    prefix: str,
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {prefix + name: coalesce(F.sum(name).over(window), lit(0)) for name in sum_cols}
    )


def add_prior_sums(
    df: DataFrame, key: str, epoch_col: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``prior_<column>``: the sum over the key's rows with a strictly earlier ``epoch_col``.

    Regular keys use a single window. Hot keys are pre-aggregated to one row per second, then
    summed within and across days, so a window partition holds at most one row per second of a
    day or one row per calendar day.
    """
    df = materialize(df)
    hot_keys = HotKeys.find(df, [key])
    regular_df = _window_sums_before(
        df.filter(~hot_keys.is_hot()), [key], epoch_col, sum_cols, "prior_"
    )
    if not hot_keys.pieces:
        return regular_df

    hot_df = df.filter(hot_keys.is_hot())
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    day = floor(col(epoch_col) / SECONDS_PER_DAY)
    per_second = materialize(
        hot_df.groupBy(key, epoch_col).agg(*sum_exprs).withColumn("_day", day)
    )
    per_day = per_second.groupBy(key, "_day").agg(*sum_exprs)
    same_day = _window_sums_before(
        per_second, [key, "_day"], epoch_col, sum_cols, "same_day_"
    )
    past_days = _window_sums_before(
        per_day, [key], "_day", sum_cols, "past_days_"
    ).drop(*sum_cols)
    prior_sums = same_day.join(past_days, [key, "_day"]).select(
        key,
        epoch_col,
        *(
            (col(f"past_days_{name}") + col(f"same_day_{name}")).alias(f"prior_{name}")
            for name in sum_cols
        ),
    )
    return regular_df.unionByName(skew_lookup_join(hot_df, prior_sums, key, epoch_col))
