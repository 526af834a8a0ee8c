"""Equal-width histograms, and exact quantiles for low-cardinality columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from starboard.operators.skew import with_aggregates
from starboard.workspace import materialize

# Values within this tolerance of an interior bin edge are treated as equal to the edge.
_EDGE_TOLERANCE = 1e-9


def bin_number(value: Column, low: Column, high: Column, bins: int) -> Column:
    """Return the zero-based bin index. Bins are left-closed, and the last includes ``high``."""
    bin_index = floor((value - low + _EDGE_TOLERANCE) / (high - low) * bins)
    return when(bin_index >= bins, bins - 1).otherwise(bin_index).cast("int")


def histogram(
    df: DataFrame, column: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build an equal-width histogram over each group's value range, including empty bins.

    Nulls and NaNs are excluded. If all values are equal, the range is padded by 0.5 on each side.
    Returns the ``by`` columns, ``bin``, ``bin_lo``, ``bin_hi`` and ``n``.
    """
    counts = materialize(df.dropna(subset=[column]).groupBy(*by, column).count())
    pad = when(F.min(column) == F.max(column), 0.5).otherwise(0.0)
    with_bounds = with_aggregates(
        counts, by, _low=F.min(column) - pad, _high=F.max(column) + pad
    )

    low, high = col("_low"), col("_high")
    binned = (
        with_bounds.groupBy(
            *by, low, high, bin_number(col(column), low, high, bins).alias("bin")
        )
        .agg(F.sum("count").alias("n"))
        .groupBy(*by, low, high)
        .agg(map_from_entries(collect_list(struct("bin", "n"))).alias("_counts"))
    )
    bin_index = col("bin")
    return binned.withColumn("bin", explode(sequence(lit(0), lit(bins - 1)))).select(
        *by,
        bin_index,
        (low + (high - low) * bin_index / bins).alias("bin_lo"),
        (low + (high - low) * (bin_index + 1) / bins).alias("bin_hi"),
        coalesce(try_element_at("_counts", bin_index), lit(0)).alias("n"),
    )


def quantiles(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str]
) -> DataFrame:
    """Compute nearest-rank percentiles (``pct``) of ``column`` over each group's ``n`` rows.

    Intended for low-cardinality columns such as lengths, whose value counts are smaller than a
    quantile sketch, merge in parallel and give exact results.
    """
    window = Window.partitionBy(*by)
    pct = col("pct")
    cum_count = col("reached")
    threshold = col("n") * pct
    return (
        df.groupBy(*by, column)
        .count()
        .withColumn("reached", F.sum("count").over(window.orderBy(column)))
        .withColumn("n", F.sum("count").over(window))
        .withColumn("pct", explode(lit(list(percents))))
        .filter(
            ((cum_count - col("count")) * 100 < threshold)
            & (threshold <= cum_count * 100)
        )
        .select(*by, pct, "n", column)
    )
