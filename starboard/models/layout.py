"""Partition and materialize training data for iterative algorithms."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from starboard.workspace import materialize


def repartition_evenly(
    df: DataFrame, key_cols: Sequence[str], rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Materialize ``df`` in evenly sized partitions and return it with its row count.

    ``key_cols`` must form a nearly unique key. The layout then depends only on the data, making a
    seeded fit reproducible regardless of input partitioning. If an executor is lost, its
    partitions are reloaded from shared storage instead of being recomputed from the reviews.
    """
    df = materialize(df)
    row_count = df.count()
    n_partitions = math.ceil(row_count / rows_per_partition) or 1
    return (
        materialize(
            df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
        ),
        row_count,
    )
