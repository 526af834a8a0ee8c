"""Scratch space on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import functools
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starboard.storage import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

TASK_ROWS_SETTING = "spark.starboard.taskRows"
DEFAULT_TASK_ROWS = 500_000

Item = TypeVar("Item")
Result = TypeVar("Result")


@functools.cache
def _local_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="starboard-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    Only a session in local mode may go without one. It gets a temporary folder that lasts as
    long as the Python process.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_root().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared root, truncating the lineage."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, prefix: str) -> DataFrame:
    """Like ``materialize``, but use Parquet for accurate size statistics and column pruning."""
    return write_parquet(rows, new_scratch_path(rows.sparkSession, prefix))


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as model metrics, without Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block, preserving the lineage.

    The cache is populated eagerly so that joins are planned with accurate size statistics.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if higher."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def num_partitions_for_rows(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a partition count for this many rows, for use where Spark won't adjust it itself."""
    return min(math.ceil(rows / rows_per_task) or 1, get_shuffle_partitions(spark))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of narrow rows for one task to sort or group."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def num_bounded_partitions(spark: SparkSession, rows: int) -> int:
    """Return enough partitions to stay within ``get_rows_per_task``, and at least one per core."""
    return max(
        math.ceil(rows / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 9,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return the results in input order."""
    shared_root(spark)
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
