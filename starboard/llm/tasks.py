"""Helpers for running vectorized code in Spark tasks while preserving the caller's columns."""

from __future__ import annotations

import functools
import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from starboard.llm.batches import BATCH_BYTES, text_batches
from starboard.operators.skew import HotKeys
from starboard.storage import write_file
from starboard.workspace import new_scratch_path

# Stay below Spark's 64 MB default: the executor and its Python worker hold several copies of a batch.
_TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_BYTES = 15 << 20

_stage_caches = []


def cached_per_stage(build: Callable) -> Callable:
    """Memoize like ``functools.cache``, but clear the cache when a worker starts another stage."""
    _stage_caches.append(functools.cache(build))
    return _stage_caches[-1]


@functools.lru_cache(maxsize=1)
def _enter_stage(stage_id: int) -> None:
    for cache in _stage_caches:
        cache.cache_clear()
    gc.collect()


def release_memory() -> None:
    """Clear caches from earlier stages and release unused Arrow memory, as workers are reused."""
    _enter_stage(TaskContext.get().stageId())
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _worker_batches(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Release unused worker memory, then split the task's texts into batches."""
    release_memory()
    return text_batches(texts, batch_bytes)


@functools.cache
def _ship_library(application_id: str) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    spark = SparkSession.active()
    path = f"{new_scratch_path(spark, 'code')}/{package_dir.name}-{application_id}.zip"
    write_file(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)


def ensure_library_shipped(df: DataFrame) -> DataFrame:
    """Make this library importable on the executors for ``df``, even if it is not installed there.

    A library loaded from an archive was already distributed with ``--py-files``. Also lowers the
    Arrow batch size from Spark's default, unless the session sets it explicitly.
    """
    spark = df.sparkSession
    _ship_library(spark.sparkContext.applicationId)
    if spark.conf.get(_TRANSFER_SETTING, None) is None:
        spark.conf.set(_TRANSFER_SETTING, _TRANSFER_BYTES)
    return df


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_columns_preserved(
    df: DataFrame,
    required_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to filter or repeat rows by ``required_cols``, preserving all columns.

    Each input row is packed into a struct so columns added by an operator cannot overwrite it.
    """
    row_col = temp_column_name()
    return transform(df.select(struct("*").alias(row_col), *required_cols)).select(
        f"{row_col}.*"
    )


def salted_key(df: DataFrame, id_col: str) -> Column:
    """Hash ``id_col`` into a partition key, salting hot keys (including null) by row position."""
    hot_keys = HotKeys.find(df, [id_col])
    if not hot_keys.pieces:
        return xxhash64(id_col)
    return xxhash64(id_col, when(hot_keys.is_hot(), monotonically_increasing_id()))


def annotate(
    df: DataFrame,
    text: Column | str,
    batch_fn: Callable[[pa.Array], pa.StructArray],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add or replace the ``schema_ddl`` columns by running ``batch_fn`` on batches of full texts."""
    df = ensure_library_shipped(df)
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def annotation(texts: pa.Array) -> pa.Array:
        chunks = [
            batch_fn(batch).cast(arrow_type)
            for batch in _worker_batches(texts, batch_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    result = annotation((col(text) if isinstance(text, str) else text).cast("string"))
    return df.withColumns({name: result[name] for name in schema.names})


def flat_map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Flat-map ``batch_fn`` over record batches sized by the bytes in their ``text`` column."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for texts in _worker_batches(batch["text"], batch_bytes):
                yield from batch_fn(batch.slice(offset, len(texts)))
                offset += len(texts)

    typed_df = df.withColumn("text", col("text").cast("string"))
    return ensure_library_shipped(typed_df).mapInArrow(process_partition, schema_ddl)
