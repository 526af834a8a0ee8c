"""Base classes for live tables: one directory each, checkpointing and exactly-once writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starboard.sources.keyed_table import KeyedTable
from starboard.workspace import shared_root

# Late reviews are never dropped, so state is unbounded. Keep it on disk instead of the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class LiveTable(ABC):
    """A table fed by streams. Restarting on the same directory resumes from the checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the stream writer, without a trigger or checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""

    def follow(self, *streams: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Update the table every ``interval`` until the returned query is stopped."""
        return self._start(self.writer(*streams).trigger(processingTime=interval))

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the table."""
        self._start(self.writer(*streams).trigger(availableNow=True)).awaitTermination()
        return self.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        shared_root(self.spark)
        # A query copies the session's settings when it starts.
        with _use_default_settings(self.spark, _STATE_SETTINGS):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()


class UpsertedTable(LiveTable):
    """A live table that upserts each micro-batch by key."""

    schema: str
    key: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.key)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Upsert a micro-batch idempotently. A batch replayed after a restart keeps its label."""
        if self.table.has(batch_label):
            # Spark's state store only advances if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(batch_df, batch_label)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        stream_writer = self.prepare(*streams).writeStream.outputMode("update")
        return stream_writer.foreachBatch(
            lambda df, batch_id: self.store(df, f"batch-{batch_id}")
        )
