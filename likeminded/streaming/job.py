"""Base class for streaming jobs, providing a job directory, checkpointing and idempotent writes."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from likeminded.sources import files
from likeminded.sources.store import MergeStrategy, Table
from likeminded.workspace import materialize, scratch_scope

# Applied unless set in the session. RocksDB keeps state on disk so it can exceed the heap. No-data
# micro-batches are disabled because no job waits for a watermark to emit output.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

# On a local file system, the default checkpoint file manager spawns several processes per rename.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its output tables and checkpoints under ``job_dir``.

    On restart, Spark reprocesses the interrupted micro-batch. Every write carries the batch's
    label, so writes that were already committed are skipped and no data is duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, whose state is managed by Spark."""

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Write one micro-batch of the transformed stream to the job's tables, under ``label``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed micro-batch."""

    def reads_once(self, label: str) -> bool:
        """Return whether :meth:`apply` will read this entire micro-batch exactly once."""
        return False

    def start(self, stream: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start or resume the job. ``trigger`` is forwarded to ``DataStreamWriter.trigger``."""
        local_defaults = (
            LOCAL_DISK_DEFAULTS if files.is_local(self.spark, self.folder) else {}
        )
        with _temporary_conf_defaults(self.spark, STREAM_DEFAULTS | local_defaults):
            return [
                (writer.trigger(**trigger) if trigger else writer).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers(stream).items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return a configured writer for each of the job's streaming queries, keyed by name."""
        writer = self.transform(stream).writeStream.outputMode(self.output_mode)
        return {"main": writer.foreachBatch(self._on_batch)}

    def table(
        self, name: str, schema: str, merge_strategy: MergeStrategy | None = None
    ) -> Table:
        """Return the table ``name`` in the job directory."""
        return Table(self.spark, f"{self.folder}/{name}", schema, merge_strategy)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        # Materialize the batch so its stateful operators run exactly once, however often it's read.
        with scratch_scope(self.spark):
            self.apply(
                batch if self.reads_once(label) else materialize(batch, self.spark),
                label,
            )


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: dict[str, str]
) -> Iterator[None]:
    """Apply defaults to unset configs while queries start. Each query keeps its own copy."""
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
