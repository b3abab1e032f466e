"""A streaming file source and helpers for running queries against it."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reusetrace.operators.log import is_access
from reusetrace.plans.scratch import scratch_scope
from reusetrace.sources.tables import SCHEMAS

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# By default, Spark silently skips files more than a week older than the newest file.
_MAX_FILE_AGE = "100000d"


def set_default_state_store(spark: SparkSession) -> None:
    """Use RocksDB if no state store is configured, so state is not limited by heap size."""
    if spark.conf.get(STATE_STORE_SETTING, None) is None:
        spark.conf.set(STATE_STORE_SETTING, ROCKSDB)


@dataclass(frozen=True)
class FileSource:
    """A streaming source that reads files in modification time order, regardless of age.

    Attributes:
        path: The input directory. Files must be complete when they appear.
        files_per_batch: Maximum number of files per batch. Defaults to all pending files.
        poll_seconds: If set, keep running and poll for files at this interval. By default, a run
            stops after processing the available files, and the next resumes from the checkpoint.
    """

    path: str
    files_per_batch: int | None = None
    poll_seconds: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit)

    def log(self, spark: SparkSession) -> DataFrame:
        """Read the source's Parquet files as a streaming request log."""
        return self.reader(spark).schema(SCHEMAS["cache_log"]).parquet(self.path)

    def accesses(self, spark: SparkSession) -> DataFrame:
        """Return valid log rows, deduplicated by ``log_id``. The state store retains every ID."""
        return self.log(spark).filter(is_access()).dropDuplicates(["log_id"])

    def run(self, *writers: DataStreamWriter) -> None:
        """Run queries concurrently until all terminate or one fails."""
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        queries = []
        try:
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
            while not all([query.awaitTermination(1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def run_batches(
        self,
        writer: DataStreamWriter,
        checkpoint: str,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``batch_fn(df, batch_id)`` for each batch. A restart may replay the last batch."""
        scoped_fn = scratch_scope()(batch_fn)
        self.run(
            writer.foreachBatch(scoped_fn).option("checkpointLocation", checkpoint)
        )


class StreamJob(ABC):
    """A resumable streaming job that stores its tables and checkpoint under one directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.checkpoint = f"{path}/checkpoint"

    @abstractmethod
    def run(self, source: FileSource) -> None:
        """Ingest the source files that earlier runs have not fully processed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the currently stored result."""
