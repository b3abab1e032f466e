"""Exactly-once ingestion of a request log with at-least-once delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reusetrace.operators.log import invalid_reason, is_late
from reusetrace.sources.quarantine import filter_rejected
from reusetrace.sources.tables import SCHEMAS
from reusetrace.streaming.feed import FileSource, StreamJob


class LogIngest(StreamJob):
    """Write deduplicated valid accesses, partitioned by ``access_day``.

    Invalid rows are quarantined with a rejection reason.
    """

    def run(self, source: FileSource) -> None:
        accesses = source.accesses(self.spark).withColumns(
            {"is_late": is_late(), "access_day": F.col("accessed_at").cast("date")}
        )
        log = source.log(self.spark)
        invalid = filter_rejected(
            log.withColumn("reason", invalid_reason()), *log.columns
        )
        source.run(
            self._sink(accesses, "accesses").partitionBy("access_day"),
            self._sink(invalid, "quarantine"),
        )

    def read(self) -> DataFrame:
        schema = f"{SCHEMAS['cache_log']}, is_late boolean, access_day date"
        return self.spark.read.schema(schema).parquet(f"{self.path}/accesses")

    def read_quarantine(self) -> DataFrame:
        schema = f"reason string, {SCHEMAS['cache_log']}"
        return self.spark.read.schema(schema).parquet(f"{self.path}/quarantine")

    def _sink(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").options(
            path=f"{self.path}/{name}", checkpointLocation=f"{self.checkpoint}/{name}"
        )
