"""Track each key's access count and latest access from an out-of-order log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.sources.batch_tables import UpsertTable
from reusetrace.streaming.feed import FileSource, StreamJob

_SCHEMA = (
    "entry_key string, n_accesses bigint, first_at timestamp_ntz, last_at timestamp_ntz, "
    "last_log_id bigint, last_size_bytes bigint"
)


class KeyState(StreamJob):
    """Maintain each key's access count and latest access, upserting the keys in each batch.

    The running aggregates are kept in the state store, so a batch never reads the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = UpsertTable(spark, f"{path}/keys", _SCHEMA, ["entry_key"])

    def run(self, source: FileSource) -> None:
        states = (
            source.accesses(self.spark)
            .groupBy("entry_key")
            .agg(
                F.count("*").alias("n_accesses"),
                F.min("accessed_at").alias("first_at"),
                F.max(F.struct("accessed_at", "log_id", "size_bytes")).alias("last"),
            )
            .selectExpr(
                "*",
                "last.accessed_at AS last_at",
                "last.log_id AS last_log_id",
                "last.size_bytes AS last_size_bytes",
            )
        )
        source.run_batches(
            states.writeStream.outputMode("update"), self.checkpoint, self._store
        )

    def read(self) -> DataFrame:
        return self._table.current()

    def _store(self, updates: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # A replayed batch must still be evaluated for the state store to advance.
            updates.write.format("noop").mode("append").save()
        else:
            self._table.upsert(updates, batch_id)
