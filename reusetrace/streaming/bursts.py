"""Sessionize accesses into bursts: periods when a key stays in a cache with an idle timeout."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reusetrace.functions.clock import DAY_US, MINUTE_US, micros
from reusetrace.functions.numeric import floor_div
from reusetrace.operators.log import is_access, is_late
from reusetrace.plans.ordered import cumulative_window
from reusetrace.plans.scratch import materialize
from reusetrace.sources.batch_tables import UpsertTable
from reusetrace.streaming.copies import IdDeduplicator
from reusetrace.streaming.feed import FileSource, StreamJob

_SCHEMA = (
    "entry_key string, first_at timestamp_ntz, last_at timestamp_ntz, n_accesses bigint, "
    "absorbed boolean, last_us bigint, last_day bigint"
)


class KeyBursts(StreamJob):
    """Maintain per-key bursts from an out-of-order log, excluding late accesses.

    Unlike a session window, this exposes a burst while it is still open. A stored burst is marked
    ``absorbed`` when an out-of-order access merges it into a burst that starts earlier.
    """

    def __init__(self, spark: SparkSession, path: str, idle_minutes: int = 30):
        super().__init__(spark, path)
        self._idle_minutes = idle_minutes
        self._seen = IdDeduplicator(spark, f"{path}/seen")
        self._table = UpsertTable(
            spark, f"{path}/bursts", _SCHEMA, ["entry_key", "first_at"], ["last_day"]
        )

    def run(self, source: FileSource) -> None:
        on_time = source.log(self.spark).filter(is_access() & ~is_late())
        source.run_batches(on_time.writeStream, self.checkpoint, self._apply)

    def read(self) -> DataFrame:
        """Return the current bursts as ``(entry_key, first_at, last_at, n_accesses)``."""
        return (
            self._table.current()
            .filter("NOT absorbed")
            .drop("absorbed", "last_us", "last_day")
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        accesses = self._seen.first_copies(batch_df, batch_id)
        # Accesses within one idle timeout share a burst, so pre-aggregate by slot to reduce skew.
        slot = floor_div(micros(F.col("accessed_at")), self._idle_minutes * MINUTE_US)
        per_slot = accesses.groupBy("entry_key", slot.alias("slot")).agg(
            F.min("accessed_at").alias("first_at"),
            F.max("accessed_at").alias("last_at"),
            F.count("*").alias("n_accesses"),
        )
        incoming = materialize(per_slot.drop("slot"), self.spark)
        earliest_us = incoming.agg(F.min(micros(F.col("first_at")))).first()[0]
        if earliest_us is None:
            return
        cutoff_us = earliest_us - self._idle_minutes * MINUTE_US
        in_range = (F.col("last_day") >= cutoff_us // DAY_US) & (
            F.col("last_us") >= cutoff_us
        )
        stored = self._table.current(batch_id, lambda df: df.filter(in_range)).filter(
            "NOT absorbed"
        )
        intervals = stored.select(
            *incoming.columns, F.lit(False).alias("is_new")
        ).union(incoming.select("*", F.lit(True)))
        last_us = micros(F.col("last_at"))
        end_columns = {"last_us": last_us, "last_day": floor_div(last_us, DAY_US)}
        self._table.upsert(self._changes(intervals).withColumns(end_columns), batch_id)

    def _changes(self, intervals: DataFrame) -> DataFrame:
        """Return the bursts containing a new interval, plus the stored bursts merged into them."""
        key_window = Window.partitionBy("entry_key").orderBy("first_at", "is_new")
        prev_max_end = F.max("last_at").over(
            key_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        idle_us = micros(F.col("first_at")) - micros(prev_max_end)
        continues_burst = F.coalesce(
            idle_us <= self._idle_minutes * MINUTE_US, F.lit(False)
        )
        burst_window = Window.partitionBy("entry_key", "burst")
        return (
            intervals.withColumn("absorbed", continues_burst)
            .withColumn(
                "burst",
                F.count_if(~F.col("absorbed")).over(cumulative_window(key_window)),
            )
            .withColumns(
                {
                    "last_at": F.max("last_at").over(burst_window),
                    "n_accesses": F.sum("n_accesses").over(burst_window),
                    "changed": F.bool_or("is_new").over(burst_window),
                }
            )
            .filter("changed AND NOT (absorbed AND is_new)")
        )
