"""Compute each tenant's exact hourly working set from log files that arrive in any order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.functions.clock import hour_start, micros
from reusetrace.operators.log import is_access, is_late, filter_known_tenants
from reusetrace.sources.batch_tables import BatchTable, UpsertTable
from reusetrace.sources.tables import SCHEMAS
from reusetrace.streaming.copies import IdDeduplicator
from reusetrace.streaming.feed import FileSource, StreamJob

# The hour is also stored as an integer because data skipping does not work on timestamp_ntz.
_HOUR = ["tenant_id", "hour_start", "hour_us"]
_COUNTS = (
    "tenant_id bigint, hour_start timestamp_ntz, hour_us bigint, n_accesses bigint"
)


class HourlyWorkingSet(StreamJob):
    """Maintain each tenant's hourly working set and route late accesses to a separate table.

    Lateness is determined by each row's access and receive timestamps. A watermark on
    ``accessed_at`` would make it depend on batch boundaries and on the producer whose clock is
    furthest ahead, and would delay output for the most recent hours.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._seen = IdDeduplicator(spark, f"{path}/seen")
        self._keys = BatchTable(spark, f"{path}/keys", f"{_COUNTS}, entry_key string")
        self._hours = UpsertTable(
            spark,
            f"{path}/hours",
            f"{_COUNTS}, n_keys bigint, first_batch bigint",
            _HOUR,
        )
        self.too_late = BatchTable(spark, f"{path}/too_late", SCHEMAS["cache_log"])

    def run(self, source: FileSource) -> None:
        accesses = filter_known_tenants(source.log(self.spark).filter(is_access()))
        source.run_batches(accesses.writeStream, self.checkpoint, self._apply)

    def read(self) -> DataFrame:
        """Return the hourly counts as ``(tenant_id, hour_start, n_accesses, n_keys)``."""
        return self._hours.current().drop("hour_us", "first_batch")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        accesses = self._seen.first_copies(batch_df, batch_id)
        self.too_late.append(batch_id, accesses.filter(is_late()))
        hour = hour_start(F.col("accessed_at"))
        on_time = accesses.filter(~is_late()).withColumns(
            {"hour_start": hour, "hour_us": micros(hour)}
        )
        min_hour_us = on_time.agg(F.min("hour_us")).first()[0]
        if min_hour_us is None:
            return
        per_key = on_time.groupBy(*_HOUR, "entry_key").agg(
            F.count("*").alias("n_accesses")
        )
        self._keys.append(batch_id, per_key)
        self._hours.upsert(
            self._recount(F.col("hour_us") >= min_hour_us, batch_id), batch_id
        )

    def _recount(self, is_recent: Column, batch_id: int) -> DataFrame:
        """Re-aggregate recent hours, skipping batches before the first that contributed to them."""
        stored = self._hours.versions(batch_id).filter(is_recent)
        start_id = stored.agg(
            F.coalesce(F.min("first_batch"), F.lit(batch_id))
        ).first()[0]
        commits = [
            commit
            for n in range(start_id, batch_id + 1)
            for commit in self._keys.commits(n)
        ]
        return (
            self._keys.read(commits)
            .filter(is_recent)
            .groupBy(*_HOUR)
            .agg(
                F.sum("n_accesses").alias("n_accesses"),
                F.count_distinct("entry_key").alias("n_keys"),
                F.min("batch").alias("first_batch"),
            )
        )
