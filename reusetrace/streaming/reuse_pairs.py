"""Maintain reuse pairs, correcting stored pairs when late accesses fall between their endpoints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.functions.clock import DAY_US, micros
from reusetrace.functions.numeric import floor_div
from reusetrace.operators.log import is_access
from reusetrace.plans.ordered import number_rows, with_adjacent
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import prefilter_by_key_hash, salted_join
from reusetrace.sources.batch_tables import UpsertTable
from reusetrace.streaming.feed import FileSource, StreamJob

_SCHEMA = (
    "entry_key string, at_us bigint, log_id bigint, next_log_id bigint, gap_us bigint, "
    "next_at_us bigint, next_day bigint"
)
_ACCESS = ("entry_key", "at_us", "log_id")


class ReusePairs(StreamJob):
    """Maintain the pairs of consecutive accesses to each key from an out-of-order log.

    The table has one row per access, linked to the next one, so it also detects duplicates however
    late they arrive. Each batch inserts its new accesses and updates their predecessors. Rows are
    partitioned by the day of the next access, with each key's last access in the null partition.
    A batch reads only that partition and the pairs ending at or after its earliest access, and
    shuffles only its own keys.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = UpsertTable(
            spark, f"{path}/pairs", _SCHEMA, ["log_id"], ["next_day"]
        )

    def run(self, source: FileSource) -> None:
        source.run_batches(
            source.log(self.spark).writeStream, self.checkpoint, self._apply
        )

    def read(self) -> DataFrame:
        """Return the reuse pairs as ``(entry_key, log_id, next_log_id, gap_us)``."""
        pairs = self._table.current(narrow=lambda df: df.filter("next_day IS NOT NULL"))
        return pairs.drop("at_us", "next_at_us", "next_day")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        accesses = batch_df.filter(is_access()).withColumn(
            "at_us", micros(F.col("accessed_at"))
        )
        incoming = materialize(accesses.select(*_ACCESS), self.spark)
        min_us = incoming.agg(F.min("at_us")).first()[0]
        if min_us is None:
            return
        is_recent = (F.col("next_day") >= min_us // DAY_US) & (
            F.col("next_at_us") >= min_us
        )
        # The access columns are immutable (only the link changes), so any row version can be used.
        versions = self._table.versions(batch_id)
        in_range = versions.filter("next_day IS NULL").union(versions.filter(is_recent))
        stored = materialize(
            prefilter_by_key_hash(in_range.select(*_ACCESS), incoming, "entry_key")
        )
        numbered = number_rows(
            _with_stored_neighbors(incoming, stored), ["at_us", "log_id"]
        )
        linked = with_adjacent(
            *numbered, "next", "at_us", "log_id", "is_new", by=["entry_key"]
        )
        link_cols = {
            "gap_us": F.col("next_at_us") - F.col("at_us"),
            "next_day": floor_div(F.col("next_at_us"), DAY_US),
        }
        self._table.upsert(
            linked.filter("is_new OR next_is_new").withColumns(link_cols), batch_id
        )


def _with_stored_neighbors(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Combine each key's incoming accesses with their stored neighbors.

    These are the stored accesses within the incoming time range and the nearest on either side.
    """
    at_us = F.col("at_us")
    bounds = incoming.groupBy("entry_key").agg(
        F.min(at_us).alias("lo"), F.max(at_us).alias("hi")
    )
    side = F.when(at_us < F.col("lo"), -1).when(at_us > F.col("hi"), 1).otherwise(0)
    sort_key = F.struct("at_us", "log_id")
    nearest = F.when(F.col("side") < 0, F.max(sort_key)).otherwise(F.min(sort_key))
    return (
        salted_join(stored, bounds, "entry_key")
        .select(*_ACCESS, side.alias("side"), F.lit(False).alias("is_new"))
        .union(incoming.select(*_ACCESS, F.lit(0), F.lit(True)))
        .groupBy("entry_key", "side", F.when(F.col("side") == 0, F.col("log_id")))
        .agg(nearest.alias("place"), F.bool_and("is_new").alias("is_new"))
        .select("entry_key", "place.*", "is_new")
    )
