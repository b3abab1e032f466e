"""Maintain an exact IRR table from numbered lines that may be late, duplicated or conflicting."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.operators.distinct import range_distinct
from reusetrace.operators.ranges import locate_ranges, range_bounds
from reusetrace.operators.trace import slice_trace
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.ordered import with_adjacent
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import prefilter_by_key_hash
from reusetrace.sources.batch_tables import BatchTable, UpsertTable
from reusetrace.sources.layouts import parse_numbered
from reusetrace.sources.quarantine import filter_valid, filter_rejected
from reusetrace.sources.tables import SCHEMAS
from reusetrace.streaming.feed import FileSource, StreamJob

_SCHEMA = "t bigint, key string, line_id bigint, next_t bigint, irr bigint"
_ACCESS = ("t", "key", "line_id")


class IrrRepair(StreamJob):
    """Maintain the IRR of every reuse from Parquet files of ``(line_id, line_text)`` records.

    Each line has the format ``t,key``. For records with the same ``t``, the smallest ``line_id``
    takes precedence regardless of arrival order, so a batch can insert an access at any position
    or change the key of a stored one. The table has one row per access. Each batch recomputes only
    the reuse intervals that contain a changed access and upserts only the rows that differ.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = UpsertTable(spark, f"{path}/irr", _SCHEMA, ["t"])
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            "reason string, line_id bigint, line_text string",
        )

    def run(self, source: FileSource) -> None:
        stream = (
            source.reader(self.spark)
            .schema(SCHEMAS["numbered_lines"])
            .parquet(source.path)
        )
        source.run_batches(stream.writeStream, self.checkpoint, self._apply)

    def read(self) -> DataFrame:
        """Return the completed reuse intervals as ``(key, lo, hi, irr)``."""
        completed = self._table.current().filter("next_t IS NOT NULL")
        return completed.selectExpr("key", "t AS lo", "next_t AS hi", "irr")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed = materialize(parse_numbered(batch_df), self.spark)
        self.quarantine.append(
            batch_id, filter_rejected(parsed, "line_id", "line_text")
        )
        incoming = filter_valid(parsed).select(*_ACCESS)
        stored = self._table.current(
            batch_id, lambda df: prefilter_by_key_hash(df, incoming, "t")
        )
        updates = materialize(
            _merged(stored, incoming).filter("NOT line_id <=> stored.line_id")
        )
        min_updated_t = updates.agg(F.min("t")).first()[0]
        if min_updated_t is None:
            return
        key_changes = updates.filter("NOT key <=> stored.key")
        keys = key_changes.select(
            F.explode(F.array("key", "stored.key")).alias("key")
        ).distinct()

        def filter_affected(df: DataFrame) -> DataFrame:
            """Select accesses whose next access is, or may end up, at or after the first update."""
            open_rows = df.filter(F.isnull("next_t") & (F.col("t") < min_updated_t))
            overlapping = df.filter(F.coalesce("next_t", "t") >= min_updated_t)
            return overlapping.union(prefilter_by_key_hash(open_rows, keys, "key"))

        affected = materialize(
            _merged(self._current(batch_id, filter_affected), updates)
        )
        linked = materialize(
            with_adjacent(affected, Chunks.of(affected), "next", by=["key"])
        )
        reuses = linked.filter("next_t IS NOT NULL").selectExpr(
            "t AS lo", "next_t AS hi"
        )
        changed_reuses = locate_ranges(reuses, key_changes).filter("n_accesses > 0")
        stale = materialize(changed_reuses.select("lo", "hi"))

        bounds = range_bounds(stale).first()
        accesses = (
            self._table.versions(batch_id)
            .select(*_ACCESS)
            .union(updates.select(*_ACCESS))
        )
        by_time = slice_trace(accesses, bounds.lo, bounds.hi).groupBy("t")
        trace = materialize(by_time.agg(F.min_by("key", "line_id").alias("key")))
        recomputed = range_distinct(stale, trace).selectExpr(
            "lo AS t", "n_distinct - 1 AS new_irr"
        )
        irr = F.when(F.isnotnull("next_t"), F.coalesce("new_irr", "stored.irr"))
        result = linked.join(recomputed, "t", "left").withColumn("irr", irr)
        self._table.upsert(
            result.filter("NOT (t, key, line_id, next_t, irr) <=> stored"), batch_id
        )

    def _current(
        self, batch_id: int, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows matching ``filter_fn`` in the snapshot before the given batch.

        Only rows with at least one matching version are shuffled.
        """
        times = materialize(filter_fn(self._table.versions(batch_id)).select("t"))
        snapshot = self._table.current(
            batch_id, lambda df: prefilter_by_key_hash(df, times, "t")
        )
        return filter_fn(snapshot)


def _merged(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the access with the smallest ``line_id`` per ``t``, and the ``stored`` row, if any."""
    existing = stored.select(*_ACCESS, F.struct("*").alias("stored"))
    return (
        existing.unionByName(incoming.select(*_ACCESS), allowMissingColumns=True)
        .groupBy("t")
        .agg(
            F.min(F.struct("line_id", "key")).alias("first"),
            F.max("stored").alias("stored"),
        )
        .select("t", "first.key", "first.line_id", "stored")
    )
