"""Persistent tables that are updated incrementally across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.operators.irr import trace_irr
from reusetrace.operators.reuse import (
    concat_pages,
    explode_access_lists,
    build_list_pages,
)
from reusetrace.plans.chunks import Chunks
from reusetrace.plans.ordered import with_running_totals
from reusetrace.plans.scratch import materialize, scratch_scope
from reusetrace.plans.skew import broadcast_if_small, prefilter_by_key_hash
from reusetrace.sources.batch_tables import UpsertTable
from reusetrace.sources.files import require_path_absent
from reusetrace.sources.layouts import parse_lists
from reusetrace.sources.long_lists import write_list_pages
from reusetrace.sources.quarantine import filter_valid, filter_rejected

_TIME_BUCKET_SIZE = 1 << 12


class IrrTable:
    """Stores ``(t, key, next_t, irr)`` for every access in an append-only trace.

    A key's latest access is an *open* row, with null ``next_t`` and ``irr``. Open rows are the only
    state needed to compute later IRRs. Each run loads the open rows for the keys in its increment
    and computes IRR over those rows followed by the increment; other open rows are only counted,
    before the shuffle. It then upserts, in one batch, the new accesses and the open rows they
    close, which are marked *retired*. Rows that were never open are stored in a separate partition
    that this computation does not read.
    """

    def __init__(self, spark: SparkSession, path: str, key_type: str = "bigint"):
        schema = f"t bigint, key {key_type}, next_t bigint, irr bigint, state string"
        self._table = UpsertTable(spark, path, schema, ["t"], partition_by=["state"])

    def read(self) -> DataFrame:
        versions = self._table.versions()
        closed_rows = versions.filter("state != 'open'").drop("state", "batch")
        return closed_rows.unionByName(
            _last_per_key(_get_ever_open_accesses(versions)), allowMissingColumns=True
        )

    def append(self, increment: DataFrame) -> None:
        """Append the next trace segment, skipping accesses that are already stored.

        Raises:
            ValueError: An access at or before the last stored time is not in the stored trace.
        """
        watermark = (
            _get_ever_open_accesses(self._table.versions()).agg(F.max("t")).first()[0]
        )
        min_t, max_t = increment.agg(F.min("t"), F.max("t")).first()
        if min_t is None:
            return
        if watermark is not None and min_t <= watermark:
            existing = self.read().filter(F.col("t") >= min_t)
            late_access = (
                increment.filter(F.col("t") <= watermark)
                .join(existing, ["t", "key"], "anti")
                .first()
            )
            if late_access is not None:
                raise ValueError(
                    f"access at t={late_access.t} is new, but the trace has reached {watermark}"
                )
            if max_t <= watermark:
                return
            increment = increment.filter(F.col("t") > watermark)
        self.apply(increment)

    @scratch_scope()
    def apply(self, increment: DataFrame, batch_id: int | None = None) -> None:
        """Add accesses later than all stored ones. Idempotent when ``batch_id`` is given."""
        new_accesses = increment.select("t", "key")
        if self._table.live_commits(batch_id):
            reuses = _find_incremental_reuses(
                self._table.versions(batch_id), new_accesses
            )
        else:
            reuses = trace_irr(new_accesses).withColumn("state", F.lit("closed"))
        closed_rows = reuses.selectExpr(
            "lo AS t", "key", "hi AS next_t", "irr", "state"
        )
        open_rows = _last_per_key(new_accesses).withColumn("state", F.lit("open"))
        self._table.upsert(
            closed_rows.unionByName(open_rows, allowMissingColumns=True), batch_id
        )


def _find_incremental_reuses(versions: DataFrame, new_accesses: DataFrame) -> DataFrame:
    """Return ``(key, lo, hi, irr, state)`` for the reuses that end in ``new_accesses``."""
    keys = materialize(new_accesses.select("key").distinct(), versions.sparkSession)
    rows_to_close = materialize(
        _last_per_key(
            prefilter_by_key_hash(_get_ever_open_accesses(versions), keys, "key")
        )
    )
    open_deltas = versions.filter("state != 'closed'").selectExpr(
        "t", "if(state = 'open', 1, -1) AS n"
    )
    later_open_counts = _count_later(
        open_deltas.union(rows_to_close.selectExpr("t", "-1")), rows_to_close
    )
    reuses = trace_irr(rows_to_close.unionByName(new_accesses)).join(
        later_open_counts, "lo", "left"
    )
    return reuses.withColumns(
        {
            "irr": F.col("irr") + F.coalesce("later", F.lit(0)),
            "state": F.when(F.isnull("later"), "closed").otherwise("retired"),
        }
    )


def _count_later(deltas: DataFrame, query_times: DataFrame) -> DataFrame:
    """Return ``(lo, later)``: for each query ``t``, the count of later times with a net delta of 1.

    The deltas ``n`` of each time must sum to 0 or 1. Times are pre-aggregated per bucket before the
    shuffle. Only buckets that contain a query time are split further, into 64-bit bitmaps.
    """
    bucket_start, word_start = (
        F.col("t").bitwiseAND(-width) for width in (_TIME_BUCKET_SIZE, 64)
    )
    query_buckets = broadcast_if_small(
        query_times.select(bucket_start.alias("stretch")).distinct()
    )
    group_start = (
        F.when(F.isnull("stretch"), bucket_start).otherwise(word_start).alias("start")
    )
    aggregates = materialize(
        deltas.join(query_buckets, bucket_start == F.col("stretch"), "left")
        .groupBy(group_start)
        .agg(F.sum("n").alias("n"), F.expr("bit_xor(1L << int(t & 63))").alias("bits"))
    )
    chunks = Chunks.of(aggregates, "start")
    totals = with_running_totals(
        aggregates, chunks, {"passed": F.col("n")}, time="start"
    )
    return query_times.join(totals, word_start == F.col("start")).selectExpr(
        "t AS lo", "passed_overall - passed + bit_count(bits >>> int(t & 63)) AS later"
    )


def _get_ever_open_accesses(versions: DataFrame) -> DataFrame:
    """Return the accesses written as open by any run. Only the latest per key is still open."""
    return versions.filter("state = 'open'").select("t", "key")


def _last_per_key(trace: DataFrame) -> DataFrame:
    return trace.groupBy("key").agg(F.max("t").alias("t"))


class AccessIndex:
    """One list of distinct access times per key, merged incrementally across runs.

    Lists are stored in pages, so a run rewrites only the pages that gain new times. Merging is a
    set union, so it is idempotent and independent of batch order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._pages = UpsertTable(
            spark,
            f"{path}/pages",
            "key string, page bigint, times array<bigint>",
            ["key", "page"],
        )
        self.quarantine = UpsertTable(
            spark,
            f"{path}/quarantine",
            "reason string, line_id bigint, line_text string",
            ["line_id", "line_text"],
        )

    def read(self) -> DataFrame:
        """Return ``(key, n_times, times)`` with lists as text. For long ones use :meth:`export`."""
        return concat_pages(self.pages())

    def pages(self) -> DataFrame:
        """Return ``(key, page, times)`` rows with bounded-length arrays."""
        return self._pages.current()

    @scratch_scope()
    def export(self, path: str, *, single_file: bool = False) -> None:
        """Write lists of any length as text, one line per key, sorted by key in byte order."""
        pages = self.pages()
        require_path_absent(pages.sparkSession, path)
        write_list_pages(materialize(pages), path, single_file=single_file)

    @scratch_scope()
    def merge(self, records: DataFrame) -> None:
        """Merge a batch of ``(line_id, line_text)`` list records."""
        parsed = parse_lists(records)
        self.quarantine.upsert(filter_rejected(parsed, "line_id", "line_text"))

        new_pages = materialize(
            build_list_pages(explode_access_lists(filter_valid(parsed)))
        )
        join_keys = self._pages.key
        existing_pages = self._pages.current(
            narrow=lambda df: df.join(new_pages, join_keys, "semi")
        )
        existing_times = F.coalesce("stored", F.array().cast("array<bigint>"))
        changed_pages = (
            new_pages.join(
                existing_pages.withColumnRenamed("times", "stored"), join_keys, "left"
            )
            .filter(F.size(F.array_except("times", existing_times)) > 0)
            .withColumn("times", F.sort_array(F.array_union("times", existing_times)))
        )
        self._pages.upsert(changed_pages)
