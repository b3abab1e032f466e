"""An LSM-style index of all line hashes seen so far, stored as tiered sorted runs.

A *run* is a Parquet table, bucketed and sorted by hash, that covers a range of consecutive batches.
Each new batch is anti-joined to the runs with a sort-merge join, without shuffling or sorting them.
The remaining lines appear in no earlier batch, so the batch assigns their *owner* document and
writes a level-0 run. Once a level has ``fan_out`` runs, they are compacted bucket by bucket into
one run at the next level. Both the rewrites per hash and the runs joined per batch are therefore
logarithmic in the number of batches, and no run is ever shuffled.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.plans.scratch import materialize, create_scratch_dir, scratch_scope
from reusetrace.plans.sessions import rebind_to_session, clone_session
from reusetrace.sources import files

_SCHEMA = "hash binary, n_docs bigint, owner bigint"
_RUN_NAME = re.compile(
    r".*/run-(\d+)-(\d+)-level-(\d+)-buckets-(\d+)(?:\.retry-\d+)?(?=/)"
)
_USE_STORED_ORDER = {
    "spark.sql.sources.bucketing.enabled": "true",
    # Spark 4.1 would otherwise aggregate a union of bucketed scans as if it were co-partitioned.
    "spark.sql.unionOutputPartitioning": "false",
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.files.maxRecordsPerFile": "0",
}


class Run(NamedTuple):
    first_batch: int
    last_batch: int
    level: int
    buckets: int
    folder: str


class LineRuns:
    """Manages the runs in one directory. Runs become visible once complete and are never deleted.

    Args:
        buckets: Number of files per run, and therefore of tasks per merge. Defaults to the
            session's shuffle partition count. A directory with existing runs keeps its bucket count.
        fan_out: Number of runs at one level that triggers a compaction. Must be at least 2.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        buckets: int | None = None,
        fan_out: int = 3,
    ):
        if fan_out < 2:
            raise ValueError("at least two runs must be compacted into one")
        self._caller = spark
        self._spark = clone_session(spark, _USE_STORED_ORDER)
        self._path = path.rstrip("/")
        self._fan_out = fan_out
        requested_buckets = buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._buckets = next(
            (run.buckets for run in self.live_runs()), requested_buckets
        )

    def live_runs(self) -> list[Run]:
        """Return runs not superseded by compaction, oldest first. The rest are safe to delete."""
        markers = files.glob(self._spark, f"{self._path}/run-*/{files.SUCCESS_MARKER}")
        matches = filter(None, map(_RUN_NAME.match, markers))
        runs = [Run(*map(int, match.groups()), match[0]) for match in matches]
        live = []
        for run in sorted(runs, key=lambda run: (run.first_batch, -run.level)):
            if not live or run.first_batch > live[-1].last_batch:
                live.append(run)
        return live

    @scratch_scope()
    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Ingest ``(hash, doc_id)`` rows. The owner of each new line is its largest ``doc_id``.

        Batch IDs must increase, and batches must not share documents. Adding a batch is idempotent,
        so an interrupted job can safely be restarted.
        """
        runs = self.live_runs()
        if not runs or runs[-1].last_batch < batch_id:
            self._store(self.entries_for(lines), batch_id, batch_id, 0)
        while len(tier := self._lowest_level()) >= self._fan_out:
            self._store(
                self._merged(tier),
                tier[0].first_batch,
                tier[-1].last_batch,
                tier[0].level + 1,
            )

    def entries_for(self, lines: DataFrame) -> DataFrame:
        """Build a batch's run entries: document counts for all lines, and owners for new lines."""
        line_docs = rebind_to_session(
            self._spark, lines.select("hash", F.col("doc_id").cast("long"))
        )
        agg_exprs = F.count("*").alias("n_docs"), F.max("doc_id").alias("owner")
        line_stats = materialize(line_docs.distinct().groupBy("hash").agg(*agg_exprs))
        new_lines = line_stats.repartition(self._buckets, "hash")
        for run in self.live_runs():
            new_lines = new_lines.join(self._read(run).hint("merge"), "hash", "anti")
        return self._summed([line_stats.drop("owner"), new_lines.drop("n_docs")])

    def totals(self, min_docs: int = 1, among: DataFrame | None = None) -> DataFrame:
        """Materialize ``(hash, n_docs, owner)`` for lines found in at least ``min_docs`` documents.

        Args:
            among: Restrict the result to lines whose ``hash`` is in this DataFrame, so that the data
                written scales with the incoming batch rather than the full history.
        """
        runs = self.live_runs()
        if not runs:
            merged = self._spark.createDataFrame([], _SCHEMA)
        elif among is None:
            merged = self._merged(runs)
        else:
            hashes = rebind_to_session(self._spark, among.select("hash").distinct())
            hashes = hashes.repartition(self._buckets, "hash").hint("merge")
            merged = self._summed(
                [self._read(run).join(hashes, "hash", "semi") for run in runs]
            )
        return materialize(merged.filter(F.col("n_docs") >= min_docs), self._caller)

    def _lowest_level(self) -> list[Run]:
        runs = self.live_runs()
        return [run for run in runs if run.level == runs[-1].level]

    def _merged(self, runs: Sequence[Run]) -> DataFrame:
        """Recursively merge the newer runs, then merge the result with the oldest, largest run."""
        oldest_run, *newer_runs = runs
        if not newer_runs:
            return self._read(oldest_run)
        newer_run = newer_runs[0]
        if len(newer_runs) > 1:
            # Spark loses the sort order after a full outer join, but tracks it for bucketed tables.
            newer_run = newer_run._replace(
                folder=f"{create_scratch_dir(self._spark)}/run"
            )
            self._write(self._merged(newer_runs), newer_run.folder)
        newer_entries = (
            self._read(newer_run).toDF("hash", "more_docs", "later_owner").hint("merge")
        )
        return (
            self._read(oldest_run)
            .join(newer_entries, "hash", "full")
            .selectExpr(
                "hash",
                "zeroifnull(n_docs) + zeroifnull(more_docs) AS n_docs",
                "coalesce(owner, later_owner) AS owner",
            )
        )

    def _summed(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Aggregate inputs that are each unique by hash to one row per hash, partitioned by bucket."""
        entries = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        agg_exprs = F.sum("n_docs").alias("n_docs"), F.max("owner").alias("owner")
        return (
            entries.repartition(self._buckets, "hash").groupBy("hash").agg(*agg_exprs)
        )

    def _store(
        self, entries: DataFrame, first_batch: int, last_batch: int, level: int
    ) -> None:
        name = f"run-{first_batch}-{last_batch}-level-{level}-buckets-{self._buckets}"
        files.write_once(
            self._spark, f"{self._path}/{name}", partial(self._write, entries)
        )

    def _write(self, entries: DataFrame, folder: str) -> None:
        writer = entries.write.format("parquet").option("path", folder)
        with self._table_name() as name:
            writer.bucketBy(self._buckets, "hash").sortBy("hash").saveAsTable(name)

    def _read(self, run: Run) -> DataFrame:
        location = run.folder.replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as name:
            self._spark.sql(
                f"CREATE TABLE {name} ({_SCHEMA}) USING parquet "
                f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self._spark.table(name)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it
        leaves the data files in place.
        """
        name = f"reusetrace_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
