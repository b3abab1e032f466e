"""Parquet tables with exactly-once writes of numbered batches.

Each batch is stored in ``batch=N/since=S/attempt=A``. The directory covers batches ``S`` to ``N``
and is committed once it has a success marker. Readers ignore directories left by interrupted runs,
and a retry writes the next attempt. Batches must be added by a single writer, in ascending order.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reusetrace.sources import files

# An upsert table compacts its latest commits once a reader would have to open this many.
MERGE_AT = 16


class Commit(NamedTuple):
    batch: int
    since: int
    folder: str


class BatchTable:
    """An append-only table of numbered batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = StructType.fromDDL(f"{schema}, batch bigint")
        self._partition_by = partition_by
        self.columns = self._schema.names[:-1]

    def commits(self, batch_id: int | str = "*") -> list[Commit]:
        """List commits, oldest first, optionally restricted to one batch."""
        pattern = (
            f"{self._path}/batch={batch_id}/since=*/attempt=*/{files.SUCCESS_MARKER}"
        )
        matches = (
            re.match(r".*/batch=(\d+)/since=(\d+)/attempt=\d+", marker)
            for marker in files.glob(self._spark, pattern)
        )
        return [Commit(int(match[1]), int(match[2]), match[0]) for match in matches]

    def latest(self, before: int) -> list[Commit]:
        """Return the latest commit below batch ``before``, if any, without listing the table."""
        return next(filter(None, map(self.commits, reversed(range(before)))), [])

    def next_batch(self) -> int:
        return max((commit.batch + 1 for commit in self.commits()), default=0)

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the given commits (all by default), including the ``batch`` column."""
        paths = [
            commit.folder for commit in (self.commits() if commits is None else commits)
        ]
        if not paths:
            nulls = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return self._spark.range(1).select(*nulls).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*paths).select(*self._schema.names)

    def append(self, batch_id: int, rows: DataFrame, since: int | None = None) -> None:
        """Write and commit a batch, unless ``batch_id`` is already committed."""
        if self.commits(batch_id):
            return
        batch_dir = f"{self._path}/batch={batch_id}/since={batch_id if since is None else since}"
        path = f"{batch_dir}/attempt={len(files.glob(self._spark, f'{batch_dir}/attempt=*'))}"
        rows.select(*self.columns).write.partitionBy(*self._partition_by).parquet(path)
        files.write_success_marker(self._spark, path)


class UpsertTable:
    """A merge-on-read table: batches store changed rows, and reads return the latest row per key.

    Small batches are periodically compacted into a new one. Each row is therefore rewritten a
    logarithmic number of times, and readers scan few directories and few versions of any key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self._batches = BatchTable(spark, path, schema, partition_by)
        self.key = list(key)

    def has(self, batch_id: int) -> bool:
        return bool(self._batches.commits(batch_id))

    def live_commits(self, before: int | None = None) -> list[Commit]:
        """List the commits in the table snapshot, newest first. Superseded ones may be deleted."""
        commits = []
        end = self._batches.next_batch() if before is None else before
        while latest := self._batches.latest(end):
            commits += latest
            end = commits[-1].since
        return commits

    def versions(self, before: int | None = None) -> DataFrame:
        """Return the stored row versions, including superseded ones, with their ``batch``."""
        return self._batches.read(self.live_commits(before))

    def current(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the latest snapshot, or the snapshot preceding batch ``before``.

        ``narrow`` filters row versions ahead of the deduplication shuffle. If it keeps a version
        of a key, it must also keep all later versions.
        """
        return self._latest(narrow(self.versions(before)))

    def upsert(self, changed: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, which must be unique by key. Replaying a committed batch is a no-op."""
        batch_id = self._batches.next_batch() if batch_id is None else batch_id
        commits = self.live_commits(batch_id)
        to_compact = []
        since = batch_id
        for commit in commits if len(commits) >= MERGE_AT else []:
            if commit.batch - commit.since > batch_id - since:
                break
            to_compact.append(commit)
            since = commit.since
        if to_compact:
            updates_df = changed.select(
                *self._batches.columns, F.lit(batch_id).alias("batch")
            )
            changed = self._latest(
                self._batches.read(to_compact).unionByName(updates_df)
            )
        self._batches.append(batch_id, changed, since)

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return (
            versions_df.withColumn("age", row_number)
            .filter("age = 1")
            .drop("age", "batch")
        )
