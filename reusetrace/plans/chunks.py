"""Partition an integer time axis into consecutive chunks that each fit in one task.

Chunking avoids both global sorts and skew from hot keys. Order-dependent work runs per chunk, and
only a small summary of each chunk is exchanged across boundaries. Even a hot key has at most one
chunk's worth of rows in any task.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reusetrace.functions.arrays import coalesce_batches
from reusetrace.functions.numeric import div, interval_index, long_array

CHUNK = "_chunk"

CHUNK_ROWS_SETTING = "spark.reusetrace.chunkRows"
DEFAULT_CHUNK_ROWS = 1 << 20

# Limits the number of per-chunk values collected or broadcast. See :attr:`Chunks.listed`.
MAX_LISTED = 1 << 18
MAX_TASKS = 1 << 15
_MIN_TASK_ROWS = 1 << 16
_SAMPLES_PER_CHUNK = 32
_REQUESTS_AT_ONCE = 1 << 17
_SWEPT_AT_ONCE = 1 << 14


def chunk_rows(spark: SparkSession) -> int:
    """Return the target number of rows for one task to hold in memory."""
    return int(spark.conf.get(CHUNK_ROWS_SETTING, str(DEFAULT_CHUNK_ROWS)))


def chunk_count(spark: SparkSession, rows: int, cores: int | None = None) -> int:
    """Return a chunk count that bounds chunk size and, except on tiny inputs, fills task waves."""
    cores = cores or spark.sparkContext.defaultParallelism
    min_chunks = math.ceil(rows / chunk_rows(spark))
    return max(
        1, min_chunks, min(math.ceil(min_chunks / cores) * cores, math.isqrt(rows))
    )


def task_count(spark: SparkSession, chunks: int) -> int:
    """Return the task count: one per chunk, or fewer if chunks are very small or very numerous."""
    tasks_by_size = chunks * chunk_rows(spark) // _MIN_TASK_ROWS
    return min(
        chunks, MAX_TASKS, max(tasks_by_size, 2 * spark.sparkContext.defaultParallelism)
    )


def tasks_for_rows(spark: SparkSession, rows: int) -> int:
    """Return the task count that gives each task about one chunk of rows."""
    return task_count(spark, chunk_count(spark, rows))


def repartition_by_row_count(df: DataFrame, rows: int, *by: str) -> DataFrame:
    """Hash-partition a DataFrame of at most ``rows`` rows into roughly chunk-sized partitions.

    A subsequent join, window or aggregation on ``by`` needs no further shuffle, so its task size
    is independent of both the input size and the session's number of shuffle partitions.
    """
    return df.repartition(tasks_for_rows(df.sparkSession, rows), *by)


@dataclass(frozen=True)
class Chunks:
    """Time ranges from each of ``starts`` to the next, or to ``last``, split into equal ``parts``."""

    starts: Sequence[int]
    last: int
    rows: int
    parts: int = 1

    @classmethod
    def of(
        cls, df: DataFrame, time: str = "t", *, finer: int = 1, cores: int | None = None
    ) -> "Chunks":
        """Compute chunk boundaries: evenly spaced if times are nearly dense, else at quantiles.

        Args:
            finer: Create up to this many times more chunks than the tasks require.
            cores: Assume this many cores, so that the boundaries depend only on the data.
        """
        spark = df.sparkSession
        rows, first, last = df.agg(F.count(time), F.min(time), F.max(time)).first()
        if rows == 0:
            return cls.dense(spark, 0)
        min_chunks = chunk_count(spark, rows, cores)
        num_chunks = max(min_chunks, min(min_chunks * finer, MAX_LISTED))
        if last - first < 2 * rows:
            return cls(
                range(first, last + 1, (last - first) // num_chunks + 1), last, rows
            )
        parts = math.ceil(num_chunks / MAX_LISTED)
        num_intervals = math.ceil(num_chunks / parts)
        stride = max(1, rows // (_SAMPLES_PER_CHUNK * max(num_intervals, 128)))
        sample = (
            df.select(time).dropna().where(F.xxhash64(time) % stride == 0).toArrow()
        )
        times = np.sort(np.append(sample[time].to_numpy(), first))
        starts = np.unique(
            times[np.arange(num_intervals) * len(times) // num_intervals]
        )
        return cls(starts.tolist(), last, rows, parts)

    @classmethod
    def dense(cls, spark: SparkSession, rows: int, first: int = 0) -> "Chunks":
        """Create chunks for ``rows`` consecutive times without scanning any data."""
        span = max(rows - 1, 0)
        last = first + span
        return cls(
            range(first, last + 1, span // chunk_count(spark, rows) + 1), last, rows
        )

    def to_json(self) -> dict:
        """Serialize the boundaries to a JSON-compatible dict of at most about ``MAX_LISTED`` values."""
        starts = (
            {"first": self.first, "step": self.starts.step}
            if self.is_even
            else self.starts
        )
        return {
            "starts": starts,
            "last": self.last,
            "rows": self.rows,
            "parts": self.parts,
        }

    @classmethod
    def from_json(cls, values: dict) -> "Chunks":
        starts = values["starts"]
        if isinstance(starts, dict):
            starts = range(starts["first"], values["last"] + 1, starts["step"])
        return cls(**values | {"starts": starts})

    @property
    def first(self) -> int:
        return self.starts[0]

    @property
    def count(self) -> int:
        return len(self.starts) * self.parts

    @property
    def listed(self) -> "Chunks":
        """These chunks, merged as needed so that one value per chunk can be collected.

        Merged chunks exceed ``chunk_rows``. They are safe for sorts and windows, which can spill,
        but not for :meth:`apply`.
        """
        step = math.ceil(len(self.starts) / MAX_LISTED)
        return replace(self, starts=self.starts[::step], parts=1)

    @property
    def is_even(self) -> bool:
        """Whether the times are dense enough for their differences to approximate row counts."""
        return isinstance(self.starts, range)

    def index(self, time: str) -> Column:
        """Return the chunk index for a time column, clamping out-of-range times to the nearest end."""
        if self.parts > 1:
            interval = interval_index(time, self.starts)
            bounds = long_array([*self.starts, self.last])
            bucket = F.width_bucket(
                time, bounds[interval], bounds[interval + 1], self.parts
            )
            part_index = F.least(F.greatest(bucket, F.lit(1)), F.lit(self.parts)) - 1
            return (interval * self.parts + part_index).cast("int")
        if not self.is_even:
            return interval_index(time, self.starts)
        offset = f"least(greatest({time}, {self.first}), {self.last}) - ({self.first})"
        return F.expr(f"coalesce(int(({offset}) DIV {self.starts.step}), 0)")

    def label(self, df: DataFrame, time: str = "t") -> DataFrame:
        """Add the ``CHUNK`` column if it is missing."""
        return df if CHUNK in df.columns else df.withColumn(CHUNK, self.index(time))

    def spread(self, df: DataFrame, time: str = "t") -> DataFrame:
        """Add the ``CHUNK`` column and repartition by chunk.

        Input that has the column is assumed to be partitioned, so chained steps share one shuffle.
        """
        return df if CHUNK in df.columns else self.route(self.label(df, time))

    def route(self, df: DataFrame) -> DataFrame:
        """Repartition rows by their existing ``CHUNK`` column."""
        return df.repartitionById(task_count(df.sparkSession, self.count), CHUNK)

    def sort(self, df: DataFrame, time: str = "t") -> DataFrame:
        """Sort by a unique time column. Unlike ``orderBy``, this avoids computing the input twice."""
        num_partitions = task_count(df.sparkSession, self.count)
        partition_id = div(
            self.index(time).cast("long") * num_partitions, self.count
        ).cast("int")
        return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
            time
        )

    def apply(
        self,
        rows: DataFrame,
        task: Callable[[pa.Table], pa.Table],
        schema: StructType | str,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Apply ``task`` to each chunk, or each group within a chunk, of chunk-partitioned rows."""
        if by:
            return rows.groupBy(*by, CHUNK).applyInArrow(task, schema)

        def run_if_nonempty(table: pa.Table, _: pa.Table) -> pa.Table:
            return task(table) if len(table) else pa.table({})

        # Spark 4.1 feeds a cogroup much faster than a grouped map, so cogroup with a placeholder row.
        placeholder = rows.sparkSession.range(1, numPartitions=1).selectExpr(
            f"int(id) AS {CHUNK}"
        )
        return cogroup(rows, self.route(placeholder), run_if_nonempty, schema)

    def offsets(self, df: DataFrame, time: str = "t") -> list[int]:
        """Return the starting row offset of each chunk, followed by the total row count."""
        return list(accumulate(self.sizes(df, time), initial=0))

    def sizes(self, df: DataFrame, time: str = "t") -> list[int]:
        """Return the row count of each chunk."""
        counts = dict(df.groupBy(self.index(time)).count().collect())
        return [counts.get(chunk, 0) for chunk in range(self.count)]


def cogroup(
    left: DataFrame,
    right: DataFrame,
    task: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Cogroup two DataFrames by chunk and any ``by`` columns, and apply ``task`` to each group."""
    # Both sides often share lineage. Re-alias their columns to avoid ambiguous references.
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*by, CHUNK) for df in (left, right)
    )
    if isinstance(schema, StructType) and "timestamp" in schema.simpleString():
        task = partial(_run_with_utc_timestamps, task, to_arrow_schema(schema))
    return left_grouped.cogroup(right_grouped).applyInArrow(task, schema)


def _run_with_utc_timestamps(
    task: Callable, fields: pa.Schema, ours: pa.Table, theirs: pa.Table
) -> pa.Table:
    """Run ``task`` and cast timestamps to UTC: Spark passes the session zone but accepts only UTC."""
    result = task(ours, theirs)
    return result.select(fields.names).cast(fields) if result.num_columns else result


def stream_requests(
    rows: DataFrame,
    task: Callable[[pa.Table, pa.Table], Iterator[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Call ``task`` with each chunk's data rows and one batch of its requests at a time.

    The input must be partitioned by chunk. Requests are rows with a non-null ``request``. Unlike in
    :func:`cogroup`, requests and the tables that ``task`` yields are streamed, not fully buffered.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk_data = {}
        for (chunk, is_request), group in groupby(
            _split_by_chunk_and_kind(batches), itemgetter(0)
        ):
            slices = (batch for _, batch in group)
            if not is_request:
                chunk_data = {chunk: pa.Table.from_batches(slices)}
                continue
            for requests in coalesce_batches(slices, _REQUESTS_AT_ONCE):
                for result in task(chunk_data.get(chunk, requests[:0]), requests):
                    yield from result.to_batches()

    return rows.sortWithinPartitions(CHUNK, F.isnotnull("request")).mapInArrow(
        process_partition, schema
    )


def stream_chunks_in_order(
    rows: DataFrame,
    task: Callable[[Iterator[pa.Table]], Iterator[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Stream each chunk of chunk-partitioned rows to ``task`` in small batches, ordered by ``t``.

    Requests are rows with a non-null ``request``, and sort after other rows with the same time.
    Spark does the sorting, so a Python worker holds only one batch plus any state ``task`` keeps.
    """
    batch_size = min(_SWEPT_AT_ONCE, chunk_rows(rows.sparkSession))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(_split_by_chunk(batches), itemgetter(0)):
            for result in task(
                coalesce_batches((batch for _, batch in group), batch_size)
            ):
                yield from result.to_batches()

    return rows.sortWithinPartitions(CHUNK, "t", F.isnotnull("request")).mapInArrow(
        process_partition, schema
    )


def _split_by_chunk(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(chunk, rows)`` for each contiguous slice of a batch that belongs to one chunk."""
    for batch in batches:
        chunk_ids = batch[CHUNK].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(batch)]
        ):
            yield int(chunk_ids[start]), batch[start:end]


def _split_by_chunk_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``((chunk, is_request), rows)``, splitting each batch wherever that key changes."""
    for batch in batches:
        is_request = batch["request"].is_valid().to_numpy(zero_copy_only=False)
        group_keys = 2 * batch[CHUNK].to_numpy().astype(np.int64) + is_request
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(group_keys, prepend=-1)), len(batch)]
        ):
            yield divmod(int(group_keys[start]), 2), batch[start:end]
