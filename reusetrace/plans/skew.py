"""Skew-resistant joins and aggregations for data with hot keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reusetrace.plans.chunks import CHUNK, Chunks, chunk_rows, task_count
from reusetrace.plans.scratch import materialize

TASK = "_task"

MAX_BROADCAST_ROWS = 1 << 21
MAX_HOT_KEYS = 1000
_SAMPLES_PER_HOT_KEY = 32
_SALTS_PER_PARTITION = 4
_SERIES_STRIDE = 4096


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows.

    This triggers a count and ignores row size, so ``df`` should be materialized and narrow.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def prefilter_by_key_hash(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Semi-join ``rows`` to the materialized ``lookup_df`` on a hash of the key.

    Hash collisions can cause rare false positives. If ``lookup_df`` is small, the hashes are
    broadcast, so ``rows`` is filtered without a shuffle regardless of key length.
    """
    hashes = broadcast_if_small(lookup_df.select(F.xxhash64(key).alias("_hash")))
    return rows.join(hashes, F.xxhash64(key) == F.col("_hash"), "semi")


def apply_to_distinct_rows(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Deduplicate ``df``, apply ``transform``, and replicate the results for each duplicate.

    ``transform`` must preserve its input columns.
    """
    count_col = f"_copies_of_{len(df.columns)}"
    results = transform(df.groupBy(*df.columns).agg(F.count("*").alias(count_col)))
    remaining = F.explode(
        F.sequence(F.col(count_col), F.lit(1), F.lit(-_SERIES_STRIDE))
    )
    batch = F.array_repeat(
        F.lit(0), F.least(count_col, F.lit(_SERIES_STRIDE)).cast("int")
    )
    return (
        results.withColumn(count_col, remaining)
        .withColumn(count_col, F.explode(batch))
        .drop(count_col)
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    fan_out: int = 1,
) -> DataFrame:
    """Inner or left join ``rows``, which may be skewed on ``key``, to an unskewed ``lookup_df``.

    Hot keys are detected by sampling ``rows``. Rows with a hot or null key are salted across
    partitions, and the corresponding lookup rows are replicated for each salt. Sampling affects
    only load balancing: the result is the same as an unsalted join. ``fan_out`` is the number of
    rows per key in ``lookup_df``.
    """
    salted_df, replicated_df = _add_salt(rows, lookup_df, key, fan_out)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def partitioned_salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    n_partitions: int,
    *,
    fan_out: int = 1,
) -> DataFrame:
    """Run an inner :func:`salted_join` in ``n_partitions`` partitions.

    Each row's partition ID is added as ``TASK``. A grouping that includes this column needs no
    shuffle.
    """
    partition_id = F.pmod(F.hash(key, "_salt"), F.lit(n_partitions))
    salted_df, replicated_df = (
        side.withColumn(TASK, partition_id).repartitionById(n_partitions, TASK)
        for side in _add_salt(rows, lookup_df, key, fan_out, n_partitions)
    )
    return (
        salted_df.hint("merge").join(replicated_df, [key, "_salt", TASK]).drop("_salt")
    )


def _add_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    fan_out: int,
    n_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a join with a ``_salt`` column to use as an additional join key."""
    n_partitions = n_partitions or int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_shares = _estimate_hot_key_shares(rows, key, fan_out)
    n_salts = F.when(F.col(key).isNull(), n_partitions)
    if hot_shares:
        counts = F.lit(
            [
                math.ceil(_SALTS_PER_PARTITION * n_partitions * s)
                for s in hot_shares.values()
            ]
        )
        n_salts_by_key = F.map_from_arrays(F.lit(list(hot_shares)), counts)
        n_salts = n_salts.when(
            F.col(key).isin(list(hot_shares)),
            F.try_element_at(n_salts_by_key, F.col(key)),
        )
    n_salts = n_salts.otherwise(1)
    salted_df = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), n_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df, replicated_df


def broadcast_or_salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is small, otherwise :func:`salted_join`.

    ``lookup_df`` should be materialized and narrow.
    """
    if lookup_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup_df), key, how)
    return salted_join(rows, lookup_df, key, how)


def _estimate_hot_key_shares(rows: DataFrame, key: str, fan_out: int) -> dict:
    """Detect hot keys from a sample and map each to its share of all hot-key rows."""
    hot_threshold = max(2, chunk_rows(rows.sparkSession) // (16 * fan_out))
    rate = min(1.0, _SAMPLES_PER_HOT_KEY / hot_threshold)
    counts = rows.select(key).sample(rate, seed=0).dropna().groupBy(key).count()
    hot_keys_df = counts.filter(F.col("count") >= rate * hot_threshold).orderBy(
        F.desc("count")
    )
    hot_counts = dict(hot_keys_df.limit(MAX_HOT_KEYS).collect())
    total = sum(hot_counts.values())
    return {value: count / total for value, count in hot_counts.items()}


def explode_series(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``first`` to ``last``, inclusive.

    Long series are split into batches and repartitioned across tasks.
    """
    batches = df.filter(first <= last).withColumn(
        output_col,
        F.explode(F.sequence(first, last, F.lit(_SERIES_STRIDE).cast("long"))),
    )
    batch_end = F.least(F.col(output_col) + (_SERIES_STRIDE - 1), last)
    return batches.repartition(*batches.columns).withColumn(
        output_col, F.explode(F.sequence(output_col, batch_end))
    )


class Shards:
    """Splits each chunk into shards based on the number of request endpoints in it.

    A chunk has a bounded number of accesses, but any number of requests can end in it. Each shard
    therefore gets all of the chunk's accesses and a bounded share of its requests. The first shard
    keeps the chunk's ID, and additional shards are numbered after the last chunk.

    Args:
        endpoint_cols: The columns of ``requests`` that hold the endpoint times.
        n_requests: An upper bound on the number of requests, if known.
        skip_unasked: Drop the rows of chunks that contain no request endpoint.
    """

    def __init__(
        self,
        requests: DataFrame,
        chunks: Chunks,
        endpoint_cols: Sequence[str],
        *,
        n_requests: float = math.inf,
        skip_unasked: bool = False,
    ):
        limit = chunk_rows(requests.sparkSession)
        times = requests.select(F.explode(F.array(*endpoint_cols)).alias("t"))
        n_shards = F.ceil(F.count("*") / limit).alias("_shards")
        self._asked = self._crowded = None
        self._total = chunks.count
        if not skip_unasked and n_requests * len(endpoint_cols) <= limit:
            return
        shard_counts = materialize(chunks.label(times).groupBy(CHUNK).agg(n_shards))
        if skip_unasked:
            self._asked = broadcast_if_small(shard_counts.select(CHUNK))
        extra_shards = F.sum(F.col("_shards") - 1)
        if n_extra := shard_counts.agg(extra_shards).first()[0]:
            end = chunks.count + extra_shards.over(Window.orderBy(CHUNK))
            hot_chunks = shard_counts.filter("_shards > 1").withColumn("_end", end)
            self._crowded = broadcast_if_small(hot_chunks)
            self._total = chunks.count + n_extra

    def route(self, df: DataFrame, request: str | None = None) -> DataFrame:
        """Replace each row's ``CHUNK`` with a shard ID and repartition by shard.

        Rows with a non-null ``request`` column are hashed to one shard. All other rows are
        replicated to every shard of their chunk.
        """
        rows = df if self._asked is None else df.join(self._asked, CHUNK, "semi")
        if self._crowded is not None:
            n_shards = F.col("_shards")
            offset = F.col("_place")
            offsets = F.sequence(F.lit(0), n_shards - 1)
            if request:
                hashed_offset = F.array(F.pmod(F.xxhash64(request), n_shards))
                offsets = F.when(F.col(request).isNotNull(), hashed_offset).otherwise(
                    offsets
                )
            shard_id = F.when(offset > 0, F.col("_end") - offset).otherwise(
                F.col(CHUNK)
            )
            rows = (
                rows.join(self._crowded, CHUNK, "left")
                .withColumn("_place", F.explode_outer(offsets))
                .withColumn(CHUNK, shard_id.cast("int"))
            )
        n_partitions = task_count(df.sparkSession, self._total)
        return rows.select(*df.columns).repartitionById(n_partitions, CHUNK)
