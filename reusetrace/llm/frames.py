"""DataFrame helpers shared by several corpus operators."""

import math
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.llm.columns import row_key
from reusetrace.plans.scratch import materialize
from reusetrace.plans.sessions import rebind_to_session, clone_session
from reusetrace.plans.skew import broadcast_if_small, explode_series

_MAX_BROADCAST_KEYS = 1 << 20
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH = "7m"


def bounded_sample(distinct_df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hashes from deduplicated input, in hash order."""
    row_hash = F.shiftrightunsigned(F.xxhash64(*distinct_df.columns), 1)
    # Prefilter with a generous margin, or every partition would send ``size`` rows to the last task.
    fraction = (2 * size + 100) / max(distinct_df.count(), 1)
    return (
        distinct_df.filter(row_hash <= fraction * 2.0**63).orderBy(row_hash).limit(size)
    )


def explode_by_count(df: DataFrame) -> DataFrame:
    """Repeat each row of a materialized DataFrame ``count`` times, numbered from 1 in ``copy``."""
    extra_copies = explode_series(df, F.lit(2).cast("long"), F.col("count"), "copy")
    return df.withColumn("copy", F.lit(1)).union(extra_copies).drop("count")


def anti_join_keys(
    docs: DataFrame, keys: DataFrame, wave_keys: int = _MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop rows whose :func:`row_key` matches a ``key`` in ``keys``, without shuffling any text.

    ``keys`` should be materialized and is broadcast. If it has more than ``wave_keys`` rows, the
    corpus is filtered in waves. Each wave covers a subset of the files and needs only the keys that
    occur in those files.
    """
    columns = [row_key().alias("key"), F.struct("*").alias("doc")]
    n_keys = keys.count()
    if n_keys <= wave_keys:
        return (
            docs.select(*columns).join(F.broadcast(keys), "key", "anti").select("doc.*")
        )
    try:
        bucket_key = docs.metadataColumn("_metadata").file_path
    except AnalysisException:
        bucket_key = row_key()
    n_waves = math.ceil(2 * n_keys / wave_keys)
    wave = F.pmod(F.xxhash64(bucket_key), n_waves)
    keys_by_wave = (
        docs.select(columns[0], wave.alias("wave")).distinct().join(keys, "key", "semi")
    )
    keys_by_wave = materialize(
        keys_by_wave.repartition("wave").sortWithinPartitions("wave")
    )

    def filter_wave(wave_id: int) -> DataFrame:
        keys_to_drop = broadcast_if_small(
            keys_by_wave.filter(F.col("wave") == wave_id), wave_keys
        )
        unmatched_df = (
            docs.filter(wave == wave_id)
            .select(*columns)
            .join(keys_to_drop, "key", "anti")
        )
        return materialize(unmatched_df.select("doc.*"))

    return reduce(DataFrame.union, map(filter_wave, range(n_waves)))


def with_low_disk_session(df: DataFrame) -> DataFrame:
    """Rebind ``df`` to a session with zstd compression and shuffle cleanup after each action."""
    return rebind_to_session(clone_session(df.sparkSession, _LOW_DISK_CONF), df)


def materialize_in_small_batches(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, limiting the Arrow batches sent to Python to a few megabytes.

    The executor and Python worker hold several copies of each batch outside the Spark-managed heap.
    The limit is set as a thread-local property, so other queries are not affected. A value set in
    the session config takes precedence.
    """
    sc = df.sparkSession.sparkContext
    previous_limit = sc.getLocalProperty(_BATCH_BYTES_SETTING)
    sc.setLocalProperty(_BATCH_BYTES_SETTING, _SMALL_BATCH)
    try:
        return materialize(df)
    finally:
        sc.setLocalProperty(_BATCH_BYTES_SETTING, previous_limit)
